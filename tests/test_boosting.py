"""Tests that histogram-based gradient boosting matches MLlib's models at a lower cost."""

import socket
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tipmeter.config import (
    CATEGORICAL_FEATURES,
    CLASSIFIER,
    NUMERIC_FEATURES,
    REGRESSOR,
)
from tipmeter.models import binned_trips, boosting
from tipmeter.models.boosting import (
    DEFAULT_SETTINGS,
    TARGETS,
    is_validation_trip,
    task_count,
)
from tipmeter.models.encoder import FEATURES_COL
from tipmeter.models.hurdle import fit_single_stage
from tipmeter.runtime.scratch import materialize


def make_noisy_trips(spark, count):
    """Generate synthetic trips whose tips are weakly correlated with fare, zone and vendor."""

    def hash_bucket(salt, num_buckets):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_buckets))

    numeric_specs = zip(NUMERIC_FEATURES, [24, 7, 1, 900, 5000, 200], strict=True)
    categorical_specs = zip(
        CATEGORICAL_FEATURES, [3, 2, 1, 4, 5, 41, 6, 20], strict=True
    )
    tip_propensity = (
        hash_bucket("fare_amount", 5000) / 99 + hash_bucket("pickup_zone", 41) % 7 * 9
    )
    tip_propensity += hash_bucket("vendor_id", 3) * 9 + hash_bucket("noise", 150)
    trips = spark.range(count).select(
        F.lit("yellow").alias("taxi_type"),
        F.col("id").alias("trip_id"),
        *(
            (hash_bucket(name, cardinality) / 4 - 2).alias(name)
            for name, cardinality in numeric_specs
        ),
        *(
            hash_bucket(name, cardinality).cast("string").alias(name)
            for name, cardinality in categorical_specs
        ),
        (tip_propensity > 110).cast("int").alias("tip_given"),
        (tip_propensity / 100).alias("log_tip_amount"),
    )
    return materialize(trips, "noisy-trips")


@pytest.mark.parametrize(
    ("stage", "count", "compact"),
    [(CLASSIFIER, 200_000, False), (REGRESSOR, 9000, False), (CLASSIFIER, 9000, True)],
)
def test_trees_match_mllib(spark, stage, count, compact):
    trips = make_noisy_trips(spark, count)
    settings = replace(DEFAULT_SETTINGS, max_rounds=3, compact=compact)
    (model,) = fit_single_stage(trips, stage, settings).values()

    encoded_df = model.encoder.encode(boosting.filter_stage_trips(trips, stage))
    train_df = encoded_df.where(~is_validation_trip(settings))
    num_partitions = task_count(train_df.count(), model.trees.numFeatures, 112)
    estimator_cls = GBTClassifier if stage == CLASSIFIER else GBTRegressor
    params = {"maxIter": 3, "maxBins": 255, "minInstancesPerNode": 20, "seed": 42}
    expected = estimator_cls(
        featuresCol=FEATURES_COL, labelCol=TARGETS[stage], **params
    ).fit(
        train_df.repartition(num_partitions, "trip_id").sortWithinPartitions("trip_id")
    )
    losses = replace(model, trees=expected).loss_by_round(
        trips.where(is_validation_trip(settings))
    )
    assert model.record.held_back_loss == pytest.approx(losses, abs=1e-8)
    assert model.trees.totalNumNodes == expected.totalNumNodes
    importances = expected.featureImportances.toArray()
    assert model.trees.featureImportances.toArray() == pytest.approx(
        importances, abs=1e-8
    )


def test_early_stopping_trains_no_extra_trees(spark):
    trips = make_noisy_trips(spark, 2000)
    sc = spark.sparkContext
    settings = replace(DEFAULT_SETTINGS, learning_rate=0.5, patience=2)
    sc.setLocalProperty("spark.jobGroup.id", "stalled fit")
    try:
        (model,) = fit_single_stage(trips, REGRESSOR, settings).values()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    num_jobs = len(sc.statusTracker().getJobIdsForGroup("stalled fit"))
    assert (
        model.trees.getNumTrees
        < num_jobs
        < 30 + settings.max_depth * model.trees.getNumTrees
        < 150
    )


def test_partitioning_and_score_checkpoints_preserve_model_without_leaks(
    spark, monkeypatch, tmp_path
):
    def get_persisted_resources():
        return {*spark.sparkContext._jsc.getPersistentRDDs(), *tmp_path.iterdir()}

    monkeypatch.setattr(
        "tipmeter.runtime.scratch.checkpoint_root", lambda _: str(tmp_path)
    )
    trips = make_noisy_trips(spark, 5000)
    settings = replace(DEFAULT_SETTINGS, max_rounds=5, max_depth=3)
    resources_before = get_persisted_resources()
    (baseline,) = fit_single_stage(trips, CLASSIFIER, settings).values()
    monkeypatch.setattr(boosting, "task_count", lambda *_: 7)
    for name in ("_TREES_PER_STORE", "_SUMS_AT_ONCE", "_BLOCK_TRIPS"):
        monkeypatch.setattr(binned_trips, name, 2)
    (distributed,) = fit_single_stage(trips, CLASSIFIER, settings).values()
    assert (distributed.record, distributed.importances()) == (
        baseline.record,
        baseline.importances(),
    )
    assert get_persisted_resources() <= resources_before


def test_single_task_fit_runs_one_job_per_tree(spark):
    trips = make_noisy_trips(spark, 5000)
    sc = spark.sparkContext
    settings = replace(DEFAULT_SETTINGS, max_rounds=14, patience=14)
    sc.setLocalProperty("spark.jobGroup.id", "small fit")
    try:
        (model,) = fit_single_stage(trips, REGRESSOR, settings).values()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert model.trees.getNumTrees == 14
    assert len(sc.statusTracker().getJobIdsForGroup("small fit")) < 30 + 14
