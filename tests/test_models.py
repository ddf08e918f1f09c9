"""Tests for fitting, scoring and diagnostics of the two-stage model."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from tests.builders import make_df
from tipmeter import schemas
from tipmeter.config import CLASSIFIER, FEATURES, NUMERIC_FEATURES, REGRESSOR
from tipmeter.errors import InputError
from tipmeter.models.boosting import (
    DEFAULT_SETTINGS,
    find_early_stopping_round,
    is_validation_trip,
    filter_stage_trips,
    task_count,
)
from tipmeter.models.encoder import FEATURES_COL, Encoder, fit_encoders
from tipmeter.models.hurdle import fit_services, fit_single_stage, filter_by_service
from tipmeter.models.ranges import tip_ranges
from tipmeter.operators.holdout import temporal_holdout
from tipmeter.operators.vocabulary import build_feature_vocabulary
from tipmeter.queries import inputs


@pytest.fixture(scope="module")
def full_fit(spark, sample_dir):
    """Return the sample data's training table and its models, fitted with default settings."""
    return inputs.build_table_and_models(spark, sample_dir)


def test_default_models_stop_early_at_first_validation_plateau(full_fit):
    table, models = full_fit
    validation_df = temporal_holdout(table).fit.where(
        is_validation_trip(DEFAULT_SETTINGS)
    )
    for service, model in models.items():
        for stage in model.stages:
            losses = stage.loss_by_round(filter_by_service(validation_df, service))
            gains = [
                losses[i] - min(losses[i + 1 : i + 11]) for i in range(len(losses) - 10)
            ]
            assert 11 < len(losses) < DEFAULT_SETTINGS.max_rounds
            assert gains[-1] <= 1e-7 < min(gains[:-1])
            assert stage.record.held_back_loss == pytest.approx(losses)
            assert stage.record.stop_reason == "no_gain"
            assert 0.08 < stage.record.held_back_trips / stage.record.fit_trips < 0.12


def test_early_stopping_respects_patience_and_tolerance():
    settings = replace(DEFAULT_SETTINGS, patience=3, tolerance=0.01)
    assert find_early_stopping_round([5, 4, 4, 4.1, 3, 3, 3, 3, 1], settings) == 8
    assert find_early_stopping_round([5, 4.995, 5, 5, 1], settings) == 4
    assert find_early_stopping_round([5, 5, 5, 4, 3], settings) is None
    assert find_early_stopping_round([], settings) is None


def test_classifier_learns_rare_zone_with_no_tips(spark):
    row_id = F.col("id")
    trips = spark.range(100_000).withColumns(
        dict.fromkeys(FEATURES, F.lit("same"))
        | dict.fromkeys(NUMERIC_FEATURES, F.lit(1.0))
        | {
            "taxi_type": F.lit("yellow"),
            "trip_id": row_id,
            "pickup_zone": F.when(row_id < 190, "rare").otherwise(
                (row_id % 9).cast("string")
            ),
            "tip_given": ((row_id >= 190) & (row_id % 7 > 0)).cast("int"),
            "log_tip_amount": F.lit(1.0),
        }
    )
    (model,) = fit_single_stage(
        trips, CLASSIFIER, replace(DEFAULT_SETTINGS, max_rounds=3)
    ).values()
    rare, common = (
        model.predict(trips.where("trip_id IN (0, 200)")).orderBy("trip_id").collect()
    )
    assert rare.tip_probability < 0.3 and common.tip_probability > 0.8


def test_too_many_category_levels_raises_instead_of_truncating(
    learnable_table, monkeypatch
):
    monkeypatch.setattr("tipmeter.models.encoder.MAX_LEVELS", 20)
    with pytest.raises(InputError, match="more than 20 category levels"):
        fit_services(learnable_table)


def test_prediction_intervals_cover_about_80_percent_of_test_tips(full_fit):
    table, models = full_fit
    holdout = temporal_holdout(table)
    intervals = tip_ranges(
        holdout, {name: m.regressor for name, m in models.items()}
    ).toPandas()
    assert len(intervals) == holdout.tipped_test.count()
    assert intervals.eval("0 <= tip_low <= tip_mid <= tip_high").all()
    for _, trips in intervals.groupby("taxi_type"):
        tips = trips.tip_amount
        assert 0.75 < tips.between(trips.tip_low, trips.tip_high).mean() < 0.85
        assert (tips - trips.tip_mid).abs().mean() < (tips - tips.median()).abs().mean()


def test_encoder_sets_slots_only_for_seen_levels(spark):
    numeric_values = dict(
        zip(NUMERIC_FEATURES, [1, 2, 3, 4.0, 5.0, math.inf], strict=True)
    )
    defaults = dict.fromkeys(FEATURES, "same")

    def make_vendor_df(*vendors):
        trips = [
            {**defaults, **numeric_values, "vendor_id": vendor} for vendor in vendors
        ]
        return make_df(spark, trips, schemas.FEATURE_COLUMNS)

    train_df = make_vendor_df(*["a", '"é', "c"] * 2, '"é', "rare")
    labelled_df = train_df.withColumns(
        {"taxi_type": F.lit("green"), "tip_given": F.lit(0)}
    )
    (encoder,) = fit_encoders(labelled_df).values()
    encoded = encoder.encode(
        make_vendor_df('"é', "a", "c", "rare", "A", None)
    ).collect()
    vectors = [list(row[FEATURES_COL]) for row in encoded]
    assert [vector[6:8] for vector in vectors] == [[1, 0], [0, 1], [-1, 0], [0, -1]] + [
        [0, 0]
    ] * 2
    assert vectors[0][:6] == [1, 2, 3, 4, 5, 1e300]
    assert len(vectors[0]) == len(encoder.slot_features) == 6 + 2 + 7


def test_encoder_builds_sparse_vectors(spark):
    encoder = Encoder({"pickup_zone": [str(i) for i in range(2000)]})
    numeric_cols = dict.fromkeys(NUMERIC_FEATURES, F.col("id") / 2)
    df = spark.range(2002).withColumns(
        numeric_cols | {"pickup_zone": F.col("id").cast("string")}
    )
    one_hot = np.vstack([np.eye(1000), -np.eye(1000), np.zeros((2, 1000))])
    for row in encoder.encode(df).collect():
        assert np.array_equal(
            row[FEATURES_COL].toArray(), [*[row.id / 2] * 6, *one_hot[row.id]]
        )
        assert len(row[FEATURES_COL].values) <= len(NUMERIC_FEATURES) + 1


@pytest.mark.parametrize("stage", [CLASSIFIER, REGRESSOR])
def test_early_stopped_model_is_fitted_once_and_reports_losses(
    learnable_table, monkeypatch, stage
):
    fit_calls, original_fit = [], Estimator.fit
    monkeypatch.setattr(
        Estimator, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    holdout = temporal_holdout(filter_by_service(learnable_table, "yellow"))
    settings = replace(DEFAULT_SETTINGS, max_rounds=8, learning_rate=0.5, patience=2)
    (model,) = fit_single_stage(holdout.fit, stage, settings).values()
    losses = model.loss_by_round(holdout.test)
    assert (len(fit_calls), model.record.stop_reason) == (1, "no_gain")
    assert len(losses) == model.trees.getNumTrees < settings.max_rounds

    scored = model.predict(filter_stage_trips(holdout.test, stage)).toPandas()
    if stage == REGRESSOR:
        loss = (scored.predicted_log_tip - scored.log_tip_amount) ** 2
    else:
        loss = -np.log(
            np.where(
                scored.tip_given, scored.tip_probability, 1 - scored.tip_probability
            )
        )
    assert losses[-1] == pytest.approx(loss.mean())


def test_bytes_per_task_are_bounded_for_any_vector_size():
    assert task_count(1000, 284) == 1
    for num_slots in (20, 284, 50_000):
        assert (
            32 * 2**20
            < 10**9 * 4 * num_slots / task_count(10**9, num_slots)
            <= 128 * 2**20
        )


@pytest.mark.parametrize("generous", ["0", "3"])
def test_single_split_isolates_either_level_of_shared_slot(learnable_table, generous):
    vendor = (F.col("trip_id") % 6).cast("string")
    target = F.when(vendor == generous, 3.0).otherwise(1.0)
    trips = learnable_table.withColumns(
        {"vendor_id": vendor, "tip_given": F.lit(1), "log_tip_amount": target}
    )
    stump_settings = replace(DEFAULT_SETTINGS, max_rounds=1, max_depth=1)
    stump = fit_single_stage(trips, REGRESSOR, stump_settings)["yellow"]
    assert (
        stump.predict(trips).where("predicted_log_tip != log_tip_amount").count() == 0
    )


@pytest.mark.parametrize("stage", [CLASSIFIER, REGRESSOR])
def test_fits_with_only_two_trips(spark, learnable_table, small_trees, stage):
    rows = [
        learnable_table.where(f"tip_given = {label}").first().asDict()
        for label in (0, 1)
    ]
    trips = make_df(spark, rows, schemas.MODEL_TABLE)
    (model,) = fit_single_stage(trips, stage, small_trees).values()
    expected = 0.5 if stage == CLASSIFIER else rows[1]["log_tip_amount"]
    assert [row[-1] for row in model.predict(trips).collect()] == pytest.approx(
        [expected] * 2
    )
    assert sum(model.importances().values()) == 0
    assert (model.record.held_back_trips, model.record.held_back_loss) == (0, [])
