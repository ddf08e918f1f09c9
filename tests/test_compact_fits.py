"""Tests for compact models, which target-encode each categorical feature into one vector slot."""

from dataclasses import replace
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tipmeter import schemas
from tipmeter.cli import main
from tipmeter.config import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES, REGRESSOR
from tipmeter.errors import InputError
from tipmeter.models.boosting import TARGETS, is_validation_trip
from tipmeter.models.encoder import FEATURES_COL, Encoder, fit_target_encoder
from tipmeter.models.explanations import explain_scores
from tipmeter.models.hurdle import fit_services, filter_by_service
from tipmeter.operators.holdout import temporal_holdout


@pytest.fixture(scope="module")
def settings(small_trees):
    return replace(small_trees, compact=True)


@pytest.fixture(scope="module")
def yellow(learnable_table):
    return filter_by_service(learnable_table, "yellow")


@pytest.fixture(scope="module")
def compact(yellow, settings):
    return fit_services(temporal_holdout(yellow).fit, settings, ["yellow"])


def test_target_encoding_uses_smoothed_training_means(yellow, compact, settings):
    holdout = temporal_holdout(yellow)
    train_pdf = holdout.fit.where(~is_validation_trip(settings)).toPandas()
    zone = F.expr(
        "CASE trip_id % 5 WHEN 0 THEN 'new' WHEN 1 THEN NULL ELSE pickup_zone END"
    )
    for model in compact["yellow"].stages:
        stage_pdf = train_pdf[train_pdf.tip_given >= (model.stage == REGRESSOR)]
        target = stage_pdf[TARGETS[model.stage]]
        assert model.encoder.slot_features == list(FEATURES)
        for row in model.encoder.encode(
            holdout.test.withColumn("pickup_zone", zone)
        ).take(40):
            level_targets = (
                target[stage_pdf[name] == row[name]] for name in CATEGORICAL_FEATURES
            )
            means = [
                (values.sum() + 20 * target.mean()) / (len(values) + 20)
                for values in level_targets
            ]
            assert list(row[FEATURES_COL]) == pytest.approx(
                [*(row[n] for n in NUMERIC_FEATURES), *means]
            )


def test_means_are_exact_to_nine_places_without_decimal_arithmetic(
    spark, monkeypatch, capsys
):
    zone = (F.col("id") % 2).cast("string")
    target = F.log1p("id") * 130 - 200
    trips = spark.range(1000).select(zone.alias("pickup_zone"), target.alias("target"))
    targets = [round(Decimal(repr(row.target)), 9) for row in trips.collect()]
    original_collect = type(trips).collect
    monkeypatch.setattr(
        type(trips), "collect", lambda df: df.explain() or original_collect(df)
    )
    means = fit_target_encoder(
        Encoder({"pickup_zone": ["0", "1"]}), trips, "target", 0
    ).means
    assert means["pickup_zone"][:2] == [
        float(sum(targets[level::2])) / 500 for level in (0, 1)
    ]
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "decimal" not in plan


def test_feature_contributions_sum_to_compact_model_scores(yellow, compact):
    requests = temporal_holdout(yellow).test.withColumnRenamed("trip_id", "request_id")
    explanations = (
        explain_scores(requests, compact).where(F.col("stage") == REGRESSOR).toPandas()
    )
    merged = explanations.merge(
        compact["yellow"].regressor.predict(requests).toPandas()
    )
    assert len(merged) == 300
    totals = merged.base_score + np.stack(merged.contributions).sum(axis=1)
    assert np.allclose(totals, merged.predicted_log_tip)


def test_fits_with_only_two_trips(spark, yellow, settings):
    records = [
        yellow.where(f"tip_given = {label}").first().asDict() for label in (0, 1)
    ]
    trips = make_df(spark, records, schemas.MODEL_TABLE)
    for row in (
        fit_services(trips, settings, ["yellow"])["yellow"].predict(trips).collect()
    ):
        scores = row.tip_probability, row.predicted_log_tip
        assert scores == pytest.approx((0.5, records[1]["log_tip_amount"]))


@pytest.mark.parametrize("flags", [[], ["--compact"]])
def test_build_command_enables_compact_only_with_flag(
    spark, monkeypatch, capsys, flags
):
    def stub_build_artifacts(*args):
        raise InputError(f"compact={args[-2].compact}")

    monkeypatch.setattr("tipmeter.plans.build.build_artifacts", stub_build_artifacts)
    assert main(["build", "data", "artifacts", *flags]) == 1
    assert f"compact={bool(flags)}" in capsys.readouterr().err
