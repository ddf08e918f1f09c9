"""Tests for Gaussian mixture tip models: parameter recovery and validity on edge cases."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tipmeter.config import FEATURES, NUMERIC_FEATURES
from tipmeter.models.boosting import DEFAULT_SETTINGS
from tipmeter.models.mixtures import MIN_STDDEV, fit_tip_mixtures

SINGLE_SPLIT_SETTINGS = replace(DEFAULT_SETTINGS, max_rounds=1, max_depth=1)


def tipped_trips(spark, log_tips, fares):
    rows = [
        (i, float(tip), float(fare))
        for i, (tip, fare) in enumerate(zip(log_tips, fares))
    ]
    constants = dict.fromkeys(FEATURES, "same") | dict.fromkeys(NUMERIC_FEATURES, 1.0)
    constants |= {"taxi_type": "yellow", "tip_given": 1}
    del constants["fare_amount"]
    trips = spark.createDataFrame(
        rows, "trip_id long, log_tip_amount double, fare_amount double"
    )
    return trips.withColumns({name: F.lit(value) for name, value in constants.items()})


def test_recovers_known_components_on_unseen_trips(spark):
    rng, size = np.random.default_rng(3), 12_000
    weights, means, stddevs = np.array(
        [[0.55, 0.35, 0.1], [1, 1.5, 2.5], [0.05, 0.1, 0.4]]
    )
    component = rng.choice(3, size, p=weights)
    is_long = rng.integers(2, size=size)
    trips = tipped_trips(
        spark, rng.normal(means[component], stddevs[component]) + is_long, is_long
    )
    model = fit_tip_mixtures(trips.where("trip_id < 10000"), SINGLE_SPLIT_SETTINGS)

    rows = model.assess(trips.where("trip_id >= 10000")).collect()
    assert len(rows) == 2000 and len({tuple(row.means) for row in rows}) == 2
    for row in rows:
        assert row.weights == pytest.approx(weights, abs=0.03)
        assert row.means == pytest.approx(means + is_long[row.trip_id], abs=0.08)
        assert row.deviations == pytest.approx(stddevs, rel=0.15)
        z_scores = (row.log_tip_amount - np.array(row.means)) / row.deviations
        densities = np.exp(-(z_scores**2) / 2) / row.deviations / math.sqrt(math.tau)
        assert row.log_density == pytest.approx(math.log(densities @ row.weights))


def test_mixtures_are_valid_for_constant_tips_unseen_levels_and_extreme_values(spark):
    model = fit_tip_mixtures(
        tipped_trips(spark, [1, 1, math.inf], [5] * 3), SINGLE_SPLIT_SETTINGS
    )
    test_df = tipped_trips(spark, [1, 700, math.inf], [5, math.inf, 5])
    rows = model.assess(test_df.withColumn("pickup_zone", F.lit("new"))).collect()
    assert sorted(row.trip_id for row in rows) == [0, 1]
    for row in rows:
        assert sum(row.weights) == pytest.approx(1) and min(row.weights) > 0
        assert row.means == sorted(row.means) == pytest.approx([1] * 3, abs=0.01)
        assert min(row.deviations) >= MIN_STDDEV and math.isfinite(row.log_density)


def test_service_without_tipped_training_trips_returns_no_rows(spark):
    trips = tipped_trips(spark, [1], [5])
    assert (
        fit_tip_mixtures(trips.withColumn("tip_given", F.lit(0))).assess(trips).count()
        == 0
    )
