"""Tests that bulk scoring matches MLlib without per-row feature vectors or tree traversal."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.test_boosting import make_noisy_trips
from tipmeter.config import CLASSIFIER, REGRESSOR
from tipmeter.models.boosting import DEFAULT_SETTINGS, filter_stage_trips
from tipmeter.models.bulk import leaves_by_tree
from tipmeter.models.hurdle import fit_single_stage
from tipmeter.streaming.trips import build_model_monitor_stream


@pytest.fixture(
    scope="module",
    params=[(CLASSIFIER, 5, False), (REGRESSOR, 10, False), (CLASSIFIER, 5, True)],
    ids=["one-hot", "deep", "compact"],
)
def fitted(request, spark):
    stage, depth, compact = request.param
    overrides = {
        "max_rounds": 4,
        "max_depth": depth,
        "min_leaf_trips": 2,
        "compact": compact,
    }
    trips = make_noisy_trips(spark, 9000)
    return (
        trips,
        fit_single_stage(trips, stage, replace(DEFAULT_SETTINGS, **overrides))[
            "yellow"
        ],
    )


def test_bulk_scores_match_mllib(fitted):
    trips, model = fitted
    splits = {
        split
        for tree in leaves_by_tree(model.trees)
        for leaf in tree
        for split in leaf.path
    }
    fare_index = model.encoder.features.index("fare_amount")
    boundary_fares = [
        math.inf,
        -math.inf,
        *(split.threshold for split in splits if split.input == fare_index),
    ]
    trip_id = F.col("trip_id")
    edge_case_df = trips.withColumns(
        {
            "fare_amount": F.lit(boundary_fares)[trip_id % len(boundary_fares)],
            "pickup_zone": F.when(trip_id % 7 > 0, F.col("pickup_zone")),
            "vendor_id": F.when(trip_id % 5 > 0, F.col("vendor_id")).otherwise(
                "unseen"
            ),
        }
    )
    df = trips.unionByName(edge_case_df)
    actual, expected = (
        model.predict(df, in_bulk).toPandas() for in_bulk in (True, False)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=1e-13)


def test_bulk_scores_are_independent_of_partitioning(fitted):
    trips, model = fitted
    coalesced_scores, repartitioned_scores = (
        model.predict(df, in_bulk=True).toPandas().sort_values("trip_id").iloc[:, -1]
        for df in (trips.coalesce(1), trips.repartition(3))
    )
    assert np.array_equal(coalesced_scores, repartitioned_scores)


def test_loss_by_round_matches_mllib(fitted):
    trips, model = fitted
    encoded_df = model.encoder.encode(filter_stage_trips(trips, model.stage))
    if model.stage == REGRESSOR:
        expected = list(model.trees.evaluateEachIteration(encoded_df, "squared"))
    else:
        # MLlib reports twice the negative log likelihood.
        expected = [loss / 2 for loss in model.trees.evaluateEachIteration(encoded_df)]
    assert model.loss_by_round(trips) == pytest.approx(expected, rel=1e-12)
