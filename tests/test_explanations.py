"""Tests for Shapley values, using brute-force enumeration of feature coalitions as a reference."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_request
from tipmeter import schemas
from tipmeter.config import CLASSIFIER, FEATURES, REGRESSOR
from tipmeter.models.shapley import Leaf, TreeExplainer

REQUESTS_SCHEMA = schemas.struct(
    *schemas.FEATURE_COLUMNS, request_id=schemas.LONG, taxi_type=schemas.STRING
)
UNUSUAL_REQUEST = make_request(
    1,
    pickup_hour=3,
    pickup_weekday=0,
    pickup_month=2,
    fare_amount=61.5,
    trip_duration_minutes=44.0,
    ratecode="5",
    pickup_borough="Corvane",
    pickup_zone='The "Kettle", Upper',
    dropoff_borough="Halverne",
)


def get_stage_scores(scored: pd.DataFrame) -> dict[str, pd.Series]:
    log_odds = np.log(scored.tip_probability / (1 - scored.tip_probability))
    return {CLASSIFIER: log_odds, REGRESSOR: scored.predicted_log_tip}


def brute_force_shapley_values(scores: np.ndarray) -> list[float]:
    """Compute exact Shapley values from all coalition scores, indexed by feature bitmask."""
    masks = np.arange(len(scores))
    num_features = len(FEATURES)
    values = []
    for feature in range(num_features):
        without = masks[masks >> feature & 1 == 0]
        divisors = [
            num_features * math.comb(num_features - 1, mask.bit_count())
            for mask in without.tolist()
        ]
        values.append(
            ((scores[without | 1 << feature] - scores[without]) / divisors).sum()
        )
    return values


def test_model_without_splits_has_zero_contributions():
    explainer = TreeExplainer([Leaf(1.5, ()), Leaf(0.25, ())], [0], 3, [7.0])
    scores, contributions = explainer.explain(np.array([[1.0], [9.0]]))
    assert (explainer.base_score, *scores) == (1.75,) * 3
    assert contributions.tolist() == [[0, 0, 0]] * 2
