"""Tests that training caches scores and bins separately and reads both zero-copy."""

from dataclasses import replace

import numpy as np
import pytest

from tests.test_boosting import make_noisy_trips
from tipmeter.config import REGRESSOR
from tipmeter.models import boosting
from tipmeter.models.binned_trips import BinnedTrips
from tipmeter.models.hurdle import fit_single_stage
from tipmeter.runtime.arrays import ArraySerializer


@pytest.fixture
def fit(spark, monkeypatch):
    """Provide a function that fits four trees in three tasks and returns the training record.

    The function takes a callback, which is invoked after each tree.
    """
    trips = make_noisy_trips(spark, 3000)
    add_tree = BinnedTrips.add_tree
    settings = replace(boosting.DEFAULT_SETTINGS, max_rounds=4, max_depth=2)
    monkeypatch.setattr(boosting, "task_count", lambda *_: 3)

    def fit_with_callback(callback):
        def add_tree_with_callback(binned, *args):
            tree = add_tree(binned, *args)
            callback(binned)
            return tree

        monkeypatch.setattr(BinnedTrips, "add_tree", add_tree_with_callback)
        return fit_single_stage(trips, REGRESSOR, settings)["yellow"].record

    return fit_with_callback


def test_adding_tree_recaches_only_scores(spark, fit):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_ids = get_cached_rdd_ids()
    ids_by_tree = []
    fit(lambda _: ids_by_tree.append(get_cached_rdd_ids() - initial_ids))
    assert list(map(len, ids_by_tree)) == [2] * 4
    assert len(set.intersection(*ids_by_tree)) == 1


def test_bins_and_scores_stay_aligned_when_either_is_unpersisted(fit):
    baseline = fit(lambda _: None)
    assert fit(lambda binned: binned._cached[0].unpersist(blocking=True)) == baseline
    assert fit(lambda binned: binned._cached[1].unpersist(blocking=True)) == baseline


def test_array_deserialization_is_zero_copy():
    arrays = [
        np.ones((3, 5), np.uint16),
        np.arange(7, dtype=np.int8),
        np.arange(3.0),
        np.zeros(0),
    ]
    payload = ArraySerializer().dumps((True, arrays))
    flag, deserialized = ArraySerializer().loads(payload)
    assert flag is True
    for actual, expected in zip(deserialized, arrays, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)
        assert actual.flags.aligned
        assert np.shares_memory(actual, np.frombuffer(payload, np.uint8)) == bool(
            actual.size
        )
