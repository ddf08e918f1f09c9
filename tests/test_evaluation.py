"""Tests for evaluation metrics on fixed scores against their textbook definitions."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_df
from tests.metrics import metrics_by_hand
from tipmeter.operators import evaluation
from tipmeter.operators.intervals import metric_intervals
from tipmeter.operators.running_totals import with_running_totals


@pytest.fixture(scope="module", autouse=True)
def many_slices(spark):
    """Disable AQE partition coalescing so that running totals cross partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def trips() -> pd.DataFrame:
    """Generate calibrated scores that include 0, 1 and many ties (a third share one value)."""
    rng, count = np.random.default_rng(5), 3000
    probability = np.where(
        rng.random(count) < 1 / 3, 0.85, rng.integers(0, 101, count) / 100
    )
    tipped = (rng.random(count) < probability).astype(int)
    return pd.DataFrame(
        {
            "taxi_type": "yellow",
            "trip_id": np.arange(count),
            "vendor_id": np.where(
                probability == 0, "never tips", rng.choice(["1", "2"], count)
            ),
            "tip_given": tipped,
            "tip_probability": probability,
            "log_tip_amount": tipped * rng.uniform(0.5, 2.5, count),
            "predicted_log_tip": rng.uniform(-0.2, 2.5, count),
        }
    )


@pytest.fixture(scope="module")
def scored(spark, trips):
    return make_df(spark, trips.to_dict("records"))


def test_running_totals_include_ties_and_span_partitions(scored, trips):
    totals_df = with_running_totals(
        scored, ["vendor_id"], ["tip_probability"], ["tip_given"]
    )
    by_vendor = (
        trips.groupby(["vendor_id", "tip_probability"]).tip_given.sum().groupby(level=0)
    )
    running_totals = by_vendor.cumsum()
    vendor_totals = by_vendor.sum()
    rows = totals_df.collect()
    assert len(rows) == len(trips)
    for row in rows:
        assert (
            row.tip_given_so_far == running_totals[row.vendor_id, row.tip_probability]
        )
        assert row.tip_given_total == vendor_totals[row.vendor_id]


def test_roc_auc_counts_ties_as_half(spark):
    pairs = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)]
    df = make_df(
        spark, [{"group": 1, "tip_given": y, "tip_probability": p} for y, p in pairs]
    )
    assert evaluation.roc_auc(df, ["group"]).first().roc_auc == 0.875


def test_subgroup_metrics_match_reference(scored, trips):
    quality_df = evaluation.subgroup_quality(scored, ["vendor_id"])
    groups = {row.level_name: row for row in quality_df.collect()}
    for level, group in trips.groupby("vendor_id"):
        expected = metrics_by_hand(group)
        assert {name: groups[level][name] for name in expected} == pytest.approx(
            expected
        )
        assert groups[level].trips == len(group)
        assert groups[level].avg_probability == pytest.approx(
            group.tip_probability.mean()
        )
    single_class = groups["never tips"]
    assert (
        single_class.roc_auc,
        single_class.f1_at_0_5,
        single_class.rmse_log_tip,
    ) == (None, 0.0, None)


def test_threshold_sweep_uses_inclusive_thresholds(scored, trips):
    sweep = (
        evaluation.threshold_sweep(scored, ["taxi_type"])
        .orderBy("threshold_pct")
        .collect()
    )
    assert [row.threshold_pct for row in sweep] == list(range(0, 101, 5))
    for row in sweep:
        predicted = trips.tip_probability >= row.threshold_pct / 100
        tipped = trips.tip_given == 1
        confusion_masks = [
            predicted & tipped,
            predicted & ~tipped,
            ~predicted & tipped,
            ~predicted & ~tipped,
        ]
        assert [row.tp, row.fp, row.fn, row.tn] == [
            mask.sum() for mask in confusion_masks
        ]


def test_calibration_includes_empty_bins_and_puts_probability_one_in_last_bin(
    scored, trips
):
    filtered_trips = trips[trips.tip_probability >= 0.3]
    bin_index = np.minimum((filtered_trips.tip_probability * 20).astype(int), 19)
    table = evaluation.calibration_table(
        scored.where("tip_probability >= 0.3")
    ).collect()
    assert sorted(row.band for row in table) == list(range(20))
    for row in table:
        bin_trips = filtered_trips[bin_index == row.band]
        label = bin_trips.tip_given
        probability = bin_trips.tip_probability
        means = [label.mean(), probability.mean(), ((probability - label) ** 2).mean()]
        assert (row.trips, row.tipped_trips) == (len(bin_trips), label.sum())
        assert list(row[4:7]) == pytest.approx(means if len(bin_trips) else [None] * 3)
        assert (row.service_trips, row.service_tipped) == (
            len(filtered_trips),
            filtered_trips.tip_given.sum(),
        )


def test_confidence_intervals_match_row_level_bootstrap(scored, trips):
    point_estimates = metrics_by_hand(trips)
    samples = (
        trips.sample(frac=1, replace=True, random_state=seed) for seed in range(400)
    )
    bootstrap_metrics = pd.DataFrame(map(metrics_by_hand, samples))
    intervals = metric_intervals(scored).collect()
    assert {row.metric: row.estimate for row in intervals} == pytest.approx(
        point_estimates
    )
    for row in intervals:
        std_error = bootstrap_metrics[row.metric].std()
        bounds = bootstrap_metrics[row.metric].quantile([0.025, 0.975]).tolist()
        assert (row.test_trips, row.replicates) == (len(trips), 1000)
        assert row.standard_error == pytest.approx(std_error, rel=0.2)
        assert [row.lower_bound, row.upper_bound] == pytest.approx(
            bounds, abs=0.7 * std_error
        )


def test_undefined_metric_has_no_confidence_interval(scored):
    intervals = metric_intervals(scored.where("tip_given = 1"), replicates=20).collect()
    assert [row.metric for row in intervals if row.lower_bound is None] == ["roc_auc"]
