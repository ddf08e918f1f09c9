"""Tests for sketches and iterative estimates against brute-force results on the same trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tipmeter.config import ZONE_KEY
from tipmeter.operators import distributions
from tipmeter.operators.adjustment import ADJUSTED_FEATURES, adjusted_tip_rates

RANK_ERROR = 0.005


@pytest.fixture(scope="module")
def trips(awkward_table):
    return awkward_table.toPandas()


def assert_is_quantile(estimate, values, quantile):
    assert (values == estimate).any()
    assert (values < estimate).mean() <= quantile + RANK_ERROR
    assert (values <= estimate).mean() >= quantile - RANK_ERROR


def test_tip_quantiles(awkward_table, trips):
    tips_by_zone = trips[trips.tip_given == 1].groupby(list(ZONE_KEY)).tip_amount
    zones = distributions.tip_quantiles(awkward_table).collect()
    assert len(zones) == tips_by_zone.ngroups
    for zone in zones:
        tips = tips_by_zone.get_group(zone[:3])
        assert zone.tipped_trips == len(tips)
        for percentile in distributions.TIP_PERCENTILES:
            assert_is_quantile(zone[f"p{percentile}"], tips, percentile / 100)


def test_tip_quantiles_when_zone_exceeds_sketch_size(spark):
    key_cols = dict.fromkeys(ZONE_KEY, F.lit("one"))
    tip_cols = {"tip_given": F.lit(1), "tip_amount": F.col("id") * 7919 % 200_000 + 1.0}
    zone = distributions.tip_quantiles(
        spark.range(200_000).withColumns(key_cols | tip_cols)
    ).first()
    for percentile in distributions.TIP_PERCENTILES:
        assert_is_quantile(
            zone[f"p{percentile}"], np.arange(1, 200_001), percentile / 100
        )


def test_decile_stats_are_exact_given_bin_edges(awkward_table, trips):
    deciles = {
        row[:3]: row for row in distributions.tipping_by_decile(awkward_table).collect()
    }
    assert len(deciles) == 2 * 3 * 10
    assert any(row.trips == 0 for row in deciles.values())
    for (service, feature, decile), row in deciles.items():
        service_trips = trips[trips.taxi_type == service]
        assert_is_quantile(row.upper_edge, service_trips[feature], decile / 10)
        assert decile < 10 or row.upper_edge == service_trips[feature].max()

        lower_edge = (
            deciles[service, feature, decile - 1].upper_edge if decile > 1 else -np.inf
        )
        bin_trips = service_trips[
            service_trips[feature].between(
                lower_edge, row.upper_edge, inclusive="right"
            )
        ]
        means = [
            None if np.isnan(m) else m
            for m in bin_trips[["tip_given", "tip_amount"]].mean()
        ]
        assert (row.service_trips, row.trips) == (len(service_trips), len(bin_trips))
        assert [row.tip_rate, row.avg_tip_amount] == pytest.approx(means)


def test_approx_distinct_routes(awkward_table, trips):
    route_cols = ["pulocationid", "dolocationid"]
    distinct_keys = {
        "routes": route_cols,
        "contexts": [*route_cols, "pickup_weekday", "pickup_hour"],
    }
    months = distributions.approx_distinct_routes(awkward_table).collect()
    assert sum(month.trips for month in months) == len(trips)
    for month in months:
        service_trips = trips[trips.taxi_type == month.taxi_type]
        periods = {
            "": service_trips[service_trips.pickup_month == month.pickup_month],
            "_to_date": service_trips[service_trips.pickup_month <= month.pickup_month],
        }
        for suffix, period in periods.items():
            for name, columns in distinct_keys.items():
                exact_count = len(period.drop_duplicates(columns))
                assert month[name + suffix] == pytest.approx(exact_count, rel=0.01)


def test_adjusted_rates_match_row_level_backfitting(awkward_table, trips):
    expected = {}
    for service, service_trips in trips.groupby("taxi_type"):
        base_rate = service_trips.tip_given.mean()
        effects = dict.fromkeys(ADJUSTED_FEATURES, 0.0)
        for feature in ADJUSTED_FEATURES * 5:
            other_effects = sum(
                effect for name, effect in effects.items() if name != feature
            )
            residual = service_trips.tip_given - base_rate - other_effects
            effects[feature] = residual.groupby(service_trips[feature]).transform(
                "mean"
            )
        for feature in ADJUSTED_FEATURES:
            for level, group in service_trips.groupby(feature):
                adjusted_rate = base_rate + effects[feature][group.index[0]]
                stats = (len(group), group.tip_given.mean(), adjusted_rate)
                expected[service, feature, str(level)] = pytest.approx(stats, abs=1e-10)
    assert {
        row[:3]: row[3:] for row in adjusted_tip_rates(awkward_table).collect()
    } == expected
