"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.comparison import assert_same_rows, run_sql
from tipmeter.operators import joins
from tipmeter.queries import inputs
from tipmeter.queries.catalog import REPORTS
from tipmeter.queries.sql import load_statement
from tipmeter.sources import trip_data
from tipmeter.sources.trip_data import open_trip_data


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_trip_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search(r"Location.*_trips\.parquet", node)
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    scans = find_trip_scans(plan_of(REPORTS["monthly_summary"](spark, sample_dir)))
    assert len(scans) == 2
    for scan in scans:
        assert "EqualTo(payment_type,1)" in scan
        assert (
            "GreaterThan(fare_amount,0.0)" in scan
            and "GreaterThan(trip_distance,0.0)" in scan
        )
        assert "passenger_count" not in scan and "pulocationid" not in scan


def test_source_file_filter_is_pushed_down(spark, sample_dir, plan_of):
    filtered_df = open_trip_data(spark, sample_dir).trips_of(
        ["green_tripdata_2025-03.parquet"]
    )
    scans = find_trip_scans(plan_of(filtered_df))
    assert scans and all(
        "source_file,green_tripdata_2025-03.parquet" in scan for scan in scans
    )


def test_holdout_months_are_pushed_down_as_file_name_filter(spark, sample_dir, plan_of):
    scans = find_trip_scans(plan_of(inputs.load_holdout(spark, sample_dir).test))
    assert scans and all(
        "2025-11.parquet" in s and "2025-10.parquet" not in s for s in scans
    )


def test_falls_back_to_post_scan_month_filter_above_file_limit(
    spark, awkward_dir, monkeypatch
):
    pushdown_df = inputs.load_holdout(spark, awkward_dir).test
    monkeypatch.setattr(trip_data, "_MAX_FILES_IN_FILTER", 2)
    assert_same_rows(inputs.load_holdout(spark, awkward_dir).test, pushdown_df)


@pytest.mark.parametrize("name", ["route_summary", "baseline_scores"])
def test_lookups_too_large_to_broadcast_use_salted_join(
    spark, awkward_dir, monkeypatch, plan_of, name
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    report = REPORTS[name](spark, awkward_dir)
    assert "_salt" in plan_of(report)
    assert_same_rows(report, run_sql(load_statement(name), awkward_dir))
