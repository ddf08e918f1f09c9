"""Tests that samples are exactly sized, uniform and deterministic for a given input and seed."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tipmeter.operators.sampling import cap_per_month, sample_rows
from tipmeter.operators.summaries import monthly_summary, sampled_monthly_summary
from tipmeter.plans.ingest import write_training_table
from tipmeter.sources.trip_data import open_trip_data

CAP = 3000
MONTH_SIZES = {1: CAP - 1, 2: CAP, 3: CAP + 1, 4: 60_000, 5: 1}


@pytest.fixture(scope="module")
def trips(spark):
    sizes_df = spark.createDataFrame(
        list(MONTH_SIZES.items()), "pickup_month int, trips long"
    )
    id_offset = F.col("pickup_month") * 100_000
    ids = F.explode(F.sequence(id_offset + 1, id_offset + F.col("trips")))
    services = F.explode(F.lit(["yellow", "green"]))
    return sizes_df.select("pickup_month", ids.alias("trip_id")).withColumn(
        "taxi_type", services
    )


@pytest.fixture(scope="module")
def capped(trips):
    return collect_sample_keys(cap_per_month(trips, {"yellow": CAP}))


def collect_sample_keys(df) -> list[tuple]:
    return sorted(
        map(tuple, df.select("taxi_type", "pickup_month", "trip_id").collect())
    )


def test_each_month_is_capped_exactly_without_duplicates(capped):
    expected = {
        ("yellow", month): min(size, CAP) for month, size in MONTH_SIZES.items()
    }
    expected |= {("green", month): size for month, size in MONTH_SIZES.items()}
    assert Counter(row[:2] for row in set(capped)) == expected
    assert len(capped) == len(set(capped))


def test_sample_matches_full_sort_by_hash(trips, capped):
    row_hash = F.xxhash64(
        F.col("pickup_month").cast("long") + 42, "taxi_type", "trip_id"
    )
    april_df = trips.where("taxi_type = 'yellow' AND pickup_month = 4")
    expected_df = april_df.orderBy(F.shiftrightunsigned(row_hash, 1)).limit(CAP)
    assert [row for row in capped if row[:2] == ("yellow", 4)] == collect_sample_keys(
        expected_df
    )


def test_sample_is_uniform(capped):
    ids = [row[2] for row in capped if row[:2] == ("yellow", 4)]
    assert sum(trip_id <= 430_000 for trip_id in ids) / CAP == pytest.approx(
        0.5, abs=0.03
    )
    assert sum(trip_id % 10 == 0 for trip_id in ids) / CAP == pytest.approx(
        0.1, abs=0.03
    )


def test_monthly_sample_depends_only_on_its_rows_and_seed(trips, capped):
    april_df = (
        trips.where("pickup_month = 4")
        .repartition(5)
        .sortWithinPartitions(F.desc("trip_id"))
    )
    expected = [row for row in capped if row[1] == 4]
    assert collect_sample_keys(cap_per_month(april_df, {"yellow": CAP})) == expected
    assert (
        collect_sample_keys(cap_per_month(april_df, {"yellow": CAP}, seed=7))
        != expected
    )


def test_caps_of_zero_and_one(trips):
    sample = collect_sample_keys(cap_per_month(trips, {"yellow": 0, "green": 1}))
    assert [row[:2] for row in sample] == [("green", month) for month in MONTH_SIZES]


def test_written_sample_preserves_source_rows(
    spark, awkward_dir, awkward_table, tmp_path
):
    caps = {"yellow": 20, "green": 1000}
    sample = write_training_table(
        open_trip_data(spark, awkward_dir), str(tmp_path), caps
    )
    assert sample.exceptAll(awkward_table).count() == 0

    summary_df = sampled_monthly_summary(awkward_table, sample)
    assert_same_rows(
        summary_df.select(summary_df.columns[:6]), monthly_summary(awkward_table)
    )
    for row in summary_df.collect():
        assert row.sample_trips == min(row.trips, caps[row.taxi_type])
        if row.sample_trips == row.trips:
            assert row[6:] == pytest.approx(row[2:6])


def test_display_sample_is_numbered_and_independent_of_partitioning(awkward_table):
    sample = sample_rows(awkward_table)
    numbers = sorted(
        tuple(row) for row in sample.select("sample_no", "in_preview").collect()
    )
    assert numbers == [(number, number <= 20) for number in range(1, 501)]
    assert sample.drop("sample_no", "in_preview").exceptAll(awkward_table).count() == 0
    assert_same_rows(sample_rows(awkward_table.repartition(7)), sample)
    assert sample_rows(awkward_table.limit(3)).count() == 3


def test_display_sample_is_not_biased_toward_capped_months(trips):
    capped_df = cap_per_month(
        trips.where("pickup_month IN (2, 4)"), {"yellow": CAP, "green": CAP}
    )
    assert sample_rows(capped_df).where("pickup_month = 4").count() == pytest.approx(
        250, abs=60
    )
