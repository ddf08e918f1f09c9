"""Tests for crash recovery, idempotency and out-of-order input in incremental jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import file_name, make_reissued_trip, make_trip, write_tables
from tests.comparison import assert_same_rows
from tipmeter.config import GREEN, ZONE_KEY
from tipmeter.errors import InputError
from tipmeter.functions.measures import tip_measures
from tipmeter.operators.summaries import monthly_summary
from tipmeter.plans.incremental import (
    IncrementalZoneSummary,
    ReissuableTable,
    ResumableBuild,
)
from tipmeter.runtime import filesystem
from tipmeter.sources.trip_data import open_trip_data
from tipmeter.sources.trips import read_reissues


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_before_commit(run_job) -> None:
    """Run a job and simulate a crash after it writes its output but before it commits."""

    def raise_crash(*_):
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "write_text", raise_crash)
        run_job()


def snapshot_parquet_files(folder: Path) -> set[tuple[Path, int]]:
    return {(path, path.stat().st_mtime_ns) for path in folder.rglob("*.parquet")}


def test_resumed_build_skips_committed_files(
    spark, awkward_dir, awkward_table, tmp_path
):
    data = open_trip_data(spark, awkward_dir)
    ResumableBuild(spark, str(tmp_path)).run(data, through_month=6)
    committed_files = snapshot_parquet_files(tmp_path / "model_table")
    crash_before_commit(
        lambda: ResumableBuild(spark, str(tmp_path)).run(data, through_month=7)
    )

    job = ResumableBuild(spark, str(tmp_path))
    job.run(data, files_per_step=10)
    assert committed_files <= snapshot_parquet_files(tmp_path / "model_table")
    assert_same_rows(job.table.read(), awkward_table)
    report = job.report().collect()
    assert len(report) == 26
    assert all(row.finished_in_run == 1 + (row.pickup_month > 6) for row in report)
    assert {row.trips for row in report if row.pickup_month == 4} == {0}

    files_before_rerun = snapshot_parquet_files(tmp_path)
    job.run(data)
    assert snapshot_parquet_files(tmp_path) == files_before_rerun


def test_files_are_rebuilt_when_listing_position_changes(spark, tmp_path):
    trips = [make_trip(month=month, fare_amount=float(month)) for month in (1, 3)]
    job = ResumableBuild(spark, str(tmp_path / "out"))

    def build_with_months(*months: int) -> list[tuple]:
        names = [file_name("yellow", month) for month in months]
        job.run(
            open_trip_data(
                spark, write_tables(tmp_path / str(sum(months)), trips, names)
            )
        )
        return sorted(
            map(tuple, job.table.read().select("pickup_month", "fare_amount").collect())
        )

    assert build_with_months(1, 3) == [(1, 1.0), (2, 3.0)]
    assert build_with_months(1, 2, 3) == [(1, 1.0), (3, 3.0)]
    assert build_with_months(3) == [(1, 3.0)]


def test_applying_editions_is_order_independent_and_idempotent(spark, tmp_path):
    editions = [
        make_reissued_trip(1, 2, tip_amount=20.0),
        make_reissued_trip(1, 3, tip_amount=30.0),
        make_reissued_trip(2, 2, payment_type=2),
        make_reissued_trip(4, 2, tip_amount=40.0),
    ]
    originals = [make_trip("green", month) for month in (1, 1, 2, 3)] + [
        make_trip("yellow", 1)
    ]
    data = open_trip_data(
        spark, write_tables(tmp_path / "data", originals, reissues=editions)
    )
    reissues = read_reissues(spark, f"{data.folder}/green_reissues.parquet", GREEN)
    output_dir = tmp_path / "out"
    job = ReissuableTable(spark, str(output_dir))
    job.build(data)
    unaffected_files = snapshot_parquet_files(
        output_dir / "model_table/taxi_type=green/pickup_month=3"
    )

    job.apply(data, reissues.where("edition = 3"))
    crash_before_commit(lambda: job.apply(data, reissues.where("edition = 2")))
    job.apply(data, reissues.where("edition = 2"))
    assert sorted(
        (*row[:4], row.avg_tip_amount) for row in job.summary().collect()
    ) == [
        ("green", 1, 3, 1, 30.0),
        ("green", 3, 1, 1, 2.0),
        ("green", 4, 2, 1, 40.0),
        ("yellow", 1, 1, 1, 2.0),
    ]
    assert_same_rows(job.summary().drop("edition"), monthly_summary(job.table.read()))
    assert unaffected_files and unaffected_files <= snapshot_parquet_files(output_dir)

    files_before_rerun = snapshot_parquet_files(output_dir)
    job.apply(data, reissues)
    assert snapshot_parquet_files(output_dir) == files_before_rerun


def test_merge_counts_each_file_exactly_once(
    spark, awkward_dir, awkward_table, tmp_path
):
    data = open_trip_data(spark, awkward_dir)
    job = IncrementalZoneSummary(spark, str(tmp_path))
    job.merge(data, data.files.where("pickup_month % 3 = 0"))
    before_crash = job.read().toArrow()
    crash_before_commit(lambda: job.merge(data))
    assert_same_rows(job.read(), before_crash)

    job.merge(data, files_per_step=10)
    expected_df = (
        awkward_table.join(data.files, ["taxi_type", "pickup_month"])
        .groupBy(*ZONE_KEY)
        .agg(
            *tip_measures(),
            F.count_distinct("source_file").alias("file_count"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )
    assert_same_rows(job.read(), expected_df)


def test_reissue_after_late_arriving_file_preserves_other_months(spark, tmp_path):
    trips = [
        make_trip("green", month, fare_amount=float(month)) for month in range(1, 7)
    ]

    def make_trip_data(*months: int):
        names = [file_name("green", month) for month in months]
        folder = tmp_path / str(len(months))
        edition = [make_reissued_trip(5, 2, fare_amount=55.0)]
        return open_trip_data(
            spark, write_tables(folder, trips, names, reissues=edition)
        )

    def read_fares() -> list[float]:
        return [
            row.fare_amount
            for row in job.table.read().orderBy("pickup_month").collect()
        ]

    job = ReissuableTable(spark, str(tmp_path / "out"))
    full_data = make_trip_data(1, 2, 3, 4, 5, 6)
    reissues = read_reissues(spark, f"{full_data.folder}/green_reissues.parquet", GREEN)
    job.build(make_trip_data(1, 3, 4, 5, 6))
    with pytest.raises(InputError, match="2025-03.parquet is stored as month 2"):
        job.apply(full_data, reissues)
    assert read_fares() == [1, 3, 4, 5, 6]
    job.build(full_data)
    job.apply(full_data, reissues)
    assert read_fares() == [1, 2, 3, 4, 55, 6]
