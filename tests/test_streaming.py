"""Test that streaming output matches batch output across restarts and micro-batch replays."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import builders
from tests.comparison import assert_same_rows
from tipmeter import schemas
from tipmeter.config import SERVICES, YELLOW
from tipmeter.errors import InputError
from tipmeter.operators.holdout import temporal_holdout
from tipmeter.operators.summaries import zone_summary
from tipmeter.queries import inputs
from tipmeter.sources.trip_data import open_trip_data
from tipmeter.streaming import requests, trips
from tipmeter.streaming.sinks import DerivedTable
from tipmeter.streaming.sources import (
    pin_months,
    read_request_stream,
    read_trip_streams,
)


def split_into_batches(rows: list[dict]) -> list[list[dict]]:
    shuffled = random.Random(1).sample(rows, len(rows))
    return [shuffled[::2], shuffled[1::2]]


def uncommit_first_batch(output_dir: Path) -> None:
    """Clear the checkpoint's commit log to simulate a crash just after the batch was written."""
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()


def get_state_operators(output_dir: Path) -> list[str]:
    metadata_files = (output_dir / "progress" / "state").glob("*/_metadata/metadata")
    records = (json.loads(file.read_text().splitlines()[-1]) for file in metadata_files)
    return sorted(record["operatorInfo"]["operatorName"] for record in records)


@pytest.fixture
def stream_trips(spark, awkward_dir, tmp_path):
    def run(job):
        data = open_trip_data(spark, awkward_dir)
        landing = tmp_path / "in"
        out = tmp_path / "out"
        all_trips = builders.add_row_numbers(builders.make_edge_case_trips(), "trip_id")
        for batch_id, rows in enumerate(split_into_batches(all_trips)):
            for service in SERVICES:
                (landing / service.name).mkdir(parents=True, exist_ok=True)
                file = landing / service.name / f"{batch_id}.parquet"
                pq.write_table(builders.to_source_table(rows, service), file)
            if batch_id:
                uncommit_first_batch(out)
            stream = read_trip_streams(spark, str(landing), data.files)
            result_df = job(stream, data.lookup, str(out)).catch_up()
        return result_df

    return run


@pytest.fixture
def stream_requests(spark, awkward_dir, tmp_path):
    def run(job):
        options_df = inputs.options(spark, awkward_dir)
        landing, out = tmp_path / "in", tmp_path / "out"
        landing.mkdir()
        for batch_id, rows in enumerate(
            split_into_batches(builders.make_edge_case_requests())
        ):
            pq.write_table(
                builders.make_arrow_table(rows, schemas.REQUESTS),
                landing / f"{batch_id}.parquet",
            )
            if batch_id:
                uncommit_first_batch(out)
            result_df = job(
                read_request_stream(spark, str(landing)), options_df, str(out)
            ).catch_up()
        return result_df

    return run


def test_model_table_matches_batch(stream_trips, awkward_table, tmp_path):
    assert_same_rows(stream_trips(trips.live_model_table), awkward_table)
    assert (tmp_path / "out/table/taxi_type=green/pickup_month=13").is_dir()


def test_zone_summary_matches_batch(stream_trips, awkward_table):
    expected_df = zone_summary(awkward_table).drop("zone_rank")
    assert_same_rows(stream_trips(trips.live_zone_summary), expected_df)


def test_hourly_windows_include_late_data_and_outlier_timestamps(
    spark, stream_trips, awkward_dir
):
    pickups = inputs.load_pickups(spark, awkward_dir).toPandas()
    hourly_groups = pickups.groupby(
        ["taxi_type", "pickup_borough", pickups.pickup_datetime.dt.floor("h")]
    )
    expected = {
        key: (len(group), pytest.approx(group.tip_given.mean()))
        for key, group in hourly_groups
    }
    rows = stream_trips(trips.live_hourly_windows).collect()
    assert len(rows) == len(expected)
    assert {row[:3]: (row.trips, row.tip_rate) for row in rows} == expected


def test_derived_table_exposes_only_committed_batches(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("the store is away")

    def append_input_and_open_table(start_id: int) -> DerivedTable:
        spark.range(start_id, start_id + 2, 1, 1).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        stream = spark.readStream.schema("id long").parquet(str(tmp_path / "in"))
        return DerivedTable(
            stream, str(tmp_path), lambda df: df.selectExpr("-id AS id")
        )

    table = append_input_and_open_table(1)
    assert table.read().collect() == []
    table.catch_up()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is away"
    ):
        patch.setattr("tipmeter.runtime.filesystem.write_text", fail_write)
        append_input_and_open_table(3).catch_up()
    assert (tmp_path / "table/batch=1").is_dir()
    assert sorted(row.id for row in table.read().collect()) == [-2, -1]
    assert sorted(row.id for row in table.catch_up().collect()) == [-4, -3, -2, -1]


@pytest.fixture
def catch_up(spark, awkward_dir, tmp_path):
    """Land a yellow file, stream it with the first N months listed, and return the months written."""
    data = open_trip_data(spark, awkward_dir)
    for service in SERVICES:
        (tmp_path / "in" / service.name).mkdir(parents=True)

    def run(source_table, max_listed_month: int, **options) -> list[int]:
        pq.write_table(source_table, tmp_path / "in/yellow/landed.parquet")
        files_df = data.files.where(f"pickup_month <= {max_listed_month}")
        stream = read_trip_streams(spark, str(tmp_path / "in"), files_df, **options)
        result_df = trips.live_model_table(
            stream, data.lookup, str(tmp_path / "out")
        ).catch_up()
        return sorted(row.pickup_month for row in result_df.collect())

    return run


def make_two_month_table():
    rows = [
        builders.make_trip(month=1),
        builders.make_trip(month=2),
        builders.make_trip(source_file="stray"),
    ]
    return builders.to_source_table(builders.add_row_numbers(rows, "trip_id"), YELLOW)


@pytest.mark.parametrize("column", ["payment_type", "source_file"])
def test_file_with_missing_column_is_rejected_until_fixed(catch_up, column):
    with pytest.raises(
        StreamingQueryException, match=f"landed.parquet lacks the column {column}"
    ):
        catch_up(make_two_month_table().drop_columns(column), 2)
    assert catch_up(make_two_month_table(), 2) == [1, 2]


def test_late_listed_month_is_written_exactly_once(catch_up):
    with pytest.raises(
        StreamingQueryException, match="2025-02.parquet has trips but is not"
    ):
        catch_up(make_two_month_table(), 1)
    assert catch_up(make_two_month_table(), 2) == [1, 2]


def test_final_listing_skips_unlisted_months(catch_up):
    assert catch_up(make_two_month_table(), 1, listing_is_final=True) == [1]


def test_pin_months_accepts_new_months_and_rejects_renumbering(
    spark, awkward_dir, tmp_path
):
    files_df = open_trip_data(spark, awkward_dir).files
    pin_months(files_df.where("pickup_month < 3"), str(tmp_path))
    assert pin_months(files_df, str(tmp_path)).count() == 26
    with pytest.raises(InputError, match="shifted the months"):
        pin_months(
            files_df.withColumn("pickup_month", files_df.pickup_month + 1),
            str(tmp_path),
        )


def test_micro_batch_rewrites_only_affected_month_partitions(
    spark, awkward_dir, tmp_path
):
    data = open_trip_data(spark, awkward_dir)
    for service in SERVICES:
        (tmp_path / service.name).mkdir()
    for month in range(2):
        pq.write_table(
            make_two_month_table().slice(month, 1), tmp_path / f"yellow/{month}.parquet"
        )
        stream = read_trip_streams(spark, str(tmp_path), data.files)
        result_df = trips.live_hourly_windows(
            stream, data.lookup, str(tmp_path)
        ).catch_up()
    assert sorted(row.window_start.month for row in result_df.collect()) == [1, 2]
    assert sorted(version.parent.name for version in tmp_path.glob("table/*/*")) == [
        "2025-1",
        "2025-2",
    ]
