"""Tests for streaming ingestion of part files with schema drift and of republished files."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import NAN, to_source_table, make_trip, write_tables
from tipmeter.cli import main
from tipmeter.config import GREEN, YELLOW
from tipmeter.sources.trip_data import open_trip_data
from tipmeter.streaming.deliveries import ConformedLandingZone, LatestDeliveryTable
from tipmeter.streaming.sources import read_trip_streams
from tipmeter.streaming.trips import live_model_table


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return open_trip_data(spark, write_tables(tmp_path_factory.mktemp("listing")))


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "the landing").mkdir()
    return tmp_path / "the landing"


def write_landing_file(
    landing,
    trip_id: int,
    month: int,
    edition: int | None = None,
    exclude=(),
    **overrides,
):
    """Write a single-trip part file, offsetting its mtime so files arrive in trip ID order."""
    table = to_source_table([make_trip("green", month, trip_id=trip_id)], GREEN)
    table = table.drop_columns([*exclude, *overrides])
    for name, value in (overrides | ({"edition": edition} if edition else {})).items():
        table = table.append_column(name, pa.array([value]))
    path = landing / f"{trip_id}.parquet"
    pq.write_table(table, path)
    os.utime(path, (path.stat().st_mtime + trip_id,) * 2)


def collect_by_trip_id(df) -> dict[int, tuple]:
    rows = df.select("trip_id", "pickup_month", "origin", "edition").collect()
    assert len(rows) == len({row.trip_id for row in rows})
    return {row.trip_id: row[1:] for row in rows}


@pytest.mark.parametrize("parts_per_batch", [2, 100])
def test_keeps_latest_delivery_regardless_of_batch_size(
    data, landing, tmp_path, parts_per_batch
):
    write_landing_file(landing, 1, 5)
    write_landing_file(landing, 2, 6)
    write_landing_file(landing, 3, 7)
    write_landing_file(landing, 4, 5, 3, ratecodeid=1.0, passenger_count="two")
    write_landing_file(landing, 5, 6, 2, fare_amount=NAN)
    write_landing_file(landing, 6, 5, 2)
    write_landing_file(landing, 7, 5, 3, ratecodeid=NAN, passenger_count=" 3 ")
    write_landing_file(landing, 8, 6)
    write_landing_file(landing, 9, 7, 9, source_file="stray")
    table = LatestDeliveryTable(
        str(landing), f"{tmp_path}/live", GREEN, data, False, parts_per_batch
    )
    df = table.catch_up()
    assert collect_by_trip_id(df) == {
        3: (7, "first", 1),
        4: (5, "reissue", 3),
        7: (5, "reissue", 3),
    }
    conformed_rows = (
        df.where("edition = 3").select("ratecode", "passenger_bucket").collect()
    )
    assert sorted(conformed_rows) == [("1", "Unknown"), ("99", "3")]
    editions_df = table.deliveries().select("pickup_month", "edition")
    assert dict(editions_df.collect()) == {5: 3, 6: 2, 7: 1}


def test_conformed_landing_zone_handles_schema_drift_for_downstream_streams(
    spark, data, landing, tmp_path
):
    conformed_dir = f"{tmp_path}/converted"
    ConformedLandingZone(spark, str(landing), conformed_dir, YELLOW)
    write_landing_file(landing, 1, 5)
    write_landing_file(landing, 2, 5, ratecodeid=5.0, vendorid=2**40)
    assert main(["convert", str(landing), conformed_dir, "--service", "green"]) == 0
    write_landing_file(landing, 3, 6, passenger_count="4")
    conformed_zone = ConformedLandingZone(spark, str(landing), conformed_dir, GREEN)
    conformed_zone.catch_up()
    conformed_zone._store([str(landing / "3.parquet")], 1)

    stream = read_trip_streams(spark, conformed_dir, data.files)
    df = live_model_table(stream, data.lookup, f"{tmp_path}/live").catch_up()
    actual = df.select("trip_id", "ratecode", "vendor_id", "passenger_bucket").collect()
    assert sorted(actual) == [
        (1, "1", "1", "1"),
        (2, "5", "-1", "1"),
        (3, "1", "1", "4"),
    ]
