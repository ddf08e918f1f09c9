"""Tests for reading both source layouts and reporting invalid inputs."""

import csv
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NAN,
    ZONES,
    to_source_table,
    file_name,
    make_df,
    shape,
    make_square_ring,
    make_trip,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tipmeter.config import GREEN, YELLOW
from tipmeter.errors import InputError
from tipmeter.plans.ingest import ingest_trips, write_training_table
from tipmeter.queries.sql import load_statement
from tipmeter.sources.csv_tables import read_csv, write_csv
from tipmeter.sources.trip_data import open_trip_data
from tipmeter.sources.zones import read_lookup_csv, read_shape_table

LOOKUP_HEADER = ("LocationID", "Borough", "Zone", "service_zone")
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def make_published_table(
    trips, service=YELLOW, **type_overrides: pa.DataType
) -> pa.Table:
    """Build a published monthly table: no IDs, mixed-case names and optional type overrides."""
    table = to_source_table(trips, service).drop_columns(["trip_id", "source_file"])
    table = table.cast(
        pa.schema((f.name, type_overrides.get(f.name, f.type)) for f in table.schema)
    )
    return table.rename_columns(
        {"vendorid": "VendorID", "pulocationid": "PULocationID"}
    )


def write_lookup(path: Path, rows, line_terminator: str = "\n") -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(rows)
    return str(path)


@pytest.fixture(scope="module")
def downloads(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("downloads") / "with space é"
    multipart_dir = data_dir / file_name("green", 1)
    multipart_dir.mkdir(parents=True)
    files = {
        file_name("yellow", 1): make_published_table([make_trip(), make_trip()]),
        file_name("yellow", 2): make_published_table([]),
        file_name("yellow", 4): make_published_table(
            [
                make_trip(
                    vendorid=2, passenger_count=3.0, pickup_datetime=DST_GAP_TIMESTAMP
                )
            ],
            vendorid=pa.float64(),
            passenger_count=pa.string(),
            pulocationid=pa.int32(),
            tpep_pickup_datetime=pa.timestamp("us", "UTC"),
        ).drop_columns(["airport_fee", "total_amount"]),
        file_name("yellow", 3) + ".tmp": make_published_table([make_trip()]),
        "yellow_tripdata_2024-12.parquet": make_published_table([make_trip()]),
        f"{multipart_dir.name}/part-0.parquet": make_published_table(
            [make_trip("green")], GREEN
        ),
        f"{multipart_dir.name}/part-1.parquet": make_published_table(
            [make_trip("green")], GREEN
        ),
    }
    for name, table in files.items():
        pq.write_table(table, data_dir / name)
    write_lookup(data_dir / "taxi_zone_lookup.csv", [LOOKUP_HEADER, *ZONES])
    return data_dir


def test_ingest_assigns_months_by_file_order_and_normalizes_types(
    spark, downloads, tmp_path
):
    rows = ingest_trips(open_trip_data(spark, str(downloads)), str(tmp_path)).collect()
    months = sorted((row.taxi_type, row.pickup_month) for row in rows)
    assert months == [("green", 1)] * 2 + [("yellow", 1)] * 2 + [("yellow", 3)]
    assert len({(row.taxi_type, row.trip_id) for row in rows}) == len(rows)

    (drifted,) = [row for row in rows if row.source_file == file_name("yellow", 4)]
    assert (drifted.vendorid, drifted.passenger_count, drifted.total_amount) == (
        2,
        3.0,
        None,
    )
    assert drifted.pickup_datetime == DST_GAP_TIMESTAMP


def test_file_subset_scans_only_selected_files_and_preserves_ids(spark, downloads):
    data = open_trip_data(spark, str(downloads))
    name = file_name("yellow", 4)
    subset_df = data.trips_of([name])
    scanned = [
        path.rpartition("/")[2]
        for path in subset_df.inputFiles()
        if "_tripdata_" in path
    ]
    assert scanned == [name]
    assert_same_rows(subset_df, data.trips.where(data.trips.source_file == name))


def test_year_is_configurable(spark, downloads, tmp_path):
    result_df = write_training_table(
        open_trip_data(spark, str(downloads), 2024), str(tmp_path)
    )
    assert [(row.pickup_month, row.pickup_zone) for row in result_df.collect()] == [
        (1, "Old Mill")
    ]


def test_rerun_overwrites_output_table(spark, tmp_path):
    for run, months in enumerate([(1, 2), (3,)]):
        data_dir = write_tables(
            tmp_path / f"data{run}", [make_trip(month=month) for month in months]
        )
        result_df = ingest_trips(open_trip_data(spark, data_dir), str(tmp_path / "out"))
    assert [row.pickup_month for row in result_df.collect()] == [3]


def test_missing_column_error_includes_file_name(spark, tmp_path):
    pq.write_table(
        make_published_table([make_trip()]), tmp_path / file_name("yellow", 1)
    )
    incomplete = make_published_table([make_trip()]).drop_columns("tip_amount")
    pq.write_table(incomplete, tmp_path / file_name("yellow", 2))
    with pytest.raises(
        InputError, match=r"2025-02.parquet lacks the column\(s\) tip_amount"
    ):
        open_trip_data(spark, str(tmp_path)).trips.count()


@pytest.fixture(params=["tables", "published files"])
def read_parts(request, spark, tmp_path):
    """Write yellow trips as three part files, transforming the last one, and read them back."""

    def write_and_read(transform) -> list:
        data_dir = tmp_path / "with space é"
        part = make_published_table([make_trip(ratecodeid=5, tip_amount=NAN)])
        parts_dir = data_dir / file_name("yellow", 1)
        if request.param == "tables":
            part = to_source_table(
                [make_trip(ratecodeid=5, tip_amount=NAN, trip_id=1)], YELLOW
            )
            parts_dir = data_dir / "yellow_trips.parquet"
        parts_dir.mkdir(parents=True)
        for i, table in enumerate([part, part, transform(part)]):
            pq.write_table(table, parts_dir / f"part-{i}.parquet")
        return open_trip_data(spark, str(data_dir)).service_rows(YELLOW).collect()

    return write_and_read


@pytest.mark.parametrize("column", ["tip_amount", "tpep_pickup_datetime"])
def test_missing_column_in_later_part_file_raises_with_file_name(read_parts, column):
    with pytest.raises(
        InputError, match=rf"part-2.parquet lacks the column\(s\) {column}"
    ):
        read_parts(lambda part: part.drop_columns(column))


def test_type_drift_in_later_part_file_is_coerced(read_parts):
    def apply_schema_drift(part: pa.Table) -> pa.Table:
        return part.drop_columns(["ratecodeid", "airport_fee"]).append_column(
            "RatecodeID", [[4.0]]
        )

    assert sorted(row.ratecodeid for row in read_parts(apply_schema_drift)) == [4, 5, 5]


def test_missing_inputs_are_reported(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        open_trip_data(spark, str(tmp_path / "nowhere"))
    with pytest.raises(InputError, match="neither trip tables nor monthly files"):
        open_trip_data(spark, str(tmp_path)).trips.count()

    incomplete = to_source_table([], YELLOW).drop_columns("fare_amount")
    pq.write_table(incomplete, tmp_path / "yellow_trips.parquet")
    data = open_trip_data(spark, str(tmp_path))
    with pytest.raises(InputError, match="fare_amount"):
        data.service_rows(YELLOW)
    with pytest.raises(InputError, match="green_trips.parquet does not exist"):
        data.service_rows(GREEN)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "a", "灯", "\ufeff"]
    texts = [
        None,
        *("".join(chars) for n in (1, 2, 3) for chars in product(alphabet, repeat=n)),
    ]
    df = make_df(
        spark, [{"first": text, "no": i, "last": text} for i, text in enumerate(texts)]
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


def test_csv_round_trip_loses_empty_strings_and_nul_characters(spark, tmp_path):
    df = make_df(
        spark, [{"no": i, "text": text} for i, text in enumerate(["", 'a\0"'])]
    )
    write_csv(df, str(tmp_path))
    rows = read_csv(spark, str(tmp_path), df.schema).orderBy("no").collect()
    assert [row.text for row in rows] == [None, 'a"']


def test_shape_reader_ignores_extra_properties(spark, tmp_path):
    feature = shape("Old Mill", [make_square_ring(0, 0)]) | {"feature_pos": 1}
    extended_feature = feature | {"properties": {"area": 2.5, "zone": "Old Mill"}}
    pq.write_table(
        pa.Table.from_pylist([extended_feature]), tmp_path / "shapes.parquet"
    )
    row = read_shape_table(spark, str(tmp_path / "shapes.parquet")).first()
    assert row.asDict(recursive=True) == feature


def test_lookup_csv_preserves_text_and_parses_null_markers(
    spark, tmp_path, awkward_dir
):
    reordered = [("extra", *reversed(row)) for row in (LOOKUP_HEADER, *ZONES)]
    lookup_df = read_lookup_csv(spark, write_lookup(tmp_path / "zones.csv", reordered))
    assert_same_rows(lookup_df, run_sql(load_statement("zone_names"), awkward_dir))


def test_lookup_csv_handles_bom_and_crlf(spark, tmp_path):
    header_with_bom = ("\ufeffLocationID", *LOOKUP_HEADER[1:])
    path = write_lookup(tmp_path / "zones.csv", [header_with_bom, *ZONES[:3]], "\r\n")
    assert [tuple(row) for row in read_lookup_csv(spark, path).collect()] == ZONES[:3]


def test_lookup_csv_with_missing_column_raises(spark, tmp_path):
    path = write_lookup(
        tmp_path / "zones.csv", [row[:3] for row in (LOOKUP_HEADER, *ZONES)]
    )
    with pytest.raises(InputError, match="service_zone"):
        read_lookup_csv(spark, path)
