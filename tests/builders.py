"""Builders for small test datasets. All trips, zones and requests are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tipmeter import schemas
from tipmeter.config import GREEN, SERVICES, Service

NAN = math.nan

ZONES = [
    (1, "Corvane", "Old Mill", "Inner"),
    (2, "Corvane", 'The "Kettle", Upper', "Inner"),
    (3, "Corvane", " Côte 灯籠 \\ ", "Inner"),
    (4, "Halverne", "Old Mill", "Outer"),
    (5, "Halverne", "Two\r\nLines\n", "Outer"),
    (6, "Corvane", "Old Mill", "Inner"),
    (7, "N/A", "Beyond", "N/A"),
    (8, "Unknown", "", None),
    (9, None, None, ""),
    (10, "Corvane", "old mill", "Inner"),
    (11, "Corvane", "#Dropoffs Only", "Inner"),
]

_DRIFTED_TYPES = {
    "vendorid": schemas.LONG,
    "payment_type": schemas.LONG,
    "ratecodeid": schemas.DOUBLE,
    "trip_type": schemas.DOUBLE,
    "passenger_count": schemas.STRING,
}


def file_name(service: str, month: int) -> str:
    return f"{service}_tripdata_2025-{month:02d}.parquet"


def make_trip(
    service: str = "yellow", month: int = 1, minutes: float = 10, **overrides
) -> dict:
    """Build a valid, tipped raw trip with normalized column names and optional overrides."""
    pickup_time = overrides.get("pickup_datetime") or datetime(
        2025, min(month, 12), 6, 8
    )
    return {
        "taxi_type": service,
        "pickup_month": month,
        "source_file": file_name(service, month),
        "vendorid": 1,
        "pickup_datetime": pickup_time,
        "dropoff_datetime": pickup_time + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 13.0,
        **overrides,
    }


def make_request(request_id: int, **overrides) -> dict:
    """Build a request that passes form validation, with optional overrides."""
    return {
        "request_id": request_id,
        "requested_at": datetime(2026, 3, 1 + request_id % 3, 23, 30),
        "taxi_type": "yellow",
        "pickup_zone": "Old Mill",
        "dropoff_zone": "Old Mill",
        "pickup_hour": 18,
        "pickup_weekday": 4,
        "pickup_month": 6,
        "trip_distance": 3.4,
        "fare_amount": 18.0,
        "trip_duration_minutes": 16.0,
        "vendor_id": "1",
        "passenger_bucket": "1",
        "ratecode": "1",
        "store_and_fwd_flag": "N",
        **overrides,
    }


def make_square_ring(lon: float, lat: float, side: float = 1) -> list[list[float]]:
    """Build a closed square ring with its southwest corner at (`lon`, `lat`)."""
    return [
        [lon, lat],
        [lon + side, lat],
        [lon + side, lat + side],
        [lon, lat + side],
        [lon, lat],
    ]


def shape(zone: str | None, coordinates, geometry_type: str | None = "Polygon") -> dict:
    coords_json = (
        coordinates if isinstance(coordinates, str | None) else json.dumps(coordinates)
    )
    return {
        "properties": {"zone": zone},
        "geometry": {"type": geometry_type, "coordinates": coords_json},
    }


def add_row_numbers(rows: Iterable[dict], column: str) -> list[dict]:
    return [{column: row_number, **row} for row_number, row in enumerate(rows, start=1)]


def make_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | None = None
) -> DataFrame:
    table = (
        make_arrow_table(rows, schema) if schema else pa.Table.from_pylist(list(rows))
    )
    return spark.createDataFrame(table, schema)


def make_raw_trips_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return make_df(spark, add_row_numbers(trips, "trip_id"), schemas.INGESTED_TRIPS)


def make_shapes_df(spark: SparkSession, shapes: Iterable[dict]) -> DataFrame:
    return make_df(spark, add_row_numbers(shapes, "feature_pos"), schemas.ZONE_SHAPES)


def to_source_table(
    trips: Iterable[dict], service: Service, schema: StructType | None = None
) -> pa.Table:
    """Return one service's trips as an Arrow table with that service's source column names."""
    rows = [
        {
            **row,
            **{
                service.time_prefix + name: row[name]
                for name in schemas.TRIP_TIME_COLUMNS
            },
        }
        for row in trips
        if row["taxi_type"] == service.name
    ]
    return make_arrow_table(rows, schema or schemas.service_trips(service))


def write_tables(
    folder: Path,
    trips: Iterable[dict] = (),
    files: Iterable[str] | None = None,
    requests: Iterable[dict] = (),
    shapes: Iterable[dict] = (),
    reissues: Iterable[dict] = (),
    zones: Iterable[tuple] = tuple(ZONES),
) -> str:
    """Write one Parquet file per table. The file listing defaults to twelve files per service."""
    if files is None:
        files = [
            file_name(service.name, month)
            for service in SERVICES
            for month in range(1, 13)
        ]
    listing_rows = [
        {
            "file_name": name,
            "delivered_at": datetime(2026, 1, 1) + timedelta(days=i * 7 % 11),
        }
        for i, name in enumerate(files)
    ]
    green_types = {field.name: field.dataType for field in schemas.service_trips(GREEN)}
    drifted_schema = schemas.struct(
        **(green_types | _DRIFTED_TYPES), edition=schemas.INT
    )
    lookup_rows = [
        dict(zip(schemas.ZONE_LOOKUP.names, zone, strict=True)) for zone in zones
    ]
    trips = add_row_numbers(trips, "trip_id")
    tables = {
        **{
            f"{service.name}_trips": to_source_table(trips, service)
            for service in SERVICES
        },
        "green_reissues": to_source_table(
            add_row_numbers(reissues, "trip_id"), GREEN, drifted_schema
        ),
        "trip_files": make_arrow_table(listing_rows, schemas.FILE_LISTING),
        "zone_lookup": make_arrow_table(lookup_rows, schemas.ZONE_LOOKUP),
        "zone_shapes": make_arrow_table(
            add_row_numbers(shapes, "feature_pos"), schemas.ZONE_SHAPES
        ),
        "tip_requests": make_arrow_table(list(requests), schemas.REQUESTS),
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_reissued_trip(
    month: int, edition: int, passenger_count: str | None = "1", **overrides
) -> dict:
    return make_trip(
        "green", month, edition=edition, passenger_count=passenger_count, **overrides
    )


def make_learnable_trips(per_month: int = 150) -> list[dict]:
    """Generate a year of trips where tips scale with fare and are rare in zone 2 or rate code 5."""
    rng = random.Random(7)
    trips = []
    for service in SERVICES:
        for month in range(1, 13):
            for _ in range(per_month):
                zone = rng.choice([1, 1, 1, 2, 3, 5])
                rate_code = rng.choice([1, 1, 1, 5])
                fare = round(rng.uniform(4, 80), 2)
                tipped = rng.random() < (0.3 if zone == 2 or rate_code == 5 else 0.95)
                minutes = rng.uniform(3, 50)
                pickup_time = datetime(
                    2025, month, rng.randint(1, 4), rng.randrange(24)
                )
                trips.append(
                    make_trip(
                        service.name,
                        month,
                        minutes,
                        pickup_datetime=pickup_time,
                        pulocationid=zone,
                        dolocationid=rng.randint(1, 12),
                        ratecodeid=rate_code,
                        fare_amount=fare,
                        tip_amount=(
                            round(fare * rng.uniform(0.15, 0.25), 2) if tipped else 0.0
                        ),
                    )
                )
    return trips


def make_edge_case_trips(count: int = 1500) -> list[dict]:
    """Generate trips with edge-case values, duplicates and skew (a third are from one zone)."""
    rng = random.Random(11)
    edge_values = {
        "vendorid": [None, 2, -1, 7],
        "passenger_count": [None, NAN, -2.0, -0.0, 0.0, 0.5, 2.7, 6.0, 1e12],
        "trip_distance": [None, NAN, 0.0, -1.0, 1e6, 1e-9],
        "ratecodeid": [None, 99, 5],
        "store_and_fwd_flag": [None, "", "y", "N ", "Unknown"],
        "dolocationid": [None, 0, 8, 9, 11, 2**40],
        "payment_type": [None, 0, 2, 4],
        "fare_amount": [None, NAN, 0.0, -10.0, 0.01, 5e5],
        "tip_amount": [None, NAN, 0.0, -0.0, -3.0, 900.0],
        "total_amount": [None, NAN],
        "dropoff_datetime": [None],
        "minutes": [0, -5, 0.001, 180, 180.5, 1440],
        "pickup_datetime": [
            None,
            datetime(2025, 3, 9, 1, 50),
            datetime(2025, 3, 9, 2, 30),
            datetime(2025, 11, 2, 1, 30),
            datetime(2025, 10, 31, 23, 59, 59, 999999),
            datetime(1969, 12, 31, 23, 30),
            datetime(2031, 6, 15),
        ],
        "source_file": [
            "yellow_tripdata_2025-07.parquet.tmp",
            file_name("green", 2),
            "unlisted",
        ],
    }
    trips = []
    for _ in range(count):
        month = rng.choice([1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13])
        day, hour = rng.randint(1, 20), rng.randint(7, 9)
        base_values = {
            "pickup_datetime": datetime(2025, min(month, 12), day, hour),
            "pulocationid": rng.choice(
                [1] * 6 + [2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 77, None]
            ),
            "dolocationid": rng.randint(1, 5),
            "fare_amount": rng.randint(5, 30) * 1.0,
            "tip_amount": rng.choice(
                [0.0, 1.0, 2.35, 3.3, round(rng.uniform(1, 9), 2)]
            ),
        }
        overrides = {
            name: rng.choice(values)
            for name, values in edge_values.items()
            if rng.random() < 0.08
        }
        row = make_trip(
            rng.choice(["yellow", "yellow", "green"]),
            month,
            **(base_values | overrides),
        )
        trips += [row] * rng.choice([1, 1, 1, 1, 2])
    return trips


def make_edge_case_requests() -> list[dict]:
    edge_values = {
        "taxi_type": [None, "green", "Yellow", "green ", ""],
        "pickup_zone": [
            None,
            "",
            "Unknown",
            "Beyond",
            "old mill ",
            "#Dropoffs Only",
            "x" * 3000,
        ],
        "dropoff_zone": [None, "Unknown", ZONES[1][2], ZONES[2][2], ZONES[4][2]],
        "pickup_hour": [None, -1, 0, 8, 23, 24],
        "pickup_month": [0, 13],
        "trip_distance": [None, NAN, 0.1, 30.0, 30.01, -math.inf],
        "fare_amount": [NAN, 2.99, 120.0, math.inf],
        "vendor_id": [None, "", "-1"],
        "passenger_bucket": ["6", "6+"],
        "store_and_fwd_flag": ["y", "Unknown"],
    }
    cases = [{name: value} for name, values in edge_values.items() for value in values]
    cases += [
        {},
        dict.fromkeys(edge_values),
        {"pickup_zone": "Unknown", "pickup_hour": 8},
    ]
    requests = [
        make_request(request_id, **overrides)
        for request_id, overrides in enumerate(cases)
    ]
    return requests + requests[::3] + requests[:1] * 20


def make_edge_case_shapes() -> list[dict]:
    return [
        shape("Old Mill", [make_square_ring(9, 9)]),
        shape("Old Mill", [make_square_ring(0, 0, 4), make_square_ring(1, 1)]),
        shape("Old Mill", [1, 2], "Point"),
        shape(
            ZONES[1][2],
            [[make_square_ring(4, 0)], [make_square_ring(10, 10)]],
            "MultiPolygon",
        ),
        shape(ZONES[2][2], [[[5, 0, 100], [6, 0, 100], [5, 0, 100]]]),
        shape("old mill", [[[1, 1], [2], [3, 3]]]),
        shape("old mill", [make_square_ring(0, 0)], "polygon"),
        shape("Beyond", [[]]),
        shape("Beyond", [], "MultiPolygon"),
        shape("Beyond", [make_square_ring(0, 0)], "MultiPolygon"),
        # Deliberately truncated JSON (synthetic).
        shape("Beyond", "[[[1, 2], [3"),
        shape("", [make_square_ring(20, 20)]),
        shape(None, [make_square_ring(20, 20)]),
        shape("Unknown", None, None),
        {"properties": None, "geometry": None},
    ]


def write_edge_case_tables(folder: Path) -> str:
    monthly_files = [
        file_name(service.name, month) for service in SERVICES for month in range(1, 14)
    ]
    invalid_files = [
        "yellow_tripdata_2025-07.parquet.tmp",
        "Green_tripdata_2025-01.parquet",
        "notes.csv",
    ]
    passenger_counts = [
        "2",
        " 3 ",
        "2.",
        ".5",
        "+1e0",
        "two",
        "1,5",
        "6+",
        "nan",
        "",
        "2d",
        "٣",
        None,
    ]
    reissues = [
        *(
            make_reissued_trip(4, 2, raw_count, ratecodeid=5.9, trip_type=NAN)
            for raw_count in passenger_counts
        ),
        make_reissued_trip(5, 2, tip_amount=50.0),
        make_reissued_trip(5, 3, vendorid=2**40, ratecodeid=1e30),
        make_reissued_trip(5, 3, payment_type=2**32 + 1),
        make_reissued_trip(6, 2, fare_amount=NAN),
        make_reissued_trip(1, 9, source_file="unlisted"),
    ]
    return write_tables(
        folder,
        make_edge_case_trips(),
        invalid_files + monthly_files,
        make_edge_case_requests(),
        make_edge_case_shapes(),
        reissues,
    )
