"""Declared schemas for all datasets read from storage."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tipmeter.config import SERVICES, Service

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the base fields followed by the given nullable columns."""
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


TRIPS = struct(
    trip_id=LONG,
    source_file=STRING,
    vendorid=INT,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecodeid=INT,
    store_and_fwd_flag=STRING,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=INT,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
    airport_fee=DOUBLE,
    trip_type=INT,
    ehail_fee=DOUBLE,
)
TRIP_TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
SERVICE_EXTRA_COLUMNS = tuple(
    column for service in SERVICES for column in service.extra_columns
)

INGESTED_TRIPS = struct(
    *struct(taxi_type=STRING, trip_id=LONG, source_file=STRING, pickup_month=INT),
    *(field for field in TRIPS if field.name not in ("trip_id", "source_file")),
)

REJECTED_TRIPS = struct(*INGESTED_TRIPS, first_reason=STRING, reasons=ArrayType(STRING))

FILE_LISTING = struct(file_name=STRING, delivered_at=TIMESTAMP_NTZ)

ZONE_LOOKUP = struct(locationid=LONG, borough=STRING, zone=STRING, service_zone=STRING)

# Coordinates are kept as a JSON string because their nesting depth varies by geometry type.
ZONE_SHAPES = struct(
    feature_pos=LONG,
    properties=struct(zone=STRING),
    geometry=struct(type=STRING, coordinates=STRING),
)

FEATURE_COLUMNS = struct(
    pickup_hour=INT,
    pickup_weekday=INT,
    pickup_month=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    trip_duration_minutes=DOUBLE,
    vendor_id=STRING,
    passenger_bucket=STRING,
    ratecode=STRING,
    store_and_fwd_flag=STRING,
    pickup_borough=STRING,
    pickup_zone=STRING,
    dropoff_borough=STRING,
    dropoff_zone=STRING,
)

MODEL_TABLE = struct(
    *struct(taxi_type=STRING, trip_id=LONG),
    *FEATURE_COLUMNS,
    month_split=STRING,
    pulocationid=LONG,
    dolocationid=LONG,
    tip_amount=DOUBLE,
    tip_given=INT,
    log_tip_amount=DOUBLE,
)

SPATIAL_FEATURES = struct(
    pickup_neighbours=INT,
    dropoff_neighbours=INT,
    straight_miles=DOUBLE,
    detour_ratio=DOUBLE,
    border_crossings=INT,
)

REQUESTS = struct(
    *struct(request_id=LONG, requested_at=TIMESTAMP_NTZ, taxi_type=STRING),
    *(field for field in FEATURE_COLUMNS if not field.name.endswith("_borough")),
)

SCORES = struct(
    tip_probability=DOUBLE,
    predicted_log_tip=DOUBLE,
    conditional_tip=DOUBLE,
    expected_tip=DOUBLE,
)

TIP_MEASURES = struct(trips=LONG, tip_rate=DOUBLE, avg_tip_amount=DOUBLE)
ZONE_COLUMNS = struct(taxi_type=STRING, pickup_borough=STRING, pickup_zone=STRING)
MONTH_COLUMNS = struct(taxi_type=STRING, pickup_month=INT)
MONTHLY_FILES = struct(*MONTH_COLUMNS, source_file=STRING)

MONTHLY_SUMMARY = struct(*MONTH_COLUMNS, *TIP_MEASURES, avg_fare_amount=DOUBLE)
HOURLY_SUMMARY = struct(*struct(taxi_type=STRING, pickup_hour=INT), *TIP_MEASURES)
ZONE_SUMMARY = struct(*ZONE_COLUMNS, *TIP_MEASURES, zone_rank=INT)
ZONE_OPTIONS = struct(zone=STRING, borough=STRING, option_no=INT)
SAMPLE_ROWS = struct(*MODEL_TABLE, sample_no=INT, in_preview=BOOLEAN)

MODEL_QUALITY = struct(
    roc_auc=DOUBLE,
    precision_at_0_5=DOUBLE,
    recall_at_0_5=DOUBLE,
    f1_at_0_5=DOUBLE,
    rmse_log_tip=DOUBLE,
    mae_log_tip=DOUBLE,
)
METRICS = struct(
    *struct(samples_train_valid=LONG, samples_test=LONG, tip_rate_test=DOUBLE),
    *MODEL_QUALITY,
)


def service_trips(service: Service) -> StructType:
    """Return a service's raw trip schema, with its own timestamp names and extra columns."""
    excluded_columns = set(SERVICE_EXTRA_COLUMNS) - set(service.extra_columns)
    prefixed_names = {name: service.time_prefix + name for name in TRIP_TIME_COLUMNS}
    return StructType(
        [
            StructField(prefixed_names.get(field.name, field.name), field.dataType)
            for field in TRIPS
            if field.name not in excluded_columns
        ]
    )
