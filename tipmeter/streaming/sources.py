"""Streaming sources that read Parquet files from landing folders.

A batch with a missing required column or an unlisted monthly file fails before it commits. No data
is lost: once the file or the listing is fixed, a restart replays that batch.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipmeter import schemas
from tipmeter.config import SERVICES, YEAR
from tipmeter.operators.joins import join_lookup
from tipmeter.operators.reshape import union_all
from tipmeter.sources.conform import require_input
from tipmeter.sources.snapshots import Snapshots
from tipmeter.sources.trips import (
    OPTIONAL_COLUMNS,
    normalize_trip_columns,
    require_unchanged_months,
    parse_service_from_filename,
)
from tipmeter.streaming.absent_columns import is_column_missing, with_sentinel_defaults


def read_trip_streams(
    spark: SparkSession,
    landing_path: str,
    files: DataFrame,
    files_per_batch: int | None = None,
    year: int = YEAR,
    listing_is_final: bool = False,
) -> DataFrame:
    """Stream raw trips from `<landing_path>/<service>` and add their `pickup_month`.

    Months are assigned by `assign_pickup_months`. Files must have the standard column types; run
    a folder with schema drift through a `ConformedLandingZone` first.
    """
    streams = []
    for service in SERVICES:
        folder = f"{landing_path}/{service.name}"
        schema = schemas.service_trips(service)
        df = _read_file_stream(spark, folder, schema, files_per_batch, OPTIONAL_COLUMNS)
        streams.append(normalize_trip_columns(df, service))
    return assign_pickup_months(union_all(streams), files, year, listing_is_final)


def assign_pickup_months(
    df: DataFrame, files: DataFrame, year: int = YEAR, listing_is_final: bool = False
) -> DataFrame:
    """Add `pickup_month` to incoming trips.

    Months are looked up in the monthly `files` listing, never inferred from arrival order. Rows
    from unrecognized files are dropped. Rows from a monthly file that is not listed yet fail the
    batch until it is listed, unless `listing_is_final` is set, in which case they are dropped too.
    """
    months_df = files.select(*schemas.MONTHLY_FILES.names)
    trips_df = join_lookup(df, months_df, ["taxi_type", "source_file"])
    if not listing_is_final:
        unlisted_error = F.raise_error(
            F.concat("source_file", F.lit(" has trips but is not listed yet"))
        )
        fail_if_monthly = F.when(
            parse_service_from_filename(year) == F.col("taxi_type"), unlisted_error
        )
        trips_df = trips_df.withColumn(
            "pickup_month", F.coalesce("pickup_month", fail_if_monthly)
        )
    return trips_df.where(F.col("pickup_month").isNotNull())


def read_request_stream(
    spark: SparkSession, landing_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream prediction requests from a landing folder, including retries."""
    return _read_file_stream(spark, landing_path, schemas.REQUESTS, files_per_batch)


def pin_months(files: DataFrame, folder: str) -> DataFrame:
    """Snapshot this run's monthly file listing, failing if previously recorded months changed."""
    snapshots = Snapshots(
        files.sparkSession, f"{folder}/months", files=schemas.MONTHLY_FILES
    )
    require_unchanged_months(snapshots.read("files"), files)
    snapshots.commit(files=files)
    return snapshots.read("files")


def _read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None,
    optional: Collection[str] = (),
) -> DataFrame:
    require_input(spark, folder)
    required = [name for name in schema.names if name not in optional]
    reader = spark.readStream.schema(with_sentinel_defaults(schema, required))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(folder, recursiveFileLookup=True).where(
        _assert_required_columns(schema, required)
    )
    return df.select(*(F.col(name).alias(name, metadata={}) for name in schema.names))


def _assert_required_columns(schema: StructType, required: Collection[str]) -> Column:
    """Return a predicate that raises if a required column is missing and is otherwise true.

    Using `input_file_name` also prevents later filters from being pushed down past the check.
    """
    first_missing = F.coalesce(
        *(F.when(is_column_missing(schema[name]), name) for name in required)
    )
    message = F.concat(F.input_file_name(), F.lit(" lacks the column "), first_missing)
    return F.assert_true(first_missing.isNull(), message).isNull()
