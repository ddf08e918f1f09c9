"""Read each service's trip tables, normalize their columns and assign trips to months."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import SERVICE_NAMES, YEAR, Service
from tipmeter.errors import InputError
from tipmeter.operators.joins import join_lookup
from tipmeter.sources.parts import read_parquet

# Naming convention for a service's monthly files.
FILE_PREFIX = "{service}_tripdata_{year}-"
FILE_SUFFIX = ".parquet"

# No job uses these columns in a computation, so input without them is still valid.
OPTIONAL_COLUMNS = ("total_amount", *schemas.SERVICE_EXTRA_COLUMNS)

# Edition (version number) of a monthly file that has never been republished.
FIRST_EDITION = 1


def normalize_trip_columns(df: DataFrame, service: Service) -> DataFrame:
    """Rename a service's timestamp columns to their common names and add `taxi_type`."""
    column_mapping = {
        service.time_prefix + name: name for name in schemas.TRIP_TIME_COLUMNS
    }
    return df.withColumnsRenamed(column_mapping).withColumn(
        "taxi_type", F.lit(service.name)
    )


def read_trip_table(spark: SparkSession, path: str, service: Service) -> DataFrame:
    """Read a service's trip table, which must include a `source_file` column."""
    trips_df = read_parquet(
        spark, path, schemas.service_trips(service), OPTIONAL_COLUMNS
    )
    return normalize_trip_columns(trips_df, service)


def read_reissues(spark: SparkSession, path: str, service: Service) -> DataFrame:
    """Read a trip table of republished files, whose rows also carry their file's `edition`."""
    schema = schemas.struct(*schemas.service_trips(service), edition=schemas.INT)
    return normalize_trip_columns(
        read_parquet(spark, path, schema, OPTIONAL_COLUMNS), service
    )


def select_monthly_files(listing_df: DataFrame, year: int = YEAR) -> DataFrame:
    """Filter a folder listing to the year's trip files and assign each a month.

    The month is the file's rank by name within its service. It is not parsed from the file name
    or the trip dates, so an empty file still counts as a month and a missing file shifts all
    later months.
    """
    file_rank = F.row_number().over(
        Window.partitionBy("taxi_type").orderBy("source_file")
    )
    return (
        listing_df.withColumnRenamed("file_name", "source_file")
        .withColumn("taxi_type", parse_service_from_filename(year))
        .where(F.col("taxi_type").isNotNull())
        .withColumn("pickup_month", file_rank)
    )


def parse_service_from_filename(year: int = YEAR) -> Column:
    """Parse the service from `source_file`, or return null if it is not a monthly file of `year`."""
    file_name = F.col("source_file")
    service_matches = [
        F.when(
            file_name.startswith(FILE_PREFIX.format(service=service, year=year)),
            service,
        )
        for service in SERVICE_NAMES
    ]
    return F.when(file_name.endswith(FILE_SUFFIX), F.coalesce(*service_matches))


def is_late() -> Column:
    """Flag files from `select_monthly_files` that arrived after a file that sorts later by name."""
    descending_window = Window.partitionBy("taxi_type").orderBy(F.desc("source_file"))
    return F.min("delivered_at").over(descending_window) < F.col("delivered_at")


def require_unchanged_months(stored_files_df: DataFrame, files_df: DataFrame) -> None:
    """Raise `InputError` if a previously ingested file no longer maps to its stored month."""
    join_keys = ["taxi_type", "source_file", "pickup_month"]
    if (
        mismatch := stored_files_df.join(files_df, join_keys, "left_anti")
        .orderBy(*join_keys)
        .first()
    ):
        raise InputError(
            f"{mismatch.source_file} is stored as month {mismatch.pickup_month}, but a late or withdrawn "
            "file has shifted the months; build the table again"
        )


def with_file_month(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Keep only rows from the given monthly files and add each file's `pickup_month`."""
    file_months_df = files_df.select("taxi_type", "source_file", "pickup_month")
    return join_lookup(df, file_months_df, ["taxi_type", "source_file"], "inner")
