"""Data quality reports on the source files: ingested files, rejected rows and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tipmeter.operators import quality
from tipmeter.operators.model_table import clean_trips
from tipmeter.plans.ingest import quarantine_trips
from tipmeter.queries import inputs
from tipmeter.runtime.scratch import create_scratch_folder
from tipmeter.sources.trip_data import open_trip_data


def file_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source file with its month, split, row count and whether it is ingested."""
    data = open_trip_data(spark, data_dir)
    return quality.file_inventory(data.listing, data.files, data.delivered_rows)


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined raw trips with the cleaning rules that each one violates."""
    quarantined_df = quarantine_trips(
        open_trip_data(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )
    trip_columns = ("taxi_type", "trip_id", "source_file", "pickup_month")
    return quarantined_df.select(*trip_columns, "first_reason", "reasons")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips remaining after each cleaning rule, per monthly file."""
    data = open_trip_data(spark, data_dir)
    return quality.cleaning_funnel(data.trips, data.files)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's numeric input columns before cleaning, to detect bad deliveries."""
    return quality.column_profile(open_trip_data(spark, data_dir).trips)


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip dates with each file's month to find late-arriving rows and bad timestamps."""
    return quality.misfiled_trips(inputs.trips(spark, data_dir))


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location IDs with no complete name in the zone lookup, with their trip counts."""
    data = open_trip_data(spark, data_dir)
    return quality.unmatched_locations(clean_trips(data.trips), data.lookup)


def card_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all trips covered by the card-only analysis, per pickup zone."""
    data = open_trip_data(spark, data_dir)
    return quality.card_coverage(data.trips, data.lookup)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, row and zone counts per service, as used in the dataset notes."""
    data = open_trip_data(spark, data_dir)
    return quality.dataset_profile(
        quality.cleaning_funnel(data.trips, data.files), data.lookup
    )
