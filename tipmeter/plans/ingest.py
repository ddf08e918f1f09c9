"""Jobs that write the raw trips, the rejected trips and the training table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import MONTH_KEY, SEED
from tipmeter.errors import ReconciliationError
from tipmeter.functions.cleaning import is_clean
from tipmeter.operators.model_table import clean_trips, training_rows
from tipmeter.operators.quality import rejected_trips
from tipmeter.operators.reshape import replace_nans_with_null
from tipmeter.operators.sampling import cap_per_month
from tipmeter.operators.spatial import with_spatial_features
from tipmeter.runtime.concurrency import run_concurrently
from tipmeter.sources.monthly_table import MonthlyTable
from tipmeter.sources.trip_data import TripData


def open_training_table(spark: SparkSession, folder: str) -> MonthlyTable:
    """Return a handle to the training table in an output folder."""
    return MonthlyTable(spark, f"{folder}/model_table", schemas.MODEL_TABLE)


def ingest_trips(data: TripData, folder: str) -> DataFrame:
    """Write all trips from the year's files, uncleaned, to `<folder>/trips`, and return them."""
    table = MonthlyTable(data.spark, f"{folder}/trips", schemas.INGESTED_TRIPS)
    return table.replace(replace_nans_with_null(data.trips))


def write_training_table(
    data: TripData,
    folder: str,
    sample_caps: Mapping[str, int] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Write the training table to `<folder>/model_table`, and return it.

    With `sample_caps`, each monthly file is randomly sampled down to at most its service's cap.
    """
    trips, lookup = run_concurrently(
        data.spark, lambda: clean_trips(data.trips), lambda: data.lookup
    )
    if sample_caps:
        # Sampling spreads months across tasks; rebalance so each doesn't write a file per month.
        trips = cap_per_month(trips, sample_caps, seed).hint(
            "rebalance", *map(F.col, MONTH_KEY)
        )
    return open_training_table(data.spark, folder).replace(training_rows(trips, lookup))


def write_spatial_table(
    training_df: DataFrame, outlines: DataFrame, folder: str
) -> DataFrame:
    """Add spatial features to a training table and write it to `<folder>/spatial_table`."""
    schema = schemas.struct(*schemas.MODEL_TABLE, *schemas.SPATIAL_FEATURES)
    table = MonthlyTable(training_df.sparkSession, f"{folder}/spatial_table", schema)
    return table.replace(with_spatial_features(training_df, outlines))


def quarantine_trips(data: TripData, folder: str) -> DataFrame:
    """Write the trips that fail cleaning to `<folder>/rejected_trips`, and return them.

    Raises `ReconciliationError` unless the rejected and clean row counts sum to the input count.
    """
    table = MonthlyTable(data.spark, f"{folder}/rejected_trips", schemas.REJECTED_TRIPS)
    rejected_df = table.replace(replace_nans_with_null(rejected_trips(data.trips)))
    input_count, clean_count = data.trips.agg(
        F.count("*"), F.count_if(is_clean())
    ).first()
    rejected_count = rejected_df.count()
    if clean_count + rejected_count != input_count:
        raise ReconciliationError(
            f"{clean_count} kept and {rejected_count} rejected of {input_count} trips"
        )
    return rejected_df
