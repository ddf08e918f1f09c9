"""Reports that build the raw, cleaned, sampled and incrementally updated trip tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipmeter.config import GREEN, SAMPLE_CAPS
from tipmeter.operators.reshape import replace_nans_with_null
from tipmeter.plans import ingest
from tipmeter.plans.change_log import write_change_log
from tipmeter.plans.incremental import ReissuableTable
from tipmeter.plans.settlement import settle_trips
from tipmeter.queries import inputs
from tipmeter.runtime.scratch import create_scratch_folder
from tipmeter.sources.trip_data import open_trip_data
from tipmeter.sources.trips import FIRST_EDITION, read_reissues


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both services' raw trips into one table, with common column names and file month."""
    return ingest.ingest_trips(
        open_trip_data(spark, data_dir), create_scratch_folder(spark, "trips")
    )


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table: cleaned card trips with features, zone names, targets and split."""
    return inputs.materialize_training_table(spark, data_dir)


def sampled_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table from a reproducible, exact-size sample of each monthly file."""
    data = open_trip_data(spark, data_dir)
    return ingest.write_training_table(
        data, create_scratch_folder(spark, "sample"), SAMPLE_CAPS
    )


def conform_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union original and reissued green trips under the standard schema, tagged by `origin`."""
    original_df = open_trip_data(spark, data_dir).service_rows(GREEN)
    original_df = original_df.withColumns(
        {"origin": F.lit("first"), "edition": F.lit(FIRST_EDITION)}
    )
    reissued_df = _read_green_reissues(spark, data_dir).withColumn(
        "origin", F.lit("reissue")
    )
    key_columns = ["origin", "trip_id", "source_file", "edition"]
    value_columns = original_df.drop("taxi_type", *key_columns).columns
    return replace_nans_with_null(
        original_df.unionByName(reissued_df).select(*key_columns, *value_columns)
    )


def replace_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summary after republished files have replaced their months in the table."""
    data = open_trip_data(spark, data_dir)
    table = ReissuableTable(spark, create_scratch_folder(spark, "reissues"))
    table.build(data)
    table.apply(data, _read_green_reissues(spark, data_dir))
    return table.summary()


def settle_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the settled trips and return each reversal with the trip it cancels."""
    return settle_trips(
        open_trip_data(spark, data_dir).trips,
        create_scratch_folder(spark, "settlement"),
    )


def reissue_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the log of trips inserted, deleted or updated by each green reissue."""
    original_df = open_trip_data(spark, data_dir).service_rows(GREEN)
    changes_df = write_change_log(
        original_df,
        _read_green_reissues(spark, data_dir),
        create_scratch_folder(spark, "changes"),
    )
    tip_columns = (
        F.col(side)["tip_amount"].alias(f"{side}_tip_amount") for side in ("old", "new")
    )
    return changes_df.select(
        "source_file",
        "edition",
        "change",
        "trip_id",
        "old_trip_id",
        *tip_columns,
        "changed_columns",
    )


def _read_green_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reissues(spark, f"{data_dir}/green_reissues.parquet", GREEN)
