"""Read published monthly trip files, which have no trip IDs and are subject to schema drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import Service
from tipmeter.operators.joins import join_lookup
from tipmeter.operators.reshape import union_all
from tipmeter.runtime.concurrency import run_concurrently
from tipmeter.runtime.scratch import create_literal_df, materialize
from tipmeter.sources.conform import conform_to_schema
from tipmeter.sources.parts import scan_validated_layouts
from tipmeter.sources.trips import OPTIONAL_COLUMNS, normalize_trip_columns

# A trip ID bit-packs the file's month, the part index within the file and the row index within
# the part.
_MONTH_BITS, _PART_BITS, _ROW_BITS = 10, 20, 33


def read_monthly_files(
    spark: SparkSession, folder: str, month_by_file: Mapping[str, int], service: Service
) -> DataFrame:
    """Read a service's monthly files into a single DataFrame with normalized columns.

    A monthly file may also be a folder of Parquet part files. Parts with the same schema share a
    scan. `trip_id` is derived from the row's physical position, so it is stable across reads.
    """
    schema = schemas.service_trips(service)
    if not month_by_file:
        return normalize_trip_columns(create_literal_df(spark, [], schema), service)

    derived_or_optional = ("trip_id", "source_file", *OPTIONAL_COLUMNS)
    required = [column for column in schema.names if column not in derived_or_optional]
    scans, part_index_df = run_concurrently(
        spark,
        lambda: scan_validated_layouts(
            spark, [f"{folder}/{name}" for name in month_by_file], required
        ),
        lambda: _build_part_index(spark, folder, month_by_file),
    )
    conformed_dfs = (
        conform_to_schema(
            _with_source_file_and_trip_id(scan_df, part_index_df),
            schema,
            folder,
            OPTIONAL_COLUMNS,
        )
        for scan_df in scans
    )
    return normalize_trip_columns(union_all(conformed_dfs), service)


def _build_part_index(
    spark: SparkSession, folder: str, month_by_file: Mapping[str, int]
) -> DataFrame:
    """Build a lookup from each part file to its monthly source file and first trip ID."""
    parts_df = union_all(
        spark.read.load(f"{folder}/{name}", "binaryFile").select(
            F.col("_metadata.file_path").alias("part"),
            F.lit(name).alias("source_file"),
            F.lit(month).cast("long").alias("month"),
        )
        for name, month in month_by_file.items()
    )
    part_number = F.row_number().over(Window.partitionBy("month").orderBy("part")) - 1
    first_trip_id = F.when(
        (F.col("month") < 1 << _MONTH_BITS) & (part_number < 1 << _PART_BITS),
        F.shiftleft(F.shiftleft("month", _PART_BITS) + part_number, _ROW_BITS),
    ).otherwise(F.raise_error("Too many files or parts to number their trips"))
    part_index_df = parts_df.select(
        "part", "source_file", first_trip_id.alias("first_trip_id")
    )
    return materialize(part_index_df, "parts")


def _with_source_file_and_trip_id(
    scan_df: DataFrame, part_index_df: DataFrame
) -> DataFrame:
    """Add `source_file` and `trip_id`, failing the job if a row's part is not in the index."""
    position_columns = {
        "part": F.col("_metadata.file_path"),
        "trip_id": F.col("_metadata.row_index"),
    }
    unknown_part_error = F.raise_error(
        F.concat(F.lit("No monthly file has the part "), "part")
    )
    return join_lookup(
        scan_df.withColumns(position_columns).drop("source_file"),
        part_index_df,
        ["part"],
    ).withColumns(
        {
            "source_file": F.coalesce("source_file", unknown_part_error),
            "trip_id": F.col("first_trip_id") + F.col("trip_id"),
        }
    )
