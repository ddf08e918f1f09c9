"""Load Parquet part files with mixed schemas, quarantining those that lack required columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tipmeter import schemas
from tipmeter.config import Service
from tipmeter.errors import ReconciliationError
from tipmeter.operators.joins import join_lookup
from tipmeter.operators.reshape import union_all, replace_nans_with_null
from tipmeter.runtime.concurrency import run_concurrently
from tipmeter.runtime.scratch import create_literal_df, materialize, write_and_reload
from tipmeter.schemas import INT, STRING
from tipmeter.sources.conform import conform_to_schema, require_input
from tipmeter.sources.parts import PartInventory, open_parts

# Columns that identify a delivery. `origin` and `edition` are optional in a part file.
DELIVERY_KEY = ("origin", "source_file", "edition")

_COLUMN_NAMES_TYPE = ArrayType(STRING)
_SCHEMA_ISSUE_COLUMNS = ("missing_columns", "drifted_columns")
_REJECTED_LAYOUTS_SCHEMA = schemas.struct(
    layout=STRING, missing_columns=_COLUMN_NAMES_TYPE
)


def load_mixed_parts(
    spark: SparkSession, parts_folder: str, output_folder: str, service: Service
) -> DataFrame:
    """Load all Parquet part files under a folder and return a load report per delivery.

    Parts with all of the service's columns are cast to the target schema and written to
    `accepted_trips` in the output folder. The rest are listed in `quarantined_parts` with their
    missing columns; an all-null column does not count as missing. Raises `ReconciliationError`
    if the accepted and rejected row counts do not add up to the input row count.
    """
    require_input(spark, parts_folder)
    target_schema = schemas.service_trips(service)
    with open_parts(spark, [parts_folder], nested=True) as parts:
        write_and_reload(
            _get_rejected_parts(parts, target_schema),
            f"{output_folder}/quarantined_parts",
        )
        input_count = parts.footers.agg(F.sum("row_count")).first()[0] or 0
    scans = [layout.scan for layout in parts.layouts.values()]
    empty_df = create_literal_df(spark, [], target_schema)
    trips_df = union_all(
        _conform_with_schema_issues(scan, target_schema) for scan in scans or [empty_df]
    )

    # The schema issue columns are literals in each scan, so this filter prunes rejected parts.
    is_complete = F.size("missing_columns") == 0
    accepted_df = trips_df.where(is_complete).drop(*_SCHEMA_ISSUE_COLUMNS)
    counts_df = trips_df.groupBy(*DELIVERY_KEY, *_SCHEMA_ISSUE_COLUMNS).agg(
        F.count("*").alias("raw_rows")
    )
    stored_df, raw_counts_df = run_concurrently(
        spark,
        lambda: write_and_reload(
            replace_nans_with_null(accepted_df), f"{output_folder}/accepted_trips"
        ),
        lambda: materialize(counts_df, "delivery-counts"),
    )
    stored_count = stored_df.count()
    rejected_count = (
        raw_counts_df.where(~is_complete).agg(F.sum("raw_rows")).first()[0] or 0
    )
    if stored_count + rejected_count != input_count:
        raise ReconciliationError(
            f"{stored_count} stored and {rejected_count} refused of {input_count} rows"
        )
    return _build_delivery_report(raw_counts_df, stored_df)


def _find_schema_issues(
    source_schema: StructType, target_schema: StructType
) -> dict[str, list[str]]:
    source_types = {field.name.lower(): field.dataType for field in source_schema}
    common_fields = [field for field in target_schema if field.name in source_types]
    return {
        "missing_columns": sorted(target_schema.names - source_types.keys()),
        "drifted_columns": sorted(
            f.name for f in common_fields if source_types[f.name] != f.dataType
        ),
    }


def _conform_with_schema_issues(
    scan: DataFrame, target_schema: StructType
) -> DataFrame:
    """Cast one layout's rows to the target schema and add the schema issue columns."""
    schema = schemas.struct(*target_schema, origin=STRING, edition=INT)
    issues = _find_schema_issues(scan.schema, target_schema).items()
    df = conform_to_schema(scan, schema, "", schema.names)
    return df.withColumns(
        {name: F.lit(columns).cast(_COLUMN_NAMES_TYPE) for name, columns in issues}
    )


def _get_rejected_parts(parts: PartInventory, target_schema: StructType) -> DataFrame:
    """Return one row per rejected part, using Parquet footers because scans omit empty parts."""
    rejected_layouts = [
        {"layout": name, "missing_columns": missing}
        for name, layout in parts.layouts.items()
        if (
            missing := _find_schema_issues(layout.scan.schema, target_schema)[
                "missing_columns"
            ]
        )
    ]
    rejected_df = create_literal_df(
        parts.footers.sparkSession, rejected_layouts, _REJECTED_LAYOUTS_SCHEMA
    )
    path = F.url_decode(F.replace("part", F.lit("+"), F.lit("%2B")))
    return join_lookup(parts.footers, rejected_df, ["layout"], "inner").select(
        path.alias("part"), "missing_columns", F.col("row_count").alias("raw_rows")
    )


def _build_delivery_report(raw_counts_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each delivery's status, schema issues across all parts, and raw and stored counts."""
    metrics = {
        "stored_rows": F.count("*"),
        "known_ratecodes": F.count("ratecodeid"),
        "known_passengers": F.count("passenger_count"),
        "tipped_rows": F.count_if(F.col("tip_amount") > 0),
    }
    metrics_df = stored_df.groupBy(*DELIVERY_KEY).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )

    def merge_issues(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column)))).alias(
            column
        )

    count_columns = ["raw_rows", *metrics]
    status = (
        F.when(F.size("missing_columns") > 0, "refused")
        .when(F.size("drifted_columns") > 0, "converted")
        .otherwise("standard")
    )
    return (
        union_all([raw_counts_df, metrics_df])
        .groupBy(*DELIVERY_KEY)
        .agg(
            *map(merge_issues, _SCHEMA_ISSUE_COLUMNS),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .select(
            *DELIVERY_KEY,
            status.alias("status"),
            *_SCHEMA_ISSUE_COLUMNS,
            *count_columns,
        )
        .fillna(0, count_columns)
    )
