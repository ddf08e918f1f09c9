"""Readers for the zone lookup table and the zone shapes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.sources.conform import conform_to_schema, require_columns, require_input
from tipmeter.sources.csv_tables import read_csv_header, read_csv
from tipmeter.sources.geojson import read_geojson
from tipmeter.sources.parts import read_parquet

# Placeholder values that the lookup table uses for a missing name.
MISSING_NAME_MARKERS = ("", "N/A")


def _null_if_missing(column: str) -> Column:
    return F.when(~F.col(column).isin(*MISSING_NAME_MARKERS), F.col(column)).alias(
        column
    )


def _normalize_lookup(df: DataFrame) -> DataFrame:
    name_columns = map(_null_if_missing, ("borough", "zone", "service_zone"))
    return df.select(F.col("locationid").alias("location_id"), *name_columns)


def read_lookup_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from Parquet as `location_id, borough, zone, service_zone`."""
    return _normalize_lookup(read_parquet(spark, path, schemas.ZONE_LOOKUP))


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from CSV, matching columns by header name regardless of case or order."""
    require_input(spark, path)
    header = read_csv_header(spark, path)
    require_columns(header, schemas.ZONE_LOOKUP.names, path)
    expected_types = {field.name: field.dataType for field in schemas.ZONE_LOOKUP}
    csv_types = {
        name: expected_types.get(name.lower(), schemas.STRING) for name in header
    }
    df = read_csv(spark, path, schemas.struct(**csv_types))
    return _normalize_lookup(conform_to_schema(df, schemas.ZONE_LOOKUP, path))


def read_shape_table(spark: SparkSession, path: str) -> DataFrame:
    """Read zone features from Parquet, which is splittable and so suits large collections."""
    return read_parquet(spark, path, schemas.ZONE_SHAPES)


def read_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Read zone features from Parquet if the path ends in `.parquet`, otherwise from GeoJSON."""
    is_parquet = path.rstrip("/").endswith(".parquet")
    return read_shape_table(spark, path) if is_parquet else read_geojson(spark, path)
