"""Read and write CSV files so that string values round-trip unchanged.

Spark's CSV reader causes two exceptions: empty strings are read back as null, and NUL characters
are dropped from values that require quoting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting, which other tools expect. By default, Spark escapes with a backslash and
# trims whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV part files, each with a header, overwriting any existing output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV whose header matches `schema`, failing on any malformed row."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)
