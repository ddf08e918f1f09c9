"""Validate stored tables and conform them to their declared schemas."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tipmeter.errors import InputError
from tipmeter.functions.casts import coerce
from tipmeter.runtime import filesystem


def require_input(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise InputError(f"Input {path} does not exist")


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `InputError` listing all missing required columns, if there are any.

    A reader with an explicit schema would otherwise silently fill them with nulls.
    """
    present = {name.lower() for name in actual}
    missing = [name for name in required if name not in present]
    if missing:
        raise InputError(f"{source} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select exactly the columns in `schema`, matching names case-insensitively and casting types.

    Columns that already have the right type are not cast, which preserves predicate pushdown.
    Missing `optional` columns are filled with nulls.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    require_columns(
        source_fields, (name for name in schema.names if name not in optional), source
    )

    def conform_column(field: StructField):
        actual = source_fields.get(field.name)
        if actual is None:
            return F.lit(None).cast(field.dataType).alias(field.name)
        if (actual.name, actual.dataType) == (field.name, field.dataType):
            return field.name
        return coerce(F.col(actual.name), actual.dataType, field.dataType).alias(
            field.name
        )

    return df.select(*map(conform_column, schema))
