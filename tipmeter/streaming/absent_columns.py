"""Distinguish a missing column from an all-null column in a fixed-schema stream."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# SQL literal to read, per data type, when a part file lacks a column. The sentinels are outside
# any realistic range, but avoid each type's min and max, which writers use as placeholders.
_MISSING_COLUMN_SENTINELS = {
    IntegerType(): "-2147480137",
    LongType(): "-9223372036854770137L",
    FloatType(): "-3.40137e38F",
    DoubleType(): "-1.790137e308D",
    StringType(): "'\\u0001absent'",
    TimestampType(): "TIMESTAMP '9999-12-30 00:01:37Z'",
    TimestampNTZType(): "TIMESTAMP_NTZ '9999-12-30 00:01:37'",
}


def with_sentinel_defaults(schema: StructType, required: Collection[str]) -> StructType:
    """Give the `required` columns sentinel defaults that `is_column_missing` can detect."""

    def add_default(field: StructField) -> StructField:
        if (
            field.name.lower() not in required
            or field.dataType not in _MISSING_COLUMN_SENTINELS
        ):
            return field
        metadata = dict.fromkeys(
            ("EXISTS_DEFAULT", "CURRENT_DEFAULT"),
            _MISSING_COLUMN_SENTINELS[field.dataType],
        )
        return StructField(field.name, field.dataType, metadata=metadata)

    return StructType(list(map(add_default, schema)))


def is_column_missing(field: StructField) -> Column:
    """Flag rows whose part file lacks this column, when read using `with_sentinel_defaults`."""
    if field.dataType in _MISSING_COLUMN_SENTINELS:
        return F.col(field.name) == F.expr(_MISSING_COLUMN_SENTINELS[field.dataType])
    return F.col(field.name).isNull()
