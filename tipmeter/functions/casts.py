"""Safe casts that return null for malformed values instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Spark's built-in cast would also accept forms such as 'NaN', 'Infinity', '2d' and '0x1p3'.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null.

    Spark orders NaN above every number and propagates it through averages, but skips nulls.
    """
    return F.nanvl(value, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for any other text."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def coerce(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column to the target type to handle schema drift.

    Casts to integer truncate the fraction, and values that do not fit become null. Timestamps
    convert to TIMESTAMP_NTZ in UTC, which recovers the value from a timezone-naive writer.
    Structs keep only the fields in the target type.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = (
            coerce(
                value[field.name], source_type[field.name].dataType, field.dataType
            ).alias(field.name)
            for field in target_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(source_type, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return F.timestamp_add("MICROSECOND", F.unix_micros(value), epoch)
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        value = parse_number(value)
    return value.try_cast(target_type)
