"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so the optimizer cannot inline them into later filters and loops."""
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline_outer(F.array(fields)))


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1), so that task retries draw the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given zero-based lines from the text. A null `line_numbers` removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), line_numbers)
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
