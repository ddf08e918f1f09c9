"""Skew-tolerant joins of a large table to a lookup that is usually, but not always, small."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
SALT_BUCKETS = 16

_ROW_ID_COLUMNS = ("trip_id", "request_id")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast limit.

    The estimate is based on input file sizes. An aggregate is estimated to be about as large as
    its input, so `materialize` it first to check its actual size.
    """
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= BROADCAST_LIMIT_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Equi-join batch or streaming `rows` to a static lookup, handling skewed join keys.

    A lookup within the size limit is broadcast, so `rows` is not shuffled. A larger one uses a
    shuffle join salted by trip or request id; adaptive query execution splits any partition that
    is still oversized. Rows without an id column are not salted: they are aggregates, so their
    hot keys have already been collapsed.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    id_cols = [name for name in _ROW_ID_COLUMNS if name in rows.columns]
    if not id_cols:
        return rows.join(lookup, list(on), how)
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.hash(*id_cols), F.lit(SALT_BUCKETS))
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")
