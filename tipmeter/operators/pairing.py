"""One-to-one row matching between two tables that have no shared id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipmeter.operators.joins import join_lookup
from tipmeter.operators.running_totals import with_running_totals
from tipmeter.runtime.scratch import materialize

# Keys with more rows than this get their row numbers computed across multiple tasks.
HOT_KEY_ROWS = 250_000


def pair_rows_by_key(key: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Pair the k-th rows of the two sides within each `key`, ordered by `trip_id`.

    Both sides must have the same columns, and `trip_id` must be unique per key on each side. Key
    comparison is null-safe and treats 0.0 and -0.0 as equal. Returns the key columns and, under
    each side's name, a struct of its non-key columns, which is null if that side has no k-th row.

    Rows are first counted by key hash to detect skew. Rows with non-skewed keys are then shuffled
    once, while rows with hot keys are numbered across range partitions.
    """
    first_df, *_ = sides.values()
    value_cols = [name for name in first_df.columns if name not in key]
    left, right = (
        df.select(
            F.struct(*key).alias("key"),
            F.lit(side).alias("side"),
            F.struct(*value_cols).alias("row"),
        )
        for side, df in sides.items()
    )
    combined = left.union(right).withColumns(
        {"order": F.col("row.trip_id"), "hash": F.xxhash64("key")}
    )
    hot_keys = materialize(
        combined.groupBy("hash").count().where(F.col("count") > HOT_KEY_ROWS),
        "hot-keys",
    )
    row_number = F.row_number().over(
        Window.partitionBy("hash", "key", "side").orderBy("order")
    )

    def pair_by_row_number(numbered: DataFrame) -> DataFrame:
        side_aggs = (
            F.max(F.when(F.col("side") == side, F.col("row"))).alias(side)
            for side in sides
        )
        return (
            numbered.groupBy("hash", "key", "turn")
            .agg(*side_aggs)
            .select("key.*", *sides)
        )

    def pair_non_skewed(df: DataFrame) -> DataFrame:
        return pair_by_row_number(df.repartition("hash").withColumn("turn", row_number))

    if hot_keys.isEmpty():
        return pair_non_skewed(combined)
    combined = join_lookup(combined, hot_keys, ["hash"])
    is_hot = F.col("count").isNotNull()
    hot_rows = combined.where(is_hot).withColumn("rows", F.lit(1))
    numbered_hot_rows = with_running_totals(
        hot_rows, ["key", "side"], ["order"], ["rows"]
    )
    hot_pairs = pair_by_row_number(
        numbered_hot_rows.withColumnRenamed("rows_so_far", "turn")
    )
    return pair_non_skewed(combined.where(~is_hot)).union(hot_pairs)
