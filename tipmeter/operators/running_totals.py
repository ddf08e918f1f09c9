"""Running sums over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipmeter.operators.joins import join_lookup
from tipmeter.runtime.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add `<col>_so_far` and `<col>_total` for `sum_cols` in each group of non-null `group_cols`.

    A running sum includes the current row and all rows that tie with it on `order_cols`.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned,
    each partition is summed independently, and the totals of the preceding partitions are added
    as an offset. Range boundaries come from sampling, so the partitioned rows are materialized to
    ensure that both downstream reads, and any retried task, see the same partitions.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_slice", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "slices")
    partition_key = [*group_cols, "_slice"]

    group_window = Window.partitionBy(*group_cols)
    offsets = (
        materialized.groupBy(*partition_key)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *partition_key,
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
            *(
                (F.sum(name).over(group_window.orderBy("_slice")) - F.col(name)).alias(
                    f"{name}_so_far"
                )
                for name in sum_cols
            ),
        )
    )
    partition_window = Window.partitionBy(*partition_key).orderBy(*order_cols)
    running_sums = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in sum_cols
    }
    return (
        join_lookup(materialized, offsets, partition_key, "inner")
        .withColumns(running_sums)
        .drop("_slice")
    )
