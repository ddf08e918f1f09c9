"""Uniform random shuffle into exactly sized shards, without a global sort.

Rows are hashed into *source* blocks of bounded size. A hypergeometric matrix gives the number of
rows each source sends to each *target* block. Each source permutes its rows and distributes them
according to those counts, then each target permutes the rows it receives. A large shard consists
of several targets, so the shard count does not limit parallelism.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipmeter.llm.corpus import AliasedTable
from tipmeter.llm.hypergeometric import sample_communication_matrix
from tipmeter.llm.staging import materialize_for_session

# Matrix size is quadratic in the block count, so only the byte limit can add blocks beyond this.
_TARGET_BLOCKS = 8192


def shuffle_into_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 42,
    block_rows: int = 10_000,
    key: str = "doc_id",
    block_bytes: int = 1024**3,
) -> DataFrame:
    """Add `shard` and `slot` (consecutive from 0) columns from a uniform random permutation.

    Shard sizes differ by at most one, with the remainder going to the first shards. If there are
    fewer rows than shards, the last shards are empty. Any table with a `key` column can be sharded,
    regardless of the rest of its schema.

    Each task permutes a block of about `block_rows` rows (more for very large tables), capped at
    about `block_bytes` of string and binary data.

    If the keys are unique, the result depends only on the rows and the seed. If there are duplicate
    keys, including nulls, the rows are first numbered in physical order and materialized once, so
    that each row gets a unique position.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    table = AliasedTable(documents)
    df = table.rows.withColumn("ticket", F.xxhash64(F.lit(seed), table.given(key)))
    byte_lengths = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    totals = df.agg(F.count("*"), F.count_distinct("ticket"), *map(F.sum, byte_lengths))
    num_rows, num_hashes, *column_bytes = (total or 0 for total in totals.first())
    if num_hashes < num_rows:
        row_hash = F.xxhash64("ticket", F.monotonically_increasing_id())
        df = materialize_for_session(df.withColumn("ticket", row_hash), "numbered-rows")

    blocks_by_rows = min(_TARGET_BLOCKS, math.ceil(num_rows / block_rows))
    num_blocks = max(
        1, blocks_by_rows, min(num_rows, math.ceil(sum(column_bytes) / block_bytes))
    )
    num_targets = num_shards * math.ceil(num_blocks / num_shards)
    df = df.withColumn(
        "source", F.pmod(F.xxhash64("ticket"), F.lit(num_blocks)).cast("int")
    )
    matrix = sample_communication_matrix(
        df.groupBy("source").count(), num_rows, num_targets, seed
    )
    start_ranks = materialize_for_session(
        _target_start_ranks(matrix), "shard-matrix"
    ).repartitionById(num_blocks, "source")

    ranked_df = _permute_within_blocks(df, "source", num_blocks, F.col("ticket"))
    assigned_df = _assign_target(
        ranked_df.join(start_ranks.hint("shuffle_hash"), "source"), num_targets
    )
    shuffled_df = _permute_within_blocks(
        assigned_df, "target", num_targets, F.xxhash64("ticket", "target")
    )
    # Targets are assigned to shards round-robin, and a shard's slots to its targets likewise.
    slot_offset = F.floor(F.col("target") / num_shards)
    return table.result(
        shuffled_df,
        shard=F.col("target") % num_shards,
        slot=F.col("rank") * (num_targets // num_shards) + slot_offset,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard, with slots consecutive in file name order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _permute_within_blocks(
    df: DataFrame, block_col: str, num_blocks: int, sort_key: Column
) -> DataFrame:
    """Put each block in its own partition and add a zero-based `rank` by the random sort key."""
    rank = (
        F.row_number().over(Window.partitionBy(block_col).orderBy(sort_key, "ticket"))
        - 1
    )
    return df.repartitionById(num_blocks, block_col).withColumn(
        "rank", rank.cast("long")
    )


def _target_start_ranks(matrix: DataFrame) -> DataFrame:
    """For each source, compute the first rank assigned to each target."""
    running_window = Window.partitionBy("source").orderBy("target")
    return (
        matrix.withColumn("cut", F.sum("count").over(running_window) - F.col("count"))
        .groupBy("source")
        .agg(F.sort_array(F.collect_list("cut")).alias("cuts"))
    )


def _assign_target(df: DataFrame, num_targets: int) -> DataFrame:
    """Find the last target starting at or below each rank, by binary search unrolled into the plan."""
    df = df.withColumn("target", F.lit(0))
    for bit in reversed(range((num_targets - 1).bit_length())):
        candidate = F.col("target") + (1 << bit)
        should_advance = F.get("cuts", candidate) <= F.col("rank")
        df = df.withColumn(
            "target", F.when(should_advance, candidate).otherwise(F.col("target"))
        )
    return df.drop("cuts", "rank")
