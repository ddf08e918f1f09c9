import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import collect_by_doc_id, make_df
from tipmeter.llm import queries
from tipmeter.llm.hypergeometric import (
    sample_communication_matrix,
    hypergeometric,
    multivariate_hypergeometric,
)
from tipmeter.llm.sharding import shuffle_into_shards, write_shards


def expected_shard_positions(n_rows: int, n_shards: int) -> list[tuple[int, int]]:
    return sorted(
        (position % n_shards, position // n_shards) for position in range(n_rows)
    )


@pytest.mark.parametrize(
    "rows, shards, block_rows", [(1003, 3, 100), (5, 7, 2), (40, 1, 100)]
)
def test_every_slot_is_assigned_exactly_once(spark, rows, shards, block_rows):
    documents = spark.range(rows).toDF("doc_id")
    results = shuffle_into_shards(documents, shards, block_rows=block_rows).collect()
    assert sorted(row.doc_id for row in results) == list(range(rows))
    assert sorted((row.shard, row.slot) for row in results) == expected_shard_positions(
        rows, shards
    )


def test_shuffle_depends_on_seed_but_not_on_partitioning(spark):
    documents = spark.range(2000).toDF("doc_id")
    baseline = collect_by_doc_id(shuffle_into_shards(documents, 2, block_rows=500))
    assert baseline == collect_by_doc_id(
        shuffle_into_shards(documents.repartition(3), 2, block_rows=500)
    )
    reseeded = collect_by_doc_id(
        shuffle_into_shards(documents, 2, seed=1, block_rows=500)
    )
    assignments = [(i, *baseline[i][1:], *reseeded[i][1:]) for i in baseline]
    assert np.abs(np.corrcoef(np.transpose(assignments)) - np.eye(5)).max() < 0.1


def test_samples_follow_hypergeometric_distribution(spark):
    successes, population, draws = (F.lit(value).cast("long") for value in (12, 20, 11))
    samples_df = spark.range(20_000).select(
        hypergeometric(successes, population, draws, F.col("id"))
    )
    counts = Counter(row[0] for row in samples_df.collect())
    for value in range(12):
        probability = (
            math.comb(12, value) * math.comb(8, 11 - value) / math.comb(20, 11)
        )
        assert abs(counts[value] - 20_000 * probability) <= 4 * math.sqrt(
            20_000 * probability
        )


def test_communication_matrix_preserves_marginals_for_billions_of_rows(spark):
    sizes = {0: 30_000_000_001, 1: 7, 2: 10_000_000_000}
    sources_df = make_df(spark, sizes.items(), "source int, count long")
    cells = np.zeros((3, 3), np.int64)
    for target, source, count in sample_communication_matrix(
        sources_df, sum(sizes.values()), 3, 0
    ).collect():
        cells[source, target] = count
    assert cells.sum(axis=1).tolist() == list(sizes.values())
    assert cells.sum(axis=0).tolist() == [13_333_333_336] * 3
    assert 0 < abs(cells[2, 0] - sizes[2] / 3) < 250_000


def test_multivariate_hypergeometric_samples_jointly_across_category_groups(
    spark, monkeypatch
):
    monkeypatch.setattr("tipmeter.llm.hypergeometric._KINDS_PER_GROUP", 2)
    sizes = [2, 1, 3, 0, 2]
    sample_col = multivariate_hypergeometric(
        F.lit(sizes).cast("array<long>"), F.lit(4), F.col("id")
    )
    counts = Counter(
        tuple(row[0]) for row in spark.range(14_000).select(sample_col).collect()
    )
    population = [category for category, size in enumerate(sizes) for _ in range(size)]
    exact_counts = Counter(
        tuple(map(sample.count, range(5))) for sample in combinations(population, 4)
    )
    assert counts.keys() == exact_counts.keys()
    for outcome, count in counts.items():
        expected = 14_000 * exact_counts[outcome] / exact_counts.total()
        assert abs(count - expected) <= 4 * math.sqrt(expected)


def test_large_matrix_is_sampled_in_parallel_and_matches_uniform_shuffle(spark):
    n_blocks, n_rows = 256, 256 * 512
    sources_df = make_df(
        spark, ((source, 512) for source in range(n_blocks)), "source int, count long"
    )
    matrix_df = sample_communication_matrix(sources_df, n_rows, n_blocks, 0).withColumn(
        "task", F.spark_partition_id()
    )
    cells = matrix_df.toPandas()
    assert cells.task.nunique() >= 4 and cells.task.value_counts().nunique() == 1
    for group_key in ("source", "target"):
        assert set(cells.groupby(group_key)["count"].sum()) == {512}
    block_ids = np.arange(n_rows) // 512
    reference_counts = np.bincount(
        block_ids * n_blocks + np.random.default_rng(0).permutation(block_ids)
    )
    for count in range(7):
        assert (
            abs((cells["count"] == count).mean() - (reference_counts == count).mean())
            < 0.01
        )


def test_permutation_statistics_match_uniform_shuffle_with_block_byte_limit(spark):
    documents = spark.range(6000).toDF("doc_id").withColumn("text", F.lit("x" * 100))
    sharded_df = shuffle_into_shards(documents, 2, block_bytes=50_000)
    assignments = sharded_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert assignments.task.nunique() == 12

    def compute_permutation_stats(order: np.ndarray) -> list[float]:
        decile_counts = np.bincount(np.arange(6000) // 600 * 10 + order // 600)
        ascents = [(order[lag:] > order[:-lag]).sum() for lag in (1, 6)]
        return [decile_counts.var(), np.abs(np.diff(order)).mean(), *ascents]

    rng = np.random.default_rng(0)
    reference_stats = np.array(
        [compute_permutation_stats(rng.permutation(6000)) for _ in range(300)]
    )
    actual_stats = compute_permutation_stats(
        assignments.sort_values(["shard", "slot"]).doc_id.to_numpy()
    )
    assert (
        np.abs(actual_stats - reference_stats.mean(axis=0))
        < 4 * reference_stats.std(axis=0)
    ).all()


def test_manifest_round_trips_through_parquet(spark, sample_dir, tmp_path):
    write_shards(queries.shard_manifest(spark, sample_dir), str(tmp_path / "shards"))
    stored = collect_by_doc_id(spark.read.parquet(str(tmp_path / "shards")))
    texts = collect_by_doc_id(queries.table(spark, sample_dir, "documents"))
    assert sorted(
        (r.shard, r.slot) for r in stored.values()
    ) == expected_shard_positions(len(texts), 24)
    for doc_id, row in stored.items():
        content = texts[doc_id].text.encode()
        assert (row["size"], row.text_crc32) == (len(content) + 8, zlib.crc32(content))


def test_manifest_is_computed_from_post_shuffle_text(spark, tmp_path, monkeypatch):
    def shuffle_and_corrupt(documents, shards):
        # Simulate text corruption during the shuffle.
        return shuffle_into_shards(documents, shards).withColumn(
            "text", F.repeat("text", 2)
        )

    monkeypatch.setattr(queries, "shuffle_into_shards", shuffle_and_corrupt)
    make_df(spark, [(0, "ab"), (1, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest_df = queries.shard_manifest(spark, str(tmp_path))
    assert (
        manifest_df.columns
        == "doc_id size text_crc32 law shard slot grown_shard".split()
    )
    entries = sorted(row[:3] for row in manifest_df.collect())
    assert entries == [(0, 12, zlib.crc32(b"abab")), (1, 8, 0)]
