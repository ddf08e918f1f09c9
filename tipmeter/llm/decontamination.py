"""Benchmark decontamination: detect documents that contain a test item, verbatim or edited.

The corpus is scanned twice regardless of benchmark size: once to count the items' words, and once
to extract the passages around candidate seeds. Only these passages are shuffled. Their n-grams are
joined to the seeds, and each passage is aligned against the item blocks it shares a seed with.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tipmeter.llm.alignment import (
    CONTEXT_FACTOR,
    AlignmentSettings,
    SeedIndex,
    select_seeds,
)
from tipmeter.llm.batches import (
    coalesce_batches,
    ngram_hashes,
    tokenize_words,
    split_batches,
)
from tipmeter.llm.corpus import ROW_KEY, AliasedTable, Corpus
from tipmeter.llm.hash_filter import HashFilter
from tipmeter.llm.shared import BroadcastValue
from tipmeter.llm.staging import Stage, materialize_for_session, staging

BLOCK_BYTES = 2 * 1024 * 1024

_WORD_BYTES = 8

# Each task pre-aggregates word counts over this many bytes of text before emitting them.
_WORD_COUNT_BATCH_BYTES = 8 * 1024 * 1024

_HASH_LIST_TYPE = pa.list_(pa.int64())
_ROW_KEY_FIELDS = dict.fromkeys(ROW_KEY, pa.int64())
_TOKENIZED_ITEMS_SCHEMA = pa.schema(
    {"item_ids": _HASH_LIST_TYPE, "words": _HASH_LIST_TYPE, "ngrams": _HASH_LIST_TYPE}
)
_SEEDED_ITEMS_SCHEMA = pa.schema(
    dict.fromkeys(("item_ids", "words", "seeds", "shared_seeds"), _HASH_LIST_TYPE)
)
_PASSAGES_SCHEMA = pa.schema(
    _ROW_KEY_FIELDS
    | {"start": pa.int64(), "words": _HASH_LIST_TYPE, "seeds": _HASH_LIST_TYPE}
)
_MATCHES_SCHEMA = pa.schema(
    _ROW_KEY_FIELDS
    | {
        "item_ids": _HASH_LIST_TYPE,
        "score": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: AlignmentSettings = AlignmentSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag documents that contain a match for any (`item_id`, `text`) row of `benchmark`.

    Adds `contaminated`, the highest `leak_score` (1 for a complete exact match, 0 for no match),
    and `leaks`: each match's `item_id`, `score`, `start_word` and exclusive `end_word`, sorted by
    those fields. Case and punctuation are ignored. Items with identical text are all reported,
    while duplicate benchmark rows are reported once. Null texts and items shorter than a seed
    never match. Null ids on either side are treated like any other id.

    Each task aligns about `block_bytes` of items against about `block_bytes` of passages. The
    block size does not affect the result, and items with identical words are aligned only once.
    """
    corpus = Corpus(documents)
    texts = corpus.rows.select(*ROW_KEY, "text")
    with staging(documents.sparkSession, "decontamination") as stage:
        items = stage(
            _add_seeds(
                stage(_tokenize_benchmark(benchmark, settings)), texts, settings, stage
            )
        )
        passages = _find_candidate_passages(texts, items, settings, stage)
        leak_struct = F.struct("item_id", "score", "start_word", "end_word")
        leaks = materialize_for_session(
            _align_passages(passages, items, settings, block_bytes, stage)
            .withColumn("item_id", F.explode("item_ids"))
            .groupBy(*ROW_KEY)
            .agg(F.sort_array(F.collect_set(leak_struct)).alias("leaks")),
            "benchmark-leaks",
        )
    return corpus.result(
        corpus.beside(leaks),
        contaminated=F.col("leaks").isNotNull(),
        leak_score=F.coalesce(F.array_max("leaks.score"), F.lit(0.0)),
        leaks=F.coalesce("leaks", F.array().cast(leaks.schema["leaks"].dataType)),
    )


def _tokenize_benchmark(benchmark: DataFrame, settings: AlignmentSettings) -> DataFrame:
    """Tokenize items into one row per distinct `words` sequence, with its `ngrams` and item ids."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = tokenize_words(batch["text"])
            words = np.split(tokens.hashes, tokens.bounds[1:-1])
            ngrams = [
                ngram_hashes(item_words, settings.seed_words) for item_words in words
            ]
            yield pa.record_batch(
                [batch["item_ids"], _to_arrow_lists(words), _to_arrow_lists(ngrams)],
                _TOKENIZED_ITEMS_SCHEMA,
            )

    table = AliasedTable(benchmark)
    item_id = table.given("item_id").cast("long")
    text = table.given("text").cast("string")
    return (
        table.rows.select(F.array(item_id).alias("item_ids"), text.alias("text"))
        .where("text IS NOT NULL")
        .mapInArrow(tokenize_batches, from_arrow_schema(_TOKENIZED_ITEMS_SCHEMA))
        .where("size(ngrams) > 0")
        .groupBy("words", "ngrams")
        .agg(F.flatten(F.collect_set("item_ids")).alias("item_ids"))
        .withColumn("wording", F.xxhash64("words"))
    )


def _add_seeds(
    items: DataFrame, texts: DataFrame, settings: AlignmentSettings, stage: Stage
) -> DataFrame:
    """Add each item's `seeds` and the subset that also occurs in other items, `shared_seeds`."""
    word_counts = _count_words(texts, items, stage)
    total_words = (word_counts.agg(F.sum("count")).first()[0] or 0) + 1
    item_tokens = items.select(
        "wording", F.posexplode(F.arrays_zip(F.col("words").alias("word"), "ngrams"))
    ).select("wording", "pos", "col.word", F.col("col.ngrams").alias("ngram"))
    shared_flags = stage(
        item_tokens.groupBy("ngram").agg(
            (F.min("wording") < F.max("wording")).alias("shared")
        )
    )
    surprisal = -F.log((F.coalesce("count", F.lit(0)) + 1) / total_words)
    token_stats = F.struct("pos", surprisal.alias("surprisal"), "shared")
    item_stats = (
        item_tokens.join(word_counts, "word", "left")
        .join(shared_flags, "ngram", "left")
        .groupBy("wording")
        .agg(F.sort_array(F.collect_list(token_stats)).alias("facts"))
        .select(
            "wording",
            "facts.surprisal",
            F.array_compact("facts.shared").alias("shared"),
        )
    )

    def add_seed_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, shared_seeds = [], []
            stat_arrays = (
                _to_numpy_arrays(batch[name]) for name in ("surprisal", "shared")
            )
            for ngrams, surprisals, is_shared in zip(
                _to_hash_arrays(batch["ngrams"]), *stat_arrays, strict=True
            ):
                is_seed = select_seeds(surprisals, is_shared, settings)
                seeds.append(ngrams[is_seed])
                shared_seeds.append(ngrams[is_seed & is_shared])
            columns = [
                batch["item_ids"],
                batch["words"],
                _to_arrow_lists(seeds),
                _to_arrow_lists(shared_seeds),
            ]
            yield pa.record_batch(columns, _SEEDED_ITEMS_SCHEMA)

    return items.join(item_stats, "wording").mapInArrow(
        add_seed_columns, from_arrow_schema(_SEEDED_ITEMS_SCHEMA)
    )


def _count_words(texts: DataFrame, items: DataFrame, stage: Stage) -> DataFrame:
    """Return the corpus `count` of each `word` that may occur in the items.

    All other words are counted together under a null `word`.
    """
    broadcast_filter = BroadcastValue(
        texts.sparkSession, HashFilter(items.select(F.explode("words").alias("hash")))
    )

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_filter = broadcast_filter.load()
        for batch in coalesce_batches(batches, _WORD_COUNT_BATCH_BYTES):
            chunk_hashes = [
                tokenize_words(chunk["text"]).hashes for chunk in split_batches([batch])
            ]
            unique_hashes, counts = np.unique(
                np.concatenate(chunk_hashes), return_counts=True
            )
            matched = word_filter.passes(unique_hashes)
            words = pa.array(
                [*unique_hashes[matched].view(np.int64).tolist(), None], pa.int64()
            )
            unmatched_count = counts.sum() - counts[matched].sum()
            yield pa.record_batch(
                {"word": words, "count": np.append(counts[matched], unmatched_count)}
            )

    word_counts = stage(
        texts.select("text")
        .mapInArrow(count_batch_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    broadcast_filter.destroy()
    return word_counts


def _find_candidate_passages(
    texts: DataFrame, items: DataFrame, settings: AlignmentSettings, stage: Stage
) -> DataFrame:
    """Extract the word windows around candidate `seeds`, with their `start` offset in the text."""
    radius = CONTEXT_FACTOR * (items.agg(F.max(F.size("words"))).first()[0] or 0)
    broadcast_filter = BroadcastValue(
        texts.sparkSession, HashFilter(items.select(F.explode("seeds").alias("hash")))
    )
    extract = partial(_extract_passages, broadcast_filter, settings.seed_words, radius)
    passages = stage(texts.mapInArrow(extract, from_arrow_schema(_PASSAGES_SCHEMA)))
    broadcast_filter.destroy()
    return passages


def _extract_passages(
    wanted: BroadcastValue,
    seed_words: int,
    radius: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seed_filter = wanted.load()
    for batch in split_batches(batches):
        words = tokenize_words(batch["text"])
        ngrams = ngram_hashes(words.hashes, seed_words)
        hits = seed_filter.passes(ngrams)
        hit_rows = np.searchsorted(words.bounds, hits, side="right") - 1
        in_bounds = hits + seed_words <= words.bounds[hit_rows + 1]
        hits, hit_rows = hits[in_bounds], hit_rows[in_bounds]
        if not len(hits):
            continue
        split_points = (
            np.flatnonzero((np.diff(hit_rows) != 0) | (np.diff(hits) > 2 * radius)) + 1
        )
        group_bounds = np.concatenate([[0], split_points, [len(hits)]])
        rows = hit_rows[group_bounds[:-1]]
        starts = np.maximum(hits[group_bounds[:-1]] - radius, words.bounds[rows])
        ends = np.minimum(hits[group_bounds[1:] - 1] + radius, words.bounds[rows + 1])
        columns = [
            *(batch[name].take(rows) for name in ROW_KEY),
            starts - words.bounds[rows],
            _to_arrow_lists(
                [
                    words.hashes[start:end]
                    for start, end in zip(starts, ends, strict=True)
                ]
            ),
            _to_arrow_lists(
                [
                    np.unique(ngrams[hits[start:end]])
                    for start, end in pairwise(group_bounds)
                ]
            ),
        ]
        yield pa.record_batch(columns, _PASSAGES_SCHEMA)


def _align_passages(
    passages: DataFrame,
    items: DataFrame,
    settings: AlignmentSettings,
    block_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Align passages against the item blocks they share a seed with.

    To limit skew, a block with many candidate passages is salted: its passages are distributed
    across `lane` values and its items are replicated to each one.
    """
    size_bytes = F.size("words") * _WORD_BYTES
    num_blocks = math.ceil((items.agg(F.sum(size_bytes)).first()[0] or 1) / block_bytes)
    items = items.withColumn("block", F.pmod(F.xxhash64("words"), F.lit(num_blocks)))
    passages = passages.withColumn("passage", F.xxhash64(*ROW_KEY, "start"))
    block_seeds = stage(
        items.select("block", F.explode("seeds").alias("seed")).distinct()
    )
    candidate_pairs = stage(
        passages.select(
            "passage", size_bytes.alias("bytes"), F.explode("seeds").alias("seed")
        )
        .join(block_seeds, "seed")
        .drop("seed")
        .distinct()
    )
    num_salts = F.least(F.ceil(F.sum("bytes") / block_bytes), F.count("*"))
    salt_counts = stage(candidate_pairs.groupBy("block").agg(num_salts.alias("lanes")))
    salted_passages = (
        passages.drop("seeds")
        .join(
            candidate_pairs.join(salt_counts, "block").hint("shuffle_hash"), "passage"
        )
        .withColumn("lane", F.pmod("passage", "lanes"))
    )
    replicated_items = stage(items.join(salt_counts, "block")).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )

    def align_group(group_passages: pa.Table, block: pa.Table) -> pa.Table:
        shared_seeds = np.concatenate(_to_hash_arrays(block["shared_seeds"]))
        index = SeedIndex(
            _to_hash_arrays(block["words"]),
            _to_hash_arrays(block["seeds"]),
            shared_seeds,
            settings,
        )
        item_ids = block["item_ids"].to_pylist()
        keys = group_passages.select([*ROW_KEY, "start"])
        matches = [
            row
            | {"item_ids": item_ids[item], "score": score}
            | {"start_word": row["start"] + begin, "end_word": row["start"] + end}
            for row, words in zip(
                keys.to_pylist(), _to_hash_arrays(group_passages["words"]), strict=True
            )
            for item, score, begin, end in index.copies(words)
        ]
        return pa.Table.from_pylist(matches, _MATCHES_SCHEMA)

    cogrouped = salted_passages.groupBy("block", "lane").cogroup(
        replicated_items.groupBy("block", "lane")
    )
    return cogrouped.applyInArrow(align_group, from_arrow_schema(_MATCHES_SCHEMA))


def _to_arrow_lists(hash_arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([hashes.view(np.int64) for hashes in hash_arrays], _HASH_LIST_TYPE)


def _to_numpy_arrays(list_array: pa.Array) -> list[np.ndarray]:
    return [row.values.to_numpy(zero_copy_only=False) for row in list_array]


def _to_hash_arrays(list_array: pa.Array) -> list[np.ndarray]:
    return [values.view(np.uint64) for values in _to_numpy_arrays(list_array)]
