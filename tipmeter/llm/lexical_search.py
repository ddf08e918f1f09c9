"""Exact top-k lexical search using BM25 with integer scores.

Term weights are computed from counts over the whole index. Each task then searches its segments
sequentially, using its results so far to prune the next one. Only each task's top k are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipmeter.llm.batches import concat_ranges
from tipmeter.llm.corpus import AliasedTable
from tipmeter.llm.interval_search import PostingLists, TopDocuments
from tipmeter.llm.postings import POSTING_TYPE, extract_terms
from tipmeter.llm.shared import BroadcastValue
from tipmeter.llm.staging import Stage, materialize_for_session, staging

_QUERY_KEY = ("item_id", "text_key")

# Each query's candidates are salted into this many groups for a partial top-k before merging.
_MERGE_GROUPS = 256


@dataclass(frozen=True)
class SearchSettings:
    """Search configuration. `top` is the maximum number of documents returned per query.

    BM25's k1 is `saturation_tenths` / 10, and its b is `length_percent` / 100. Queries are
    broadcast in blocks of about `block_bytes`, and the index is scanned once per block.
    """

    top: int = 20
    saturation_tenths: int = 12
    length_percent: int = 25
    block_bytes: int = 32 * 1024 * 1024

    def __post_init__(self):
        if (
            self.top < 1
            or self.saturation_tenths < 0
            or not 0 <= self.length_percent <= 100
        ):
            raise ValueError(
                "A search needs a place to fill, k1 from 0 up and b from 0 to 1"
            )


@dataclass(frozen=True)
class _BM25Scorer:
    """BM25 scorer for a corpus of `n_documents` non-empty documents and `n_terms` total terms."""

    settings: SearchSettings
    n_documents: int
    n_terms: int

    def weight(self, doc_freq: Column) -> Column:
        return F.floor(1000 * F.log((2 * self.n_documents + 2) / (2 * doc_freq + 1)))

    def impacts(
        self, doc_lengths: list[int], doc_indices: np.ndarray, term_freqs: np.ndarray
    ) -> np.ndarray:
        # Multiply as Python integers, since the product can overflow 64 bits on a large corpus.
        b_percent = self.settings.length_percent
        norms = [
            100 - b_percent + b_percent * n * self.n_documents // self.n_terms
            for n in doc_lengths
        ]
        saturation = (
            self.settings.saturation_tenths * np.array(norms, np.int64)[doc_indices]
        )
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + saturation)


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Rank the documents in a `build_index` index for each query (`item_id`, `text`).

    Returns `item_id`, `rank` (1-based), `doc_id` and `score` for each query's top documents with a
    positive score. Ties are broken by ascending `doc_id`. A term counts once per occurrence in the
    query, regardless of query length.

    Queries that are null, empty or have no indexed terms return no rows, as does any query against
    an empty index. Identical queries are deduplicated. Distinct queries that share an id, including
    null, are ranked separately. Duplicate documents each take a rank. Documents with a null id
    count towards the statistics but are never returned. Other query columns are ignored.
    """
    totals = index_df.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    scorer = _BM25Scorer(settings, *(total or 0 for total in totals))
    with staging(index_df.sparkSession, "search") as stage:
        weighted_df = stage(_add_term_weights(queries_df, index_df, scorer, stage))
        num_blocks = math.ceil(
            (weighted_df.agg(F.sum("bytes")).first()[0] or 1) / settings.block_bytes
        )
        block_id = F.pmod(F.xxhash64(*_QUERY_KEY), F.lit(num_blocks))
        candidates_df = reduce(
            DataFrame.union,
            (
                _candidates(index_df, weighted_df.where(block_id == n), scorer, stage)
                for n in range(num_blocks)
            ),
        )
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(_MERGE_GROUPS))
        top_k_df = _rank_top_k(
            _rank_top_k(candidates_df, settings.top, salt), settings.top
        )
        return materialize_for_session(
            top_k_df.select("item_id", "rank", "doc_id", "score"), "search-results"
        )


def _add_term_weights(
    queries_df: DataFrame, index_df: DataFrame, scorer: _BM25Scorer, stage: Stage
) -> DataFrame:
    """Return each query's weighted indexed `terms` and its estimated task memory in `bytes`."""
    aliased = AliasedTable(queries_df)
    item_id = aliased.given("item_id").cast("long")
    text = aliased.given("text").cast("string")
    query_terms_df = stage(
        aliased.rows.select(item_id.alias("item_id"), text.alias("text"))
        .distinct()
        .withColumns(
            {
                "text_key": F.xxhash64("text"),
                "term": F.explode(extract_terms(F.col("text"))),
            }
        )
        .groupBy(*_QUERY_KEY, "term")
        .count()
    )
    weights_df = stage(
        index_df.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), "holders")))
        .join(stage(query_terms_df.select("term").distinct()), "term", "left_semi")
        .groupBy("term")
        .agg(scorer.weight(F.sum("holders")).alias("weight"))
        .where("weight > 0")
    )
    weighted_term = F.struct("term", (F.col("weight") * F.col("count")).alias("weight"))
    size_bytes = F.sum(F.length("term") + 32) + 16 * scorer.settings.top
    return (
        query_terms_df.join(weights_df, "term")
        .groupBy(*_QUERY_KEY)
        .agg(F.collect_list(weighted_term).alias("terms"), size_bytes.alias("bytes"))
    )


def _candidates(
    index_df: DataFrame, query_block_df: DataFrame, scorer: _BM25Scorer, stage: Stage
) -> DataFrame:
    shared = BroadcastValue(index_df.sparkSession, query_block_df.toArrow())
    schema = "item_id long, text_key long, doc_id long, score long"
    candidates_df = stage(
        index_df.mapInArrow(partial(_search_segments, shared, scorer), schema)
    )
    shared.destroy()
    return candidates_df


def _search_segments(
    shared: BroadcastValue, scorer: _BM25Scorer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries = shared.load()
    terms_by_query = queries["terms"].combine_chunks()
    query_terms = terms_by_query.flatten()
    query_ids = pc.list_parent_indices(terms_by_query).to_numpy()
    encoded_terms = query_terms.field("term").dictionary_encode()
    weights = query_terms.field("weight").to_numpy()
    term_ids = encoded_terms.indices.to_numpy()
    top_docs = TopDocuments(len(queries), scorer.settings.top)
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        term_indices = (
            pc.index_in(encoded_terms.dictionary, segment["terms"].values)
            .fill_null(-1)
            .to_numpy()
        )
        if (in_segment := term_indices >= 0).any():
            list_ids = (np.cumsum(in_segment) - 1)[term_ids]
            has_postings = in_segment[term_ids]
            postings = _build_posting_lists(segment, term_indices[in_segment], scorer)
            postings.search(
                query_ids[has_postings],
                list_ids[has_postings],
                weights[has_postings],
                top_docs,
            )

    is_hit = top_docs.scores > 0
    keys = {
        name: queries[name].take(is_hit.nonzero()[0]).combine_chunks()
        for name in _QUERY_KEY
    }
    yield pa.record_batch(
        keys | {"doc_id": top_docs.doc_ids[is_hit], "score": top_docs.scores[is_hit]}
    )


def _build_posting_lists(
    segment: pa.StructScalar, term_indices: np.ndarray, scorer: _BM25Scorer
) -> PostingLists:
    doc_freqs = segment["holders"].values.to_numpy()
    sizes = doc_freqs[term_indices]
    posting_indices = (np.cumsum(doc_freqs) - doc_freqs)[term_indices].repeat(
        sizes
    ) + concat_ranges(sizes)
    doc_indices, term_freqs = (
        np.frombuffer(segment[name].as_buffer(), POSTING_TYPE)[posting_indices].astype(
            np.int64
        )
        for name in ("postings", "frequencies")
    )
    impacts = scorer.impacts(
        segment["lengths"].values.to_pylist(), doc_indices, term_freqs
    )
    return PostingLists(
        segment["doc_ids"].values.drop_null().to_numpy(), sizes, doc_indices, impacts
    )


def _rank_top_k(candidates_df: DataFrame, k: int, *partition_cols: Column) -> DataFrame:
    window = Window.partitionBy(*_QUERY_KEY, *partition_cols).orderBy(
        F.desc("score"), "doc_id"
    )
    return candidates_df.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )
