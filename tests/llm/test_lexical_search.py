"""Tests for ranked lexical search, checked against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.llm.texts import make_df, random_text
from tipmeter.llm import queries, statements
from tipmeter.llm.interval_search import PostingLists, SparseTable, TopDocuments
from tipmeter.llm.lexical_search import SearchSettings, search
from tipmeter.llm.postings import build_index, open_index

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(
    documents: list[tuple], items: list[tuple], top_k: int
) -> Counter:
    term_counts = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in documents
        if tokenize(text)
    ]
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    n_documents = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)

    def bm25_score(query_terms: list[bytes], counts: Counter) -> int:
        length_norm = 75 + 25 * counts.total() * n_documents // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))
            for term in query_terms
            if term in counts
        )

    rows = Counter()
    for item_id, text in set(items):
        query_terms = tokenize(text)
        top_docs = sorted(
            (-bm25_score(query_terms, counts), i)
            for i, counts in term_counts
            if i is not None
        )[:top_k]
        rows.update(
            (item_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_docs, 1)
            if neg_score
        )
    return rows


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=40))
def test_sparse_table_returns_maximum_of_every_range(values):
    starts, ends = np.triu_indices(len(values) + 1, 1)
    maxima = SparseTable(np.array(values), len(values)).maxima(starts, ends)
    assert maxima.tolist() == [
        max(values[start:end]) for start, end in zip(starts, ends)
    ]


@pytest.mark.parametrize("impact_levels", [1, 3, 1000])
def test_interval_search_finds_top_k_and_prunes_most_documents(
    monkeypatch, impact_levels
):
    monkeypatch.setattr("tipmeter.llm.interval_search._POSTINGS_AT_ONCE", 9000)
    rng = np.random.default_rng(0)
    doc_ids = np.arange(-100, 9900, 2)
    has_term = rng.random((6, len(doc_ids))) < np.array(
        [[1], [0.5], [0.1], [0.02], [0.01], [0.002]]
    )
    impacts = has_term * rng.integers(1, impact_levels + 1, has_term.shape)
    weights = np.array(
        [[1, 0, 0, 0, 0, 0], [1, 2, 5, 9, 9, 20], [0, 0, 0, 0, 0, 3], [1] * 6]
    )
    postings = PostingLists(
        doc_ids, has_term.sum(axis=1), has_term.nonzero()[1], impacts[has_term]
    )
    top_docs = TopDocuments(len(weights), 20)
    n_scored = postings.search(*weights.nonzero(), weights[weights > 0], top_docs)

    for query, scores in enumerate(weights @ impacts):
        order = np.lexsort((doc_ids, -scores))[: min(20, np.count_nonzero(scores))]
        assert top_docs.doc_ids[query, : len(order)].tolist() == doc_ids[order].tolist()
        assert np.trim_zeros(top_docs.scores[query]).tolist() == scores[order].tolist()
    assert n_scored < 0.1 * len(weights) * len(doc_ids)


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(statements.BENCHMARK_SEARCH_SQL, sample_dir)
    assert_same_rows(queries.benchmark_search(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "segment_bytes, block_bytes", [(1 << 20, 1 << 20), (700, 20_000)]
)
def test_edge_case_rankings_match_brute_force(
    spark, tmp_path, segment_bytes, block_bytes
):
    rng = random.Random(0)
    frequent_text = random_text(rng, 12)
    long_text = random_text(rng, 40_000)
    texts = [random_text(rng, rng.randint(1, 60)) for _ in range(200)] + [
        frequent_text
    ] * 100
    texts += [
        long_text,
        "z" * 70_000,
        "Ça, c'est l'ÉTÉ_2024! 灯籠",
        "ça été",
        None,
        "",
        " ?! ",
    ]
    documents = list(zip(rng.sample(range(-400, 400), len(texts)), texts, strict=True))
    documents += [
        (500, "twice over"),
        (500, "twice over"),
        (500, "over"),
        (None, "twice twice"),
    ]
    query_texts = [
        frequent_text,
        "twice OVER over",
        "ÇA C'EST 2024 灯籠",
        long_text[:9000],
        "z" * 70_000,
        "unheard",
    ]
    items = [
        *enumerate([*query_texts, None, "", *(random_text(rng, 8) for _ in range(10))])
    ]
    items += [items[0], (0, "twice"), (None, "over")]

    conflicting_columns = dict.fromkeys(
        ["term", "terms", "count", "text_key", "score", "a.b"], F.lit("given")
    )
    docs_df = make_df(spark, documents).withColumns(conflicting_columns)
    index_path = str(tmp_path / "index")
    build_index(docs_df.repartition(3), index_path, segment_bytes)
    result_df = search(
        open_index(spark, index_path),
        make_df(spark, items, ITEMS_SCHEMA).withColumns(conflicting_columns),
        SearchSettings(top=7, block_bytes=block_bytes),
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_search(
        documents, items, 7
    )


@pytest.mark.parametrize(
    "documents, items",
    [([], [(1, "ka")]), ([(1, None)], [(1, "ka")]), ([(1, "ka")], [])],
)
def test_empty_index_or_query_set_returns_no_rows(spark, documents, items):
    result_df = search(
        build_index(make_df(spark, documents)), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert (result_df.columns, result_df.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )
