import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm.texts import (
    collect_by_doc_id,
    replace_random_words,
    make_df,
    random_text,
)
from tipmeter.llm import near_dedup, queries, statements
from tipmeter.llm.components import connected_components
from tipmeter.llm.minhash import MinHasher, MinHashSettings, compute_shingle_sets
from tipmeter.llm.near_dedup import find_near_duplicates
from tipmeter.llm.staging import staging


def brute_force_components(texts: dict[int, str]) -> dict[int, int]:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(statements.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.parametrize("block_shingles", [250_000, 4_000])
def test_components_of_any_size_match_brute_force(spark, block_shingles):
    rng = random.Random(0)
    base = random_text(rng, 150)
    passage = random_text(rng, 60)
    texts = [replace_random_words(rng, base, rng.randint(0, 7)) for _ in range(120)]
    texts += [replace_random_words(rng, text, 1) for text in texts[:60]]
    texts += [f"{passage} {random_text(rng, 25)}" for _ in range(40)]
    chain = [random_text(rng, 100)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts += [*chain, "Two words", "two \n WORDS", "two Wörds", "two WÖRDS", " ", "\t"]
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    settings = MinHashSettings(block_shingles=block_shingles)
    results = collect_by_doc_id(
        find_near_duplicates(make_df(spark, texts_by_id.items()), settings)
    )
    assert {
        i: row.component_id for i, row in results.items()
    } == brute_force_components(texts_by_id)


@pytest.mark.parametrize("own_words", [40, 25])
def test_shuffle_size_scales_linearly_with_templated_pages(
    spark, monkeypatch, own_words
):
    rng = random.Random(0)
    original_links = near_dedup._links
    shuffle_counts = {}
    template = random_text(rng, 140)

    def links_spy(tiles, hasher):
        shuffle_counts[n_pairs].append(tiles.count())
        return original_links(tiles, hasher)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    for n_pairs in (150, 300):
        pages = [
            f"{template} {random_text(rng, own_words - 1)}" for _ in range(n_pairs)
        ]
        texts = dict(
            enumerate(
                f"{page} {suffix}" for page in pages for suffix in ("one", "other")
            )
        )
        shuffle_counts[n_pairs], settings = [], MinHashSettings(block_shingles=10_000)
        results = collect_by_doc_id(
            find_near_duplicates(make_df(spark, texts.items()), settings)
        )
        assert {
            i: row.component_id for i, row in results.items()
        } == brute_force_components(texts)
        assert shuffle_counts[n_pairs][1] <= 2 * len(texts)
    assert sum(shuffle_counts[300]) < 2.4 * sum(shuffle_counts[150])


def test_jaccard_threshold_is_exact():
    words = [f"w{i}" for i in range(104)]
    hasher = MinHasher(MinHashSettings())
    for n_shared, expected in ((80, [0, 0]), (79, [0, 1])):
        shingles = compute_shingle_sets(
            pa.array([" ".join(words), " ".join(words[: n_shared + 4])]), 5
        )
        assert hasher.merge_labels(shingles, np.arange(2)).tolist() == expected


def test_signature_match_rate_estimates_jaccard_similarity():
    hasher = MinHasher(MinHashSettings())
    match_rates = []
    for pair in range(200):
        words = [f"w{pair}.{i}" for i in range(104)]
        shingles = compute_shingle_sets(
            pa.array([" ".join(words), " ".join(words[:84])]), 5
        )
        left, right = hasher.signatures(shingles)
        match_rates.append((left == right).mean())
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
    assert np.std(match_rates) == pytest.approx((0.8 * 0.2 / 200) ** 0.5, rel=0.2)


def test_connected_components_handles_paths_hubs_and_self_loops(spark):
    path = random.Random(0).sample(range(100, 112), 12)
    edges = [*pairwise(path), *((50, leaf) for leaf in range(20)), (7, 7), (70, 70)]
    with staging(spark, "test") as stage:
        star_edges = connected_components(
            make_df(spark, edges, "node long, parent long"), stage
        ).collect()
    expected = [(node, 0) for node in (*range(1, 20), 50)] + [
        (n, 100) for n in range(101, 112)
    ]
    assert sorted(map(tuple, star_edges)) == expected
