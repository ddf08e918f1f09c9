import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    collect_by_doc_id,
    replace_random_words,
    make_df,
    random_text,
)
from tipmeter.llm import queries
from tipmeter.llm.alignment import GAP, MATCH, MISMATCH, smith_waterman
from tipmeter.llm.decontamination import find_benchmark_leaks

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)
# Pads a small corpus so that every other word has a low relative frequency.
FILLER = "filler " * 20_000


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    dp = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = dp[i, j] + (MATCH if a == b else MISMATCH)
            dp[i + 1, j + 1] = max(0, diagonal, dp[i, j + 1] + GAP, dp[i + 1, j] + GAP)
    return dp.max()


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_flags_edited_copies_but_not_chance_overlaps(spark, block_bytes):
    rng = random.Random(0)
    item = random_text(rng, 40).split()
    frequent_text = random_text(rng, 20)
    reworded = [
        "other" if position % 4 == 3 else word for position, word in enumerate(item)
    ]
    passages = {
        0: item,
        1: [f"“{word.upper()},”" for word in item],
        2: reworded,
        3: [*item[:9], "two", "more", *item[9:18], *item[21:30], "again", *item[30:]],
        4: item[10:26],
        5: item[:6],
        6: rng.sample(item, len(item)),
    }
    rows = [
        (i, f"{random_text(rng, 50)} {' '.join(p)} {random_text(rng, 50)}")
        for i, p in passages.items()
    ]
    rows += [(7, "他说今天的天气真的非常好啊")]
    rows += [(i, f"{random_text(rng, 30)} {frequent_text}") for i in range(100, 300)]
    items = [
        (1, " ".join(item)),
        (2, frequent_text),
        (3, frequent_text),
        (4, "今天的天气，真的非常好"),
    ]
    benchmark = make_df(spark, items, "item_id long, text string")
    results = collect_by_doc_id(
        find_benchmark_leaks(make_df(spark, rows), benchmark, block_bytes=block_bytes)
    )
    assert sorted(i for i, row in results.items() if not row.contaminated) == [5, 6]
    assert [tuple(results[i].leaks[0]) for i in (0, 1)] == [(1, 1.0, 50, 90)] * 2
    assert results[2].leak_score == pytest.approx(
        (30 * MATCH + 9 * MISMATCH) / (40 * MATCH)
    )
    assert [leak.item_id for leak in results[100].leaks] == [2, 3]


def test_report_flags_all_verbatim_copies_and_few_other_documents(spark, sample_dir):
    items = [
        row.text for row in queries.table(spark, sample_dir, "benchmark").collect()
    ]
    documents = queries.table(spark, sample_dir, "documents").collect()
    verbatim_ids = {
        row.doc_id for row in documents if any(item in row.text for item in items)
    }
    flagged = collect_by_doc_id(
        queries.benchmark_leaks(spark, sample_dir).where("contaminated")
    )
    assert verbatim_ids and verbatim_ids <= flagged.keys()
    assert len(flagged) <= 1.3 * len(verbatim_ids)


def test_template_shared_by_many_items_does_not_seed_matches(spark):
    rng = random.Random(0)
    template = random_text(rng, 15)
    items = [(item_id, f"{template} {random_text(rng, 25)}") for item_id in range(30)]
    documents = make_df(spark, [(0, f"{template} and nothing else"), (1, items[7][1])])
    results = collect_by_doc_id(
        find_benchmark_leaks(
            documents, make_df(spark, items, "item_id long, text string")
        )
    )
    assert [[leak.item_id for leak in results[doc_id].leaks] for doc_id in (0, 1)] == [
        [],
        [7],
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 10_000])
def test_flags_shared_passages_but_not_templates_for_any_block_size(spark, block_bytes):
    # The benchmark items and their edited copies are synthetic.
    rng = random.Random(0)
    passage = random_text(rng, 95)
    template = random_text(rng, 15)
    items = [(i, f"{passage} q{i} {random_text(rng, 4)}") for i in range(30)]
    items += [(i, f"{template} q{i} {random_text(rng, 24)}") for i in range(30, 60)]
    suffix_words = items[30][1].split()[15:]
    seedless_suffix = " ".join(
        word if position % 3 else "other" for position, word in enumerate(suffix_words)
    )
    texts = [
        f"see {passage} now",
        replace_random_words(rng, passage, 10),
        template,
        f"{template} {seedless_suffix}",
    ]
    documents = make_df(spark, enumerate([*texts, FILLER]))
    benchmark = make_df(spark, items, "item_id long, text string")
    results = collect_by_doc_id(
        find_benchmark_leaks(documents, benchmark, block_bytes=block_bytes)
    )
    assert list(map(tuple, results[0].leaks)) == [(i, 0.95, 1, 96) for i in range(30)]
    assert [leak.item_id for leak in results[1].leaks] == list(range(30))
    assert not results[2].contaminated
    assert [leak.item_id for leak in results[3].leaks] == [30]


def test_any_excerpt_of_duplicated_item_matches_all_its_ids(spark):
    words = random_text(random.Random(0), 60).split()
    items = [(i, " ".join(words) + "!" * max(0, i - 25)) for i in range(50)]
    texts = [" ".join(words[start : start + 15]) for start in range(0, 60, 15)]
    documents = make_df(spark, enumerate([*texts, FILLER]))
    results = collect_by_doc_id(
        find_benchmark_leaks(
            documents, make_df(spark, items, "item_id long, text string")
        )
    )
    for doc_id in range(len(texts)):
        assert [leak.item_id for leak in results[doc_id].leaks] == list(range(50))


def test_flags_long_leaks_but_not_templates_for_any_item_count(spark):
    rng = random.Random(0)
    items = []
    texts = {-1000: FILLER}
    for count in (1, 2, 20, 21, 200):
        passage, template = random_text(rng, 200), random_text(rng, 15)
        items += [f"{passage} {random_text(rng, 12)}" for _ in range(count)]
        items += [f"{template} {random_text(rng, 25)}" for _ in range(count + 1)]
        texts[count] = (
            f"{random_text(rng, 40)} {' '.join(passage.split()[50:140])} {random_text(rng, 40)}"
        )
        texts[-count] = f"a form says {template} and no more"
    benchmark = make_df(spark, enumerate(items), "item_id long, text string")
    results = collect_by_doc_id(
        find_benchmark_leaks(make_df(spark, texts.items()), benchmark)
    )
    assert {i: len(row.leaks) for i, row in results.items()} == {
        i: max(i, 0) for i in texts
    }


def test_lists_all_occurrences_and_reports_first_on_ties(spark, tmp_path):
    item = random_text(random.Random(0), 30)
    documents = make_df(
        spark, enumerate([f"{item} three more words {item}", f"{item} " * 500])
    )
    benchmark = make_df(
        spark, [(9, item), (4, item.upper())], "item_id long, text string"
    )
    results = collect_by_doc_id(find_benchmark_leaks(documents, benchmark))
    expected_leaks = [
        (item_id, 1.0, start, start + 30) for item_id in (4, 9) for start in (0, 33)
    ]
    assert list(map(tuple, results[0].leaks)) == expected_leaks
    assert [leak.start_word for leak in results[1].leaks] == 2 * list(
        range(0, 15_000, 30)
    )

    for name, df in {"documents": documents, "benchmark": benchmark}.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collect_by_doc_id(queries.benchmark_leaks(spark, str(tmp_path)))[0][1:] == (
        True,
        1.0,
        2,
        4,
        0,
        30,
    )


def test_seeded_search_has_high_recall_against_exhaustive_alignment(spark):
    # The edited copies are synthetic.
    rng = random.Random(0)
    items = [random_text(rng, 40) for _ in range(240)]
    texts = [
        f"{random_text(rng, 20)} {replace_random_words(rng, item, 4 + i % 20)} {random_text(rng, 20)}"
        for i, item in enumerate(items)
    ]
    scores = [
        reference_alignment_score(item.split(), text.split())
        for item, text in zip(items, texts)
    ]
    expected = {
        (i, score / (40 * MATCH))
        for i, score in enumerate(scores)
        if score >= 13 * MATCH
    }
    benchmark = make_df(spark, enumerate(items), "item_id long, text string")
    leaks_df = find_benchmark_leaks(
        make_df(spark, enumerate(texts)), benchmark, block_bytes=20_000
    )
    actual = {
        (row.doc_id, row.leak_score) for row in leaks_df.where("contaminated").collect()
    }
    assert 150 < len(expected) < len(texts)
    assert actual <= expected and len(actual) >= 0.97 * len(expected)
