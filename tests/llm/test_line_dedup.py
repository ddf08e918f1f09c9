import random

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm.texts import collect_by_doc_id, make_df, random_text
from tipmeter.llm import queries, statements
from tipmeter.llm.corpus import Corpus
from tipmeter.llm.line_dedup import (
    dedup_lines,
    fold_filter,
    match_lines_to_filter,
    compute_line_probes,
    find_candidate_lines,
    build_duplicate_filter,
)


def brute_force_line_dedup(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Deduplicate lines in `doc_id` order, keeping each in the first document that has its key."""
    first_doc_by_key, results = {}, {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        kept_lines = []
        for line in lines:
            key = line.strip(" \t\n\v\f\r").encode().lower().decode()
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id:
                kept_lines.append(line)
        results[doc_id] = (
            len(lines),
            len(lines) - len(kept_lines),
            "\n".join(kept_lines),
        )
    return results


def test_edge_case_lines_match_brute_force(spark):
    rng = random.Random(0)
    line_pool = [
        "",
        "😀" * 9,
        "😀" * 10,
        "long line " * 3000,
        *(random_text(rng, 3) for _ in range(300)),
    ]
    paddings = ["", "", " ", "\t\r", "\v\f", "\N{NO-BREAK SPACE}", "\0"]

    def random_line() -> str:
        content = (
            "the footer of every third"
            if rng.random() < 1 / 3
            else rng.choice(line_pool)
        )
        return (
            rng.choice(paddings)
            + rng.choice([content, content.upper()])
            + rng.choice(paddings)
        )

    doc_ids = rng.sample(range(-999, 999), 400)
    texts = {
        i: "\n".join(random_line() for _ in range(rng.randrange(9))) for i in doc_ids
    } | {1000: None}
    results = collect_by_doc_id(
        dedup_lines(make_df(spark, texts.items()).repartition(3))
    )
    actual = {
        i: (row.n_lines, row.n_dropped, row.clean_text) for i, row in results.items()
    }
    assert actual == brute_force_line_dedup(texts)


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(statements.DEDUPLICATED_LINES_SQL, sample_dir)
    assert_same_rows(queries.deduplicated_lines(spark, sample_dir), expected)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_dedup_keys_ignore_only_ascii_case_and_surrounding_whitespace(
    spark, max_broadcast_bytes
):
    rows = [
        (
            7,
            " \tSHARED line here\r\nÉcole normale\néééééééé9\nown line, own line\nshared line here",
        ),
        (2, "shared line here\nshared line here\nécole normale\néééééééé9\nééééééééé0"),
        (9, "ééééééééé0\n shared line here\n"),
    ]
    results = collect_by_doc_id(
        dedup_lines(make_df(spark, rows), max_broadcast_bytes=max_broadcast_bytes)
    )
    assert results[2].clean_text == rows[1][1]
    assert results[7].clean_text == "École normale\néééééééé9\nown line, own line"
    assert results[9].clean_text == " shared line here\n"
    assert [(results[i].n_lines, results[i].n_dropped) for i in (2, 7, 9)] == [
        (5, 0),
        (5, 2),
        (3, 1),
    ]


def test_filter_flags_all_duplicates_with_few_false_positives(spark):
    rng = random.Random(0)
    rows = [
        (i, f"{random_text(rng, 9)}\n{random_text(rng, 9)}\nfooter number {i % 500}")
        for i in range(1000)
    ]
    texts_df = Corpus(make_df(spark, rows).repartition(5)).rows
    candidates_df = find_candidate_lines(
        texts_df, build_duplicate_filter(texts_df, 1, 10), 1, 10
    )
    line_numbers = [row.number for row in candidates_df.collect()]
    assert line_numbers.count(2) == 1000
    assert len(line_numbers) < 1020


def test_filter_folded_to_one_eighth_keeps_false_positive_rate_low(spark):
    def make_text(doc_id: int) -> str:
        unique_lines = (
            f"line {line_number} of document {doc_id}" for line_number in range(64)
        )
        return "\n".join([f"footer number {doc_id % 500}", *unique_lines])

    texts_df = Corpus(make_df(spark, [(i, make_text(i)) for i in range(1000)])).rows
    n_pages = 16
    full_filter = build_duplicate_filter(texts_df, n_pages, 10).cache()
    prefiltered_df = match_lines_to_filter(
        compute_line_probes(texts_df, n_pages, 10), fold_filter(full_filter, 2), 2
    )
    line_numbers = [row.number for row in prefiltered_df.collect()]
    assert line_numbers.count(0) == 1000
    assert len(line_numbers) - 1000 < 0.05 * 64_000

    two_stage_df = find_candidate_lines(
        texts_df, full_filter, n_pages, 10, max_broadcast_bytes=3 * 8192
    )
    single_stage_df = find_candidate_lines(texts_df, full_filter, n_pages, 10)
    assert sorted(two_stage_df.collect()) == sorted(single_stage_df.collect())
