import random
import re

import pytest

from tests.llm.texts import collect_by_doc_id, make_df
from tipmeter.llm import queries
from tipmeter.llm.license_expressions import evaluate, restriction
from tipmeter.llm.license_scan import (
    BASE_NOTICES,
    EXTRA_NOTICES,
    MALFORMED_TAG,
    scan_licenses,
)

# SPDX expression operands mapped to their restriction scores.
OPERANDS = {
    "Unlicense": 0.0,
    "MIT": 0.2,
    "GPL-2.0 WITH Classpath-exception-2.0": 0.4,
    "LicenseRef-own": 0.5,
    "GPL-3.0+ WITH nothing-known": 0.6,
    "AGPL-3.0-only": 0.7,
    "BUSL-1.1": 0.9,
}


def brute_force_scan(text: str) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_NOTICES.items()
        if phrase.split() == words[start : start + len(phrase.split())]
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def random_expression(
    rng: random.Random, depth: int, parent_operator: str = "OR"
) -> tuple[str, float, set]:
    """Return a random SPDX expression with few parentheses, its restriction score and licenses."""
    if depth == 0 or rng.random() < 0.2:
        operand = rng.choice(list(OPERANDS))
        return operand, OPERANDS[operand], {operand.split()[0].lower()}
    operator, combine = rng.choice([("AND", max), ("OR", min)])
    subexpressions, scores, licences = zip(
        *(random_expression(rng, depth - 1, operator) for _ in range(2))
    )
    text = f" {operator} ".join(subexpressions)
    if (parent_operator, operator) == ("AND", "OR") or rng.random() < 0.2:
        text = f"({text})"
    return text, combine(scores), set.union(*licences)


def brute_force_notices(words: list[str]) -> tuple[float, set]:
    """Return the highest restriction score among non-nested notices, and all matched labels."""
    labels_by_span = {
        (start, start + len(phrase.split())): label
        for phrase, label in (BASE_NOTICES | EXTRA_NOTICES).items()
        for start in range(len(words))
        if phrase.split() == words[start : start + len(phrase.split())]
    }
    outermost_scores = [
        restriction(label)
        for (start, end), label in labels_by_span.items()
        if sum(
            other_start <= start and end <= other_end
            for other_start, other_end in labels_by_span
        )
        == 1
    ]
    return max(outermost_scores, default=0.0), set(labels_by_span.values())


def test_notice_and_spdx_tag_labels_and_scores_match_brute_force(spark):
    rng, texts, expected = random.Random(0), [], []
    phrases = [*BASE_NOTICES, *EXTRA_NOTICES, *["cc", "by", "nc", "lesser", "über"] * 8]
    for _ in range(500):
        words = " ".join(rng.choices(phrases, k=rng.randrange(4))).split()
        score, labels = brute_force_notices(words)
        lines = [
            "".join(word.title() + rng.choice([" ", "-", ",\n"]) for word in words)
        ]
        for _ in range(rng.randrange(3)):
            expression, tag_score, licences = random_expression(rng, 3)
            lines.insert(
                rng.randint(0, len(lines)), f"# SPDX-License-Identifier: {expression}"
            )
            score = max(score, tag_score)
            labels = labels | licences
        texts.append("\n".join(lines))
        expected.append((sorted(labels), score))
    results = sorted(scan_licenses(make_df(spark, enumerate(texts))).collect())
    assert [(row.labels, row.score) for row in results] == expected


def test_base_notices_match_brute_force(spark, sample_dir, tmp_path):
    edge_cases = [
        "CC_BY cc cc\nby by",
        "écc by, cc by",
        "All-Rights\0RESERVED",
        "cc by",
        "cc",
    ]
    documents = queries.table(spark, sample_dir, "documents").select("doc_id", "text")
    documents = documents.union(make_df(spark, enumerate(edge_cases, start=-5)))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    actual = {
        i: row[1:6]
        for i, row in collect_by_doc_id(
            queries.license_labels(spark, str(tmp_path))
        ).items()
    }
    assert actual == {
        i: brute_force_scan(row.text) for i, row in collect_by_doc_id(documents).items()
    }


@pytest.mark.parametrize(
    "expression, restriction, licences",
    [
        ("mit", 0.2, {"mit"}),
        ("gpl-2.0+ or mit */", 0.2, {"gpl-2.0+", "mit"}),
        ("cc0-1.0 or mit and agpl-3.0-only", 0.0, {"cc0-1.0", "mit", "agpl-3.0-only"}),
        (
            "(cc0-1.0 or mit) and agpl-3.0-only",
            0.7,
            {"cc0-1.0", "mit", "agpl-3.0-only"},
        ),
        ("mit and gpl-2.0 with classpath-exception-2.0", 0.4, {"mit", "gpl-2.0"}),
        ("gpl-3.0 with nonsense", 0.6, {"gpl-3.0"}),
        ("cc-by-nc-sa-4.0. more prose\nand mit", 0.9, {"cc-by-nc-sa-4.0"}),
        ("(" * 5000 + "licenseref-own" + ")" * 5000, 0.5, {"licenseref-own"}),
    ],
    ids=range(8),
)
def test_evaluate_respects_operator_precedence(expression, restriction, licences):
    terms = evaluate(expression)
    assert (terms.restriction, terms.licences) == (restriction, licences)


@pytest.mark.parametrize(
    "expression", ["", "mit or", "and mit", "(mit", "()", "(a or b) with c"]
)
def test_evaluate_returns_none_for_malformed_expressions(expression):
    assert evaluate(expression) is None


def test_spdx_tags_and_longest_notices_determine_score(spark):
    texts = [
        "über\n// SPDX-License-Identifier: (CC-BY-NC-4.0 OR MIT)\nint x;",
        "GNU Lesser General Public License",
        "SPDX-License-Identifier: MIT AND\nAll rights reserved.",
    ]
    results = collect_by_doc_id(scan_licenses(make_df(spark, enumerate(texts))))
    assert [(results[i].labels, results[i].score) for i in range(3)] == [
        (["cc-by", "cc-by-nc", "cc-by-nc-4.0", "mit"], 0.2),
        (["gpl", "lgpl"], 0.4),
        ([MALFORMED_TAG, "reserved"], 1.0),
    ]


def test_notice_spelling_variants_get_same_restriction_score(spark):
    expected = {
        "Creative Commons Attribution Non-Commercial 4.0": (["cc-by", "cc-by-nc"], 0.9),
        "Creative Commons Attribution-NoDerivs 3.0": (["cc-by", "cc-by-nd"], 0.9),
        "Creative Commons Attribution-Share Alike": (["cc-by", "cc-by-sa"], 0.6),
        "GNU General Public Licence v3": (["gpl"], 0.6),
        "Licensed under GPLv3": (["gpl"], 0.6),
        "Licensed under the LGPL v2.1": (["lgpl"], 0.4),
    }
    results = scan_licenses(make_df(spark, enumerate(expected))).collect()
    assert {row.text: (row.labels, row.score) for row in results} == expected
    assert {row.n_base for row in results} == {0}
