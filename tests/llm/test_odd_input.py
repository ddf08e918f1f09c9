"""Edge cases for every operator: nulls, empty and long texts, duplicates, column conflicts, no rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import make_df, random_text
from tipmeter.errors import InputError
from tipmeter.llm.decontamination import find_benchmark_leaks
from tipmeter.llm.license_scan import scan_licenses
from tipmeter.llm.line_dedup import dedup_lines
from tipmeter.llm.mixing import mix_to_targets
from tipmeter.llm.near_dedup import find_near_duplicates
from tipmeter.llm.quality import apply_quality_rules
from tipmeter.llm.secret_scan import scan_secrets
from tipmeter.llm.sharding import shuffle_into_shards
from tipmeter.llm.suffix_dedup import remove_repeated_passages
from tipmeter.llm.toxicity import fit_toxicity_model, score_toxicity

# The password is fake test data.
TEXT = f"{random_text(random.Random(1), 30)} all rights reserved password=hunter22"
TEXT_BYTES = len(TEXT.encode())
OTHER_TEXT = random_text(random.Random(2), 30)
LONG_TEXT = f"{random_text(random.Random(3), 60_000)} {'z' * 70_000}\n{TEXT}"
ROWS = [
    (1, TEXT, "a"),
    (1, TEXT, "a"),
    (2, TEXT, None),
    (2, OTHER_TEXT, "a"),
    (None, TEXT, "b"),
    (3, None, None),
    (4, "", "a"),
    (5, LONG_TEXT, "a"),
    (None, None, None),
]
CONFLICTING_COLUMNS = (
    "text_key given_0 label host words spans rank a.b kept SCORE".split()
)


def _mix(documents):
    example_rows = [(TEXT, "a"), (None, "a")]
    examples_df = make_df(
        documents.sparkSession, example_rows, "text string, domain string"
    )
    return mix_to_targets(documents, examples_df, {"a": 1.0, "absent": 1.0})


def _decontaminate(documents):
    items = [(None, TEXT), (None, TEXT), (1, None), (2, "")]
    return find_benchmark_leaks(
        documents, make_df(documents.sparkSession, items, "item_id long, text string")
    )


def _score_toxicity(documents):
    labels = [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (5, 0), (99, 1)]
    labels = make_df(documents.sparkSession, labels, "doc_id long, toxic int")
    return score_toxicity(documents, fit_toxicity_model(documents, labels))


# Case name -> (operator, SQL expression over its output, expected value for each row in ROWS).
CASES = {
    "mixing": (_mix, "copies", [1, 1, 1, 1, 1, 0, 0, 1, 0]),
    "decontamination": (_decontaminate, "contaminated", [1, 1, 1, 0, 1, 0, 0, 1, 0]),
    "lines": (dedup_lines, "n_dropped", [0, 0, 1, 0, 0, 0, 0, 1, 0]),
    "licenses": (scan_licenses, "n_base", [1, 1, 1, 0, 1, 0, 0, 1, 0]),
    "secrets": (scan_secrets, "size(secrets)", [1, 1, 1, 0, 1, 0, 0, 1, 0]),
    "sharding": (lambda df: shuffle_into_shards(df, 9), "slot", [0] * 9),
    "suffixes": (
        remove_repeated_passages,
        "n_removed",
        [0, 0, TEXT_BYTES, 0, 0, 0, 0, TEXT_BYTES, 0],
    ),
    "toxicity": (_score_toxicity, "score BETWEEN 0 AND 1", [1] * 9),
    "quality": (apply_quality_rules, "kept", [1, 1, 1, 1, 1, 0, 0, 1, 0]),
    "near": (find_near_duplicates, "component_id", [1, 1, 1, 1, None, 3, 4, 5, None]),
}


@pytest.fixture(scope="module")
def odd_rows(spark):
    indexed_rows = [(i, *row) for i, row in enumerate(ROWS)]
    df = make_df(
        spark, indexed_rows, "number int, doc_id long, text string, source string"
    )
    return df.withColumns({name: F.lit("given") for name in CONFLICTING_COLUMNS})


@pytest.mark.parametrize("name", CASES)
def test_edge_case_rows_produce_expected_results(odd_rows, name):
    operator, expression, expected = CASES[name]
    result_df = operator(odd_rows)
    assert max(Counter(map(str.lower, result_df.columns)).values()) == 1
    rows = sorted(result_df.withColumn("checked", F.expr(expression)).collect())
    assert [row.checked for row in rows] == expected
    assert [(row.doc_id, row.text, row.source) for row in rows] == ROWS
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS[:-2]} == {
        "given"
    }


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_empty_output(odd_rows, name):
    assert CASES[name][0](odd_rows.limit(0)).collect() == []


def test_missing_column_error_includes_column_name(odd_rows):
    with pytest.raises(InputError, match="'text'"):
        dedup_lines(odd_rows.drop("text"))
