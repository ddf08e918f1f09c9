"""Tests for secret scanning. All credentials here are fake test data."""

import hashlib
import math
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import collect_by_doc_id, make_df, random_text
from tipmeter.llm import queries
from tipmeter.llm.randomness import (
    ALPHABETS,
    normal_tail,
    with_patterned_flag,
    with_randomness_tests,
)
from tipmeter.llm.secret_scan import scan_secrets

# Secret kind -> (regex, capture group to length-check, minimum length of that group).
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force_scan(text: str) -> list[str]:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in spans]


def reference_randomness_p_value(token: str, alphabet: str) -> float:
    """Compute the four randomness tests from textbook formulas and combine them with Fisher's method."""
    size = len(alphabet)
    length = len(token)
    n_pairs = len(token) - 1
    chi_squared = (
        sum((token.count(char) - length / size) ** 2 for char in alphabet)
        * size
        / length
    )
    variance = 2 / (9 * (size - 1))
    uniformity_z = (math.cbrt(chi_squared / (size - 1)) - 1 + variance) / math.sqrt(
        variance
    )

    n_digits = sum(map(str.isdigit, token))
    digit_prob = sum(map(str.isdigit, alphabet)) / size
    classes = ((n_digits, digit_prob), (length - n_digits, 1 - digit_prob))
    g_statistic = sum(
        2 * observed * math.log(observed / length / prob)
        for observed, prob in classes
        if observed
    )

    centred = [alphabet.index(char) - (size - 1) / 2 for char in token]
    products = [a * b for a, b in pairwise(centred)]
    runs_z = (sum(product < 0 for product in products) - n_pairs / 2) / math.sqrt(
        n_pairs / 4
    )
    correlation_z = sum(products) / ((size**2 - 1) / 12) / math.sqrt(n_pairs)

    two_sided_z = (math.sqrt(max(g_statistic, 0)), abs(runs_z), abs(correlation_z))
    p_values = [
        math.erfc(uniformity_z / 2**0.5) / 2,
        *(math.erfc(z / 2**0.5) for z in two_sided_z),
    ]
    neg_log_sum = -sum(math.log(max(p, 1e-30)) for p in p_values)
    return math.exp(-neg_log_sum) * sum(
        neg_log_sum**k / math.factorial(k) for k in range(4)
    )


def brute_force_random_tokens(tokens: list[str]) -> dict[str, float]:
    """Return the p-values of the tokens not rejected by the Benjamini-Hochberg procedure."""
    strata, not_rejected = defaultdict(list), {}
    for token in tokens:
        alphabet = next(
            chars for chars in ALPHABETS.values() if set(token) <= set(chars)
        )
        if (bits := len(token) * math.log2(len(alphabet))) >= 80:
            p_value = reference_randomness_p_value(token, alphabet)
            quantized_p = math.exp(math.ceil(16 * math.log(max(p_value, 1e-30))) / 16)
            strata[alphabet, math.floor(2 * math.log2(bits))].append(
                (quantized_p, p_value, token)
            )
    for stratum in map(sorted, strata.values()):
        significant_ranks = (
            rank
            for rank, (p, *_) in enumerate(stratum, 1)
            if p <= 0.01 * rank / len(stratum)
        )
        not_rejected |= {
            token: p_value
            for _, p_value, token in stratum[max(significant_ranks, default=0) :]
        }
    return not_rejected


def test_random_spans_and_p_values_match_brute_force(spark):
    rng, tokens = random.Random(0), []
    for _ in range(600):
        alphabet = ALPHABETS[
            rng.choice(["upper_hex", "base32", "base36", "base62", "base64"])
        ]
        bias = rng.choice([0, 0, 1, 3])
        weights = [(i + 1) ** bias for i in range(len(alphabet))]
        tokens.append(
            "".join(rng.choices(alphabet, weights, k=rng.choice([21, 30, 45, 90])))
        )
    results = scan_secrets(
        make_df(spark, enumerate(f"é {token}." for token in tokens))
    ).collect()
    spans = {
        row.text[span.start : span.end]: span.p_value
        for row in results
        for span in row.secrets
    }
    assert spans == pytest.approx(brute_force_random_tokens(tokens), abs=1e-5)
    assert 300 < len(spans) < 500


def test_known_secret_patterns_match_brute_force(spark, sample_dir, tmp_path):
    edge_cases = [
        "😀 é API_KEY' : 'abcdef token:token:abcdefg ſecret=abcdefg",
        f"token={'ab12' * 6} {'a' * 23} {'0' * 24}",
        f"AKIA{'B' * 15} AKIAAKIA{'7' * 12}",
        "passwd=123456 " * 300,
    ]
    documents = queries.table(spark, sample_dir, "documents").select("doc_id", "text")
    documents = documents.union(make_df(spark, enumerate(edge_cases, start=-4)))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_by_doc_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, document in collect_by_doc_id(documents).items():
        row, spans = results[doc_id], brute_force_scan(document.text)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in RULES
        )
        assert set(spans) <= set(row.spans.split(","))


def test_detects_random_keys_and_ignores_patterned_tokens(spark):
    rng = random.Random(0)
    encodings = ("upper_hex", "base32", "base62", "base64", "base64url")
    keys = [
        "".join(rng.choices(ALPHABETS[name], k=40))
        for name in encodings
        for _ in range(40)
    ]
    patterned = [
        random_text(rng, 20).replace(" ", "").replace("ë", "e")[:28] for _ in range(200)
    ]
    patterned += [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        "X1" * 20,
        "a_long_name_of_some_setting",
    ]
    texts = [f"é see {token} now" for token in keys + patterned]
    results = collect_by_doc_id(scan_secrets(make_df(spark, enumerate(texts))))
    spans = [[span[:3] for span in results[i].secrets] for i in range(len(texts))]
    assert spans[: len(keys)].count([(6, 46, "random")]) >= 0.97 * len(keys)
    assert not any(spans[len(keys) :])


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    rng = random.Random(0)
    tokens = [("".join(rng.choices(ALPHABETS["hex"], k=64)),) for _ in range(2000)]
    results = with_randomness_tests(make_df(spark, tokens, "token string")).collect()
    assert {(row.encoding, row.bits) for row in results} == {("hex", 256)}
    for alpha in (0.05, 0.5):
        assert sum(row.p_value < alpha for row in results) / 2000 == pytest.approx(
            alpha, abs=0.06
        )


def test_false_discovery_rate_is_controlled_per_length(spark):
    short_p_values = [0.001, 0.025, 0.026, 0.2, 0.9]
    long_p_values = [0.026, 0.5, 0.6, 0.7, 0.8]
    rows = [
        ("hex", bits, p)
        for bits, values in ((100.0, short_p_values), (400.0, long_p_values))
        for p in values
    ]
    p_values_df = make_df(spark, rows, "encoding string, bits double, p_value double")
    rejected_df = (
        with_patterned_flag(p_values_df, 0.05)
        .where("patterned")
        .select("bits", "p_value")
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        (100.0, p) for p in short_p_values[:3]
    ]


def test_normal_tail(spark):
    for z, tail in (
        spark.range(-5, 6).select("id", normal_tail(F.col("id") * 1.0)).collect()
    ):
        assert tail == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, abs=1e-7)


def test_detects_keys_inside_strings_matching_no_encoding(spark):
    # The keys and URLs are fake test data.
    rng = random.Random(0)
    key, other_key = ("".join(rng.choices(ALPHABETS["base62"], k=40)) for _ in range(2))
    base64_key = f"{key[:15]}+{key[15:30]}+{key[30:]}"
    padding = "z" * 30
    cases = {
        f"é example.com/my-app/{key} now": [f"app/{key}"],
        f"sk_{base64_key}": [base64_key],
        f"{padding}_{padding}/{key}_{padding}": [key],
        f"{key}/-{other_key} and {key}": [f"{key}/", f"-{other_key}", key],
        "example.com/a_long_name_of_some_setting/and-the-name-of-another-one": [],
    }
    rows = list(enumerate(cases))
    results = collect_by_doc_id(scan_secrets(make_df(spark, rows + rows)))
    for doc_id, text in rows:
        assert [
            text[span.start : span.end] for span in results[doc_id].secrets
        ] == cases[text]
