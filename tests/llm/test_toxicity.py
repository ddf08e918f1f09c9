"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import collect_by_doc_id, make_df, random_text
from tipmeter.errors import InputError
from tipmeter.llm import queries
from tipmeter.llm.deobfuscation import Decoder, build_lattice, encode_ngrams
from tipmeter.llm.toxicity import fit_toxicity_model, score_toxicity

INSULTS = ("idiot", "loser", "stupid")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(i, int(i % 4 == 0)) for i in range(600)]
    rows = [
        (i, f"{random_text(rng, 20)} {INSULTS[i % 3] * is_toxic} {random_text(rng, 9)}")
        for i, is_toxic in labels
    ]
    return fit_toxicity_model(
        make_df(spark, rows), make_df(spark, labels, "doc_id long, toxic int")
    )


def test_obfuscated_insults_are_restored_and_scored_as_toxic(spark, model):
    obfuscations = {
        "1d10t": "idiot",
        "L0$3R": "loser",
        "1o5er!": "loser!",
        "stuuuuupid": "stupid",
        "s.t.u.p.i.d": "stupid",
        "i d 1 o t,": "idiot,",
    }
    benign = ["kalo", "2024", "mine!!"]
    texts = [f"Sate {fragment} vodo" for fragment in (*obfuscations, *benign)]
    results = collect_by_doc_id(score_toxicity(make_df(spark, enumerate(texts)), model))
    for doc_id, expected in enumerate((*obfuscations.values(), *benign)):
        assert results[doc_id].restored_text == f"sate {expected} vodo"
        assert (
            results[doc_id].score > 0.9
            if doc_id < len(obfuscations)
            else results[doc_id].score < 0.1
        )


@pytest.mark.parametrize(
    "piece", ["k4l0", "1 1 1", "m1n333", "s-a.t e", "@@ë1|", "$", ""]
)
def test_viterbi_finds_minimum_cost_decoding(model, piece):
    costs = {}
    for path in product(*(step.items() for step in build_lattice(piece))):
        candidate = "".join(part for part, _ in path)
        lm_cost = model.character_costs[encode_ngrams(pa.array([candidate]))].sum()
        costs[candidate] = min(
            costs.get(candidate, np.inf), lm_cost + sum(cost for _, cost in path)
        )
    decoded = Decoder(model.character_costs).viterbi(piece)
    assert costs[decoded] == pytest.approx(min(costs.values()))


def extract_terms(word: str) -> list:
    return [
        word,
        *(word.encode()[:size] for size in (4, 5, 6, 7) if len(word.encode()) >= size),
    ]


def test_large_lexicon_and_scores_match_brute_force(spark, monkeypatch):
    rng = random.Random(0)
    long_text = " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(25_000)
    )
    labels = [(i, int(i < 30)) for i in range(300)]
    rows = [
        (i, f"{random_text(rng, 20)} {INSULTS[i % 3] * is_toxic} {long_text * (i < 3)}")
        for i, is_toxic in labels
    ]
    documents = make_df(spark, rows)
    labels_df = make_df(spark, labels, "doc_id long, toxic int")
    model = fit_toxicity_model(documents, labels_df)
    results = collect_by_doc_id(score_toxicity(documents, model))

    toxic_doc_freq, doc_freq = Counter(), Counter()
    for doc_id, is_toxic in labels:
        terms = {
            term
            for word in results[doc_id].restored_text.split()
            for term in extract_terms(word)
        }
        doc_freq.update(terms)
        toxic_doc_freq.update(terms if is_toxic else ())
    weights = Counter()
    for term, n_toxic in toxic_doc_freq.items():
        margin = 3 * math.sqrt(
            n_toxic * (doc_freq[term] - n_toxic) / doc_freq[term] + 9 / 4
        )
        weights[term] = max(0, (n_toxic + 9 / 2 - margin) / (doc_freq[term] + 9) - 0.1)
    assert (
        len(model.lexicon)
        >= sum(weight > 1e-6 for weight in weights.values())
        > 110_000
    )
    for row in results.values():
        word_weights = [
            max(weights[t] for t in extract_terms(word))
            for word in row.restored_text.split()
        ]
        features = [
            1,
            *sorted(word_weights, reverse=True)[:3],
            np.mean(np.square(word_weights)) ** 0.5,
        ]
        assert abs(row.score - 1 / (1 + np.exp(-model.coefficients @ features))) < 1e-6

    monkeypatch.setattr("tipmeter.llm.toxicity.MAX_TERMS", 1000)
    with pytest.raises(InputError, match="too large to share"):
        fit_toxicity_model(documents, labels_df)


def test_edge_case_texts_are_scored_only_on_toxic_terms(spark, model):
    long_text = random_text(random.Random(0), 60_000)
    texts = [
        None,
        "",
        " \n",
        "kalo",
        long_text,
        f"{long_text} idiot loser",
        "sate idiot",
        "sate idiot",
    ]
    results = collect_by_doc_id(score_toxicity(make_df(spark, enumerate(texts)), model))
    assert (
        len({results[i].score for i in range(4)}) == 1
        and results[6].score == results[7].score
    )
    assert [results[i].score > 0.5 for i in range(8)] == [False] * 5 + [True] * 3


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    larger_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels_df = queries.table(spark, larger_dir, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")

    results = collect_by_doc_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 3 == 1) for i, row in results.items()
    )
    label_pairs = [
        (row.toxic, results[row.doc_id].predicted)
        for row in labels_df.where(is_held_out).collect()
    ]
    true_positives = label_pairs.count((1, 1))
    assert true_positives > 0.85 * (true_positives + label_pairs.count((1, 0)))
    assert true_positives > 0.95 * (true_positives + label_pairs.count((0, 1)))
