"""Toxicity scoring that is robust to leetspeak, inserted spaces and repeated letters.

Texts are first deobfuscated with a character n-gram model fitted on the whole corpus. A lexicon
learned from labelled texts then weights the restored words and their stems, and a logistic
regression maps each text's highest weights to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipmeter.errors import InputError
from tipmeter.llm.batches import (
    LOW_BYTE_MASKS,
    HashIndex,
    Words,
    mix64,
    tokenize_words,
    find_run_starts,
    iter_row_slices,
    split_batches,
)
from tipmeter.llm.corpus import Corpus
from tipmeter.llm.deobfuscation import (
    NUM_NGRAMS,
    Decoder,
    character_costs,
    encode_ngrams,
)
from tipmeter.llm.examples import sample_labelled_examples
from tipmeter.llm.shared import BroadcastValue
from tipmeter.llm.staging import Stage, staging

# The lexicon is broadcast at 24 bytes per term. Exceeding this limit raises instead of truncating.
MAX_TERMS = 10_000_000

# Stems are word prefixes of these byte lengths, so rare inflections share their statistics.
_STEM_BYTES = (4, 5, 6, 7)

# A term's toxic rate is estimated this many standard errors below its observed rate.
_WILSON_Z_SCORE = 3.0

# Number of top word weights per text that are used as individual regression features.
_TOP_K_TERMS = 3

# Term counts are pre-aggregated over this many bytes of text before the shuffle.
_COUNT_BATCH_BYTES = 4 * 1024 * 1024

_RIDGE_PENALTY = 0.05
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicitySettings:
    """The classifier trains on at most `max_examples` labelled documents, sampled by hash.

    The lexicon keeps every term in the sample that is predictive of toxicity.
    """

    max_examples: int = 50_000
    seed: int = 42


class Lexicon:
    """Hashed terms with their document frequencies in the toxic and clean examples."""

    def __init__(self, terms: pa.Table, base_rate: float):
        hashes = terms["term"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self._index = HashIndex(hashes)
        self._toxic_share = base_rate
        self._toxic, self._clean = (
            terms[name].to_numpy()[order] for name in ("toxic", "clean")
        )

    def __len__(self) -> int:
        return len(self._toxic)

    def evidence(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Return each text's features: its top-k word weights and the RMS of all its word weights.

        A word's weight is the maximum over its terms. Pass `labels` for training examples to use
        leave-one-out counts, so that their features resemble those of unseen texts.
        """
        words = tokenize_words(texts)
        text_ids = words.owners()
        weights = np.zeros(len(words.hashes))
        for word_ids, terms in _extract_terms(words):
            found, positions = self._index.find(terms)
            word_ids = word_ids[found]
            toxic = self._toxic[positions]
            clean = self._clean[positions]
            if labels is not None:
                word_labels = labels[text_ids[word_ids]]
                toxic = toxic - word_labels
                clean = clean - (1 - word_labels)
            excess_rate = _wilson_lower_bound(toxic, clean) - self._toxic_share
            weights[word_ids] = np.maximum(weights[word_ids], excess_rate)

        features = np.zeros((len(texts), _TOP_K_TERMS + 1))
        nonzero = np.flatnonzero(weights)
        nonzero = nonzero[np.lexsort((-weights[nonzero], text_ids[nonzero]))]
        text_ids = text_ids[nonzero]
        weights = weights[nonzero]
        ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
        in_top_k = ranks < _TOP_K_TERMS
        features[text_ids[in_top_k], ranks[in_top_k]] = weights[in_top_k]
        sum_squares = np.bincount(text_ids, weights**2, len(texts))
        features[:, -1] = np.sqrt(sum_squares / np.maximum(np.diff(words.bounds), 1))
        return features


@dataclass(frozen=True)
class ToxicityModel:
    """The character model costs, the lexicon, and the regression coefficients (intercept first)."""

    character_costs: np.ndarray
    lexicon: Lexicon
    coefficients: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the character model on all `documents`, and train the classifier on their `labels`.

    `labels` has `doc_id` and `toxic` (0 or 1). Rows with a null in either are ignored, and an id
    with conflicting labels is treated as toxic. With no toxic examples, every text scores near 0.
    """
    spark = documents.sparkSession
    costs = _fit_character_model(Corpus(documents).rows.select("text"))
    label_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    examples = sample_labelled_examples(
        documents, label_df, settings.max_examples, settings.seed
    )
    with staging(spark, "toxicity") as stage:
        restore = partial(_restore_examples, BroadcastValue(spark, costs))
        restored_df = stage(examples.mapInArrow(restore, "text string, label int"))
        base_rate = restored_df.agg(F.avg("label")).first()[0] or 0.0
        lexicon = Lexicon(_select_toxic_terms(restored_df, base_rate, stage), base_rate)
        feature_table = restored_df.mapInArrow(
            partial(_extract_example_features, BroadcastValue(spark, lexicon)),
            "evidence array<double>, label int",
        ).toArrow()
    features = feature_table["evidence"].combine_chunks().flatten().to_numpy()
    coefficients = _fit_logistic_regression(
        features.reshape(-1, _TOP_K_TERMS + 1), feature_table["label"].to_numpy()
    )
    return ToxicityModel(costs, lexicon, coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `restored_text` and `score`, the probability that the text is toxic.

    The score depends only on the text, and no shuffle is needed. A null or empty text gets the
    same score as any text with no lexicon matches.
    """
    broadcast_model = BroadcastValue(documents.sparkSession, model)

    @F.arrow_udf("restored_text string, score double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = broadcast_model.load()
        decoder = Decoder(model.character_costs)
        for texts in batches:
            restored = [decoder.restore(texts[rows]) for rows in iter_row_slices(texts)]
            features = np.concatenate(
                [model.lexicon.evidence(chunk) for chunk in restored]
            )
            scores = _predict_probabilities(features, model.coefficients)
            yield pa.StructArray.from_arrays(
                [pa.concat_arrays(restored), pa.array(scores)],
                ["restored_text", "score"],
            )

    corpus = Corpus(documents)
    scored_df = corpus.rows.withColumn("scored", score_texts("text")).select(
        "*", "scored.*"
    )
    return corpus.result(scored_df, "restored_text", "score")


def _fit_character_model(texts: DataFrame) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_NGRAMS, np.int64)
        for batch in split_batches(batches):
            np.add.at(counts, encode_ngrams(batch["text"]), 1)
        yield pa.record_batch(
            {"ngram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_ngrams, "ngram long, count long")
        .groupBy("ngram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(NUM_NGRAMS)
    counts[totals["ngram"].to_numpy()] = totals["count"].to_numpy()
    return character_costs(counts)


def _restore_examples(
    costs: BroadcastValue, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(costs.load())
    for batch in split_batches(batches):
        yield pa.record_batch(
            {"text": decoder.restore(batch["text"]), "label": batch["label"]}
        )


def _extract_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, term hashes) for whole words, and then for stems of each length."""
    yield np.arange(len(words.hashes)), words.hashes
    for size in _STEM_BYTES:
        word_ids = np.flatnonzero(words.lengths >= size)
        yield word_ids, mix64(words.heads[word_ids] & LOW_BYTE_MASKS[size])


def _wilson_lower_bound(toxic, clean):
    """Return the Wilson lower bound on a term's toxic rate, for NumPy arrays or Spark columns."""
    total = toxic + clean + 1e-9
    margin = _WILSON_Z_SCORE * (toxic * clean / total + _WILSON_Z_SCORE**2 / 4) ** 0.5
    return (toxic + _WILSON_Z_SCORE**2 / 2 - margin) / (total + _WILSON_Z_SCORE**2)


def _distinct_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct term hashes of each text."""
    for rows in iter_row_slices(texts):
        words = tokenize_words(texts[rows])
        terms_by_type = [
            np.split(terms, np.searchsorted(word_ids, words.bounds[1:-1]))
            for word_ids, terms in _extract_terms(words)
        ]
        for text_terms in zip(*terms_by_type, strict=True):
            terms = np.sort(np.concatenate(text_terms))
            yield terms[find_run_starts(terms)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        labels = batch["label"].to_numpy()
        for label in set(labels.tolist()):
            hashes = np.concatenate(
                list(_distinct_terms(batch["text"].filter(labels == label)))
            )
            terms, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch(
                {"term": terms, "toxic": counts * label, "clean": counts * (1 - label)}
            )


def _select_toxic_terms(
    examples: DataFrame, base_rate: float, stage: Stage
) -> pa.Table:
    terms = stage(
        examples.mapInArrow(_count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") > 0)
        .where(_wilson_lower_bound(F.col("toxic"), F.col("clean")) > base_rate)
    )
    if (count := terms.count()) > MAX_TERMS:
        raise InputError(
            f"A lexicon of {count} terms is too large to share; lower max_examples"
        )
    return terms.toArrow()


def _extract_example_features(
    shared: BroadcastValue, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lexicon = shared.load()
    for batch in split_batches(batches):
        features = lexicon.evidence(batch["text"], batch["label"].to_numpy())
        yield pa.record_batch({"evidence": list(features), "label": batch["label"]})


def _predict_probabilities(
    features: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((coefficients[0] + features @ coefficients[1:]) / 2)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method with a ridge penalty, always adding one all-zero clean example."""
    features = np.vstack([features, np.zeros(features.shape[1])])
    labels = np.append(labels, 0)
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = _RIDGE_PENALTY * np.diag(np.append(1.0, features.var(axis=0) + 1e-6))
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _predict_probabilities(features, coefficients)
        gradient = design.T @ (labels - predicted) - ridge @ coefficients
        hessian = (design.T * (predicted * (1 - predicted))) @ design + ridge
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients
