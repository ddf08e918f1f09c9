"""Naive Bayes domain classifier over hashed word features, trained and applied in Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.llm.corpus import ROW_KEY
from tipmeter.llm.expressions import with_computed_columns, split_words
from tipmeter.llm.staging import Stage

# Caps the number of rows in the model, and therefore its broadcast size.
NUM_FEATURES = 1 << 17

# Weight of the pooled word frequencies when interpolating them with each domain's frequencies.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted model. `weights` holds each hashed word's log likelihood ratio for each domain."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    def posteriors(self, df: DataFrame) -> DataFrame:
        """Return `n_tokens`, `repeats` and the `posteriors` array for each row key that has words.

        `repeats` is the number of copies of the row. Words are far from independent, so the summed
        log likelihood ratios are divided by the square root of the token count. This keeps the
        assignment of mixed-domain documents soft. Words are aggregated map-side, so only
        per-document totals are shuffled.
        """
        domain_indices = range(len(self.domains))
        mean_weights = [
            F.avg(F.coalesce(f"weight_{i}", F.lit(0.0))) for i in domain_indices
        ]
        scores = [
            prior + mean * F.sqrt("n_tokens")
            for prior, mean in zip(self.log_priors, mean_weights, strict=True)
        ]
        exp_scores = [
            F.exp(F.col("scores")[i] - F.array_max("scores")) for i in domain_indices
        ]
        return (
            with_computed_columns(
                df.select(*ROW_KEY, "text"), words=split_words("text")
            )
            .select(
                *ROW_KEY,
                F.size("words").alias("n_tokens"),
                F.explode("words").alias("word"),
            )
            .join(
                F.broadcast(self.weights),
                _feature_index(F.col("word")) == F.col("feature"),
                "left",
            )
            .groupBy(*ROW_KEY, "n_tokens")
            .agg(F.count("*").alias("all_tokens"), F.array(*scores).alias("scores"))
            .select(
                *ROW_KEY,
                F.col("n_tokens").cast("long"),
                (F.col("all_tokens") / F.col("n_tokens")).alias("repeats"),
                F.array(
                    *(exp_score / reduce(add, exp_scores) for exp_score in exp_scores)
                )
                .cast("array<double>")
                .alias("posteriors"),
            )
        )


def fit_domain_classifier(
    labelled_df: DataFrame, domains: Sequence[str], stage: Stage
) -> DomainClassifier:
    """Fit the classifier on `text` and `domain` columns. Domains with no words are omitted."""
    tokens_df = labelled_df.where(F.col("domain").isin(list(domains))).select(
        F.array_position(F.lit(list(domains)), F.col("domain")).alias("place"),
        F.posexplode(split_words("text")).alias("position", "word"),
    )
    counts_df = stage(
        tokens_df.groupBy("place", _feature_index(F.col("word")).alias("feature")).agg(
            F.count("*").alias("tokens"),
            F.count_if(F.col("position") == 0).alias("documents"),
        )
    )
    domain_totals = (
        counts_df.groupBy("place")
        .agg(
            F.sum("tokens").alias("tokens"),
            F.log(F.sum("documents")).alias("log_prior"),
        )
        .collect()
    )
    domain_totals.sort()
    frequencies = [
        F.sum(F.when(F.col("place") == row.place, F.col("tokens")).otherwise(0))
        / row.tokens
        for row in domain_totals
    ]
    pooled_frequency = reduce(add, frequencies, F.lit(0.0)) / max(len(frequencies), 1)
    weights = [
        F.log((1 - _SMOOTHING) * frequency / pooled_frequency + _SMOOTHING).alias(
            f"weight_{i}"
        )
        for i, frequency in enumerate(frequencies)
    ]
    return DomainClassifier(
        tuple(domains[row.place - 1] for row in domain_totals),
        tuple(row.log_prior for row in domain_totals),
        counts_df.groupBy("feature").agg(F.sum("tokens").alias("tokens"), *weights),
    )


def _feature_index(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(NUM_FEATURES))
