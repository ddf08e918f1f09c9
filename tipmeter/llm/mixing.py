"""Data mixing to target domain weights, with soft assignment of documents to domains.

A document with n tokens, posteriors p and sampling rate r contributes an expected r * n * p[d]
tokens to domain d. Projected gradient descent finds the nonnegative rates that minimize the squared
error between domain totals and targets. Each step runs one aggregation over the posteriors table
and collects only one value per domain to the driver.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.errors import TipmeterError
from tipmeter.llm.corpus import ROW_KEY, AliasedTable, Corpus
from tipmeter.llm.domains import fit_domain_classifier
from tipmeter.llm.expressions import index_range, uniform
from tipmeter.llm.staging import Stage, materialize_for_session, staging

logger = logging.getLogger(__name__)

# Beyond this many steps, planning and recomputing the lineage costs more than a checkpoint write.
_CHECKPOINT_INTERVAL = 8

# Warn if a converged fit leaves any domain further than this from its target share.
_TARGET_MISS_THRESHOLD = 0.01

# Split a row's copies into runs of each length in turn, so that no single task generates them all.
_RUN_LENGTHS = (65_536, 64)


class RatesNotConverged(TipmeterError):
    """The sampling rates did not converge within `max_steps`."""


@dataclass(frozen=True)
class MixingSettings:
    """Settings for fitting a mixture with `token_ratio` times as many tokens as the corpus.

    Fitting converges once a step changes the domain totals by at most `tolerance` times the mixture
    size. If that takes more than `max_steps`, it fails and reports the remaining error.
    """

    token_ratio: float = 1.0
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 42


def mix_to_targets(
    documents: DataFrame,
    labeled_examples: DataFrame,
    targets: Mapping[str, float],
    settings: MixingSettings = MixingSettings(),
) -> DataFrame:
    """Compute per-document sampling rates so that each domain's token share matches `targets`.

    `labeled_examples` has `text` and `domain` columns. Rows with a domain outside `targets` or a
    null in either column are ignored. A target without examples is dropped with a warning, and the
    rest are normalized to sum to one. If none remain, all rates are 1. Infeasible targets are
    approximated as closely as possible, and a warning reports the deviation.

    Adds `n_tokens` (word count), `posteriors` (a map keyed by domain), `rate`, and `copies` (the
    rate after unbiased stochastic rounding). A null text or one with no words has rate 0 and null
    posteriors. Duplicate rows each count, and null ids are treated like any other id.
    """
    if not targets or any(not 0 <= weight < math.inf for weight in targets.values()):
        raise ValueError(
            "The targets must name domains with finite, nonnegative weights"
        )
    corpus = Corpus(documents)
    with staging(documents.sparkSession, "mixing") as stage:
        classifier = fit_domain_classifier(labeled_examples, list(targets), stage)
        if missing_domains := [
            domain for domain in targets if domain not in classifier.domains
        ]:
            logger.warning(
                "Targets without examples are dropped: %s", ", ".join(missing_domains)
            )
        weights = [targets[domain] for domain in classifier.domains]
        posteriors = stage(classifier.posteriors(corpus.rows))
        rates = materialize_for_session(
            fit_rates(posteriors, weights, settings, stage), "mixing-rates"
        )

    rate = F.coalesce("rate", F.lit(0.0))
    domain_names = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    return corpus.result(
        corpus.beside(rates),
        n_tokens=F.coalesce("n_tokens", F.lit(0)),
        posteriors=F.map_from_arrays(domain_names, "posteriors"),
        rate=rate,
        copies=F.floor(rate + uniform(F.lit(settings.seed), *ROW_KEY)),
    )


def resample_mixture(mixture: DataFrame) -> DataFrame:
    """Replicate each row from `mix_to_targets` `copies` times, adding a `copy` index.

    Rows with null or zero `copies` are dropped. A rare domain may need heavy upsampling from only a
    few documents, so rows with many copies are repartitioned across tasks to avoid skew. The other
    rows are not shuffled.
    """
    table = AliasedTable(mixture)
    num_partitions = int(mixture.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = table.rows.withColumns(
        {"copy": F.lit(0).cast("long"), "run": table.given("copies")}
    )
    is_long_run = F.col("run") > _RUN_LENGTHS[-1]
    skewed_rows = rows.where(is_long_run)
    for max_length in _RUN_LENGTHS:
        skewed_rows = _split_runs(skewed_rows, max_length).repartition(num_partitions)
    return table.result(
        _split_runs(rows.where(~is_long_run).union(skewed_rows), 1), "copy"
    )


def _split_runs(rows: DataFrame, max_length: int) -> DataFrame:
    """Split each `run` of copies, starting at index `copy`, into runs of at most `max_length`."""
    exploded = rows.withColumn(
        "piece", F.explode(index_range(F.ceil(F.col("run") / max_length)))
    )
    offset = F.col("piece") * max_length
    updated_columns = {
        "copy": F.col("copy") + offset,
        "run": F.least(F.col("run") - offset, F.lit(max_length)),
    }
    return exploded.withColumns(updated_columns).drop("piece")


def fit_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    settings: MixingSettings,
    stage: Stage,
) -> DataFrame:
    """Fit a sampling `rate`, initially 1, for rows with `n_tokens`, `repeats` and `posteriors`.

    Each domain's squared error and each document's gradient are normalized by their respective
    token counts. This makes the gradient 1-Lipschitz, so a step size of 1 is safe at any scale.
    Nesterov momentum speeds up convergence when domains overlap, and restarts if the loss rises.
    """
    rows = posteriors.withColumns({"rate": F.lit(1.0), "last_rate": F.lit(1.0)})
    if not sum(weights):
        return rows.drop("last_rate")
    initial_totals = totals = prev_totals = _compute_domain_totals(rows, len(weights))
    token_budget = settings.token_ratio * sum(initial_totals)
    target_totals = [token_budget * weight / sum(weights) for weight in weights]
    scales = [1 / max(tokens, 1.0) for tokens in initial_totals]

    def compute_loss(actual_totals: Sequence[float]) -> float:
        return sum(
            scale * (target - actual) ** 2
            for scale, target, actual in zip(
                scales, target_totals, actual_totals, strict=True
            )
        )

    def max_share_error(actual_totals: Sequence[float]) -> float:
        return max(
            abs(target - actual)
            for target, actual in zip(target_totals, actual_totals, strict=True)
        ) / (token_budget or 1)

    steps_since_restart = 0
    for step in range(1, settings.max_steps + 1):
        momentum = steps_since_restart / (steps_since_restart + 3)
        scaled_residuals = [
            scale * (target - current - momentum * (current - previous))
            for scale, target, current, previous in zip(
                scales, target_totals, totals, prev_totals, strict=True
            )
        ]
        lookahead_rate = F.col("rate") + momentum * (F.col("rate") - F.col("last_rate"))
        next_rate = F.greatest(
            lookahead_rate + _dot(F.col("posteriors"), scaled_residuals), F.lit(0.0)
        )
        rows = rows.withColumns({"rate": next_rate, "last_rate": F.col("rate")})
        if step % _CHECKPOINT_INTERVAL == 0:
            rows = stage(rows)
        totals, prev_totals = _compute_domain_totals(rows, len(weights)), totals
        if math.dist(totals, prev_totals) <= settings.tolerance * token_budget:
            break
        steps_since_restart = (
            steps_since_restart + 1
            if compute_loss(totals) < compute_loss(prev_totals)
            else 0
        )
    else:
        raise RatesNotConverged(
            f"The rates still change after {settings.max_steps} steps, with a domain's share "
            f"{max_share_error(totals):.4f} off its target; raise max_steps or the tolerance"
        )
    level = (
        logging.WARNING
        if max_share_error(totals) > _TARGET_MISS_THRESHOLD
        else logging.INFO
    )
    logger.log(
        level,
        "The best rates leave a domain's share %.4f off its target",
        max_share_error(totals),
    )
    return rows.drop("last_rate")


def _compute_domain_totals(rows: DataFrame, num_domains: int) -> list[float]:
    tokens = F.col("rate") * F.col("repeats") * F.col("n_tokens")
    totals = rows.agg(
        *(F.sum(tokens * F.col("posteriors")[d]) for d in range(num_domains))
    ).first()
    return [value or 0.0 for value in totals]


def _dot(values: Column, factors: Sequence[float]) -> Column:
    return reduce(add, (values[i] * factor for i, factor in enumerate(factors)))
