import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import collect_by_doc_id, make_df, random_text
from tipmeter.llm import queries
from tipmeter.llm.mixing import (
    MixingSettings,
    RatesNotConverged,
    resample_mixture,
    fit_rates,
    mix_to_targets,
)
from tipmeter.llm.staging import staging

NORTH = "ka lo mi".split()
SOUTH = "ru sa te".split()


def fit_rates_and_totals(
    spark, posteriors: np.ndarray, tokens: np.ndarray, weights: list, **settings
):
    rows = [
        (i, int(n), 1.0, p.tolist()) for i, (n, p) in enumerate(zip(tokens, posteriors))
    ]
    schema = "doc_id long, n_tokens long, repeats double, posteriors array<double>"
    with staging(spark, "test") as stage:
        memberships_df = make_df(spark, rows, schema)
        results = collect_by_doc_id(
            fit_rates(memberships_df, weights, MixingSettings(**settings), stage)
        )
    rates = np.array([results[i].rate for i in range(len(rows))])
    return rates, (rates * tokens) @ posteriors / tokens.sum()


def test_soft_memberships_reach_targets_with_some_zero_rates(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1.0, 0.5, 0.3], 300)
    tokens = rng.integers(1, 900, 300)
    rates, shares = fit_rates_and_totals(spark, posteriors, tokens, [3.0, 7.0, 10.0])
    assert rates.min() == 0
    assert shares == pytest.approx([0.15, 0.35, 0.5], abs=0.005)


def test_infeasible_targets_get_least_squares_fit(spark):
    rates, _ = fit_rates_and_totals(
        spark, np.array([[0.8, 0.2], [0.6, 0.4]]), np.array([10, 10]), [0, 1]
    )
    scales = np.array([1 / 14, 1 / 6])
    optimal_rate = scales[1] * 4 * 20 / (scales @ [6**2, 4**2])
    assert rates == pytest.approx([0, optimal_rate], abs=0.02)


def test_fit_is_optimal_over_all_active_sets(spark, caplog):
    rng = np.random.default_rng(1)
    weights = np.array([0.05, 0.05, 0.9])
    posteriors = rng.dirichlet([2.0] * 3, 8)
    tokens = rng.integers(50, 100, 8)
    contributions = tokens[:, None] * posteriors / tokens.sum()
    scales = contributions.sum(axis=0) ** -0.5
    fits = []
    for active_set in (
        list(subset) for count in (1, 2, 3) for subset in combinations(range(8), count)
    ):
        rates = np.linalg.lstsq(
            (contributions[active_set] * scales).T, weights * scales
        )[0]
        fits += [rates @ contributions[active_set]] * bool(rates.min() >= 0)
    optimal_shares = min(
        fits, key=lambda shares: (((shares - weights) * scales) ** 2).sum()
    )

    _, shares = fit_rates_and_totals(spark, posteriors, tokens, weights.tolist())
    assert shares == pytest.approx(optimal_shares, abs=0.002)
    assert f"share {np.abs(shares - weights).max():.4f} off its target" in caplog.text


def test_non_converged_fit_raises_with_residual_error(spark):
    posteriors = np.array([[0.8, 0.2], [0.6, 0.4]])
    tokens = np.array([10, 10])
    with pytest.raises(
        RatesNotConverged, match=r"after 2 steps, with a domain's share 0\.\d+ off"
    ):
        fit_rates_and_totals(spark, posteriors, tokens, [0, 1], max_steps=2)


def test_assigns_soft_domain_memberships_and_resamples(spark):
    rng = random.Random(0)
    examples = [
        (random_text(rng, 300, NORTH), "north"),
        (random_text(rng, 300, SOUTH), "south"),
        ("ka", None),
    ]
    rows = [
        (i, random_text(rng, 20, SOUTH if i < 100 else NORTH)) for i in range(400)
    ] + [(400, "ka ru")]
    examples_df = make_df(spark, examples, "text string, domain string")
    mixed_df = mix_to_targets(
        make_df(spark, rows), examples_df, {"north": 1, "south": 3}
    )
    results = collect_by_doc_id(mixed_df)
    assert results[400].posteriors == pytest.approx({"north": 0.5, "south": 0.5})
    assert (results[0].rate, results[100].rate) == pytest.approx((3, 1 / 3), abs=0.01)
    copy_counts = Counter(row.doc_id for row in resample_mixture(mixed_df).collect())
    assert copy_counts == Counter(
        {doc_id: row.copies for doc_id, row in results.items()}
    )
    assert sum(
        copy_counts[i] for i in range(100)
    ) / copy_counts.total() == pytest.approx(0.75, abs=0.05)


def test_resampling_spreads_skewed_copy_counts_across_partitions(spark):
    counts = [None, 0, 1, 63, 64, 65, 128, 700, 65_536, 140_001]
    mixed_df = make_df(
        spark, list(enumerate(counts)), "run long, copies long"
    ).coalesce(1)
    resampled = (
        resample_mixture(mixed_df)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    copy_indices = resampled.groupby("run")["copy"].agg(sorted).to_dict()
    assert copy_indices == {
        row: list(range(count)) for row, count in enumerate(counts) if count
    }
    assert resampled.task.value_counts().max() < len(resampled) / 6


def test_corpus_is_unchanged_without_examples(spark, caplog):
    examples_df = make_df(spark, [], "text string, domain string")
    row = mix_to_targets(
        make_df(spark, [(1, "ka lo")]), examples_df, {"north": 1}
    ).first()
    assert (row.n_tokens, row.posteriors, row.rate, row.copies) == (2, {}, 1.0, 1)
    assert "Targets without examples are dropped: north" in caplog.text


def test_report_meets_targets_and_classifies_unlabelled_documents(spark, sample_dir):
    rates = queries.mixture_rates(spark, sample_dir).toPandas().set_index("doc_id")
    for domain, share in queries.DOMAIN_TARGETS.items():
        tokens = (rates.rate * rates.n_tokens * rates[f"p_{domain}"]).sum()
        assert tokens / rates.n_tokens.sum() == pytest.approx(share, abs=0.002)
    labels_df = queries.table(spark, sample_dir, "labels")
    unlabelled_df = queries.table(spark, sample_dir, "documents").join(
        labels_df, "doc_id", "left_anti"
    )
    predicted = rates.filter(like="p_").idxmax(axis=1)
    is_correct = [
        predicted[r.doc_id] in (f"p_{r.lang}", "p_low_quality")
        for r in unlabelled_df.collect()
    ]
    assert np.mean(is_correct) > 0.95
    assert (predicted == "p_low_quality").mean() < 0.2
