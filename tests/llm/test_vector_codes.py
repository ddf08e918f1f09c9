"""Tests for product quantization against a brute-force k-means reference."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import make_df
from tipmeter.llm import queries
from tipmeter.llm.code_bounds import Bounds, Subvectors, compute_centroid_drift
from tipmeter.llm.vector_codes import QuantizationSettings, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_k_means(vectors: list[list[float]], settings: QuantizationSettings):
    """Return the codes, quantization errors and codebooks for vectors sorted by ID."""
    quantized = np.floor(np.array(vectors, np.float64) * settings.scale).astype(
        np.int64
    )
    subvectors = quantized.reshape(len(quantized), settings.parts, -1).swapaxes(0, 1)
    codebooks = subvectors[:, : settings.entries].copy()
    for rounds_left in reversed(range(settings.rounds + 1)):
        distances = ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        for subspace in range(settings.parts if rounds_left else 0):
            for cluster in set(nearest[subspace]):
                members = subvectors[subspace, nearest[subspace] == cluster]
                codebooks[subspace, cluster] = members.sum(axis=0) // len(members)
    codes = [bytes(code) for code in nearest.T.tolist()]
    return codes, distances.min(axis=2).sum(axis=0).tolist(), codebooks


@pytest.mark.parametrize("spread", [3, 200, 10**8])
def test_bounded_search_matches_brute_force_as_centroids_drift(spread):
    rng = np.random.default_rng(0)
    points, codebooks = (
        rng.integers(spread, size=size) for size in ((900, 2, 3), (2, 20, 3))
    )
    bounds = Subvectors(points, codebooks).search(6)
    search_counts = Counter()
    for num_candidates in (6, 6, 4, 4, 1):
        offsets = rng.integers(-1, 2, codebooks.shape) * math.ceil(spread / 30)
        previous = codebooks
        codebooks = codebooks + offsets * (rng.random((2, 20, 1)) < 0.5)
        bounds, candidates_used = Subvectors(points, codebooks).follow(
            bounds.narrowed(num_candidates), compute_centroid_drift(previous, codebooks)
        )
        distances = ((points[:, :, None] - codebooks) ** 2).sum(axis=3)
        assert (
            bounds.entries[:, 0].tolist() == distances.argmin(axis=2).ravel().tolist()
        )
        assert (np.diff(bounds.lower) >= 0).all()
        search_counts.update(
            "certain" if n == 1 else "listed" if n <= num_candidates else "all"
            for n in candidates_used
        )
    assert (
        spread == 3
        or min(search_counts[kind] for kind in ("certain", "listed", "all")) > 500
    )


@pytest.mark.parametrize("spread, entries", [(3, 20), (200, 20), (10**8, 20), (200, 1)])
def test_packing_only_loosens_bounds_by_at_most_one_percent(spread, entries):
    rng = np.random.default_rng(0)
    sizes = ((900, 2, 3), (2, entries, 3))
    exact = Subvectors(*(rng.integers(spread, size=size) for size in sizes)).search(
        min(entries, 6)
    )
    unpacked = Bounds.unpacked(exact.entries, exact.packed())
    slack = np.column_stack(
        [exact.lower - unpacked.lower, unpacked.upper - exact.upper]
    )
    assert ((slack >= 0) & (slack <= exact.lower[:, -1:] / 100)).all()
    assert (np.diff(unpacked.lower) >= 0).all()


@pytest.mark.parametrize("largest", [127, 128, 2**15])
def test_components_at_dtype_limits_stay_exact(spark, largest):
    vectors = [
        [-largest, 0.5],
        [largest, 1.5],
        [largest, -largest],
        [1.5 - largest, largest],
    ]
    settings = QuantizationSettings(parts=1, entries=2, rounds=1, scale=1)
    df = make_df(spark, [(i, vector, 0) for i, vector in enumerate(vectors)], SCHEMA)
    compressed = compress_vectors(df.coalesce(1), settings)
    codes, errors, codebooks = reference_k_means(vectors, settings)
    assert [row[3:] for row in sorted(compressed.rows.collect())] == list(
        zip(codes, errors)
    )
    assert np.array_equal(compressed.codebooks, codebooks)


def test_report_matches_reference_k_means(spark, sample_dir, tmp_path):
    rows = sorted(map(tuple, queries.table(spark, sample_dir, "embeddings").collect()))
    rows = [
        (vec_id, vector, label if vec_id % 7 else None)
        for vec_id, vector, label in rows
    ]
    invalid_vectors = [
        [value, *rows[0][1][1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_rows = [
        (-1 - i, vector, 1) for i, vector in enumerate([None, *invalid_vectors])
    ]
    make_df(spark, rows + invalid_rows, SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    codes, errors, codebooks = reference_k_means(
        [row[1] for row in rows], QuantizationSettings()
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors, strict=True):
        error_by_label[row[2]] += error
    assert sorted(map(tuple, queries.vector_codes(spark, str(tmp_path)).collect())) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(rows, codes, errors, strict=True)
    ]


def test_candidate_lists_shrink_as_centroids_converge_and_codes_stay_exact(spark):
    vectors = (
        np.random.default_rng(0).normal(size=(1500, 4)).astype(np.float32).tolist()
    )
    vectors[500:1000] = [vectors[3]] * 500
    settings = QuantizationSettings(parts=2, entries=32, rounds=4, scale=16)
    df = make_df(spark, [(i, vector, 0) for i, vector in enumerate(vectors)], SCHEMA)
    compressed = compress_vectors(df.repartition(5), settings)
    codes, errors, codebooks = reference_k_means(vectors, settings)
    assert [row[3:] for row in sorted(compressed.rows.collect())] == list(
        zip(codes, errors)
    )
    assert np.array_equal(compressed.codebooks, codebooks)
    assert compressed.listed_entries[0] == 8 > compressed.listed_entries[-1] >= 4


def test_encodes_and_decodes_edge_case_rows(spark, caplog):
    valid = [(1, [0.5, -0.3]), (1, [0.5, -0.3]), (1, [2.0, 2.0]), (None, [-1.0, 2.0])]
    invalid = [
        (0, None),
        (2, []),
        (3, [1.0]),
        (4, [0.1] * 5000),
        (5, [3e38, 0.0]),
        (None, None),
    ]
    indexed_rows = [(i, *row) for i, row in enumerate(valid + invalid)]
    conflicting_cols = dict.fromkeys(
        ["grid", "values", "row", "vector_key", "a.b", "CODE"], F.lit("given")
    )
    df = make_df(spark, indexed_rows, "number int, vec_id long, embedding array<float>")
    compressed = compress_vectors(
        df.withColumns(conflicting_cols), QuantizationSettings(parts=2)
    )
    actual = sorted(
        compressed.rows.withColumn("back", compressed.decode(F.col("code"))).collect()
    )

    assert [row.code for row in actual] == [
        b"\0\0",
        b"\0\0",
        b"\2\2",
        b"\3\2",
        *[None] * 6,
    ]
    assert [row.error for row in actual] == [0] * 4 + [None] * 6
    assert [row.back for row in actual[4:]] == [None] * 6
    for row in actual[:4]:
        assert row.back == pytest.approx(row.embedding, abs=1 / 512)
    assert {row[name] for row in actual for name in list(conflicting_cols)[:-1]} == {
        "given"
    }
    assert "4 vectors get no code" in caplog.text


def test_handles_single_vector_and_empty_input(spark):
    single_row_df = make_df(spark, [(7, [0.25] * 16, None)], SCHEMA)
    assert compress_vectors(single_row_df).rows.first()[3:] == (bytes(16), 0)
    empty_result = compress_vectors(single_row_df.limit(0))
    assert (empty_result.rows.collect(), empty_result.codebooks.size) == ([], 0)
