"""Vector compression by product quantization, in exact integer arithmetic.

Vectors are split into subvectors, and a codebook is trained for each subspace by k-means over all
rows. Each iteration reads the previous iteration's table of distance bounds and writes a new one,
so at most two exist at a time. Training never shuffles the vectors: only each task's partial sums
per centroid are shuffled, and only the codebooks are broadcast.
"""

import json
import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.llm.batches import concat_text_bytes
from tipmeter.llm.code_bounds import Bounds, Subvectors, compute_centroid_drift
from tipmeter.llm.corpus import AliasedTable
from tipmeter.llm.shared import BroadcastValue
from tipmeter.llm.staging import materialize_for_session
from tipmeter.runtime.scratch import work_folder

logger = logging.getLogger(__name__)

_ROW_KEY = ("vec_id", "vector_key")
_CODES_SCHEMA = "vec_id long, vector_key long, code binary, error long"

# Spark copies a binary value in bulk, but converts and encodes an array element by element.
_BOUNDS_SCHEMA = "grid binary, entries binary, bounds binary, rivals binary"

# Limits the distance matrix of one exhaustive search to a few megabytes.
_COMPONENTS_PER_BATCH = 32_768

# Each subvector's candidate list starts at a quarter of its codebook. The lists then shrink to the
# length that would have covered 99% of the subvectors they resolved, but not below an eighth.
_FIRST_SHARE = 1 / 4
_LEAST_SHARE = 1 / 8
_PARTS_SERVED = 0.99


@dataclass(frozen=True)
class QuantizationSettings:
    """A component x is quantized to floor(`scale` * x), and a code has one byte per subvector.

    Vectors are split into `parts` subvectors. Each codebook has `entries` centroids and is trained
    for `rounds` k-means iterations.
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self):
        if (
            min(self.parts, self.entries, self.scale, self.rounds + 1) < 1
            or self.entries > 256
        ):
            raise ValueError(
                "Codes need parts, a scale, and 1 to 256 entries per codebook"
            )


@dataclass(frozen=True)
class CompressedVectors:
    """The encoded `rows`, and the integer `codebooks` indexed by subspace, centroid and component.

    `listed_entries` is the number of candidate centroids each assignment step kept bounds for.
    """

    rows: DataFrame
    codebooks: np.ndarray
    scale: int
    listed_entries: tuple[int, ...]

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each quantization interval."""
        centroids_json = json.dumps(((self.codebooks + 0.5) / self.scale).tolist())

        def lookup_centroid(codebook: Column, position: Column) -> Column:
            byte = F.substring(code, position + 1, F.lit(1))
            return codebook[F.conv(F.hex(byte), 16, 10).cast("int")]

        codebooks = F.from_json(F.lit(centroids_json), "array<array<array<double>>>")
        return F.when(
            code.isNotNull(), F.flatten(F.transform(codebooks, lookup_centroid))
        )


def compress_vectors(
    vectors: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    vector: str = "embedding",
) -> CompressedVectors:
    """Train codebooks on all rows of `vec_id` and `vector`, and add `code` and `error` columns.

    The codebooks are initialized from the vectors with the smallest ids, so a table with too few
    vectors yields smaller codebooks. Each iteration assigns every subvector to its nearest
    centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to the
    floor of its mean. `code` holds the centroid indices from a final assignment, and `error` the
    sum of squared distances in fixed-point units.

    Both are null for a vector that is null or has a null or non-finite component. They are also
    null, with a warning, if its squared distances could overflow 64 bits, or if its dimension is
    not the most common one divisible by `settings.parts`. Such rows do not affect training.

    Each input row produces one output row, so an empty input gives an empty result with empty
    codebooks. Duplicate rows all count in training and get identical codes. For initialization,
    null ids sort last and equal ids are ordered by vector. Other columns pass through, unless
    their names collide with an output column.
    """
    table = AliasedTable(vectors)
    values = table.given(vector).cast("array<double>")
    keyed_df = table.rows.withColumns(
        {"vec_id": table.given("vec_id").cast("long"), "vector_key": F.xxhash64(values)}
    )
    valid_df, dtype = _filter_valid_vectors(
        keyed_df.select(*_ROW_KEY, values.alias("values")), settings
    )
    codes, codebooks, candidate_counts = _refine_codebooks(valid_df, dtype, settings)
    codes = codes.select(F.struct(*_ROW_KEY).alias("row"), "code", "error")
    encoded_df = keyed_df.join(
        codes.hint("shuffle_hash"), F.struct(*_ROW_KEY) == F.col("row"), "left"
    )
    return CompressedVectors(
        table.result(encoded_df, "code", "error"),
        codebooks,
        settings.scale,
        tuple(candidate_counts),
    )


def _filter_valid_vectors(
    df: DataFrame, settings: QuantizationSettings
) -> tuple[DataFrame, np.dtype]:
    """Return the encodable vectors and the smallest dtype that fits their fixed-point values."""
    # These predicates are null for a vector with a null component, so it is filtered out too.
    has_nan, has_inf, has_neg_inf = (
        F.array_contains("values", x) for x in (math.nan, math.inf, -math.inf)
    )
    finite_df = df.where(~(has_nan | has_inf | has_neg_inf))
    length = F.size("values")
    max_abs = (
        F.greatest(F.array_max("values"), -F.array_min("values")) * settings.scale + 1
    )
    is_encodable = (
        (length > 0)
        & (length % settings.parts == 0)
        & (length * (2 * max_abs) ** 2 < 2.0**62)
    )
    length_stats = finite_df.groupBy(F.when(is_encodable, length).alias("length")).agg(
        F.count("*").alias("count"), F.max(max_abs).alias("largest")
    )
    sort_key = F.when(
        F.col("length").isNotNull(), F.struct("count", "length", "largest")
    )
    most_common, total = length_stats.agg(F.max(sort_key), F.sum("count")).first()
    num_valid, dimension, magnitude = most_common or (0, 0, 1)
    if total and num_valid < total:
        logger.warning(
            "%d vectors get no code for their length or magnitude", total - num_valid
        )
    return finite_df.where(is_encodable & (length == dimension)), np.min_scalar_type(
        -math.ceil(magnitude)
    )


@dataclass(frozen=True)
class _AssignmentStep:
    """A pass that finds each subvector's nearest centroid and keeps bounds for `listed` candidates.

    The first pass reads the `values` column. Later passes read the previous pass's distance
    bounds, and `drift` is an upper bound on how far the centroids have moved since then.
    """

    codebooks: np.ndarray
    listed: int
    scale: int
    grid_type: np.dtype
    drift: np.ndarray | None = None

    def apply(self, batch: pa.RecordBatch, with_bounds: bool) -> pa.RecordBatch:
        if self.drift is None:
            values = batch["values"].flatten().to_numpy()
            subvectors = Subvectors(_to_fixed_point(values, self.scale), self.codebooks)
            bounds = subvectors.search(self.listed)
            candidates_used = np.full(len(subvectors.points), self.listed + 1)
        else:
            subvectors = Subvectors(
                _numbers(batch["grid"], self.grid_type), self.codebooks
            )
            stored = (_numbers(batch[name]) for name in ("entries", "bounds"))
            prev_bounds = Bounds.unpacked(
                *(array.reshape(len(subvectors.points), -1) for array in stored)
            )
            bounds, candidates_used = subvectors.follow(
                prev_bounds.narrowed(self.listed), self.drift
            )

        num_rows = len(batch)
        columns = {name: batch[name] for name in _ROW_KEY} | {
            "code": _to_binary_array(bounds.entries[:, 0], num_rows),
            "error": subvectors.errors(bounds).reshape(num_rows, -1).sum(axis=1),
        }
        if with_bounds:
            columns |= {
                "grid": _to_binary_array(subvectors.points, num_rows, self.grid_type),
                "entries": _to_binary_array(bounds.entries, num_rows),
                "bounds": _to_binary_array(bounds.packed(), num_rows),
                "rivals": _to_binary_array(candidates_used, num_rows),
            }
        return pa.record_batch(columns)


def _refine_codebooks(
    df: DataFrame, dtype: np.dtype, settings: QuantizationSettings
) -> tuple[DataFrame, np.ndarray, list[int]]:
    """Run k-means and return the final codes, the codebooks, and each pass's candidate count."""
    spark = df.sparkSession
    seed_rows = df.orderBy(F.asc_nulls_last("vec_id"), "values").take(settings.entries)
    if not seed_rows:
        return (
            spark.createDataFrame([], _CODES_SCHEMA),
            np.empty((settings.parts, 0, 0), np.int64),
            [],
        )

    seed_vectors = _to_fixed_point(
        np.array([row["values"] for row in seed_rows]), settings.scale
    )
    codebooks = seed_vectors.reshape(len(seed_rows), settings.parts, -1).swapaxes(0, 1)
    candidate_counts = [math.ceil(_FIRST_SHARE * len(seed_rows))]
    min_candidates = math.ceil(_LEAST_SHARE * len(seed_rows))
    step = _AssignmentStep(codebooks, candidate_counts[0], settings.scale, dtype)
    with work_folder(spark, "vector-bounds") as folder:
        for iteration in range(settings.rounds):
            path = f"{folder}/{iteration % 2}"
            with _run_assignment(df, step, with_bounds=True) as bounds_df:
                bounds_df.write.parquet(path, mode="overwrite", compression="zstd")
            df = spark.read.schema(bounds_df.schema).parquet(path)
            codebooks = _update_centroids(df, step)
            candidate_counts.append(
                _next_candidate_count(df, step.listed, min_candidates)
            )
            drift = compute_centroid_drift(step.codebooks, codebooks)
            step = replace(
                step, codebooks=codebooks, listed=candidate_counts[-1], drift=drift
            )
        with _run_assignment(df, step, with_bounds=False) as codes:
            return (
                materialize_for_session(codes.distinct(), "vector-codes"),
                codebooks,
                candidate_counts,
            )


@contextmanager
def _run_assignment(
    df: DataFrame, step: _AssignmentStep, with_bounds: bool
) -> Iterator[DataFrame]:
    """Yield the assignments. Write them inside the block, as the broadcast is destroyed on exit."""
    broadcast_step = BroadcastValue(df.sparkSession, step)
    batch_size = math.ceil(_COMPONENTS_PER_BATCH / step.codebooks[:, 0].size)

    def assign_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assignment = broadcast_step.load()
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield assignment.apply(batch[start : start + batch_size], with_bounds)

    try:
        yield df.mapInArrow(
            assign_centroids,
            f"{_CODES_SCHEMA}, {_BOUNDS_SCHEMA}" if with_bounds else _CODES_SCHEMA,
        )
    finally:
        broadcast_step.destroy()


def _to_fixed_point(values: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(values * scale).astype(np.int64)


def _numbers(binary_array: pa.Array, dtype: np.dtype = np.uint8) -> np.ndarray:
    return concat_text_bytes(binary_array, padding=0)[0].view(dtype).astype(np.int64)


def _to_binary_array(
    values: np.ndarray, num_rows: int, dtype: np.dtype = np.uint8
) -> pa.Array:
    data = pa.py_buffer(values.astype(dtype).tobytes())
    return pa.Array.from_buffers(
        pa.binary(data.size // num_rows), num_rows, [None, data]
    ).cast(pa.binary())


def _update_centroids(bounds_df: DataFrame, step: _AssignmentStep) -> np.ndarray:
    """Return the codebooks with each non-empty cluster's centroid set to the floor of its mean."""
    (num_subspaces, num_centroids, sub_dim), dtype = (
        step.codebooks.shape,
        step.grid_type,
    )

    def sum_by_centroid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((2, num_subspaces * num_centroids * sub_dim), np.int64)
        for batch in batches:
            centroid_ids = (
                _numbers(batch["code"]).reshape(-1, num_subspaces)
                + np.arange(num_subspaces) * num_centroids
            )
            flat_indices = (
                centroid_ids.reshape(-1, 1) * sub_dim + np.arange(sub_dim)
            ).ravel()
            np.add.at(sums, flat_indices, _numbers(batch["grid"], dtype))
            counts += np.bincount(flat_indices, minlength=len(counts))
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero, "total": sums[nonzero], "parts": counts[nonzero]}
        )

    sum_expr = "sum(CAST(total AS DECIMAL(25)))"
    updates = (
        bounds_df.select("grid", "code")
        .mapInArrow(sum_by_centroid, "cell long, total long, parts long")
        .groupBy("cell")
        .agg(
            F.expr(f"({sum_expr} - pmod({sum_expr}, sum(parts))) DIV sum(parts)").alias(
                "mean"
            )
        )
        .toArrow()
    )
    means = step.codebooks.flatten()
    means[updates["cell"].to_numpy()] = updates["mean"].to_numpy()
    return means.reshape(step.codebooks.shape)


def _next_candidate_count(
    bounds_df: DataFrame, num_candidates: int, min_candidates: int
) -> int:
    """Choose the next pass's candidate count from how many candidates the last pass used."""

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_candidates + 2, np.int64)
        for batch in batches:
            counts += np.bincount(_numbers(batch["rivals"]), minlength=len(counts))
        nonzero = np.flatnonzero(counts[: num_candidates + 1])
        yield pa.record_batch({"rivals": nonzero, "parts": counts[nonzero]})

    partial_counts = bounds_df.select("rivals").mapInArrow(
        build_histogram, "rivals long, parts long"
    )
    histogram = sorted(partial_counts.groupBy("rivals").sum("parts").collect())
    if not histogram:
        return num_candidates
    lengths, counts = np.transpose(histogram)
    required_length = lengths[
        np.searchsorted(np.cumsum(counts), _PARTS_SERVED * counts.sum())
    ]
    return max(min_candidates, int(required_length))
