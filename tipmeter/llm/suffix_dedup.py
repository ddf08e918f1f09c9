"""Exact substring deduplication using a distributed sparse suffix array.

Suffixes are range-partitioned on their leading bytes using sampled splitters. Each range is a
bucket, which one task sorts with multikey quicksort. A splitter may fall within a run of equal
prefixes, which avoids skew when a passage occurs in, say, a third of all documents. Windows left
unresolved at either end of a bucket are then compared across bucket boundaries.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.llm.batches import find_run_starts, split_batches
from tipmeter.llm.corpus import ROW_KEY, Corpus
from tipmeter.llm.expressions import let, total
from tipmeter.llm.staging import Stage, materialize_for_session, staging
from tipmeter.llm.suffix_sort import (
    ANCHOR_BYTES,
    MAX_WINDOW_BYTES,
    Stretches,
    split_anchored_segments,
    mark_repeated_windows,
    valid_window_mask,
)

# Caps the broadcast splitters at 24 MB. Past this limit, buckets grow in size instead of number.
MAX_BUCKETS = 1 << 20

_SAMPLES_PER_BUCKET = 64
_PAYLOAD_SCHEMA = "bucket int, fields binary, content binary"
_MATCH_SCHEMA = "doc_id long, text_key long, start int, end int, undecided binary"


@dataclass(frozen=True)
class SuffixSettings:
    """`window` is the minimum repeat length in bytes. The other settings do not affect the result.

    Each task sorts about `bucket_suffixes` suffixes. Buckets are processed in `passes` passes; each
    pass rereads the texts but needs proportionally less shuffle space. A single shuffle writes to
    at most `fan_out` ranges to keep its payloads large; more buckets require multiple shuffles.
    """

    window: int = 50
    bucket_suffixes: int = 300_000
    passes: int = 2
    fan_out: int = 1024

    def __post_init__(self):
        if not ANCHOR_BYTES <= self.window <= MAX_WINDOW_BYTES:
            raise ValueError(
                f"The window must have {ANCHOR_BYTES} to {MAX_WINDOW_BYTES} bytes"
            )
        if self.passes < 1 or self.fan_out < 2:
            raise ValueError(
                "There must be at least one pass, and a fan-out of at least two"
            )


def remove_repeated_passages(
    documents: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller id.

    Adds `n_bytes`, `n_removed`, `removed_spans` (maximal runs, as `start` and exclusive `end`) and
    `kept_bytes`, which is binary because a removal may split a multi-byte character. Windows are
    compared on the original input, never cross documents, and may repeat within the first document
    that contains them. Null text is treated as empty. Rows with a null id are left intact and cause
    no removals from other rows.
    """
    corpus = Corpus(documents)
    # Truncate to 32 bits: every suffix carries this key, and it only distinguishes texts of one id.
    df = corpus.rows.withColumn("text_key", F.col("text_key").bitwiseAND((1 << 32) - 1))
    texts = df.where("doc_id IS NOT NULL").select(*ROW_KEY, "text")
    with staging(documents.sparkSession, "suffixes") as stage:
        splitters = _sample_splitters(texts, settings, stage)
        broadcast_splitters = documents.sparkSession.sparkContext.broadcast(splitters)
        buckets = range(len(splitters) + 1)
        buckets_per_pass = math.ceil(len(buckets) / settings.passes)
        pass_results = [
            stage(
                _partition_and_sort_buckets(
                    texts,
                    broadcast_splitters,
                    buckets[start : start + buckets_per_pass],
                    settings,
                )
            )
            for start in buckets[::buckets_per_pass]
        ]
        broadcast_splitters.destroy()
        spans = materialize_for_session(
            _merge_duplicate_spans(reduce(DataFrame.union, pass_results), stage),
            "repeated-passages",
        )

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    joined_df = corpus.beside(spans, df).withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )
    return corpus.result(
        joined_df,
        n_bytes=F.octet_length("text").cast("long"),
        n_removed=total(F.transform("spans", lambda span: span["end"] - span["start"])),
        removed_spans=F.col("spans"),
        kept_bytes=_bytes_outside_spans(F.col("text"), F.col("spans")),
    )


def _sample_splitters(
    texts: DataFrame, settings: SuffixSettings, stage: Stage
) -> np.ndarray:
    """Sample windows at a fixed stride and pick evenly spaced anchor keys as range splitters."""
    window = settings.window
    windows_per_suffix = (window - ANCHOR_BYTES + 2) // 2
    stride = math.ceil(
        settings.bucket_suffixes * windows_per_suffix / _SAMPLES_PER_BUCKET
    )

    def extract_range_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for segments in split_anchored_segments(batch, window):
                yield pa.record_batch({"key": segments.range_keys().tolist()})

    first_start = F.pmod(F.xxhash64(*ROW_KEY), F.lit(stride))
    last_start = F.octet_length("text") - window
    starts = F.when(
        first_start <= last_start, F.sequence(first_start, last_start, F.lit(stride))
    )
    sample_df = stage(
        texts.withColumn("at", F.explode(starts))
        .select(
            F.xxhash64("doc_id", "at").alias("doc_id"),
            "text_key",
            F.substring(F.col("text").cast("binary"), F.col("at") + 1, window).alias(
                "text"
            ),
        )
        .mapInArrow(extract_range_keys, "key binary")
    )
    step = max(_SAMPLES_PER_BUCKET, math.ceil(sample_df.count() / MAX_BUCKETS))
    rank_in_partition = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1
    keys_df = sample_df.repartitionByRange("key").sortWithinPartitions("key")
    keys_df = keys_df.withColumn("rank", rank_in_partition).where(
        F.col("rank") % step == 0
    )
    return np.unique(
        np.array(keys_df.toArrow()["key"].to_pylist(), f"S{ANCHOR_BYTES + 8}")
    )


def _partition_and_sort_buckets(
    texts: DataFrame, splitters: Broadcast, buckets: range, settings: SuffixSettings
) -> DataFrame:
    """Range-partition the given buckets' suffixes, coarsest ranges first, and sort each bucket."""
    partition_fn = partial(
        _partition_segments, splitters=splitters, buckets=buckets, settings=settings
    )
    range_width = 1
    while len(buckets) > range_width * settings.fan_out:
        range_width *= settings.fan_out
    split_fn = partial(_split_into_segments, window=settings.window)
    payloads = texts.mapInArrow(
        partial(partition_fn, split_fn, range_width), _PAYLOAD_SCHEMA
    )
    while range_width > 1:
        salted_bucket = F.col("bucket") + F.pmod(
            F.spark_partition_id(), F.lit(range_width)
        )
        range_width //= settings.fan_out
        payloads = payloads.repartitionById(len(buckets), salted_bucket).mapInArrow(
            partial(partition_fn, _unpack_segments, range_width), _PAYLOAD_SCHEMA
        )
    return payloads.repartitionById(len(buckets), "bucket").mapInArrow(
        partial(_sort_bucket, window=settings.window), _MATCH_SCHEMA
    )


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[Stretches]:
    """Split a partition's rows into segments, skipping duplicate rows to avoid bucket skew."""
    seen = set()
    for batch in split_batches(batches):
        keys = zip(*(batch[name].to_pylist() for name in ROW_KEY), strict=True)
        new_rows = {key: index for index, key in enumerate(keys) if key not in seen}
        seen.update(new_rows)
        if new_rows:
            yield from split_anchored_segments(
                batch.take(list(new_rows.values())), window
            )


def _unpack_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[Stretches]:
    for batch in batches:
        yield from map(
            Stretches.unpack, batch["fields"].to_pylist(), batch["content"].to_pylist()
        )


def _coalesce_segments(
    parts: Iterable[Stretches], target_size: int
) -> Iterator[Stretches]:
    buffer, count = [], 0
    for part in parts:
        if len(part):
            buffer.append(part)
            count += len(part)
        if count >= target_size:
            yield Stretches.joined(buffer)
            buffer, count = [], 0
    if buffer:
        yield Stretches.joined(buffer)


def _partition_segments(
    read_segments: Callable[[Iterable[pa.RecordBatch]], Iterator[Stretches]],
    range_width: int,
    batches: Iterable[pa.RecordBatch],
    splitters: Broadcast,
    buckets: range,
    settings: SuffixSettings,
) -> Iterator[pa.RecordBatch]:
    """Pack segments into one payload per `range_width` buckets, keyed by the range's first bucket."""
    for segments in _coalesce_segments(
        read_segments(batches), settings.bucket_suffixes
    ):
        bucket_ids = (
            np.searchsorted(splitters.value, segments.range_keys()) - buckets.start
        )
        selected = np.flatnonzero((bucket_ids >= 0) & (bucket_ids < len(buckets)))
        if not len(selected):
            continue
        selected = selected[
            np.argsort(bucket_ids[selected] // range_width, kind="stable")
        ]
        range_ids = bucket_ids[selected] // range_width * range_width
        run_starts = find_run_starts(range_ids)
        packed = [
            segments[indices].pack() for indices in np.split(selected, run_starts[1:])
        ]
        fields, content = map(list, zip(*packed, strict=True))
        yield pa.record_batch(
            {
                "bucket": range_ids[run_starts].astype(np.int32),
                "fields": fields,
                "content": content,
            }
        )


def _sort_bucket(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bucket's duplicate spans, then the boundary windows that are still `undecided`."""
    bucket = next(_coalesce_segments(_unpack_segments(batches), math.inf), None)
    if bucket is None:
        return
    duplicate_mask, boundary_rows = mark_repeated_windows(bucket, window)

    def build_match_batch(
        segments: Stretches,
        first_window: np.ndarray,
        last_window: np.ndarray,
        undecided: pa.Array,
    ):
        return pa.record_batch(
            {name: segments.fields[name].astype(np.int64) for name in ROW_KEY}
            | {
                "start": (segments.fields["start"] + first_window).astype(np.int32),
                "end": (segments.fields["start"] + last_window + window).astype(
                    np.int32
                ),
                "undecided": undecided.cast(pa.binary()),
            }
        )

    duplicate_rows = np.flatnonzero(duplicate_mask.any(axis=1))
    rows, edges = np.nonzero(
        np.diff(duplicate_mask[duplicate_rows], axis=1, prepend=False, append=False)
    )
    yield build_match_batch(
        bucket[duplicate_rows[rows[::2]]],
        edges[::2],
        edges[1::2] - 1,
        pa.nulls(len(rows) // 2),
    )

    for chunk in np.array_split(boundary_rows, math.ceil(len(boundary_rows) / 4096)):
        rows, columns = np.nonzero(
            valid_window_mask(bucket[chunk], window) & ~duplicate_mask[chunk]
        )
        segments = bucket[chunk[rows]]
        content = sliding_window_view(bucket.data, window)[segments.places + columns]
        windows = pa.Array.from_buffers(
            pa.binary(window), len(rows), [None, pa.py_buffer(content)]
        )
        yield build_match_batch(segments, columns, columns, windows)


def _merge_duplicate_spans(matches: DataFrame, stage: Stage) -> DataFrame:
    """Resolve the windows at bucket boundaries and merge each row's spans into maximal runs."""
    undecided = matches.where("undecided IS NOT NULL")
    min_doc_ids = stage(
        undecided.groupBy("undecided").agg(F.min("doc_id").alias("owner"))
    )
    boundary_duplicates = (
        undecided.join(min_doc_ids, "undecided").where("doc_id > owner").drop("owner")
    )
    starts, ends = F.col("starts"), F.col("ends")
    # With starts and ends sorted independently, a run ends wherever the next start exceeds the end.
    run_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    run_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return (
        matches.where("undecided IS NULL")
        .unionByName(boundary_duplicates)
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(
            *(
                F.sort_array(F.collect_list(name)).alias(f"{name}s")
                for name in ("start", "end")
            )
        )
        .select(
            *ROW_KEY,
            F.arrays_zip(run_starts.alias("start"), run_ends.alias("end")).alias(
                "spans"
            ),
        )
    )


def _bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of `text` outside `spans`, which must be sorted and disjoint."""

    def concat_gaps(content: Column) -> Column:
        def slice_as_hex(start: Column, end: Column) -> Column:
            return F.hex(F.substring(content, start + 1, end - start))

        gap_starts = F.array_prepend(spans["end"], 0)
        gap_ends = F.array_append(spans["start"], F.length(content))
        return F.unhex(F.array_join(F.zip_with(gap_starts, gap_ends, slice_as_hex), ""))

    content = text.cast("binary")
    return F.when(F.size(spans) == 0, content).otherwise(let(content, concat_gaps))
