"""Line deduplication: keep a line shared by several documents only in the first of them.

Two Bloom filters, tracking hashes seen at least once and at least twice, rule out nearly all unique
lines map-side. Only the candidate duplicates are shuffled, and they are compared as text.

The filters are partitioned into pages, with all bits for a line on the same page. No task holds
more than one full page while building them, so the filters scale to any number of lines.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.llm.batches import mix64, find_run_starts, split_batches
from tipmeter.llm.corpus import ROW_KEY, Corpus
from tipmeter.llm.expressions import remove_lines
from tipmeter.llm.staging import materialize_for_session, staging

MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# These settings give a false positive rate of about 1 in 400 unique lines.
_BITS_PER_LINE = 16
_NUM_PROBES = 4
_PAGE_BITS = 1 << 16

_FILTER_SCHEMA = "page long, bits array<long>"


def dedup_lines(
    documents: DataFrame,
    min_key_chars: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop each line whose key also appears in a document with a smaller id.

    Adds `n_lines`, `n_dropped` and `clean_text`. Texts are split on line feeds, so a null or
    empty text is one empty line. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. Lines with keys shorter than `min_key_chars` code points are always kept, as are
    repeats within the first document. Rows with a null id are excluded from deduplication.

    At most `max_broadcast_bytes` of the duplicate filter are broadcast, with a minimum of one page.
    The limit never changes the result.
    """
    corpus = Corpus(documents)
    texts = corpus.rows.where("doc_id IS NOT NULL").select(*ROW_KEY, "text")
    n_lines = F.size(F.split("text", "\n")).cast("long")
    total_lines = texts.agg(F.sum(n_lines)).first()[0] or 1
    pages = math.ceil(total_lines * _BITS_PER_LINE / _PAGE_BITS)

    with staging(documents.sparkSession, "lines") as stage:
        duplicate_filter = stage(build_duplicate_filter(texts, pages, min_key_chars))
        candidates = stage(
            find_candidate_lines(
                texts, duplicate_filter, pages, min_key_chars, max_broadcast_bytes
            )
        )
        duplicate_keys = stage(
            candidates.groupBy("key")
            .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last_holder"))
            .where("owner < last_holder")
        )
        dropped_lines = materialize_for_session(
            candidates.join(duplicate_keys, "key")
            .where("doc_id > owner")
            .groupBy(*ROW_KEY)
            .agg(F.collect_set("number").alias("dropped")),
            "dropped-lines",
        )
    return corpus.result(
        corpus.beside(dropped_lines),
        n_lines=n_lines,
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
        clean_text=remove_lines(F.col("text"), F.col("dropped")),
    )


def build_duplicate_filter(
    texts: DataFrame, pages: int, min_key_chars: int
) -> DataFrame:
    """Build a Bloom filter of lines seen in two or more texts, as `page` and `bits` (longs)."""
    return (
        texts.mapInArrow(
            partial(_build_batch_filters, pages=pages, min_key_chars=min_key_chars),
            "page long, once binary, twice binary",
        )
        .groupBy("page")
        .applyInArrow(_merge_page, _FILTER_SCHEMA)
    )


def find_candidate_lines(
    texts: DataFrame,
    duplicate_filter: DataFrame,
    pages: int,
    min_key_chars: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the `number` and `key` of each line that matches the duplicate filter.

    A filter too large to broadcast is folded to fit. The folded filter still rules out most unique
    lines map-side, so only the remaining lines are shuffled to join with the full filter.
    """
    lines = compute_line_probes(texts, pages, min_key_chars)
    broadcast_pages = max(1, 8 * max_broadcast_bytes // _PAGE_BITS)
    if pages <= broadcast_pages:
        lines = match_lines_to_filter(lines, F.broadcast(duplicate_filter), pages)
    else:
        lines = match_lines_to_filter(
            lines,
            F.broadcast(fold_filter(duplicate_filter, broadcast_pages)),
            broadcast_pages,
        )
        lines = match_lines_to_filter(
            lines, duplicate_filter.hint("shuffle_hash"), pages
        )
    return lines.select(*ROW_KEY, "number", "key")


def compute_line_probes(texts: DataFrame, pages: int, min_key_chars: int) -> DataFrame:
    """Return each line that meets `min_key_chars`, with its Bloom filter `page` and `probes`."""
    return texts.mapInArrow(
        partial(_compute_batch_probes, pages=pages, min_key_chars=min_key_chars),
        "doc_id long, text_key long, number int, key binary, page long, probes long",
    )


def fold_filter(bloom_filter: DataFrame, pages: int) -> DataFrame:
    """Shrink a Bloom filter by ORing together pages with the same page number modulo `pages`.

    Folding adds no false negatives, and few false positives because the duplicate filter is sparse.
    """
    folded = bloom_filter.withColumn("page", F.col("page") % pages)
    return folded.groupBy("page").applyInArrow(_union_pages, _FILTER_SCHEMA)


def match_lines_to_filter(
    lines: DataFrame, bloom_filter: DataFrame, pages: int
) -> DataFrame:
    """Keep the `compute_line_probes` rows that match a full or folded filter with `pages` pages."""

    def is_bit_set(probe: int) -> Column:
        bit = (
            F.shiftrightunsigned("probes", 16 * probe)
            .bitwiseAND(_PAGE_BITS - 1)
            .cast("int")
        )
        return F.getbit(F.col("bits")[F.shiftright(bit, 6)], bit % 64) == 1

    return (
        lines.join(
            bloom_filter.toDF("filter_page", "bits"),
            F.col("page") % pages == F.col("filter_page"),
        )
        .where(reduce(and_, map(is_bit_set, range(_NUM_PROBES))))
        .select(*lines.columns)
    )


def _extract_line_keys(
    batch: pa.RecordBatch, min_key_chars: int
) -> list[tuple[int, int, bytes]]:
    """Return (row index, line number, key) for each line that meets `min_key_chars`."""
    return [
        (row, line_number, key)
        for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist())
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n")))
        if len(key) >= 4 * min_key_chars
        or len(key.decode(errors="replace")) >= min_key_chars
    ]


def _compute_bit_addresses(
    keys: list[bytes], pages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's page and its four 16-bit offsets in that page, packed into one int64."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    return (hashes % pages).view(np.int64), mix64(hashes).view(np.int64)


def _compute_batch_probes(
    batches: Iterator[pa.RecordBatch], pages: int, min_key_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        if lines := _extract_line_keys(batch, min_key_chars):
            row_indices, line_numbers, keys = map(list, zip(*lines, strict=True))
            page, probes = _compute_bit_addresses(keys, pages)
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in ROW_KEY}
                | {
                    "number": np.int32(line_numbers),
                    "key": keys,
                    "page": page,
                    "probes": probes,
                }
            )


def _build_batch_filters(
    batches: Iterator[pa.RecordBatch], pages: int, min_key_chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial `once` and `twice` filters as set-bit offsets per touched page."""
    for batch in batches:
        bit_indices = [np.empty(0, np.int64)]
        for chunk in split_batches([batch]):
            distinct_row_keys = {
                (row, key) for row, _, key in _extract_line_keys(chunk, min_key_chars)
            }
            page, probes = _compute_bit_addresses(
                [key for _, key in distinct_row_keys], pages
            )
            bit_indices.append(
                np.repeat(page, _NUM_PROBES) * _PAGE_BITS + probes.view(np.uint16)
            )
        bits, counts = np.unique(np.concatenate(bit_indices), return_counts=True)
        if len(bits):
            page_starts = find_run_starts(bits // _PAGE_BITS)
            page_offsets = np.split(bits.astype(np.uint16), page_starts[1:])
            duplicate_masks = np.split(counts > 1, page_starts[1:])
            yield pa.record_batch(
                {
                    "page": bits[page_starts] // _PAGE_BITS,
                    "once": [offsets.tobytes() for offsets in page_offsets],
                    "twice": [
                        offsets[mask].tobytes()
                        for offsets, mask in zip(
                            page_offsets, duplicate_masks, strict=True
                        )
                    ],
                }
            )


def _merge_page(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a page's partial filters, keeping bits set in any `twice` or in two or more `once`."""
    seen_once = np.zeros(_PAGE_BITS, bool)
    seen_twice = np.zeros(_PAGE_BITS, bool)
    for batch in batches:
        once_offsets, twice_offsets = (
            np.frombuffer(b"".join(batch[name].to_pylist()), np.uint16)
            for name in ("once", "twice")
        )
        counts = np.bincount(once_offsets, minlength=_PAGE_BITS) + seen_once
        seen_once = counts > 0
        seen_twice = seen_twice | (counts > 1)
        seen_twice[twice_offsets] = True
    bits = np.packbits(seen_twice, bitorder="little").view(np.int64)
    yield pa.record_batch({"page": [key[0].as_py()], "bits": [bits]})


def _union_pages(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(_PAGE_BITS // 64, np.int64)
    for batch in batches:
        bits |= np.bitwise_or.reduce(
            batch["bits"].flatten().to_numpy().reshape(-1, len(bits))
        )
    yield pa.record_batch({"page": [key[0].as_py()], "bits": [bits]})
