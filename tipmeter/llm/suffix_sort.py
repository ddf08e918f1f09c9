"""Sparse suffix arrays: suffix selection, sorting, and duplicate detection from the sorted order.

Every window of a text has an *anchor* (minimizer): its `ANCHOR_BYTES`-byte substring with the
smallest hash. The anchor depends only on the window's bytes, so equal windows have their anchors
at the same offset. Only suffixes that start at an anchor are sorted. Each carries the *segment* of
text covered by the consecutive windows sharing that anchor, so all windows are still compared byte
for byte.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tipmeter.llm.batches import (
    GOLDEN_RATIO,
    sliding_uint64_view,
    mix64,
    find_run_starts,
    concat_text_bytes,
)

ANCHOR_BYTES = 16
MAX_WINDOW_BYTES = 128

# An anchor's offset within its chunk is stored in the low 16 bits of its hash.
_WINDOWS_PER_CHUNK = (1 << 16) - MAX_WINDOW_BYTES
_CHARACTER_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(8)], np.uint64
)

# `lead` is the anchor's offset in the segment, and `start` is the segment's offset in its text.
_FIELDS_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("text_key", "u4"),
        ("start", "i4"),
        ("lead", "u1"),
        ("length", "u1"),
    ]
)


@dataclass(frozen=True)
class Stretches:
    """A batch of anchored text segments. The bytes of segment i start at `data[places[i]]`."""

    fields: np.ndarray
    places: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.fields)

    def __getitem__(self, indices: np.ndarray) -> "Stretches":
        return Stretches(self.fields.take(indices), self.places[indices], self.data)

    @classmethod
    def joined(cls, parts: Sequence["Stretches"]) -> "Stretches":
        """Concatenate parts into one buffer, padded so a maximum-length read is safe at any offset."""
        base_offsets = np.cumsum([0, *(len(part.data) for part in parts[:-1])])
        padding = np.zeros(2 * MAX_WINDOW_BYTES, np.uint8)
        return cls(
            np.concatenate([part.fields for part in parts]),
            np.concatenate(
                [
                    part.places + base
                    for part, base in zip(parts, base_offsets, strict=True)
                ]
            ),
            np.concatenate([*(part.data for part in parts), padding]),
        )

    def anchors(self) -> np.ndarray:
        return self.places + self.fields["lead"]

    def range_keys(self) -> np.ndarray:
        """Return each suffix's leading bytes, salted with a position hash so ties can be split."""
        row_key = self.fields["doc_id"].view(np.uint64) + self.fields["text_key"]
        salt = mix64(row_key * GOLDEN_RATIO + self.fields["start"].astype(np.uint64))
        keys = sliding_window_view(self.data, ANCHOR_BYTES + 8)[self.anchors()]
        keys[:, ANCHOR_BYTES:] = salt.view(np.uint8).reshape(-1, 8)
        return keys.view(f"S{ANCHOR_BYTES + 8}").ravel()

    def pack(self) -> tuple[bytes, bytes]:
        """Serialize the segments' fields and content for the shuffle, compressing each separately."""
        lengths = self.fields["length"]
        max_length = int(lengths.max())
        content_mask = np.tri(max_length + 1, max_length, -1, bool).take(
            lengths, axis=0
        )
        content = sliding_window_view(self.data, max_length)[self.places][content_mask]
        byte_planes = self.fields.view(np.uint8).reshape(len(self), -1).T
        return zstandard.compress(byte_planes.tobytes(), 1), zstandard.compress(
            content, 1
        )

    @classmethod
    def unpack(cls, packed_fields: bytes, packed_content: bytes) -> "Stretches":
        byte_planes = np.frombuffer(zstandard.decompress(packed_fields), np.uint8)
        fields = (
            byte_planes.reshape(_FIELDS_DTYPE.itemsize, -1)
            .T.copy()
            .view(_FIELDS_DTYPE)
            .ravel()
        )
        lengths = fields["length"].astype(np.int64)
        data = np.frombuffer(zstandard.decompress(packed_content), np.uint8)
        return cls(fields, np.cumsum(lengths) - lengths, data)


def split_anchored_segments(batch: pa.RecordBatch, window: int) -> Iterator[Stretches]:
    """Split texts into segments, one bounded chunk at a time. Each window is in exactly one segment."""
    data, bounds = concat_text_bytes(batch["text"], padding=3 * window)
    doc_ids = batch["doc_id"].to_numpy()
    text_keys = batch["text_key"].to_numpy()
    for offset in range(0, bounds[-1] - window + 1, _WINDOWS_PER_CHUNK):
        num_windows = min(_WINDOWS_PER_CHUNK, bounds[-1] - window + 1 - offset)
        chunk = data[offset : offset + num_windows + 3 * window]
        anchors = _window_anchors(chunk, num_windows, window)
        is_start = np.append(True, anchors[1:] != anchors[:-1])
        is_start[
            bounds[(bounds >= offset) & (bounds < offset + num_windows)] - offset
        ] = True
        starts = np.flatnonzero(is_start)
        rows = np.searchsorted(bounds, offset + starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], num_windows) + window - 1, bounds[rows + 1] - offset
        )
        fields = np.empty(len(starts), _FIELDS_DTYPE)
        fields["doc_id"], fields["text_key"] = doc_ids[rows], text_keys[rows]
        fields["start"] = offset + starts - bounds[rows]
        fields["lead"], fields["length"] = anchors[starts] - starts, ends - starts
        yield Stretches(fields, starts, chunk)[np.flatnonzero(ends - starts >= window)]


def _window_anchors(chunk: np.ndarray, num_windows: int, window: int) -> np.ndarray:
    """Return the anchor offsets of the first `num_windows` windows, taking the leftmost on ties."""
    num_candidates = window - ANCHOR_BYTES + 1
    half_hashes = (
        sliding_uint64_view(chunk)[: num_windows + num_candidates + 7] * GOLDEN_RATIO
    )
    half_hashes ^= half_hashes >> 32
    hashes = (half_hashes[:-8] * GOLDEN_RATIO + half_hashes[8:]) * GOLDEN_RATIO
    hashes.view(np.uint16)[::4] = np.arange(len(hashes), dtype=np.uint16)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes.astype(np.uint16)


def multikey_quicksort(
    data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray | int, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings at `offsets` within each run of equal `groups` values.

    Returns the sort order and, for each sorted position, the id of its run of equal strings. Uses
    the Bentley-Sedgewick algorithm: each partition is split three ways on a pivot character, and
    only the equal part advances to the next character. A character is up to seven bytes followed by
    their count, and each step is vectorized across all active partitions.
    """
    view = sliding_uint64_view(data, ">")
    ends = offsets + lengths

    def read_characters(string_ids: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        positions = offsets[string_ids] + depths
        width = np.minimum(ends[string_ids] - positions, _CHARACTER_BYTES)
        return view[positions] & _HIGH_BYTE_MASKS[width] | width.view(np.uint64)

    ranks, string_ids = np.empty(len(offsets), np.int64), np.arange(len(offsets))
    keys, rng = read_characters(string_ids, 0), np.random.default_rng(0)
    # Per partition: its first rank, its string count, and its common prefix length in bytes.
    start_ranks = find_run_starts(groups)
    sizes, depths = np.diff(start_ranks, append=len(offsets)), np.zeros_like(
        start_ranks
    )
    while len(string_ids):
        partition_starts = np.cumsum(sizes) - sizes
        a, b, c = (
            keys[partition_starts + (sizes * rng.random()).astype(np.int64)]
            for _ in range(3)
        )
        pivots = np.clip(a, np.minimum(b, c), np.maximum(b, c))
        string_pivots = pivots.repeat(sizes)
        parts = []
        for compare in (np.less, np.equal, np.greater):
            selected = np.flatnonzero(compare(keys, string_pivots))
            counts = np.diff(
                np.searchsorted(selected, partition_starts), append=len(selected)
            )
            is_active = counts > 1
            if compare is np.equal:
                is_active &= pivots & 0xFF == _CHARACTER_BYTES
            is_unsorted = is_active.repeat(counts)
            ranks[string_ids[selected[~is_unsorted]]] = start_ranks.repeat(
                counts * ~is_active
            )
            selected = selected[is_unsorted]
            next_sizes = counts[is_active]
            next_depths = depths[is_active]
            if compare is np.equal:
                next_depths = next_depths + _CHARACTER_BYTES
                next_keys = read_characters(
                    string_ids[selected], next_depths.repeat(next_sizes)
                )
            else:
                next_keys = keys[selected]
            parts.append(
                (
                    string_ids[selected],
                    next_keys,
                    start_ranks[is_active],
                    next_sizes,
                    next_depths,
                )
            )
            start_ranks = start_ranks + counts
        string_ids, keys, start_ranks, sizes, depths = map(
            np.concatenate, zip(*parts, strict=True)
        )
    order = np.argsort(ranks)
    return order, np.cumsum(np.diff(ranks[order], prepend=0) > 0)


def mark_repeated_windows(
    bucket: Stretches, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Mark each window that also occurs in a document with a smaller id in the same bucket.

    Returns a boolean mask with one row per segment and one column per window, and the indices of
    the segments with the bucket's first or last anchor, which may have duplicates in adjacent
    buckets.
    """
    doc_ids = bucket.fields["doc_id"]
    anchor_offsets = bucket.fields["lead"].astype(np.int64)
    lengths = bucket.fields["length"].astype(np.int64)
    anchors = bucket.anchors()
    max_windows = window - ANCHOR_BYTES + 1
    duplicate_mask = np.zeros((len(bucket), max_windows), bool)

    def reduce_ids_by_run(
        ufunc: np.ufunc, rows: np.ndarray, runs: np.ndarray
    ) -> np.ndarray:
        return ufunc.reduceat(doc_ids[rows], find_run_starts(runs))[runs]

    rows, groups = multikey_quicksort(
        bucket.data, anchors, ANCHOR_BYTES, np.zeros(len(bucket))
    )
    boundary_rows = rows[(groups == 0) | (groups == groups[-1])]
    in_multiple_docs = reduce_ids_by_run(np.minimum, rows, groups) < reduce_ids_by_run(
        np.maximum, rows, groups
    )
    rows, groups = rows[in_multiple_docs], groups[in_multiple_docs]

    # Identical segments resolve all their windows at once; only the earliest is compared further.
    order, runs = multikey_quicksort(
        bucket.data, bucket.places[rows], lengths[rows], groups
    )
    rows = rows[order]
    is_duplicate = doc_ids[rows] > reduce_ids_by_run(np.minimum, rows, runs)
    duplicate_mask[rows[is_duplicate]] = valid_window_mask(
        bucket[rows[is_duplicate]], window
    )
    rows, groups = rows[~is_duplicate], groups[~is_duplicate]
    has_multiple_segments = np.bincount(groups)[groups] > 1
    rows, groups = rows[has_multiple_segments], groups[has_multiple_segments]

    for bytes_before_anchor in range(max_windows):
        window_index = anchor_offsets[rows] - bytes_before_anchor
        in_bounds = (window_index >= 0) & (window_index <= lengths[rows] - window)
        candidates = rows[in_bounds]
        starts = anchors[candidates] - bytes_before_anchor
        order, runs = multikey_quicksort(bucket.data, starts, window, groups[in_bounds])
        candidates = candidates[order]
        candidates = candidates[
            doc_ids[candidates] > reduce_ids_by_run(np.minimum, candidates, runs)
        ]
        duplicate_mask[candidates, anchor_offsets[candidates] - bytes_before_anchor] = (
            True
        )
    return duplicate_mask, boundary_rows


def valid_window_mask(segments: Stretches, window: int) -> np.ndarray:
    """Return a boolean mask of the window offsets that fit within each segment."""
    last_start = segments.fields["length"] - np.uint8(window)
    return np.arange(window - ANCHOR_BYTES + 1, dtype=np.uint8) <= last_start[:, None]
