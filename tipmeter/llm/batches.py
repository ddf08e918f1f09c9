"""NumPy utilities for processing the text in Arrow batches on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text and should fit in CPU cache.
SLICE_BYTES = 256 * 1024

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)

_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_NON_WORD_PATTERN = r"[^\pL\pM\pN\x00-\x7F]"
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def iter_row_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices of about `target_bytes` of text, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = find_run_starts((np.cumsum(sizes) - sizes) // target_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones with about `target_bytes` of `text` each."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer and merge rows into batches with about `target_bytes` of `text` each."""
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, min(target_bytes, SLICE_BYTES)):
        buffer.append(batch)
        buffered_bytes += batch["text"].nbytes
        if buffered_bytes >= target_bytes:
            merged = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffer:
        merged, buffer = pa.concat_batches(buffer), []
        yield merged


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def concat_text_bytes(
    texts: pa.Array, padding: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, zero-padded UTF-8 bytes of the texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
    return np.append(data, np.zeros(padding, np.uint8)), bounds - bounds[0]


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a strided view whose element i reads bytes i to i + 7 as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Words split on ASCII whitespace. Text i spans words `bounds[i]` to `bounds[i + 1]`."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts into words and hash each full word.

        `heads` holds each word's first eight bytes and `lengths` its length in bytes.
        """
        data, text_bounds = concat_text_bytes(texts)
        data = np.insert(data, text_bounds, ord(" "))
        text_bounds = text_bounds + np.arange(len(text_bounds))
        content = data[: text_bounds[-1] + 1]
        is_space = (content == ord(" ")) | (
            content - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]

        view = sliding_uint64_view(data)
        prefixes = view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.astype(np.uint64) * GOLDEN_RATIO)
        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, chunk_counts)
        offset = 8 * concat_ranges(chunk_counts) + 8
        chunks = (
            view[starts[word_idx] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(chunks) + offset.astype(np.uint64) * GOLDEN_RATIO),
        )
        return cls(hashes, prefixes, lengths, np.searchsorted(starts, text_bounds))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words, or single characters for unspaced scripts."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    texts = pc.replace_substring_regex(
        texts, f"{_UNSPACED_SCRIPT_PATTERN}|{_NON_WORD_PATTERN}", r" \1 "
    )
    _, offsets, content = texts.buffers()
    normalized = _PUNCTUATION_TO_SPACE.take(np.frombuffer(content or b"", np.uint8))
    return Words.of(
        pa.Array.from_buffers(
            pa.large_binary(), len(texts), [None, offsets, pa.py_buffer(normalized)]
        )
    )


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each sliding window of `ngram_size` words."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        hashes = hashes * GOLDEN_RATIO + word_hashes[offset : offset + count]
    return mix64(hashes)


class HashIndex:
    """A sorted set of 64-bit hashes with a bitmap prefilter that rejects most misses early."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._shift = 64 - min(24, len(self.hashes).bit_length() + 6)
        self._marks = np.zeros(1 << 64 - self._shift, bool)
        self._marks[self.hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices of the hashes that are in the set, and their positions in it."""
        candidates = np.flatnonzero(self._marks[(hashes >> self._shift).view(np.int64)])
        positions = np.searchsorted(self.hashes, hashes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        found = self.hashes[positions] == hashes[candidates]
        return candidates[found], positions[found]
