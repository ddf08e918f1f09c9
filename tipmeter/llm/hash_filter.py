"""Bloom filter over a hash column, used to drop non-matching rows before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Allocate a few 64-bit words per hash, up to 32 MB. Past that cap, the false positive rate rises.
_WORDS_PER_HASH = 8
_MAX_WORD_BITS = 22

# A hash's high bits select the word, and each of these 6-bit groups of its low bits sets one bit.
_SHIFTS = range(0, 36, 6)


class HashFilter:
    """Bloom filter over a materialized table's `hash` column, with few false positives."""

    def __init__(self, table: DataFrame):
        index_bits = min(
            (_WORDS_PER_HASH * table.count() + 1).bit_length(), _MAX_WORD_BITS
        )
        self._shift = 64 - index_bits
        self._words = np.zeros(1 << index_bits, np.uint64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _SHIFTS
        )
        words = (
            table.groupBy(F.shiftrightunsigned("hash", self._shift).alias("word"))
            .agg(F.bit_or(F.expr(mask_sql)).alias("marks"))
            .toArrow()
        )
        self._words[words["word"].to_numpy()] = (
            words["marks"].to_numpy().view(np.uint64)
        )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the table."""
        words = self._words[(hashes >> self._shift).view(np.int64)]
        indices = np.flatnonzero(words)
        for shift in _SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices
