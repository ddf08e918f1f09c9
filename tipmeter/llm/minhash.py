"""Shingling, MinHash signatures and near-duplicate matching within a bounded group of texts."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tipmeter.llm.batches import GOLDEN_RATIO, Words, mix64, ngram_hashes

# The signature prefilter rejects a true match only if its agreement falls more than this many
# standard deviations below the value expected at the threshold.
_SIGNATURE_MARGIN = 6
_SHINGLE_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. Texts match if their shingle Jaccard similarity reaches `min_percent`.

    A pair with similarity s shares no band with probability (1 - s^rows_per_band)^bands: by
    default about one in eight million at the threshold, and far less above it. Each task compares
    at most two blocks of about `block_shingles` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    rows_per_band: int = 5
    block_shingles: int = 250_000
    seed: int = 42


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, after lowercasing A-Z.

    A text with fewer than `shingle_words` words yields a single shingle of all its words. A text
    with no words yields an empty set.
    """
    words = Words.of(pc.ascii_lower(texts))
    shingles = ngram_hashes(words.hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            sorted_hashes = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            shingle_sets.append(
                ngram_hashes(words.hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


class MinHasher:
    """Compute and compare MinHash signatures using a family of multiply-add hash functions."""

    def __init__(self, settings: MinHashSettings):
        self.settings = settings
        num_hashes = settings.bands * settings.rows_per_band
        rng = np.random.default_rng(settings.seed)
        factors, self._addends = rng.integers(
            1 << 32, size=(2, num_hashes, 1), dtype=np.uint32
        )
        self._factors = factors | 1
        threshold = settings.min_percent / 100
        self._min_agreement = num_hashes * threshold - _SIGNATURE_MARGIN * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the MinHash signature matrix: one row per set, one column per hash function."""
        min_hashes = np.full(
            (len(shingle_sets), len(self._factors)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(min_hashes, shingle_sets, strict=True):
            values = shingles.astype(np.uint32)
            for start in range(0, len(values), _SHINGLE_CHUNK_SIZE):
                hashed = self._factors * values[start : start + _SHINGLE_CHUNK_SIZE]
                hashed += self._addends
                np.minimum(signature, hashed.min(axis=1), out=signature)
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band. Identical bands get the same key."""
        bands = signatures.reshape(len(signatures), self.settings.bands, -1)
        keys = np.arange(self.settings.bands, dtype=np.uint64) * GOLDEN_RATIO
        for row in range(self.settings.rows_per_band):
            keys = mix64(keys + bands[:, :, row])
        return keys.view(np.int64)

    def merge_labels(
        self, shingle_sets: list[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Assign each connected group of matching sets its smallest label.

        Sets with equal labels are treated as already connected. Pairs are prefiltered by signature,
        then verified by exact Jaccard similarity. Pairs that are already connected are skipped, so
        a cluster of near-duplicates needs few exact comparisons.
        """
        signatures = self.signatures(shingle_sets)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        ids_by_set = np.split(shingle_ids, np.cumsum(sizes)[:-1])
        in_current_set = np.zeros(len(vocabulary), bool)
        labels = labels.copy()
        for i in range(len(shingle_sets) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            agreement = (signatures[candidates] == signatures[i]).sum(axis=1)
            candidates = candidates[agreement >= self._min_agreement]
            if not len(candidates):
                continue
            in_current_set[ids_by_set[i]] = True
            hits = in_current_set[np.concatenate([ids_by_set[j] for j in candidates])]
            in_current_set[ids_by_set[i]] = False
            intersection = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            union = sizes[i] + sizes[candidates] - intersection
            matched_labels = labels[
                [
                    i,
                    *candidates[
                        100 * intersection >= self.settings.min_percent * union
                    ],
                ]
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels
