"""Bitmask lookup tables that find a row's leaf in all trees at once, for use on executors.

For each interval of a feature's values, a table stores a bitmask of the leaves that remain
reachable. ANDing the masks of all features gives the row's leaves without any tree traversal.
Based on Lucchese et al., "QuickScorer" (2015).
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (feature index, low, high, inside): the input must lie inside or outside the interval (low, high].
Condition = tuple[int, float, float, bool]

# For each leaf of a tree, its score contribution and the conditions on its path.
Leaves = Sequence[tuple[float, Sequence[Condition]]]

_LEAVES_PER_WORD = 32

# Cast to float32, a word with one bit set has that bit's position in its biased exponent. A zero
# word has an exponent field of zero.
_MANTISSA_BITS, _EXPONENT_BIAS = 23, 127

# Sized so that the rows-by-words matrix fits in the CPU cache.
_CELLS_PER_BATCH = 1 << 15


class LeafTables:
    """Scores rows given as Arrow columns, one per feature.

    `levels` maps each categorical feature's index to its labels and their encoded values. The last
    encoded value is the fallback for unseen labels.
    """

    def __init__(
        self,
        trees: Sequence[Leaves],
        num_features: int,
        levels: Mapping[int, tuple[Sequence[str], Sequence[float]]],
    ):
        self._levels = {
            i: (labels, np.array(encodings))
            for i, (labels, encodings) in levels.items()
        }
        leaf_groups, self._last_words = [], []
        for leaves in trees:
            leaf_groups += [
                leaves[i : i + _LEAVES_PER_WORD]
                for i in range(0, len(leaves), _LEAVES_PER_WORD)
            ]
            self._last_words.append(len(leaf_groups) - 1)

        bounds = [{-math.inf, math.inf} for _ in range(num_features)]
        for _, conditions in (leaf for leaves in trees for leaf in leaves):
            for feature_idx, low, high, _ in conditions:
                bounds[feature_idx] |= {low, high}
        ranks = [
            {bound: rank for rank, bound in enumerate(sorted(feature_bounds))}
            for feature_bounds in bounds
        ]
        self._edges = [np.array(list(feature_ranks)[1:]) for feature_ranks in ranks]

        self._values = np.zeros((len(leaf_groups), _EXPONENT_BIAS + _LEAVES_PER_WORD))
        self._reachable = [
            np.zeros((len(edges), len(leaf_groups)), np.uint32) for edges in self._edges
        ]
        for word, leaves in enumerate(leaf_groups):
            masks = [np.ones((len(leaves), len(edges)), bool) for edges in self._edges]
            for bit, (value, conditions) in enumerate(leaves):
                self._values[word, _EXPONENT_BIAS + bit] = value
                for feature_idx, low, high, inside in conditions:
                    leaf_mask, rank = masks[feature_idx][bit], ranks[feature_idx]
                    if inside:
                        leaf_mask[: rank[low]] = leaf_mask[rank[high] :] = False
                    else:
                        leaf_mask[rank[low] : rank[high]] = False
            for table, feature_mask in zip(self._reachable, masks, strict=True):
                table[:, word] = (
                    1 << np.arange(len(leaves), dtype=np.uint32)
                ) @ feature_mask

    def scores(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Return each row's score, summed over all trees."""
        scores = np.zeros(len(columns[0]))
        for row_slice, values in self._leaf_values(columns):
            scores[row_slice] = values.sum(axis=1)
        return scores

    def scores_by_round(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's row slice and its cumulative scores after each tree."""
        for row_slice, values in self._leaf_values(columns):
            yield row_slice, values.cumsum(axis=1).take(self._last_words, axis=1)

    def _leaf_values(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        intervals = [
            self._stretches(feature_idx, column)
            for feature_idx, column in enumerate(columns)
        ]
        num_words, width = self._values.shape
        offsets = np.arange(num_words, dtype=np.int32) * width
        batch_size = 1 + _CELLS_PER_BATCH // num_words
        for start in range(0, len(columns[0]), batch_size):
            row_slice = slice(start, start + batch_size)
            leaf_bits = self._reachable[0].take(intervals[0][row_slice], axis=0)
            for table, feature_intervals in zip(
                self._reachable[1:], intervals[1:], strict=True
            ):
                leaf_bits &= table.take(feature_intervals[row_slice], axis=0)
            exponents = leaf_bits.astype(np.float32).view(np.int32) >> _MANTISSA_BITS
            yield row_slice, self._values.take(offsets + exponents)

    def _stretches(self, feature_idx: int, column: pa.Array) -> np.ndarray:
        if feature_idx not in self._levels:
            return np.searchsorted(self._edges[feature_idx], np.asarray(column))
        labels, encodings = self._levels[feature_idx]
        level_indices = pc.index_in(column, pa.array(labels, column.type)).fill_null(
            len(labels)
        )
        return np.searchsorted(self._edges[feature_idx], encodings).take(
            level_indices.to_numpy()
        )
