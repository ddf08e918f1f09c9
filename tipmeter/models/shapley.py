"""Exact Shapley values of boosted trees against one baseline, for use inside tasks.

A mix of a row and the baseline reaches a leaf if it takes from the row the `a` features on which
the baseline strays from the leaf's path, and from the baseline the `b` on which the row strays. Of
all orders of switching, 1 in (a + b choose a) passes through that state. The leaf's value is then
gained by whichever of the first kind comes last, and lost by whichever of the second comes first.
Summing over the leaves takes the place of scoring all mixes. After Lundberg et al., "From local
explanations to global understanding with explainable AI for trees" (2020).
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Tasks carry this module's code with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keeps the table of leaves by rows within a few megabytes.
_CELLS_PER_BATCH = 1 << 20


class Branch(NamedTuple):
    """A step down a tree, taken if an input is `above` the threshold, or else if it is not."""

    input: int
    threshold: float
    above: bool


class Leaf(NamedTuple):
    """What a leaf adds to the score of the rows that take every branch of its `path`."""

    value: float
    path: tuple[Branch, ...]


class TreeExplainer:
    """Explains a sum of leaves over at least one input, of which several may form one feature.

    `input_features` gives each input's feature, numbered from 0 below `features`, at most 16.
    """

    def __init__(
        self,
        leaves: Sequence[Leaf],
        input_features: Sequence[int],
        features: int,
        baseline: Sequence[float],
    ):
        # Short paths are filled up with a branch that every row takes.
        numbers = {Branch(0, math.inf, False): 0}
        self._paths = np.zeros(
            (len(leaves), max(len(leaf.path) for leaf in leaves)), np.intp
        )
        for path, leaf in zip(self._paths, leaves, strict=True):
            path[: len(leaf.path)] = [
                numbers.setdefault(step, len(numbers)) for step in leaf.path
            ]
        self._inputs, self._thresholds, self._above = map(
            np.array, zip(*numbers, strict=True)
        )
        self._feature_bits = (1 << np.array(input_features)[self._inputs]).astype(
            np.uint16
        )
        self._values = np.array([leaf.value for leaf in leaves])
        self._features = features
        self._baseline_strays = self._strays(np.array([baseline]))
        self.base_score = float(self._values @ (self._baseline_strays[:, 0] == 0))

        # By set of features: how many it has, and which is the first.
        members = np.arange(1 << features)[:, None] >> np.arange(features) & 1
        self._sizes = members.sum(axis=1).astype(np.uint8)
        self._firsts = members.argmax(axis=1).astype(np.uint8)
        # By a and b: the share of a leaf's value that each of the a features gets.
        sizes = range(features + 1)
        self._shares = 1 / np.array(
            [[max(a, 1) * math.comb(a + b, a) for b in sizes] for a in sizes]
        )

    def explain(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each row of inputs, and its features' contributions."""
        parts = np.array_split(
            rows, 1 + len(rows) * len(self._values) // _CELLS_PER_BATCH
        )
        scores, contributions = zip(*map(self._explain, parts), strict=True)
        return np.concatenate(scores), np.concatenate(contributions)

    def _strays(self, rows: np.ndarray) -> np.ndarray:
        """Per leaf and row, a bit for each feature on which the row leaves the leaf's path."""
        misses = (rows[:, self._inputs] > self._thresholds) != self._above
        by_branch = np.ascontiguousarray((misses * self._feature_bits).T)
        strays = np.zeros((len(self._paths), len(rows)), np.uint16)
        for step in self._paths.T:
            strays |= by_branch[step]
        return strays

    def _explain(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        strays = self._strays(rows)
        reached = np.flatnonzero(strays & self._baseline_strays == 0)
        leaves = reached // len(rows)
        owners = reached - leaves * len(rows)
        values = self._values.take(leaves)
        gaining = self._baseline_strays.take(leaves)
        losing = strays.take(reached)
        a = self._sizes.take(gaining)
        b = self._sizes.take(losing)
        state = a.astype(np.intp) * len(self._shares) + b
        gains = self._by_feature(
            len(rows), owners, gaining, values * self._shares.take(state)
        )
        losses = self._by_feature(
            len(rows), owners, losing, values * self._shares.T.take(state)
        )
        return np.bincount(owners, values * (b == 0), len(rows)), gains - losses

    def _by_feature(
        self, rows: int, owners: np.ndarray, sets: np.ndarray, amounts: np.ndarray
    ) -> np.ndarray:
        """Per row and feature, the sum of the row's amounts whose set has that feature."""
        totals, starts = np.zeros(rows * self._features), owners * self._features
        while len(left := np.flatnonzero(sets > 0)):
            starts, sets, amounts = (
                column.take(left) for column in (starts, sets, amounts)
            )
            np.add.at(totals, starts + self._firsts.take(sets), amounts)
            sets &= sets - 1
        return totals.reshape(rows, self._features)
