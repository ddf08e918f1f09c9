"""Grow a decision tree from per-node histograms, independent of where they are aggregated."""

import sys
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark import cloudpickle

from tipmeter.models.histograms import ROOT, Step

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Node ID -> (trip count, residual sum), followed by (split index, gain) for internal nodes.
Nodes = dict[int, tuple]

# Computes histograms for the given leaves of the tree defined by the routing steps.
HistogramFn = Callable[[Mapping[int, Step], Sequence[int]], np.ndarray]


def grow(
    root_hist: np.ndarray,
    histogram_fn: HistogramFn,
    splits: np.ndarray,
    bins: int,
    max_depth: int,
    min_trips: int,
) -> tuple[Nodes, dict[int, Step]]:
    """Grow a tree from its root histogram. Return its nodes and the steps routing trips to leaves.

    Each column of `splits` holds the start and end of the bin range that the split selects,
    followed by the step that tests for it, whose last element says whether matching trips go right.
    `bins` is the first feature's bin count; those bins cover all trips and give a node's totals.
    """

    def get_totals(histogram):
        return histogram[:, :bins].sum(axis=1)

    nodes, steps, frontier = (
        {ROOT: tuple(get_totals(root_hist).tolist())},
        {},
        {ROOT: root_hist},
    )
    for depth in range(1, max_depth + 1):
        smaller_children = []
        for node_id, histogram in frontier.items():
            if not (
                best := _find_best_split(
                    histogram, get_totals(histogram), splits, min_trips
                )
            ):
                continue
            split_idx, gain, child_totals = best
            *condition, goes_right = splits[2:, split_idx].tolist()
            child = 2 * node_id + goes_right
            steps[node_id] = *condition, child
            nodes[node_id] += split_idx, gain
            nodes[child] = tuple(child_totals.tolist())
            nodes[child ^ 1] = tuple((get_totals(histogram) - child_totals).tolist())
            small, large = sorted(
                (child, child ^ 1), key=lambda child_id: nodes[child_id][0]
            )
            if nodes[large][0] >= 2 * min_trips:
                smaller_children.append(small)
        if not smaller_children or depth == max_depth:
            break
        hists = dict(
            zip(smaller_children, histogram_fn(steps, smaller_children), strict=True)
        )
        frontier = hists | {
            small ^ 1: frontier[small // 2] - hists[small] for small in smaller_children
        }
    return nodes, steps


def leaf_values(nodes: Nodes, weight: float) -> dict[int, float]:
    """Return each leaf's score contribution: its mean residual times the tree weight."""
    return {
        node_id: weight * (residual_sum / num_trips)
        for node_id, (num_trips, residual_sum, *split) in nodes.items()
        if not split
    }


def _find_best_split(histogram, totals, splits, min_trips):
    """Return the index, gain and selected-bin totals of the best split, or None if none has gain.

    Gain is variance reduction. Ties go to the first split.
    """
    prefix_sums = np.zeros((2, histogram.shape[1] + 1))
    np.cumsum(histogram, axis=1, out=prefix_sums[:, 1:])
    inside = prefix_sums.take(splits[1], axis=1) - prefix_sums.take(splits[0], axis=1)
    valid_splits = np.flatnonzero(
        np.minimum(inside[0], totals[0] - inside[0]) >= min_trips
    )
    inside = inside.take(valid_splits, axis=1)
    outside = totals[:, None] - inside
    gains = (
        inside[0] * outside[0] * (inside[1] / inside[0] - outside[1] / outside[0]) ** 2
    )
    if not gains.any():
        return None
    best_idx = gains.argmax()
    return (
        int(valid_splits[best_idx]),
        float(gains[best_idx] / totals[0] ** 2),
        inside[:, best_idx],
    )
