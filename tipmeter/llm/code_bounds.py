"""Nearest-centroid search that reuses distance bounds across k-means iterations.

Based on Drake and Hamerly, "Accelerated k-means with adaptive distance bounds" (OPT 2012). Bounds
are conservatively rounded integers and are only used to prune centroids. The remaining candidates
are compared on exact integer distances, so the result is identical to an exhaustive search.
"""

from dataclasses import dataclass

import numpy as np

# Resolution of the distance bounds, in steps per grid unit.
_QUANTIZATION_STEPS = 8

# Exceeds the relative error of a double-precision square root.
_ROUNDING_MARGIN = 2.0**-40


@dataclass(frozen=True)
class Bounds:
    """Distance bounds with one row per subvector, ordered by vector and then by position.

    `entries` holds a subvector's b closest centroids. The first is the nearest, at a distance of
    at most `upper`. `lower` is ascending and holds a lower bound for each tracked centroid,
    followed by the outer bound, which applies to all untracked centroids.
    """

    entries: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    def narrowed(self, num_tracked: int) -> "Bounds":
        """Keep the first `num_tracked` centroids, using the next one's bound as the outer bound."""
        return Bounds(
            self.entries[:, :num_tracked], self.lower[:, : num_tracked + 1], self.upper
        )

    def packed(self) -> np.ndarray:
        """Encode each row as bytes: a bit shift, `upper`, and the delta-encoded `lower`.

        The shift scales each bound to fit in one byte. The deltas are small, so they compress
        better than the bounds themselves.
        """
        _, bits = np.frexp(np.maximum(self.lower[:, -1], self.upper))
        shift = (bits - 8).clip(min=0)
        deltas = np.diff(self.lower >> shift[:, None], prepend=0)
        return np.column_stack([shift, self.upper >> shift, deltas]).astype(np.uint8)

    @classmethod
    def unpacked(cls, entries: np.ndarray, packed: np.ndarray) -> "Bounds":
        """Decode packed bounds, rounding upper bounds up and lower bounds down for dropped bits."""
        shift, upper, deltas = np.split(packed.astype(np.int64), [1, 2], axis=1)
        upper = ((upper + 1) << shift) - 1
        return cls(
            entries.astype(np.int64), deltas.cumsum(axis=1) << shift, upper[:, 0]
        )


def compute_centroid_drift(
    old_codebooks: np.ndarray, new_codebooks: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the distance each centroid of each codebook has moved."""
    return _distance_upper_bound(((new_codebooks - old_codebooks) ** 2).sum(axis=2))


class Subvectors:
    """A batch of subvectors and their codebooks, indexed by position, centroid and component."""

    def __init__(self, components: np.ndarray, codebooks: np.ndarray):
        self.points = components.reshape(-1, codebooks.shape[2])
        self.positions = np.arange(len(self.points)) % len(codebooks)
        self._codebooks = codebooks

    def errors(self, bounds: Bounds) -> np.ndarray:
        """Return each subvector's squared distance to its nearest centroid."""
        return self._distances(np.arange(len(self.points)), bounds.entries[:, :1])[:, 0]

    def search(
        self, num_tracked: int, rows: np.ndarray | slice = slice(None)
    ) -> Bounds:
        """Search all centroids exhaustively, breaking distance ties by the lower index."""
        points = self.points[rows]
        positions = self.positions[rows]
        # The extra sentinel column provides the outer bound when every centroid is tracked.
        distances = np.full(
            (len(points), self._codebooks.shape[1] + 1), np.iinfo(np.int64).max
        )
        for position, codebook in enumerate(self._codebooks):
            mask = positions == position
            diffs = points[mask, None] - codebook
            distances[mask, :-1] = np.einsum("ijk,ijk->ij", diffs, diffs)
        order = np.argsort(distances, axis=1, kind="stable")[:, : num_tracked + 1]
        closest = np.take_along_axis(distances, order, axis=1)
        return Bounds(
            order[:, :num_tracked],
            _distance_lower_bound(closest),
            _distance_upper_bound(closest[:, 0]),
        )

    def follow(self, previous: Bounds, drift: np.ndarray) -> tuple[Bounds, np.ndarray]:
        """Return the bounds updated for centroid drift, and each subvector's candidate count.

        The count is the number of lower bounds that failed to prune. A count of 1 guarantees that
        the nearest centroid is unchanged. A count one above the number of tracked centroids means
        that the subvector required an exhaustive search.
        """
        entries = previous.entries.copy()
        num_tracked = previous.entries.shape[1]
        tracked_drift = drift[self.positions[:, None], entries]
        lower = previous.lower - np.column_stack(
            [tracked_drift, drift.max(axis=1)[self.positions]]
        )
        lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1].clip(min=0)
        upper = previous.upper + tracked_drift[:, 0]

        loose_rows = np.flatnonzero(upper >= lower[:, 1])
        upper[loose_rows] = _distance_upper_bound(
            self._distances(loose_rows, entries[loose_rows, :1])[:, 0]
        )
        candidate_counts = (lower <= upper[:, None]).sum(axis=1)
        for count in range(2, num_tracked + 1):
            rows = np.flatnonzero(candidate_counts == count)
            candidates = entries[rows, :count]
            distances = self._distances(rows, candidates)
            order = np.lexsort((candidates, distances))
            distances = np.take_along_axis(distances, order, axis=1)
            entries[rows, :count] = np.take_along_axis(candidates, order, axis=1)
            lower[rows, :count] = np.minimum(
                _distance_lower_bound(distances), lower[rows, count, None]
            )
            upper[rows] = _distance_upper_bound(distances[:, 0])

        rows = np.flatnonzero(candidate_counts > num_tracked)
        recomputed = self.search(num_tracked, rows)
        entries[rows], lower[rows], upper[rows] = (
            recomputed.entries,
            recomputed.lower,
            recomputed.upper,
        )
        return Bounds(entries, lower, upper), candidate_counts

    def _distances(self, rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
        diffs = (
            self.points[rows, None]
            - self._codebooks[self.positions[rows, None], entries]
        )
        return np.einsum("ijk,ijk->ij", diffs, diffs)


def _distance_lower_bound(squared_distances: np.ndarray) -> np.ndarray:
    return np.floor(
        np.sqrt(squared_distances) * (_QUANTIZATION_STEPS * (1 - _ROUNDING_MARGIN))
    ).astype(np.int64)


def _distance_upper_bound(squared_distances: np.ndarray) -> np.ndarray:
    return np.ceil(
        np.sqrt(squared_distances) * (_QUANTIZATION_STEPS * (1 + _ROUNDING_MARGIN))
    ).astype(np.int64)
