"""Deficit round-robin scheduling of token queues, with random access to any stream position.

Based on Shreedhar and Varghese, "Efficient Fair Queuing Using Deficit Round-Robin" (1996). Each
round visits the queues in order and adds each queue's quantum to its deficit. A queue sends a token
if its deficit is at least one, and carries the remainder over to later rounds. Empty queues are
skipped, which redistributes their share proportionally among the others.

A queue's deficit is its cumulative quanta minus the tokens it has sent. The state at any stream
position can therefore be computed from the round number alone, so each task can derive its starting
deficits without waiting for the previous task.
"""

import math
from collections.abc import Sequence

import numpy as np

# Keeps the round count within 64 bits and ensures that zero-weight queues eventually drain.
_MIN_QUANTUM = 2.0**-16


class WeightedRoundRobin:
    """Scheduler that serves token queues of the given `sizes` in proportion to their `weights`."""

    def __init__(self, sizes: Sequence[int], weights: Sequence[float]):
        self.total = sum(sizes)
        self.quanta = np.maximum(np.divide(weights, max(weights) or 1), _MIN_QUANTUM)
        self._sizes = np.array(sizes, np.int64)
        self._round_bits = math.ceil(
            ((self._sizes + 1) / self.quanta).max()
        ).bit_length()

    def sent(self, positions: np.ndarray) -> np.ndarray:
        """Return one row per stream position, with the number of tokens each queue has sent."""
        rounds = np.zeros(len(positions), np.int64)
        for bit in reversed(range(self._round_bits)):
            candidate_rounds = rounds + (1 << bit)
            rounds = np.where(
                self._after(candidate_rounds).sum(axis=1) <= positions,
                candidate_rounds,
                rounds,
            )
        full_round_counts = self._after(rounds)
        next_round_counts = self._after(rounds + 1) - full_round_counts
        remaining_tokens = (positions - full_round_counts.sum(axis=1))[:, None] - (
            np.cumsum(next_round_counts, axis=1) - next_round_counts
        )
        return full_round_counts + np.clip(remaining_tokens, 0, next_round_counts)

    def _after(self, rounds: np.ndarray) -> np.ndarray:
        return np.minimum(rounds[:, None] * self.quanta, self._sizes).astype(np.int64)
