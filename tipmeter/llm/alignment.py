"""Seed-and-extend matching of benchmark items using rare n-grams and Smith-Waterman alignment."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tipmeter.llm.batches import HashIndex, concat_ranges, ngram_hashes

MATCH, MISMATCH, GAP = 2, -1, -1

# Search radius around a seed hit, as a multiple of the item's length.
CONTEXT_FACTOR = 2


@dataclass(frozen=True)
class AlignmentSettings:
    """Thresholds for selecting seeds and accepting matches of a benchmark item.

    A seed is an n-gram of `seed_words` words whose probability under the corpus's unigram
    frequencies is below `max_seed_chance`. The n-gram's own count in the corpus or benchmark is
    ignored, so heavily leaked items and passages common to many items are still detected. Every
    item uses at least its `min_seeds` rarest n-grams and its `min_seeds` rarest unshared n-grams.

    A passage matches if its alignment score, measured in matched words, reaches `min_share` of the
    item's length, capped at `enough_words` for long items. The score must also reach `min_words`,
    or the full length of a shorter item.

    An n-gram is shared if it occurs in two or more items with different word sequences. A match
    on shared seeds only may be template text, so its cap is `enough_shared_words` instead.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-7
    min_seeds: int = 4
    min_share: float = 0.5
    enough_words: int = 13
    enough_shared_words: int = 25
    min_words: int = 6


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, start and exclusive end in the passage.

    Only one row of the dynamic programming matrix is stored. Each cell is encoded as
    `score * score_scale + start`. With a linear gap penalty, the dependency within a row reduces
    to a cumulative maximum.
    """
    score_scale = len(passage) + 1
    zero_score_row = np.arange(score_scale)
    gap_offsets = zero_score_row * (-GAP * score_scale)
    row, best_cell, best_end = zero_score_row, 0, 0
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_scale, MISMATCH * score_scale
        )
        row = np.maximum(row + GAP * score_scale, zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_offsets) - gap_offsets
        end = int(row.argmax())
        if row[end] // score_scale > best_cell // score_scale:
            best_cell, best_end = int(row[end]), end
    return best_cell // score_scale, best_cell % score_scale, best_end


def select_seeds(
    surprisals: np.ndarray, is_shared: np.ndarray, settings: AlignmentSettings
) -> np.ndarray:
    """Return a boolean mask of the item's n-grams to use as seeds.

    `surprisals` holds the negative log of each word's relative frequency in the corpus.
    `is_shared` flags the n-grams that also occur in other items.
    """
    ngram_surprisals = sum(
        surprisals[i : i + len(is_shared)] for i in range(settings.seed_words)
    )
    is_seed = np.zeros(len(is_shared), bool)
    for subset in (slice(None), ~is_shared):
        top_surprisals = np.sort(ngram_surprisals[subset])[-settings.min_seeds :]
        is_seed[subset] |= ngram_surprisals[subset] >= top_surprisals.min(
            initial=-math.log(settings.max_seed_chance)
        )
    return is_seed


class SeedIndex:
    """Inverted index from seed hashes to the benchmark items in one bounded-size block.

    Built from each item's word hashes and seed hashes, plus the hashes of the shared seeds.
    """

    def __init__(
        self,
        words: list[np.ndarray],
        seeds: list[np.ndarray],
        shared_seeds: np.ndarray,
        settings: AlignmentSettings,
    ):
        self._settings = settings
        self._words = np.concatenate(words)
        self._lengths = np.array([len(item_words) for item_words in words])
        self._item_bounds = np.append(0, np.cumsum(self._lengths))
        hashes = np.concatenate(seeds)
        order = np.argsort(hashes)
        self._index = HashIndex(hashes)
        self._seeds = [
            np.searchsorted(self._index.hashes, item_seeds) for item_seeds in seeds
        ]
        self._seed_items = np.arange(len(seeds)).repeat(
            [len(item_seeds) for item_seeds in seeds]
        )[order]
        self._bounds = np.append(
            np.searchsorted(hashes[order], self._index.hashes), len(hashes)
        )
        self._shared = np.isin(self._index.hashes, shared_seeds)

    def copies(self, passage: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Yield the item index, score (0 to 1) and word range of every match in a passage."""
        hits, seeds = self._index.find(ngram_hashes(passage, self._settings.seed_words))
        for item in self._candidates(passage, seeds).tolist() if len(seeds) else ():
            in_item = np.isin(seeds, self._seeds[item])
            for match in self._aligned(
                item, passage, hits[in_item], self._shared[seeds[in_item]]
            ):
                yield item, *match

    def _candidates(self, passage: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return the items containing any seed, pruning those that cannot reach the threshold."""
        items = self._holders(seeds)
        shared_only = ~np.isin(items, self._holders(seeds[~self._shared[seeds]]))
        return items[self._ceilings(items, passage) >= self._needed(items, shared_only)]

    def _holders(self, seeds: np.ndarray) -> np.ndarray:
        seeds = np.unique(seeds)
        starts = self._bounds[seeds]
        counts = self._bounds[seeds + 1] - self._bounds[seeds]
        return np.unique(
            self._seed_items[starts.repeat(counts) + concat_ranges(counts)]
        )

    def _ceilings(self, items: np.ndarray, passage: np.ndarray) -> np.ndarray:
        """Return each item's score upper bound, assuming any word found in the passage matches."""
        lengths = self._lengths[items]
        words = self._words[
            self._item_bounds[items].repeat(lengths) + concat_ranges(lengths)
        ]
        word_scores = np.full(len(words), max(MISMATCH, GAP))
        word_scores[HashIndex(passage).find(words)[0]] = MATCH
        # Insert a large penalty before each item so the running score resets at item boundaries.
        item_starts = np.cumsum(lengths) - lengths
        prefix_sums = np.cumsum(
            np.insert(word_scores, item_starts, -MATCH * lengths.max())
        )
        running_scores = prefix_sums - np.minimum.accumulate(prefix_sums)
        return np.maximum.reduceat(running_scores, item_starts + np.arange(len(items)))

    def _needed(
        self, items: np.ndarray | int, shared_only: np.ndarray | bool
    ) -> np.ndarray:
        """Return the minimum alignment score required to match each item."""
        settings = self._settings
        lengths = self._lengths[items]
        word_cap = np.where(
            shared_only, settings.enough_shared_words, settings.enough_words
        )
        required_words = np.minimum(settings.min_share * lengths, word_cap)
        return MATCH * np.minimum(
            lengths, np.maximum(required_words, settings.min_words)
        )

    def _aligned(
        self, item: int, passage: np.ndarray, hits: np.ndarray, is_shared: np.ndarray
    ) -> Iterator[tuple[float, int, int]]:
        """Align the item around its first seed hit, then search the ranges on either side."""
        words = self._words[slice(*self._item_bounds[item : item + 2])]
        radius = CONTEXT_FACTOR * len(words)
        last_word_offset = self._settings.seed_words - 1
        pending_ranges = [(0, len(passage))]
        while pending_ranges:
            low, high = pending_ranges.pop()
            first, last = np.searchsorted(hits, (low, high - last_word_offset))
            if first >= last:
                continue
            hit = int(hits[first])
            start = max(low, hit - radius)
            stop = hit + 2 * radius
            score, begin, end = _align_with_extension(
                words, passage[start:high], stop - start
            )
            begin, end = start + begin, start + end
            if score < self._needed(item, False):
                pending_ranges.append((hit + radius, high))
                continue
            pending_ranges += [(low, begin), (end, high)]
            shared_flags = is_shared[
                slice(*np.searchsorted(hits, (begin, end - last_word_offset)))
            ]
            if score >= self._needed(
                item,
                (shared_flags if len(shared_flags) else is_shared[first:last]).all(),
            ):
                yield score / (MATCH * len(words)), begin, end


def _align_with_extension(
    item: np.ndarray, passage: np.ndarray, length: int
) -> tuple[int, int, int]:
    """Align against the first `length` words, extending the window while the score improves."""
    score, begin, end = smith_waterman(item, passage[:length])
    while length < min(len(passage), end + CONTEXT_FACTOR * len(item)):
        length = end + CONTEXT_FACTOR * len(item)
        if (extended := smith_waterman(item, passage[:length]))[0] > score:
            score, begin, end = extended
    return score, begin, end
