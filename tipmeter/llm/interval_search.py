"""Exact top-k search within a segment, using branch and bound over document intervals.

A sparse table gives each query term's maximum impact in any interval, and the weighted sum of these
maxima is an upper bound on every score in the interval. Intervals with the highest bounds are split
first. The pivot is the document with the highest weighted impact, and it is scored during the
split. Intervals whose bound cannot reach the top k are pruned without being read.
"""

from typing import NamedTuple

import numpy as np

from tipmeter.llm.batches import concat_ranges, mix64, find_run_starts

_LOW_32_MASK = (1 << 32) - 1

# Queries are searched in batches of about this many postings, which bounds the number of spans.
_POSTINGS_AT_ONCE = 4_000_000

# Fraction of each query's intervals, highest bounds first, that is split per vectorized step.
_TOP_FRACTION = 0.25


class SparseTable:
    """Answers range maximum queries over at most `max_length` values with two lookups each."""

    def __init__(self, values: np.ndarray, max_length: int):
        self._levels = np.tile(values, (max_length.bit_length(), 1))
        for level in range(1, len(self._levels)):
            previous = self._levels[level - 1]
            half = 1 << level - 1
            np.maximum(
                previous[:-half], previous[half:], out=self._levels[level, :-half]
            )

    def maxima(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each range [start, end). Ranges must be non-empty."""
        levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
        flat = self._levels.ravel()
        row_offsets = levels * self._levels.shape[1]
        return np.maximum(
            flat[row_offsets + starts], flat[row_offsets + ends - (1 << levels)]
        )


class TopDocuments:
    """Running top-k documents per query, ordered by score and then id. Empty slots have score 0."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.zeros((num_queries, k), np.int64)
        self.doc_ids = np.full((num_queries, k), np.iinfo(np.int64).min)

    def admits(
        self, query_ids: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[query_ids, -1]
        kth_ids = self.doc_ids[query_ids, -1]
        return (scores > kth_scores) | ((scores == kth_scores) & (doc_ids < kth_ids))

    def offer(
        self, query_ids: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        is_admitted = self.admits(query_ids, scores, doc_ids)
        k = self.scores.shape[1]
        updated_queries = np.unique(query_ids[is_admitted])
        merged_query_ids = np.append(updated_queries.repeat(k), query_ids[is_admitted])
        scores = np.append(self.scores[updated_queries], scores[is_admitted])
        doc_ids = np.append(self.doc_ids[updated_queries], doc_ids[is_admitted])
        order = np.lexsort((doc_ids, -scores, merged_query_ids))
        top_indices = order[
            find_run_starts(merged_query_ids[order])[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.doc_ids[updated_queries] = (
            scores[top_indices],
            doc_ids[top_indices],
        )


class _Intervals(NamedTuple):
    """Unexplored intervals in columnar form.

    `heads` holds each interval's query, upper bound, first document, pivot document and span count.
    `spans` holds the start, end and weight of each range of postings, in the same interval order.
    """

    heads: np.ndarray
    spans: np.ndarray

    def where(self, mask: np.ndarray) -> "_Intervals":
        span_mask = mask.repeat(self.heads[-1])
        return _Intervals(
            self.heads.compress(mask, 1), self.spans.compress(span_mask, 1)
        )

    def joined(self, other: "_Intervals") -> "_Intervals":
        return _Intervals(*map(np.hstack, zip(self, other, strict=True)))


class PostingLists:
    """One or more concatenated posting lists from a segment, with their sparse tables.

    List i has `sizes[i]` postings, each an index into the sorted `doc_ids` and an impact. Indices
    are ascending within a list. Indices past the end of `doc_ids` are never searched.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        doc_indices: np.ndarray,
        impacts: np.ndarray,
    ):
        self._doc_ids = doc_ids
        self._impacts = np.append(impacts, 0)
        self._keys = np.append(
            np.arange(len(sizes)).repeat(sizes) << 32 | doc_indices, len(sizes) << 32
        )
        # Break impact ties by hash. Using position would split a run of duplicates one at a time.
        self._by_lot = np.argsort(
            mix64(np.arange(doc_indices.max() + 1, dtype=np.uint64))
        )
        tiebreak_ranks = np.argsort(self._by_lot)
        self._table = SparseTable(
            impacts << 32 | tiebreak_ranks[doc_indices], int(sizes.max())
        )

    def search(
        self,
        query_ids: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        top_docs: TopDocuments,
    ) -> int:
        """Update `top_docs` for terms sorted by query, and return the count of documents scored."""
        starts = np.searchsorted(self._keys, list_ids << 32)
        ends = np.searchsorted(self._keys, list_ids << 32 | len(self._doc_ids))
        spans = np.stack([starts, ends, weights])
        query_starts = find_run_starts(query_ids)
        posting_offsets = (np.cumsum(ends - starts) - (ends - starts))[query_starts]
        split_points = query_starts[
            find_run_starts(posting_offsets // _POSTINGS_AT_ONCE)
        ][1:]
        batches = zip(
            np.split(query_ids, split_points),
            np.split(spans, split_points, axis=1),
            strict=True,
        )
        return sum(
            self._explore(self._bounded(ids, ids, batch_spans), top_docs)
            for ids, batch_spans in batches
        )

    def _explore(self, intervals: _Intervals, top_docs: TopDocuments) -> int:
        num_scored = 0
        while intervals.heads.size:
            query_ids, upper_bounds, first_docs, *_ = intervals.heads
            is_competitive = top_docs.admits(
                query_ids, upper_bounds, self._doc_ids[first_docs]
            )
            order = np.flatnonzero(is_competitive)
            order = order[
                np.lexsort((first_docs[order], -upper_bounds[order], query_ids[order]))
            ]
            counts = np.diff(find_run_starts(query_ids[order]), append=len(order))
            should_split = np.zeros(len(query_ids), bool)
            should_split[order] = concat_ranges(counts) < _TOP_FRACTION * counts.repeat(
                counts
            )
            children = self._split(intervals.where(should_split), top_docs)
            intervals = intervals.where(is_competitive & ~should_split).joined(children)
            num_scored += int(should_split.sum())
        return num_scored

    def _split(self, intervals: _Intervals, top_docs: TopDocuments) -> _Intervals:
        """Score each pivot and return the subintervals on either side of it."""
        (query_ids, _, _, pivots, span_counts), (starts, ends, weights) = intervals
        interval_ids = np.arange(len(span_counts)).repeat(span_counts)
        pivot_keys = self._keys[starts] & ~_LOW_32_MASK | pivots[interval_ids]
        split_points = np.searchsorted(self._keys, pivot_keys)
        has_pivot = self._keys[split_points] == pivot_keys
        scores = np.add.reduceat(
            has_pivot * weights * self._impacts[split_points],
            np.cumsum(span_counts) - span_counts,
        )
        top_docs.offer(query_ids, scores, self._doc_ids[pivots])
        spans = np.hstack(
            [[starts, split_points, weights], [split_points + has_pivot, ends, weights]]
        )
        child_ids = np.append(interval_ids, interval_ids + len(span_counts))
        return self._bounded(child_ids, np.tile(query_ids[interval_ids], 2), spans)

    def _bounded(
        self, interval_ids: np.ndarray, query_ids: np.ndarray, spans: np.ndarray
    ) -> _Intervals:
        """Group the non-empty spans into one interval per run of equal `interval_ids`."""
        non_empty = spans[0] < spans[1]
        starts, ends, weights = spans = spans.compress(non_empty, 1)
        run_starts = find_run_starts(interval_ids[non_empty])
        span_counts = np.diff(run_starts, append=len(starts))
        packed_maxima = self._table.maxima(starts, ends)
        term_bounds = weights * (packed_maxima >> 32)
        is_max = term_bounds == np.maximum.reduceat(term_bounds, run_starts).repeat(
            span_counts
        )
        heads = [
            query_ids[non_empty][run_starts],
            np.add.reduceat(term_bounds, run_starts),
            np.minimum.reduceat(self._keys[starts] & _LOW_32_MASK, run_starts),
            self._by_lot[
                np.maximum.reduceat(is_max * (packed_maxima & _LOW_32_MASK), run_starts)
            ],
            span_counts,
        ]
        return _Intervals(np.stack(heads), spans)
