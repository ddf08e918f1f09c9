"""Binned training data cached on the executors, and the Spark jobs that compute its histograms."""

import json
import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import partial, reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame

from tipmeter.models.growth import Nodes, leaf_values
from tipmeter.models.histograms import (
    ROOT,
    Step,
    bin_totals,
    coded,
    loss_total,
    pack,
    plain_target,
    tree_adder,
    whole_blocks,
)
from tipmeter.models.splits import SplitCandidates
from tipmeter.runtime.arrays import fill_cache, reserialize_unbatched
from tipmeter.runtime.scratch import checkpointed, work_folder

TARGET, HELD_BACK = "_target", "_held_back"

# A block of this size stays in the CPU cache while passing from the executor to the Python worker.
_BLOCK_TRIPS = 60_000

# Spark compresses a serialized cache, and decompression would cost more than the aggregation.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Checkpoint the scores at this interval, as each tree extends the lineage sent with every task.
_TREES_PER_STORE = 15

# Above this many partitions, partial sums are first combined on the executors with treeReduce.
_SUMS_AT_ONCE = 64

# Spark local property that tells the tasks which nodes of which tree to aggregate.
_TREE_LEVEL_PROPERTY = "tipmeter.tree.level"


class BinnedTrips:
    """The binned trips and current scores of one fit. Close it to free its caches and files.

    Only per-bin sums are collected to the driver, regardless of the number of trips. Each tree
    level runs one job, unless the trips fit in a single partition: that task's histograms are
    complete, so it grows the whole tree locally.

    The scores are cached separately from the bins and targets, so each tree rewrites only the
    scores. The bins are written to storage once, which keeps the row order deterministic if either
    RDD has to be recomputed.

    The first tree is fitted to the raw targets, and later trees to the residuals (`residual_fn`).
    """

    def __init__(
        self,
        trips: DataFrame,
        candidates: SplitCandidates,
        num_partitions: int,
        loss_fn: Callable,
        residual_fn: Callable,
    ):
        self._spark = trips.sparkSession
        self._fields = candidates.fields
        self._tasks = num_partitions
        self._blocks = partial(_blocks, trips, candidates, num_partitions)
        self._loss = loss_fn
        self._residual = residual_fn
        self._trees = 0
        self._store = ExitStack()
        self._checkpoint = ExitStack()
        self._outdated = ExitStack()
        self._cached: list[RDD] = []
        self._root: np.ndarray | None = None
        # Reuse one background thread for all trees, as each new thread needs a JVM connection.
        self._aside = ThreadPoolExecutor(1)
        self._total_aside = inheritable_thread_target(self._spark)(self._total)

    def add_tree(
        self, grow_tree: Callable, weight: float
    ) -> tuple[Nodes, float | None]:
        """Grow a tree and update the scores. Return it with the mean validation loss, if any."""
        if not self._trees:
            self._store_bins()
        add_fn = self._add_in_task if self._tasks == 1 else self._add_by_levels
        nodes, (validation_count, total_loss) = add_fn(grow_tree, weight)
        return nodes, float(total_loss / validation_count) if validation_count else None

    def close(self) -> None:
        with self._store, self._checkpoint, self._outdated:
            self._aside.shutdown()
            for rdd in self._cached:
                rdd.unpersist()

    def _add_in_task(
        self, grow_tree: Callable, weight: float
    ) -> tuple[Nodes, np.ndarray]:
        """Add a tree in one job. Return it with the validation row count and updated total loss."""
        fields, loss_fn = self._fields, self._loss
        target_fn = self._residual if self._trees else plain_target

        def grow_in_partition(pairs):
            train_blocks, validation_blocks = [], []
            for is_validation, block in whole_blocks(pairs):
                (validation_blocks if is_validation else train_blocks).append(block)

            def compute_histograms(steps, nodes):
                return bin_totals(train_blocks, fields, steps, nodes, target_fn)

            nodes, steps = grow_tree(
                compute_histograms({}, [ROOT])[0], compute_histograms
            )
            rescored = map(
                tree_adder(steps, leaf_values(nodes, weight)), validation_blocks
            )
            yield nodes, steps, sum(
                (loss_total(block, loss_fn) for block in rescored), np.zeros(2)
            )

        ((nodes, steps, validation_stats),) = self._pairs.mapPartitions(
            grow_in_partition
        ).collect()
        self._outdated.close()
        self._move_scores(steps, leaf_values(nodes, weight))
        return nodes, validation_stats

    def _add_by_levels(
        self, grow_tree: Callable, weight: float
    ) -> tuple[Nodes, np.ndarray]:
        """Like `_add_in_task`, but with one job per tree level.

        The next tree's root histogram is computed concurrently with the score update.
        """

        def compute_histograms(steps, nodes):
            return self._total(self._sums, steps, nodes, first=not self._trees)[0]

        if self._root is None:
            self._sums = self._summing()
            (self._root,) = compute_histograms({}, [ROOT])
        nodes, steps = grow_tree(self._root, compute_histograms)
        tree = steps, leaf_values(nodes, weight)
        root_future = self._aside.submit(
            self._total_aside, self._sums, {}, [ROOT], added=tree
        )
        fill_cache(self._move_scores(*tree))
        self._sums = self._summing()
        (self._root,), validation_stats = root_future.result()
        self._outdated.close()
        return nodes, validation_stats

    def _summing(self) -> RDD:
        """Build the RDD of per-partition partial sums that `_total` parameterizes for each job.

        Setting up an RDD takes about as long as running a task, so a tree's jobs reuse this one.
        """
        fields = self._fields
        loss_fn = self._loss
        residual_fn = self._residual

        def aggregate_partition(pairs):
            nodes, first, *node_maps = json.loads(
                TaskContext.get().getLocalProperty(_TREE_LEVEL_PROPERTY)
            )
            steps, *added = map(dict, node_maps)
            validation_stats = np.zeros(2)
            apply_tree = tree_adder(*added) if added else None

            def iter_train_blocks():
                for is_validation, block in whole_blocks(pairs):
                    if not is_validation:
                        yield apply_tree(block) if added else block
                    elif added:
                        validation_stats[:] += loss_total(apply_tree(block), loss_fn)

            target_fn = plain_target if first else residual_fn
            yield bin_totals(
                iter_train_blocks(), fields, steps, nodes, target_fn
            ), validation_stats

        # setName creates the JVM RDD eagerly, so the next job does not have to wait for it.
        return self._pairs.mapPartitions(aggregate_partition).setName("histograms")

    def _total(
        self,
        sums: RDD,
        steps: Mapping[int, Step],
        nodes: Sequence[int],
        first: bool = False,
        added: Sequence[Mapping] = (),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each node's histogram, of the raw targets if `first` and otherwise of residuals.

        If `added` holds a tree's steps and leaf values, that tree is applied to the scores
        beforehand, and the validation row count and total loss are also computed.
        """
        job_params = (
            nodes,
            first,
            *(list(node_map.items()) for node_map in (steps, *added)),
        )
        sums.context.setLocalProperty(_TREE_LEVEL_PROPERTY, json.dumps(job_params))
        try:
            return _tree_reduce_sums(sums, self._tasks)
        finally:
            sums.context.setLocalProperty(_TREE_LEVEL_PROPERTY, None)

    def _move_scores(
        self, steps: Mapping[int, Step], values: Mapping[int, float]
    ) -> RDD:
        """Apply a tree to the scores. The old scores are needed until a job caches the new ones."""

        def update_scores(pairs):
            apply_tree = tree_adder(steps, values)
            return (apply_tree(block)[-1] for _, block in whole_blocks(pairs))

        (bins, old_scores), scores = self._cached, _cache(
            self._pairs.mapPartitions(update_scores)
        )
        self._outdated.callback(old_scores.unpersist)
        self._use(bins, scores)
        self._trees += 1
        if self._trees % _TREES_PER_STORE == 0:
            self._outdated.push(self._checkpoint.pop_all())
            self._checkpoint.enter_context(checkpointed(self._spark, scores))
        return scores

    def _store_bins(self) -> None:
        def init_scores(block):
            _, packed_bins, _ = block
            return np.zeros(packed_bins.shape[1])

        path = f"{self._store.enter_context(work_folder(self._spark, 'bins'))}/blocks"
        self._blocks().saveAsPickleFile(path, batchSize=1)
        bins = _cache(
            self._spark.sparkContext.pickleFile(path, 1).coalesce(self._tasks)
        )
        self._use(bins, _cache(bins.map(init_scores)))

    def _use(self, bins: RDD, scores: RDD) -> None:
        self._cached, self._pairs = [bins, scores], bins.zip(scores)


def _cache(rdd: RDD) -> RDD:
    return reserialize_unbatched(rdd).persist(_STORAGE_LEVEL)


def _blocks(trips: DataFrame, candidates: SplitCandidates, num_partitions: int) -> RDD:
    """Build the static block data for `whole_blocks`. Trips are binned before the shuffle."""
    encoder = candidates.encoder
    fields = candidates.fields
    edges = dict(zip(encoder.features, candidates.edges, strict=True))
    levels = encoder.levels
    level_inputs = {name: np.array(encoder.level_inputs(name)) for name in levels}

    def bin_column(name, column):
        if name in levels:
            indices = pc.index_in(column, pa.array(levels[name], column.type))
            column = level_inputs[name][indices.fill_null(len(levels[name])).to_numpy()]
        return (
            column
            if edges[name] is None
            else np.searchsorted(edges[name], np.asarray(column))
        )

    def bin_batches(batches):
        for batch in batches:
            bins = [bin_column(name, batch[name]) for name in edges]
            is_validation = batch[HELD_BACK].to_numpy(zero_copy_only=False)
            chunk = pack(bins, fields), batch[TARGET].to_numpy(), is_validation
            yield pa.record_batch({"piece": [pickle.dumps(chunk)]})

    def build_block(is_validation, chunks):
        packed_bins, targets = map(np.hstack, zip(*chunks, strict=True))
        return is_validation, packed_bins, coded(targets)

    def merge_chunks(rows):
        buffers, sizes = defaultdict(list), Counter()
        for row in rows:
            packed_bins, targets, is_validation = pickle.loads(row.piece)
            for split, mask in ((False, ~is_validation), (True, is_validation)):
                buffers[split].append(
                    (packed_bins.compress(mask, axis=1), targets[mask])
                )
                sizes[split] += mask.sum()
                if sizes[split] >= _BLOCK_TRIPS:
                    del sizes[split]
                    yield build_block(split, buffers.pop(split))
        yield from starmap(build_block, buffers.items())

    chunks = trips.select(*encoder.columns(), TARGET, HELD_BACK).mapInArrow(
        bin_batches, "piece binary"
    )
    return chunks.repartition(num_partitions).rdd.mapPartitions(merge_chunks)


def _tree_reduce_sums(sums: RDD, num_partitions: int) -> tuple[np.ndarray, np.ndarray]:
    def merge_sums(left, right):
        return left[0] + right[0], left[1] + right[1]

    if num_partitions <= _SUMS_AT_ONCE:
        return reduce(merge_sums, sums.collect())
    return sums.treeReduce(
        merge_sums, math.ceil(math.log(num_partitions, _SUMS_AT_ONCE))
    )
