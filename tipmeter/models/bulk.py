"""Vectorized scoring and loss evaluation on Arrow batches, without building feature vectors."""

import math
import re
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.models.encoder import Encoder
from tipmeter.models.histograms import settle_worker
from tipmeter.models.leaf_tables import Condition, LeafTables
from tipmeter.models.shapley import Branch, Leaf
from tipmeter.models.trees import GBTModel

# Matches a node line in MLlib's `toDebugString` output, which indents by one space per tree level.
_NODE_PATTERN = re.compile(
    r"^  ( *)  (?:Predict: (\S+)|\w+ \(feature (\d+) (<=|>) (\S+)\))$", re.MULTILINE
)


def leaves_by_tree(model: GBTModel) -> list[list[Leaf]]:
    """Return each tree's weighted leaves. Branch inputs are slot indices in the feature vector."""
    tree_leaves = []
    tree_dumps = model.toDebugString.split("  Tree ")[1:]
    for weight, tree_dump in zip(model.treeWeights, tree_dumps, strict=True):
        path: tuple[Branch, ...] = ()
        tree_leaves.append([])
        for indent, value, slot, operator, threshold in _NODE_PATTERN.findall(
            tree_dump
        ):
            path = path[: len(indent)]
            if value:
                tree_leaves[-1].append(Leaf(weight * float(value), path))
            else:
                path += (Branch(int(slot), float(threshold), operator == ">"),)
    return tree_leaves


def build_leaf_tables(model: GBTModel, encoder: Encoder) -> LeafTables:
    """Convert the model's trees to lookup tables over the encoder's `columns`."""
    slots = encoder.slots

    def to_condition(branch: Branch) -> Condition:
        feature_idx, level_pair = slots[branch.input]
        if not level_pair:
            return feature_idx, branch.threshold, math.inf, branch.above
        is_neg = branch.threshold < 0
        return (
            feature_idx,
            level_pair[is_neg] - 0.5,
            level_pair[is_neg] + 0.5,
            branch.above != is_neg,
        )

    trees = [
        [(leaf.value, list(map(to_condition, leaf.path))) for leaf in leaves]
        for leaves in leaves_by_tree(model)
    ]
    levels = {
        encoder.features.index(name): (labels, encoder.level_inputs(name))
        for name, labels in encoder.levels.items()
    }
    return LeafTables(trees, len(encoder.features), levels)


def tree_sum(tables: LeafTables, encoder: Encoder) -> Column:
    """Return each row's raw score: the weighted sum of all tree predictions."""

    @F.arrow_udf("double")
    def score_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(tables.scores(columns))

    return score_batch(*encoder.columns())


def tree_sum_by_key(
    key_col: str, scorers: Mapping[str, tuple[LeafTables, Encoder]]
) -> Column:
    """Return each row's raw score, using the entry of `scorers` named by its `key_col` value."""
    input_cols, indexed_scorers = {}, {}
    for name, (tables, encoder) in scorers.items():
        input_cols |= zip(encoder.features, encoder.columns(), strict=True)
        indexed_scorers[name] = tables, list(
            map(list(input_cols).index, encoder.features)
        )

    @F.arrow_udf("double")
    def score_batch(*columns: pa.Array) -> pa.Array:
        *features, keys = columns
        scores = np.full(len(keys), np.nan)
        for name, (tables, col_indices) in indexed_scorers.items():
            row_indices = pc.indices_nonzero(pc.equal(keys, name))
            scores[row_indices.to_numpy()] = tables.scores(
                [features[i].take(row_indices) for i in col_indices]
            )
        return pa.array(scores)

    return score_batch(*input_cols.values(), key_col)


def mean_losses(
    df: DataFrame,
    tables: LeafTables,
    encoder: Encoder,
    target: Column,
    loss_sums: Callable,
) -> list[float]:
    """Compute the mean loss after each boosting round in a single pass over the data."""

    def sum_partition_losses(batches):
        settle_worker()
        num_trips = losses = 0
        for batch in batches:
            *columns, targets = batch.columns
            num_trips = num_trips + len(batch)
            targets = np.asarray(targets, float)
            for row_slice, scores in tables.scores_by_round(columns):
                losses += loss_sums(targets[row_slice, None], scores)
        if num_trips:
            sums = {
                "tree": np.arange(len(losses)),
                "trips": np.full(len(losses), num_trips),
                "lost": losses,
            }
            yield pa.record_batch(sums)

    mean_loss_df = (
        df.select(*encoder.columns(), target.alias("target"))
        .mapInArrow(sum_partition_losses, "tree long, trips long, lost double")
        .groupBy("tree")
        .agg(F.sum("lost") / F.sum("trips"))
    )
    return [mean for _, mean in sorted(mean_loss_df.collect())]
