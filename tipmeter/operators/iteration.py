"""Iterative algorithms on sparse graphs: linear updates of node values and shortest paths."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.operators.joins import join_lookup
from tipmeter.operators.reshape import union_all
from tipmeter.runtime.scratch import materialize

# A longer lineage costs more to plan, and to recompute after a failure, than a checkpoint write.
_CHECKPOINT_INTERVAL = 5


def node_id(kind: str, name: Column | str) -> Column:
    """Build the (`kind`, `name`) struct that identifies a graph node."""
    name = F.col(name) if isinstance(name, str) else name
    return F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name"))


def apply_steps(values: DataFrame, steps: Iterable[DataFrame]) -> DataFrame:
    """Apply one synchronous update per step to the rows (`taxi_type`, `node`, `value`).

    A step is a table of terms (`taxi_type`, `node`, `source`, `weight`, `offset`). A node's new
    value is the sum of `offset + weight * value of source` over its terms. Each step references
    the previous result only once, so the query plan grows linearly.
    """
    for iteration, terms in enumerate(steps, start=1):
        sources = values.select("taxi_type", F.col("node").alias("source"), "value")
        values = (
            join_lookup(sources, terms, ["taxi_type", "source"], "inner")
            .groupBy("taxi_type", "node")
            .agg(
                F.sum(F.col("offset") + F.col("weight") * F.col("value")).alias("value")
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            values = materialize(values, "iteration")
    return values


def shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the shortest `distance` from each source (`origin`, `node`) to every reachable node.

    Edges are rows (`node`, `target`, `length`) with non-negative lengths. Each pass expands a few
    hops from the nodes whose distance improved in the previous pass. There is no hop limit: the
    loop runs until no distance improves.
    """
    self_loops = edges.select(
        F.col("target").alias("node"), "target", F.lit(0).alias("length")
    )
    edges = materialize(edges.unionByName(self_loops).distinct(), "links")
    distances = frontier = materialize(
        sources.withColumn("distance", F.lit(0)), "starts"
    )
    while not frontier.isEmpty():
        for _ in range(_CHECKPOINT_INTERVAL):
            frontier = (
                join_lookup(frontier, edges, ["node"], "inner")
                .groupBy("origin", F.col("target").alias("node"))
                .agg(F.min(F.col("distance") + F.col("length")).alias("distance"))
            )
        candidates = union_all(
            [distances.withColumn("before", F.col("distance")), frontier]
        )
        min_aggs = (F.min(name).alias(name) for name in ("distance", "before"))
        distances = materialize(
            candidates.groupBy("origin", "node").agg(*min_aggs), "paths"
        )
        frontier = distances.where(~F.col("distance").eqNullSafe(F.col("before")))
    return distances.select("origin", "node", "distance")
