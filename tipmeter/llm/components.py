"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step only
needs each node's minimum neighbour, which is partially aggregated before the shuffle, so adjacency
lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipmeter.llm.staging import Stage

_EDGES_PER_TASK = 20_000


def connected_components(input_edges: DataFrame, stage: Stage) -> DataFrame:
    """Compute the connected components of undirected (`node`, `parent`) edges as a star forest.

    Returns the same columns, with one row for each connected node except its component's minimum
    node, which becomes the `parent`. Duplicate edges, self-loops and edges with a null endpoint
    are ignored.
    """
    edges = stage(_orient_edges(input_edges).distinct())
    # Size the partitions once: steps never add edges, and the edge list is usually far smaller
    # than the data the session is configured for.
    num_partitions = 1 + edges.count() // _EDGES_PER_TASK

    def coalesce_and_stage(df: DataFrame) -> DataFrame:
        return stage(df.coalesce(num_partitions))

    while not _is_star_forest(edges):
        edges = coalesce_and_stage(
            _small_star(
                coalesce_and_stage(_large_star(edges, coalesce_and_stage)),
                coalesce_and_stage,
            )
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.where("node != parent").select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )


def _find_min_parents(edges: DataFrame, stage: Stage) -> DataFrame:
    min_parent = F.min("parent").alias("smallest")
    return stage(edges.groupBy(F.col("node").alias("centre")).agg(min_parent))


def _large_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return edges.join(
        _find_min_parents(edges, stage), F.col("parent") == F.col("centre"), "left"
    ).select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        edges.join(_find_min_parents(edges, stage), F.col("node") == F.col("centre"))
        .select(child.alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    return (
        edges.select(F.posexplode(F.array("parent", "node")).alias("is_child", "end"))
        .groupBy("end")
        .agg(F.max("is_child").alias("is_child"), F.count("*").alias("edges"))
        .where("is_child = 1 AND edges > 1")
        .isEmpty()
    )
