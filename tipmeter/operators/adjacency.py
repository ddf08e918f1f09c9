"""Zone adjacency. Two zones are neighbours if their outer rings share a point."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipmeter.operators.iteration import node_id, shortest_paths
from tipmeter.operators.joins import join_lookup
from tipmeter.operators.reshape import union_all
from tipmeter.runtime.scratch import materialize

# Only a few zones meet at a real border point. A point shared by more, such as a placeholder
# coordinate, is a hub: its zones are aggregated as a group and never expanded into pairs.
MAX_ZONES_AT_CORNER = 8


def zone_corners(outlines: DataFrame) -> DataFrame:
    """Return each named zone's distinct boundary points and the number of zones sharing each.

    `company` is a hash of the zones at a point, so points shared by the same zones form one hub.
    """
    point = F.explode(F.arrays_zip("lons", "lats")).alias("point")
    points = outlines.where(F.col("zone").isNotNull()).select("zone", point).distinct()
    points = materialize(points, "points")
    point_stats = points.groupBy("point").agg(
        F.count("*").alias("sharers"), F.bit_xor(F.xxhash64("zone")).alias("company")
    )
    corners = join_lookup(points, materialize(point_stats, "point-sharers"), ["point"])
    return materialize(corners, "corners")


def neighbour_links(corners: DataFrame) -> DataFrame:
    """Encode each zone's neighbours (other zones that share a point with it) as signed links.

    Summing `sign` times the value of `source` over a zone's rows gives the total over its
    `neighbours`. A source is a zone or a cluster. Each zone's hubs are sorted by descending size,
    and a cluster groups the zones whose hub lists share a prefix, so the largest hubs have the
    fewest clusters. Every zone also has a self-link that subtracts its own contribution from its
    first cluster. `counted_in` lists the nodes that the zone's value contributes to.
    """
    is_hub = F.col("sharers") > MAX_ZONES_AT_CORNER
    hub = F.struct((-F.col("sharers")).alias("order"), "company")
    hubs = F.array_sort(F.collect_set(F.when(is_hub, hub))).alias("hubs")
    zones = materialize(corners.groupBy("zone").agg(hubs), "zone-hubs")

    self_links = zones.select(
        "zone",
        node_id("zone", "zone").alias("source"),
        F.when(F.size("hubs") == 0, 0).otherwise(-1).alias("sign"),
    )
    links = union_all(
        [self_links, _border_links(corners.where(~is_hub), zones), _hub_links(zones)]
    )
    neighbour_count = F.sum(F.col("sign") * F.col("members")).over(
        Window.partitionBy("zone")
    )
    clusters = F.transform("hubs", lambda _, index: _cluster_node(index))
    counted_in = F.array_prepend(clusters, node_id("zone", "zone")).alias("counted_in")
    return (
        links.fillna(1, ["sign", "members"])
        .select(
            "zone", "source", "sign", neighbour_count.cast("int").alias("neighbours")
        )
        .join(zones.select("zone", counted_in), "zone")
    )


def border_crossings(origins: DataFrame, corners: DataFrame) -> DataFrame:
    """Compute the minimum number of hops from each `origin` to every reachable `zone`.

    Each hub is a separate node that costs 1 to enter and 0 to leave, so its edge count is linear
    rather than quadratic in its number of zones.
    """
    is_hub = F.col("sharers") > MAX_ZONES_AT_CORNER
    zone_node = node_id("zone", "zone")
    corner_zones = (
        corners.where(~is_hub).select("company", zone_node.alias("node")).distinct()
    )
    hub_edges = corners.where(is_hub).select(zone_node, node_id("hub", "company"))
    border_edges = corner_zones.join(
        corner_zones.toDF("company", "target"), "company"
    ).drop("company")
    unit_edges = (
        border_edges.where("node != target")
        .union(hub_edges)
        .withColumn("length", F.lit(1))
    )
    hub_exit_edges = hub_edges.toDF("target", "node").withColumn("length", F.lit(0))

    zone_nodes = corners.select(
        F.col("zone").alias("origin"), zone_node.alias("node")
    ).distinct()
    start_nodes = zone_nodes.join(origins, "origin", "left_semi")
    paths = shortest_paths(start_nodes, unit_edges.unionByName(hub_exit_edges))
    return paths.where(F.col("node.kind") == "zone").select(
        "origin",
        F.col("node.name").alias("zone"),
        F.col("distance").alias("border_crossings"),
    )


def _cluster_node(last_index: Column) -> Column:
    """Return the node ID shared by zones whose `hubs` match up to and including `last_index`."""
    return node_id(
        "cluster", F.sha2(F.to_json(F.slice("hubs", 1, last_index + 1)), 256)
    )


def _border_links(corners: DataFrame, zones: DataFrame) -> DataFrame:
    """Link zones that share a non-hub corner and have no hub in common."""
    shared_corners = (
        corners.where(F.col("sharers") > 1)
        .join(zones, "zone")
        .select("point", "zone", "hubs")
    )
    return (
        shared_corners.join(
            shared_corners.toDF("point", "other_zone", "other_hubs"), "point"
        )
        .where(
            (F.col("zone") != F.col("other_zone"))
            & ~F.arrays_overlap("hubs", "other_hubs")
        )
        .select("zone", node_id("zone", "other_zone").alias("source"))
        .distinct()
    )


def _hub_links(zones: DataFrame) -> DataFrame:
    """Link each zone to the clusters whose last hub is the first hub they share with that zone."""
    zone_hubs = zones.select("*", F.posexplode("hubs").alias("place", "hub"))
    larger_hubs = F.slice("hubs", 1, F.col("place")).alias("larger_hubs")
    clusters = zone_hubs.groupBy(
        "hub", larger_hubs, _cluster_node(F.col("place")).alias("source")
    ).agg(F.count("*").alias("members"))
    return (
        join_lookup(zone_hubs, materialize(clusters, "hub-clusters"), ["hub"], "inner")
        .where(~F.arrays_overlap("hubs", "larger_hubs"))
        .select("zone", "source", "members")
    )
