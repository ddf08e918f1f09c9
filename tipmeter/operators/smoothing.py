"""Spatial smoothing of zone tip rates using adjacent zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipmeter.config import SERVICE_NAMES
from tipmeter.functions.measures import tipped_count, trip_count
from tipmeter.operators.adjacency import neighbour_links, zone_corners
from tipmeter.operators.iteration import apply_steps, node_id
from tipmeter.operators.joins import join_lookup
from tipmeter.operators.reshape import explode_literals
from tipmeter.runtime.scratch import materialize

SMOOTHING_ITERATIONS = 10

# Prior strength: the neighbours' mean rate has the same weight as this many of a zone's own trips.
PRIOR_TRIPS = 100


def smoothed_zone_rates(
    trips: DataFrame,
    outlines: DataFrame,
    iterations: int = SMOOTHING_ITERATIONS,
    prior_trips: int = PRIOR_TRIPS,
) -> DataFrame:
    """Shrink each mapped zone's tip rate towards its neighbours' mean rate, per service.

    All zones are initialised to the service-wide rate, which is also the prior for zones without
    neighbours. Low-volume zones end up near their neighbours' rate, high-volume ones near their own.
    """
    edges = neighbour_links(zone_corners(outlines)).withColumn(
        "taxi_type", explode_literals(SERVICE_NAMES)
    )
    counts = trips.groupBy("taxi_type", F.col("pickup_zone").alias("zone"))
    counts = materialize(counts.agg(trip_count(), tipped_count()), "zone-trips")
    service_rate = (F.sum("tipped_trips") / F.sum("trips")).alias("service_rate")
    edges = materialize(
        join_lookup(
            edges, counts.groupBy("taxi_type").agg(service_rate), ["taxi_type"], "inner"
        )
        .join(counts, ["taxi_type", "zone"], "left")
        .fillna(0, ["trips", "tipped_trips"]),
        "zone-links",
    )

    is_self_loop = F.col("source") == node_id("zone", "zone")
    effective_trips = F.col("trips") + prior_trips
    is_isolated = F.col("neighbours") == 0
    base_tipped_trips = F.col("tipped_trips") + prior_trips * is_isolated.cast(
        "int"
    ) * F.col("service_rate")
    offset = F.when(is_self_loop, base_tipped_trips / effective_trips).otherwise(0.0)
    weight = (
        F.col("sign")
        * prior_trips
        / effective_trips
        / F.greatest("neighbours", F.lit(1))
    )

    # A cluster's value is the sum of its zones' rates, so its terms are the sums of their terms.
    node_edges = edges.withColumn("node", F.explode("counted_in"))
    terms = node_edges.groupBy("taxi_type", "node", "source").agg(
        F.sum(weight).alias("weight"), F.sum(offset).alias("offset")
    )
    self_loops = node_edges.where(is_self_loop)
    initial_values = self_loops.groupBy("taxi_type", "node").agg(
        F.sum("service_rate").alias("value")
    )
    rates = apply_steps(
        initial_values, [materialize(terms, "blend-terms")] * iterations
    )
    return (
        edges.where(is_self_loop)
        .join(
            rates.toDF("taxi_type", "source", "smoothed_rate"), ["taxi_type", "source"]
        )
        .select(
            "taxi_type", "zone", "neighbours", "trips", "tipped_trips", "smoothed_rate"
        )
    )
