"""Spatial trip features derived from the pickup and dropoff zone geometries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.operators.adjacency import border_crossings, neighbour_links, zone_corners
from tipmeter.operators.joins import join_lookup
from tipmeter.operators.maps import zone_centroids
from tipmeter.operators.model_table import LOCATION_ID_COLUMNS
from tipmeter.runtime.concurrency import run_concurrently
from tipmeter.runtime.scratch import materialize

EARTH_RADIUS_MILES = 3958.8

_ROUTE_KEY = ["pickup_zone", "dropoff_zone"]


def with_spatial_features(trips: DataFrame, outlines: DataFrame) -> DataFrame:
    """Add endpoint neighbour counts, `straight_miles`, `detour_ratio` and `border_crossings`.

    A feature is null if a zone it depends on has no centroid. `detour_ratio` is also null for
    trips that start and end in the same zone, and `border_crossings` for zones with no path
    between them. The geometry is computed once per distinct route and joined back to the trips.
    """
    spark, outlines = trips.sparkSession, materialize(outlines, "outlines")
    routes, corners = run_concurrently(
        spark,
        lambda: materialize(trips.select(*_ROUTE_KEY).distinct(), "routes"),
        lambda: zone_corners(outlines),
    )
    zones, crossings = run_concurrently(
        spark,
        lambda: _located_zones(outlines, corners),
        lambda: border_crossings(
            routes.select(F.col("pickup_zone").alias("origin")), corners
        ),
    )
    for endpoint in LOCATION_ID_COLUMNS:
        endpoint_zones = zones.toDF(*(f"{endpoint}_{name}" for name in zones.columns))
        routes = join_lookup(routes, endpoint_zones, [f"{endpoint}_zone"])
    routes = routes.join(
        crossings.toDF(*_ROUTE_KEY, "border_crossings"), _ROUTE_KEY, "left"
    ).select(
        *_ROUTE_KEY,
        "pickup_neighbours",
        "dropoff_neighbours",
        _haversine_miles(),
        "border_crossings",
    )
    enriched_trips = join_lookup(
        trips, materialize(routes, "route-features"), _ROUTE_KEY
    )
    return enriched_trips.withColumn(
        "detour_ratio", F.try_divide("trip_distance", "straight_miles")
    )


def _located_zones(outlines: DataFrame, corners: DataFrame) -> DataFrame:
    neighbour_counts = neighbour_links(corners).select("zone", "neighbours").distinct()
    centroids = zone_centroids(outlines).select("zone", "lat", "lon")
    return materialize(centroids.join(neighbour_counts, "zone"), "located-zones")


def _haversine_miles() -> Column:
    """Compute great-circle miles with the haversine formula, which is accurate for short trips."""

    def haversine(axis: str) -> Column:
        delta_degrees = F.abs(F.col(f"pickup_{axis}") - F.col(f"dropoff_{axis}"))
        return F.sin(F.radians(delta_degrees) / 2) ** 2

    cos_lat_product = F.cos(F.radians("pickup_lat")) * F.cos(F.radians("dropoff_lat"))
    half_chord = F.sqrt(F.abs(haversine("lat") + cos_lat_product * haversine("lon")))
    half_angle = F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    return (2 * EARTH_RADIUS_MILES * half_angle).alias("straight_miles")
