"""Zone centroids and the tables used to render the tip map."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import UNKNOWN
from tipmeter.errors import InputError
from tipmeter.functions import display, geometry
from tipmeter.functions.measures import sum_if
from tipmeter.operators.reshape import unpivot_metrics

MAP_METRICS = ("tip_rate", "avg_tip_amount")
MAP_KEY = ("taxi_type", "pickup_borough", "metric")
MARKER_KEY = ("taxi_type", "metric", "pickup_zone")

# Marker text templates, filled with the zone name and its formatted measures.
TOOLTIP_TEMPLATE = "<b>%s</b>: %s"
POPUP_TEMPLATE = (
    "<b>%s</b><br>Trips sampled: %,d<br>Avg tip rate: %s<br>Avg tip amount: %s"
)

# Avoids division by zero when all zones have the same value; they all get intensity 0.
_MIN_METRIC_RANGE = 1e-6


def feature_outlines(shapes: DataFrame) -> DataFrame:
    """Extract each GeoJSON feature's exterior ring points and their mean position.

    Invalid features have no points. The mean is taken over the vertices, including closing
    vertices, and is not area-weighted.
    """
    points = F.col("points")
    return (
        shapes.select(
            "feature_pos",
            F.col("properties.zone").alias("zone"),
            F.col("geometry.type").alias("geometry_type"),
            geometry.exterior_ring_points(F.col("geometry")).alias("points"),
        )
        .withColumn("points", geometry.valid_points_or_empty(points))
        .withColumns(
            {
                "point_count": F.size(points),
                "lons": geometry.longitudes(points),
                "lats": geometry.latitudes(points),
            }
        )
        .withColumn("lat", geometry.array_mean(F.col("lats")))
        .withColumn("lon", geometry.array_mean(F.col("lons")))
        .drop("points")
    )


def zone_centroids(outlines: DataFrame) -> DataFrame:
    """Return one centroid per zone name, taken from its last feature that has points."""
    # max_by skips null ordering values. A filter would be pushed down and parse the JSON again.
    valid_feature_pos = F.when(F.col("point_count") > 0, F.col("feature_pos"))
    columns = ("feature_pos", "point_count", "lat", "lon")
    return (
        outlines.groupBy("zone")
        .agg(*(F.max_by(name, valid_feature_pos).alias(name) for name in columns))
        .dropna(subset=["zone", "feature_pos"])
    )


def _pickup_positions(centroids: DataFrame) -> DataFrame:
    return centroids.select(F.col("zone").alias("pickup_zone"), "lat", "lon")


def map_markers(zones: DataFrame, centroids: DataFrame, borough: str) -> DataFrame:
    """Build `city_markers` for a single borough."""
    borough_zones = zones.where(F.col("pickup_borough") == borough)
    return city_markers(borough_zones, centroids).drop("pickup_borough")


def city_markers(zones: DataFrame, centroids: DataFrame) -> DataFrame:
    """Build a styled, labelled marker per metric for each summarised zone that has a centroid.

    There is one map per service, borough and metric. `intensity` is the metric min-max scaled to
    [0, 1] over the zones on that map.
    """
    located_zones = zones.join(_pickup_positions(centroids), "pickup_zone")
    value = F.col("metric_value")
    map_window = Window.partitionBy(*MAP_KEY)
    min_value = F.min(value).over(map_window)
    max_value = F.max(value).over(map_window)
    intensity = (value - min_value) / F.greatest(
        max_value - min_value, F.lit(_MIN_METRIC_RANGE)
    )

    rate_text = display.percent_text(F.col("tip_rate"))
    tip_text = display.dollar_text(F.col("avg_tip_amount"))
    value_text = F.when(F.col("metric") == "tip_rate", rate_text).otherwise(tip_text)
    return (
        unpivot_metrics(located_zones, MAP_METRICS)
        .where(value.isNotNull())
        .select(
            *MARKER_KEY,
            *schemas.TIP_MEASURES.names,
            value,
            "lat",
            "lon",
            "pickup_borough",
        )
        .withColumn("intensity", intensity)
        .withColumns(
            {
                "fill_color": display.marker_color(F.col("intensity")),
                "radius": display.marker_radius(F.col("intensity")),
                "tooltip": F.format_string(TOOLTIP_TEMPLATE, "pickup_zone", value_text),
                "popup": F.format_string(
                    POPUP_TEMPLATE, "pickup_zone", "trips", rate_text, tip_text
                ),
            }
        )
    )


def map_catalog(markers: DataFrame) -> DataFrame:
    """Summarise each map in `city_markers` with its counts, legend range and centre.

    The default map for each service and metric is the one with the most trips. Ties are broken by
    borough name, and 'Unknown' always ranks last.
    """
    borough = F.col("pickup_borough")
    rank_window = Window.partitionBy("taxi_type", "metric").orderBy(
        borough == UNKNOWN, F.desc("trips"), borough
    )
    return (
        markers.groupBy(*MAP_KEY)
        .agg(
            F.count("*").alias("markers"),
            F.sum("trips").alias("trips"),
            F.min("metric_value").alias("low_value"),
            F.max("metric_value").alias("high_value"),
            F.avg("lat").alias("centre_lat"),
            F.avg("lon").alias("centre_lon"),
        )
        .withColumn("is_default", F.row_number().over(rank_window) == 1)
    )


def map_coverage(zones: DataFrame, centroids: DataFrame) -> DataFrame:
    """Count zones and trips with a centroid per service and borough, and list unmatched zones."""
    has_centroid = F.col("lat").isNotNull()
    missing_zone = F.when(~has_centroid, F.col("pickup_zone"))
    return (
        zones.join(_pickup_positions(centroids), "pickup_zone", "left")
        .groupBy("taxi_type", "pickup_borough")
        .agg(
            F.count("*").alias("zone_count"),
            F.count_if(has_centroid).alias("located_zones"),
            F.sum("trips").alias("trips"),
            sum_if(has_centroid, F.col("trips")).alias("located_trips"),
            F.array_sort(F.collect_list(missing_zone)).alias("missing_zones"),
        )
    )


def choose_borough(
    zones: DataFrame, centroids: DataFrame, requested: str | None = None
) -> str:
    """Return the requested borough, or by default the one with the most mappable trips.

    Ties are broken by name, and 'Unknown' always ranks last. Raises `InputError` if the requested
    borough has no trips in the zone summary.
    """
    borough = F.col("pickup_borough")
    ranked = (
        zones.join(_pickup_positions(centroids), "pickup_zone", "left")
        .groupBy(borough)
        .agg(sum_if(F.col("lat").isNotNull(), F.col("trips")).alias("located_trips"))
        .orderBy(borough == UNKNOWN, F.desc("located_trips"), borough)
    )
    boroughs = [row.pickup_borough for row in ranked.collect()]
    if requested is None:
        return boroughs[0] if boroughs else UNKNOWN
    if requested not in boroughs:
        raise InputError(
            f"No trips start in {requested}; choose from {sorted(boroughs)}"
        )
    return requested
