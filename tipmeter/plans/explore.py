"""Build the dashboard panels for one service from saved summaries and the zone geometry."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import SERVICE_NAMES
from tipmeter.errors import InputError
from tipmeter.operators import maps, summaries
from tipmeter.operators.reshape import union_all
from tipmeter.runtime.concurrency import run_concurrently
from tipmeter.runtime.scratch import create_literal_df, materialize
from tipmeter.sources.artifacts import open_artifacts
from tipmeter.sources.zones import read_shapes

logger = logging.getLogger(__name__)

_SUMMARY_NAMES = ("monthly_summary", "hourly_summary", "zone_summary")
_MARKER_COLUMNS = ("lat", "lon", "fill_color", "radius")
_CENTROID_SCHEMA = schemas.struct(
    zone=schemas.STRING, lat=schemas.DOUBLE, lon=schemas.DOUBLE
)


def build_service_panels(
    spark: SparkSession,
    artifact_folder: str,
    shapes_path: str,
    service: str,
    metric: str = "tip_rate",
    borough: str | None = None,
) -> DataFrame:
    """Return one row per item in a service's two trend charts, 'top_zones' and 'map' panels.

    The map lists every zone in the borough, with markers for zones that have geometry.
    `borough` defaults to the one with the most mappable trips. If the geometry is unreadable,
    only the markers are omitted. A map with no markers logs a warning.
    """
    for value, choices in ((service, SERVICE_NAMES), (metric, maps.MAP_METRICS)):
        if value not in choices:
            raise InputError(f"There is no {value}; choose from {list(choices)}")
    tables, centroids = run_concurrently(
        spark,
        lambda: open_artifacts(spark, artifact_folder).read_tables(_SUMMARY_NAMES),
        lambda: read_centroids(spark, shapes_path),
    )
    monthly, hourly, zones = (
        df.where(F.col("taxi_type") == service) for df in tables.values()
    )

    points = summaries.build_trend_series(monthly, hourly).withColumn(
        "pickup_borough", F.lit("")
    )
    top_zones = summaries.top_zones(zones)
    map_rows = _build_map_rows(
        zones, centroids, maps.choose_borough(zones, centroids, borough), metric
    )
    return union_all(
        [
            _to_panel_rows(points, F.col("chart"), "x_value", "point_no", "y_value"),
            _to_panel_rows(
                top_zones, F.lit("top_zones"), "pickup_zone", "zone_rank", "tip_rate"
            ),
            _to_panel_rows(
                map_rows,
                F.lit("map"),
                "pickup_zone",
                "list_no",
                metric,
                *_MARKER_COLUMNS,
            ),
        ]
    )


def read_centroids(spark: SparkSession, shapes_path: str) -> DataFrame:
    """The zones' positions, or none and a warning if the geometry cannot be read."""
    try:
        centroids = maps.zone_centroids(
            maps.feature_outlines(read_shapes(spark, shapes_path))
        )
        return materialize(centroids.select(*_CENTROID_SCHEMA.names), "centroids")
    except (InputError, PySparkException, Py4JJavaError) as error:
        logger.warning("The geometry at %s cannot be read: %s", shapes_path, error)
        return create_literal_df(spark, [], _CENTROID_SCHEMA)


def _build_map_rows(
    zones: DataFrame, centroids: DataFrame, borough: str, metric: str
) -> DataFrame:
    metric_filter = F.col("metric") == metric
    markers = maps.map_markers(zones, centroids, borough).where(metric_filter)
    if markers.isEmpty():
        logger.warning("The %s map of %s has no markers", metric, borough)
    return (
        summaries.borough_leaderboard(zones, borough)
        .where(metric_filter)
        .join(markers.select("pickup_zone", *_MARKER_COLUMNS), "pickup_zone", "left")
        .withColumn("pickup_borough", F.lit(borough))
    )


def _to_panel_rows(
    df: DataFrame,
    panel_name: Column,
    label_col: str,
    order_col: str,
    value_col: str,
    *extra_cols: str,
) -> DataFrame:
    return df.select(
        "taxi_type",
        panel_name.alias("panel"),
        "pickup_borough",
        F.col(label_col).cast("string").alias("label"),
        F.col(order_col).alias("list_no"),
        "trips",
        F.col(value_col).alias("metric_value"),
        *extra_cols,
    )
