"""Geospatial reports: zone centroids, tip maps and spatial features."""

from pyspark.sql import DataFrame, SparkSession

from tipmeter import schemas
from tipmeter.config import CENTRAL_BOROUGH
from tipmeter.operators import maps, smoothing
from tipmeter.plans.atlas import MapCatalog
from tipmeter.plans.ingest import write_spatial_table
from tipmeter.plans.serve import publish_map
from tipmeter.queries import inputs
from tipmeter.runtime.scratch import create_scratch_folder


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one centroid per zone name: the mean exterior vertex of its last valid feature."""
    return maps.zone_centroids(inputs.load_outlines(spark, data_dir))


def zone_map_layer(
    spark: SparkSession, data_dir: str, borough: str = CENTRAL_BOROUGH
) -> DataFrame:
    """Publish a borough's tip map and return marker position and style per zone and metric."""
    zone_summary_df = inputs.load_zone_summary(spark, data_dir)
    shapes_df = inputs.shapes(spark, data_dir)
    markers_df = publish_map(
        zone_summary_df, shapes_df, create_scratch_folder(spark, "map"), borough
    )
    style_columns = ("intensity", "fill_color", "radius")
    return markers_df.select(
        *maps.MARKER_KEY, "trips", "metric_value", "lat", "lon", *style_columns
    )


def publish_map_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the citywide tip maps from the saved zone summary and return their catalog."""
    artifacts = inputs.create_artifact_folder(spark)
    artifacts.write_tables({"zone_summary": inputs.load_zone_summary(spark, data_dir)})
    catalog = MapCatalog(spark, create_scratch_folder(spark, "atlas"))
    return catalog.publish(artifacts.path, inputs.get_shapes_path(data_dir))


def marker_labels(
    spark: SparkSession, data_dir: str, borough: str = CENTRAL_BOROUGH
) -> DataFrame:
    """Return the tooltip and popup text for every marker on a borough's map."""
    zone_summary_df = inputs.load_zone_summary(spark, data_dir)
    centroids_df = zone_centroids(spark, data_dir)
    markers_df = maps.map_markers(zone_summary_df, centroids_df, borough)
    return markers_df.select(
        *maps.MARKER_KEY, *schemas.TIP_MEASURES.names, "tooltip", "popup"
    )


def map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pickup zones and trips left off the map due to missing geometry, per borough."""
    return maps.map_coverage(
        inputs.load_zone_summary(spark, data_dir), zone_centroids(spark, data_dir)
    )


def smoothed_zone_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the tip rates of low-volume zones by iteratively averaging with adjacent zones."""
    trips_df = inputs.load_pickups(spark, data_dir)
    outlines_df = inputs.load_outlines(spark, data_dir)
    return smoothing.smoothed_zone_rates(trips_df, outlines_df)


def trip_spatial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training trip's straight-line distance, detour and minimum zone crossings."""
    training_df = inputs.table(spark, data_dir)
    outlines_df = inputs.load_outlines(spark, data_dir)
    spatial_df = write_spatial_table(
        training_df, outlines_df, create_scratch_folder(spark, "spatial")
    )
    trip_columns = ("taxi_type", "trip_id", "pickup_zone", "dropoff_zone")
    return spatial_df.select(*trip_columns, *schemas.SPATIAL_FEATURES.names)
