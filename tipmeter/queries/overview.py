"""Summary tables published by a build, and the rankings and charts served from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import CENTRAL_BOROUGH, HOUR_KEY, MONTH_KEY, YELLOW
from tipmeter.functions.cleaning import is_clean
from tipmeter.operators import sampling, summaries
from tipmeter.operators.model_table import clean_trips, with_zone_names
from tipmeter.operators.reshape import union_all
from tipmeter.plans import build, explore
from tipmeter.queries import inputs
from tipmeter.sources.trip_data import open_trip_data


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, tip rate, average tip and average fare per service and month."""
    return summaries.monthly_summary(inputs.trips(spark, data_dir))


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, tip rate and average tip per service and hour of day."""
    return summaries.hourly_summary(inputs.trips(spark, data_dir))


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, tip rate and average tip per service and pickup zone, ranked by rate."""
    return inputs.load_zone_summary(spark, data_dir)


def zone_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones available to requests: the distinct pickup zones across both services."""
    return summaries.zone_options(inputs.load_pickups(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's top 15 pickup zones by tip rate, among those with 100+ trips."""
    return summaries.top_zones(inputs.load_zone_summary(spark, data_dir))


def borough_leaderboard(
    spark: SparkSession, data_dir: str, borough: str = CENTRAL_BOROUGH
) -> DataFrame:
    """Rank all pickup zones in a borough by tip rate, by average tip and by trip count."""
    return summaries.borough_leaderboard(
        inputs.load_zone_summary(spark, data_dir), borough
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 500 random cleaned trips for display, flagging the first 20 as the preview."""
    data = open_trip_data(spark, data_dir)
    sample_df = sampling.sample_rows(data.trips.where(is_clean()))
    return with_zone_names(clean_trips(sample_df), data.lookup).select(
        *schemas.SAMPLE_ROWS.names
    )


def sampled_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly summary estimated from the capped sample with the full-data values."""
    trips_df = inputs.trips(spark, data_dir)
    return summaries.sampled_monthly_summary(trips_df, sampling.cap_per_month(trips_df))


def explore_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip rate by month and average tip by hour, read from the saved summaries."""
    monthly_df, hourly_df = summaries.aggregate_grouping_sets(
        inputs.trips(spark, data_dir), MONTH_KEY, HOUR_KEY
    )
    summary_tables = {"monthly_summary": monthly_df, "hourly_summary": hourly_df}
    artifacts = inputs.create_artifact_folder(spark)
    artifacts.write_tables(summary_tables)
    return summaries.build_trend_series(
        *artifacts.read_tables(summary_tables).values()
    ).drop("trips")


def explore_service(
    spark: SparkSession,
    data_dir: str,
    service: str = YELLOW.name,
    metric: str = "tip_rate",
    borough: str | None = None,
) -> DataFrame:
    """Return one service's chart, top-zone and map data, read from the saved summaries."""
    artifacts = inputs.create_artifact_folder(spark)
    artifacts.write_tables(
        summaries.build_all_summaries(inputs.load_pickups(spark, data_dir))
    )
    shapes_path = inputs.get_shapes_path(data_dir)
    return explore.build_service_panels(
        spark, artifacts.path, shapes_path, service, metric, borough
    )


def publish_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five CSV tables, then read back the three summaries and return their union."""
    artifacts = inputs.create_artifact_folder(spark)
    sample_df = sample_rows(spark, data_dir)
    build.publish_summaries(inputs.load_pickups(spark, data_dir), sample_df, artifacts)
    group_columns = {
        "monthly": "pickup_month",
        "hourly": "pickup_hour",
        "zone": "pickup_zone",
    }
    summary_tables = artifacts.read_tables(f"{name}_summary" for name in group_columns)
    combined_df = union_all(
        summary_tables[f"{name}_summary"].withColumns(
            {"summary_name": F.lit(name), "group_name": F.col(column).cast("string")}
        )
        for name, column in group_columns.items()
    )
    key_columns = ("summary_name", "taxi_type", "pickup_borough", "group_name")
    measure_columns = (*schemas.TIP_MEASURES.names, "avg_fare_amount")
    return combined_df.fillna("", ["pickup_borough"]).select(
        *key_columns, *measure_columns
    )
