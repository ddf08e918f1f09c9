"""Breakdowns and distributions of tipping by trip attributes, location and time."""

from pyspark.sql import DataFrame, SparkSession

from tipmeter.operators import adjustment, breakdowns, distributions
from tipmeter.queries import inputs


def tip_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down tipping by categorical feature.

    Covers vendor, passenger count, rate code, store-and-forward flag, weekday and borough.
    """
    return breakdowns.tip_by_category(inputs.table(spark, data_dir))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tipping, fare and duration for each pair of pickup and dropoff zones."""
    return breakdowns.route_summary(inputs.table(spark, data_dir))


def best_zones_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five zones by average tip per weekday and hour, excluding low-volume zones."""
    return breakdowns.best_zones_by_slot(inputs.load_pickups(spark, data_dir))


def service_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow and green taxi tipping for each pickup zone."""
    return breakdowns.service_comparison(inputs.load_pickups(spark, data_dir))


def zone_monthly_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each pickup zone's tip rate and rank month over month."""
    return breakdowns.zone_monthly_movement(inputs.load_pickups(spark, data_dir))


def daily_tip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily tip metrics with a seven-day trailing tip rate."""
    return breakdowns.daily_tip_trend(inputs.trips(spark, data_dir))


def tip_percent_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of tips as a percentage of the fare, to show peaks that the mean hides."""
    return distributions.tip_percent_histogram(inputs.trips(spark, data_dir))


def approx_tip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate tip percentiles per pickup zone, which are robust to outliers."""
    return distributions.tip_quantiles(inputs.load_pickups(spark, data_dir))


def tipping_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tipping by decile of fare, distance and duration."""
    return distributions.tipping_by_decile(inputs.trips(spark, data_dir))


def approx_trip_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of routes and route-time combinations."""
    return distributions.approx_distinct_routes(inputs.trips(spark, data_dir))


def adjusted_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip rates by zone, hour and rate code, each controlling for the other factors."""
    return adjustment.adjusted_tip_rates(inputs.table(spark, data_dir))
