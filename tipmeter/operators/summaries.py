"""Published summaries of clean trips, and the views derived from them.

Trips are partially aggregated on the map side before any shuffle, so a zone with a third of all
trips does not cause skew. Window functions only rank the aggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import (
    CENTRAL_BOROUGH,
    ESTABLISHED_ZONE_MIN_TRIPS,
    HOUR_KEY,
    MONTH_KEY,
    ZONE_KEY,
)
from tipmeter.functions.display import shown_measures
from tipmeter.functions.measures import average_fare, tip_measures, zone_rank
from tipmeter.operators.reshape import unpivot_metrics
from tipmeter.runtime.scratch import materialize

TOP_ZONES = 15
LEADERBOARD_METRICS = ("tip_rate", "avg_tip_amount", "trips")

_MEASURE_COLUMNS = schemas.TIP_MEASURES.names


def monthly_summary(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*MONTH_KEY).agg(*tip_measures(), average_fare())


def hourly_summary(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*HOUR_KEY).agg(*tip_measures())


def zone_summary(trips: DataFrame) -> DataFrame:
    """Aggregate tip measures by service and pickup zone name, ranked per service by tip rate."""
    return _with_zone_rank(trips.groupBy(*ZONE_KEY).agg(*tip_measures()))


def _with_zone_rank(zones: DataFrame) -> DataFrame:
    return zones.withColumn("zone_rank", zone_rank(F.col("tip_rate"), "taxi_type"))


def zone_options(pickups: DataFrame) -> DataFrame:
    """Return the distinct pickup zones of trips or a zone summary, numbered by borough and name.

    The unpartitioned window runs in one task, which is safe because the zone lookup bounds the
    row count.
    """
    return (
        pickups.select(
            F.col("pickup_zone").alias("zone"), F.col("pickup_borough").alias("borough")
        )
        .distinct()
        .withColumn("option_no", F.row_number().over(Window.orderBy("borough", "zone")))
    )


def aggregate_grouping_sets(
    trips: DataFrame, *grouping_sets: Sequence[str]
) -> list[DataFrame]:
    """Compute the tip measures and average fare for each grouping set in a single scan."""
    columns = dict.fromkeys(column for key in grouping_sets for column in key)
    grouped = trips.groupingSets([list(key) for key in grouping_sets], *columns)
    aggregated = materialize(grouped.agg(*tip_measures(), average_fare()), "summaries")
    # Clean trips have no null keys, so a null key means the row belongs to another grouping set.
    return [
        aggregated.dropna(subset=key).drop(*(columns.keys() - set(key)))
        for key in grouping_sets
    ]


def build_all_summaries(trips: DataFrame) -> dict[str, DataFrame]:
    """Return the monthly, hourly and zone summaries and the zone options, keyed by table name."""
    monthly, hourly, zones = aggregate_grouping_sets(
        trips, MONTH_KEY, HOUR_KEY, ZONE_KEY
    )
    return {
        "monthly_summary": monthly,
        "hourly_summary": hourly.drop("avg_fare_amount"),
        "zone_summary": _with_zone_rank(zones.drop("avg_fare_amount")),
        "zone_options": zone_options(zones),
    }


def top_zones(
    zones: DataFrame,
    top_n: int = TOP_ZONES,
    min_trips: int = ESTABLISHED_ZONE_MIN_TRIPS,
) -> DataFrame:
    """Return each service's top zones by tip rate, among those with at least `min_trips` trips."""
    return (
        _with_zone_rank(zones.where(F.col("trips") >= min_trips))
        .where(F.col("zone_rank") <= top_n)
        .select(*ZONE_KEY, "zone_rank", *_MEASURE_COLUMNS)
        .withColumns(shown_measures())
    )


def filter_zones_by_borough(
    zones: DataFrame, borough: str = CENTRAL_BOROUGH
) -> DataFrame:
    """Filter a zone summary to one borough."""
    borough_zones = zones.where(F.col("pickup_borough") == borough)
    return borough_zones.select("taxi_type", "pickup_zone", *_MEASURE_COLUMNS)


def borough_leaderboard(zones: DataFrame, borough: str = CENTRAL_BOROUGH) -> DataFrame:
    """Rank all zones of a borough per service and metric, in descending order of value."""
    # Round so that floating-point summation order does not break ties between equal averages.
    order = [
        F.round("metric_value", 10).desc_nulls_last(),
        F.desc("trips"),
        "pickup_zone",
    ]
    list_no = F.row_number().over(
        Window.partitionBy("taxi_type", "metric").orderBy(*order)
    )
    return (
        unpivot_metrics(filter_zones_by_borough(zones, borough), LEADERBOARD_METRICS)
        .select(
            "taxi_type",
            "metric",
            "pickup_zone",
            list_no.alias("list_no"),
            *_MEASURE_COLUMNS
        )
        .withColumns(shown_measures())
    )


def build_trend_series(monthly: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return the points of the two trend charts: tip rate by month and average tip by hour."""

    def to_chart_points(
        summary: DataFrame, chart_name: str, x_col: str, y_col: str
    ) -> DataFrame:
        points = summary.select("taxi_type", F.lit(chart_name), x_col, y_col, "trips")
        return points.toDF("taxi_type", "chart", "x_value", "y_value", "trips")

    point_no = F.row_number().over(
        Window.partitionBy("taxi_type", "chart").orderBy("x_value")
    )
    return (
        to_chart_points(monthly, "monthly_tip_rate", "pickup_month", "tip_rate")
        .unionByName(
            to_chart_points(hourly, "hourly_avg_tip", "pickup_hour", "avg_tip_amount")
        )
        .select(
            "taxi_type",
            "chart",
            "x_value",
            point_no.alias("point_no"),
            "y_value",
            "trips",
        )
    )


def sampled_monthly_summary(trips: DataFrame, sample: DataFrame) -> DataFrame:
    """Join the monthly summary of all trips with the same measures computed from a sample."""
    estimates = monthly_summary(sample).withColumnsRenamed(
        {
            "trips": "sample_trips",
            "tip_rate": "sample_tip_rate",
            "avg_tip_amount": "sample_avg_tip",
            "avg_fare_amount": "sample_avg_fare",
        }
    )
    return monthly_summary(trips).join(estimates, list(MONTH_KEY), "left")
