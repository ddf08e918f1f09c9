"""Tip metrics for clean trips by category, route, service and time.

Each report aggregates first, so its window functions run over one row per zone, level or day
rather than over individual trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import (
    ESTABLISHED_ZONE_MIN_TRIPS,
    MONTH_KEY,
    SERVICE_NAMES,
    ZONE_KEY,
)
from tipmeter.functions.features import pickup_date
from tipmeter.functions.measures import (
    average_fare,
    pooled_tip_rate,
    tip_measures,
    tipped_count,
    trip_share,
    zone_rank,
)
from tipmeter.operators.reshape import unpivot_features

COMPARED_FEATURES = (
    "vendor_id",
    "passenger_bucket",
    "ratecode",
    "store_and_fwd_flag",
    "pickup_weekday",
    "pickup_borough",
    "dropoff_borough",
)
ZONES_PER_SLOT = 5
DAYS_PER_WEEK = 7


def tip_by_category(trips: DataFrame) -> DataFrame:
    """Aggregate tip metrics by level of each compared feature, with lift over the service's rate."""
    service_rate = pooled_tip_rate(Window.partitionBy("taxi_type", "feature"))
    return (
        unpivot_features(
            trips, COMPARED_FEATURES, keep=["taxi_type", "tip_given", "tip_amount"]
        )
        .groupBy("taxi_type", "feature", "level_name")
        .agg(*tip_measures(), tipped_count())
        .withColumns(
            {
                "trip_share": trip_share("taxi_type", "feature"),
                "rate_lift": F.try_divide("tip_rate", service_rate),
            }
        )
        .drop("tipped_trips")
    )


def route_summary(trips: DataFrame) -> DataFrame:
    """Aggregate tips, fare and duration by directed route, with its share of the zone's pickups."""
    average_duration = F.avg("trip_duration_minutes").alias("avg_duration_minutes")
    return (
        trips.groupBy(*ZONE_KEY, "dropoff_borough", "dropoff_zone")
        .agg(*tip_measures(), average_fare(), average_duration)
        .withColumn("pickup_share", trip_share(*ZONE_KEY))
    )


def best_zones_by_slot(
    trips: DataFrame,
    top_n: int = ZONES_PER_SLOT,
    min_trips: int = ESTABLISHED_ZONE_MIN_TRIPS,
) -> DataFrame:
    """Return the top zones by average tip per weekday and hour, among those with `min_trips`."""
    slot_key = ["taxi_type", "pickup_weekday", "pickup_hour"]
    zone_cols = ["pickup_borough", "pickup_zone"]
    # Round so that floating-point summation order cannot break ties between equal averages.
    rank = zone_rank(F.round("avg_tip_amount", 6), *slot_key)
    return (
        trips.groupBy(*slot_key, *zone_cols)
        .agg(*tip_measures())
        .withColumn("zone_trips", F.sum("trips").over(Window.partitionBy(*ZONE_KEY)))
        .where((F.col("zone_trips") >= min_trips) & F.col("avg_tip_amount").isNotNull())
        .select(
            *slot_key, rank.alias("zone_rank"), *zone_cols, *schemas.TIP_MEASURES.names
        )
        .where(F.col("zone_rank") <= top_n)
    )


def service_comparison(trips: DataFrame) -> DataFrame:
    """Return one row per pickup zone, with tip metrics pivoted by service."""

    def pivot_by_service(agg_func, column: str, suffix: str) -> list[Column]:
        return [
            agg_func(F.when(F.col("taxi_type") == service, F.col(column))).alias(
                f"{service}_{suffix}"
            )
            for service in SERVICE_NAMES
        ]

    return (
        trips.groupBy("pickup_borough", "pickup_zone")
        .agg(
            *pivot_by_service(F.count, "tip_given", "count"),
            *pivot_by_service(F.avg, "tip_given", "tip_rate"),
            *pivot_by_service(F.avg, "tip_amount", "avg_tip"),
        )
        .withColumn("rate_gap", F.col("yellow_tip_rate") - F.col("green_tip_rate"))
    )


def zone_monthly_movement(trips: DataFrame) -> DataFrame:
    """Compute each zone's monthly tip rate and rank, cumulative rate and previous-month values."""
    zone_window = Window.partitionBy(*ZONE_KEY).orderBy("pickup_month")
    is_consecutive = (
        F.lag("pickup_month").over(zone_window) == F.col("pickup_month") - 1
    )
    return (
        trips.groupBy(*ZONE_KEY, "pickup_month")
        .agg(*tip_measures(), tipped_count())
        .withColumn("zone_rank", zone_rank(F.col("tip_rate"), *MONTH_KEY))
        .select(
            *ZONE_KEY,
            "pickup_month",
            "trips",
            "tip_rate",
            pooled_tip_rate(zone_window).alias("rate_to_date"),
            "zone_rank",
            F.when(is_consecutive, F.lag("tip_rate").over(zone_window)).alias(
                "previous_rate"
            ),
            F.when(is_consecutive, F.lag("zone_rank").over(zone_window)).alias(
                "previous_rank"
            ),
        )
    )


def daily_tip_trend(trips: DataFrame) -> DataFrame:
    """Aggregate tip metrics by pickup date and over a rolling window of seven calendar days."""
    week_window = (
        Window.partitionBy("taxi_type")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    )
    return (
        trips.groupBy("taxi_type", pickup_date())
        .agg(*tip_measures(), tipped_count())
        .withColumn("week_trips", F.sum("trips").over(week_window))
        .withColumn("week_tip_rate", pooled_tip_rate(week_window))
        .drop("tipped_trips")
    )
