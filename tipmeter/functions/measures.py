"""Aggregate and window expressions shared by the tipping summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tipmeter.functions.features import is_tipped

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum `amount` over the rows that match the condition, returning 0 if none match."""
    return F.sum(F.when(condition, amount).otherwise(0))


def quantiles(column: str, probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles. Each is an observed value, not interpolated."""
    return F.percentile_approx(column, list(probabilities), _QUANTILE_ACCURACY)


def trip_count() -> Column:
    return F.count("*").alias("trips")


def tipped_count() -> Column:
    return F.count_if(is_tipped()).alias("tipped_trips")


def tip_measures() -> list[Column]:
    """Return the trip count, tip rate and mean non-null tip (including zeros and refunds)."""
    return [
        trip_count(),
        F.avg("tip_given").alias("tip_rate"),
        F.avg("tip_amount").alias("avg_tip_amount"),
    ]


def average_fare() -> Column:
    return F.avg("fare_amount").alias("avg_fare_amount")


def trip_share(*partition_cols: str) -> Column:
    """Return each summary row's fraction of the total trips in its window partition."""
    return F.col("trips") / F.sum("trips").over(Window.partitionBy(*partition_cols))


def pooled_tip_rate(window: WindowSpec) -> Column:
    """Return tipped trips over total trips in a window of summary rows, not a mean of rates."""
    return F.sum("tipped_trips").over(window) / F.sum("trips").over(window)


def zone_rank(measure: Column, *partition_cols: str) -> Column:
    """Rank zones by `measure` descending, breaking ties by trip count and then by name."""
    sort_cols = [measure.desc(), F.desc("trips"), "pickup_borough", "pickup_zone"]
    return F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*sort_cols))
