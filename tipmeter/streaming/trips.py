"""Streaming tables built from the stream of raw trips.

None of them sets a watermark. Some trips arrive weeks late and faulty clocks date others years
ahead, so a watermark would drop valid trips. State holds one row per zone, hour or day, never per
trip.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipmeter.config import MONTH_KEY, ZONE_KEY
from tipmeter.functions.features import in_test_months, is_tipped, pickup_date
from tipmeter.functions.measures import tip_measures, tipped_count, trip_count
from tipmeter.functions.scores import (
    log_tip_error,
    predicts_tip,
    root_mean_squared_error,
)
from tipmeter.models.hurdle import HurdleModel
from tipmeter.models.scoring import score_in_one_pass
from tipmeter.operators.model_table import clean_trips, model_table, with_zone_names
from tipmeter.streaming.sinks import (
    AppendOnlyTable,
    MonthPartitionedUpsertTable,
    StreamingTable,
    UpsertTable,
)


def live_model_table(
    raw_trips_df: DataFrame, lookup_df: DataFrame, folder: str
) -> StreamingTable:
    """Build the streaming training table, partitioned by service and month."""
    return AppendOnlyTable(model_table(raw_trips_df, lookup_df), folder, MONTH_KEY)


def live_zone_summary(
    raw_trips_df: DataFrame, lookup_df: DataFrame, folder: str
) -> StreamingTable:
    """Aggregate tip metrics by service and pickup zone."""
    trips_df = with_zone_names(clean_trips(raw_trips_df), lookup_df, ["pickup"])
    return UpsertTable(
        trips_df.groupBy(*ZONE_KEY).agg(*tip_measures()), folder, ZONE_KEY
    )


def live_hourly_windows(
    raw_trips_df: DataFrame, lookup_df: DataFrame, folder: str
) -> StreamingTable:
    """Aggregate tip metrics by service, pickup borough and hour. Late trips update their window."""
    key = ("taxi_type", "pickup_borough", "window_start")
    # Avoid date_trunc, which converts through the session time zone and is affected by DST gaps.
    midnight = pickup_date().cast("timestamp_ntz")
    hourly_df = (
        with_zone_names(clean_trips(raw_trips_df), lookup_df, ["pickup"])
        .withColumn(
            "window_start", midnight + F.make_dt_interval(hours=F.col("pickup_hour"))
        )
        .groupBy(*key)
        .agg(*tip_measures())
    )
    return MonthPartitionedUpsertTable(hourly_df, folder, key)


def build_model_monitor_stream(
    raw_trips_df: DataFrame,
    lookup_df: DataFrame,
    folder: str,
    models: Mapping[str, HurdleModel],
) -> StreamingTable:
    """Track model performance by service and day on trips from after the training months."""
    key = ("taxi_type", "pickup_date")
    holdout_df = with_zone_names(
        clean_trips(raw_trips_df.where(in_test_months())), lookup_df
    )
    daily_metrics_df = (
        score_in_one_pass(holdout_df, models)
        .groupBy("taxi_type", pickup_date())
        .agg(
            trip_count(),
            tipped_count(),
            F.count_if(predicts_tip() & is_tipped()).alias("tp"),
            F.count_if(predicts_tip() & ~is_tipped()).alias("fp"),
            F.count_if(~predicts_tip() & is_tipped()).alias("fn"),
            F.count_if(~predicts_tip() & ~is_tipped()).alias("tn"),
            F.avg("tip_probability").alias("avg_probability"),
            root_mean_squared_error(log_tip_error()).alias("rmse_log_tip"),
        )
    )
    return MonthPartitionedUpsertTable(daily_metrics_df, folder, key)
