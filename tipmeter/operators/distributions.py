"""Histograms, quantiles and distinct counts of clean trips.

Quantiles and distinct counts come from mergeable sketches, so no group has to be sorted or
collected in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import MONTH_KEY, RIDE_SIZE_FEATURES, ZONE_KEY
from tipmeter.functions.features import is_tipped
from tipmeter.functions.measures import quantiles, tip_measures, trip_count, trip_share
from tipmeter.operators.joins import join_lookup
from tipmeter.runtime.scratch import materialize

TIP_PERCENTILES = (10, 50, 90, 99)
MAX_TIP_PERCENT = 100
NUM_BANDS = 10

# Prevents floating-point error from putting a tip of exactly 20% in the 19% bin.
_PERCENT_EPSILON = 1e-6

# 2**15 registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15


def tip_percent_histogram(trips: DataFrame) -> DataFrame:
    """Bin tipped trips by tip as a whole percentage of the fare, capped at `MAX_TIP_PERCENT`."""
    percent = 100 * F.col("tip_amount") / F.col("fare_amount") + _PERCENT_EPSILON
    percent_bin = (
        F.floor(F.least(percent, F.lit(MAX_TIP_PERCENT)))
        .cast("int")
        .alias("tip_percent")
    )
    service_window = Window.partitionBy("taxi_type")
    cumulative_trips = F.sum("trips").over(service_window.orderBy("tip_percent"))
    return (
        trips.where(is_tipped())
        .groupBy("taxi_type", percent_bin)
        .agg(trip_count(), F.avg("tip_amount").alias("avg_tip_amount"))
        .withColumn("trip_share", trip_share("taxi_type"))
        .withColumn(
            "cumulative_share", cumulative_trips / F.sum("trips").over(service_window)
        )
    )


def tip_quantiles(trips: DataFrame) -> DataFrame:
    """Compute tip percentiles of tipped trips per pickup zone. Values are never interpolated."""
    percentiles = quantiles(
        "tip_amount", [percent / 100 for percent in TIP_PERCENTILES]
    )
    percentile_cols = [
        F.get("tips", i).alias(f"p{percent}")
        for i, percent in enumerate(TIP_PERCENTILES)
    ]
    return (
        trips.where(is_tipped())
        .groupBy(*ZONE_KEY)
        .agg(F.count("*").alias("tipped_trips"), percentiles.alias("tips"))
        .select(*ZONE_KEY, "tipped_trips", *percentile_cols)
    )


def tipping_by_decile(trips: DataFrame) -> DataFrame:
    """Aggregate tip metrics by approximate decile of fare, distance and duration.

    A trip is assigned to the lowest band whose `upper_edge` it does not exceed, so a very frequent
    value can leave the following bands empty.
    """
    feature_key = ["taxi_type", "feature"]
    # Sketch results depend on merge order, so materialize the edges to keep both uses consistent.
    edges = materialize(_band_edges(trips), "band-edges")

    def assign_band(feature: str) -> Column:
        upper_edges = F.col(f"{feature}_edges")
        exceeds_edge = [
            (F.col(feature) > upper_edges[i]).cast("int") for i in range(NUM_BANDS - 1)
        ]
        return sum(exceeds_edge, F.lit(1)).alias(feature)

    band_metrics = (
        join_lookup(trips, edges, ["taxi_type"], "inner")
        .select(
            "taxi_type",
            "tip_given",
            "tip_amount",
            *map(assign_band, RIDE_SIZE_FEATURES),
        )
        .unpivot(["taxi_type", "tip_given", "tip_amount"], None, "feature", "band")
        .groupBy(*feature_key, "band")
        .agg(*tip_measures())
    )
    bands = (
        edges.withColumnsRenamed(
            {f"{feature}_edges": feature for feature in RIDE_SIZE_FEATURES}
        )
        .unpivot(["taxi_type", "service_trips"], None, "feature", "edges")
        .select(
            *feature_key,
            "service_trips",
            F.posexplode("edges").alias("at", "upper_edge"),
        )
        .withColumn("band", F.col("at") + 1)
    )
    return (
        bands.join(band_metrics, [*feature_key, "band"], "left")
        .fillna(0, ["trips"])
        .select(
            *feature_key,
            "band",
            "service_trips",
            "upper_edge",
            *schemas.TIP_MEASURES.names,
        )
    )


def _band_edges(trips: DataFrame) -> DataFrame:
    probabilities = [band / NUM_BANDS for band in range(1, NUM_BANDS)]
    edges = [
        F.array_append(quantiles(feature, probabilities), F.max(feature)).alias(
            f"{feature}_edges"
        )
        for feature in RIDE_SIZE_FEATURES
    ]
    return trips.groupBy("taxi_type").agg(F.count("*").alias("service_trips"), *edges)


def approx_distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate distinct routes and (route, weekday, hour) combinations, monthly and cumulatively."""

    def hll_sketch(*cols: str) -> Column:
        # xxhash64 skips nulls, so without the null flags (null, 7) and (7, null) would collide.
        key_hash = F.xxhash64(*cols, *map(F.isnull, cols))
        return F.hll_sketch_agg(key_hash, _SKETCH_BITS)

    route_key = ("pulocationid", "dolocationid")
    sketch_keys = {
        "routes": route_key,
        "contexts": (*route_key, "pickup_weekday", "pickup_hour"),
    }
    monthly_sketches = trips.groupBy(*MONTH_KEY).agg(
        trip_count(),
        *(hll_sketch(*cols).alias(name) for name, cols in sketch_keys.items()),
    )
    to_date_window = Window.partitionBy("taxi_type").orderBy("pickup_month")
    merged_sketches = {
        f"{name}_to_date": F.hll_union_agg(name).over(to_date_window)
        for name in sketch_keys
    }
    estimates = {
        name: F.hll_sketch_estimate(name) for name in (*sketch_keys, *merged_sketches)
    }
    return monthly_sketches.withColumns(merged_sketches).withColumns(estimates)
