"""Reproducible random samples of exact size.

Each trip is hashed on the seed and its identifiers, and the trips with the lowest hashes are
selected. The result is therefore independent of partitioning, row order and task retries.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipmeter.config import MONTH_KEY, SAMPLE_CAPS, SEED
from tipmeter.functions.features import lookup_by_service
from tipmeter.operators.joins import join_lookup
from tipmeter.runtime.scratch import materialize

DISPLAY_ROWS = 500
PREVIEW_ROWS = 20

_BANDS_PER_DOUBLING = 32
_NO_CAP = 2**63 - 1

# A single task merges every task's top-k rows, so the task count must not grow with the input.
_MAX_SAMPLING_TASKS = 8192


def cap_per_month(
    trips: DataFrame, caps: Mapping[str, int] = SAMPLE_CAPS, seed: int = SEED
) -> DataFrame:
    """Sample each month down to exactly its service's cap, keeping smaller months in full.

    Ranking a month's hashes would sort the whole month in one task. Instead, a first pass counts
    them in logarithmic bands (at most about 2,000 per month) to find the exact band in which the
    cap is reached. The second pass drops all later bands before the shuffle and ranks each
    remaining band independently. About 2% more trips than the cap are shuffled, regardless of
    the month's size. Services missing from `caps` keep all their trips.
    """
    sample_hash = F.xxhash64(
        F.col("pickup_month").cast("long") + seed, "taxi_type", "trip_id"
    )
    hashed_trips = trips.withColumn(
        "_lot", F.shiftrightunsigned(sample_hash, 1)
    ).withColumn("_band", F.floor(F.log2(F.col("_lot") + 1.0) * _BANDS_PER_DOUBLING))
    band_key = [*MONTH_KEY, "_band"]

    running_count = F.sum("count").over(Window.partitionBy(*MONTH_KEY).orderBy("_band"))
    remaining_quota = F.coalesce(lookup_by_service(caps), F.lit(_NO_CAP)) - (
        running_count - F.col("count")
    )
    band_quotas = (
        hashed_trips.groupBy(*band_key)
        .count()
        .select(*band_key, remaining_quota.alias("_places"))
    )
    selected_bands = materialize(
        band_quotas.where(F.col("_places") > 0), "sample-bands"
    )

    rank_in_band = F.row_number().over(
        Window.partitionBy(*band_key).orderBy("_lot", "trip_id")
    )
    return (
        join_lookup(hashed_trips, selected_bands, band_key, "inner")
        .withColumn("_place", rank_in_band)
        .where(F.col("_place") <= F.col("_places"))
        .select(*trips.columns)
    )


def sample_rows(
    trips: DataFrame,
    size: int = DISPLAY_ROWS,
    preview_size: int = PREVIEW_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Sample `size` trips across all services, numbered by `sample_no`.

    The first `preview_size` rows are flagged `in_preview`. Each task emits only its `size` rows
    with the lowest hashes. The hash is independent of the one in `cap_per_month`, so a sample of
    a capped table is still uniform.
    """
    order_cols = ["_lot", "taxi_type", "trip_id"]
    sample_hash = F.xxhash64(F.lit("display"), F.lit(seed), "taxi_type", "trip_id")
    return (
        trips.withColumn("_lot", sample_hash)
        .coalesce(_MAX_SAMPLING_TASKS)
        .orderBy(*order_cols)
        .limit(size)
        .withColumn("sample_no", F.row_number().over(Window.orderBy(*order_cols)))
        .withColumn("in_preview", F.col("sample_no") <= preview_size)
        .drop("_lot")
    )
