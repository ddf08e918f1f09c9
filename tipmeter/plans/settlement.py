"""Settle refunds by matching each reversal to the charge it cancels.

A reversal is a copy of a trip with negated amounts. Cleaning alone drops the reversal because of
its negative fare, but keeps the cancelled trip's fare and tip.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import MONTH_KEY
from tipmeter.errors import ReconciliationError
from tipmeter.functions.casts import nan_to_null
from tipmeter.functions.cleaning import is_clean
from tipmeter.operators.joins import fits_broadcast
from tipmeter.operators.pairing import pair_rows_by_key
from tipmeter.operators.reshape import replace_nans_with_null
from tipmeter.runtime.concurrency import run_concurrently
from tipmeter.runtime.scratch import materialize, write_and_reload
from tipmeter.sources.monthly_table import MonthlyTable

_RIDE_KEY = (
    "taxi_type",
    "vendorid",
    *schemas.TRIP_TIME_COLUMNS,
    "pulocationid",
    "dolocationid",
)
_AMOUNT_COLUMNS = {"fare": "fare_amount", "tip": "tip_amount", "total": "total_amount"}
_MATCH_KEY = (*_RIDE_KEY, *_AMOUNT_COLUMNS)
_TRIP_KEY = ["taxi_type", "trip_id"]


def match_reversals(trips: DataFrame) -> DataFrame:
    """Return one row per raw trip with a negative fare, along with the charge it cancels, if any.

    A charge from any month matches if it has the same ride key and opposite amounts. Within a
    match key, the k-th reversal cancels the k-th charge, so no charge is cancelled twice.
    """
    reversals = _with_charge_amounts(trips.where(_is_reversal()), -1)
    charges = _with_charge_amounts(trips.where(nan_to_null("fare_amount") > 0), 1)
    # Few charges have a reversal, so prefilter with a semi join on the key hash before pairing.
    key_hash = F.xxhash64(*_MATCH_KEY)
    reversal_hashes = materialize(
        reversals.select(key_hash.alias("wanted")).distinct(), "reversal-hashes"
    )
    reversal_hashes = (
        F.broadcast(reversal_hashes)
        if fits_broadcast(reversal_hashes)
        else reversal_hashes
    )
    charges = charges.join(reversal_hashes, key_hash == F.col("wanted"), "left_semi")
    reversal_columns = ("trip_id", "pickup_month", "fare_amount", "tip_amount")
    pairs = pair_rows_by_key(_MATCH_KEY, reversal=reversals, charge=charges)
    return pairs.where(F.isnotnull("reversal")).select(
        "taxi_type",
        *(F.col("reversal")[name].alias(name) for name in reversal_columns),
        F.col("charge.trip_id").alias("cancelled_trip_id"),
        F.col("charge.pickup_month").alias("cancelled_month"),
        F.coalesce("charge.is_clean", F.lit(False)).alias("in_model_table"),
    )


def settle_trips(trips: DataFrame, output_folder: str) -> DataFrame:
    """Write the raw trips left after settlement and return the stored `match_reversals` result.

    The output folder receives `settled_trips` (partitioned by service and month), `reversals`, and
    `unpaired_reversals` (the full rows of unmatched reversals). Raises `ReconciliationError` if
    the settled, cancelled and reversal counts do not add up to the input row count.
    """
    spark = trips.sparkSession
    reversals = write_and_reload(match_reversals(trips), f"{output_folder}/reversals")
    is_paired = F.col("cancelled_trip_id").isNotNull()
    cancelled_keys = (
        reversals.where(is_paired)
        .select("taxi_type", "cancelled_trip_id")
        .toDF(*_TRIP_KEY)
    )

    non_reversals = replace_nans_with_null(
        trips.where(~_is_reversal().eqNullSafe(True))
    )
    if fits_broadcast(cancelled_keys):
        settled_trips = non_reversals.join(
            F.broadcast(cancelled_keys), _TRIP_KEY, "left_anti"
        )
    else:
        # Rebalance by month after the shuffle join, or every task would write a file per month.
        settled_trips = non_reversals.join(cancelled_keys, _TRIP_KEY, "left_anti")
        settled_trips = settled_trips.hint("rebalance", *map(F.col, MONTH_KEY))
    raw_reversals = replace_nans_with_null(
        trips.where(_is_reversal()).select(*schemas.INGESTED_TRIPS.names)
    )
    unpaired_reversals = raw_reversals.join(
        reversals.where(~is_paired), _TRIP_KEY, "left_semi"
    )

    table = MonthlyTable(
        spark, f"{output_folder}/settled_trips", schemas.INGESTED_TRIPS
    )
    settled_count, _, input_count, (reversal_count, cancelled_count) = run_concurrently(
        spark,
        lambda: table.replace(settled_trips).count(),
        lambda: write_and_reload(
            unpaired_reversals, f"{output_folder}/unpaired_reversals"
        ),
        trips.count,
        reversals.agg(F.count("*"), F.count_if(is_paired)).first,
    )
    if settled_count + cancelled_count + reversal_count != input_count:
        raise ReconciliationError(
            f"{settled_count} settled, {cancelled_count} cancelled and {reversal_count} reversals of {input_count} trips"
        )
    return reversals


def _is_reversal() -> Column:
    return F.col("fare_amount") < 0


def _with_charge_amounts(trips: DataFrame, sign: int) -> DataFrame:
    """Add amounts multiplied by `sign`, so a reversal and its charge share the same match key."""
    return replace_nans_with_null(trips).select(
        *_RIDE_KEY,
        *(
            (sign * F.col(source_column)).alias(name)
            for name, source_column in _AMOUNT_COLUMNS.items()
        ),
        "trip_id",
        "pickup_month",
        "fare_amount",
        "tip_amount",
        is_clean().alias("is_clean"),
    )
