"""Model features and targets, as expressions over the standard trip columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipmeter.config import MAX_DURATION_MINUTES, UNKNOWN, VALID_MONTH
from tipmeter.functions.casts import nan_to_null

# Sentinels for a missing vendor or rate code. Meters also report 99 for an unknown rate code.
MISSING_VENDOR = "-1"
MISSING_RATECODE = "99"

LARGE_PARTY_SIZE = 6


def _elapsed() -> Column:
    # Avoid timestampdiff, which is affected by the session time zone and its DST gaps.
    return F.col("dropoff_datetime") - F.col("pickup_datetime")


def _duration_cap() -> Column:
    return F.expr(f"INTERVAL {MAX_DURATION_MINUTES} MINUTES")


def duration_minutes() -> Column:
    """Return a clean trip's wall-clock duration in fractional minutes.

    The duration is capped to limit outliers from meters left running.
    """
    seconds = F.least(_elapsed(), _duration_cap()).cast("decimal(18, 6)")
    return seconds.cast("double") / 60


def exceeds_duration_cap() -> Column:
    return _elapsed() > _duration_cap()


def code_to_category(col_name: str, default: str) -> Column:
    """Cast a numeric code to a string category, filling nulls with `default`."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(default))


def text_or_unknown(col_name: str) -> Column:
    """Replace null or empty strings with 'Unknown'."""
    return F.when(F.col(col_name) != "", F.col(col_name)).otherwise(UNKNOWN)


def passenger_bucket() -> Column:
    """Bucket the passenger count into 'Unknown', '1' to '5', or '6+'."""
    passengers = nan_to_null("passenger_count")
    return (
        F.when(passengers >= LARGE_PARTY_SIZE, f"{LARGE_PARTY_SIZE}+")
        .when(passengers >= 1, F.floor(passengers).cast("string"))
        .otherwise(UNKNOWN)
    )


def tip_given(tip: Column) -> Column:
    """Return the classifier's binary target. Null and refunded tips are labelled 0."""
    return F.when(tip > 0, 1).otherwise(0)


def log_tip(tip: Column) -> Column:
    """Return the regressor's target, log1p(tip). Refunds map to zero and nulls stay null."""
    return F.when(tip <= 0, 0.0).otherwise(F.log1p(tip))


def month_split(col_name: str = "pickup_month") -> Column:
    month = F.col(col_name)
    return (
        F.when(month < VALID_MONTH, "train")
        .when(month == VALID_MONTH, "valid")
        .when(month > VALID_MONTH, "test")
    )


def in_fit_months() -> Column:
    """Return true for the training and validation months, which the final models are fit on."""
    return F.col("pickup_month") <= VALID_MONTH


def in_test_months() -> Column:
    return F.col("pickup_month") > VALID_MONTH


def is_tipped() -> Column:
    return F.col("tip_given") == 1


def pickup_date() -> Column:
    return F.col("pickup_datetime").cast("date").alias("pickup_date")


def lookup_by_service(values: Mapping[str, int]) -> Column:
    """Look up the value for the row's service, returning null if there is none."""
    cases = [
        F.when(F.col("taxi_type") == name, value) for name, value in values.items()
    ]
    return F.coalesce(*cases, F.lit(None))
