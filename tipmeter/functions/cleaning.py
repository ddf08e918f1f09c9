"""Data quality rules that a raw trip must pass to be included in the analysis."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipmeter.config import CARD_PAYMENT


def _is_positive(col_name: str) -> Column:
    return (F.col(col_name) > 0) & ~F.isnan(col_name)


def cleaning_rules() -> dict[str, Column]:
    """Return each rule's pass condition, in order, keyed by rejection reason.

    A condition evaluates to null for a missing value, which counts as a failure. The conditions
    compare source columns directly to allow predicate pushdown to the Parquet scan.
    """
    return {
        "not_card": F.col("payment_type") == CARD_PAYMENT,
        "bad_fare": _is_positive("fare_amount"),
        "bad_distance": _is_positive("trip_distance"),
        "bad_duration": F.col("dropoff_datetime") > F.col("pickup_datetime"),
    }


def is_clean() -> Column:
    """Return true if a trip passes every rule, and false or null otherwise."""
    return reduce(operator.and_, cleaning_rules().values())


def failed_rules() -> Column:
    """Return a trip's rejection reasons in rule order, or an empty array for a clean trip."""
    reasons = [
        F.when(passed, "").otherwise(reason)
        for reason, passed in cleaning_rules().items()
    ]
    return F.array_remove(F.array(*reasons), "")
