"""Column expressions for post-processing predictions and computing evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipmeter.config import DECISION_THRESHOLD
from tipmeter.functions.features import is_tipped


def log_tip_to_dollars(log_tip: Column) -> Column:
    """Invert the log transform without bias correction, clamping negative tips to zero."""
    return F.when(log_tip <= 0, 0.0).otherwise(F.expm1(log_tip))


def tip_amounts() -> dict[str, Column]:
    """Return the predicted tip conditional on tipping, and the probability-weighted tip."""
    conditional_tip = log_tip_to_dollars(F.col("predicted_log_tip"))
    return {
        "conditional_tip": conditional_tip,
        "expected_tip": F.col("tip_probability") * conditional_tip,
    }


def predicts_tip() -> Column:
    return F.col("tip_probability") >= DECISION_THRESHOLD


def predicted_label() -> Column:
    return predicts_tip().cast("int").alias("predicted_label")


def log_tip_error() -> Column:
    """Return the second-stage model's unclamped error.

    The error is null for untipped trips, which that model is not trained on.
    """
    return F.when(is_tipped(), F.col("predicted_log_tip") - F.col("log_tip_amount"))


def root_mean_squared_error(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def mean_absolute_error(error: Column) -> Column:
    return F.avg(F.abs(error))


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator == 0, 0.0).otherwise(F.try_divide(numerator, denominator))


def precision() -> Column:
    return _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))


def recall() -> Column:
    return _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))


def f1() -> Column:
    return _ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
