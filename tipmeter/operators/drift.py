"""Feature drift between the fit months and the test months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.config import CATEGORICAL_FEATURES, RIDE_SIZE_FEATURES
from tipmeter.functions.features import in_fit_months, in_test_months
from tipmeter.operators.running_totals import with_running_totals

# The month is excluded because it defines the fit/test split.
DISCRETE_FEATURES = ("pickup_hour", "pickup_weekday", *CATEGORICAL_FEATURES)


def feature_drift(trips: DataFrame) -> DataFrame:
    """Compute exact drift in [0, 1] per feature for each service with both fit and test trips.

    Continuous ride-size features use the Kolmogorov-Smirnov statistic (the maximum CDF difference).
    Discrete features use the total variation distance between their category distributions.
    """
    group_cols = ["taxi_type", "feature"]
    feature_values = F.array(
        *map(_feature_value, (*RIDE_SIZE_FEATURES, *DISCRETE_FEATURES))
    )
    frequencies = (
        trips.select("taxi_type", "pickup_month", F.inline(feature_values))
        .groupBy(*group_cols, "number", "level")
        .agg(
            F.count_if(in_fit_months()).alias("fit"),
            F.count_if(in_test_months()).alias("test"),
        )
    )

    def proportion_diff(fit_col: str, test_col: str) -> Column:
        return F.abs(
            F.try_divide(fit_col, "fit_total") - F.try_divide(test_col, "test_total")
        )

    is_continuous = F.col("feature").isin(*RIDE_SIZE_FEATURES)
    ks_statistic = F.max(proportion_diff("fit_so_far", "test_so_far"))
    total_variation = F.least(F.sum(proportion_diff("fit", "test")) / 2, F.lit(1.0))
    return (
        with_running_totals(
            frequencies, group_cols, ["number", "level"], ["fit", "test"]
        )
        .groupBy(*group_cols)
        .agg(
            F.when(is_continuous, "max_cdf_gap")
            .otherwise("total_variation")
            .alias("measure"),
            F.sum("fit").alias("fit_trips"),
            F.sum("test").alias("test_trips"),
            F.when(is_continuous, ks_statistic)
            .otherwise(total_variation)
            .alias("drift"),
        )
        .where((F.col("fit_trips") > 0) & (F.col("test_trips") > 0))
    )


def _feature_value(feature: str) -> Column:
    """Build a struct with the feature's value in `number` if continuous, otherwise in `level`."""
    value, null = F.col(feature), F.lit(None)
    number, level = (value, null) if feature in RIDE_SIZE_FEATURES else (null, value)
    return F.struct(
        F.lit(feature).alias("feature"),
        number.cast("double").alias("number"),
        level.cast("string").alias("level"),
    )
