"""Prediction intervals for tips, based on the quantiles of the stage-two residuals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.functions.display import rounded
from tipmeter.functions.measures import quantiles, trip_count
from tipmeter.functions.scores import log_tip_error, log_tip_to_dollars
from tipmeter.models.boosting import StageModel
from tipmeter.models.scoring import score_by_service
from tipmeter.operators.holdout import Holdout
from tipmeter.operators.joins import join_lookup
from tipmeter.runtime.scratch import materialize

RANGE_QUANTILES = {"tip_low": 0.1, "tip_mid": 0.5, "tip_high": 0.9}

# Trips are bucketed by predicted log tip into bands of this width.
_BAND_WIDTH = 0.1
BAND_KEY = ["taxi_type", "band"]

# Weight, in trips, of the service-level prior when it is blended with a band's own residuals.
PRIOR_TRIPS = 50


def with_bands(
    trips: DataFrame, regressors: Mapping[str, StageModel], in_bulk: bool = False
) -> DataFrame:
    """Add `predicted_log_tip` and the `band` that it falls into."""
    band = F.floor(F.col("predicted_log_tip") / _BAND_WIDTH)
    return score_by_service(trips, regressors, in_bulk).withColumn("band", band)


def tip_ranges(holdout: Holdout, regressors: Mapping[str, StageModel]) -> DataFrame:
    """Predict the 10%, 50% and 90% tip quantiles for each tipped test trip, rounded to the cent.

    MLlib has no quantile loss, so each predicted log tip is offset by the residual quantiles of
    training trips with a similar prediction. This allows asymmetric intervals whose width varies
    with the size of the tip. Bands with fewer trips are shrunk more strongly towards the
    service-level quantiles.
    """
    residual_quantiles = materialize(
        with_bands(holdout.tipped_fit, regressors, in_bulk=True)
        .withColumn("residual", -log_tip_error())
        .groupingSets([BAND_KEY, ["taxi_type"]], *BAND_KEY)
        .agg(
            trip_count(),
            quantiles("residual", list(RANGE_QUANTILES.values())).alias("shifts"),
        ),
        "residual-quantiles",
    )
    by_band = residual_quantiles.where(F.col("band").isNotNull())
    by_service = residual_quantiles.where(F.col("band").isNull()).select(
        "taxi_type", F.col("shifts").alias("service_shifts")
    )

    def blended_shift(index: int) -> Column:
        service_shift = F.col("service_shifts")[index]
        band_weight = F.col("trips") / (F.col("trips") + PRIOR_TRIPS)
        return service_shift + F.coalesce(
            band_weight * (F.col("shifts")[index] - service_shift), F.lit(0.0)
        )

    bounds = [
        rounded(
            log_tip_to_dollars(F.col("predicted_log_tip") + blended_shift(i)), 2
        ).alias(name)
        for i, name in enumerate(RANGE_QUANTILES)
    ]
    trips = with_bands(holdout.tipped_test, regressors, in_bulk=True)
    trips = join_lookup(trips, by_service, ["taxi_type"])
    trips = join_lookup(trips, by_band, BAND_KEY)
    return trips.select("taxi_type", "trip_id", "tip_amount", *bounds)
