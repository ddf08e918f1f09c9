"""Per-trip tip distributions: a three-component Gaussian mixture around the stage-two prediction.

The components model the residuals of training trips with a similar predicted log tip. Residuals
are binned in a single pass and expectation maximisation (EM) runs on the histogram, so its cost
does not grow with the number of trips. A mixture is an array of (`weight`, `mean`, `deviation`).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.config import REGRESSOR
from tipmeter.functions.features import is_tipped
from tipmeter.functions.measures import trip_count
from tipmeter.models.boosting import DEFAULT_SETTINGS, BoostingSettings, StageModel
from tipmeter.models.hurdle import fit_single_stage
from tipmeter.models.ranges import BAND_KEY, PRIOR_TRIPS, with_bands
from tipmeter.operators.joins import join_lookup
from tipmeter.runtime.scratch import materialize

# Without this floor, many identical tips would collapse a component to zero variance.
MIN_STDDEV = 0.01

# The logarithm of a finite tip is below 710, which bounds the number of bins in a histogram.
_BIN_WIDTH = MIN_STDDEV / 2

# Two main modes plus a wide outlier component. Means and deviations are in standard deviations.
_INITIAL_COMPONENTS = ((0.45, -0.5, 0.5), (0.45, 0.5, 0.5), (0.1, 0.0, 2.0))

_SERVICE_EM_ITERATIONS = 150
_BAND_EM_ITERATIONS = 25


@dataclass(frozen=True)
class TipMixtures:
    """Per-service regressors and their residual mixtures, by service and by band."""

    regressors: dict[str, StageModel]
    by_service: DataFrame
    by_band: DataFrame

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add each trip's log tip `mixture`, conditional on tipping and sorted by ascending mean."""
        df = join_lookup(
            with_bands(trips, self.regressors), self.by_service, ["taxi_type"]
        )
        shifted_mixture = F.transform(
            F.coalesce("band_mixture", "service_mixture"),
            lambda component: component.withField(
                "mean", component["mean"] + F.col("predicted_log_tip")
            ),
        )
        sorted_mixture = F.array_sort(
            shifted_mixture, lambda a, b: F.signum(a["mean"] - b["mean"]).cast("int")
        )
        df = join_lookup(df, self.by_band, BAND_KEY)
        return df.select(*trips.columns, sorted_mixture.alias("mixture"))

    def assess(self, trips: DataFrame) -> DataFrame:
        """Return the mixture components and the tip's log density for trips with a finite tip."""
        return self.predict(_filter_finite_tips(trips)).select(
            "taxi_type",
            "trip_id",
            "log_tip_amount",
            *(
                F.col("mixture")[name].alias(f"{name}s")
                for name in ("weight", "mean", "deviation")
            ),
            _log_sum_exp(
                _component_log_densities(F.col("mixture"), F.col("log_tip_amount"))
            ).alias("log_density"),
        )


def fit_tip_mixtures(
    train_trips: DataFrame, settings: BoostingSettings = DEFAULT_SETTINGS
) -> TipMixtures:
    """Fit the mixtures on the persisted training trips that have a finite, positive tip.

    Each band is initialised from its service's mixture and shrunk towards it, more strongly for
    bands with fewer trips.
    """
    trips = _filter_finite_tips(train_trips)
    regressors = fit_single_stage(trips, REGRESSOR, settings)
    residual = F.col("log_tip_amount") - F.col("predicted_log_tip")
    binned_residual = (F.rint(residual / _BIN_WIDTH) * _BIN_WIDTH).alias("residual")
    bins = (
        with_bands(trips, regressors)
        .groupBy(*BAND_KEY, binned_residual)
        .agg(trip_count())
    )
    bins = materialize(bins, "residual-bins")

    def raw_moment(order: int) -> Column:
        return F.sum(F.col("trips") * F.col("residual") ** order) / F.sum("trips")

    histogram = F.array_sort(F.collect_list(F.struct("residual", "trips"))).alias(
        "bins"
    )
    by_service = materialize(
        bins.groupBy("taxi_type", "residual")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("taxi_type")
        .agg(
            histogram,
            _component_from_moments(F.lit(1.0), raw_moment(1), raw_moment(2)).alias(
                "whole"
            ),
        )
        .withColumn(
            "service_mixture",
            _fit_mixture_em(
                _initial_mixture(F.col("whole")), 1, _SERVICE_EM_ITERATIONS
            ),
        )
        .select("taxi_type", "service_mixture"),
        "service-mixtures",
    )
    bands = join_lookup(
        bins.groupBy(*BAND_KEY).agg(histogram), by_service, ["taxi_type"]
    )
    band_mixture = _fit_mixture_em(
        F.col("service_mixture"), PRIOR_TRIPS, _BAND_EM_ITERATIONS
    )
    by_band = materialize(
        bands.select(*BAND_KEY, band_mixture.alias("band_mixture")), "band-mixtures"
    )
    return TipMixtures(regressors, by_service, by_band)


def _filter_finite_tips(trips: DataFrame) -> DataFrame:
    return trips.where(is_tipped() & (F.col("log_tip_amount") < math.inf))


def _component(weight: Column, mean: Column, stddev: Column) -> Column:
    stddev = F.greatest(stddev, F.lit(MIN_STDDEV))
    return F.struct(
        weight.alias("weight"), mean.alias("mean"), stddev.alias("deviation")
    )


def _component_from_moments(
    weight: Column, mean: Column, mean_square: Column
) -> Column:
    return _component(
        weight, mean, F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0.0)))
    )


def _initial_mixture(overall_fit: Column) -> Column:
    mean = overall_fit["mean"]
    stddev = overall_fit["deviation"]
    return F.array(
        *(
            _component(F.lit(weight), mean + shift * stddev, scale * stddev)
            for weight, shift, scale in _INITIAL_COMPONENTS
        )
    )


def _component_log_densities(mixture: Column, value: Column) -> Column:
    """Return the log of each component's weighted density at `value`."""

    def log_density(component: Column) -> Column:
        z_score = (value - component["mean"]) / component["deviation"]
        peak_density = component["weight"] / (
            component["deviation"] * math.sqrt(math.tau)
        )
        return F.log(peak_density) - z_score * z_score / 2

    return F.transform(mixture, log_density)


def _log_add_exp(left: Column, right: Column) -> Column:
    """Compute log(exp(left) + exp(right)) in a numerically stable way."""
    return F.greatest(left, right) + F.log1p(F.exp(-F.abs(left - right)))


def _log_sum_exp(log_values: Column) -> Column:
    return F.aggregate(log_values, F.lit(-math.inf), _log_add_exp)


def _shares(log_values: Column) -> Column:
    def normalize(log_total: Column) -> Column:
        return F.transform(log_values, lambda x: F.exp(x - log_total))

    return F.aggregate(log_values, F.lit(-math.inf), _log_add_exp, normalize)


def _fit_mixture_em(
    initial_mixture: Column, prior_trips: int, num_iterations: int
) -> Column:
    """Fit a mixture to a row's `bins`, with `initial_mixture` as a prior worth `prior_trips` trips.

    Each iteration splits every bin across the components by responsibility and accumulates their
    sufficient statistics: trip count, sum of residuals and sum of squared residuals.
    """

    def prior_stats(component: Column) -> Column:
        count = prior_trips * component["weight"]
        mean = component["mean"]
        return F.array(
            count, count * mean, count * (mean**2 + component["deviation"] ** 2)
        )

    def m_step(stats: Column) -> Column:
        total_count = F.aggregate(stats, F.lit(0.0), lambda acc, sums: acc + sums[0])
        return F.transform(
            stats,
            lambda sums: _component_from_moments(
                sums[0] / total_count, sums[1] / sums[0], sums[2] / sums[0]
            ),
        )

    def em_step(mixture: Column, _iteration: Column) -> Column:
        def e_step(stats: Column, residual_bin: Column) -> Column:
            count = residual_bin["trips"]
            residual = residual_bin["residual"]
            bin_stats = (count, count * residual, count * residual * residual)
            return F.zip_with(
                stats,
                _shares(_component_log_densities(mixture, residual)),
                lambda sums, weight: F.array(
                    *(sums[i] + weight * stat for i, stat in enumerate(bin_stats))
                ),
            )

        return F.aggregate(
            "bins", F.transform(initial_mixture, prior_stats), e_step, m_step
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(num_iterations)), initial_mixture, em_step
    )
