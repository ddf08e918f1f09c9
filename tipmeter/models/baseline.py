"""A two-stage group-mean baseline for benchmarking the boosted models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipmeter.functions.features import is_tipped
from tipmeter.functions.scores import tip_amounts
from tipmeter.operators.holdout import Holdout
from tipmeter.operators.joins import join_lookup
from tipmeter.runtime.scratch import materialize

PEER_KEY = ("taxi_type", "ratecode", "pickup_zone")


def baseline_scores(holdout: Holdout) -> DataFrame:
    """Score each test trip with its peer group's tip rate and mean log tip in the training set.

    A peer group shares the taxi type, rate code and pickup zone. Missing group means fall back to
    the means for the taxi type. Taxi types with no tipped training trips are dropped.
    """
    means = holdout.fit.groupingSets([list(PEER_KEY), ["taxi_type"]], *PEER_KEY).agg(
        F.count("*").alias("peer_trips"),
        F.avg("tip_given").alias("peer_rate"),
        F.avg(F.when(is_tipped(), F.col("log_tip_amount"))).alias("peer_log_tip"),
        (F.grouping_id() > 0).alias("is_service"),
    )
    means = materialize(means, "peer-means")
    peer_means = means.where(~F.col("is_service")).drop("is_service")
    service_means = (
        means.where(F.col("is_service") & F.col("peer_log_tip").isNotNull())
        .select("taxi_type", "peer_rate", "peer_log_tip")
        .toDF("taxi_type", "service_rate", "service_log_tip")
    )
    with_service_means = join_lookup(
        holdout.test, service_means, ["taxi_type"], "inner"
    )
    return (
        join_lookup(with_service_means, peer_means, PEER_KEY)
        .select(
            *holdout.test.columns,
            F.coalesce("peer_trips", F.lit(0)).alias("peer_trips"),
            F.coalesce("peer_rate", "service_rate").alias("tip_probability"),
            F.coalesce("peer_log_tip", "service_log_tip").alias("predicted_log_tip"),
        )
        .withColumns(tip_amounts())
    )
