"""Scoring for multi-service DataFrames. Models run in the executor JVMs unless `in_bulk` is set."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import HOUR_KEY, NUMERIC_FEATURES, SERVICE_NAMES, ZONE_KEY
from tipmeter.functions.measures import tip_measures, zone_rank
from tipmeter.functions.scores import tip_amounts
from tipmeter.models.boosting import StageModel, predict_by_key
from tipmeter.models.hurdle import HurdleModel, filter_by_service
from tipmeter.operators.reshape import union_all

STATUS_OK = "ok"


class ScoringResult(NamedTuple):
    """Scored and rejected requests, as two DataFrames with the same columns."""

    scored: DataFrame
    refused: DataFrame

    def together(self) -> DataFrame:
        return self.scored.unionByName(self.refused)


def _with_null_scores(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(None).cast("double") for name in schemas.SCORES.names}
    )


def score_by_service(
    df: DataFrame, models: Mapping[str, HurdleModel | StageModel], in_bulk: bool = False
) -> DataFrame:
    """Score each row with its service's model, dropping rows whose service has no model."""
    if not models:
        return _with_null_scores(df.where(F.lit(False)))
    return union_all(
        model.predict(filter_by_service(df, service), in_bulk)
        for service, model in models.items()
    )


def score_in_one_pass(df: DataFrame, models: Mapping[str, HurdleModel]) -> DataFrame:
    """Compute the bulk scores of `score_by_service` in one scan instead of one per service.

    Per-service scans of a stored table can prune the other services' files, but a stream cannot.
    """
    if not models:
        return score_by_service(df, models)
    df = df.where(F.col("taxi_type").isin(list(models)))
    for stages in zip(*(model.stages for model in models.values()), strict=True):
        df = predict_by_key(df, "taxi_type", dict(zip(models, stages, strict=True)))
    return df.withColumns(tip_amounts())


def score_requests(
    features: DataFrame, models: Mapping[str, HurdleModel], in_bulk: bool = False
) -> ScoringResult:
    """Add a `status` to each request and score the 'ok' ones. Bad requests never fail the job."""
    requests = features.withColumn("status", _request_status(models))
    can_score = F.col("status") == STATUS_OK
    return ScoringResult(
        scored=score_by_service(requests.where(can_score), models, in_bulk),
        refused=_with_null_scores(requests.where(~can_score)),
    )


def filter_scorable_requests(
    features: DataFrame, models: Mapping[str, HurdleModel]
) -> DataFrame:
    """Return the requests that `score_requests` would accept."""
    return features.where(_request_status(models) == STATUS_OK)


def _request_status(models: Mapping[str, HurdleModel]) -> Column:
    service = F.col("taxi_type")
    return (
        F.when(service.isNull() | ~service.isin(*SERVICE_NAMES), "unknown_service")
        .when(F.greatest(*map(F.isnull, NUMERIC_FEATURES)), "missing_number")
        .when(~service.isin(list(models)), "no_model")
        .otherwise(STATUS_OK)
    )


def expected_tip_hotspots(scored_trips: DataFrame) -> DataFrame:
    """Aggregate actual and expected tips by zone and hour, ranked by expected tip within each hour."""
    return (
        scored_trips.groupBy(*ZONE_KEY, "pickup_hour")
        .agg(
            *tip_measures(),
            F.avg("tip_probability").alias("avg_probability"),
            F.avg("expected_tip").alias("avg_expected_tip"),
        )
        .withColumn("hotspot_rank", zone_rank(F.col("avg_expected_tip"), *HOUR_KEY))
    )
