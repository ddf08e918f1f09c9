"""Scores and exact metrics of the group-mean baseline, used to benchmark the boosted models."""

from pyspark.sql import DataFrame, SparkSession

from tipmeter import schemas
from tipmeter.config import RIDE_SIZE_FEATURES
from tipmeter.functions.scores import predicted_label
from tipmeter.models import baseline
from tipmeter.operators import evaluation
from tipmeter.queries import inputs


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test trip using the tips of earlier trips with the same zone and rate code."""
    trip_columns = ("taxi_type", "trip_id", "tip_given", "log_tip_amount", "peer_trips")
    return _score_baseline(spark, data_dir).select(
        *trip_columns, *schemas.SCORES.names, predicted_label()
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact test-set ROC AUC of the baseline and of single features used as scores."""
    feature_columns = {feature: feature for feature in RIDE_SIZE_FEATURES}
    scored_df = _score_baseline(spark, data_dir)
    return evaluation.compare_scores(
        scored_df, baseline="tip_probability", **feature_columns
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's confusion matrix, precision, recall and F1 per decision threshold."""
    return evaluation.threshold_sweep(_score_baseline(spark, data_dir), ["taxi_type"])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's tip amount errors, on the log scale and in dollars."""
    return evaluation.amount_errors(_score_baseline(spark, data_dir))


def _score_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline.baseline_scores(inputs.load_holdout(spark, data_dir))
