"""Exact, model-agnostic evaluation metrics for scored trips.

Inputs contain the targets `tip_given` and `log_tip_amount` and the predictions `tip_probability`
and `predicted_log_tip`. Every function scans its input only once because scoring is expensive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.functions import scores
from tipmeter.functions.features import is_tipped
from tipmeter.functions.measures import sum_if, tipped_count, trip_count
from tipmeter.operators.reshape import explode_literals, unpivot_features
from tipmeter.operators.running_totals import with_running_totals

SUBGROUP_FEATURES = ("pickup_borough", "pickup_hour", "vendor_id", "ratecode")
THRESHOLD_STEP_PCT = 5
CALIBRATION_BANDS = 20

CLASS_COUNT_COLUMNS = ("positives", "negatives")


def class_counts() -> list[Column]:
    """Return aggregates that count tipped (positive) and untipped (negative) trips."""
    return [
        F.count_if(is_tipped()).alias("positives"),
        F.count_if(~is_tipped()).alias("negatives"),
    ]


def error_sums() -> list[Column]:
    """Return aggregates that sum the second-stage model's squared and absolute errors."""
    error = scores.log_tip_error()
    return [
        F.sum(error * error).alias("squared_error"),
        F.sum(F.abs(error)).alias("abs_error"),
    ]


def confusion_counts(predicts_tip: Column) -> list[Column]:
    """Return aggregates that compute `tp`, `fp`, `fn` and `tn` from `class_counts` rows."""
    return [
        sum_if(predicts_tip, F.col("positives")).alias("tp"),
        sum_if(predicts_tip, F.col("negatives")).alias("fp"),
        sum_if(~predicts_tip, F.col("positives")).alias("fn"),
        sum_if(~predicts_tip, F.col("negatives")).alias("tn"),
    ]


def metrics_from_sums() -> dict[str, Column]:
    """Return the metrics derived from class counts, confusion counts and error sums."""
    return {
        "precision_at_0_5": scores.precision(),
        "recall_at_0_5": scores.recall(),
        "f1_at_0_5": scores.f1(),
        "rmse_log_tip": F.sqrt(F.try_divide("squared_error", "positives")),
        "mae_log_tip": F.try_divide("abs_error", "positives"),
    }


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _roc_auc() -> Column:
    """Compute the fraction of concordant positive-negative pairs from one row per distinct score.

    Pair counts are doubles because they would overflow 64-bit integers at a few billion trips.
    """
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(F.col("positives") * negatives_below), pair_count).alias(
        "roc_auc"
    )


def roc_auc(
    scored: DataFrame, group_cols: Sequence[str], score_col: str = "tip_probability"
) -> DataFrame:
    """Compute ROC AUC per group without binning. It is null for single-class groups."""
    by_score = scored.groupBy(*group_cols, score_col).agg(*class_counts())
    ranked = with_running_totals(by_score, group_cols, [score_col], ["negatives"])
    return ranked.groupBy(*group_cols).agg(*_sums(*CLASS_COUNT_COLUMNS), _roc_auc())


def compare_scores(scored: DataFrame, **score_cols: str) -> DataFrame:
    """Compute ROC AUC per service for each score column, using its keyword as `score_name`."""
    columns = [F.col(column).alias(name) for name, column in score_cols.items()]
    unpivoted = scored.unpivot(
        ["taxi_type", "tip_given"], columns, "score_name", "score"
    )
    return roc_auc(unpivoted, ["taxi_type", "score_name"], "score")


def model_quality(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute trip counts, tip rate, mean probability and all six model metrics per group."""
    by_score = scored.groupBy(*group_cols, "tip_probability").agg(
        *class_counts(), *error_sums()
    )
    num_trips = F.col("positives") + F.col("negatives")
    totals = (
        with_running_totals(by_score, group_cols, ["tip_probability"], ["negatives"])
        .groupBy(*group_cols)
        .agg(
            *_sums(*CLASS_COUNT_COLUMNS, "squared_error", "abs_error"),
            *confusion_counts(scores.predicts_tip()),
            (F.sum(F.col("tip_probability") * num_trips) / F.sum(num_trips)).alias(
                "avg_probability"
            ),
            _roc_auc(),
        )
    )
    return totals.select(
        *group_cols,
        num_trips.alias("trips"),
        F.col("positives").alias("tipped_trips"),
        (F.col("positives") / num_trips).alias("tip_rate"),
        "avg_probability",
        "roc_auc",
        *(metric.alias(name) for name, metric in metrics_from_sums().items()),
    )


def subgroup_quality(
    scored: DataFrame, features: Sequence[str] = SUBGROUP_FEATURES
) -> DataFrame:
    """Compute `model_quality` per service for each level of each given feature."""
    id_cols = [
        "taxi_type",
        "tip_given",
        "log_tip_amount",
        "tip_probability",
        "predicted_log_tip",
    ]
    unpivoted = unpivot_features(scored, features, id_cols)
    return model_quality(unpivoted, ["taxi_type", "feature", "level_name"])


def threshold_sweep(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per group at thresholds 0%, 5% ... 100%.

    Trips are pre-aggregated by the highest threshold they meet, so the sweep itself runs
    over at most 21 rows per group.
    """
    probability = F.col("tip_probability")
    nearest_pct = F.rint(probability * (100 / THRESHOLD_STEP_PCT)) * THRESHOLD_STEP_PCT
    passed_pct = F.when(probability >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - THRESHOLD_STEP_PCT
    )
    return (
        scored.groupBy(*group_cols, passed_pct.alias("passed_pct"))
        .agg(*class_counts())
        .withColumn(
            "threshold_pct", explode_literals(range(0, 101, THRESHOLD_STEP_PCT))
        )
        .groupBy(*group_cols, "threshold_pct")
        .agg(*confusion_counts(F.col("passed_pct") >= F.col("threshold_pct")))
        .withColumns(
            {
                "precision_value": scores.precision(),
                "recall_value": scores.recall(),
                "f1_value": scores.f1(),
            }
        )
    )


def amount_errors(scored: DataFrame) -> DataFrame:
    """Compute per-service log-scale errors on tipped trips and dollar errors on non-null tips."""
    log_error = scores.log_tip_error()
    dollar_error = F.col("expected_tip") - F.col("tip_amount")
    return scored.groupBy("taxi_type").agg(
        tipped_count(),
        scores.root_mean_squared_error(log_error).alias("rmse_log_tip"),
        scores.mean_absolute_error(log_error).alias("mae_log_tip"),
        F.count("tip_amount").alias("known_tips"),
        scores.root_mean_squared_error(dollar_error).alias("rmse_expected_tip"),
        scores.mean_absolute_error(dollar_error).alias("mae_expected_tip"),
    )


def calibration_table(
    scored: DataFrame, num_bins: int = CALIBRATION_BANDS
) -> DataFrame:
    """Compare predicted and observed tip rates in equal-width probability bins, even empty ones."""
    probability = F.col("tip_probability")
    bin_index = F.least(F.floor(probability * num_bins), F.lit(num_bins - 1)).alias(
        "own_band"
    )
    bin_stats = scored.groupBy("taxi_type", bin_index).agg(
        trip_count(),
        tipped_count(),
        F.avg("tip_given").alias("observed_rate"),
        F.avg(probability).alias("avg_probability"),
        F.avg(F.pow(probability - F.col("tip_given"), 2)).alias("brier"),
    )
    in_bin = F.col("own_band") == F.col("band")
    mean_cols = ("observed_rate", "avg_probability", "brier")
    return (
        bin_stats.withColumn("band", explode_literals(range(num_bins)))
        .groupBy("taxi_type", "band")
        .agg(
            *(
                sum_if(in_bin, F.col(name)).alias(name)
                for name in ("trips", "tipped_trips")
            ),
            *(F.max(F.when(in_bin, F.col(name))).alias(name) for name in mean_cols),
            F.sum("trips").alias("service_trips"),
            F.sum("tipped_trips").alias("service_tipped"),
        )
    )
