"""Bootstrap confidence intervals for the model metrics.

Resampling trips would multiply the test set by the number of replicates. Instead, trips are
hashed into random blocks, each block is reduced to a few sums, and the blocks are resampled with
Poisson weights (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012).

ROC AUC is not additive over trips, but to first order it varies like the mean placement value of
each class relative to the other (DeLong et al., Biometrics 44, 1988), and placements are additive.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.config import SEED
from tipmeter.functions.scores import predicts_tip
from tipmeter.operators import evaluation
from tipmeter.operators.running_totals import with_running_totals

BOOTSTRAP_BLOCKS = 512
BOOTSTRAP_REPLICATES = 1000
CONFIDENCE_LEVEL = 0.95

# P(weight <= k) under Poisson(1); larger weights occur less than once in 10**9 draws.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def metric_intervals(
    scored: DataFrame,
    confidence: float = CONFIDENCE_LEVEL,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the exact `estimate`, standard error and percentile CI per service and metric."""
    blocks = _block_sums(scored, seed)
    sum_cols = [name for name in blocks.columns if name not in ("taxi_type", "block")]

    # Replicate 0 gives every block weight 1, which yields the point estimate.
    is_estimate = F.col("replicate") == 0
    weight = F.when(is_estimate, 1).otherwise(_poisson_weight(seed))
    resampled = (
        blocks.withColumn(
            "replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates)))
        )
        .withColumn("weight", weight)
        .groupBy("taxi_type", "replicate")
        .agg(*(F.sum(F.col(name) * F.col("weight")).alias(name) for name in sum_cols))
    )

    def point_estimate(value: Column) -> Column:
        return F.max(F.when(is_estimate, value)).over(Window.partitionBy("taxi_type"))

    auc_from_positives = F.try_divide("positive_placements", "positives")
    auc_from_negatives = F.try_divide("negative_placements", "negatives")
    auc = auc_from_positives + (auc_from_negatives - point_estimate(auc_from_negatives))
    metrics = resampled.withColumns(
        {
            "test_trips": point_estimate(F.col("positives") + F.col("negatives")),
            "roc_auc": F.when(auc > 1, 1.0).when(auc < 0, 0.0).otherwise(auc),
            **evaluation.metrics_from_sums(),
        }
    ).unpivot(
        ["taxi_type", "test_trips", "replicate"],
        schemas.MODEL_QUALITY.names,
        "metric",
        "value",
    )

    replicate_value = F.when(~is_estimate, F.col("value"))
    tail_probability = (1 - confidence) / 2
    return metrics.groupBy("taxi_type", "metric", "test_trips").agg(
        F.max(F.when(is_estimate, F.col("value"))).alias("estimate"),
        F.stddev(replicate_value).alias("standard_error"),
        F.percentile(replicate_value, tail_probability).alias("lower_bound"),
        F.percentile(replicate_value, 1 - tail_probability).alias("upper_bound"),
        F.lit(confidence).alias("confidence"),
        F.count(replicate_value).alias("replicates"),
    )


def _poisson_weight(seed: int) -> Column:
    hash_value = F.xxhash64(F.lit(seed), "taxi_type", "block", "replicate")
    uniform = F.shiftrightunsigned(hash_value, 11) / 2.0**53
    return sum(((uniform >= bound).cast("int") for bound in _POISSON_CDF), F.lit(0))


def _block_sums(scored: DataFrame, seed: int) -> DataFrame:
    """Aggregate the sums needed for all six metrics per service and random block."""
    block = F.pmod(
        F.xxhash64(F.lit("block"), F.lit(seed), "trip_id"), F.lit(BOOTSTRAP_BLOCKS)
    )
    partial_sums = scored.groupBy(
        "taxi_type", "tip_probability", block.alias("block")
    ).agg(*evaluation.class_counts(), *evaluation.error_sums())
    ranked = with_running_totals(
        partial_sums, ["taxi_type"], ["tip_probability"], evaluation.CLASS_COUNT_COLUMNS
    )

    def fraction_below(count_col: str) -> Column:
        tie_count = F.sum(count_col).over(
            Window.partitionBy("taxi_type", "tip_probability")
        )
        return F.try_divide(
            F.col(f"{count_col}_so_far") - tie_count / 2, F.col(f"{count_col}_total")
        )

    placements = {
        "positive_placements": F.col("positives") * fraction_below("negatives"),
        "negative_placements": F.col("negatives") * (1 - fraction_below("positives")),
    }
    sum_cols = (
        *evaluation.CLASS_COUNT_COLUMNS,
        "squared_error",
        "abs_error",
        *placements,
    )
    return (
        ranked.withColumns(placements)
        .groupBy("taxi_type", "block")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            *evaluation.confusion_counts(predicts_tip()),
        )
    )
