"""One stage of the tip model: gradient-boosted trees with early stopping."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cache, cached_property, partial
from threading import Semaphore

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.config import CLASSIFIER, FEATURES, REGRESSOR, SEED
from tipmeter.functions.features import is_tipped
from tipmeter.models import bulk, growth, histograms
from tipmeter.models.binned_trips import HELD_BACK, TARGET, BinnedTrips
from tipmeter.models.encoder import FEATURES_COL, Encoder, fit_target_encoder
from tipmeter.models.leaf_tables import LeafTables
from tipmeter.models.splits import SplitCandidates, sample_threshold_trips
from tipmeter.models.trees import Node, Tree, GBTModel, to_mllib_model

logger = logging.getLogger(__name__)

TARGETS = {CLASSIFIER: "tip_given", REGRESSOR: "log_tip_amount"}

_PROBABILITY_COL = "_probabilities"

# Each stage's loss function, and the residual function used to fit every tree after the first.
_OBJECTIVES = {
    CLASSIFIER: (histograms.log_loss, histograms.log_loss_residual),
    REGRESSOR: (histograms.squared_error, histograms.squared_error_residual),
}
_LOSS_SUMS = {
    CLASSIFIER: histograms.log_loss_sums,
    REGRESSOR: histograms.squared_error_sums,
}

# A cached trip needs at most one integer per word of packed bins, plus its target and score. As an
# MLlib vector, it would need one integer per slot plus object overhead.
_SLOT_BYTES = 4
_TRIP_BYTES = 16
_VECTOR_BYTES = 112

# Each tree level runs as a Spark job with a fixed overhead per task, so the optimal task count
# grows with the square root of the data size until tasks reach their size limit. These sizes are
# independent of the cluster, which keeps the partitioning, and therefore the model, reproducible.
_SINGLE_TASK_BYTES = 14 * 1024 * 1024
_MAX_TASK_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters for a stage.

    Training stops early once the last `patience` rounds have not reduced the validation loss by
    more than `tolerance`. Each fit caches its trips, so at most `concurrent_fits` run at a time.

    A `compact` fit target-encodes categorical features, using each level's mean target on the
    training split smoothed by `prior_trips`. Its memory use and run time therefore do not grow with
    the number of levels.
    """

    max_rounds: int = 150
    learning_rate: float = 0.1
    max_depth: int = 5
    max_bins: int = 255
    min_leaf_trips: int = 20
    held_back_pct: int = 10
    patience: int = 10
    tolerance: float = 1e-7
    concurrent_fits: int = 4
    seed: int = SEED
    compact: bool = False
    prior_trips: int = 20


DEFAULT_SETTINGS = BoostingSettings()


@dataclass(frozen=True)
class FitSummary:
    """Trip counts, validation losses and stop reason ('no_gain' or 'round_limit') of a fit."""

    fit_trips: int
    held_back_trips: int
    held_back_loss: list[float]
    stop_reason: str


@dataclass(frozen=True)
class StageModel:
    """A fitted stage and its feature encoder."""

    stage: str
    encoder: Encoder
    trees: GBTModel
    record: FitSummary

    @cached_property
    def _tables(self) -> LeafTables:
        return bulk.build_leaf_tables(self.trees, self.encoder)

    def predict(self, rows: DataFrame, in_bulk: bool = False) -> DataFrame:
        """Add `tip_probability` (classifier) or `predicted_log_tip` (regressor).

        By default, MLlib scores rows in the executor JVMs. `in_bulk` scoring requires Python
        workers and gives the same scores, up to rounding, at a fraction of the cost per row.
        """
        if in_bulk:
            return _with_prediction(
                rows, self.stage, bulk.tree_sum(self._tables, self.encoder)
            )
        scored_df = self.trees.transform(self.encoder.encode(rows))
        if self.stage == REGRESSOR:
            return scored_df.drop(FEATURES_COL)
        probability = vector_to_array(F.col(_PROBABILITY_COL))[1]
        return scored_df.select(*rows.columns, probability.alias("tip_probability"))

    def loss_by_round(self, trips: DataFrame) -> list[float]:
        """Return the mean log loss or squared error after each round. Needs at least one trip."""
        eval_df = filter_stage_trips(trips, self.stage).where(
            _has_finite_target(self.stage)
        )
        loss_fn = _LOSS_SUMS[self.stage]
        return bulk.mean_losses(
            eval_df, self._tables, self.encoder, _target(self.stage), loss_fn
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain, summed over its slots."""
        by_feature = dict.fromkeys(FEATURES, 0.0)
        by_slot = self.trees.featureImportances.toArray()
        for feature, importance in zip(
            self.encoder.slot_features, by_slot, strict=True
        ):
            by_feature[feature] += float(importance)
        return by_feature


def predict_by_key(
    rows: DataFrame, key: str, models: Mapping[str, StageModel]
) -> DataFrame:
    """Bulk-score each row with the model named by its `key` column.

    All models must be for the same stage, and every key value must be present in `models`.
    """
    (stage,) = {model.stage for model in models.values()}
    scorers = {name: (model._tables, model.encoder) for name, model in models.items()}
    return _with_prediction(rows, stage, bulk.tree_sum_by_key(key, scorers))


def _with_prediction(rows: DataFrame, stage: str, raw_score: Column) -> DataFrame:
    if stage == REGRESSOR:
        return rows.withColumn("predicted_log_tip", raw_score)
    return rows.withColumn("tip_probability", 1 - 1 / (1 + F.exp(2 * raw_score)))


def filter_stage_trips(trips: DataFrame, stage: str) -> DataFrame:
    """Return all trips for the classifier, or only tipped trips for the regressor."""
    return trips if stage == CLASSIFIER else trips.where(is_tipped())


def is_validation_trip(settings: BoostingSettings) -> Column:
    """Return whether a trip is in the validation split, which is only used for early stopping."""
    trip_hash = F.xxhash64(F.lit("held back"), F.lit(settings.seed), "trip_id")
    return F.pmod(trip_hash, F.lit(100)) < settings.held_back_pct


def find_early_stopping_round(
    losses: Sequence[float], settings: BoostingSettings
) -> int | None:
    """Return the first round that completes `patience` rounds without improvement, or None.

    To improve, a round must beat the loss just before that window by more than `tolerance`.
    """
    for round_num in range(settings.patience + 1, len(losses) + 1):
        baseline_loss, *recent_losses = losses[
            round_num - settings.patience - 1 : round_num
        ]
        if baseline_loss - min(recent_losses) <= settings.tolerance:
            return round_num
    return None


def fit_stage(
    trips_df: DataFrame,
    stage: str,
    encoder: Encoder,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> StageModel | None:
    """Fit one stage on a service's trips, which are read several times and should be materialized.

    Returns None if the data is insufficient: the classifier needs both tipped and untipped trips,
    and the regressor needs tipped trips. The validation split is skipped if it would leave
    insufficient training data, in which case boosting runs to the round limit.
    """
    trips = filter_stage_trips(trips_df, stage).select(
        "trip_id", *FEATURES, *TARGETS.values()
    )
    is_usable = _has_finite_target(stage)
    is_validation = is_validation_trip(settings)
    conditions = (
        is_usable,
        is_usable & ~is_validation,
        is_usable & is_validation,
        ~is_usable,
    )
    counts = trips.agg(
        *(
            F.array(F.count_if(cond), F.count_if(cond & is_tipped()))
            for cond in conditions
        )
    ).first()
    usable, train, validation, infinite = (
        _TripSubset(trips.where(cond), *count)
        for cond, count in zip(conditions, counts, strict=True)
    )
    if infinite.size:
        logger.warning(
            "The %s cannot learn from %d infinite tips", stage, infinite.size
        )
    if not usable.can_teach(stage):
        return None
    if not train.can_teach(stage):
        train = usable
        validation = _TripSubset(trips.limit(0), 0, 0)
        is_validation = F.lit(False)
    if settings.compact:
        encoder = fit_target_encoder(
            encoder, train.rows, TARGETS[stage], settings.prior_trips
        )

    labeled_df = usable.rows.withColumns(
        {TARGET: _target(stage), HELD_BACK: is_validation}
    )
    with _fit_semaphore(settings.concurrent_fits):
        trees, losses = Booster(stage, encoder, train.size, settings).fit(labeled_df)
    stop_reason = (
        "no_gain" if find_early_stopping_round(losses, settings) else "round_limit"
    )
    summary = FitSummary(
        usable.size + infinite.size, validation.size, losses, stop_reason
    )
    return StageModel(stage, encoder, trees, summary)


@dataclass(frozen=True)
class _TripSubset:
    """A subset of a stage's trips, with its total and tipped row counts."""

    rows: DataFrame
    size: int
    tipped: int

    def can_teach(self, stage: str) -> bool:
        return self.tipped > 0 and (stage == REGRESSOR or self.tipped < self.size)


class Booster(Estimator):
    """Histogram-based implementation of MLlib's gradient boosting, with early stopping.

    At each tree level, Spark tasks sum the residuals per bin. A trip falls into one bin per
    feature, so its cost does not grow with the number of one-hot slots. Only the smaller child of a
    split is aggregated; its sibling's histogram is derived by subtraction. Ties between splits go
    to the lowest slot.

    `fit` returns the model and the validation loss after each round. `size` is the number of
    training trips, excluding the validation split.
    """

    def __init__(
        self, stage: str, encoder: Encoder, size: int, settings: BoostingSettings
    ):
        super().__init__()
        self.stage = stage
        self.encoder = encoder
        self.size = size
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> tuple[GBTModel, list[float]]:
        settings = self.settings
        num_slots = len(self.encoder.slot_features)
        train_df = dataset.where(~F.col(HELD_BACK))
        num_partitions = task_count(self.size, num_slots, _VECTOR_BYTES)
        sample = sample_threshold_trips(
            train_df, self.size, num_partitions, settings.max_bins, settings.seed
        )
        candidates = SplitCandidates(*sample, self.encoder, settings.max_bins)
        num_tasks = task_count(self.size, len({word for word, *_ in candidates.fields}))
        with closing(
            BinnedTrips(dataset, candidates, num_tasks, *_OBJECTIVES[self.stage])
        ) as trips:
            ensemble, losses = self._boost(trips, candidates)
        model_cls = (
            GBTClassificationModel if self.stage == CLASSIFIER else GBTRegressionModel
        )
        params = _model_params(self.stage, settings)
        return (
            to_mllib_model(
                dataset.sparkSession, model_cls, ensemble, num_slots, params
            ),
            losses,
        )

    def _boost(
        self, trips: BinnedTrips, candidates: SplitCandidates
    ) -> tuple[list[tuple[Tree, float]], list[float]]:
        settings, ensemble, losses = self.settings, [], []
        limits = {"max_depth": settings.max_depth, "min_trips": settings.min_leaf_trips}
        grow = partial(
            growth.grow, splits=candidates.table, bins=candidates.fields[0][3], **limits
        )

        def make_node(
            trips: float, total: float, split: int | None = None, gain: float = -1.0
        ) -> Node:
            return Node(
                trips, total, None if split is None else candidates.splits[split], gain
            )

        # The first tree is fitted directly to the targets, without shrinkage.
        weight = 1.0
        while len(ensemble) < settings.max_rounds and not find_early_stopping_round(
            losses, settings
        ):
            nodes, validation_loss = trips.add_tree(grow, weight)
            ensemble.append(
                (
                    {node_id: make_node(*stats) for node_id, stats in nodes.items()},
                    weight,
                )
            )
            weight = settings.learning_rate
            if validation_loss is not None:
                losses.append(validation_loss)
        return ensemble, losses


def _target(stage: str) -> Column:
    """Return the label: +1 (tipped) or -1 (untipped) for the classifier, else the log tip."""
    target = F.col(TARGETS[stage])
    return (
        (2 * target - 1).cast("byte") if stage == CLASSIFIER else target.cast("double")
    )


def _has_finite_target(stage: str) -> Column:
    return F.col(TARGETS[stage]) < math.inf


@cache
def _fit_semaphore(count: int) -> Semaphore:
    return Semaphore(count)


def task_count(trips: int, slots: int, bytes_per_trip: int = _TRIP_BYTES) -> int:
    """Return the number of tasks for a fit, based on the estimated size of its trips in bytes."""
    num_bytes = trips * (bytes_per_trip + slots * _SLOT_BYTES)
    return max(
        round(math.sqrt(num_bytes / _SINGLE_TASK_BYTES)),
        math.ceil(num_bytes / _MAX_TASK_BYTES),
    )


def _model_params(stage: str, settings: BoostingSettings) -> dict:
    common = {
        "featuresCol": FEATURES_COL,
        "labelCol": TARGETS[stage],
        "maxIter": settings.max_rounds,
        "stepSize": float(settings.learning_rate),
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "minInstancesPerNode": settings.min_leaf_trips,
        "seed": settings.seed,
    }
    if stage == CLASSIFIER:
        disabled_cols = {"predictionCol": "", "rawPredictionCol": ""}
        return (
            common
            | disabled_cols
            | {"lossType": "logistic", "probabilityCol": _PROBABILITY_COL}
        )
    return common | {"lossType": "squared", "predictionCol": "predicted_log_tip"}
