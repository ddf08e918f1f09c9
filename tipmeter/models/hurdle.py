"""The two-stage (hurdle) model: whether a trip is tipped, and how much if it is."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipmeter.config import SERVICE_NAMES, STAGES
from tipmeter.functions.scores import tip_amounts
from tipmeter.models.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    StageModel,
    fit_stage,
)
from tipmeter.models.encoder import fit_encoders
from tipmeter.runtime.concurrency import map_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HurdleModel:
    """The fitted classifier and regressor for one service."""

    taxi_type: str
    classifier: StageModel
    regressor: StageModel

    @property
    def stages(self) -> tuple[StageModel, StageModel]:
        return self.classifier, self.regressor

    def predict(self, df: DataFrame, in_bulk: bool = False) -> DataFrame:
        """Add both stages' outputs, `conditional_tip` and `expected_tip`, without a shuffle."""
        classified_df = self.classifier.predict(df, in_bulk)
        return self.regressor.predict(classified_df, in_bulk).withColumns(tip_amounts())


def filter_by_service(df: DataFrame, taxi_type: str) -> DataFrame:
    return df.where(F.col("taxi_type") == taxi_type)


def fit_services(
    trips_df: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    services: Sequence[str] = SERVICE_NAMES,
) -> dict[str, HurdleModel]:
    """Fit an independent model per service, logging a warning for any that cannot be fitted."""
    stage_models = _fit_stages(trips_df, services, STAGES, settings)
    models = {}
    for name in services:
        if all((name, stage) in stage_models for stage in STAGES):
            models[name] = HurdleModel(
                name, *(stage_models[name, stage] for stage in STAGES)
            )
        else:
            logger.warning(
                "No %s model: fitting needs both tipped and untipped trips", name
            )
    return models


def fit_single_stage(
    trips_df: DataFrame, stage: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> dict[str, StageModel]:
    """Fit one stage for each service with sufficient data and return the models by service name."""
    stage_models = _fit_stages(trips_df, SERVICE_NAMES, [stage], settings)
    return {name: model for (name, _), model in stage_models.items()}


def _fit_stages(
    trips_df: DataFrame,
    services: Sequence[str],
    stages: Sequence[str],
    settings: BoostingSettings,
) -> dict[tuple[str, str], StageModel]:
    encoders = fit_encoders(trips_df.where(F.col("taxi_type").isin(list(services))))

    def fit(key: tuple[str, str]) -> StageModel | None:
        taxi_type, stage = key
        return fit_stage(
            filter_by_service(trips_df, taxi_type), stage, encoders[key], settings
        )

    keys_with_trips = [key for key in product(services, stages) if key in encoders]
    models = map_concurrently(trips_df.sparkSession, fit, keys_with_trips)
    return {key: model for key, model in models.items() if model}
