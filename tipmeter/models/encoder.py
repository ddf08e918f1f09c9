"""Feature encoding for a stage: unscaled numeric features followed by one-hot categorical features.

Every level in the stage's vocabulary is represented in the vector. Two levels of a feature share
one slot, encoded as +1 and -1. No split is lost: a positive threshold isolates the first level and
a negative threshold isolates the second. Training reads the same data as one value per feature.

A compact fit uses a `TargetEncoder` instead, whose vector has one slot per feature.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.ml.feature import Interaction, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.config import NUMERIC_FEATURES
from tipmeter.errors import InputError
from tipmeter.operators.reshape import unpivot_features
from tipmeter.operators.vocabulary import build_feature_vocabulary

FEATURES_COL = "_features"
INPUTS_COL = "_inputs"

# A larger vocabulary raises an error rather than being truncated.
MAX_LEVELS = 100_000

# MLlib rejects infinite values. For tree splits, this bound is equivalent to infinity.
_MAX_ABS_VALUE = 1e300

# Up to this many slots, scalar columns are cheaper than a sparse vector.
_NARROW_SLOTS = 8

# Targets are summed in fixed point (1e-9 units), high and low bits separately to avoid overflow.
_TARGET_UNITS, _LOW_BITS = 10**9, 20


@dataclass(frozen=True)
class Encoder:
    """One-hot encoder for the known levels of each categorical feature.

    Unseen values and nulls leave all of the feature's slots at zero.
    """

    levels: dict[str, list[str]]

    @property
    def features(self) -> list[str]:
        return [*NUMERIC_FEATURES, *self.levels]

    @property
    def slot_features(self) -> list[str]:
        """The feature name for each slot of the vector."""
        one_hot = (
            name
            for name, levels in self.levels.items()
            for _ in range(_slot_count(levels))
        )
        return [*NUMERIC_FEATURES, *one_hot]

    @property
    def slots(self) -> list[tuple[int, tuple[int, int | None] | None]]:
        """The feature index and `slot_levels` pair (None unless one-hot) for each slot."""
        return [
            (feature_idx, level_pair)
            for feature_idx, name in enumerate(self.features)
            for level_pair in self.slot_levels(name) or [None]
        ]

    def slot_levels(self, feature: str) -> list[tuple[int, int | None]]:
        """Return the level indices encoded as +1 and -1 in each of a feature's one-hot slots."""
        levels = self.levels.get(feature, [])
        return list(
            zip_longest(
                range(_slot_count(levels)), range(_slot_count(levels), len(levels))
            )
        )

    def level_inputs(self, feature: str) -> Sequence[float]:
        """Return the encoded value of each level, followed by the fallback for unseen values."""
        return range(len(self.levels[feature]) + 1)

    def columns(self) -> list[Column]:
        """Return the unencoded features: numerics clipped to finite values, then strings."""
        numeric_cols = (_clip_to_finite(name).alias(name) for name in NUMERIC_FEATURES)
        return [
            *numeric_cols,
            *(F.col(name).cast("string").alias(name) for name in self.levels),
        ]

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add an array column with one element per feature: its numeric value or encoded level."""
        inputs = F.array(
            *map(_clip_to_finite, NUMERIC_FEATURES), *map(self._input, self.levels)
        )
        return self._number_levels(df).select(*df.columns, inputs.alias(INPUTS_COL))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the feature vector to a batch or streaming DataFrame with no missing numeric values.

        High-cardinality features are built from a slot index and a sign, so the cost per row is
        independent of the number of levels.
        """
        columns = {f"_{name}": _clip_to_finite(name) for name in NUMERIC_FEATURES}
        input_cols, interactions = list(columns), []
        for name, levels in self.levels.items():
            slot_col, sign_col, vector_col = (
                f"_{name}_{suffix}" for suffix in ("slot", "sign", "slots")
            )
            slot_idx, sign = _slot_and_sign(f"_{name}", levels)
            if _slot_count(levels) <= _NARROW_SLOTS:
                for i in range(_slot_count(levels)):
                    input_cols.append(f"{slot_col}_{i}")
                    columns[input_cols[-1]] = F.when(slot_idx == i, sign).otherwise(0.0)
            else:
                columns[slot_col] = slot_idx.alias(
                    slot_col, metadata=_nominal_metadata(_slot_count(levels))
                )
                columns[sign_col] = sign
                interactions.append(
                    Interaction(inputCols=[slot_col, sign_col], outputCol=vector_col)
                )
                input_cols.append(vector_col)

        encoded_df = self._number_levels(df).withColumns(columns)
        for transformer in (
            *interactions,
            VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COL),
        ):
            encoded_df = transformer.transform(encoded_df)
        # Drop the assembler's per-slot names, which would otherwise be serialized with every task.
        metadata = {"ml_attr": {"num_attrs": len(self.slot_features)}}
        return encoded_df.select(
            *df.columns, F.col(FEATURES_COL).alias(FEATURES_COL, metadata=metadata)
        )

    def _input(self, feature: str) -> Column:
        return F.least(F.col(f"_{feature}"), F.lit(len(self.levels[feature])))

    def _number_levels(self, df: DataFrame) -> DataFrame:
        """Add zero-based level indices. Unseen values get an index past the last level."""
        features = list(self.levels)
        indexer = StringIndexerModel.from_arrays_of_labels(
            list(self.levels.values()),
            features,
            [f"_{name}" for name in features],
            "keep",
        )
        return indexer.transform(df)


@dataclass(frozen=True)
class TargetEncoder(Encoder):
    """Encodes each categorical feature in a single slot, as the mean target of the row's level.

    A split then separates low-mean from high-mean levels instead of isolating a single level. Each
    feature's `means` are in level order, followed by the fallback for unseen values.
    """

    means: dict[str, list[float]]

    @property
    def slot_features(self) -> list[str]:
        return self.features

    def slot_levels(self, feature: str) -> list[tuple[int, int | None]]:
        return []

    def level_inputs(self, feature: str) -> Sequence[float]:
        return self.means[feature]

    def encode(self, df: DataFrame) -> DataFrame:
        vector = array_to_vector(F.col(INPUTS_COL)).alias(FEATURES_COL)
        return self.with_inputs(df).select(*df.columns, vector)

    def _input(self, feature: str) -> Column:
        means = F.from_json(F.lit(json.dumps(self.means[feature])), "array<double>")
        return means[super()._input(feature).cast("int")]


def fit_target_encoder(
    encoder: Encoder, trips: DataFrame, target_col: str, prior_trips: int
) -> TargetEncoder:
    """Fit a target encoder from the smoothed mean of `target_col` for each level.

    `trips` must be a subset of the data `encoder` was fitted on, and its targets must be finite.
    Each level gets `prior_trips` pseudo-observations at the global mean, so rare levels shrink
    toward it and levels without trips equal it. Integer sums make the result order-independent.
    """
    scaled = F.floor(F.col(target_col) * float(_TARGET_UNITS) + 0.5)
    bit_cols = {
        "_high": F.shiftright(scaled, _LOW_BITS),
        "_low": F.pmod(scaled, F.lit(1 << _LOW_BITS)),
    }
    sums_df = (
        unpivot_features(
            trips.withColumns(bit_cols), list(encoder.levels), keep=list(bit_cols)
        )
        .groupBy("feature", "level_name")
        .agg(F.count("*"), *map(F.sum, bit_cols))
    )
    level_stats: dict[str, dict[str, tuple[int, float]]] = defaultdict(dict)
    for feature, level, count, high, low in sums_df.collect():
        level_stats[feature][level] = count, ((high << _LOW_BITS) + low) / _TARGET_UNITS

    def compute_means(feature: str) -> list[float]:
        num_trips, target_sum = map(
            math.fsum, zip(*level_stats[feature].values(), strict=True)
        )
        global_mean = target_sum / num_trips
        smoothed = {
            level: (total + prior_trips * global_mean) / (count + prior_trips)
            for level, (count, total) in level_stats[feature].items()
        }
        return [
            *(smoothed.get(level, global_mean) for level in encoder.levels[feature]),
            global_mean,
        ]

    return TargetEncoder(
        encoder.levels, {feature: compute_means(feature) for feature in encoder.levels}
    )


def fit_encoders(trips_df: DataFrame) -> dict[tuple[str, str], Encoder]:
    """Fit an encoder for each (service, stage) that has trips, from a single vocabulary query."""
    vocabulary = build_feature_vocabulary(trips_df).take(MAX_LEVELS + 1)
    if len(vocabulary) > MAX_LEVELS:
        raise InputError(f"The fit trips have more than {MAX_LEVELS} category levels")
    levels: dict[tuple[str, str], dict[str, list[str]]] = defaultdict(dict)
    for level in sorted(vocabulary, key=lambda row: row.slot):
        levels[level.taxi_type, level.stage].setdefault(level.feature, []).append(
            level.level_name
        )
    return {key: Encoder(feature_levels) for key, feature_levels in levels.items()}


def _clip_to_finite(number: str) -> Column:
    return F.expr(f"least(greatest({number}, {-_MAX_ABS_VALUE}D), {_MAX_ABS_VALUE}D)")


def _slot_count(levels: list[str]) -> int:
    return math.ceil(len(levels) / 2)


def _slot_and_sign(number: str, levels: list[str]) -> tuple[Column, Column]:
    """Return the slot index and sign for the level index column named by `number`.

    The sign is +1 for the first half of the levels, -1 for the rest, and 0 for unseen values.
    """
    num_levels = len(levels)
    num_slots = _slot_count(levels)
    sign = f"CASE WHEN {number} < {num_slots} THEN 1D WHEN {number} < {num_levels} THEN -1D ELSE 0D END"
    return F.expr(f"{number} % {num_slots}"), F.expr(sign)


def _nominal_metadata(num_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}
