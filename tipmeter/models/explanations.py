"""Per-feature Shapley attributions of request scores, using the default ride as the baseline."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tipmeter import schemas
from tipmeter.config import CLASSIFIER, FEATURES
from tipmeter.models.boosting import StageModel
from tipmeter.models.bulk import leaves_by_tree
from tipmeter.models.encoder import Encoder
from tipmeter.models.hurdle import HurdleModel, filter_by_service
from tipmeter.models.shapley import Branch, Leaf, TreeExplainer
from tipmeter.operators.requests import FORM_DEFAULTS
from tipmeter.operators.reshape import union_all
from tipmeter.runtime.scratch import create_literal_df
from tipmeter.schemas import DOUBLE, LONG, STRING

EXPLANATIONS_SCHEMA = schemas.struct(
    request_id=LONG,
    stage=STRING,
    taxi_type=STRING,
    score=DOUBLE,
    base_score=DOUBLE,
    contributions=ArrayType(DOUBLE),
)


def explain_scores(requests: DataFrame, models: Mapping[str, HurdleModel]) -> DataFrame:
    """Explain each stage's score for requests that can be scored, without a shuffle.

    `score` is the log-odds of a tip or the predicted log tip. `base_score` is the score of the
    form's default ride between unknown zones. `contributions` sum to `score - base_score` and are
    the Shapley values of `FEATURES`: the effect of switching a feature from its default to the
    request's value, averaged over all feature orderings. All levels of a categorical feature are
    treated as one feature.
    """
    stage_dfs = (
        _explain_stage(filter_by_service(requests, taxi_type), stage_model)
        for taxi_type, model in models.items()
        for stage_model in model.stages
    )
    return union_all(
        [create_literal_df(requests.sparkSession, [], EXPLANATIONS_SCHEMA), *stage_dfs]
    )


def _explain_stage(requests: DataFrame, model: StageModel) -> DataFrame:
    leaves, slots = _extract_leaves(model)
    columns = model.encoder.columns()
    read_slots = _make_slot_reader(model.encoder, slots)
    baseline_df = create_literal_df(
        requests.sparkSession, [FORM_DEFAULTS], schemas.FEATURE_COLUMNS
    )
    slot_features = model.encoder.slot_features
    feature_indices = [FEATURES.index(slot_features[slot]) for slot in slots]
    (baseline,) = read_slots(baseline_df.select(*columns).toArrow().columns)
    explainer = TreeExplainer(leaves, feature_indices, len(FEATURES), baseline)

    @F.arrow_udf("score double, contributions array<double>")
    def explain_batch(*inputs: pa.Array) -> pa.Array:
        scores, contributions = explainer.explain(read_slots(inputs))
        offsets = np.arange(len(scores) + 1, dtype=np.int32) * len(FEATURES)
        fields = [
            pa.array(scores),
            pa.ListArray.from_arrays(offsets, contributions.ravel()),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "contributions"])

    return (
        requests.select(
            "request_id", "taxi_type", explain_batch(*columns).alias("explained")
        )
        .select("*", "explained.*")
        .withColumns(
            {"stage": F.lit(model.stage), "base_score": F.lit(explainer.base_score)}
        )
        .select(*EXPLANATIONS_SCHEMA.names)
    )


def _make_slot_reader(encoder: Encoder, slots: Sequence[int]) -> Callable:
    """Return a function mapping the encoder's `columns` to `slots` values, building no vectors."""
    feature_indices, level_pairs = zip(
        *map(encoder.slots.__getitem__, slots), strict=True
    )
    pos_levels, neg_levels = np.array(
        [pair or (None, None) for pair in level_pairs], float
    ).T
    names, levels = encoder.features, encoder.levels
    encodings = {name: np.array(encoder.level_inputs(name), float) for name in levels}

    def encode_column(name, column):
        if name not in levels:
            return np.asarray(column)
        level_indices = pc.index_in(column, pa.array(levels[name], column.type))
        return encodings[name][level_indices.fill_null(len(levels[name])).to_numpy()]

    def read_slots(columns):
        values = (
            np.array(list(map(encode_column, names, columns)))
            .take(feature_indices, axis=0)
            .T
        )
        return np.where(
            np.isnan(pos_levels),
            values,
            (values == pos_levels).view(np.int8) - (values == neg_levels),
        )

    return read_slots


def _extract_leaves(model: StageModel) -> tuple[list[Leaf], list[int]]:
    """Return all leaves with their branch inputs reindexed, and the vector slot for each input."""
    # The classifier's raw score is half the log-odds.
    scale = 2 if model.stage == CLASSIFIER else 1
    leaves = [leaf for tree in leaves_by_tree(model.trees) for leaf in tree]
    slots = sorted({0, *(branch.input for leaf in leaves for branch in leaf.path)})
    slot_to_input = {slot: i for i, slot in enumerate(slots)}
    reindexed_leaves = [
        Leaf(
            scale * value,
            tuple(Branch(slot_to_input[slot], *condition) for slot, *condition in path),
        )
        for value, path in leaves
    ]
    return reindexed_leaves, slots
