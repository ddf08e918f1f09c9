"""One-hot encoding per service and model stage, using joins against a vocabulary table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipmeter.config import (
    CATEGORICAL_FEATURES,
    CLASSIFIER,
    NUMERIC_FEATURES,
    REGRESSOR,
    SERVICE_NAMES,
    STAGES,
)
from tipmeter.functions.features import is_tipped
from tipmeter.operators.joins import join_lookup
from tipmeter.operators.reshape import explode_literals, unpivot_features, union_all
from tipmeter.runtime.scratch import materialize

_LEVEL_KEY = ["taxi_type", "feature", "level_name"]
_MISSING_FEATURE_INDEX = -1


def build_feature_vocabulary(train_trips: DataFrame) -> DataFrame:
    """Return each stage's category levels with their trip counts and vector indices (`slot`).

    The classifier is trained on all training trips and the regressor on tipped trips only.
    Indices start after the numeric features and are ordered by feature, then by level.
    """
    feature_position = F.array_position(
        F.lit(list(CATEGORICAL_FEATURES)), F.col("feature")
    )
    index_window = Window.partitionBy("taxi_type", "stage").orderBy(
        feature_position, "level_name"
    )
    vector_index = F.row_number().over(index_window) + (len(NUMERIC_FEATURES) - 1)
    return (
        unpivot_features(
            train_trips, CATEGORICAL_FEATURES, keep=["taxi_type", "tip_given"]
        )
        .groupBy(*_LEVEL_KEY)
        .agg(F.count("*").alias(CLASSIFIER), F.count_if(is_tipped()).alias(REGRESSOR))
        .unpivot(_LEVEL_KEY, list(STAGES), "stage", "trips")
        .where(F.col("trips") > 0)
        .select(
            "taxi_type",
            "stage",
            "feature",
            "level_name",
            vector_index.alias("slot"),
            "trips",
        )
    )


def encode_trips(trips: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode trips as sparse model inputs, with one row per trip and applicable stage.

    Out-of-vocabulary levels set no index. The indices of both stages are joined together, before
    each trip is exploded by stage.
    """
    indices = (
        vocabulary.groupBy(*_LEVEL_KEY).pivot("stage", list(STAGES)).agg(F.max("slot"))
    )
    indices = materialize(indices, "vocabulary")

    sizes = F.struct(
        *((F.count(stage) + len(NUMERIC_FEATURES)).alias(stage) for stage in STAGES)
    )
    df = join_lookup(
        trips, indices.groupBy("taxi_type").agg(sizes.alias("sizes")), ["taxi_type"]
    )
    for feature in CATEGORICAL_FEATURES:
        levels = indices.where(F.col("feature") == feature).select(
            "taxi_type",
            F.col("level_name").alias(feature),
            F.struct(*STAGES).alias(f"{feature}_slots"),
        )
        df = join_lookup(df, levels, ["taxi_type", feature])

    is_classifier = F.col("stage") == CLASSIFIER

    def get_stage_field(struct_col: str) -> Column:
        return F.when(is_classifier, F.col(struct_col)[CLASSIFIER]).otherwise(
            F.col(struct_col)[REGRESSOR]
        )

    vector_size = F.coalesce(
        get_stage_field("sizes"), F.lit(len(NUMERIC_FEATURES))
    ).cast("int")
    # array_compact would be shorter, but it disables codegen for the whole projection.
    hot_indices = [
        F.ifnull(get_stage_field(f"{name}_slots"), F.lit(_MISSING_FEATURE_INDEX))
        for name in CATEGORICAL_FEATURES
    ]
    return (
        df.withColumn("stage", explode_literals(STAGES))
        .where(is_classifier | is_tipped())
        .select(
            "taxi_type",
            "trip_id",
            "stage",
            vector_size.alias("vector_size"),
            F.array(*NUMERIC_FEATURES).alias("numeric_values"),
            F.array_remove(F.array(*hot_indices), _MISSING_FEATURE_INDEX).alias(
                "hot_slots"
            ),
        )
        .withColumn("unseen_count", len(CATEGORICAL_FEATURES) - F.size("hot_slots"))
    )


def count_unseen_levels(vocabulary: DataFrame, **dfs_by_origin: DataFrame) -> DataFrame:
    """Count out-of-vocabulary category values in each named DataFrame, per service and stage."""
    tagged = union_all(
        df.select("taxi_type", F.lit(origin).alias("origin"), *CATEGORICAL_FEATURES)
        for origin, df in dfs_by_origin.items()
    )
    known_service_rows = tagged.where(F.col("taxi_type").isin(*SERVICE_NAMES))
    return (
        unpivot_features(
            known_service_rows, CATEGORICAL_FEATURES, keep=["taxi_type", "origin"]
        )
        .where(F.col("level_name").isNotNull())
        .groupBy("origin", *_LEVEL_KEY)
        .agg(F.count("*").alias("occurrences"))
        .withColumn("stage", explode_literals(STAGES))
        .join(vocabulary, ["stage", *_LEVEL_KEY], "left_anti")
        .select("taxi_type", "stage", "origin", "feature", "level_name", "occurrences")
    )
