"""Tip rates per feature level, controlling for the other features."""

from itertools import combinations, permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipmeter.functions.measures import pooled_tip_rate, tipped_count, trip_count
from tipmeter.operators.iteration import apply_steps, node_id
from tipmeter.runtime.scratch import materialize

# Each backfitting sweep updates the features in this order.
ADJUSTED_FEATURES = ("ratecode", "pickup_hour", "pickup_zone", "dropoff_zone")
SWEEPS = 5

_LEVEL_KEY = ["taxi_type", "node"]
_NUM_OTHER_FEATURES = len(ADJUSTED_FEATURES) - 1


def adjusted_tip_rates(trips: DataFrame, num_sweeps: int = SWEEPS) -> DataFrame:
    """Fit `tip_given = service rate + one effect per feature` by backfitting.

    A level's effect is the mean residual of its trips given the latest effects of the other
    features. That mean only requires pairwise co-occurrence counts of the levels, so the trips
    are scanned once and every update is a join against those counts.
    """
    terms = materialize(
        _backfitting_terms(materialize(_co_occurrences(trips), "level-pairs")),
        "effects",
    )
    feature = F.col("node.kind")
    is_self_term = F.col("node") == F.col("source")
    levels = terms.where(is_self_term)

    # Each step updates one feature from the others, which are held fixed.
    sweep_steps = [
        terms.where((feature == name) != is_self_term) for name in ADJUSTED_FEATURES
    ]
    effects = apply_steps(
        levels.select(*_LEVEL_KEY, F.lit(0.0).alias("value")), sweep_steps * num_sweeps
    )
    return levels.join(effects, _LEVEL_KEY).select(
        "taxi_type",
        feature.alias("feature"),
        F.col("node.name").alias("level_name"),
        "trips",
        "tip_rate",
        (F.col("service_rate") + F.col("value")).alias("adjusted_rate"),
    )


def _co_occurrences(trips: DataFrame) -> DataFrame:
    """Count trips and tipped trips for each ordered pair of levels from different features."""
    grouping_sets = [
        ["taxi_type", *pair] for pair in combinations(ADJUSTED_FEATURES, 2)
    ]
    ordered_pairs = [
        F.struct(
            node_id(first, first).alias("node"), node_id(second, second).alias("source")
        )
        for first, second in permutations(ADJUSTED_FEATURES, 2)
    ]
    # Clean trips have no null levels, so a null marks a feature outside the row's grouping set.
    return (
        trips.groupingSets(grouping_sets, "taxi_type", *ADJUSTED_FEATURES)
        .agg(trip_count(), tipped_count())
        .select("taxi_type", F.inline(F.array(*ordered_pairs)), "trips", "tipped_trips")
        .where(F.col("node.name").isNotNull() & F.col("source.name").isNotNull())
    )


def _backfitting_terms(pair_counts: DataFrame) -> DataFrame:
    """Build a cross term per level pair and a self term per level that preserves its effect."""
    count_cols = ("trips", "tipped_trips")
    levels = (
        pair_counts.groupBy(*_LEVEL_KEY)
        .agg(
            *(
                (F.sum(name) / _NUM_OTHER_FEATURES).cast("long").alias(name)
                for name in count_cols
            )
        )
        .withColumn("tip_rate", F.col("tipped_trips") / F.col("trips"))
        .withColumn(
            "service_rate",
            pooled_tip_rate(Window.partitionBy("taxi_type", "node.kind")),
        )
    )
    self_terms = levels.withColumns(
        {"source": F.col("node"), "weight": F.lit(1.0), "offset": F.lit(0.0)}
    )

    share = F.col("shared_trips") / F.col("trips")
    offset = (F.col("tip_rate") - F.col("service_rate")) * share / _NUM_OTHER_FEATURES
    cross_terms = (
        pair_counts.select(*_LEVEL_KEY, "source", F.col("trips").alias("shared_trips"))
        .join(levels, _LEVEL_KEY)
        .select(*_LEVEL_KEY, "source", (-share).alias("weight"), offset.alias("offset"))
    )
    return self_terms.unionByName(cross_terms, allowMissingColumns=True)
