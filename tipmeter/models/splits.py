"""Candidate splits for tree training, matching those MLlib would try on the feature vectors."""

from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipmeter.models.encoder import INPUTS_COL, Encoder
from tipmeter.models.histograms import lay_out

_MIN_THRESHOLD_SAMPLE_SIZE = 10_000


class Split(NamedTuple):
    """A threshold on a vector slot that sends a feature's bins `first` to `last` to one child."""

    slot: int
    threshold: float
    feature: int
    first: int
    last: int
    to_right: bool


class SplitCandidates:
    """The bins of every feature and all candidate splits, ordered by slot and threshold.

    A numeric feature is binned by its `edges`. A one-hot feature has no edges: it gets one bin per
    level and an extra bin for unknown values. `table` holds the splits in the format `grow` expects.
    """

    def __init__(self, trips: DataFrame, size: int, encoder: Encoder, max_bins: int):
        """Compute the thresholds from `trips`, a sample with an expected `size` rows."""
        counts: dict[int, dict[float, int]] = defaultdict(dict)
        feature_values = encoder.with_inputs(trips).select(F.posexplode(INPUTS_COL))
        for feature, value, count in (
            feature_values.groupBy("pos", "col").count().collect()
        ):
            counts[feature][value] = count

        self.encoder = encoder
        self.edges: list[np.ndarray | None] = []
        self.splits: list[Split] = []
        bin_counts, slot = [], 0
        for feature, name in enumerate(encoder.features):
            value_counts = counts[feature]
            level_pairs = encoder.slot_levels(name)
            for positive_level, negative_level in level_pairs:
                sign_counts = {
                    1.0: value_counts.get(positive_level, 0),
                    -1.0: value_counts.get(negative_level, 0),
                }
                for threshold in find_split_thresholds(sign_counts, size, max_bins):
                    level = negative_level if threshold < 0 else positive_level
                    self.splits.append(
                        Split(
                            slot,
                            threshold,
                            feature,
                            level,
                            level,
                            level == positive_level,
                        )
                    )
                slot += 1
            if level_pairs:
                self.edges.append(None)
                bin_counts.append(len(encoder.levels[name]) + 1)
                continue
            edges = find_split_thresholds(value_counts, size, max_bins)
            for last_bin, threshold in enumerate(edges):
                self.splits.append(Split(slot, threshold, feature, 0, last_bin, False))
            self.edges.append(np.array(edges))
            bin_counts.append(len(edges) + 1)
            slot += 1

        self.fields = lay_out(bin_counts)
        offsets = np.cumsum([0, *bin_counts])
        self.table = np.zeros((7, len(self.splits)), np.int32)
        for i, (_, _, feature, first_bin, last_bin, to_right) in enumerate(self.splits):
            word, shift, bits, _ = self.fields[feature]
            routing_rule = (
                word,
                ((1 << bits) - 1) << shift,
                last_bin << shift,
                first_bin < last_bin,
                to_right,
            )
            self.table[:, i] = (
                offsets[feature] + first_bin,
                offsets[feature] + last_bin + 1,
                *routing_rule,
            )


def sample_threshold_trips(
    trips: DataFrame, size: int, num_partitions: int, max_bins: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the sample that MLlib would use to find thresholds, and its expected size.

    The sample only determines the bin edges; the trees are trained on all trips.
    """
    sample_size = max(max_bins**2, _MIN_THRESHOLD_SAMPLE_SIZE)
    if size <= sample_size:
        return trips, size
    # MLlib's JVM sampler selects rows by position, so partition and sort by trip ID to fix the order.
    spark = trips.sparkSession
    ids_jdf = (
        trips.select("trip_id")
        .repartition(num_partitions, "trip_id")
        .sortWithinPartitions("trip_id")
        ._jdf
    )
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = ids_jdf.javaRDD().sample(False, sample_size / size, sample_seed)
    sampled_ids = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, ids_jdf.schema()), spark
    )
    return trips.join(F.broadcast(sampled_ids), "trip_id", "left_semi"), sample_size


def find_split_thresholds(
    counts: Mapping[float, int], size: int, max_bins: int
) -> list[float]:
    """Return midpoints between adjacent values, at approximate quantiles if they exceed `max_bins`.

    Any of the `size` samples not accounted for by nonzero values are treated as zeros.
    """
    counts = {value: count for value, count in counts.items() if value and count}
    if (zero_count := size - sum(counts.values())) > 0:
        counts[0.0] = zero_count
    adjacent_pairs = pairwise(sorted(counts))
    if len(counts) <= max_bins:
        return [(low + high) / 2 for low, high in adjacent_pairs]
    thresholds, cumulative_count = [], 0
    target_count = stride = size / max_bins
    for low, high in adjacent_pairs:
        cumulative_count += counts[low]
        if abs(cumulative_count - target_count) < abs(
            cumulative_count + counts[high] - target_count
        ):
            thresholds.append((low + high) / 2)
            target_count += stride
    return thresholds
