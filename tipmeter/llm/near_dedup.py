"""Near-duplicate detection using MinHash LSH, exact verification and connected components.

Texts with identical shingle sets are linked first, and only one representative of each proceeds.
The smallest document id in an LSH bucket is its leader, and all buckets with the same leader form a
*canopy*. Every candidate pair falls in some canopy, so a text is shuffled once per canopy instead
of once per pair.

Canopies are split into blocks of bounded size. Each task compares one block pair (a `tile`) and
returns a spanning forest instead of all matching pairs. Most canopies fit in one block. In a large
canopy, every block is first compared with block 0, a random sample, which connects most of a
duplicate cluster at linear cost.

Members of large canopies that still span several components are then regrouped by their rarest
shingles (prefix filtering), which loses no matches. Pages that only share a template are separated
at this step and never compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipmeter.llm.batches import split_batches
from tipmeter.llm.components import connected_components
from tipmeter.llm.corpus import ROW_KEY, Corpus
from tipmeter.llm.minhash import MinHasher, MinHashSettings, compute_shingle_sets
from tipmeter.llm.staging import Stage, materialize_for_session, staging

# Signature comparison cost is independent of text length, so limit the short texts per block.
_MIN_WEIGHT = 500

# One canopy connects most of a duplicate cluster; a second catches the few sharing no band with it.
_MAX_LARGE_CANOPY_VISITS = 2

_SKETCH_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, set_key binary, buckets array<long>"
)
_SHINGLES_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, label long, shingles array<long>"
)


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster documents into connected components of the near-duplicate graph.

    Adds `n_shingles`, `component_id` (the smallest id in the component), `kept` (whether the row
    has that id) and `n_repeats` (the number of rows with this id and text). A null text or one with
    no words matches nothing. Rows that share an id form one node with the edges of all their texts.
    A row with a null id is never compared: it is kept and its component is null.
    """
    corpus = Corpus(documents)
    hasher = MinHasher(settings)
    with staging(documents.sparkSession, "near-duplicates") as stage:
        sketches = stage(
            corpus.rows.select(*ROW_KEY, "text").mapInArrow(
                partial(_compute_sketches, hasher), _SKETCH_SCHEMA
            )
        )
        exact_edges, representatives = _split_exact_duplicates(sketches, stage)
        canopies = _assign_canopies(representatives, settings, stage)
        texts = stage(
            corpus.rows.select(*ROW_KEY, "text")
            .join(canopies.hint("shuffle_hash"), list(ROW_KEY), "left_semi")
            .distinct()
        )
        block_pairs = _initial_block_pairs(canopies, texts)
        components = connected_components(
            exact_edges.union(_links(block_pairs, hasher)), stage
        )
        unresolved = _unresolved_canopy_members(canopies, components, stage)
        if not unresolved.isEmpty():
            prefix_canopies = _prefix_filter_canopies(
                unresolved, texts, settings, stage
            )
            block_pairs = _remaining_block_pairs(
                prefix_canopies, texts, settings, stage
            )
            components = connected_components(
                components.union(_links(block_pairs, hasher)), stage
            )
        rows = sketches.groupBy(*ROW_KEY, "n_shingles").agg(
            F.count("*").alias("n_repeats")
        )
        labeled_rows = materialize_for_session(
            _with_component_labels(rows, components), "components"
        )
    return corpus.result(
        corpus.beside(labeled_rows),
        "n_shingles",
        component_id=F.col("label"),
        kept=F.col("doc_id").eqNullSafe(F.col("label")),
        n_repeats=F.col("n_repeats"),
    )


def select_representatives(clustered: DataFrame) -> DataFrame:
    """Return the `kept` rows from `find_near_duplicates`, with one arbitrary row per id and text.

    Only rows with duplicates are shuffled again.
    """
    representatives = clustered.where("kept")
    deduplicated = representatives.where("n_repeats > 1").dropDuplicates(
        ["doc_id", "text"]
    )
    return representatives.where("n_repeats = 1").union(deduplicated)


def _compute_sketches(
    hasher: MinHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = compute_shingle_sets(
            batch["text"], hasher.settings.shingle_words
        )
        yield pa.record_batch(
            {name: batch[name] for name in ROW_KEY}
            | {
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_key": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": list(hasher.band_keys(hasher.signatures(shingle_sets))),
            }
        )


def _split_exact_duplicates(
    sketches: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return edges from exact duplicates to their representative, and representative sketches.

    The representative of a shingle set is the document with the smallest id.
    """
    comparable = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    first_sketch = F.min(F.struct(*ROW_KEY, "n_shingles", "buckets")).alias("first")
    representatives = stage(
        comparable.groupBy("set_key")
        .agg(first_sketch, F.count("*").alias("holders"))
        .select("set_key", "holders", "first.*")
    )
    duplicate_sets = representatives.where("holders > 1").select(
        "set_key", F.col("doc_id").alias("parent")
    )
    edges = comparable.join(duplicate_sets, "set_key").select(
        F.col("doc_id").alias("node"), "parent"
    )
    return edges, representatives


def _assign_canopies(
    representatives: DataFrame, settings: MinHashSettings, stage: Stage
) -> DataFrame:
    """Return one row per canopy member, with the canopy's `leader` and its number of `blocks`."""
    doc_buckets = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = stage(
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .where("leader < last")
    )
    members = stage(
        doc_buckets.join(shared_buckets, "bucket")
        .select("leader", "doc_id")
        .distinct()
        .join(representatives.select(*ROW_KEY, "n_shingles"), "doc_id")
    )
    num_blocks = _blocks(_task_weight(settings), settings).alias("blocks")
    block_counts = stage(members.groupBy("leader").agg(num_blocks))
    return stage(members.join(block_counts, "leader"))


def _task_weight(settings: MinHashSettings) -> Column:
    """Sum the members' task load, capping each at one block because texts are never split."""
    load = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
    return F.sum(F.least(load, F.lit(settings.block_shingles)))


def _blocks(weight: Column, settings: MinHashSettings) -> Column:
    return F.ceil(weight / settings.block_shingles)


def _random_block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("leader", *ROW_KEY), num_blocks)


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add `label`, the smallest document id known to be in the row's component."""
    joined = rows.join(components, F.col("doc_id") == F.col("node"), "left")
    return joined.select(*rows.columns, F.coalesce("parent", "doc_id").alias("label"))


def _initial_block_pairs(canopies: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair block 0 with every other block, which covers all pairs in canopies of up to two blocks.

    The second pass resolves larger canopies anyway, so each text is compared in at most
    `_MAX_LARGE_CANOPY_VISITS` of them.
    """
    canopy_rank = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("leader"))
    large_canopies = canopies.where("blocks > 2").withColumn("visit", canopy_rank)
    capped_canopies = large_canopies.where(
        F.col("visit") <= _MAX_LARGE_CANOPY_VISITS
    ).drop("visit")
    members = (
        canopies.where("blocks <= 2").union(capped_canopies).join(texts, list(ROW_KEY))
    )
    block_id = _random_block_id(F.col("blocks"))
    all_pair_ids = F.sequence(F.lit(1), F.greatest(F.col("blocks") - 1, F.lit(1)))
    pair_id = F.explode(
        F.when(block_id == 0, all_pair_ids).otherwise(F.array(block_id))
    )
    return members.select(
        "leader", pair_id.alias("tile"), F.col("doc_id").alias("label"), "text"
    )


def _unresolved_canopy_members(
    canopies: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Return the members, with their `label`, of large canopies that span multiple components."""
    members = stage(_with_component_labels(canopies.where("blocks > 2"), components))
    unresolved = (
        members.groupBy("leader")
        .agg(_has_multiple_labels().alias("divided"))
        .where("divided")
    )
    return stage(
        members.join(stage(unresolved), "leader", "left_semi")
        .drop("leader", "blocks")
        .distinct()
    )


def _has_multiple_labels() -> Column:
    return F.min("label") < F.max("label")


def _prefix_filter_canopies(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings, stage: Stage
) -> DataFrame:
    """Use prefix filtering to build canopies covering every matching pair with different labels.

    With shingles globally ordered from rarest to most frequent, a pair's overlap cannot exceed the
    length of either set's suffix starting at their first shared shingle. That shingle must
    therefore fall in a prefix of both sets, and the larger the other set, the shorter the prefix.
    Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008).
    """
    min_percent = settings.min_percent
    set_size = F.col("n_shingles")
    shingles = stage(
        texts.join(members, list(ROW_KEY)).mapInArrow(
            partial(_shingle_batches, settings), _SHINGLES_SCHEMA
        )
    ).select(*members.columns, F.explode("shingles").alias("shingle"))
    shingle_counts = stage(shingles.groupBy("shingle").count().where("count > 1"))
    frequency_window = Window.partitionBy(*ROW_KEY).orderBy(F.desc("count"), "shingle")
    max_match_size = (
        F.floor((100 + min_percent) * F.col("remaining") / min_percent) - set_size
    )
    prefixes = stage(
        shingles.join(shingle_counts, "shingle")
        .withColumn("remaining", F.row_number().over(frequency_window))
        .where(100 * F.col("remaining") >= min_percent * set_size)
        .select(*members.columns, "shingle", max_match_size.alias("largest_partner"))
    )
    buckets = stage(
        prefixes.groupBy("shingle")
        .agg(
            F.min("doc_id").alias("leader"),
            F.min(set_size).alias("smallest_set"),
            F.max("largest_partner").alias("largest_set"),
            _has_multiple_labels().alias("divided"),
        )
        .where("divided AND smallest_set <= largest_set")
    )
    return stage(
        prefixes.join(buckets, "shingle")
        .where("smallest_set <= largest_partner AND n_shingles <= largest_set")
        .select("leader", *members.columns)
        .distinct()
    )


def _shingle_batches(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in compute_shingle_sets(batch["text"], settings.shingle_words)
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(shingle_sets)
        )


def _remaining_block_pairs(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings, stage: Stage
) -> DataFrame:
    """Build block pairs covering every text pair that could still merge two components of a canopy.

    Blocks of the canopy's largest component are numbered last and are not compared with each other.
    """
    block_layout = stage(
        members.groupBy("leader", "label")
        .agg(_task_weight(settings).alias("weight"))
        .groupBy("leader")
        .agg(
            F.max_by("label", F.struct("weight", "label")).alias("largest"),
            _blocks(F.max("weight"), settings).alias("settled_blocks"),
            _blocks(F.sum("weight") - F.max("weight"), settings).alias("open_blocks"),
        )
        .where("open_blocks > 0")
    )
    num_other_blocks = F.col("open_blocks")
    num_largest_blocks = F.col("settled_blocks")
    in_largest_component = F.col("label") == F.col("largest")
    block_id = F.when(
        in_largest_component, num_other_blocks + _random_block_id(num_largest_blocks)
    ).otherwise(_random_block_id(num_other_blocks))
    num_partners = F.when(in_largest_component, num_other_blocks).otherwise(
        num_other_blocks + num_largest_blocks
    )
    pair_id = F.shiftleft(F.least(block_id, "partner"), 32) + F.greatest(
        block_id, "partner"
    )
    return (
        members.join(block_layout, "leader")
        .join(texts, list(ROW_KEY))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select("leader", pair_id.alias("tile"), "label", "text")
    )


def _links(block_pairs: DataFrame, hasher: MinHasher) -> DataFrame:
    def build_spanning_forest(block_pair: pa.Table) -> pa.Table:
        labels = block_pair["label"].to_numpy()
        shingle_sets = [
            shingles
            for batch in split_batches(block_pair.to_batches())
            for shingles in compute_shingle_sets(
                batch["text"], hasher.settings.shingle_words
            )
        ]
        merged = hasher.merge_labels(shingle_sets, labels)
        return pa.table(
            {"node": labels[merged < labels], "parent": merged[merged < labels]}
        )

    return block_pairs.groupBy("leader", "tile").applyInArrow(
        build_spanning_forest, "node long, parent long"
    )
