"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipmeter.llm.corpus import ROW_KEY, Corpus

# A single task merges the top rows of every partition, so the partition count must be bounded.
_MAX_SAMPLING_TASKS = 1024


def sample_labelled_examples(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int, seed: int = 42
) -> DataFrame:
    """Return `text` and `label` for up to `max_examples` documents, sampled by id hash.

    `labels_df` has `doc_id` and `label` columns. Only the sampled ids are broadcast, so the other
    texts are not shuffled. Duplicate ids yield one example, and null ids and labels are dropped.
    """
    corpus_df = Corpus(documents_df).rows.select(*ROW_KEY, "text")
    sampled_labels_df = (
        labels_df.select(F.col("doc_id").cast("long"), "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(corpus_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .coalesce(_MAX_SAMPLING_TASKS)
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        corpus_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max_by("text", "text_key").alias("text"))
        .select("text", "label")
    )
