"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage consumes the output of the previous one. All stages preserve the input columns, and the
last also adds `shard` and `slot`. Every stage accepts an empty table. Extra columns are passed
through unchanged, unless they are named `shard` or `slot`.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipmeter.llm.decontamination import find_benchmark_leaks
from tipmeter.llm.mixing import resample_mixture
from tipmeter.llm.near_dedup import find_near_duplicates, select_representatives
from tipmeter.llm.quality import apply_quality_rules
from tipmeter.llm.queries import SHARDS, mix_domains, table
from tipmeter.llm.sharding import shuffle_into_shards, write_shards
from tipmeter.llm.staging import materialize_for_session, staging
from tipmeter.runtime.session import get_session

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts, and strip boilerplate.

    `n_chars` is recomputed from the cleaned text. Duplicate rows and rows with a null id are kept
    if their text passes the quality rules.
    """

    def filter_and_clean(df: DataFrame) -> DataFrame:
        passed_df = apply_quality_rules(df).where("kept")
        length = F.length("clean_text").cast("long")
        return passed_df.withColumns({"text": F.col("clean_text"), "n_chars": length})

    return _apply_preserving_schema(docs, filter_and_clean)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id.

    Texts without words and rows with a null id are not clustered, so only their exact duplicates
    are removed.
    """
    return _apply_preserving_schema(
        docs, lambda df: select_representatives(find_near_duplicates(df))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    benchmark = table(spark, sf_dir, "benchmark")
    return _apply_preserving_schema(
        docs, lambda df: find_benchmark_leaks(df, benchmark).where("NOT contaminated")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample and upsample domains to their target weights, dropping texts without words."""
    labels = table(spark, sf_dir, "labels")
    return _apply_preserving_schema(
        docs, lambda df: resample_mixture(mix_domains(df, labels))
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (`shard`, `slot`) to every row regardless of content, duplicates included."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage_fn) = STAGES
    with staging(spark, "corpus") as materialize:
        for _, stage_fn in filter_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return materialize_for_session(final_stage_fn(spark, docs, sf_dir), final_name)


def _apply_preserving_schema(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with extra columns aliased to avoid collisions, then restore the schema."""
    aliases = [
        name.lower() if name.lower() in _DOCUMENT_COLUMNS else f"further_{position}"
        for position, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("shards", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(get_session("tipmeter-corpus"), args.data), args.shards)


if __name__ == "__main__":
    main()
