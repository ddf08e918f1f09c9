"""Queries that run each operator on a data directory's full tables and return a compact report."""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipmeter.llm.corpus import AliasedTable
from tipmeter.llm.decontamination import find_benchmark_leaks
from tipmeter.llm.examples import sample_labelled_examples
from tipmeter.llm.lexical_search import search
from tipmeter.llm.license_scan import scan_licenses
from tipmeter.llm.line_dedup import dedup_lines
from tipmeter.llm.minhash import MinHashSettings
from tipmeter.llm.mixing import mix_to_targets
from tipmeter.llm.near_dedup import find_near_duplicates
from tipmeter.llm.packing import ID_TYPE, pack_sequences
from tipmeter.llm.postings import build_index
from tipmeter.llm.quality import QUALITY_METRICS, apply_quality_rules
from tipmeter.llm.secret_scan import KNOWN_KINDS, scan_secrets
from tipmeter.llm.sharding import shuffle_into_shards
from tipmeter.llm.staging import materialize_for_session
from tipmeter.llm.suffix_dedup import remove_repeated_passages
from tipmeter.llm.toxicity import fit_toxicity_model, score_toxicity
from tipmeter.llm.vector_codes import compress_vectors
from tipmeter.operators.joins import join_lookup

SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7
MAX_DOMAIN_EXAMPLES = 20_000

# Target token shares for high-quality text in each language and low-quality text in any language.
LOW_QUALITY = "low_quality"
DOMAIN_TARGETS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.14, LOW_QUALITY: 0.02}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Resample to `DOMAIN_TARGETS`, learning the domains from documents with a `quality` label."""
    aliased = AliasedTable(documents)
    languages_df = aliased.rows.select(
        aliased.given("doc_id").alias("doc_id"), aliased.given("lang").alias("lang")
    ).distinct()
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    quality_df = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    domains_df = languages_df.join(quality_df, "doc_id").select(
        "doc_id", domain.alias("label")
    )
    examples_df = sample_labelled_examples(documents, domains_df, MAX_DOMAIN_EXAMPLES)
    return mix_to_targets(
        documents, examples_df.withColumnRenamed("label", "domain"), DOMAIN_TARGETS
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count in the mixture."""
    mixed_df = mix_domains(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    posterior_columns = [
        F.coalesce(F.try_element_at("posteriors", F.lit(domain)), F.lit(0.0)).alias(
            f"p_{domain}"
        )
        for domain in DOMAIN_TARGETS
    ]
    return mixed_df.select("doc_id", "n_tokens", *posterior_columns, "rate", "copies")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, and its best-aligned match.

    Ties are broken by smallest `item_id`, then by earliest position.
    """
    leaks_df = find_benchmark_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    best_match = F.get(
        F.filter("leaks", lambda leak: leak["score"] == F.col("leak_score")), 0
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        F.col("leak_score").alias("score"),
        F.size(F.array_distinct("leaks.item_id")).cast("long").alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "start_word", "end_word")
        ),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    return dedup_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("clean_text", 256).alias("kept_sha256")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and a score of how restrictive they are."""
    return scan_licenses(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        *(F.array_join(name, ",").alias(name) for name in ("base_labels", "labels")),
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of known-kind spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return scan_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*KNOWN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, with shards balanced by row count."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate bytes and a hash of the remaining bytes."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a third of the labels held out."""
    documents = table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    model = fit_toxicity_model(
        documents, table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed boilerplate counts and filter decision."""
    return apply_quality_rules(table(spark, data_dir, "documents")).select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on four-word shingles."""
    clusters_df = find_near_duplicates(
        table(spark, data_dir, "documents"), MinHashSettings(shingle_words=4)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's code and error, its label's total error and a codebook hash."""
    compressed = compress_vectors(table(spark, data_dir, "embeddings"))
    # Wrap the label in a struct to make the join key null-safe.
    codes_df = compressed.rows.where("code IS NOT NULL").select(
        "vec_id", "code", "error", F.struct("label").alias("group")
    )
    codes_df = materialize_for_session(codes_df, "coded-vectors")
    label_errors_df = codes_df.groupBy("group").agg(F.sum("error").alias("label_error"))
    serialized_codebooks = ",".join(map(str, compressed.codebooks.ravel().tolist()))
    return join_lookup(
        codes_df, materialize_for_session(label_errors_df, "label-errors"), ["group"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    index = build_index(table(spark, data_dir, "documents"))
    return search(index, table(spark, data_dir, "benchmark"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its ids.

    `tokenizer_dir` is a local directory and defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).absolute()
    sequences_df = pack_sequences(
        table(spark, data_dir, "documents"), f"file:{tokenizer_path}"
    )
    bytes_per_id = ID_TYPE.itemsize
    piece_ids = F.substring(
        "ids", F.col("offset") * bytes_per_id + 1, F.col("length") * bytes_per_id
    )
    return sequences_df.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
