"""Quality filtering: per-document text metrics and per-host boilerplate line removal."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.llm.corpus import ROW_KEY, Corpus
from tipmeter.llm.expressions import (
    let,
    total,
    with_computed_columns,
    remove_lines,
    split_words,
)
from tipmeter.llm.staging import Stage, materialize_for_session, staging

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5
_LINE_KEY = ["host", "line"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than `max_line_documents` of a host's documents,
    regardless of the host's size. Lines of up to `short_line_words` words often repeat by chance,
    so they have a higher threshold.

    A document is depleted if removing its boilerplate leaves fewer than `min_words` words, or less
    than `min_remaining_share` of its original words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 4
    short_line_words: int = 2
    max_short_line_documents: int = 50
    min_remaining_share: float = 0.25

    def depletes(self, removed_words: Column) -> Column:
        n_words = F.col("n_words")
        required_words = F.greatest(
            F.lit(self.min_words), self.min_remaining_share * n_words
        )
        return n_words - removed_words < required_words


def apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate, and flag the documents to keep.

    Adds the `QUALITY_METRICS` columns, `base_failed` (the original text is too short or too
    repetitive), `kept` (neither failed nor depleted), `n_removed_lines`, `n_removed_words` and
    `clean_text`.

    Near duplicates of an article make its content look like boilerplate, so one copy is exempt. If
    most documents containing a line would be depleted, the first of those keeps the line. A
    document that would still be depleted also keeps the lines whose first occurrence it contains.

    Lines are compared after lowercasing, collapsing whitespace and normalizing numbers. Documents
    are counted by distinct text, so exact duplicates do not turn their own lines into boilerplate
    and all get the same result. Ids only determine which text is first: the one with the smallest
    id, nulls last, among those that pass the base rules. Null hosts are treated as one host. Lines
    with no words are never removed. A null or empty text has no words and fails.
    """
    corpus = Corpus(documents, host=host)
    keyed_df = corpus.rows.withColumn("host", F.xxhash64("host")).withColumn(
        "text_key", F.xxhash64("text_key", "host")
    )
    with staging(documents.sparkSession, "quality") as stage:
        metrics_df = stage(_compute_document_metrics(keyed_df, thresholds))
        removals_df = _lines_to_remove(
            stage(_find_boilerplate_lines(metrics_df, thresholds, stage)),
            thresholds,
            stage,
        )
        results_df = materialize_for_session(
            metrics_df.drop("host", "lines")
            .unionByName(removals_df, allowMissingColumns=True)
            .groupBy(*ROW_KEY)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in (*QUALITY_METRICS, "base_failed", "removed")
                )
            ),
            "quality",
        )

    removed_words = F.coalesce(total(F.col("removed.line_words")), F.lit(0))
    return corpus.result(
        corpus.beside(results_df, keyed_df),
        *QUALITY_METRICS,
        "base_failed",
        kept=~F.col("base_failed") & ~thresholds.depletes(removed_words),
        n_removed_lines=F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
        n_removed_words=removed_words,
        clean_text=remove_lines(F.col("text"), F.col("removed.number")),
    )


def _find_boilerplate_lines(
    metrics_df: DataFrame, thresholds: QualityThresholds, stage: Stage
) -> DataFrame:
    """Return every occurrence of a boilerplate line, with its document frequency in `documents`.

    Counts are partially aggregated before each shuffle.
    """
    lines_df = metrics_df.select(
        *ROW_KEY, "host", "n_words", "base_failed", F.inline("lines")
    )
    is_short = F.col("line_words") <= thresholds.short_line_words
    max_documents = F.when(is_short, thresholds.max_short_line_documents).otherwise(
        thresholds.max_line_documents
    )
    frequent_lines_df = stage(
        lines_df.groupBy(*_LINE_KEY, "line_words")
        .agg(F.count_distinct("text_key").alias("documents"))
        .where(F.col("documents") > max_documents)
        .drop("line_words")
    )
    return lines_df.join(frequent_lines_df, _LINE_KEY)


def _lines_to_remove(
    boilerplate_df: DataFrame, thresholds: QualityThresholds, stage: Stage
) -> DataFrame:
    """Return each document's `removed` lines, after applying the first-occurrence exemptions."""
    line_fields = ("number", "line_words")
    boilerplate_words = total(F.collect_set(F.struct(*line_fields))["line_words"])
    valid_df = boilerplate_df.where("NOT base_failed")
    depletion_df = stage(
        valid_df.groupBy("text_key", "n_words").agg(
            thresholds.depletes(boilerplate_words).alias("depleted")
        )
    )
    sort_key = F.struct(F.isnull("doc_id"), *ROW_KEY)
    is_content = 2 * F.count_if("depleted") > F.col("documents")
    exemptions_df = stage(
        valid_df.groupBy(*_LINE_KEY, "documents", "text_key")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(depletion_df, "text_key")
        .groupBy(*_LINE_KEY, "documents")
        .agg(
            F.min(sort_key)["text_key"].alias("first"),
            F.when(
                is_content, F.min(F.when(F.col("depleted"), sort_key))["text_key"]
            ).alias("owner"),
        )
    )

    exemption_flags = (
        F.col("text_key").eqNullSafe(F.col(name)).alias(name)
        for name in ("owner", "first")
    )
    unowned_lines = F.filter("held", lambda line: ~line["owner"])
    non_first_lines = F.filter(unowned_lines, lambda line: ~line["first"])
    removed_lines = F.when(
        thresholds.depletes(total(unowned_lines["line_words"])), non_first_lines
    ).otherwise(unowned_lines)
    return (
        boilerplate_df.join(exemptions_df, _LINE_KEY, "left")
        .groupBy(*ROW_KEY, "n_words")
        .agg(F.collect_set(F.struct(*line_fields, *exemption_flags)).alias("held"))
        .select(*ROW_KEY, removed_lines.alias("removed"))
    )


def _compute_document_metrics(
    df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return a narrow row per document with its metrics and hashes of the `lines` with words."""

    def hash_line(line_words: Column, line_number: Column) -> Column:
        normalized = F.regexp_replace(
            F.lower(F.concat_ws(" ", line_words)), "[0-9]+", "0"
        )
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(normalized).alias("line"),
            F.size(line_words).alias("line_words"),
        )

    df = df.select(*ROW_KEY, "host", "text")
    for columns in (
        {"written": F.split("text", "\n")},
        {"by_line": F.transform("written", lambda line: split_words(line))},
        {
            "words": F.flatten("by_line"),
            "lines": F.filter(
                F.transform("by_line", hash_line), lambda line: line["line_words"] > 0
            ),
        },
        {"windows": _window_hashes(F.col("words"))},
    ):
        df = with_computed_columns(df, **columns)
    lines_with_words = F.transform(
        "lines.number", lambda line_number: F.col("written")[line_number]
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct(lines_with_words)),
        "n_repeat_words": _count_repeated_window_words(
            F.col("words"), F.col("windows")
        ),
    }
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    metric_columns = (
        metric.cast("long").alias(name) for name, metric in metrics.items()
    )
    return df.select(*ROW_KEY, "host", "lines", *metric_columns).withColumn(
        "base_failed", base_failed
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words by combining overlapping n-grams of doubling length."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    span = 1
    while span < _WINDOW_WORDS:
        shift = min(span, _WINDOW_WORDS - span)
        hashes = let(hashes, partial(_combine_shifted_hashes, shift))
        span = span + shift
    return hashes


def _combine_shifted_hashes(shift: int, hashes: Column) -> Column:
    count = F.greatest(F.size(hashes) - shift, F.lit(0))
    left_hashes = F.slice(hashes, 1, count)
    right_hashes = F.slice(hashes, 1 + shift, count)
    return F.zip_with(
        left_hashes, right_hashes, lambda left, right: F.xxhash64(left, right)
    )


def _count_repeated_window_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by repeated windows, comparing text only for duplicate hashes."""

    def make_window(key: Column, start: Column) -> Column:
        return F.struct(key.alias("key"), start.alias("start"))

    def make_text_window(start: Column) -> Column:
        window_words = (words[start + offset] for offset in range(_WINDOW_WORDS))
        return make_window(F.concat_ws(" ", *window_words), start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(_WINDOW_WORDS))

        return total(F.transform(starts, count_new_words))

    candidate_starts = _duplicate_window_starts(F.transform(hashes, make_window))
    repeated_starts = F.sort_array(
        _duplicate_window_starts(F.transform(candidate_starts, make_text_window))
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_distinct, 0).otherwise(let(repeated_starts, count_covered_words))


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the `start` of each window with a duplicate key, by comparing sorted neighbors."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)
            next_window = F.get(sorted_windows, index + 1)
            return (window["key"] == prev_window["key"]) | (
                window["key"] == next_window["key"]
            )

        return F.filter(sorted_windows, is_duplicate)["start"]

    return let(F.sort_array(windows), find_duplicate_starts)
