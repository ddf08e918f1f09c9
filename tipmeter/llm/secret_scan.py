"""Secret detection using known credential patterns and statistical randomness tests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipmeter.llm.corpus import ROW_KEY, Corpus
from tipmeter.llm.expressions import let
from tipmeter.llm.randomness import (
    ALPHABETS,
    detect_encoding,
    with_patterned_flag,
    with_randomness_tests,
)
from tipmeter.llm.staging import materialize_for_session, staging

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6

# Regex for each span kind. The order breaks ties between spans with the same start offset.
PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "random": "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}",
}
KNOWN_KINDS = ("assign", "access", "hex")

_ALPHABET_RUN_PATTERNS = {
    name: f"[\\Q{alphabet}\\E]{{20,}}" for name, alphabet in ALPHABETS.items()
}

_SPANS_SCHEMA = "array<struct<start:long,end:long,kind:string,p_value:double>>"


@dataclass(frozen=True)
class SecretSettings:
    """A token is considered random if it can encode `min_bits` and is not flagged as patterned."""

    min_bits: float = 80.0
    false_discovery_rate: float = 0.01


def scan_secrets(
    documents: DataFrame, settings: SecretSettings = SecretSettings()
) -> DataFrame:
    """Add a `secrets` column of suspected secret spans, sorted by `start` and then by kind.

    Each span has a `start` and exclusive `end` in code points, and a `kind` from `PATTERNS`. A span
    covers the full match, and spans of the same kind never overlap. Known kinds are reported
    without randomness testing. A `random` span is a token that the tests cannot distinguish from a
    generated key. It includes a `p_value`, and is omitted if a span of a known kind contains it.
    Null or empty texts have no spans, and null ids get no special handling. Duplicate rows are
    counted once in the tests.

    A token that matches no encoding, such as a path containing a key, is split into the maximal
    runs of each alphabet for testing. Overlapping random runs are merged into one span, which takes
    their maximum p-value.
    """
    corpus = Corpus(documents)
    with staging(documents.sparkSession, "secrets") as stage:
        matches = stage(_extract_matches(corpus.rows))
        tokens = matches.where("kind = 'random'")
        test_results = stage(
            with_randomness_tests(
                tokens.unionByName(_extract_alphabet_runs(tokens))
            ).drop("token")
        )
        random_spans = with_patterned_flag(
            test_results.where(F.col("bits") >= settings.min_bits),
            settings.false_discovery_rate,
        ).where("NOT patterned")
        known_spans = matches.where("kind != 'random'")
        spans = known_spans.unionByName(
            _merge_overlapping_spans(random_spans), allowMissingColumns=True
        )
        findings = materialize_for_session(_collect_spans(spans), "secret-spans")
    return corpus.result(
        corpus.beside(findings),
        secrets=F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)),
    )


def _explode_matches(text_col: str, patterns: dict[str, str]) -> Column:
    """Emit one row per match, with `advance` as the offset from the previous same-kind match's end."""

    def find_matches(kind: str) -> Column:
        def build_matches(tokens: Column) -> Column:
            gaps = F.when(F.size(tokens) > 0, F.split(text_col, patterns[kind]))
            return let(
                gaps,
                lambda bound_gaps: F.transform(
                    tokens, lambda t, i: to_struct(bound_gaps, t, i)
                ),
            )

        def to_struct(gaps: Column, token: Column, index: Column) -> Column:
            advance = (F.length(gaps[index]) + F.length(token)).alias("advance")
            return F.struct(
                F.lit(kind).alias("kind"),
                index.alias("number"),
                advance,
                token.alias("token"),
            )

        return let(
            F.regexp_extract_all(text_col, F.lit(patterns[kind]), 0), build_matches
        )

    return F.inline(F.concat(*map(find_matches, patterns)))


def _extract_matches(df: DataFrame) -> DataFrame:
    """Return one row per match, computing `end` as the running sum of gap and match lengths."""
    running_window = Window.partitionBy(*ROW_KEY, "kind").orderBy("number")
    assigned_value = F.regexp_extract("token", _ASSIGNMENT_PATTERN, 2)
    return (
        df.select(*ROW_KEY, _explode_matches("text", PATTERNS))
        .distinct()
        .withColumn("end", F.sum("advance").over(running_window))
        .where(
            (F.col("kind") != "assign")
            | (F.length(assigned_value) >= _MIN_ASSIGNED_CHARS)
        )
        .select(
            *ROW_KEY,
            "kind",
            (F.col("end") - F.length("token")).alias("start"),
            "end",
            "token",
        )
    )


def _extract_alphabet_runs(tokens: DataFrame) -> DataFrame:
    """Extract the distinct maximal runs of each alphabet from tokens that match no encoding."""
    running_window = Window.partitionBy(*ROW_KEY, "start", "kind").orderBy("number")
    start = (F.col("end") - F.length("token")).alias("start")
    return (
        tokens.where(detect_encoding("token").isNull())
        .select(*ROW_KEY, "start", _explode_matches("token", _ALPHABET_RUN_PATTERNS))
        .withColumn("end", F.col("start") + F.sum("advance").over(running_window))
        .select(*ROW_KEY, F.lit("random").alias("kind"), start, "end", "token")
        .distinct()
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each group of overlapping spans into a single span."""
    span_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", F.col("start") >= prev_max_end)
        .withColumn("group", F.count_if("apart").over(span_window))
        .groupBy(*ROW_KEY, "kind", "group")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("p_value").alias("p_value"),
        )
        .drop("group")
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each row's sorted spans, dropping random spans contained in a span of a known kind."""
    kind_order = F.array_position(F.lit(list(PATTERNS)), F.col("kind"))
    is_known = F.col("kind") != "random"
    max_known_end = F.max(F.when(is_known, F.col("end")).otherwise(0)).over(
        Window.partitionBy(*ROW_KEY).orderBy("start")
    )
    span = F.struct("start", "end", "kind", "p_value").alias("span")
    return (
        spans.withColumn("known_until", max_known_end)
        .where(is_known | (F.col("end") > F.col("known_until")))
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", kind_order, span)))[
                "span"
            ].alias("spans")
        )
    )
