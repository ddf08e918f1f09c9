"""Read GeoJSON feature collections in parallel by splitting on lines or, failing that, braces."""

import json
import re

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tipmeter import schemas
from tipmeter.errors import InputError
from tipmeter.operators.running_totals import with_running_totals
from tipmeter.runtime.scratch import materialize
from tipmeter.sources.conform import require_input

# Size limits for the envelope: the lines around the features (collection type, name, etc.).
_MAX_ENVELOPE_LINES = 100
_MAX_ENVELOPE_LINE_CHARS = 10_000

# Features are nested two levels deep: inside the collection object and its `features` array.
_FEATURE_DEPTH = 2

_FEATURES_START_PATTERN = re.compile(r'"features"\s*:\s*\[\s*\Z')
_WHITESPACE = " \t\r\n"
_SEPARATORS = f",{_WHITESPACE}"
_POSITION_COLUMNS = ["file_path", "file_block_start", "order"]


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature collection as one row per feature, like `read_shape_table`.

    `feature_pos` comes from the feature's member of that name, and defaults to the feature's
    zero-based index in the collection. A malformed feature affects only its own row.

    Indented files and files with one feature per line (as written by GDAL) are split by line
    rather than by bracket matching, and are read by multiple tasks. A truncated or corrupt feature
    yields a row of nulls while the others still load. A corrupt line containing several features
    yields a single such row.

    Minified or unindented collections are split on braces instead. A corrupt feature then yields
    a row of nulls as long as its quotes and brackets are balanced. Otherwise the read fails, as it
    does for any truncated file. Parsing falls back to one task per file only for a folder of
    several collections, or for a minified or unindented file whose `features` array does not start
    and end with an object.
    """
    require_input(spark, path)
    feature = F.from_json("text", schemas.ZONE_SHAPES).alias("feature")
    parsed_df = _features(spark, path).select("place", feature)
    position = F.coalesce("feature.feature_pos", "place").alias("feature_pos")
    return parsed_df.select(position, "feature.properties", "feature.geometry")


def _features(spark: SparkSession, path: str) -> DataFrame:
    """Return each feature's `text` and index (`place`), using the first split method that works."""
    lines_df = (
        None
        if _is_minified(spark, path)
        else _extract_feature_lines(_read_lines(spark, path))
    )
    entries_df = None if lines_df is None else _parse_entries(lines_df)
    if entries_df is not None and not _has_unbalanced_entry(entries_df):
        return _explode_numbered_features(entries_df)
    if (
        lines_df := _extract_feature_lines(_split_lines_on_braces(spark, path))
    ) is not None:
        return _explode_numbered_features(_parse_entries(lines_df))
    if (features_df := _read_whole_file_features(spark, path)) is not None:
        return features_df
    if entries_df is None:
        raise InputError(f"{path} is not a GeoJSON feature collection")
    return _explode_numbered_features(entries_df)


def _is_minified(spark: SparkSession, path: str) -> bool:
    """Check whether many consecutive objects share a line, which may be too long for one task."""
    newline_flags_df = spark.read.text(path, lineSep="{").select(
        F.col("value").contains("\n")
    )
    sample = newline_flags_df.take(2 * _MAX_ENVELOPE_LINES)[_MAX_ENVELOPE_LINES:]
    return len(sample) == _MAX_ENVELOPE_LINES and not any(
        has_newline for (has_newline,) in sample
    )


def _select_text_with_position(records_df: DataFrame, text: Column) -> DataFrame:
    """Select `text` from a file's records, along with columns giving its position in the file."""
    split_columns = (
        F.col("_metadata")[name].alias(name) for name in _POSITION_COLUMNS[:-1]
    )
    text_df = records_df.select(*split_columns, text.alias("text"))
    return text_df.withColumn("order", F.monotonically_increasing_id())


def _materialize_content_lines(lines_df: DataFrame) -> DataFrame:
    return materialize(
        lines_df.where(F.btrim("text", F.lit(_SEPARATORS)) != ""), "geojson-lines"
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's `text` and position, skipping lines that contain only separators."""
    return _materialize_content_lines(
        _select_text_with_position(spark.read.text(path), F.col("value"))
    )


def _split_lines_on_braces(spark: SparkSession, path: str) -> DataFrame:
    """Split the file into one line per feature, returning no rows if it is unbalanced.

    The text is split into chunks before every opening brace and after every closing brace. A
    running count of quotes identifies the chunks that start inside a string, and a running count
    of brackets outside strings gives each chunk's nesting depth.
    """
    chunk = F.explode(F.split(F.concat(F.lit("{"), "value"), r"(?<=\})"))
    segments = F.split(F.regexp_replace("text", r"\\.", ""), '"')
    chunks_df = _select_text_with_position(spark.read.text(path, lineSep="{"), chunk)
    chunks_df = _with_cumulative_counts(
        chunks_df, pieces=F.lit(1), quotes=F.size(segments) - 1
    )

    unquoted_segments = F.filter(
        segments, lambda _, i: (F.col("quotes_before") + i) % 2 == 0
    )
    unquoted_text = F.array_join(unquoted_segments, "")
    open_count, close_count = (
        F.regexp_count(unquoted_text, F.lit(pattern))
        for pattern in (r"[{\[]", r"[}\]]")
    )
    # Skip the first chunk, which holds the text before the first brace.
    chunks_df = _with_cumulative_counts(
        chunks_df.where("pieces_before > 0"), depth=open_count - close_count
    )

    starts_line = (F.col("depth_before") == _FEATURE_DEPTH) & (
        F.col("quotes_before") % 2 == 0
    )
    balanced_df = chunks_df.where("depth_total = 0 AND quotes_total % 2 = 0")
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct(*_POSITION_COLUMNS[1:], "text"))
    )
    lines_df = (
        _with_cumulative_counts(balanced_df, breaks=starts_line.cast("int"))
        .groupBy("file_path", "breaks_so_far")
        .agg(sorted_chunks.alias("pieces"))
    )
    start_position = (
        F.col("pieces")[0][name].alias(name) for name in _POSITION_COLUMNS[1:]
    )
    text = F.btrim(F.array_join("pieces.text", ""), F.lit(_WHITESPACE))
    return _materialize_content_lines(
        lines_df.select("file_path", *start_position, text.alias("text"))
    )


def _with_cumulative_counts(df: DataFrame, **counts: Column) -> DataFrame:
    """Add per-file running totals of each count, plus `<name>_before` excluding the current row."""
    materialized_df = materialize(df.withColumns(counts), "geojson-pieces")
    totals_df = with_running_totals(
        materialized_df, _POSITION_COLUMNS[:1], _POSITION_COLUMNS[1:], list(counts)
    )
    prior_totals = {
        f"{name}_before": F.col(f"{name}_so_far") - F.col(name) for name in counts
    }
    return totals_df.withColumns(prior_totals)


def _extract_feature_lines(lines_df: DataFrame) -> DataFrame | None:
    """Return the lines inside the `features` array, or None unless its brackets are on other lines.

    The `starts` column flags lines that begin a feature: those indented no deeper than the first
    feature line and not starting with a closing bracket.
    """
    truncated_df = lines_df.withColumn(
        "text", F.left("text", F.lit(_MAX_ENVELOPE_LINE_CHARS))
    )
    head = truncated_df.orderBy(*_POSITION_COLUMNS).take(_MAX_ENVELOPE_LINES)
    tail = truncated_df.orderBy(*_POSITION_COLUMNS, ascending=False).take(
        _MAX_ENVELOPE_LINES
    )[::-1]
    start_index = next(
        (
            n
            for n in range(1, len(head))
            if _FEATURES_START_PATTERN.search(_concat_lines(head[:n]))
        ),
        None,
    )
    if start_index is None or head[0].file_path != tail[-1].file_path:
        return None
    opening_lines = head[:start_index]
    first_line = head[start_index]
    closing_line = next(
        (
            line
            for n, line in enumerate(tail)
            if _is_collection_envelope(opening_lines + tail[n:])
        ),
        None,
    )
    if closing_line is None:
        return None
    indent = len(first_line.text) - len(first_line.text.lstrip())
    starts_feature = F.col("text").rlike(rf"^\s{{0,{indent}}}[^\s}}\]]").cast("int")
    in_array = (F.struct(*_POSITION_COLUMNS) >= _get_line_position(first_line)) & (
        F.struct(*_POSITION_COLUMNS) < _get_line_position(closing_line)
    )
    return lines_df.where(in_array).withColumn("starts", starts_feature)


def _concat_lines(lines: list[Row]) -> str:
    return "\n".join(line.text for line in lines)


def _is_collection_envelope(lines: list[Row]) -> bool:
    """Check whether the lines parse as a collection with an empty `features` array."""
    try:
        collection = json.loads(_concat_lines(lines))
    except ValueError:
        return False
    return isinstance(collection, dict) and collection.get("features") == []


def _get_line_position(line: Row) -> Column:
    offsets = (
        F.lit(line[name]).cast("long").alias(name) for name in _POSITION_COLUMNS[1:]
    )
    return F.struct(F.lit(line.file_path).alias("file_path"), *offsets)


def _parse_entries(lines_df: DataFrame) -> DataFrame:
    """Group lines into entries, one per `starts` line, and parse each into a `features` array.

    If an entry fails to parse, `features` is null and `broken` holds its raw text.
    """
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(*_POSITION_COLUMNS[1:], "text"))
    )["text"]
    text = F.btrim(F.array_join(sorted_lines, "\n"), F.lit(_SEPARATORS))
    json_array = F.concat(F.lit("["), "text", F.lit("]"))
    entries_df = (
        with_running_totals(
            lines_df, _POSITION_COLUMNS[:1], _POSITION_COLUMNS[1:], ["starts"]
        )
        .groupBy("file_path", F.col("starts_so_far").alias("entry"))
        .agg(text.alias("text"))
        .withColumn("features", F.from_json(json_array, "array<string>"))
        .withColumn("broken", F.when(F.isnull("features"), F.col("text")))
        .drop("text")
    )
    return materialize(entries_df, "geojson-entries")


def _has_unbalanced_entry(entries_df: DataFrame) -> bool:
    """Check whether any unparsed entry has more closing than opening braces.

    This happens when an unindented feature is split across entries.
    """
    open_count, close_count = (
        F.regexp_count("broken", F.lit(f"[{brace}]")) for brace in "{}"
    )
    return not entries_df.where(close_count > open_count).isEmpty()


def _explode_numbered_features(entries_df: DataFrame) -> DataFrame:
    features = F.coalesce("features", F.array(F.lit(None).cast("string")))
    features_df = entries_df.select("file_path", "entry", features.alias("features"))
    features_df = features_df.withColumn("size", F.size("features"))
    return (
        with_running_totals(features_df, ["file_path"], ["entry"], ["size"])
        .select("size_so_far", "size", F.posexplode("features").alias("within", "text"))
        .withColumn("place", F.col("size_so_far") - F.col("size") + F.col("within"))
    )


def _read_whole_file_features(spark: SparkSession, path: str) -> DataFrame | None:
    """Read features by parsing each file as one JSON document, or return None if that fails."""
    collections_df = spark.read.json(path, "features array<string>", multiLine=True)
    collections_df = materialize(collections_df, "geojson-collections")
    if (
        collections_df.isEmpty()
        or not collections_df.where(F.isnull("features")).isEmpty()
    ):
        return None
    return collections_df.select(
        F.posexplode("features").alias("place", "text")
    ).repartition("place")
