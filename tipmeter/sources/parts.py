"""Read Parquet tables whose part files may have different schemas.

Spark infers a table's schema from one part file and returns nulls for columns missing from the
others. Here, the executors read every footer, and each layout (physical schema) is scanned
separately. This allows drifted types to be cast and ensures missing columns are detected.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipmeter.errors import InputError
from tipmeter.operators.reshape import union_all
from tipmeter.runtime import filesystem
from tipmeter.runtime.concurrency import map_concurrently
from tipmeter.runtime.scratch import work_folder
from tipmeter.sources.conform import conform_to_schema, require_columns, require_input
from tipmeter.sources.footers import read_footers

# Each layout adds a branch to the query plan, so tables that exceed this limit are rejected.
MAX_LAYOUTS = 1000


class PartLayout(NamedTuple):
    """A group of part files with the same schema: the first file's path and a scan of the group."""

    example: str
    scan: DataFrame


class PartInventory(NamedTuple):
    """The output of `read_footers` and a `PartLayout` for each distinct `layout` in it."""

    footers: DataFrame
    layouts: dict[str, PartLayout]


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read an input Parquet table with the declared schema, casting drifted types."""
    require_input(spark, path)
    return read_parts(spark, [path], schema, optional)


def read_parts(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read one or more files or folders into a single DataFrame with the declared schema."""
    scans = scan_validated_layouts(
        spark, paths, [name for name in schema.names if name not in optional]
    )
    return union_all(
        conform_to_schema(scan_df, schema, paths[0], optional) for scan_df in scans
    )


def scan_validated_layouts(
    spark: SparkSession, paths: Sequence[str], required: Sequence[str]
) -> list[DataFrame]:
    """Return one scan per layout. Fails before reading rows if a part lacks a required column."""
    if len(paths) == 1 and filesystem.is_file(spark, paths[0]):
        layouts = [PartLayout(paths[0], spark.read.parquet(_escape_glob(paths[0])))]
    else:
        with open_parts(spark, paths) as inventory:
            layouts = list(inventory.layouts.values())
    if not layouts:
        raise InputError(f"Input {paths[0]} has no Parquet parts")
    for sample_path, scan_df in layouts:
        require_columns(scan_df.columns, required, sample_path)
    return [layout.scan for layout in layouts]


@contextmanager
def open_parts(
    spark: SparkSession, paths: Sequence[str], nested: bool = False
) -> Iterator[PartInventory]:
    """Group the part files under `paths` by layout.

    The number of Spark jobs is independent of the number of part files. With `nested`, subfolders
    are searched recursively instead of being treated as partitions. The footers table is only
    valid inside the `with` block; the scans remain valid after it exits.

    The most common layout is scanned through the given paths, so only part files with other
    layouts are listed individually.
    """
    roots = list(map(_escape_glob, paths))
    options = {"recursiveFileLookup": nested}
    if len(paths) == 1 and not nested and not filesystem.is_file(spark, paths[0]):
        options["basePath"] = paths[0]
    with work_folder(spark, "footers") as folder:
        footers = read_footers(spark.read.load(roots, "binaryFile", **options), folder)
        sample_paths = _get_sample_path_per_layout(footers)
        drifted_parts = _parts_by_layout(footers, list(sample_paths)[1:])

        def scan_layout(layout: str) -> PartLayout:
            file_schema = spark.read.parquet(_escape_glob(sample_paths[layout])).schema
            reader = spark.read.schema(file_schema).options(**options)
            if layout in drifted_parts:
                scan_df = reader.parquet(
                    *(_escape_glob(unquote(part)) for part in drifted_parts[layout])
                )
            elif excluded_parts := [
                part for parts in drifted_parts.values() for part in parts
            ]:
                scan_df = reader.parquet(*roots).where(
                    ~F.col("_metadata.file_path").isin(excluded_parts)
                )
            else:
                scan_df = reader.parquet(*roots)
            return PartLayout(sample_paths[layout], scan_df)

        yield PartInventory(footers, map_concurrently(spark, scan_layout, sample_paths))


def _get_sample_path_per_layout(footers: DataFrame) -> dict[str, str]:
    """Map each layout to the path of its first part file, most common layout first."""
    layouts = (
        footers.groupBy("layout")
        .agg(F.count("*").alias("parts"), F.min("part").alias("example"))
        .orderBy(F.desc("parts"), "example")
        .take(MAX_LAYOUTS + 1)
    )
    if len(layouts) > MAX_LAYOUTS:
        raise InputError(
            f"The parts beside {layouts[0].example} have over {MAX_LAYOUTS} layouts"
        )
    return {row.layout: unquote(row.example) for row in layouts}


def _parts_by_layout(footers: DataFrame, layouts: list[str]) -> dict[str, list[str]]:
    if not layouts:
        return {}
    matching_df = footers.where(F.col("layout").isin(layouts))
    return dict(
        matching_df.groupBy("layout")
        .agg(F.sort_array(F.collect_list("part")))
        .collect()
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
