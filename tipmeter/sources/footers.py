"""Read the footer metadata of Parquet part files into a table, on the executors."""

import json
import logging
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.errors import InputError
from tipmeter.runtime.scratch import write_and_reload

logger = logging.getLogger(__name__)

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Footer read time is independent of file size, so the task count is based on cores, not bytes.
_TASKS_PER_CORE = 2

_FOOTER_SCHEMA = pa.schema(
    {"part": pa.string(), "layout": pa.string(), "row_count": pa.int64()}
)


def read_footers(listing_df: DataFrame, folder: str) -> DataFrame:
    """Return the `layout` and `row_count` of each `part` in a `binaryFile` listing.

    The result is materialized under `folder`. A layout is the part file's physical schema: a JSON
    list of its columns and their Parquet types. Only the footer of each file is fetched. If Arrow
    cannot open the filesystem, this falls back to Spark's reader, which fetches whole files and is
    limited to 2 GB per file. Raises `InputError` naming the file if it is not valid Parquet.
    """
    part_path = F.col("_metadata.file_path").alias("part")
    num_tasks = (
        _TASKS_PER_CORE * listing_df.sparkSession.sparkContext.defaultParallelism
    )
    footers_df = write_and_reload(
        _parse_footers(listing_df.select(part_path).coalesce(num_tasks)),
        f"{folder}/footers",
    )
    if failed_row := footers_df.where(F.col("layout").isNull()).first():
        logger.warning(
            "Arrow cannot open %s, so Spark reads the parts whole", failed_row.part
        )
        footers_df = write_and_reload(
            _parse_footers(listing_df.select(part_path, _extract_footer_bytes())),
            f"{folder}/reread",
        )
        if failed_row := footers_df.where(F.col("layout").isNull()).first():
            raise InputError(
                f"{unquote(failed_row.part)} is not a readable Parquet file"
            )
    return footers_df


def _extract_footer_bytes() -> Column:
    """Extract a file's trailing bytes: the footer, its little-endian length and the magic bytes."""
    length_bytes = F.concat(
        *(F.substring("content", offset, 1) for offset in (-5, -6, -7, -8))
    )
    size = F.least(
        F.conv(F.hex(length_bytes), 16, 10).cast("long") + 8, F.length("content")
    ).cast("int")
    return F.substring("content", -size, size).alias("footer")


def _parse_footers(parts_df: DataFrame) -> DataFrame:
    # Nested functions are serialized by value, so executors don't need this package installed.
    def fetch_metadata(
        uri: str, fs_cache: dict[str, tuple[FileSystem, str]]
    ) -> pq.FileMetaData:
        scheme, authority, path, *_ = urlsplit(uri)
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in fs_cache:
            fs_cache[root] = FileSystem.from_uri(root)
        filesystem, bucket = fs_cache[root]
        return pq.read_metadata(
            bucket.rstrip("/") + unquote(path), filesystem=filesystem
        )

    def describe_part(fs_cache: dict, part: str, footer: bytes | None = None) -> dict:
        try:
            metadata = (
                pq.read_metadata(pa.BufferReader(footer))
                if footer
                else fetch_metadata(part, fs_cache)
            )
        except (OSError, pa.ArrowException):
            return {"part": part}
        columns = [
            (col.path, col.physical_type, str(col.logical_type))
            for col in metadata.schema
        ]
        return {
            "part": part,
            "layout": json.dumps(sorted(columns)),
            "row_count": metadata.num_rows,
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = {}
        for batch in batches:
            rows = [describe_part(fs_cache, **row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, _FOOTER_SCHEMA)

    return parts_df.mapInArrow(
        parse_batches, "part string, layout string, row_count long"
    )
