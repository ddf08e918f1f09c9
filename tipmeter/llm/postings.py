"""Inverted index of a corpus, stored as a table of self-contained, size-bounded segments.

Each segment holds the posting lists of a few thousand documents. The postings of very common terms
are therefore spread across all segments, and building the index requires no shuffle.
"""

import re
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipmeter.llm.batches import coalesce_batches, find_run_starts, concat_text_bytes
from tipmeter.llm.corpus import Corpus
from tipmeter.runtime.scratch import create_scratch_folder

SEGMENT_BYTES = 8 * 1024 * 1024

# Terms are runs of ASCII digits, ASCII letters and non-ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTE_TABLE = np.array(
    [
        bytes([byte]).lower()[0] if re.match(_TERM_PATTERN, chr(byte)) else 0
        for byte in range(256)
    ],
    np.uint8,
)

# Documents are identified by their index in `doc_ids`, and `lengths` holds their term counts.
# `holders` is the document frequency of each entry in `terms`, which is also its number of entries
# in `postings` (document indices) and `frequencies` (term frequencies).
_SEGMENT_SCHEMA = (
    "n_documents long, n_terms long, doc_ids array<long>, lengths array<long>, "
    "terms array<binary>, holders array<long>, postings binary, frequencies binary"
)
POSTING_TYPE = np.dtype("<u4")

# Each row is a whole segment, so Parquet must check the row group size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "compression": "zstd",
}


def extract_terms(text: Column) -> Column:
    """Tokenize a text into index terms: UTF-8 bytes with only A-Z lowercased."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0).cast(
        "array<binary>"
    )


def build_index(
    documents: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build a full-text index in a new directory, which defaults to a scratch directory.

    Every row is indexed in full as a separate document, including duplicate rows and rows with
    duplicate or null ids. A null or empty text has no terms, and empty input produces an index with
    no segments. Each segment covers about `segment_bytes` of text, or a single longer text. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    path = path or f"{create_scratch_folder(spark, 'search-index')}/segments"
    texts_df = Corpus(documents).rows.select("doc_id", "text")
    segments_df = texts_df.mapInArrow(
        partial(_build_segments, segment_bytes), _SEGMENT_SCHEMA
    )
    segments_df.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(path)
    return open_index(spark, path)


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments written by `build_index`."""
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(path)


def _build_segments(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, size):
        batch = batch.sort_by("doc_id")
        terms, doc_lengths = _split(batch["text"])
        encoded_terms = terms.dictionary_encode()
        doc_indices = np.repeat(np.arange(len(batch)), doc_lengths)
        term_doc_pairs = np.sort(
            encoded_terms.indices.to_numpy().astype(np.int64) << 32 | doc_indices
        )
        run_starts = find_run_starts(term_doc_pairs)
        list_columns = {
            "doc_ids": batch["doc_id"],
            "lengths": doc_lengths,
            "terms": encoded_terms.dictionary,
            "holders": np.bincount(term_doc_pairs[run_starts] >> 32),
        }
        binary_columns = {
            "postings": term_doc_pairs[run_starts],
            "frequencies": np.diff(run_starts, append=len(term_doc_pairs)),
        }
        yield pa.record_batch(
            {
                "n_documents": [np.count_nonzero(doc_lengths)],
                "n_terms": [len(term_doc_pairs)],
            }
            | {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            | {
                name: [values.astype(POSTING_TYPE).tobytes()]
                for name, values in binary_columns.items()
            }
        )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning all terms in order and the term count of each text."""
    data, text_bounds = concat_text_bytes(texts, padding=0)
    data = np.insert(_TERM_BYTE_TABLE[data], text_bounds, 0)
    is_term_byte = data != 0
    term_bounds = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1])
    starts = term_bounds[::2]
    offsets = np.append(0, np.cumsum(term_bounds[1::2] - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[is_term_byte])]
    term_counts = np.diff(
        np.searchsorted(starts, text_bounds + np.arange(len(text_bounds)))
    )
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers), term_counts
