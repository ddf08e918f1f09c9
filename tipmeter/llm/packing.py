"""Pack token ids into training sequences that each match the target source proportions.

Each source is a queue of its documents' token ids, with the documents in random order. Deficit
round-robin determines how many tokens each queue contributes to each window. Queues are never
collected: running totals give each document its position in its queue, the position maps it to
blocks of windows, and each block is packed independently. Texts and token ids are each shuffled
once.
"""

import math
import os
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipmeter.llm.batches import concat_ranges, coalesce_batches, concat_text_bytes
from tipmeter.llm.corpus import Corpus
from tipmeter.llm.round_robin import WeightedRoundRobin
from tipmeter.llm.shared import BroadcastValue
from tipmeter.llm.staging import materialize_for_session, staging
from tipmeter.llm.tokens import TextEncoder
from tipmeter.operators.joins import join_lookup
from tipmeter.operators.running_totals import with_running_totals
from tipmeter.runtime import filesystem

ID_TYPE = np.dtype("<u4")

_DOCUMENT_COLUMNS = ("doc_id", "source", "doc_tokens")
_TOKENS_SCHEMA = "doc_id long, source string, doc_tokens long, ids binary"
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, pieces array<struct<doc_id: long, "
    "source: string, doc_tokens: long, start: long, length: long, offset: long>>"
)


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    Sequences are `window` tokens long. `end_id` terminates each document and `pad_id` is the
    padding token. Each task tokenizes about `lot_bytes` of text, and windows are packed in blocks
    of `block_windows`.
    """

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    seed: int = 42
    lot_bytes: int = 32 * 1024 * 1024
    block_windows: int = 256

    def __post_init__(self):
        if min(self.window, self.lot_bytes, self.block_windows) < 1:
            raise ValueError("Windows, lots and blocks cannot be empty")


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    targets: Mapping[str, float] | None = None,
    settings: PackingSettings = PackingSettings(),
    source: str = "source",
) -> DataFrame:
    """Tokenize and pack all documents, splitting them where their source's share of a window ends.

    `targets` maps sources to their share of each window. Unlisted sources split the remainder in
    proportion to their token counts, so by default every window matches the corpus distribution.
    When a source is exhausted, its share is redistributed to the others. Unlisted sources too small
    for one token per window use a shared queue, so any number of sources can be packed.

    Returns one row per sequence: `sequence_id` (consecutive from 0), `n_tokens`, `ids` as
    little-endian 32-bit integers, and `pieces`. Each piece has its document's `doc_id`, `source`
    and `doc_tokens`, its `start` in the document, its `length` and its `offset` in the sequence.
    Only the last sequence can be partial. It is padded to the window size unless its length is a
    power of two.

    A null or empty text is encoded as just `end_id`, and a long text spans multiple sequences.
    Every row is packed, including duplicate rows and rows with duplicate or null ids. Null sources
    are treated as one source. Empty input produces no sequences, and other columns are ignored.
    The result does not depend on input partitioning.
    """
    spark, targets = documents.sparkSession, dict(targets or {})
    if (
        not all(share >= 0 for share in targets.values())
        or sum(targets.values()) > 1 + 1e-9
    ):
        raise ValueError("Target shares cannot be negative or add up to more than 1")
    tokenizer_json = filesystem.read_text(spark, tokenizer_file)
    stored_type = np.min_scalar_type(
        max(TextEncoder(tokenizer_json).largest_id, settings.end_id)
    )
    corpus_df = Corpus(documents, source=source).rows
    tokens_df = _tokenize_documents(
        corpus_df, BroadcastValue(spark, tokenizer_json), stored_type, settings
    )
    schedule, offsets_df = _assign_queues(tokens_df, targets, settings.window)
    packer = _SequencePacker(schedule, stored_type, settings)

    def pack_block(spans: pa.Table) -> pa.Table:
        return packer.fill(spans)

    return (
        join_lookup(tokens_df, offsets_df, ["lot", "source_key"], "inner")
        .select(
            *_DOCUMENT_COLUMNS,
            "ids",
            "queue",
            (F.col("before") + F.col("shift")).alias("position"),
        )
        .mapInArrow(
            packer.route,
            f"{_TOKENS_SCHEMA}, queue long, position long, start long, block long",
        )
        .groupBy("block")
        .applyInArrow(pack_block, _SEQUENCES_SCHEMA)
    )


def _tokenize_documents(
    df: DataFrame,
    tokenizer_json: BroadcastValue,
    stored_type: np.dtype,
    settings: PackingSettings,
) -> DataFrame:
    """Shuffle the documents into random partitions, tokenize them and materialize the result.

    `lot` is the partition id, and `before` is the document's token offset within that partition.
    """
    total_bytes = df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    shuffled_df = (
        df.withColumn("ticket", F.xxhash64(F.lit(settings.seed), "doc_id", "text_key"))
        .select("doc_id", F.col("source").cast("string"), "text", "ticket")
        .repartition(math.ceil(total_bytes / settings.lot_bytes), "ticket")
        .sortWithinPartitions("source", "ticket")
        .withColumn("lot", F.spark_partition_id())
    )
    encode = partial(_encode_batches, tokenizer_json, stored_type, settings)
    tokens_df = materialize_for_session(
        shuffled_df.mapInArrow(encode, f"{_TOKENS_SCHEMA}, lot int, before long"),
        "token-ids",
    )
    tokenizer_json.destroy()
    return tokens_df.withColumn("source_key", F.xxhash64("source"))


def _encode_batches(
    tokenizer_json: BroadcastValue,
    stored_type: np.dtype,
    settings: PackingSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, but by default the tokenizer starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = TextEncoder(tokenizer_json.load())
    token_offset = 0
    for batch in coalesce_batches(batches, settings.lot_bytes * 5 // 4):
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(
            ids.astype(stored_type, copy=False), bounds[1:], settings.end_id
        )
        bounds = bounds + np.arange(len(bounds))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "doc_tokens": np.diff(bounds),
                "ids": _to_binary_array(ids, bounds),
                "lot": batch["lot"],
                "before": token_offset + bounds[:-1],
            }
        )
        token_offset += len(ids)


def _assign_queues(
    tokens_df: DataFrame, targets: Mapping[str, float], window: int
) -> tuple[WeightedRoundRobin, DataFrame]:
    """Return the schedule and a lookup table of `queue` and `shift` per partition and source.

    Adding `shift` converts a partition offset to a queue position. Queue 0 is the shared queue.
    The sources in `targets` and at most `window` others get a dedicated queue.
    """
    with staging(tokens_df.sparkSession, "packing") as stage:
        counts_df = stage(
            tokens_df.groupBy("lot", "source_key", "source").agg(
                F.min("before").alias("before"), F.sum("doc_tokens").alias("tokens")
            )
        )
        total_tokens = counts_df.agg(F.sum("tokens")).first()[0] or 0
        dedicated_queues = sorted(
            counts_df.groupBy("source_key", "source")
            .agg(F.sum("tokens").alias("tokens"))
            .where(
                (F.col("tokens") >= total_tokens / window)
                | F.col("source").isin(list(targets))
            )
            .collect()
        )
        source_keys = F.lit([queue.source_key for queue in dedicated_queues]).cast(
            "array<long>"
        )
        queued_df = counts_df.withColumn(
            "queue", F.array_position(source_keys, F.col("source_key"))
        )
        cumulative_df = with_running_totals(
            queued_df, ["queue"], ["lot", "source_key"], ["tokens"]
        )
        shift = (F.col("tokens_so_far") - F.col("tokens") - F.col("before")).alias(
            "shift"
        )
        offsets_df = materialize_for_session(
            cumulative_df.select("lot", "source_key", "queue", shift), "queues"
        )

    sizes = [
        total_tokens - sum(queue.tokens for queue in dedicated_queues),
        *(queue.tokens for queue in dedicated_queues),
    ]
    unlisted_tokens = total_tokens - sum(
        queue.tokens for queue in dedicated_queues if queue.source in targets
    )
    weight_per_token = max(1 - sum(targets.values()), 0) / max(unlisted_tokens, 1)
    weights = [
        targets.get(queue.source, weight_per_token * queue.tokens)
        for queue in dedicated_queues
    ]
    return (
        WeightedRoundRobin(sizes, [weight_per_token * sizes[0], *weights]),
        offsets_df,
    )


@dataclass(frozen=True)
class _SequencePacker:
    """The map side (`route`) and reduce side (`fill`) of the token id shuffle."""

    schedule: WeightedRoundRobin
    stored_type: np.dtype
    settings: PackingSettings

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each document into one span per block of windows that it contributes tokens to."""
        block_tokens = self.settings.block_windows * self.settings.window
        blocks = range(math.ceil(self.schedule.total / block_tokens))

        @lru_cache(maxsize=1024)
        def get_queue_offsets(block: int) -> np.ndarray:
            return self.schedule.sent(np.array([block * block_tokens]))[0]

        def find_block(queue: int, position: int) -> int:
            return (
                bisect_right(
                    blocks, position, key=lambda block: get_queue_offsets(block)[queue]
                )
                - 1
            )

        for batch in batches:
            queues = batch["queue"].to_numpy()
            for queue in np.unique(queues).tolist():
                documents = batch.filter(queues == queue)
                starts = documents["position"].to_numpy()
                ends = starts + documents["doc_tokens"].to_numpy()
                first_block, last_block = find_block(queue, starts.min()), find_block(
                    queue, ends.max() - 1
                )
                block_bounds = np.array(
                    [
                        get_queue_offsets(block)[queue]
                        for block in range(first_block, last_block + 2)
                    ]
                )
                yield self._spans(documents, first_block, block_bounds)

    def _spans(
        self, documents: pa.RecordBatch, first_block: int, block_bounds: np.ndarray
    ) -> pa.RecordBatch:
        """Split one queue's documents at `block_bounds`, which start at block `first_block`."""
        positions = documents["position"].to_numpy()
        ends = positions + documents["doc_tokens"].to_numpy()
        start_blocks = np.searchsorted(block_bounds, positions, side="right") - 1
        block_counts = np.searchsorted(block_bounds, ends) - start_blocks
        row_indices = np.arange(len(documents)).repeat(block_counts)
        blocks = start_blocks[row_indices] + concat_ranges(block_counts)
        is_nonempty = block_bounds[blocks] < block_bounds[blocks + 1]
        row_indices, blocks = row_indices[is_nonempty], blocks[is_nonempty]
        starts = np.maximum(block_bounds[blocks] - positions[row_indices], 0)
        ids, doc_bounds = self._ids(documents["ids"])
        return pa.record_batch(
            {name: documents[name].take(row_indices) for name in _DOCUMENT_COLUMNS}
            | {
                "ids": _to_binary_array(
                    ids, np.append(doc_bounds[row_indices] + starts, len(ids))
                ),
                "queue": documents["queue"].take(row_indices),
                "position": positions[row_indices],
                "start": starts,
                "block": first_block + blocks,
            }
        )

    def fill(self, spans: pa.Table) -> pa.Table:
        """Build the sequences of one block, each with its tokens concatenated in queue order."""
        (spans,) = spans.sort_by(
            [("queue", "ascending"), ("position", "ascending")]
        ).to_batches()
        ids, span_bounds = self._ids(spans["ids"])
        window = self.settings.window
        first_sequence_id = spans["block"][0].as_py() * self.settings.block_windows
        window_bounds = np.append(np.arange(0, len(ids), window), len(ids))
        chunk_sizes = np.diff(
            self.schedule.sent(first_sequence_id * window + window_bounds), axis=0
        )

        # Reorder the ids from queue-major to window-major order, with one chunk per window and queue.
        src_offsets = np.cumsum(chunk_sizes.T) - chunk_sizes.T.ravel()
        dst_offsets = (
            np.cumsum(chunk_sizes).reshape(chunk_sizes.shape) - chunk_sizes
        ).T.ravel()
        piece_bounds = np.union1d(src_offsets, span_bounds)
        chunk_indices = (
            np.searchsorted(src_offsets, piece_bounds[:-1], side="right") - 1
        )
        dst_starts = (
            dst_offsets[chunk_indices] + piece_bounds[:-1] - src_offsets[chunk_indices]
        )
        order = np.argsort(dst_starts)
        dst_starts = dst_starts[order]
        src_starts = piece_bounds[order]
        lengths = np.diff(piece_bounds)[order]

        row_indices = np.searchsorted(span_bounds, src_starts, side="right") - 1
        pieces = {name: spans[name].take(row_indices) for name in _DOCUMENT_COLUMNS} | {
            "start": spans["start"].to_numpy()[row_indices]
            + src_starts
            - span_bounds[row_indices],
            "length": lengths,
            "offset": dst_starts % window,
        }
        list_offsets = np.searchsorted(dst_starts, window_bounds).astype(np.int32)
        return pa.table(
            {
                "sequence_id": first_sequence_id + np.arange(len(chunk_sizes)),
                "n_tokens": np.diff(window_bounds),
                "ids": self._padded(
                    ids[src_starts.repeat(lengths) + concat_ranges(lengths)],
                    window_bounds,
                ),
                "pieces": pa.ListArray.from_arrays(
                    list_offsets, pa.record_batch(pieces).to_struct_array()
                ),
            }
        )

    def _padded(self, ids: np.ndarray, window_bounds: np.ndarray) -> pa.Array:
        last_length = int(window_bounds[-1] - window_bounds[-2])
        pad_length = (
            0 if last_length.bit_count() == 1 else self.settings.window - last_length
        )
        padded = np.pad(
            ids.astype(ID_TYPE), (0, pad_length), constant_values=self.settings.pad_id
        )
        return _to_binary_array(padded, np.append(window_bounds[:-1], len(padded)))

    def _ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = concat_text_bytes(column, padding=0)
        return data.view(self.stored_type), bounds // self.stored_type.itemsize


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
