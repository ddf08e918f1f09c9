"""Test sequence packing against the reference tokenizer and a token-by-token round-robin simulation."""

import os
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import make_df, random_text
from tipmeter.llm import queries
from tipmeter.llm.packing import ID_TYPE, PackingSettings, pack_sequences
from tipmeter.llm.round_robin import WeightedRoundRobin
from tipmeter.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, source string"
SMALL_SETTINGS = PackingSettings(window=64, lot_bytes=20_000, block_windows=5)
FRAGMENTS = [*"  \n\t\x00\x1c\x85\xa0 　'.1aé灯😀", "'s", "ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> TextEncoder:
    return TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def unpacked(sequences: list, window: int) -> Counter:
    """Validate the sequence layout and count each (document, position, token ID) occurrence."""
    token_counts = Counter()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(row.n_tokens == window for row in sequences[:-1])
    for row in sequences:
        ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        boundaries = [0, *accumulate(piece.length for piece in row.pieces)]
        assert [*(piece.offset for piece in row.pieces), row.n_tokens] == sorted(
            set(boundaries)
        )
        for piece in row.pieces:
            indexed_ids = enumerate(
                ids[piece.offset : piece.offset + piece.length], piece.start
            )
            token_counts.update((*piece[:3], *entry) for entry in indexed_ids)
    return token_counts


def count_expected_tokens(rows: list[tuple], tokenize) -> Counter:
    documents = [
        (doc_id, source, [*tokenize(text), 1]) for doc_id, text, source in rows
    ]
    return Counter(
        (i, s, len(ids), *entry) for i, s, ids in documents for entry in enumerate(ids)
    )


def shares(sequence) -> Counter:
    return sum(
        (Counter({piece.source: piece.length}) for piece in sequence.pieces), Counter()
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join), min_size=1)
)
def test_encoding_distinct_words_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_file):
    tokenizer_json = (
        Path(tokenizer_file).with_name("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    texts = ["Two  Words, twice", "", " Été"]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(TextEncoder(tokenizer_json), texts) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 16)), max_size=4))
def test_schedule_matches_deficit_round_robin_at_every_offset(queues):
    sizes, weights = zip(*queues, (9, 16))
    sent = [0] * len(sizes)
    deficits = [Fraction(0)] * len(sizes)
    history = [sent.copy()]
    while sum(sent) < sum(sizes):
        for queue, weight in enumerate(weights):
            deficits[queue] += Fraction(weight, 16)
            if deficits[queue] >= 1 and sent[queue] < sizes[queue]:
                deficits[queue] -= 1
                sent[queue] += 1
                history.append(sent.copy())
    assert (
        WeightedRoundRobin(sizes, weights).sent(np.arange(len(history))).tolist()
        == history
    )


def test_schedule_is_exact_for_trillions_of_tokens():
    sizes = [2 * 10**13, 10**13, 3 * 10**13]
    offsets = np.array(
        [0, 10**13, 10**13 + 2048, 5 * 10**13, 5 * 10**13 + 1, sum(sizes)]
    )
    sent = WeightedRoundRobin(sizes, [0.75, 0.25, 0]).sent(offsets)
    assert sent.sum(axis=1).tolist() == offsets.tolist() and sent[-1].tolist() == sizes
    assert (np.diff(sent, axis=0) >= 0).all()
    assert sent[2] - sent[1] == pytest.approx([1536, 512, 0], abs=1)


def test_windows_match_target_shares_until_source_is_exhausted(
    spark, tokenizer_file, plain_ids
):
    rng = random.Random(0)
    rows = [
        (i, random_text(rng, rng.randint(1, 60)), rng.choice("aaabbc"))
        for i in range(300)
    ]
    documents = make_df(spark, rows, SCHEMA)
    targets = {"a": 0.2, "b": 0.3, "c": 0.5, "absent": 0}
    sequences = sorted(
        pack_sequences(documents, tokenizer_file, targets, SMALL_SETTINGS).collect()
    )
    assert unpacked(sequences, 64) == count_expected_tokens(rows, plain_ids)

    window_counts = [counts for counts in map(shares, sequences) if "c" in counts][:-1]
    assert len(window_counts) > 10 * SMALL_SETTINGS.block_windows
    for n_windows, (counts, cumulative) in enumerate(
        zip(window_counts, accumulate(window_counts)), start=1
    ):
        for source in "abc":
            assert abs(counts[source] - 64 * targets[source]) < 2
            assert abs(cumulative[source] - n_windows * 64 * targets[source]) < 2
    assert shares(sequences[-1]).keys() == {"a"}
    repacked_df = pack_sequences(
        documents.repartition(3), tokenizer_file, targets, SMALL_SETTINGS
    )
    assert sorted(repacked_df.collect()) == sequences


def test_packs_edge_case_rows_and_many_small_sources(spark, tokenizer_file, plain_ids):
    rng = random.Random(1)
    rows = [(i, random_text(rng, 3), f"host {i}") for i in range(10, 200)]
    rows += [
        (1, "twice", "a"),
        (1, "twice", "a"),
        (1, "other", None),
        (None, "no id", "a"),
    ]
    rows += [
        (2, None, None),
        (3, "", ""),
        (4, f"{random_text(rng, 9000)} {'z' * 9000}", "long"),
    ]
    conflicting_columns = [
        "ids",
        "lot",
        "before",
        "ticket",
        "queue",
        "block",
        "source_key",
        "a.b",
    ]
    documents = make_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("given"))
    )
    sequences = sorted(
        pack_sequences(
            documents, tokenizer_file, {"a": 0.001}, SMALL_SETTINGS
        ).collect()
    )
    assert unpacked(sequences, 64) == count_expected_tokens(rows, plain_ids)
    assert pack_sequences(documents.limit(0), tokenizer_file).collect() == []


@pytest.mark.parametrize(
    "documents, last_ids", [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1] * 4)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_file, documents, last_ids
):
    df = make_df(spark, [(i, "", "a") for i in range(documents)], SCHEMA)
    packed_df = pack_sequences(
        df, tokenizer_file, settings=PackingSettings(window=8, pad_id=9)
    )
    assert np.frombuffer(max(packed_df.collect()).ids, ID_TYPE).tolist() == last_ids


def test_rejects_targets_summing_to_more_than_one(spark, tokenizer_file):
    with pytest.raises(ValueError, match="more than 1"):
        pack_sequences(make_df(spark, [], SCHEMA), tokenizer_file, {"a": 0.7, "b": 0.4})


def test_report_covers_every_token_once_and_preserves_source_shares(
    spark, sample_dir, plain_ids
):
    documents = queries.table(spark, sample_dir, "documents").collect()
    pieces_by_doc_id = defaultdict(list)
    window_counts = defaultdict(Counter)
    corpus_counts = Counter()
    for piece in sorted(queries.packed_pieces(spark, sample_dir).collect()):
        pieces_by_doc_id[piece.doc_id].append(piece)
    for document in documents:
        ids = np.array([*plain_ids(document.text), 1], ID_TYPE)
        n_covered = 0
        for piece in pieces_by_doc_id.pop(document.doc_id):
            assert (piece.start, piece.doc_tokens) == (n_covered, len(ids))
            n_covered += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : n_covered])
            window_counts[piece.sequence_id][document.source] += piece.length
        assert n_covered == len(ids)
        corpus_counts[document.source] += n_covered
    assert not pieces_by_doc_id
    for sequence_id in range(len(window_counts) - 1):
        assert window_counts[sequence_id].total() == 2048
        for source, n_tokens in corpus_counts.items():
            assert (
                abs(
                    window_counts[sequence_id][source]
                    - 2048 * n_tokens / corpus_counts.total()
                )
                < 3
            )
