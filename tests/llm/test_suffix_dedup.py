import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    collect_by_doc_id,
    replace_random_words,
    make_df,
    random_text,
)
from tipmeter.llm import queries
from tipmeter.llm.suffix_dedup import SuffixSettings, remove_repeated_passages
from tipmeter.llm.suffix_sort import multikey_quicksort


def brute_force_suffix_dedup(
    texts: dict[int, str], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = texts[doc_id].encode()
        ngrams = [content[i : i + window] for i in range(len(content) - window + 1)]
        removal_mask = bytearray(len(content))
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                removal_mask[start : start + window] = b"\1" * window
        seen.update(ngrams)
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(content, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = (
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
            kept_bytes,
        )
    return results


@pytest.mark.parametrize(
    "layout",
    [
        SuffixSettings(),
        SuffixSettings(bucket_suffixes=200, fan_out=4),
        SuffixSettings(window=17, bucket_suffixes=5000, passes=1),
    ],
)
def test_matches_brute_force_for_any_bucket_layout(spark, layout):
    rng = random.Random(0)
    passage = random_text(rng, 11)
    base = random_text(rng, 200)
    texts = [f"{random_text(rng, 3)}{passage}{random_text(rng, 3)}" for _ in range(300)]
    texts += [replace_random_words(rng, base, 12) for _ in range(8)]
    texts += [base[:length] for length in range(40, 56)]
    texts += [
        "a" * 300,
        "a" * 49,
        "a" * 50,
        "ab" * 90,
        "ba" * 30,
        "\0" * 60,
        "\0" * 55,
        "é" * 70,
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-900, 900), len(texts)), texts, strict=True)
    )
    results = collect_by_doc_id(
        remove_repeated_passages(make_df(spark, texts_by_id.items()), layout)
    )
    actual = {
        i: (list(map(tuple, r.removed_spans)), r.kept_bytes) for i, r in results.items()
    }
    assert actual == brute_force_suffix_dedup(texts_by_id, layout.window)


def test_report_matches_brute_force(spark, sample_dir):
    texts = {
        i: row.text
        for i, row in collect_by_doc_id(
            queries.table(spark, sample_dir, "documents")
        ).items()
    }
    expected = set()
    for doc_id, (spans, kept_bytes) in brute_force_suffix_dedup(texts, 50).items():
        size = len(texts[doc_id].encode())
        expected.add(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        set(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([b"\0", b"a" * 7, b"a", b"\xff"])).map(b"".join))
)
def test_multikey_quicksort_sorts_and_groups_strings(strings):
    lengths = np.array([len(s) for s in strings], np.int64)
    data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    order, group_ids = multikey_quicksort(
        data, lengths.cumsum() - lengths, lengths, lengths * 0
    )
    assert [strings[i] for i in order] == sorted(strings)
    assert group_ids.tolist() == [
        sorted(set(strings)).index(s) for s in sorted(strings)
    ]
