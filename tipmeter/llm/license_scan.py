"""License detection: find all notices and SPDX tags in one Aho-Corasick pass over each text."""

import re
import string
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tipmeter.llm.batches import iter_row_slices
from tipmeter.llm.corpus import Corpus
from tipmeter.llm.license_expressions import UNKNOWN, evaluate, restriction

# Lowercase notice phrases mapped to labels. Base notices also report match counts and positions.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
EXTRA_NOTICES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}

# Spelling variants of the conditions that may follow a Creative Commons attribution license.
_CONDITIONS = {
    "nc": ("nc", "noncommercial", "non commercial"),
    "nd": (
        "nd",
        "noderivatives",
        "noderivs",
        "no derivatives",
        "no derivative works",
        "no derivs",
    ),
    "sa": ("sa", "sharealike", "share alike"),
}
EXTRA_NOTICES |= {
    f"{attribution} {spelling}": f"cc-by-{condition}"
    for attribution in ("cc by", "creative commons attribution")
    for condition, spellings in _CONDITIONS.items()
    for spelling in spellings
}
EXTRA_NOTICES |= {
    template.format(family): family
    for family in ("agpl", "gpl", "lgpl")
    for template in ("gnu {}", "{}v2", "{}v3", "{} v2", "{} v3")
}
EXTRA_NOTICES |= {
    phrase.replace("license", "licence"): label
    for phrase, label in (BASE_NOTICES | EXTRA_NOTICES).items()
    if "license" in phrase
}
MALFORMED_TAG = "malformed-tag"

_NOTICES = BASE_NOTICES | EXTRA_NOTICES
_SPDX_TAG = "spdx license identifier"
_TAG_SEPARATOR_PATTERN = re.compile(r"[ \t:=\"']*")

# Words are runs of ASCII digits, ASCII letters and any non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9a-z\x80-\xff]+")
_SEPARATORS = bytes(
    set(range(128)) - set((string.digits + string.ascii_letters).encode())
)
_SEPARATORS_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)


class _LicenseMatch(NamedTuple):
    """A matched notice or SPDX tag, with its word span, labels and restriction score."""

    start: int
    end: int
    labels: Iterable[str]
    restriction: float


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Label each document with the licenses it mentions, without a shuffle.

    Adds `n_words`; `n_base`, `first_word`, `last_word` and `base_labels`, which give the count,
    first and last start positions, and labels of base notice matches; `labels`, which also includes
    extra notices and licenses named by `SPDX-License-Identifier` tags; and `score`, the strictest
    restriction found, from 0 (none) to 1 (all rights reserved).

    Labels are distinct and sorted. A notice nested in a longer notice or an SPDX expression adds
    its label but does not affect the score. A tag that cannot be parsed is labeled `MALFORMED_TAG`.
    A null or empty text has no words, no labels and null positions.
    """

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton()
        for texts in batches:
            binary_texts = texts.cast(pa.large_binary())
            results = [
                _scan(automaton, text)
                for row_slice in iter_row_slices(binary_texts)
                for text in binary_texts[row_slice].to_pylist()
            ]
            yield pa.array(results, _RESULT_TYPE)

    corpus = Corpus(documents)
    rows = corpus.rows.withColumn("scan", scan_udf("text"))
    return corpus.result(
        rows, **{name: F.col("scan")[name] for name in _RESULT_TYPE.names}
    )


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*BASE_NOTICES, *EXTRA_NOTICES, _SPDX_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> list[tuple[int, int, str]]:
    """Return (start word index, exclusive end index, phrase) for each match, ordered by end."""
    padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
    matches, prev_offset, end = [], 0, 0
    for end_offset, phrase in automaton.iter(padded_text):
        end += padded_text.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        matches.append((end - phrase.count(" ") - 1, end, phrase))
    return matches


def _scan(automaton: ahocorasick.Automaton, content: bytes) -> dict:
    content = content.lower()
    words = content.translate(_SEPARATORS_TO_SPACE).split()
    matches = _find_phrase_matches(automaton, words)
    base_matches = [
        (start, BASE_NOTICES[phrase])
        for start, _, phrase in matches
        if phrase in BASE_NOTICES
    ]
    license_matches = [
        _LicenseMatch(start, end, [_NOTICES[phrase]], restriction(_NOTICES[phrase]))
        for start, end, phrase in matches
        if phrase != _SPDX_TAG
    ]
    license_matches += _parse_spdx_tags(
        content, [(start, end) for start, end, phrase in matches if phrase == _SPDX_TAG]
    )

    score, max_end = 0.0, 0
    for match in sorted(license_matches, key=lambda match: (match.start, -match.end)):
        if match.end > max_end:
            score = max(score, match.restriction)
            max_end = match.end
    return {
        "n_words": len(words),
        "n_base": len(base_matches),
        "first_word": min(base_matches)[0] if base_matches else None,
        "last_word": max(base_matches)[0] if base_matches else None,
        "base_labels": sorted({label for _, label in base_matches}),
        "labels": sorted(
            {label for match in license_matches for label in match.labels}
        ),
        "score": score,
    }


def _parse_spdx_tags(
    content: bytes, tag_spans: list[tuple[int, int]]
) -> Iterator[_LicenseMatch]:
    """Evaluate the SPDX expression after each tag, using the text with its punctuation intact."""
    if not tag_spans:
        return
    text = content.decode("latin-1")
    word_ends = [word.end() for word in _WORD_PATTERN.finditer(text)]
    for start, end in tag_spans:
        parsed = evaluate(
            text, _TAG_SEPARATOR_PATTERN.match(text, word_ends[end - 1]).end()
        )
        if parsed is None:
            yield _LicenseMatch(start, end, [MALFORMED_TAG], UNKNOWN)
        else:
            end = bisect_right(word_ends, parsed.end)
            yield _LicenseMatch(start, end, parsed.licences, parsed.restriction)
