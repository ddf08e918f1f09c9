"""Restoring disguised words with a noisy-channel model.

A suspicious piece of text becomes a lattice: at each step, the strings that its writer may have
meant and the cost of disguising them so. Viterbi's algorithm finds the reading that is likeliest
under those costs and a character language model of the corpus.
"""

import re
import string
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tipmeter.llm.batches import concat_text_bytes

NGRAM_ORDER = 4
NUM_SYMBOLS = 32
NUM_NGRAMS = NUM_SYMBOLS**NGRAM_ORDER

# The letters that each sign of leetspeak may stand for.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SEPARATOR_CHARS = " .-_*"

# The channel's costs, as negative log probabilities.
_SUBSTITUTED = 1.0
_SPACED = 0.5
_STRETCHED = 1.0
_DOUBLED = 5.0
_ODD_AS_WRITTEN = 8.0

# The model's alphabet: 0 for what is no part of a word, a to z, digits, and four classes of the
# characters beyond ASCII, told apart by their last byte.
_DIGIT, _BEYOND_ASCII = 27, 28
_BYTE_TO_SYMBOL = np.zeros(256, np.uint8)
_BYTE_TO_SYMBOL[list(string.ascii_lowercase.encode())] = np.arange(1, 27)
_BYTE_TO_SYMBOL[list(string.digits.encode())] = _DIGIT
_BYTE_TO_SYMBOL[0x80:] = _BEYOND_ASCII + np.arange(0x80) % 4
_FIRST_LEAD_BYTE = 0xC0

_BACKOFF_COUNT = 8.0
_RARE_DOUBLING_THRESHOLD = 1e-3
_WORD_CACHE_SIZE = 1 << 16


def encode_symbols(content: np.ndarray) -> np.ndarray:
    """The model's symbols for lower-case UTF-8 bytes."""
    return _BYTE_TO_SYMBOL.take(content[content < _FIRST_LEAD_BYTE])


def encode_ngrams(texts: pa.Array) -> np.ndarray:
    """The number of every character n-gram in the texts. No history crosses a word gap."""
    data, bounds = concat_text_bytes(pc.utf8_lower(texts), padding=1)
    current = encode_symbols(np.insert(data, bounds[:-1], 0)).astype(np.int32)
    in_word, codes = current[:-1] != 0, current
    for _ in range(NGRAM_ORDER - 1):
        codes = np.append(np.int32(0), current[1:] + NUM_SYMBOLS * codes[:-1] * in_word)
    return codes[codes != 0]


def character_costs(counts: np.ndarray) -> np.ndarray:
    """Minus the log probability of each n-gram's last symbol, backing off to shorter histories."""
    probabilities = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for length in range(1, NGRAM_ORDER + 1):
        seen = counts.reshape(-1, *[NUM_SYMBOLS] * length).sum(axis=0)
        probabilities = (seen + _BACKOFF_COUNT * probabilities) / (
            seen.sum(axis=-1, keepdims=True) + _BACKOFF_COUNT
        )
    return -np.log(probabilities).astype(np.float32).ravel()


def build_lattice(piece: str) -> list[dict[str, float]]:
    """For each run of one character, what it may have been and what that reading costs."""
    runs = [(character, len(list(run))) for character, run in groupby(piece)]
    letters = [
        place for place, (character, _) in enumerate(runs) if character.isalnum()
    ]
    first, last = (letters[0], letters[-1]) if letters else (0, 0)
    in_leetspeak = any(
        character in LEETSPEAK for character, _ in runs[first + 1 : last]
    )
    steps = []
    for place, (character, length) in enumerate(runs):
        if character.isalpha():
            meant, odd = {character: 0.0}, length > 2
        elif character in LEETSPEAK and not (character == "!" and place > last):
            meant = dict.fromkeys(LEETSPEAK[character], _SUBSTITUTED)
            odd = in_leetspeak
        else:
            meant = {}
            odd = character in SEPARATOR_CHARS and first < place < last
        readings = {character * length: _ODD_AS_WRITTEN if odd else 0.0}
        for letter, cost in meant.items():
            for kept in range(1, min(length, 2) + 1):
                shortening = _DOUBLED if length == 2 else _STRETCHED
                readings[letter * kept] = cost + shortening * (kept < length)
        if character in SEPARATOR_CHARS and 0 < place < len(runs) - 1:
            readings |= {"": _SPACED} | ({" ": 0.0} if character == " " else {})
        steps.append(readings)
    return steps


class Decoder:
    """Restores texts under the `costs` of a character model. It is made inside a task."""

    def __init__(self, costs: np.ndarray):
        self._cost = costs.item
        self._symbols = lru_cache(_WORD_CACHE_SIZE)(
            lambda reading: encode_symbols(
                np.frombuffer(reading.encode(), np.uint8)
            ).tolist()
        )
        self._decoded = lru_cache(_WORD_CACHE_SIZE)(self.viterbi)
        self._suspicious = _build_obfuscation_pattern(costs)

    def viterbi(self, piece: str) -> str:
        """The likeliest reading. A state is the model's history, and keeps its best path."""
        states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for readings in [*build_lattice(piece), {" ": 0.0}]:
            reached: dict[int, tuple[float, tuple]] = {}
            for reading, channel_cost in readings.items():
                its_symbols = self._symbols(reading)
                for history, (cost, path) in states.items():
                    cost += channel_cost
                    for symbol in its_symbols:
                        if ngram := history * NUM_SYMBOLS + symbol:
                            cost += self._cost(ngram)
                        history = ngram % (NUM_NGRAMS // NUM_SYMBOLS) if symbol else 0
                    if history not in reached or cost < reached[history][0]:
                        reached[history] = (cost, (path, reading))
            states = reached
        parts, path = [], states[0][1][0]
        while path:
            path, reading = path
            parts.append(reading)
        return "".join(reversed(parts))

    def restore(self, texts: pa.Array) -> pa.Array:
        """The texts in lower case with single spaces, and every suspicious piece decoded.

        A piece is a word, or a run of three or more spaced-out characters.
        """
        lowered = pc.utf8_lower(texts.cast(pa.string()))
        split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(lowered))
        words = split.flatten()
        bounds = split.offsets.to_numpy()
        starts = _find_segment_starts(words, bounds)
        pieces = pc.binary_join(
            pa.ListArray.from_arrays(starts, words), " "
        ).dictionary_encode()
        suspicious = pc.match_substring_regex(pieces.dictionary, self._suspicious)
        decoded = map(self._decoded, pieces.dictionary.filter(suspicious).to_pylist())
        replacements = pa.array(decoded, pa.string())
        restored = pc.replace_with_mask(pieces.dictionary, suspicious, replacements)
        by_text = np.searchsorted(starts, bounds).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(by_text, restored.take(pieces.indices)), " "
        )


def _find_segment_starts(words: pa.Array, text_bounds: np.ndarray) -> np.ndarray:
    """The first word of each piece, and then the number of words."""
    single = pc.utf8_length(words).to_numpy() == 1
    closing = pc.utf8_length(pc.ascii_rtrim(words, ".,;:!?")).to_numpy() == 1
    joins = np.zeros(len(words) + 1, bool)
    joins[1:-1] = single[:-1] & (single | closing)[1:]
    joins[text_bounds] = False
    return np.flatnonzero(~(joins & (np.roll(joins, 1) | np.roll(joins, -1)))).astype(
        np.int32
    )


def _build_obfuscation_pattern(costs: np.ndarray) -> str:
    """Leetspeak beside a letter, spaced-out characters, or a letter repeated beyond custom."""
    signs = re.escape("".join(LEETSPEAK))
    spacers = re.escape(SEPARATOR_CHARS)
    before_letter = f"[{signs}]\\pL"
    after_letter = f"\\pL[{signs.replace('!', '')}]"
    spaced = (
        f"(^|[{spacers}])[^{spacers}][{spacers}]+[^{spacers}][{spacers}]+[^{spacers}]"
    )
    stretched = []
    for symbol, letter in enumerate(string.ascii_lowercase, start=1):
        doubling = np.exp(
            -costs.reshape(-1, NUM_SYMBOLS, NUM_SYMBOLS)[:, symbol, symbol]
        )
        stretched.append(
            letter * (2 if doubling.mean() < _RARE_DOUBLING_THRESHOLD else 3)
        )
    return "|".join([before_letter, after_letter, spaced, *stretched])
