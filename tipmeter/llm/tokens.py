"""Encoding of whole texts to token ids, using a tokenizer file from the `tokenizers` library."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tipmeter.llm.batches import iter_row_slices, concat_text_bytes

# True if a UTF-8 character starting with this byte is guaranteed not to be whitespace.
_IS_NON_WHITESPACE_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)

# Number of distinct words concatenated into each string passed to the tokenizer.
_WORDS_PER_STRING = 128

# Number of words per token id lookup, limited to keep intermediate arrays small.
_WORDS_PER_BATCH = 1 << 17


class TextEncoder:
    """Matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A plain byte-level tokenizer always starts a new token at the space before a word. Texts are
    therefore split at those spaces, and each distinct word in a batch is encoded only once. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._id_type = np.min_scalar_type(self.largest_id)
        self._by_words = _splits_at_word_boundaries(
            json.loads(self._tokenizer.to_str())
        )
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._by_words or not pc.sum(pc.binary_length(texts)).as_py():
            return self._encode_whole(texts)
        words, word_offsets = _dictionary_encode_words(texts)
        ids_by_word = self._encode_words(words.dictionary)
        token_counts = pc.list_value_length(ids_by_word).take(words.indices).to_numpy()
        ids = [
            ids_by_word.take(
                words.indices[start : start + _WORDS_PER_BATCH]
            ).values.to_numpy()
            for start in range(0, len(words), _WORDS_PER_BATCH)
        ]
        bounds = np.insert(np.cumsum(token_counts, dtype=np.uint32), 0, 0)[word_offsets]
        return np.concatenate(ids), bounds.astype(np.int64)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, self._id_type)]
        token_counts = [0]
        for row_slice in iter_row_slices(texts):
            strings = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    self._id_type,
                )
            )
            token_counts += map(len, encodings)
        return np.concatenate(ids), np.cumsum(token_counts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in bulk, then split the ids by word using each token's byte length."""
        data, bounds = concat_text_bytes(words)
        # A text may begin with something other than a space and a word. Such an entry must start a
        # new string instead of being appended to the previous word.
        starts_string = ~_is_word_start(data, bounds[:-1]) | (np.diff(bounds) == 1)
        starts_string[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(
            _to_string_array(data, np.append(bounds[:-1][starts_string], bounds[-1]))
        )
        token_starts = np.append(0, np.cumsum(self._token_bytes[ids]))
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, bounds).astype(np.int32), ids
        )


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(model[name] for name in unsupported_options)
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(map(_is_word_internal_token, config["added_tokens"]))
    )


def _is_word_internal_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        token["content"].isascii()
        and " " not in token["content"]
        and not is_context_sensitive
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and the word offsets delimiting each text."""
    slices = (texts[row_slice] for row_slice in iter_row_slices(texts))
    words, word_counts = zip(*map(_split_into_words, slices), strict=True)
    chunks = pa.chunked_array(words).dictionary_encode().chunks
    indices = pa.concat_arrays([chunk.indices for chunk in chunks])
    encoded_words = pa.DictionaryArray.from_arrays(indices, chunks[-1].dictionary)
    return encoded_words, np.append(0, np.cumsum(np.concatenate(word_counts)))


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including their leading spaces, and the word count of each text."""
    data, bounds = concat_text_bytes(texts)
    space_offsets = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[space_offsets] = _is_word_start(data, space_offsets)
    # A trailing space cannot start a word, because the byte after it belongs to the next text.
    is_boundary[bounds - 1] = False
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary)
    return _to_string_array(data, starts), np.diff(np.searchsorted(starts, bounds))


def _is_word_start(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (data[offsets] == ord(" ")) & _IS_NON_WHITESPACE_BYTE[data[offsets + 1]]


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, buffers)
