"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from functools import lru_cache
from itertools import compress, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from latecast.llm.arrays import (
    WordSpans,
    lengths_to_bounds,
    extract_ranges,
    flatten_bytes,
    mix_hashes,
    expand_ranges,
    split_on_whitespace,
    iter_word_batches,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Detects tokenizers that are incompatible with `WordEncoder` because they keep whitespace or cross word boundaries.
_PROBE_TEXT = " It's  a\ttest, of\nthe\r\n\n42 blanks\x0b-\x0c(é) in New York, etc. and camelCase. Über Жук "

# Latin, Greek and Cyrillic letters are below this code point. Normalization never combines them with a neighbour.
_SIMPLE_LETTERS = 0x530

_KEY_BYTES = 24
_CACHE_SLOTS = 2**21
_CACHE_IDS = 2**23


class Vocabulary:
    """A tokenizer file that is read on the driver and broadcast to the executors.

    ``path`` defaults to ``word_bpe_49k.json`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    "Give the path of a tokenizer file, or set TOKENIZER_DIR"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their bounds, appending ``end_id`` to each if given."""
        token_ids, bounds = _build_encoder(self._definition.value).encode(texts)
        if end_id is None:
            return token_ids, bounds
        return np.insert(token_ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


class TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in _decode_strings(texts)
        ]
        return np.array(
            [token for ids in encoded for token in ids], ID_TYPE
        ), lengths_to_bounds([len(ids) for ids in encoded])


class WordEncoder:
    """Encodes texts through a word-level cache, for tokenizers that encode each word independently.

    The cache has a fixed size. Each slot stores the bytes of one word, so a hash collision cannot cause a false hit,
    and a pointer into a pool of token ids. The cache is cleared when the pool is full.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        slots: int = _CACHE_SLOTS,
        pool_size: int = _CACHE_IDS,
    ):
        self._tokenizer = tokenizer
        self._spellings = _build_letter_map(tokenizer)
        self._slots = np.zeros((slots, _KEY_BYTES // 8 + 1), np.uint64)
        self._pool = np.empty(pool_size, ID_TYPE)
        self._pool_size = pool_size
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = flatten_bytes(texts)
        words = _split_words(data, text_bounds)
        empty_result = np.empty(0, ID_TYPE), np.empty(0, np.int64)
        token_ids, token_counts = map(
            np.concatenate,
            zip(
                empty_result,
                *starmap(self._encode_words, iter_word_batches(data, words)),
            ),
        )
        return token_ids, lengths_to_bounds(token_counts)[words.bounds]

    def _encode_words(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a batch of words and the token count of each word."""
        if self._used >= self._pool_size:
            self._slots.fill(0)
            self._used = 0
        lengths = stops - starts
        keys = _word_keys(data, starts, lengths)
        slots = (
            mix_hashes(mix_hashes(keys[:, 0] + keys[:, 2]) + keys[:, 1])
            % np.uint64(len(self._slots))
        ).view(np.int64)
        cached = self._slots.take(slots, axis=0)
        key_diff = (
            (cached[:, 0] ^ keys[:, 0])
            | (cached[:, 1] ^ keys[:, 1])
            | (cached[:, 2] ^ keys[:, 2])
        )
        miss_indices = np.flatnonzero((key_diff != 0) | (lengths >= _KEY_BYTES))

        pool_refs = cached[:, -1].astype(np.int64)
        uncached_words = extract_ranges(
            data, starts[miss_indices], stops[miss_indices]
        ).dictionary_encode()
        pool_refs[miss_indices] = self._look_up(uncached_words.dictionary)[
            uncached_words.indices.to_numpy()
        ]
        insert_indices = miss_indices[
            np.unique(slots[miss_indices], return_index=True)[1]
        ]
        self._slots[slots[insert_indices]] = np.column_stack(
            [keys[insert_indices], pool_refs[insert_indices].astype(np.uint64)]
        )

        token_counts = pool_refs & 0xFFFFFFFF
        return self._pool[expand_ranges(pool_refs >> 32, token_counts)], token_counts

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Encode words into the pool. Words of only simple letters skip the slow normalizer and pre-tokenizer."""
        strings = _decode_strings(words)
        is_simple = np.fromiter(
            map(set(map(chr, self._spellings)).issuperset, strings), bool, len(strings)
        )
        pool_refs = np.empty(len(strings), np.int64)

        tokenize = self._tokenizer.model.tokenize
        tokens_per_word = [
            tokenize(word.translate(self._spellings))
            for word in compress(strings, is_simple)
        ]
        pool_refs[is_simple] = self._add_to_pool(
            [token.id for tokens in tokens_per_word for token in tokens],
            list(map(len, tokens_per_word)),
        )

        complex_words = list(compress(strings, ~is_simple))
        encoding = self._tokenizer.encode(
            complex_words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(complex_words)
        )
        pool_refs[~is_simple] = self._add_to_pool(encoding.ids, token_counts)
        return pool_refs

    def _add_to_pool(self, token_ids: list[int], token_counts) -> np.ndarray:
        """Append token ids to the pool and return each word's offset (high 32 bits) and token count (low 32 bits)."""
        bounds = self._used + lengths_to_bounds(token_counts)
        if bounds[-1] > len(self._pool):
            self._pool = np.resize(self._pool, bounds[-1])
        self._pool[self._used : bounds[-1]] = token_ids
        self._used = int(bounds[-1])
        return bounds[:-1] << 32 | np.diff(bounds)


def _build_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each simple letter to its normalized, pre-tokenized form, excluding letters that would split a word."""

    def preprocess(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letters = filter(
        str.isalpha, map(chr, range(_SIMPLE_LETTERS if tokenizer.pre_tokenizer else 0))
    )
    replacements = {letter: "".join(preprocess(letter)) for letter in letters}
    return {
        ord(letter): replacement
        for letter, replacement in replacements.items()
        if preprocess(f"a{letter}a") == [f"a{replacement}a"]
    }


def _split_words(data: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """Split on whitespace and before a comma or period that follows a-z, which yields far fewer distinct words."""
    punct_positions = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    split_positions = punct_positions[
        (data[punct_positions - 1] >= ord("a"))
        & (data[punct_positions - 1] <= ord("z"))
    ]
    starts, stops, _ = split_on_whitespace(
        data, np.concatenate([bounds, split_positions])
    )
    return WordSpans(starts, stops, np.searchsorted(starts, bounds))


def _word_keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build each word's cache key: its first 23 bytes (zero-padded) and its length, packed into three integers."""
    lengths = np.minimum(lengths, _KEY_BYTES)
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))
    keys = windows[starts].view(np.uint8).reshape(-1, _KEY_BYTES)
    keys &= (0xFF * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).take(
        lengths, axis=0
    )
    keys[:, -1] = lengths
    return keys.view(np.uint64)


def _decode_strings(column: pa.Array) -> list[str]:
    values = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [(value or b"").decode(errors="replace") for value in values]


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> TextEncoder | WordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_encoder = WordEncoder(tokenizer)
    text_encoder = TextEncoder(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(token.isalpha() or re.search(r"[\s,.]", token) for token in added_tokens):
        return text_encoder
    return (
        word_encoder
        if np.array_equal(word_encoder.encode(probe)[0], text_encoder.encode(probe)[0])
        else text_encoder
    )
