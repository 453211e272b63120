"""Test that multi-megabyte texts are processed correctly, with peak memory a small multiple of the input size."""

import random
import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from latecast.llm.anchors import WindowSpec, iter_anchored_chunks
from latecast.llm.decontamination import hash_normalized_words
from latecast.llm.runtime import SLICE_BYTES
from latecast.llm.tokenizing import WordEncoder
from tests.llm.corpora import generate_text

CHAPTER_TEXT = generate_text(random.Random(14), 1000) + ".\n"
NUM_CHAPTERS = 800
LONG_DOCUMENT = pa.array([CHAPTER_TEXT * NUM_CHAPTERS])


def run_with_memory_check(func: Callable):
    tracemalloc.start()
    try:
        result = func()
        assert tracemalloc.get_traced_memory()[1] < 25 * LONG_DOCUMENT.nbytes
    finally:
        tracemalloc.stop()
    return result


def test_word_hashes_are_consistent_across_batches():
    hashes, offsets = run_with_memory_check(
        lambda: hash_normalized_words(LONG_DOCUMENT)
    )
    assert np.array_equal(
        hashes,
        np.tile(hash_normalized_words(pa.array([CHAPTER_TEXT]))[0], NUM_CHAPTERS),
    )
    assert offsets.tolist() == [0, 1000 * NUM_CHAPTERS]


def test_token_ids_are_consistent_across_batches(tokenizer, ids_of):
    encoder = WordEncoder(tokenizer)
    token_ids, offsets = run_with_memory_check(lambda: encoder.encode(LONG_DOCUMENT))
    assert np.array_equal(token_ids, np.tile(ids_of(CHAPTER_TEXT), NUM_CHAPTERS))
    assert offsets.tolist() == [0, len(token_ids)]


def test_handles_words_and_whitespace_longer_than_batch_size():
    words = ["a", "b" * 2**21, "c"]
    hashes, _ = hash_normalized_words(pa.array([(" " * 2**21).join(words)]))
    assert hashes.tolist() == [
        hash_normalized_words(pa.array([word]))[0].item() for word in words
    ]


@pytest.mark.parametrize(
    "windows, units",
    [(WindowSpec(50, False), len(CHAPTER_TEXT.encode())), (WindowSpec(13, True), 1000)],
)
def test_chunked_excerpts_cover_all_windows_with_bounded_memory(windows, units):
    def count_windows() -> int:
        excerpt_batches = (
            chunk.excerpts()
            for chunk in iter_anchored_chunks(LONG_DOCUMENT, windows, SLICE_BYTES)
        )
        return sum(
            (batch.stop - batch.start - windows.width + 1).sum()
            for batch in excerpt_batches
        )

    assert (
        run_with_memory_check(count_windows) == units * NUM_CHAPTERS - windows.width + 1
    )
