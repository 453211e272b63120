import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latecast.llm.packing import OpenSequences, assemble_sequences, pack_documents
from latecast.llm.queries import best_fit_packing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    generate_text,
)


def get_sequence_lengths(chunks) -> dict[int, int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return lengths


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_place_selects_best_fit_sequence(case):
    capacity, lengths = case
    sequences = OpenSequences(capacity)
    used = defaultdict(int)
    for length in lengths:
        best_fit_size = max(
            (size for size in used.values() if size + length <= capacity), default=0
        )
        sequence_id, offset = sequences.place(length)
        assert offset == used[sequence_id] == best_fit_size
        used[sequence_id] += length


@pytest.mark.parametrize("pieces_per_shard", [200, 10_000])
def test_sequences_contain_every_token_exactly_once(spark, ids_of, pieces_per_shard):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(60)] + [
        "a " * 63,
        "a " * 64,
        generate_text(rng, 20_000),
    ]
    texts = assign_doc_ids(texts + EDGE_CASE_TEXTS)
    packed_df = pack_documents(
        make_documents_df(spark, texts), capacity=64, pieces_per_shard=pieces_per_shard
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(get_sequence_lengths(chunks).values()) == 64

    restored = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.piece):
        assert chunk.start == len(restored[chunk.doc_id]) == 64 * chunk.piece
        restored[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert restored == {doc_id: [*ids_of(text), 0] for doc_id, text in texts.items()}


def test_sample_corpus_packing_is_near_optimal(spark, corpus_dir, corpus, ids_of):
    chunks = best_fit_packing(spark, corpus_dir).collect()
    ids = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in corpus.items()
    }
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    assert all(
        zlib.crc32(ids[chunk.doc_id][chunk.start : chunk.start + chunk.length])
        == chunk.ids_crc32
        for chunk in chunks
    )
    assert len(get_sequence_lengths(chunks)) < sum(map(len, ids.values())) / 2048 + 2


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(make_documents_df(spark, {})).collect() == []
