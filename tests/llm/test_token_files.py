import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latecast.llm.block_codec import CorruptBlockError, decode_block, encode_block
from latecast.llm.queries import token_files_round_trip
from latecast.llm.range_coder import RangeDecoder, RangeEncoder
from latecast.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    generate_text,
)


def test_range_coder_handles_extreme_intervals():
    rng, bits = np.random.default_rng(0), 32
    sizes = rng.choice([1, 2, 2**16, 2**31, 2**32 - 1], size=(300, 200))
    starts = (2**bits - sizes) * rng.integers(3, size=sizes.shape) // 2
    encoder = RangeEncoder(lanes=200, steps=300)
    for start, size in zip(starts, sizes):
        encoder.write(start, size, bits)
    decoder = RangeDecoder(*encoder.finish())
    for start, size in zip(starts, sizes):
        point = decoder.peek(bits)
        assert ((start <= point) & (point < start + size)).all()
        decoder.consume(start, size, bits)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1),
    st.integers(1, 60),
)
def test_block_codec_round_trip(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


def test_each_context_order_compresses_predictable_tokens():
    rng, size = np.random.default_rng(0), 300_000
    order0_ids = rng.choice(256, size, p=[0.5] + [0.5 / 255] * 255)
    first, second = rng.integers(32, size=(2, size // 3))
    order1_ids = np.column_stack([first, first + 32, first + 64]).ravel()
    order2_ids = np.column_stack(
        [first, second + 32, (first + second) % 32 + 64]
    ).ravel()
    for ids, max_bits_per_token in [
        (order0_ids, 5.4),
        (order1_ids, 3.0),
        (order2_ids, 5.2),
    ]:
        block = encode_block(ids)
        assert 8 * len(block) / size < max_bits_per_token
        assert np.array_equal(decode_block(block), ids)


def test_decode_block_detects_corruption():
    block = encode_block(np.arange(50) % 7)
    # Simulate corruption with a single bit flip and a truncation at every byte offset.
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_token_files_store_documents_in_doc_id_order(spark, folder, ids_of):
    rng = random.Random(2)
    texts = assign_doc_ids(
        [generate_text(rng, rng.randint(1, 300)) for _ in range(40)]
        + [generate_text(rng, 30_000)]
        + EDGE_CASE_TEXTS
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(make_documents_df(session, texts), folder, block_tokens=1000)

    rows = sorted(read_token_files(folder).collect())
    expected = [[*ids_of(texts[doc_id]), 1] for doc_id in sorted(texts)]
    assert [row.doc_id for row in rows] == sorted(texts)
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    assert (
        sum(name.endswith(".parquet") for name in (folder.current() / "blocks").names())
        > 1
    )


def test_sample_corpus_round_trip(spark, corpus_dir, corpus, ids_of):
    ids = [np.array([*ids_of(corpus[doc_id]), 1], "<u4") for doc_id in sorted(corpus)]
    expected = zip(
        sorted(corpus),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sorted(token_files_round_trip(spark, corpus_dir).collect()) == list(expected)


def test_empty_input_writes_empty_token_files(spark, folder):
    write_token_files(make_documents_df(spark, {}), folder)
    assert read_token_files(folder).collect() == []
