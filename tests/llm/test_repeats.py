import hashlib
import os
import random
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latecast.llm import bwt
from latecast.llm.anchors import WindowSpec, iter_anchored_chunks
from latecast.llm.queries import substring_dedup, suffix_array_dedup
from latecast.llm.repeats import ExcerptBlock, PartitionConfig
from latecast.llm.substring_dedup import long_factors, remove_repeated_passages
from latecast.llm.suffix_dedup import remove_repeated_bytes, repeated_intervals
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    generate_text,
    split_words,
)

SIZING_CONFIGS = {
    "ordinary": PartitionConfig(),
    "hot": PartitionConfig(anchors_per_bucket=5000, block_bytes=5000, hot_count=8),
    "swollen": PartitionConfig(excerpts_per_bucket=100),
    "in pieces": PartitionConfig(slice_bytes=1000),
}


def flag_repeated_units(
    sequences: dict[int, bytes | tuple], width: int
) -> dict[int, list[bool]]:
    seen, repeat_masks = set(), {}
    for doc_id, units in sorted(sequences.items()):
        windows = [
            units[start : start + width] for start in range(len(units) - width + 1)
        ]
        repeat_masks[doc_id] = [False] * len(units)
        for start, window in enumerate(windows):
            if window in seen:
                repeat_masks[doc_id][start : start + width] = [True] * width
        seen.update(windows)
    return repeat_masks


def brute_force_dedup(
    sequences: dict[int, bytes | tuple], width: int, join_units
) -> list[tuple]:
    rows = []
    for doc_id, repeat_mask in flag_repeated_units(sequences, width).items():
        runs = [
            list(run)
            for is_repeated, run in groupby(
                range(len(repeat_mask)), repeat_mask.__getitem__
            )
            if is_repeated
        ]
        deduplicated = join_units(
            compress(
                sequences[doc_id], (not is_repeated for is_repeated in repeat_mask)
            )
        )
        rows.append(
            (
                doc_id,
                [(run[0], run[-1] + 1) for run in runs],
                len(repeat_mask),
                sum(repeat_mask),
                deduplicated,
            )
        )
    return rows


def brute_force_dedup_by_bytes(texts):
    return brute_force_dedup(
        {doc_id: (text or "").encode() for doc_id, text in texts.items()}, 50, bytes
    )


def brute_force_dedup_by_words(texts):
    return brute_force_dedup(
        {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()},
        13,
        " ".join,
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    source = generate_text(rng, 300)
    passage = generate_text(rng, 20)
    long_text = generate_text(rng, 90_000)
    offsets = [rng.randrange(len(source)) for _ in range(40)]
    generated = [
        generate_text(rng, 4)
        + source[offset : offset + rng.choice([49, 50, 51, 90, 300])]
        + generate_text(rng, 4)
        for offset in offsets
    ]
    generated += [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(40)
    ]
    generated += [passage] * 250 + [
        passage.replace(" ", "\n\t "),
        passage.upper(),
        generate_text(rng, 30) * 3,
    ]
    generated += [
        "a" * 49,
        "a" * 50,
        "a" * 3000,
        "ab " * 12,
        "ab " * 13,
        "ab " * 900,
        "é" * 40,
        "é" * 30 + "è",
    ]
    return assign_doc_ids(generated + [long_text, long_text[-400:]] + EDGE_CASE_TEXTS)


@pytest.mark.parametrize("sizing", SIZING_CONFIGS)
def test_repeated_bytes_match_brute_force(spark, texts, sizing):
    assert sorted(
        remove_repeated_bytes(
            make_documents_df(spark, texts), sizing=SIZING_CONFIGS[sizing]
        ).collect()
    ) == brute_force_dedup_by_bytes(texts)


@pytest.mark.parametrize("sizing", SIZING_CONFIGS)
def test_repeated_passages_match_brute_force(spark, texts, sizing):
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, texts), sizing=SIZING_CONFIGS[sizing]
    )
    assert sorted(deduplicated_df.collect()) == brute_force_dedup_by_words(texts)


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    assert sorted(suffix_array_dedup(spark, corpus_dir).collect()) == [
        (
            doc_id,
            size,
            num_removed,
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, spans, size, num_removed, deduplicated in brute_force_dedup_by_bytes(
            corpus
        )
    ]
    assert sorted(substring_dedup(spark, corpus_dir).collect()) == [
        (doc_id, size, num_removed, hashlib.sha256(deduplicated.encode()).hexdigest())
        for doc_id, _, size, num_removed, deduplicated in brute_force_dedup_by_words(
            corpus
        )
    ]


@pytest.mark.parametrize(
    "few", [{}, {1: None, 2: "", 3: generate_text(random.Random(8), 40)}]
)
def test_inputs_without_duplicates_match_brute_force(spark, few):
    assert sorted(
        remove_repeated_bytes(make_documents_df(spark, few)).collect()
    ) == brute_force_dedup_by_bytes(few)
    assert sorted(
        remove_repeated_passages(make_documents_df(spark, few)).collect()
    ) == brute_force_dedup_by_words(few)


@settings(deadline=None)
@given(
    st.text("abé \n", max_size=80), st.integers(1, 5), st.booleans(), st.integers(1, 30)
)
def test_chunking_yields_each_window_exactly_once(text, width, word_level, chunk_bytes):
    to_units = (lambda data: data.split()) if word_level else bytes
    actual = []
    for chunk in iter_anchored_chunks(
        pa.array([text]), WindowSpec(width, word_level), chunk_bytes
    ):
        windows = chunk.single_windows(chunk.excerpts())
        actual += zip(
            chunk.places(windows).tolist(),
            map(to_units, chunk.contents(windows).to_pylist()),
        )
    units = to_units(text.encode())
    assert actual == [
        (start, units[start : start + width]) for start in range(len(units) - width + 1)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=3),
        min_size=1,
        max_size=4,
    )
)
def test_bwt_merge_matches_global_suffix_and_lcp_arrays(shards):
    texts = [
        np.array(
            [symbol for string in shard for symbol in [*string, bwt.END_MARKER]],
            np.uint8,
        )
        for shard in shards
    ]
    suffix_arrays, transforms = zip(*map(bwt.transform, texts))
    offsets = np.cumsum([0, *map(len, texts)])
    interleave, lcp = bwt.merge(transforms, max_depth=13)

    symbols = [
        int(symbol) or position - 1000
        for position, symbol in enumerate(np.concatenate(texts))
    ]
    expected = sorted(range(len(symbols)), key=lambda position: symbols[position:])
    assert (
        np.concatenate(
            [
                suffix_array + offset
                for suffix_array, offset in zip(suffix_arrays, offsets)
            ]
        )[interleave].tolist()
        == expected
    )
    expected_lcp = [
        len(os.path.commonprefix([symbols[left:], symbols[right:]]))
        for left, right in zip(expected, expected[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(
    ("matcher", "separator"), [(long_factors, " "), (repeated_intervals, "")]
)
@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab", min_size=4, max_size=16), min_size=1, max_size=6))
def test_matchers_cover_exactly_the_repeated_windows(matcher, separator, strings):
    encoded = pa.array(
        [separator.join(string).encode() for string in strings]
    ).dictionary_encode()
    repeat_masks = {
        index: [False] * len(string) for index, string in enumerate(strings)
    }
    block = ExcerptBlock(
        encoded.dictionary, encoded.indices.to_numpy(), np.arange(len(strings))
    )
    for index, start, stop in zip(*matcher(block, 4)):
        repeat_masks[index][start:stop] = [True] * (stop - start)
    assert repeat_masks == flag_repeated_units(dict(enumerate(strings)), 4)
