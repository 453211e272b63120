import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from latecast.llm.decontamination import (
    contamination_report,
    find_benchmark_items,
    hash_normalized_words,
)
from latecast.llm.edit_search import ItemIndex, find_best_match_end
from latecast.llm.queries import benchmark_decontamination, read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def edit_distances_by_end_position(pattern, text) -> list[int]:
    row = [0] * (len(text) + 1)
    for prefix_length, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [prefix_length]
        for i, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (symbol != pattern_symbol),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["changed"], ["added", words[position]]]
        )
    return words


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_bit_vector_edit_distance_matches_brute_force(pattern, text):
    distances = edit_distances_by_end_position(pattern, text)
    assert find_best_match_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_meets_target_recall_at_max_edit_distance():
    rng = random.Random(11)
    items = [generate_text(rng, rng.randint(5, 90)).split() for _ in range(100)]
    variants = [
        apply_random_edits(rng, item, len(item) // 5 + extra_edits)
        for extra_edits in (0, 0, 0, 0, 3)
        for item in items
    ]
    texts = [
        generate_text(rng, rng.randint(0, 9)).split()
        + variant
        + generate_text(rng, rng.randint(0, 9)).split()
        for variant in variants
    ]
    word_hashes, offsets = hash_normalized_words(pa.array(map(" ".join, items)))
    index = ItemIndex(
        np.split(word_hashes, offsets[1:-1]), edit_percent=20, recall=0.99
    )
    matches = list(index.search(*hash_normalized_words(pa.array(map(" ".join, texts)))))

    for text_idx, item_idx, start, stop, edits in matches:
        assert (
            edits
            == edit_distances_by_end_position(
                items[item_idx], texts[text_idx][start:stop]
            )[-1]
            <= len(items[item_idx]) // 5
        )
    ground_truth = [
        (
            text_idx,
            text_idx % 100,
            min(edit_distances_by_end_position(items[text_idx % 100], texts[text_idx])),
        )
        for text_idx in range(500)
    ]
    expected = {
        (text_idx, item_idx, edits)
        for text_idx, item_idx, edits in ground_truth
        if edits <= len(items[item_idx]) // 5
    }
    assert (
        len(expected & {(match.text, match.item, match.edits) for match in matches})
        >= 0.99 * len(expected)
        >= 396
    )


def test_matching_ignores_case_and_punctuation(spark):
    rng = random.Random(12)
    first_item = generate_text(rng, 20)
    second_item = generate_text(rng, 30)
    long_item = generate_text(rng, 500)
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, long_item),
        (4, None),
        (5, ""),
        (6, "ba ko"),
    ]
    halves = " ".join(first_item.split()[:10]), " ".join(first_item.split()[10:])
    texts = {
        1: f"{generate_text(rng, 100_000)} “{first_item.upper().replace(' ', ', ')}”",
        2: f"{second_item}\n{' '.join(apply_random_edits(rng, long_item.split(), 60))}",
        3: halves[0],
        4: halves[1],
        5: " ".join(reversed(first_item.split())),
    } | dict(enumerate(EDGE_CASE_TEXTS, 10))
    docs_df = make_documents_df(spark, texts)
    matches_df = find_benchmark_items(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), block_bytes=1000
    )
    assert matches_df.where("doc_id = 1").collect() == [
        (1, 1, True, 100_000, 100_020, 0)
    ]
    report_df = contamination_report(docs_df, matches_df).select(
        "doc_id", "contaminated", "n_items"
    )
    assert sorted(report_df.collect()) == [
        (doc_id, doc_id < 3, doc_id if doc_id < 3 else 0) for doc_id in texts
    ]


def test_detects_13_word_overlap_but_not_8_word_overlap(spark):
    rng = random.Random(14)
    item = generate_text(rng, 50).split()
    passages = {
        100 * size + start: item[start : start + size]
        for size in (8, 13)
        for start in range(38)
    }
    texts = {
        doc_id: " ".join([generate_text(rng, 9), *passage, generate_text(rng, 9)])
        for doc_id, passage in passages.items()
    }
    docs_df = make_documents_df(spark, texts)
    benchmark_df = spark.createDataFrame([(1, " ".join(item))], ITEMS_SCHEMA)
    matches_df = find_benchmark_items(docs_df, benchmark_df).select(
        "doc_id", "is_whole"
    )
    assert sorted(matches_df.collect()) == [
        (doc_id, False) for doc_id in range(1300, 1338)
    ]
    assert find_benchmark_items(docs_df, benchmark_df, passage_words=None).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, corpus_dir, corpus):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(row.text)
        for row in read_table(spark, corpus_dir, "benchmark").collect()
    ]
    texts = {doc_id: normalize_text(text) for doc_id, text in corpus.items()}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_decontamination(spark, corpus_dir).collect()
    } == expected
    assert any(expected.values())


def test_empty_input_returns_no_matches(spark):
    text = "one two three four five"
    items_df = spark.createDataFrame([(1, text), (2, "")], ITEMS_SCHEMA)
    assert find_benchmark_items(make_documents_df(spark, {}), items_df).collect() == []
    for benchmark_df in (items_df.limit(0), items_df.where("item_id = 2")):
        assert (
            find_benchmark_items(
                make_documents_df(spark, {1: text}), benchmark_df
            ).collect()
            == []
        )
