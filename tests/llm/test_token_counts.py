import random

import pytest
from tokenizers import Tokenizer

from latecast.llm.token_counts import SEGMENT_CHARS, apply_edits, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_doc_ids,
    generate_text,
)

EDITS_SCHEMA = (
    "doc_id long, edit_no int, position long, n_deleted long, inserted string"
)


def apply_random_edits(rng: random.Random, texts: dict[int, str]) -> list[tuple]:
    """Apply random edits to `texts` in place and return the edits. Positions are often at spaces or out of bounds."""
    edits = []
    for doc_id, text in texts.items():
        for edit_no in range(rng.choice([0, 1, 3, 30])):
            position = rng.randint(-2, len(text) + 2)
            position = rng.choice(
                [position, text.find(" ", position) + rng.randint(0, 1)]
            )
            n_deleted = rng.choice([None, -1, 0, 1, 1, 2, 150, 700])
            inserted = rng.choice(
                [None, "", " ", "\n ", "x", "'s", "́", "🙂", generate_text(rng, 200)]
            )
            start = min(max(position, 0), len(text))
            text = (
                text[:start] + (inserted or "") + text[start + max(n_deleted or 0, 0) :]
            )
            edits.append((doc_id, edit_no, position, n_deleted, inserted))
        texts[doc_id] = text
    rng.shuffle(edits)
    return edits


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_incremental_counts_match_full_retokenization(spark, tokenizer_dir, vocabulary):
    rng = random.Random(3)
    path = str(tokenizer_dir / vocabulary)
    tokenizer = Tokenizer.from_file(path)
    texts = assign_doc_ids(
        [generate_text(rng, rng.randint(1, 400)) for _ in range(80)]
        + ["x" * 2000]
        + EDGE_CASE_TEXTS * 2
    )
    counts_df = count_tokens(make_documents_df(spark, texts), path)
    texts = {doc_id: text or "" for doc_id, text in texts.items()}
    ignored_edits = [
        (None, 0, 0, 1, "x"),
        (1, 0, 0, 1, "x"),
        (next(iter(texts)), None, None, 1, "x"),
    ]
    for _ in range(3):
        expected = [
            (doc_id, text, len(tokenizer.encode(text, add_special_tokens=False)))
            for doc_id, text in texts.items()
        ]
        assert sorted(
            counts_df.select("doc_id", "text", "n_tokens").collect()
        ) == sorted(expected)
        counts_df = apply_edits(
            counts_df,
            spark.createDataFrame(
                apply_random_edits(rng, texts) + ignored_edits, EDITS_SCHEMA
            ),
            path,
        )


def test_edit_to_long_text_retokenizes_only_nearby_segments(spark, ids_of):
    text = generate_text(random.Random(4), 50_000)
    edits_df = spark.createDataFrame([(1, 0, 100_000, 3, "new words")], EDITS_SCHEMA)
    (row,) = apply_edits(
        count_tokens(make_documents_df(spark, {1: text})), edits_df
    ).collect()
    assert (row.n_tokens_before, row.n_tokens, row.n_edits) == (
        len(ids_of(text)),
        len(ids_of(row.text)),
        1,
    )
    assert row.n_recounted_chars < 3 * SEGMENT_CHARS


def test_empty_input_returns_no_counts(spark):
    assert (
        apply_edits(
            count_tokens(make_documents_df(spark, {})),
            spark.createDataFrame([], EDITS_SCHEMA),
        ).collect()
        == []
    )
