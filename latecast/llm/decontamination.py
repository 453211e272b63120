"""Detect documents that contain an exact or approximate match of a benchmark item."""

import math
from collections.abc import Callable
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.arrays import (
    lengths_to_bounds,
    find_words,
    flatten_bytes,
    hash_words,
    find_run_bounds,
)
from latecast.llm.edit_search import ItemIndex
from latecast.llm.runtime import (
    Columns,
    prepare_documents,
    map_texts,
    materialize_result,
)

EDIT_PERCENT = 20
MIN_ITEM_WORDS = 5

# With a 20% edit budget, passages of this length match any 13 consecutive words of an item.
PASSAGE_WORDS = 16

# The benchmark is indexed and broadcast in blocks of roughly this many text bytes. Each block costs one corpus scan.
BLOCK_BYTES = 2 * 2**20

_MAX_BLOCK_BYTES = 8 * 2**20
_MATCH_SCHEMA = "doc_id long, item_id long, is_whole boolean, start_word long, stop_word long, edits long"


class _IndexBlock(NamedTuple):
    """The pattern index for a block of benchmark items, and the bounds that group the patterns by item."""

    index: ItemIndex
    pattern_bounds: np.ndarray
    item_ids: pa.Array


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = EDIT_PERCENT,
    recall: float = 0.99,
    min_item_words: int = MIN_ITEM_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each benchmark ``text`` in the documents, within a word edit distance of ``edit_percent`` of its length.

    Case, punctuation and whitespace are ignored. There are no false positives and exact copies are always found;
    ``recall`` is the target for copies at the maximum edit distance. Null and empty texts never match, nor do items
    shorter than ``min_item_words`` words, which could occur in clean documents by chance. Item ids may be duplicated
    or null.

    Quoting or cleaning can leave only part of an item, so overlapping passages of ``passage_words`` words are matched
    in the same way. Pass None to disable passage matching.

    Returns one row per matching document and item: ``doc_id``, ``item_id``, whether the full item matched
    (``is_whole``), and the best match's range (``start_word`` to ``stop_word``) and exact edit distance (``edits``).
    """
    if not 0 <= edit_percent < 100 or min_item_words < 1:
        raise ValueError("A match must keep at least one word of its item")
    text_col = F.make_valid_utf8("text").alias("text")
    docs = prepare_documents(docs).select("doc_id", text_col)
    items_df = (
        benchmark.select(F.col("item_id").cast("long"), text_col)
        .dropna(subset="text")
        .distinct()
    )
    num_blocks = max(
        1,
        math.ceil(
            (items_df.select(F.sum(F.octet_length("text"))).first()[0] or 0)
            / block_bytes
        ),
    )
    items_df = items_df.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    )

    build_patterns = partial(
        _build_patterns, min_item_words, passage_words, edit_percent
    )
    match_dfs = [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    for block_id, size_bytes in (
        items_df.groupBy("block").agg(F.sum(F.octet_length("text"))).collect()
    ):
        if size_bytes > _MAX_BLOCK_BYTES:
            raise ValueError(
                f"A block of benchmark items has {size_bytes} bytes, which is too much to broadcast"
            )
        block_items = (
            items_df.where(F.col("block") == block_id)
            .toArrow()
            .sort_by([("item_id", "ascending"), ("text", "ascending")])
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_index_block(block_items, build_patterns, edit_percent, recall)
        )
        match_dfs.append(
            materialize_result(
                map_texts(
                    docs, partial(_search_index_block, broadcast_index), _MATCH_SCHEMA
                ),
                "benchmark-matches",
            )
        )
        broadcast_index.destroy()
    return reduce(DataFrame.union, match_dfs)


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched item count (``n_items``) and best-matching ``item_id``."""
    best_match = F.min(
        F.struct(~F.col("is_whole"), "edits", "item_id", "is_whole")
    ).alias("closest")
    match_summary_df = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match
    )
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(match_summary_df, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.is_whole",
        "closest.edits",
    )


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each lowercased word, and the bounds that group the words by text.

    Words are delimited by non-alphanumeric ASCII characters, the characters U+0080 to U+00BF, general
    punctuation (U+2000 to U+207F), and CJK punctuation (U+3000 to U+303F).
    """
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    in_word = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    lead_offsets = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    utf8_prefixes = data[lead_offsets].astype(np.int64) << 8 | data[lead_offsets + 1]
    in_word[lead_offsets[utf8_prefixes < 0xC300, None] + np.arange(2)] = False
    in_word[
        lead_offsets[np.isin(utf8_prefixes, [0xE280, 0xE281, 0xE380]), None]
        + np.arange(3)
    ] = False
    words = find_words(in_word, bounds)
    return hash_words(data, words), words.bounds


def _build_patterns(
    min_words: int, passage_words: int | None, edit_percent: int, item: np.ndarray
) -> list[np.ndarray]:
    """Return the full item, then its passages, which overlap enough for the edit budget to cover any misalignment."""
    if len(item) < min_words:
        return []
    if passage_words is None or len(item) <= passage_words:
        return [item]
    last_start = len(item) - passage_words
    starts = [
        *range(0, last_start, passage_words * edit_percent // 100 + 1),
        last_start,
    ]
    return [item, *(item[start : start + passage_words] for start in starts)]


def _build_index_block(
    items: pa.Table,
    build_patterns: Callable[[np.ndarray], list],
    edit_percent: int,
    recall: float,
) -> _IndexBlock:
    word_hashes, bounds = hash_normalized_words(items["text"])
    patterns_per_item = [
        build_patterns(item) for item in np.split(word_hashes, bounds[1:-1])
    ]
    index = ItemIndex(
        list(chain.from_iterable(patterns_per_item)), edit_percent, recall
    )
    return _IndexBlock(
        index,
        lengths_to_bounds(list(map(len, patterns_per_item))),
        items["item_id"].combine_chunks(),
    )


def _search_index_block(shared: Broadcast, docs: pa.RecordBatch) -> Columns:
    block: _IndexBlock = shared.value
    matches = list(block.index.search(*hash_normalized_words(docs["text"])))
    doc_indices, pattern_indices, starts, stops, edits = (
        np.array(matches, np.int64).reshape(-1, 5).T
    )
    item_indices = np.searchsorted(block.pattern_bounds, pattern_indices, "right") - 1
    is_whole = pattern_indices == block.pattern_bounds[item_indices]
    pair_keys = doc_indices * len(block.item_ids) + item_indices
    order = np.lexsort([stops, starts, edits, ~is_whole, pair_keys])
    best_indices = order[find_run_bounds(pair_keys[order])[:-1]]
    match_columns = (
        column[best_indices] for column in (is_whole, starts, stops, edits)
    )
    return (
        docs["doc_id"].take(doc_indices[best_indices]),
        block.item_ids.take(item_indices[best_indices]),
        *match_columns,
    )
