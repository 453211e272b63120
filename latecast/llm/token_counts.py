"""Incremental token counting that avoids re-encoding a whole text after an edit.

A text is split into segments just before whitespace that follows a word. Tokenizers start a new pre-token there, so a
text's token count is the sum of its segments' counts. Each document stores two segment trees over its segments: one of
character counts, used to locate an edit, and one of token counts, whose root is the total.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.runtime import (
    SLICE_BYTES,
    SLICE_ROWS,
    Columns,
    prepare_documents,
    map_partitions,
    map_texts,
    text_slices,
)
from latecast.llm.tokenizing import Vocabulary

SEGMENT_CHARS = 128

_TOKEN_COUNT_SCHEMA = "doc_id long, text string, char_tree array<int>, token_tree array<int>, n_tokens long"
_SEGMENT_PATTERN = re.compile(rf".{{{SEGMENT_CHARS - 1}}}.*?\S(?=[ \n])|.+", re.DOTALL)


class SumTree:
    """A list-backed segment tree: node ``i`` is the sum of nodes ``2i`` and ``2i + 1``, and node 1 is the total."""

    def __init__(self, nodes: list[int]):
        self.nodes = nodes
        self._width = len(nodes) // 2

    @classmethod
    def over(cls, leaves: Sequence[int]) -> "SumTree":
        level = [*leaves, *[0] * ((1 << (len(leaves) - 1).bit_length()) - len(leaves))]
        nodes = level
        while len(level) > 1:
            level = [left + right for left, right in zip(level[::2], level[1::2])]
            nodes = level + nodes
        return cls([0, *nodes])

    @property
    def total(self) -> int:
        return self.nodes[1]

    def __getitem__(self, leaf: int) -> int:
        return self.nodes[self._width + leaf]

    def __setitem__(self, leaf: int, value: int) -> None:
        node = self._width + leaf
        delta = value - self[leaf]
        while node and delta:
            self.nodes[node] += delta
            node >>= 1

    def before(self, leaf: int) -> int:
        """Return the prefix sum of the leaves before ``leaf``."""
        node, total = self._width + leaf, 0
        while node > 1:
            total += self.nodes[node - 1] if node & 1 else 0
            node >>= 1
        return total

    def leaf_at(self, position: int) -> int:
        """Return the first leaf whose cumulative sum exceeds ``position``, or the last leaf if there is none."""
        node = 1
        while node < self._width:
            node *= 2
            if position >= self.nodes[node]:
                position -= self.nodes[node]
                node += 1
        return node - self._width

    def spliced(self, replacements: dict[int, list[int]]) -> "SumTree":
        """Return a new tree with each leaf in ``replacements`` replaced by zero or more leaves."""
        leaves = [
            value
            for leaf in range(self._width)
            for value in replacements.get(leaf, [self[leaf]])
        ]
        return SumTree.over(leaves or [0])


class CountedText:
    """A text with its character and token trees. Edits mark segments as stale, and `refresh` updates their counts."""

    def __init__(self, text: str, char_tree: SumTree, token_tree: SumTree):
        self.text = text
        self.chars = char_tree
        self.tokens = token_tree
        self.tokens_before = token_tree.total
        self.edits = 0
        self.recounted_chars = 0
        self._stale: set[int] = set()

    def edit(self, position: int, n_deleted: int, inserted_text: str) -> None:
        """Apply an edit and merge the affected segments into one stale segment.

        The merge covers one extra character on each side, so that the outer segment boundaries remain valid.
        """
        start = min(max(position, 0), len(self.text))
        stop = min(start + max(n_deleted, 0), len(self.text))
        leaf = self.chars.leaf_at(max(start - 1, 0))
        segment_end = self.chars.before(leaf) + self.chars[leaf]
        while segment_end <= stop and segment_end < len(self.text):
            next_leaf = self.chars.leaf_at(segment_end)
            segment_end += self.chars[next_leaf]
            self.chars[leaf] += self.chars[next_leaf]
            self.chars[next_leaf] = self.tokens[next_leaf] = 0
        self.chars[leaf] += len(inserted_text) - (stop - start)
        self.text = self.text[:start] + inserted_text + self.text[stop:]
        self._stale.add(leaf)
        self.edits += 1

    def stale_segments(self) -> dict[int, list[str]]:
        """Return the text of each stale leaf, split into new segments if it has grown too long."""
        starts = {leaf: self.chars.before(leaf) for leaf in self._stale}
        texts = {
            leaf: self.text[start : start + self.chars[leaf]]
            for leaf, start in starts.items()
        }
        return {
            leaf: _split_segments(text) if len(text) > 4 * SEGMENT_CHARS else [text]
            for leaf, text in texts.items()
        }

    def refresh(
        self, segments: dict[int, list[str]], token_counts: Iterator[int]
    ) -> None:
        """Update the trees, consuming one value from ``token_counts`` per segment returned by `stale_segments`."""
        counts_by_leaf = {
            leaf: list(islice(token_counts, len(texts)))
            for leaf, texts in segments.items()
        }
        if all(len(texts) == 1 for texts in segments.values()):
            for leaf, (count,) in counts_by_leaf.items():
                self.tokens[leaf] = count
        else:
            empty_leaves = {
                leaf: []
                for leaf in range(len(self.chars.nodes) // 2)
                if not self.chars[leaf]
            }
            self.chars = self.chars.spliced(
                {leaf: list(map(len, texts)) for leaf, texts in segments.items()}
                | empty_leaves
            )
            self.tokens = self.tokens.spliced(counts_by_leaf | empty_leaves)
        self.recounted_chars += sum(map(len, chain.from_iterable(segments.values())))
        self._stale.clear()


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Count each document's tokens, without adding special tokens. Null text is treated as empty and has zero tokens.

    Returns one row per document, to be stored and passed to `apply_edits`: ``doc_id``, ``text``, ``char_tree``,
    ``token_tree`` and ``n_tokens``.
    """
    return map_texts(
        prepare_documents(docs),
        partial(_build_count_trees, Vocabulary(docs.sparkSession, tokenizer_path)),
        _TOKEN_COUNT_SCHEMA,
    )


def apply_edits(
    counts_df: DataFrame, edits_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply edits to the output of `count_tokens` and re-encode only the changed segments. Use the same tokenizer.

    An edit replaces ``n_deleted`` code points at ``position`` in document ``doc_id`` with ``inserted``. Edits are
    applied in ``edit_no`` order (nulls first, ties broken by the other columns), each to the result of the previous
    one. Ranges are clipped to the text, and a null deletes or inserts nothing. Edits with a null position or no
    matching document are ignored. Edits are streamed, so memory use does not depend on how many a document has.

    Returns the columns of `count_tokens`, followed by ``n_tokens_before``, ``n_edits`` and ``n_recounted_chars``.
    """
    valid_edits_df = edits_df.select(
        F.col("doc_id").cast("long"),
        "edit_no",
        F.col("position").cast("long"),
        F.coalesce(F.col("n_deleted").cast("long"), F.lit(0)).alias("n_deleted"),
        F.coalesce("inserted", F.lit("")).alias("text"),
    ).dropna(subset=["doc_id", "position"])
    sorted_df = (
        counts_df.select("doc_id", "text", "char_tree", "token_tree")
        .unionByName(valid_edits_df, allowMissingColumns=True)
        .repartition("doc_id")
        .sortWithinPartitions(
            "doc_id", F.isnull("char_tree"), "edit_no", "position", "n_deleted", "text"
        )
        .select("doc_id", "text", "char_tree", "token_tree", "position", "n_deleted")
        .fillna(0)
    )
    recount = partial(
        _edit_and_recount, Vocabulary(counts_df.sparkSession, tokenizer_path)
    )
    return map_partitions(
        sorted_df,
        recount,
        f"{_TOKEN_COUNT_SCHEMA}, n_tokens_before long, n_edits long, n_recounted_chars long",
    )


def _split_segments(text: str) -> list[str]:
    return _SEGMENT_PATTERN.findall(text) or [""]


def _count_segment_tokens(
    vocabulary: Vocabulary, segment_groups: Iterator[list[str]]
) -> Iterator[int]:
    _, bounds = vocabulary.encode(
        pa.array(list(chain.from_iterable(segment_groups)), pa.large_string())
    )
    return iter(np.diff(bounds).tolist())


def _build_count_trees(vocabulary: Vocabulary, docs: pa.RecordBatch) -> Columns:
    segments_per_doc = [_split_segments(text) for text in docs["text"].to_pylist()]
    token_counts = _count_segment_tokens(vocabulary, segments_per_doc)
    char_trees = [
        SumTree.over(list(map(len, segments))).nodes for segments in segments_per_doc
    ]
    token_trees = [
        SumTree.over(list(islice(token_counts, len(segments))))
        for segments in segments_per_doc
    ]
    return (
        docs["doc_id"],
        docs["text"],
        char_trees,
        [tree.nodes for tree in token_trees],
        [tree.total for tree in token_trees],
    )


def _edit_and_recount(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    slices = (
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        for batch in text_slices(batches)
    )
    edited_docs, buffered_chars = {}, 0
    for doc_id, rows in groupby(
        chain.from_iterable(zip(*columns) for columns in slices), itemgetter(0)
    ):
        _, text, char_tree, token_tree, *_ = next(rows)
        if char_tree is None:
            continue
        doc = edited_docs[doc_id] = CountedText(
            text, SumTree(char_tree.tolist()), SumTree(token_tree.tolist())
        )
        for _, inserted_text, _, _, position, n_deleted in rows:
            doc.edit(int(position), int(n_deleted), inserted_text)
        buffered_chars += len(doc.text)
        if buffered_chars >= SLICE_BYTES or len(edited_docs) >= SLICE_ROWS:
            yield _recount(vocabulary, edited_docs)
            edited_docs, buffered_chars = {}, 0
    if edited_docs:
        yield _recount(vocabulary, edited_docs)


def _recount(vocabulary: Vocabulary, edited_docs: dict[int, CountedText]) -> Columns:
    stale_segments = [doc.stale_segments() for doc in edited_docs.values()]
    token_counts = _count_segment_tokens(
        vocabulary,
        chain.from_iterable(segments.values() for segments in stale_segments),
    )
    rows = []
    for (doc_id, doc), segments in zip(edited_docs.items(), stale_segments):
        doc.refresh(segments, token_counts)
        trees = doc.chars.nodes, doc.tokens.nodes
        rows.append(
            (
                doc_id,
                doc.text,
                *trees,
                doc.tokens.total,
                doc.tokens_before,
                doc.edits,
                doc.recounted_chars,
            )
        )
    return [list(column) for column in zip(*rows)]
