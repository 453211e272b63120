"""Cross-document passage deduplication using word-level relative Lempel-Ziv parsing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.anchors import WindowSpec
from latecast.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    ranges_to_mask,
    extract_ranges,
    flatten_bytes,
    min_per_group,
    bounds_to_item_indices,
    expand_ranges,
    split_on_whitespace,
)
from latecast.llm.repeats import (
    SPANS_SCHEMA,
    ExcerptBlock,
    PartitionConfig,
    flatten_spans,
    with_repeated_spans,
)
from latecast.llm.runtime import Columns, prepare_documents, map_texts

MIN_WORDS = 13


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    sizing: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every word covered by a ``min_words``-word window that also occurs in a document with a smaller id.

    Words are split on whitespace and compared without normalization. Null text is treated as empty, all windows are
    matched against the original input, and repeats within a single document are kept. The result is exact:
    `latecast.llm.repeats` routes each excerpt of a document to the only reference block that can contain a long factor
    of it, which is equivalent to parsing against all blocks.

    Returns one row per document: ``doc_id``, ``spans`` (the maximal removed word ranges), ``n_words``,
    ``n_removed`` and ``text`` (the remaining words, joined by single spaces).
    """
    spans_df = with_repeated_spans(
        prepare_documents(docs),
        WindowSpec(min_words, of_words=True),
        long_factors,
        sizing,
    )
    deduplicated_df = map_texts(
        spans_df,
        _remove_spans,
        f"doc_id long, {SPANS_SCHEMA}, n_words long, n_removed long, text binary",
    )
    return deduplicated_df.withColumn("text", F.col("text").cast("string"))


class ReferenceIndex:
    """A trie of a reference block's suffixes with at least ``min_length`` words, built and traversed level by level.

    Each node stores the smallest id of any document containing its word sequence, so a single index serves as the
    reference for every document.
    """

    def __init__(
        self,
        word_ids: np.ndarray,
        bounds: np.ndarray,
        min_doc_ids: np.ndarray,
        min_length: int,
    ):
        self._words = word_ids
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        suffix_counts = np.diff(bounds) - min_length + 1
        positions = expand_ranges(bounds[:-1], suffix_counts)
        text_indices = bounds_to_item_indices(lengths_to_bounds(suffix_counts))
        nodes = np.zeros(len(positions), np.int64)
        while len(positions):
            edges, nodes = np.unique(
                nodes << 32 | word_ids[positions], return_inverse=True
            )
            self._levels.append(
                (edges, min_per_group(min_doc_ids[text_indices], nodes, len(edges)))
            )
            has_next = positions + 1 < bounds[text_indices + 1]
            positions = positions[has_next] + 1
            text_indices = text_indices[has_next]
            nodes = nodes[has_next]

    def longest_matches(
        self, starts: np.ndarray, stops: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of each word range's longest prefix found in a document with an id below ``doc_ids``."""
        lengths = np.zeros(len(starts), np.int64)
        active = np.arange(len(starts))
        nodes = lengths.copy()
        for depth, (edges, min_doc_ids) in enumerate(self._levels):
            positions = starts[active] + depth
            edge_keys = nodes << 32 | self._words.take(positions, mode="clip")
            nodes = np.searchsorted(edges, edge_keys).clip(max=len(edges) - 1)
            matched = (
                (positions < stops[active])
                & (edges[nodes] == edge_keys)
                & (min_doc_ids[nodes] < doc_ids[active])
            )
            active, nodes = active[matched], nodes[matched]
            if not len(active):
                break
            lengths[active] += 1
        return lengths


def long_factors(
    block: ExcerptBlock, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedily factorize all excerpts against earlier documents and return the factors of at least ``width`` words.

    A greedy parse can split a long match in two, so every window that crosses the end of a factor is also looked up.
    """
    data, byte_bounds = flatten_bytes(block.texts)
    starts, stops, bounds = split_on_whitespace(data, byte_bounds)
    word_ids = (
        extract_ranges(data, starts, stops)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    reference = ReferenceIndex(word_ids, bounds, block.first_holders(), width)
    excerpt_starts = bounds[block.text_of]
    excerpt_stops = bounds[block.text_of + 1]

    factors = []
    excerpt_indices = np.arange(len(excerpt_starts))
    positions = excerpt_starts
    while len(excerpt_indices):
        lengths = reference.longest_matches(
            positions, excerpt_stops[excerpt_indices], block.doc_ids[excerpt_indices]
        )
        factors.append((excerpt_indices, positions, positions + lengths))
        positions = positions + np.maximum(lengths, 1)
        has_window = positions + width <= excerpt_stops[excerpt_indices]
        excerpt_indices = excerpt_indices[has_window]
        positions = positions[has_window]

    excerpt_indices, starts, stops = map(np.concatenate, zip(*factors))
    first_window_starts = np.maximum(starts + 1, stops - width + 1)
    window_counts = np.maximum(
        np.minimum(stops, excerpt_stops[excerpt_indices] - width + 1)
        - first_window_starts,
        0,
    )
    excerpt_indices = np.repeat(excerpt_indices, window_counts)
    positions = expand_ranges(first_window_starts, window_counts)
    factors.append(
        (
            excerpt_indices,
            positions,
            positions
            + reference.longest_matches(
                positions,
                excerpt_stops[excerpt_indices],
                block.doc_ids[excerpt_indices],
            ),
        )
    )

    excerpt_indices, starts, stops = map(np.concatenate, zip(*factors))
    is_long = stops - starts >= width
    return (
        excerpt_indices[is_long],
        (starts - excerpt_starts[excerpt_indices])[is_long],
        (stops - excerpt_starts[excerpt_indices])[is_long],
    )


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    data, byte_bounds = flatten_bytes(docs["text"])
    words = split_on_whitespace(data, byte_bounds)
    retained_indices = np.flatnonzero(
        ~ranges_to_mask(len(words.starts), *flatten_spans(docs["spans"], words.bounds))
    )
    retained_bounds = np.searchsorted(retained_indices, words.bounds)

    # Keep the whitespace byte after each retained word, except a document's last, and normalize it to a space.
    needs_separator = np.ones(len(retained_indices) + 1, bool)
    needs_separator[retained_bounds] = False
    starts = words.starts[retained_indices]
    stops = words.stops[retained_indices] + needs_separator[1:]
    data = data.copy()
    data[stops[needs_separator[1:]] - 1] = ord(" ")
    texts = to_binary_column(
        data[ranges_to_mask(len(data), starts, stops)],
        lengths_to_bounds(stops - starts)[retained_bounds],
    )
    return (
        docs["doc_id"],
        docs["spans"],
        np.diff(words.bounds),
        np.diff(words.bounds - retained_bounds),
        texts,
    )
