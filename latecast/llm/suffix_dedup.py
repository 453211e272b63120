"""Cross-document deduplication of byte substrings using merged Burrows-Wheeler transforms (BWTs)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from latecast.llm import bwt
from latecast.llm.anchors import WindowSpec
from latecast.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    ranges_to_mask,
    find_words,
    flatten_bytes,
    bounds_to_item_indices,
    expand_ranges,
)
from latecast.llm.repeats import (
    SPANS_SCHEMA,
    ExcerptBlock,
    PartitionConfig,
    flatten_spans,
    with_repeated_spans,
)
from latecast.llm.runtime import Columns, prepare_documents, map_texts

MIN_BYTES = 50

_TEXTS_PER_SHARD = 512


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sizing: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, null text is treated as empty, and all substrings are matched against the
    original input. Repeats within a single document are kept. The result is exact; see `latecast.llm.repeats` for how
    the work is partitioned.

    Returns one row per document: ``doc_id``, ``spans`` (the maximal removed ranges), ``n_bytes``, ``n_removed`` and
    ``kept``. The ``kept`` column is binary because a match may end inside a multi-byte character.
    """
    spans_df = with_repeated_spans(
        prepare_documents(docs),
        WindowSpec(min_bytes, of_words=False),
        repeated_intervals,
        sizing,
    )
    return map_texts(
        spans_df,
        _remove_spans,
        f"doc_id long, {SPANS_SCHEMA}, n_bytes long, n_removed long, kept binary",
    )


def repeated_intervals(
    block: ExcerptBlock, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find duplicate byte ranges by merging per-shard BWTs and scanning the longest common prefix (LCP) array.

    Merged rows that share a ``width``-byte prefix form an interval of identical windows. A window is a duplicate in
    every document except the one with the smallest id in its interval.
    """
    data, bounds = flatten_bytes(block.texts)
    symbols = np.insert(
        data.astype(np.min_scalar_type(int(data.max()) + 1)) + 1,
        bounds[1:],
        bwt.END_MARKER,
    )
    lengths = np.diff(bounds)
    bounds = bounds + np.arange(len(bounds))
    shard_bounds = np.append(bounds[:-1:_TEXTS_PER_SHARD], len(symbols))
    suffix_arrays, transforms = zip(
        *(
            bwt.transform(symbols[start:stop])
            for start, stop in zip(shard_bounds, shard_bounds[1:])
        )
    )
    interleave, lcp = bwt.merge(transforms, width)

    matches_previous = np.append(lcp >= width, False)
    matched_rows = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    interval_bounds = np.append(
        np.flatnonzero(~matches_previous[matched_rows]), len(matched_rows)
    )
    positions = np.concatenate(
        [
            start + suffix_array
            for start, suffix_array in zip(shard_bounds, suffix_arrays)
        ]
    )[interleave[matched_rows]]
    min_doc_ids = np.repeat(block.first_holders(), lengths + 1)
    min_doc_ids[positions] = np.repeat(
        np.minimum.reduceat(min_doc_ids[positions], interval_bounds[:-1]),
        np.diff(interval_bounds),
    )

    window_counts = lengths[block.text_of] - width + 1
    is_duplicate = min_doc_ids[
        expand_ranges(bounds[block.text_of], window_counts)
    ] < np.repeat(block.doc_ids, window_counts)
    window_bounds = lengths_to_bounds(window_counts)
    runs = find_words(is_duplicate, window_bounds)
    excerpt_indices = bounds_to_item_indices(runs.bounds)
    return (
        excerpt_indices,
        runs.starts - window_bounds[excerpt_indices],
        runs.stops - window_bounds[excerpt_indices] + width - 1,
    )


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    data, bounds = flatten_bytes(docs["text"])
    starts, stops = flatten_spans(docs["spans"], bounds)
    cumulative_removed = lengths_to_bounds(stops - starts)[
        np.searchsorted(starts, bounds)
    ]
    retained_bytes = to_binary_column(
        data[~ranges_to_mask(len(data), starts, stops)], bounds - cumulative_removed
    )
    return (
        docs["doc_id"],
        docs["spans"],
        np.diff(bounds),
        np.diff(cumulative_removed),
        retained_bytes,
    )
