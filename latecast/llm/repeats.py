"""Find every window in a corpus that also occurs in an earlier document, matching one block at a time.

An index of the whole corpus does not fit in a task, and comparing all pairs of blocks is quadratic. Blocks are built
by content instead: the excerpts from `latecast.llm.anchors` are partitioned by anchor, which co-locates identical
windows in the same block. Hashes only determine partitioning; matches are verified on the excerpt text.

1. Shuffle only the anchors to find those that occur in multiple documents. Nothing else can match.
2. Shuffle the excerpts with those anchors into blocks, and run the matcher on each block to find repeated spans.
3. Shuffle the matches back by document and merge them into maximal spans.

The records are small and numerous, so they are packed into a single row per document slice and bucket.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.anchors import (
    AnchoredTexts,
    Excerpts,
    WindowSpec,
    iter_anchored_chunks,
)
from latecast.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    min_per_group,
    to_list_column,
    mix_hashes,
    find_run_bounds,
)
from latecast.llm.runtime import (
    SLICE_BYTES,
    Columns,
    map_groups,
    map_partitions,
    materialize,
    materialize_result,
    stream_groups,
    text_slices,
    workspace,
)

SPANS_SCHEMA = "spans array<struct<start: int, stop: int>>"

_OCCURRENCE_DTYPE = np.dtype([("doc_id", "<i8"), ("tag", "<i4")])
_EXCERPT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<u2"),
        ("n_bytes", "<i4"),
        ("part", "u1"),
        ("is_copy", "?"),
    ]
)
_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("stop", "<i4")])
_PACKED_BUCKET_SCHEMA = "bucket int, records binary"

_MAX_WIDTH = 2**15
_MAX_HOT_ANCHORS = 2**18
_HOT_SAMPLE_COUNT = 8


class ExcerptBlock(NamedTuple):
    """A block of excerpts that can be matched independently. The text of excerpt ``i`` is ``texts[text_of[i]]``."""

    texts: pa.Array
    text_of: np.ndarray
    doc_ids: np.ndarray

    def first_holders(self) -> np.ndarray:
        """Return the smallest document id for each distinct text."""
        return min_per_group(self.doc_ids, self.text_of, len(self.texts))


class PartitionConfig(NamedTuple):
    """Partition sizes, which do not affect results. An anchor with about ``hot_count`` or more excerpts is hot."""

    anchors_per_bucket: int = 1_000_000
    excerpts_per_bucket: int = 200_000
    block_bytes: int = 2**19
    hot_count: int = 50_000
    slice_bytes: int = SLICE_BYTES


class HotAnchors(NamedTuple):
    """Sorted anchors that would skew a bucket (``frequent``), and those with many distinct excerpts (``varied``)."""

    frequent: np.ndarray
    varied: np.ndarray


# Returns possibly overlapping repeated ranges as (excerpt index, start, stop), with offsets in that excerpt's units.
Matcher = Callable[[ExcerptBlock, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def with_repeated_spans(
    docs: DataFrame, window_spec: WindowSpec, matcher: Matcher, sizing: PartitionConfig
) -> DataFrame:
    """Add a ``spans`` column of the maximal ranges covered by windows that also occur in a document with a smaller id.

    ``docs`` must have ``doc_id`` and ``text`` columns.
    """
    if not 0 < window_spec.width <= _MAX_WIDTH:
        raise ValueError(f"A window must be from 1 to {_MAX_WIDTH} units long")
    spark = docs.sparkSession
    hot = spark.sparkContext.broadcast(_estimate_hot_anchors(docs, window_spec, sizing))
    with workspace(spark, "repeats") as folder:
        shared_anchors = materialize(
            _find_shared_anchors(docs, window_spec, hot, sizing), folder
        )
        buckets = _bucket_count(
            shared_anchors.select(F.sum(F.size("tags"))), sizing.excerpts_per_bucket
        )
        # A hot excerpt's bucket depends on its slice. Sort so that slices are deterministic across task retries.
        tagged_docs = docs.join(
            shared_anchors.hint("shuffle_hash"), "doc_id"
        ).sortWithinPartitions("doc_id")
        partition_fn = partial(_partition_excerpts, hot, buckets)
        excerpts = _map_anchored(
            tagged_docs,
            window_spec,
            sizing,
            partition_fn,
            f"{_PACKED_BUCKET_SCHEMA}, texts binary",
        )
        match_fn = partial(_match_bucket, matcher, window_spec.width, sizing, buckets)
        matches = stream_groups(
            excerpts.repartitionById(buckets, "bucket"),
            ["bucket"],
            match_fn,
            _PACKED_BUCKET_SCHEMA,
        )
        spans = materialize_result(
            map_groups(
                matches, ["bucket"], _merge_spans, f"doc_id long, {SPANS_SCHEMA}"
            ),
            "repeated-spans",
        )
    return docs.join(spans.hint("shuffle_hash"), "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def flatten_spans(spans: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a ``spans`` column into start and stop offsets within the concatenated units of all its documents."""
    offsets = np.repeat(bounds[:-1], spans.value_lengths().to_numpy())
    starts, stops = spans.flatten().flatten()
    return offsets + starts.to_numpy(), offsets + stops.to_numpy()


def _map_anchored(
    docs: DataFrame,
    window_spec: WindowSpec,
    sizing: PartitionConfig,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each document slice and its `iter_anchored_chunks` output, and return the rows it yields."""

    def process_slice(batch: pa.RecordBatch) -> Iterator[Columns]:
        return func(
            batch, iter_anchored_chunks(batch["text"], window_spec, sizing.slice_bytes)
        )

    slice_fn = partial(text_slices, max_bytes=sizing.slice_bytes)
    return map_partitions(
        docs,
        lambda batches: chain.from_iterable(map(process_slice, slice_fn(batches))),
        schema,
    )


def _estimate_hot_anchors(
    docs: DataFrame, window_spec: WindowSpec, sizing: PartitionConfig
) -> HotAnchors:
    """Estimate hot anchors from a sample. Anchors that are missed or exceed the limit just skip skew handling."""
    sample = docs.sample(min(1.0, _HOT_SAMPLE_COUNT / sizing.hot_count), seed=0)
    top_anchors = (
        _map_anchored(
            sample,
            window_spec,
            sizing,
            _extract_anchors_and_hashes,
            "anchor long, excerpt long",
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("seen"),
            (F.count_distinct("excerpt") >= _HOT_SAMPLE_COUNT).alias("varied"),
        )
        .where(F.col("seen") >= _HOT_SAMPLE_COUNT)
        .orderBy(F.desc("seen"))
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()
    )
    anchors = top_anchors["anchor"].to_numpy().view(np.uint64)
    return HotAnchors(
        np.sort(anchors), np.sort(anchors[top_anchors["varied"].to_numpy()])
    )


def _extract_anchors_and_hashes(
    _: pa.RecordBatch, pieces: Iterator[AnchoredTexts]
) -> Iterator[Columns]:
    for chunk in pieces:
        excerpts = chunk.excerpts()
        yield excerpts.anchor.view(np.int64), chunk.hashes(excerpts).view(np.int64)


def _find_shared_anchors(
    docs: DataFrame, window_spec: WindowSpec, hot: Broadcast, sizing: PartitionConfig
) -> DataFrame:
    """Return each document's ``tags`` for anchors that may also occur in another. Documents with none are omitted."""
    unit_bytes = 6 if window_spec.of_words else 1
    bytes_per_anchor = unit_bytes * (window_spec.width / 4 + 1)
    buckets = _bucket_count(
        docs.select(F.sum(F.octet_length("text"))),
        bytes_per_anchor * sizing.anchors_per_bucket,
    )
    occurrences = _map_anchored(
        docs,
        window_spec,
        sizing,
        partial(_partition_anchors, hot, buckets),
        _PACKED_BUCKET_SCHEMA,
    )
    filter_fn = partial(_filter_shared_anchors, buckets)
    shared = map_groups(
        occurrences.repartitionById(buckets, "bucket"),
        ["bucket"],
        filter_fn,
        _PACKED_BUCKET_SCHEMA,
    )
    return map_groups(
        shared, ["bucket"], _group_tags_by_document, "doc_id long, tags array<int>"
    )


def _partition_anchors(
    hot: Broadcast, buckets: int, docs: pa.RecordBatch, pieces: Iterator[AnchoredTexts]
) -> Iterator[Columns]:
    """Hash-partition anchor occurrences into buckets.

    Hot anchors are assumed to be shared, and are partitioned by document into buckets with negative ids.
    """
    for chunk in pieces:
        excerpts = chunk.excerpts()
        occurrences = _build_records(
            _OCCURRENCE_DTYPE,
            docs["doc_id"].to_numpy()[excerpts.text],
            _anchor_tag(excerpts.anchor),
        )
        bucket_ids = _hash_bucket(excerpts.anchor, buckets)
        is_hot = _isin_sorted(excerpts.anchor, hot.value.frequent)
        bucket_ids[is_hot] = ~_document_bucket(occurrences[is_hot], buckets)
        yield _pack_by_bucket(bucket_ids, occurrences)


def _filter_shared_anchors(buckets: int, parcels: pa.Table) -> Columns:
    occurrences = _unpack_records(parcels, _OCCURRENCE_DTYPE)
    if parcels["bucket"][0].as_py() >= 0:
        by_tag = np.sort(
            occurrences["tag"].astype(np.int64) << 32 | np.arange(len(occurrences))
        )
        is_repeat = by_tag[1:] >> 32 == by_tag[:-1] >> 32
        occurrences = occurrences.take(
            by_tag[np.append(is_repeat, False) | np.append(False, is_repeat)]
            & 0xFFFFFFFF
        )
        runs = find_run_bounds(occurrences["tag"])
        doc_ids = occurrences["doc_id"].copy()
        is_shared = np.minimum.reduceat(doc_ids, runs[:-1]) != np.maximum.reduceat(
            doc_ids, runs[:-1]
        )
        occurrences = occurrences.compress(np.repeat(is_shared, np.diff(runs)))
    return _pack_by_bucket(_document_bucket(occurrences, buckets), occurrences)


def _group_tags_by_document(parcels: pa.Table) -> Columns:
    occurrences = _unpack_records(parcels, _OCCURRENCE_DTYPE)
    occurrences = occurrences.take(np.argsort(occurrences["doc_id"]))
    runs = find_run_bounds(occurrences["doc_id"])
    return occurrences["doc_id"][runs[:-1]], to_list_column(
        occurrences["tag"].copy(), runs
    )


def _partition_excerpts(
    hot: Broadcast, buckets: int, docs: pa.RecordBatch, pieces: Iterator[AnchoredTexts]
) -> Iterator[Columns]:
    shared_tags = np.sort(docs["tags"].flatten().to_numpy())
    for chunk in pieces:
        excerpts = chunk.excerpts()
        candidates = excerpts.where(
            _isin_sorted(_anchor_tag(excerpts.anchor), shared_tags)
        )
        yield _pack_excerpts(
            chunk, candidates, docs["doc_id"].to_numpy(), hot.value, buckets
        )


def _pack_excerpts(
    chunk: AnchoredTexts,
    excerpts: Excerpts,
    batch_doc_ids: np.ndarray,
    hot: HotAnchors,
    buckets: int,
) -> Columns:
    """Pack excerpts by bucket, deduplicating hot excerpts before the shuffle.

    Among identical hot excerpts, only those from the earliest document are sent to their block. Excerpts with a
    ``varied`` anchor are split into single windows.
    """
    is_varied = _isin_sorted(excerpts.anchor, hot.varied)
    unsplit = excerpts.where(~is_varied)
    split = chunk.single_windows(excerpts.where(is_varied))
    is_hot = np.append(
        _isin_sorted(unsplit.anchor, hot.frequent), np.ones(len(split.anchor), bool)
    )
    excerpts = Excerpts(*map(np.concatenate, zip(unsplit, split)))

    texts = chunk.contents(excerpts)
    doc_ids = batch_doc_ids[excerpts.text]
    is_duplicate = np.zeros(len(texts), bool)
    is_duplicate[is_hot] = _is_later_duplicate(texts.filter(is_hot), doc_ids[is_hot])
    starts = chunk.places(excerpts)
    block_keys = excerpts.anchor >> np.uint64(56)
    texts = pc.if_else(is_duplicate, b"", texts)
    sizes = excerpts.stop - excerpts.start, pc.binary_length(texts).to_numpy()
    records = _build_records(
        _EXCERPT_DTYPE, doc_ids, starts, *sizes, block_keys, is_duplicate
    )
    bucket_ids = np.where(
        is_duplicate,
        _document_bucket(records, buckets),
        _hash_bucket(excerpts.anchor, buckets),
    )
    return _pack_by_bucket(bucket_ids, records, texts)


def _match_bucket(
    matcher: Matcher,
    width: int,
    sizing: PartitionConfig,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Run the matcher on each block of a bucket.

    If the bucket grows too large while being read, duplicates are emitted as spans and dropped from the buffer.
    """
    records = np.empty(0, _EXCERPT_DTYPE)
    texts = pa.array([], pa.large_binary())
    for batch in batches:
        new_records = _unpack_records(batch, _EXCERPT_DTYPE)
        records = np.concatenate([records, new_records])
        texts = pa.concat_arrays([texts, _unpack_texts(batch, new_records["n_bytes"])])
        if len(records) > 2 * sizing.excerpts_per_bucket:
            records["is_copy"] |= _is_later_duplicate(texts, records["doc_id"])
        duplicates = records.compress(records["is_copy"])
        stops = duplicates["start"] + duplicates["length"]
        yield _partition_spans(
            _build_records(
                _SPAN_DTYPE, duplicates["doc_id"], duplicates["start"], stops
            ),
            buckets,
        )
        records, texts = records.compress(~records["is_copy"]), texts.filter(
            ~records["is_copy"]
        )

    spans = [np.empty(0, _SPAN_DTYPE)]
    block_ids = records["part"] % np.int64(texts.nbytes // sizing.block_bytes + 1)
    for block_id in np.flatnonzero(np.bincount(block_ids)):
        indices = np.flatnonzero(block_ids == block_id)
        doc_ids = records["doc_id"][indices]
        offsets = records["start"][indices]
        matched, starts, stops = matcher(
            _build_block(texts.take(indices), doc_ids), width
        )
        spans.append(
            _build_records(
                _SPAN_DTYPE,
                doc_ids[matched],
                offsets[matched] + starts,
                offsets[matched] + stops,
            )
        )
    yield _partition_spans(np.concatenate(spans), buckets)


def _partition_spans(spans: np.ndarray, buckets: int) -> Columns:
    return _pack_by_bucket(_document_bucket(spans, buckets), spans)


def _merge_spans(parcels: pa.Table) -> Columns:
    """Merge overlapping or adjacent spans within each document.

    Starts and stops are sorted independently, so there is a gap wherever a start exceeds the previous stop.
    """
    spans = _unpack_records(parcels, _SPAN_DTYPE)
    doc_ids, doc_idx = np.unique(spans["doc_id"], return_inverse=True)
    starts = np.sort(doc_idx << 32 | spans["start"])
    stops = np.sort(doc_idx << 32 | spans["stop"])
    is_gap = starts[1:] > stops[:-1]
    starts = starts[np.append(True, is_gap)]
    stops = stops[np.append(is_gap, True)]
    merged = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return doc_ids, to_list_column(merged, find_run_bounds(starts >> 32))


def _build_block(texts: pa.Array, doc_ids: np.ndarray) -> ExcerptBlock:
    encoded = texts.dictionary_encode()
    return ExcerptBlock(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), doc_ids
    )


def _is_later_duplicate(texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    block = _build_block(texts, doc_ids)
    return doc_ids > block.first_holders()[block.text_of]


def _bucket_count(total_df: DataFrame, per_bucket: float) -> int:
    """Return a bucket count (one task each) large enough to keep buckets small and use the whole cluster."""
    shuffle_partitions = int(
        total_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, math.ceil((total_df.first()[0] or 0) / per_bucket))


def _anchor_tag(anchors: np.ndarray) -> np.ndarray:
    """Return the high 32 bits, which identify an anchor within its bucket. A collision only costs an extra excerpt."""
    return (anchors >> np.uint64(32)).astype(np.int32)


def _hash_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes & np.uint64(0xFFFFFFFF)).view(np.int64) * buckets >> 32


def _document_bucket(records: np.ndarray, buckets: int) -> np.ndarray:
    return _hash_bucket(mix_hashes(records["doc_id"].astype(np.uint64)), buckets)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def _pack_by_bucket(
    bucket_ids: np.ndarray, records: np.ndarray, texts: pa.Array | None = None
) -> Columns:
    """Pack records into one row per bucket, along with their compressed ``texts`` if provided."""
    sort_keys = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids)))
    order = sort_keys & 0xFFFFFFFF
    runs = find_run_bounds(sort_keys >> 32)
    columns = [sort_keys[runs[:-1]] >> 32, to_binary_column(records.take(order), runs)]
    if texts is not None:
        data, bounds = flatten_bytes(texts.take(order))
        codec = pa.Codec("zstd")
        columns.append(
            [
                codec.compress(data[start:stop], asbytes=True)
                for start, stop in pairwise(bounds[runs])
            ]
        )
    return columns


def _unpack_records(parcels: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    return flatten_bytes(parcels["records"])[0].view(dtype)


def _unpack_texts(parcels: pa.RecordBatch, sizes: np.ndarray) -> pa.Array:
    frames = pa.BufferReader(pa.py_buffer(flatten_bytes(parcels["texts"])[0]))
    return to_binary_column(
        np.frombuffer(pa.CompressedInputStream(frames, "zstd").read(), np.uint8),
        lengths_to_bounds(sizes),
    )
