"""Best-fit packing of documents into training sequences. Only documents longer than a sequence are split."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    bounds_to_item_indices,
)
from latecast.llm.runtime import (
    Columns,
    prepare_documents,
    map_groups,
    map_texts,
    materialize,
)
from latecast.llm.tokenizing import Vocabulary
from latecast.sources.folders import new_scratch_folder

SEQUENCE_TOKENS = 2048

# Each shard leaves about one sequence partially filled, which is negligible next to the thousands it fills.
CHUNKS_PER_SHARD = 65_536

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"
_SEQUENCE_BITS = 32


class OpenSequences:
    """Segment tree that indexes partially filled sequences by remaining capacity.

    Leaf ``r`` lists the sequences with exactly ``r`` tokens of free space, and a node is marked if any leaf below it
    is non-empty. The best fit is the first marked leaf at or after a chunk's length, found with one upward and one
    downward traversal.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._marked = [False] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the fullest sequence it fits, or in a new one, and return the sequence id and offset."""
        remaining = self._tightest(length)
        if remaining is None:
            remaining = self.capacity
            sequence_id = self.opened
            self.opened += 1
        else:
            sequence_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(sequence_id)
            self._refresh(remaining - length)
        return sequence_id, self.capacity - remaining

    def _tightest(self, length: int) -> int | None:
        marked, node = self._marked, self._leaves + length
        while not marked[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if marked[2 * node] else 2 * node + 1
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        marked = self._marked
        node = self._leaves + remaining
        has_sequences = bool(self._with_room[remaining])
        while node and marked[node] != has_sequences:
            marked[node] = has_sequences
            has_sequences = has_sequences or marked[node ^ 1]
            node >>= 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text is one token. Only
    documents longer than ``capacity`` are split, into full chunks and a remainder. Chunks are materialized once, and
    only their lengths are hash-partitioned into shards, independently of source and size. Each shard is packed by one
    task using best-fit decreasing; ties are broken by id, so task retries are deterministic.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` (token offset in the sequence) and ``ids`` (little-endian
    32-bit). Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    chunk_fn = partial(
        _tokenize_and_chunk,
        Vocabulary(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
    )
    chunks = map_texts(prepare_documents(docs), chunk_fn, _CHUNK_SCHEMA).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    chunks = materialize(
        chunks, new_scratch_folder(docs.sparkSession, "pieces"), {"compression": "zstd"}
    )
    shard = F.pmod(
        F.xxhash64("doc_id", "piece"),
        F.lit(max(1, math.ceil(chunks.count() / pieces_per_shard))),
    )
    lengths = chunks.select("doc_id", "piece", "length", shard.alias("shard"))
    placements = map_groups(
        lengths, ["shard"], partial(_best_fit_decreasing, capacity), _PLACEMENT_SCHEMA
    )
    packed = chunks.join(placements.hint("shuffle_hash"), ["doc_id", "piece"])
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_chunk(
    vocabulary: Vocabulary, capacity: int, end_id: int, docs: pa.RecordBatch
) -> Columns:
    ids, bounds = vocabulary.encode(docs["text"], end_id)
    first_chunks = lengths_to_bounds((np.diff(bounds) + capacity - 1) // capacity)
    doc_idx = bounds_to_item_indices(first_chunks)
    chunk_idx = np.arange(len(doc_idx)) - first_chunks[doc_idx]
    chunk_bounds = np.append(bounds[doc_idx] + chunk_idx * capacity, len(ids))
    return (
        docs["doc_id"].take(doc_idx),
        chunk_idx,
        chunk_idx * capacity,
        np.diff(chunk_bounds),
        to_binary_column(ids, chunk_bounds),
    )


def _best_fit_decreasing(capacity: int, shard: pa.Table) -> Columns:
    shard = shard.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    local_ids, offsets = np.array(
        list(map(OpenSequences(capacity).place, shard["length"].to_numpy().tolist()))
    ).T
    sequence_ids = shard["shard"][0].as_py() << _SEQUENCE_BITS | local_ids
    return shard["doc_id"].to_numpy(), shard["piece"].to_numpy(), sequence_ids, offsets
