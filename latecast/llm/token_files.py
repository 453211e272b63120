"""Read and write the token ids of a corpus as compressed files, sorted by ascending ``doc_id``.

A folder contains ``blocks/``, with one file per ``doc_id`` range, and ``shards/``, with the token count of each file.
The files are Parquet, which provides Spark's atomic task commits and splittable reads on any file system. Each row
holds one `latecast.llm.block_codec` block with the ids and lengths of its documents, and can be decoded independently.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.arrays import to_binary_column, lengths_to_bounds
from latecast.llm.block_codec import CorruptBlockError, decode_block, encode_block
from latecast.llm.runtime import (
    Columns,
    prepare_documents,
    map_partitions,
    materialize,
    text_slices,
)
from latecast.llm.tokenizing import Vocabulary
from latecast.sources.folders import Folder
from latecast.sources.tables import read_parquet

BLOCK_TOKENS = 2**21

_BLOCK_SCHEMA = "shard int, start_in_shard long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
_SHARD_SCHEMA = "shard int, n_tokens long"

# Blocks are large and already compressed. By default, Parquet would buffer 100 of them before flushing a row group.
_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    output: Folder,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and publish them as the next version under ``output``.

    Null or empty text is encoded as just ``end_id``, and an empty input produces a version with no blocks. A block
    contains only whole documents and is flushed soon after it reaches ``block_tokens`` tokens.
    """
    encode = partial(
        _encode_shard,
        Vocabulary(docs.sparkSession, tokenizer_path),
        end_id,
        block_tokens,
    )
    sorted_df = (
        prepare_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    with output.new_version() as staging_folder:
        blocks_df = materialize(
            map_partitions(sorted_df, encode, _BLOCK_SCHEMA),
            staging_folder / "blocks",
            _PARQUET_OPTIONS,
        )
        materialize(
            blocks_df.groupBy("shard")
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .coalesce(1),
            staging_folder / "shards",
        )


def read_token_files(folder: Folder) -> DataFrame:
    """Decode the latest version under ``folder``. A corrupt block fails the read.

    Returns one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` (including the
    end-of-document token) and ``ids`` (little-endian 32-bit).
    """
    version = folder.current()
    shards = sorted(read_parquet(version / "shards", _SHARD_SCHEMA).collect())
    shard_starts = accumulate((shard.n_tokens for shard in shards), initial=0)
    decode = partial(
        _decode_blocks,
        {shard.shard: start for shard, start in zip(shards, shard_starts)},
    )
    blocks_df = read_parquet(version / "blocks", _BLOCK_SCHEMA)
    return map_partitions(
        blocks_df, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_shard(
    vocabulary: Vocabulary,
    end_id: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    shard_id = TaskContext.get().partitionId()
    token_offset = 0
    for chunks in _iter_token_blocks(vocabulary, end_id, block_tokens, batches):
        doc_ids, lengths, token_ids = map(np.concatenate, zip(*chunks))
        yield [shard_id], [token_offset], [len(token_ids)], [doc_ids], [lengths], [
            encode_block(token_ids)
        ]
        token_offset += len(token_ids)


def _iter_token_blocks(
    vocabulary: Vocabulary,
    end_id: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    chunks, buffered_tokens = [], 0
    for docs in text_slices(batches, max_bytes=block_tokens // 4):
        token_ids, bounds = vocabulary.encode(docs["text"], end_id)
        chunks.append((docs["doc_id"].to_numpy(), np.diff(bounds), token_ids))
        buffered_tokens += len(token_ids)
        if buffered_tokens >= block_tokens:
            yield chunks
            chunks, buffered_tokens = [], 0
    if chunks:
        yield chunks


def _decode_blocks(
    shard_starts: Mapping[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for index in range(len(batch)):
            (row,) = batch.slice(index, 1).to_pylist()
            token_ids = decode_block(row["block"])
            bounds = lengths_to_bounds(row["lengths"])
            if bounds[-1] != len(token_ids):
                raise CorruptBlockError(
                    "The block doesn't match the lengths of its documents"
                )
            block_start = shard_starts[row["shard"]] + row["start_in_shard"]
            yield row["doc_ids"], block_start + bounds[:-1], row[
                "lengths"
            ], to_binary_column(token_ids, bounds)
