"""Near-duplicate embedding detection: retrieve candidates by learned binary codes, then verify by exact cosine.

Identical vectors are deduplicated and counted. Only the codes are shuffled to the Hamming tables, whose buckets are
split into cells of bounded size and searched one pair of cells (a *tile*) at a time. Full vectors are joined only to
tiles where their code has a close neighbour. Each tile returns link counts and a spanning forest instead of its pairs.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.arrays import to_binary_column, flatten_bytes, to_list_column
from latecast.llm.binary_codes import CodeBook, learn_codes
from latecast.llm.components import connected_components, find_component_roots
from latecast.llm.runtime import (
    Columns,
    map_groups,
    map_partitions,
    deduplicate_by_id,
    prepare_for_skew_join,
    materialize,
    materialize_result,
    workspace,
)

MIN_COSINE = 0.95

# Maximum number of distinct vectors used to fit the codebook. All vectors are still indexed.
SAMPLE_SIZE = 8192

# Target number of unrelated vectors per bucket. The substring length grows with the vector count to maintain it.
_BUCKET_SIZE = 256
_TABLE_SHIFT = 56
_TILE_KEYS = ["bucket", "low_cell", "high_cell"]
_ENTRY_SCHEMA = (
    "bucket long, low_cell long, high_cell long, cell long, node long, code binary"
)


def cluster_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.999,
    sample_size: int = SAMPLE_SIZE,
    cell_size: int = 512,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``min_cosine`` and label the connected components.

    Similarities are computed in double precision, so there are no false positives. ``recall`` is the target fraction
    of pairs found exactly at the threshold; it is higher for more similar pairs. Vectors that are null, empty or
    zero, or contain a null or non-finite value, are never linked. Neither are pairs of different lengths.

    Returns one row per ``vec_id``, with ``n_links`` (the number of directly linked rows), ``component_id`` (the
    smallest id in its component) and ``kept`` (whether ``vec_id`` equals ``component_id``).
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    digest = F.struct(
        F.xxhash64("embedding").alias("low"),
        F.xxhash64(F.size("embedding"), "embedding").alias("high"),
    )
    rows = deduplicate_by_id(rows, "vec_id", "embedding").withColumn(
        "digest", F.when(is_valid, digest)
    )

    with workspace(vectors.sparkSession, "similar-embeddings") as folder:
        distinct_vectors = (
            rows.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        distinct_vectors = materialize(distinct_vectors, folder / "distinct")
        codes = _fit_codebook(distinct_vectors, min_cosine, recall, sample_size)
        candidates = map_groups(
            _assign_tiles(distinct_vectors, codes, cell_size),
            _TILE_KEYS,
            partial(_filter_candidate_rows, codes),
            _ENTRY_SCHEMA,
        )
        rerank = partial(_rerank, codes, min_cosine)
        with_vectors = candidates.join(distinct_vectors.drop("digest"), "node")
        matches = materialize(
            map_groups(
                with_vectors, _TILE_KEYS, rerank, "node long, root long, links long"
            ),
            folder / "found",
        )

        roots = connected_components(
            matches.where("root < node"), folder / "components"
        )
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        clusters = (
            distinct_vectors.drop("embedding")
            .join(link_counts, "node", "left")
            .join(roots, "node", "left")
        )
        component_id = F.coalesce("root", "node", "vec_id")
        result = rows.join(clusters, "digest", "left").select(
            "vec_id",
            (
                F.coalesce(F.col("copies") - 1, F.lit(0))
                + F.coalesce("links", F.lit(0))
            ).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
        return materialize_result(result, "embedding-classes")


def _fit_codebook(
    distinct_vectors: DataFrame, min_cosine: float, recall: float, sample_size: int
) -> CodeBook:
    count, dimensions = distinct_vectors.select(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not count:
        return CodeBook(np.zeros(1), np.zeros((1, 0)), tables=1, bits=0, radius=0)
    sample_key = F.pmod(F.xxhash64("node"), F.lit(2**32)) / 2**32
    sample = (
        distinct_vectors.where(sample_key < (sample_size + 100) / count)
        .orderBy(sample_key, "node")
        .limit(sample_size)
    )
    embeddings = sample.select("embedding").toArrow()["embedding"].combine_chunks()
    bits = min(max(round(math.log2(count / _BUCKET_SIZE)), 6), 32)
    return learn_codes(
        _normalize_rows(embeddings, dimensions), bits, min_cosine, recall
    )


def _assign_tiles(
    distinct_vectors: DataFrame, codes: CodeBook, cell_size: int
) -> DataFrame:
    """Assign each code to a cell in each of its buckets, and replicate it to every tile that includes that cell."""
    encode = partial(_encode_batch, codes)
    encoded = map_partitions(
        distinct_vectors.select("node", "embedding"),
        partial(map, encode),
        "node long, code binary, buckets array<long>",
    )
    entries = encoded.select("node", "code", F.explode("buckets").alias("bucket"))
    oversized_buckets = (
        entries.groupBy("bucket")
        .agg(F.ceil(F.count("*") / cell_size).alias("cells"))
        .where("cells > 1")
    )
    n_cells = F.coalesce("cells", F.lit(1))
    return (
        entries.join(prepare_for_skew_join(oversized_buckets), "bucket", "left")
        .withColumn("cell", F.pmod(F.xxhash64("node"), n_cells))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_cells - 1)))
        .select(
            "bucket",
            F.least("cell", "partner").alias("low_cell"),
            F.greatest("cell", "partner").alias("high_cell"),
            "cell",
            "node",
            "code",
        )
    )


def _encode_batch(codes: CodeBook, batch: pa.RecordBatch) -> Columns:
    """Compute each vector's code and bucket keys. A key packs the table index, vector length and code substring."""
    substrings = codes.substrings(
        _normalize_rows(batch["embedding"], len(codes.centre))
    )
    lengths = batch["embedding"].value_lengths().to_numpy().astype(np.int64)
    buckets = (
        np.arange(codes.tables) << _TABLE_SHIFT | lengths[:, None] << 32 | substrings
    )
    bounds = np.arange(len(batch) + 1) * codes.tables
    return (
        batch["node"],
        to_binary_column(substrings.ravel(), bounds),
        to_list_column(buckets.ravel(), bounds),
    )


def _find_candidate_pairs(
    codes: CodeBook, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs within the Hamming radius, excluding those covered by another tile or an earlier table."""
    substrings = (
        flatten_bytes(tile["code"])[0].view(codes.substring_type).reshape(len(tile), -1)
    )
    bucket, low_cell, high_cell = (tile[name][0].as_py() for name in _TILE_KEYS)
    low_rows, high_rows = (
        np.flatnonzero(tile["cell"].to_numpy() == cell)
        for cell in (low_cell, high_cell)
    )
    distances = np.zeros((len(low_rows), len(high_rows)), np.uint16)
    for word in np.pad(substrings, [(0, 0), (0, -codes.tables % 8)]).view(np.uint64).T:
        distances += np.bitwise_count(word[low_rows, None] ^ word[high_rows])
    within_radius = distances <= codes.radius
    left, right = np.nonzero(
        np.triu(within_radius, 1) if low_cell == high_cell else within_radius
    )
    left, right = low_rows[left], high_rows[right]
    for earlier_substrings in substrings.T[: bucket >> _TABLE_SHIFT]:
        is_new = earlier_substrings[left] != earlier_substrings[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _filter_candidate_rows(codes: CodeBook, tile: pa.Table) -> Columns:
    rows = np.flatnonzero(
        np.bincount(np.concatenate(_find_candidate_pairs(codes, tile)))
    )
    return [column.combine_chunks() for column in tile.take(rows).columns]


def _rerank(codes: CodeBook, min_cosine: float, tile: pa.Table) -> Columns:
    left, right = _find_candidate_pairs(codes, tile)
    vectors = _scale_rows(tile["embedding"].combine_chunks(), len(codes.centre))
    norms = np.linalg.norm(vectors, axis=1)
    is_match = (vectors @ vectors.T)[left, right] / (
        norms[left] * norms[right]
    ) >= min_cosine
    left, right = left[is_match], right[is_match]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = (
        np.bincount(left, copies[right], len(tile))
        + np.bincount(right, copies[left], len(tile))
    ).astype(np.int64)
    return (
        nodes[n_links > 0],
        find_component_roots(nodes, left, right)[n_links > 0],
        n_links[n_links > 0],
    )


def _scale_rows(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Zero-pad the vectors and scale each by a power of two, which is exact and keeps squared norms in float range."""
    rows = np.zeros((len(embeddings), dimensions))
    rows[np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _normalize_rows(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    rows = _scale_rows(embeddings, dimensions)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
