import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from latecast.llm.binary_codes import learn_rotation
from latecast.llm.embedding_dedup import cluster_similar_embeddings
from latecast.llm.queries import embedding_near_dedup, read_table
from tests.llm.corpora import CONFLICTING_COLUMNS, find_connected_components


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    df = spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    ).coalesce(3)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def rotate_vectors(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    vectors, noise = normalize_vectors(vectors), rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("offset", [0, 1.5])
def test_matches_only_pairs_above_similarity_threshold(spark, offset):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((1500, 64)) * np.linspace(0.5, 2, 64) + offset
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors[:1000], 0.950001),
            rotate_vectors(rng, base_vectors[1000:], 0.949999),
        ]
    )
    clusters_df = cluster_similar_embeddings(
        make_embeddings_df(spark, list(vectors)), sample_size=1000
    )
    actual = np.array([row.n_links for row in sorted(clusters_df.collect())])
    expected = np.array([n_links for _, n_links, _, _ in brute_force_dedup(vectors)])
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 1900


def test_large_duplicate_cluster_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    duplicates = np.tile(rng.standard_normal(32), (150, 1))
    vectors = rng.permutation(
        np.vstack(
            [
                duplicates,
                3 * rotate_vectors(rng, duplicates, 0.995),
                rng.standard_normal((400, 32)),
            ]
        )
    )
    clusters_df = cluster_similar_embeddings(
        make_embeddings_df(spark, list(vectors)), cell_size=40
    )
    assert sorted(clusters_df.collect()) == brute_force_dedup(vectors)


def test_invalid_or_mismatched_vectors_form_singleton_clusters(spark):
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2 + [[1.0, 2.0, 0.0]]
    parallel_vectors = [[1.0, 2.0], [1e300, 2e300], [1e-300, 2e-300]]
    embeddings_df = make_embeddings_df(
        spark,
        edge_case_vectors + parallel_vectors + [[1.0, 2.0]] * 2,
        ids=[*range(16), 13, None],
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(13)] + [
        (vec_id, 2, 13, vec_id == 13) for vec_id in (13, 14, 15)
    ]
    assert sorted(cluster_similar_embeddings(embeddings_df).collect()) == expected


@pytest.mark.parametrize("vectors", [[], [None], [[2.0]]])
def test_handles_empty_and_single_row_input(spark, vectors):
    assert cluster_similar_embeddings(make_embeddings_df(spark, vectors)).collect() == [
        (0, 0, 0, True)
    ] * len(vectors)


def test_sample_data_matches_brute_force(spark, corpus_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, corpus_dir, "embeddings").collect())
        ]
    )
    assert sorted(
        embedding_near_dedup(spark, corpus_dir).collect()
    ) == brute_force_dedup(vectors)


def test_learned_rotation_reduces_quantization_error_with_balanced_bits():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((2000, 8)) * 2.0 ** -np.arange(8)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(8), abs=1e-9)
    assert np.abs(points @ rotation).sum() > 1.5 * np.abs(points).sum()
    assert (points @ rotation > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)
