import random
from itertools import combinations

import numpy as np
import pytest

from latecast.llm.components import EDGE_SCHEMA, connected_components
from latecast.llm.minhash_dedup import cluster_near_duplicates
from latecast.llm.minmax_hash import MinMaxBands
from latecast.llm.queries import minhash_near_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents_df,
    assign_doc_ids,
    generate_text,
    split_words,
)


def brute_force_dedup(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }
    intersection_sizes = {
        (left, right): len(shingles[left] & shingles[right])
        for left, right in combinations(shingles, 2)
    }
    union_sizes = {
        (left, right): len(shingles[left]) + len(shingles[right]) - size
        for (left, right), size in intersection_sizes.items()
        if size
    }
    edges = [
        pair
        for pair, union_size in union_sizes.items()
        if 100 * intersection_sizes[pair] >= 80 * union_size
    ]
    return sorted(
        (doc, len(shingles[doc]), root, doc == root)
        for doc, root in find_connected_components(shingles, edges).items()
    )


def perturb_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "cell_size"), [(2, 4), (5, 256)])
def test_components_match_brute_force(spark, width, cell_size):
    rng = random.Random(9)
    base_text = generate_text(rng, 100)
    long_text = generate_text(rng, 90_000)
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(perturb_text(rng, chain[-1], 10 // width))
    unique_words = [f"n{i}" for i in range(99 + width)]
    at_threshold = [
        " ".join(unique_words),
        " ".join(unique_words[:-20]),
        " ".join(unique_words[21:]),
    ]
    variants = (
        [perturb_text(rng, base_text, rng.randint(1, 14 // width)) for _ in range(120)]
        + [base_text] * 30
        + [base_text.upper()]
    )
    texts = assign_doc_ids(
        variants
        + chain
        + at_threshold
        + [long_text, long_text[5000:], "X", "a b", "A\n b", "b a"]
        + EDGE_CASE_TEXTS * 2
    )
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), shingle_words=width, cell_size=cell_size
    )
    assert sorted(clusters_df.collect()) == brute_force_dedup(texts, width)


def test_long_near_duplicates_spanning_multiple_cells_match_brute_force(spark):
    rng = random.Random(11)
    long_text = generate_text(rng, 20_000)
    texts = assign_doc_ids(
        [
            perturb_text(rng, long_text, num_changes)
            for num_changes in range(50, 700, 50)
        ]
    )
    assert sorted(
        cluster_near_duplicates(make_documents_df(spark, texts), cell_size=8).collect()
    ) == brute_force_dedup(texts, 5)


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    assert sorted(minhash_near_dedup(spark, corpus_dir).collect()) == brute_force_dedup(
        corpus, 2
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, {})).collect() == []


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    rng = np.random.default_rng(0)
    bands = MinMaxBands(0.8, 1e-6)
    unions = rng.integers(2**64, size=(300, 100), dtype=np.uint64)
    signature_matches = np.array(
        [bands.signature(union[:90]) == bands.signature(union[10:]) for union in unions]
    )
    assert signature_matches.mean(axis=(0, 2)) == pytest.approx([0.8, 0.8], abs=0.01)
    shared_bands = bands.keys(list(unions[:, :90])) == bands.keys(list(unions[:, 10:]))
    assert shared_bands.any(axis=1).all() and shared_bands.mean() == pytest.approx(
        0.8**6, abs=0.02
    )


def test_connected_components_handles_graph_too_large_for_one_task(spark, folder):
    rng = random.Random(10)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(700, 1000)),
        *((2000, 2001),) * 3,
    ]
    edges += [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(200)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(edges_df, folder, links_per_task=200).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
