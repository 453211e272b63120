"""Near-duplicate detection: generate candidates with min-max hash LSH, then verify them on their full shingle sets.

Candidate pairs are never materialized. Documents with identical shingle sets are deduplicated first. Each remaining
candidate is assigned to the *group* of the smallest document id it shares a band with, and groups are split into
*cells* of bounded size. A *tile* is a pair of cells whose documents share a band; one task compares all documents in a
tile and returns only a spanning forest.

The first pass compares documents within each group and connects the group's cells as a tree. This takes linear work
and merges a large cluster of near duplicates into one component, which needs no further internal comparisons. Later
passes process only the bands that still span multiple components: a sparse pass creates just enough tiles to cover
every cell, and a final exhaustive pass creates all tiles still required, so no edge that affects the result is lost.
"""

import hashlib
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.arrays import (
    lengths_to_bounds,
    to_list_column,
    bounds_to_item_indices,
    find_run_bounds,
)
from latecast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_roots,
)
from latecast.llm.minmax_hash import MinMaxBands, build_shingle_sets
from latecast.llm.runtime import (
    Columns,
    prepare_documents,
    map_groups,
    map_texts,
    prepare_for_skew_join,
    materialize,
    materialize_result,
    text_slices,
    workspace,
)
from latecast.sources.folders import Folder

SHINGLE_WORDS = 5
MIN_PERCENT = 80

_SHINGLES_PER_PRODUCT = 8192

# Bytes of text per cell slot. Weighting documents by size keeps book-length near duplicates from overloading a task.
_SLOT_BYTES = 2**15


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    miss_rate: float = 1e-6,
    cell_size: int = 256,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with a Jaccard similarity of at least ``min_percent``.

    Similarity is computed on shingle sets. Words are split on whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle; a null or blank text has no shingles and matches nothing. There are no
    false positives, and a pair exactly at the threshold is missed with a probability of about ``miss_rate``. A cell
    holds about ``cell_size`` short texts, or fewer long ones.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    docs = prepare_documents(docs)
    signature_fn = partial(
        _compute_signatures, shingle_words, MinMaxBands(min_percent / 100, miss_rate)
    )
    with workspace(docs.sparkSession, "near-duplicates") as folder:
        signatures = map_texts(
            docs,
            signature_fn,
            "doc_id long, n_shingles long, digest binary, keys array<long>",
        )
        signatures = materialize(signatures, folder / "signed")
        canonical_ids = signatures.groupBy("digest").agg(F.min("doc_id").alias("node"))
        deduplicated = signatures.join(
            canonical_ids.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"
        )
        candidates = docs.join(
            _find_lsh_candidates(deduplicated).hint("shuffle_hash"), "doc_id"
        )
        slots = F.least(F.ceil(F.octet_length("text") / _SLOT_BYTES), F.lit(cell_size))
        candidates = materialize(
            candidates.withColumn("slots", slots), folder / "candidates"
        )
        compare_fn = partial(_spanning_forest, shingle_words, min_percent)
        roots = _find_components(candidates, compare_fn, cell_size, folder)
        labels = canonical_ids.join(roots, "node", "left").selectExpr(
            "digest", "coalesce(root, node) AS component_id"
        )
        clusters = signatures.join(prepare_for_skew_join(labels), "digest").selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
        )
        return materialize_result(clusters, "near-duplicate-classes")


def _compute_signatures(
    shingle_words: int, bands: MinMaxBands, docs: pa.RecordBatch
) -> Columns:
    """Compute each document's shingle count, shingle set digest and band keys.

    A document without shingles gets no keys and uses its id as a unique digest.
    """
    shingle_sets = build_shingle_sets(docs["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    digests = [
        hashlib.sha256(shingles).digest()[:16] if len(shingles) else doc_id.tobytes()
        for doc_id, shingles in zip(docs["doc_id"].to_numpy(), shingle_sets)
    ]
    keys = to_list_column(
        bands.keys(shingle_sets)[sizes > 0].ravel(),
        lengths_to_bounds((sizes > 0) * bands.bands),
    )
    return docs["doc_id"], sizes, digests, keys


def _find_lsh_candidates(signatures: DataFrame) -> DataFrame:
    """Return documents that share band ``keys`` with others. ``home`` is the smallest id in any of those buckets."""
    band_entries = signatures.select("doc_id", F.explode("keys").alias("key"))
    buckets = band_entries.groupBy("key").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("size")
    )
    return (
        band_entries.join(
            prepare_for_skew_join(buckets.where("size > 1")).hint("shuffle_hash"), "key"
        )
        .groupBy("doc_id")
        .agg(F.min("least").alias("home"), F.collect_list("key").alias("keys"))
    )


def _find_components(
    candidates: DataFrame, compare_fn: partial, cell_size: int, folder: Folder
) -> DataFrame:
    forests = []

    def run_pass(
        assignments: DataFrame, exhaustive: bool, pass_dir: Folder
    ) -> DataFrame:
        tiles = _assign_tiles(assignments, exhaustive, len(forests)).join(
            candidates.select("doc_id", "text"), "doc_id"
        )
        forests.append(
            materialize(
                map_groups(tiles, ["tile"], compare_fn, EDGE_SCHEMA),
                pass_dir / "forests",
            )
        )
        return connected_components(
            reduce(DataFrame.union, forests), pass_dir / "components"
        )

    home_members = candidates.drop("text").withColumn("group", F.col("home"))
    home_members = materialize(
        _with_group_stats(home_members, cell_size), folder / "home" / "members"
    )
    roots = run_pass(_assign_home_groups(home_members), False, folder / "home")
    pending = home_members.selectExpr(
        "doc_id", "keys", "slots", "home", "cells = 1 AS home_settled"
    )
    for exhaustive in (False, True):
        pass_dir = folder / ("exhaustive" if exhaustive else "sparse")
        members = materialize(
            _with_group_stats(_regroup(pending, roots, cell_size), cell_size),
            pass_dir / "members",
        )
        assignments = materialize(
            _assign_unresolved_groups(members), pass_dir / "meetings"
        )
        is_unresolved = F.expr("cells > 1 AND other_cells > 1")
        n_assignments, n_unresolved = assignments.select(
            F.count("*"), F.count_if(is_unresolved)
        ).first()
        if n_assignments:
            roots = run_pass(assignments, exhaustive, pass_dir)
        if not n_unresolved:
            break
        pending = pending.join(assignments.where(is_unresolved), "doc_id", "left_semi")
    return roots


def _with_group_stats(members: DataFrame, cell_size: int) -> DataFrame:
    """Add the cell count (``cells``) and smallest document id (``first``) of each document's group."""
    cells = F.ceil(F.sum("slots") / cell_size).alias("cells")
    return members.join(
        prepare_for_skew_join(
            members.groupBy("group").agg(cells, F.min("doc_id").alias("first"))
        ),
        "group",
    )


def _assign_home_groups(members: DataFrame) -> DataFrame:
    """Assign each document to its own group for comparison.

    A group's ``home`` document is included even if it belongs to another group, which can connect the two groups.
    """
    extra_id = F.when(F.col("doc_id") == F.col("first"), F.col("home")).otherwise(
        F.col("doc_id")
    )
    expanded = members.withColumn(
        "doc_id", F.explode(F.array_distinct(F.array("doc_id", extra_id)))
    )
    return expanded.selectExpr(
        "doc_id", "group", "cells", "group AS other", "cells AS other_cells"
    )


def _assign_unresolved_groups(members: DataFrame) -> DataFrame:
    """Pair each document with every group it shares a band key with, for keys that span multiple components.

    The document's own group is skipped if it is ``settled``.
    """
    band_entries = members.select(
        "doc_id", "root", "group", "cells", F.explode("keys").alias("key")
    )
    unresolved_bands = (
        band_entries.groupBy("key")
        .agg(
            F.collect_set(F.struct("group", "cells")).alias("present"),
            (F.min("root") < F.max("root")).alias("apart"),
        )
        .where("apart AND (size(present) > 1 OR NOT present[0].group.settled)")
    )
    candidate_groups = F.array_distinct(F.flatten(F.collect_list("present"))).alias(
        "met"
    )
    return (
        band_entries.join(prepare_for_skew_join(unresolved_bands), "key")
        .groupBy("doc_id", "group", "cells")
        .agg(candidate_groups)
        .select(
            "doc_id", "group", "cells", F.inline("met").alias("other", "other_cells")
        )
        .where("group != other OR NOT group.settled")
    )


def _assign_tiles(assignments: DataFrame, exhaustive: bool, seed: int) -> DataFrame:
    """Assign documents to tiles. Sparse tiling connects a group's cells as a tree and pairs up cells across groups."""
    cell = F.pmod(F.xxhash64("doc_id", F.lit(seed)), "cells")
    last_cell = F.col("other_cells") - 1
    stride = F.lit(1) if exhaustive else F.least("cells", "other_cells")
    partner_cells = F.sequence(cell % stride, last_cell, stride)
    if not exhaustive:
        tree_neighbors = F.array_distinct(
            F.array(F.shiftright(cell, 1), 2 * cell, 2 * cell + 1)
        )
        valid_neighbors = F.filter(
            tree_neighbors, lambda neighbor: neighbor <= last_cell
        )
        partner_cells = F.when(
            F.col("group") == F.col("other"), valid_neighbors
        ).otherwise(partner_cells)
    cell_key = F.xxhash64("group", cell)
    partner_key = F.xxhash64("other", "partner")
    tile = F.xxhash64(F.least(cell_key, partner_key), F.greatest(cell_key, partner_key))
    return assignments.withColumn("partner", F.explode(partner_cells)).select(
        "doc_id", tile.alias("tile")
    )


def _regroup(pending: DataFrame, roots: DataFrame, cell_size: int) -> DataFrame:
    """Move each large component into its own group, flagged ``joined``. Other documents stay in their home group.

    A group is ``settled`` if it needs no more internal comparisons: it is ``joined``, or its home group fit one cell.
    """
    large_roots = (
        roots.groupBy("root")
        .agg((2 * (F.count("*") + 1) > cell_size).alias("joined"))
        .where("joined")
    )
    labeled = pending.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    labeled = labeled.withColumn("root", F.coalesce("root", "doc_id")).join(
        prepare_for_skew_join(large_roots), "root", "left"
    )
    group_expr = "struct(IF(joined, root, home) AS id, joined, joined OR home_settled AS settled) AS group"
    return labeled.fillna(False, "joined").selectExpr(
        "doc_id", "keys", "slots", "root", group_expr
    )


def _spanning_forest(shingle_words: int, min_percent: int, tile: pa.Table) -> Columns:
    shingle_sets = [
        shingles
        for docs in text_slices(tile.to_batches())
        for shingles in build_shingle_sets(docs["text"], shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _intersection_sizes(shingle_sets)
    is_similar = 100 * intersections >= min_percent * (
        sizes[:, None] + sizes - intersections
    )
    doc_ids = tile["doc_id"].to_numpy()
    roots = find_component_roots(doc_ids, *np.nonzero(np.triu(is_similar, 1)))
    return doc_ids[roots != doc_ids], roots[roots != doc_ids]


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the set-shingle incidence matrix by its transpose.

    Only the off-diagonal entries are valid.
    """
    all_shingles = np.concatenate(shingle_sets)
    order = np.argsort(all_shingles)
    counts = np.diff(find_run_bounds(all_shingles[order]))
    set_indices = bounds_to_item_indices(
        lengths_to_bounds([len(shingles) for shingles in shingle_sets])
    )[order[np.repeat(counts > 1, counts)]]
    shared_bounds = lengths_to_bounds(counts[counts > 1])
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, len(shared_bounds) - 1, _SHINGLES_PER_PRODUCT):
        bounds = shared_bounds[start : start + _SHINGLES_PER_PRODUCT + 1]
        incidence = np.zeros((len(shingle_sets), len(bounds) - 1), np.float32)
        incidence[
            set_indices[bounds[0] : bounds[-1]], bounds_to_item_indices(bounds)
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
