"""Distributed connected components for graphs of any size."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.runtime import Columns, map_groups, prepare_for_skew_join, materialize
from latecast.sources.folders import Folder

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, checkpoint_dir: Folder, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the smallest id (``root``) in its component. Nodes that are their own root are omitted.

    ``links`` is an edge list with the same two columns and ``root < node``, and should be materialized. Each iteration
    contracts bounded partitions of the edges into stars, then repoints every edge to its root's root. Edges are
    hash-partitioned by their larger endpoint and Spark can split skewed partitions of the join, so a giant component
    does not overload a single task. Iterations are materialized in ``checkpoint_dir`` and stop once the stars are
    disjoint.
    """
    num_edges = links.count()
    for iteration in count():
        num_partitions = max(1, math.ceil(num_edges / links_per_task))
        partitioned_df = links.select(
            "node",
            "root",
            F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(num_partitions)).alias(
                "share"
            ),
        )
        stars_df = materialize(
            map_groups(partitioned_df, ["share"], _contract_edges, EDGE_SCHEMA),
            checkpoint_dir / f"stars-{iteration}",
        )
        if num_partitions == 1:
            return stars_df
        parents_df = stars_df.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        updated_edges_df = (
            stars_df.join(prepare_for_skew_join(parents_df), "root", "left")
            .groupBy("node", F.coalesce("parent", "root").alias("root"))
            .agg(F.count("parent").alias("moves"))
        )
        links = materialize(updated_edges_df, checkpoint_dir / f"links-{iteration}")
        num_edges, num_nodes, num_updates = links.select(
            F.count("*"), F.count_distinct("node"), F.sum("moves")
        ).first()
        if num_edges == num_nodes and not num_updates:
            return links.select("node", "root")


def find_component_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each id's component. ``ids`` must be distinct; edges are pairs of indices into it."""
    order = np.argsort(ids)
    rank = np.argsort(order)
    parent = np.arange(len(ids))
    left = rank[left]
    right = rank[right]
    while len(left):
        left, right = parent[left], parent[right]
        needs_merge = left != right
        left, right = (
            np.maximum(left, right)[needs_merge],
            np.minimum(left, right)[needs_merge],
        )
        np.minimum.at(parent, left, right)
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return ids[order[parent[rank]]]


def _contract_edges(links: pa.Table) -> Columns:
    ids, endpoints = np.unique(
        [links["node"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    roots = find_component_roots(ids, *endpoints.reshape(2, -1))
    return ids[ids != roots], roots[ids != roots]
