"""Distributed training of deep random forests, with subtrees built in parallel across the cluster.

In Spark ML, every task computes statistics for every active node, and all trees are held on the driver. Deep trees on
a long history have millions of nodes, nearly all with few cells (distinct combinations of feature bins). Here only
large nodes are split using histograms aggregated across the cluster. For any other node, the cells are shuffled once
to a single task, which builds the whole subtree locally.

The algorithm follows Spark ML: Poisson bootstrap sampling, per-node feature subsampling, splits that maximise Gini
gain, and pruning of sibling leaves with the same prediction. The children of node n are numbered 2n + 1 and 2n + 2.
"""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.executors import ship_package
from latecast.functions.numbers import total
from latecast.model.bins import BIN_COLUMNS
from latecast.model.forest import LEAF, Tree
from latecast.model.training_set import TrainingSet
from latecast.operators.rows import create_literal_df
from latecast.schemas import TREE_NODE
from latecast.session import materialize

# Nodes with more cells than this are split using distributed histogram aggregation.
SUBTREE_CELLS = 100_000

_BLOCK_CELLS = 16_000

# Node numbers would overflow a 32-bit int beyond this depth.
_MAX_DEPTH = 30

_NO_EXAMPLES_MESSAGE = "There are no labelled orders to train on"

_KEY_COLUMNS = ("forest_no", "tree_id", "node_no")
_KEY_SCHEMA = ", ".join(f"{name} long" for name in _KEY_COLUMNS)
_NODE_SCHEMA = ", ".join(
    f"{name} long" for name in ("forest_no", "tree_id", *TREE_NODE.names)
)

_NodeKey = tuple[int, int, int]
_Splits = Mapping[_NodeKey, tuple[int, int]]
_Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class ForestTrainer:
    """Trains forests deterministically for given examples and seed, regardless of partitioning or ``subtree_cells``."""

    num_trees: int
    max_depth: int
    max_bins: int
    features_per_split: int
    seed: int
    subtree_cells: int = SUBTREE_CELLS

    def grow(
        self, training_set: TrainingSet, conditions: Sequence[Column]
    ) -> DataFrame:
        """Train one forest per filter condition, on the cells that match it.

        Returns ``forest_no``, ``tree_id`` and the fields of ``TREE_NODE``, with bin indices as thresholds.
        """
        if not 0 <= self.max_depth <= _MAX_DEPTH:
            raise ValueError(f"The depth of a tree must be from 0 to {_MAX_DEPTH}")
        spark = training_set.cells.sparkSession
        ship_package(spark)
        blocks_df = _build_cell_blocks(training_set, conditions)
        large_nodes = {
            (forest_no, tree_id, 0)
            for forest_no in range(len(conditions))
            for tree_id in range(self.num_trees)
        }
        top_nodes, splits = [], {}
        while large_nodes:
            histograms_df = blocks_df.mapInArrow(
                partial(self._count_crowded, splits, large_nodes),
                f"{_KEY_SCHEMA}, histogram binary",
            )
            level_df = histograms_df.groupBy(*_KEY_COLUMNS).applyInArrow(
                lambda group: self._split_crowded(group),
                f"{_NODE_SCHEMA}, left_cells long, right_cells long",
            )
            nodes, large_nodes = level_df.collect(), set()
            for node in nodes:
                top_nodes.append(node[:-2])
                splits[node.forest_no, node.tree_id, node.node_no] = (
                    node.feature_index,
                    node.threshold,
                )
                for child_no, num_cells in (
                    (node.left_no, node.left_cells),
                    (node.right_no, node.right_cells),
                ):
                    if node.feature_index != LEAF and num_cells > self.subtree_cells:
                        large_nodes.add((node.forest_no, node.tree_id, child_no))
        if len({forest_no for forest_no, _, _ in splits}) < len(conditions):
            raise ValueError(_NO_EXAMPLES_MESSAGE)
        return (
            blocks_df.mapInArrow(
                partial(self._deal_cells, splits),
                f"{_KEY_SCHEMA}, bins binary, counts binary",
            )
            .groupBy(*_KEY_COLUMNS)
            .applyInArrow(lambda group: self._grow_subtree(group), _NODE_SCHEMA)
            .union(create_literal_df(spark, top_nodes, _NODE_SCHEMA))
            .groupBy("forest_no", "tree_id")
            .applyInArrow(
                lambda tree: self._merge_leaves(tree.sort_by("node_no")), _NODE_SCHEMA
            )
        )

    def _samples(
        self, splits: _Splits, batches: _Batches
    ) -> Iterator[tuple[_NodeKey, np.ndarray, np.ndarray]]:
        """Yield each tree's bootstrap sample of each block, routed through ``splits`` to the active nodes."""
        for block in (block for batch in batches for block in batch.to_pylist()):
            bins = _deserialize_array(block["bins"])
            label_counts = _deserialize_array(block["counts"])
            for tree_id in range(self.num_trees):
                # A sum of Poisson variables is Poisson, so this is equivalent to sampling each order independently.
                sample_counts = self._random(
                    block["forest_no"], tree_id, block["block_no"] + 1
                ).poisson(label_counts)
                stack = [(0, np.flatnonzero(sample_counts.any(axis=0)))]
                while stack:
                    node_no, cell_idx = stack.pop()
                    key = block["forest_no"], tree_id, node_no
                    if key in splits:
                        feature, threshold = splits[key]
                        if feature != LEAF:
                            goes_right = bins[feature, cell_idx] > threshold
                            stack += [
                                (2 * node_no + 1, cell_idx[~goes_right]),
                                (2 * node_no + 2, cell_idx[goes_right]),
                            ]
                    elif len(cell_idx):
                        yield key, bins.take(cell_idx, axis=1), sample_counts.take(
                            cell_idx, axis=1
                        )

    def _count_crowded(
        self, splits: _Splits, large_nodes: set[_NodeKey], batches: _Batches
    ) -> _Batches:
        for key, bins, counts in self._samples(splits, batches):
            if key in large_nodes:
                weights = [*counts, np.ones(bins.shape[1])]
                yield _build_keyed_batch(
                    key, histogram=_compute_histograms(bins, weights, 1, self.max_bins)
                )

    def _split_crowded(self, group: pa.Table) -> pa.Table:
        *tree_key, node_no = (group[name][0].as_py() for name in _KEY_COLUMNS)
        histogram = sum(
            _deserialize_array(blob).astype(float)
            for blob in group["histogram"].to_pylist()
        )
        node = self._best_splits(tree_key, np.array([node_no]), histogram[:2])
        cell_counts = histogram[2, node["feature_index"][0], 0].astype(np.int64)
        left_cells = cell_counts[: node["threshold"][0] + 1].sum()
        return pa.table(
            {
                **node,
                "left_cells": [left_cells],
                "right_cells": [cell_counts.sum() - left_cells],
            }
        )

    def _deal_cells(self, splits: _Splits, batches: _Batches) -> _Batches:
        for key, bins, counts in self._samples(splits, batches):
            yield _build_keyed_batch(key, bins=bins, counts=counts)

    def _grow_subtree(self, group: pa.Table) -> pa.Table:
        *tree_key, root_no = (group[name][0].as_py() for name in _KEY_COLUMNS)
        bins, counts = (
            np.hstack([*map(_deserialize_array, group[name].to_pylist())])
            for name in ("bins", "counts")
        )
        counts = counts.astype(float)
        levels = []
        node_no = np.array([root_no])
        node_idx = np.zeros(bins.shape[1], dtype=np.intp)
        while len(node_no):
            histograms = _compute_histograms(
                node_idx * self.max_bins + bins, counts, len(node_no), self.max_bins
            )
            level = self._best_splits(tree_key, node_no, histograms)
            levels.append(pa.table(level))
            is_split = level["feature_index"] != LEAF
            cell_idx = np.flatnonzero(is_split[node_idx])
            bins = bins.take(cell_idx, axis=1)
            counts = counts.take(cell_idx, axis=1)
            node_idx = node_idx[cell_idx]
            goes_right = (
                bins[level["feature_index"][node_idx], np.arange(len(node_idx))]
                > level["threshold"][node_idx]
            )
            node_idx = (2 * is_split.cumsum() - 2)[node_idx] + goes_right
            node_no = np.column_stack([level["left_no"], level["right_no"]])[
                is_split
            ].ravel()
        return self._merge_leaves(pa.concat_tables(levels))

    def _best_splits(
        self, tree_key: Sequence[int], node_no: np.ndarray, histograms: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return node columns with each node's best split. Ties go to the first feature, then the lowest threshold."""
        node_idx = np.arange(len(node_no))
        candidates = self._candidates(tree_key, node_no)
        on_time, late = histograms[:, candidates, node_idx[:, None]].cumsum(axis=-1)
        total_on_time = on_time[:, :1, -1:]
        total_late = late[:, :1, -1:]
        left_count = on_time + late
        # Within a node, this is proportional to the Gini gain. It is exactly 0 if impurity does not decrease.
        gain = (late * total_on_time - on_time * total_late) ** 2 / np.maximum(
            left_count * (total_on_time + total_late - left_count), 1
        )
        best_candidate, threshold = np.divmod(
            gain.reshape(len(node_idx), -1).argmax(axis=1), self.max_bins
        )
        is_split = (gain[node_idx, best_candidate, threshold] > 0) & (
            node_no < 2**self.max_depth - 1
        )
        return {
            "forest_no": np.full(len(node_idx), tree_key[0]),
            "tree_id": np.full(len(node_idx), tree_key[1]),
            "node_no": node_no,
            "feature_index": np.where(
                is_split, candidates[node_idx, best_candidate], LEAF
            ),
            "threshold": threshold,
            "left_no": 2 * node_no + 1,
            "right_no": 2 * node_no + 2,
            "on_time_count": total_on_time.ravel().astype(np.int64),
            "late_count": total_late.ravel().astype(np.int64),
        }

    def _candidates(self, tree_key: Sequence[int], node_no: np.ndarray) -> np.ndarray:
        """Sample each node's candidate features by hashing its number, so the result is the same in every task."""
        hashes = self._random(*tree_key, 0).integers(
            2**64, size=len(BIN_COLUMNS), dtype=np.uint64
        )
        hashes = hashes + node_no.astype(np.uint64)[:, None] * 0x9E3779B97F4A7C15
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> shift)) * multiplier
        return np.sort(hashes.argsort(axis=1)[:, : self.features_per_split], axis=1)

    def _merge_leaves(self, nodes: pa.Table) -> pa.Table:
        """Prune sibling leaves with the same prediction from a tree or subtree. Nodes must be in ascending order."""
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        tree = Tree.from_nodes(columns).cut_back(self.max_depth)
        is_split = tree.feature != LEAF
        for name, leaf_value in {
            "feature_index": LEAF,
            "threshold": 0,
            "left_no": -1,
            "right_no": -1,
        }.items():
            columns[name] = np.where(is_split, columns[name], leaf_value)
        return pa.table(columns).take(
            np.concatenate([[0], tree.left[is_split], tree.right[is_split]])
        )

    def _random(self, *key: int) -> np.random.Generator:
        return np.random.default_rng([*key, self.seed % 2**64])


def _build_cell_blocks(
    training_set: TrainingSet, conditions: Sequence[Column]
) -> DataFrame:
    """Pack each forest's cells and per-label order counts into blocks whose content depends only on the examples."""
    count_exprs = [
        total(F.when(condition & (F.col("label") == label), F.col("copies"))).alias(
            f"count_{forest_no}_{label}"
        )
        for forest_no, condition in enumerate(conditions)
        for label in (0, 1)
    ]
    cells_df = training_set.cells.groupBy(*BIN_COLUMNS).agg(*count_exprs)
    num_blocks = math.ceil(cells_df.count() / _BLOCK_CELLS)
    forest_numbers = range(len(conditions))
    if not num_blocks:
        raise ValueError(_NO_EXAMPLES_MESSAGE)

    def serialize_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in BIN_COLUMNS])
        shared_fields = {
            "block_no": block["block_no"][0].as_py(),
            "bins": _serialize_array(np.stack(block.select(BIN_COLUMNS).columns)),
        }
        label_counts = (
            np.stack([block[f"count_{forest_no}_{label}"] for label in (0, 1)])
            for forest_no in forest_numbers
        )
        return pa.Table.from_pylist(
            [
                {**shared_fields, "forest_no": n, "counts": _serialize_array(c)}
                for n, c in enumerate(label_counts)
            ]
        )

    bucketed_df = cells_df.withColumn(
        "block_no", F.pmod(F.xxhash64(*BIN_COLUMNS), F.lit(num_blocks))
    )
    blocks_df = bucketed_df.groupBy("block_no").applyInArrow(
        serialize_block, "block_no long, bins binary, forest_no long, counts binary"
    )
    return materialize(
        blocks_df.repartition(
            max(num_blocks, cells_df.sparkSession.sparkContext.defaultParallelism)
        )
    )


def _compute_histograms(
    flat_indices: np.ndarray,
    weights: Sequence[np.ndarray],
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Sum each weight array by feature, node and bin. A cell's flat index is ``node_idx * num_bins + bin``."""
    sums = [
        np.bincount(indices, weight, num_nodes * num_bins)
        for weight in weights
        for indices in flat_indices
    ]
    return np.reshape(sums, (len(weights), len(flat_indices), num_nodes, num_bins))


def _build_keyed_batch(key: _NodeKey, **arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            dict(zip(_KEY_COLUMNS, key))
            | {name: _serialize_array(array) for name, array in arrays.items()}
        ]
    )


def _serialize_array(array: np.ndarray) -> bytes:
    """Serialize an array of non-negative integers using the smallest dtype that fits."""
    content = io.BytesIO()
    np.save(content, array.astype(np.min_scalar_type(int(array.max()))))
    return content.getvalue()


def _deserialize_array(content: bytes) -> np.ndarray:
    return np.load(io.BytesIO(content))
