"""Represent a forest of decision trees with threshold splits, and score DataFrames with it."""

import math
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.model.bins import BIN_COLUMNS, FeatureBins
from latecast.model.features import FEATURES
from latecast.schemas import TREE_NODE

LEAF = -1

# Every executor holds the whole forest. This limit is about 200 MB, and fits more than 50 full trees of depth 15.
MAX_NODES = 5_000_000

_MAX_GRID_CELLS = 2**21


class Tree(NamedTuple):
    """A decision tree as parallel arrays with one entry per node, root first. ``left`` and ``right`` index into them."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    late_share: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: Mapping[str, np.ndarray]) -> "Tree":
        """Build a tree from arrays of the ``TREE_NODE`` fields, which must be sorted by ascending ``node_no``."""
        weight = nodes["on_time_count"].astype(float) + nodes["late_count"]
        with np.errstate(divide="ignore", invalid="ignore"):
            late_share = nodes["late_count"] / weight
        left, right = (
            nodes["node_no"].searchsorted(nodes[child])
            for child in ("left_no", "right_no")
        )
        return cls(
            nodes["feature_index"], nodes["threshold"], left, right, late_share, weight
        )

    def risks(self, values: np.ndarray) -> np.ndarray:
        """Return the ``late_share`` of the leaf each sample reaches. ``values`` has one column per sample."""
        node = np.zeros(values.shape[1], dtype=np.intp)
        active = np.flatnonzero(self.feature[node] != LEAF)
        while len(active):
            current = node[active]
            child = np.where(
                values[self.feature[current], active] <= self.threshold[current],
                self.left[current],
                self.right[current],
            )
            node[active] = child
            active = active[self.feature[child] != LEAF]
        return self.late_share[node]

    def cut_back(self, max_depth: int) -> "Tree":
        """Prune the tree to ``max_depth``, merging sibling leaves with the same prediction as Spark ML does."""
        feature = self.feature.copy()
        frontier, splits_by_depth = np.array([0]), []
        for _ in range(max_depth):
            splits = frontier[feature[frontier] != LEAF]
            splits_by_depth.append(splits)
            frontier = np.concatenate([self.left[splits], self.right[splits]])
        feature[frontier] = LEAF
        is_late = self.late_share > 0.5
        for splits in reversed(splits_by_depth):
            left = self.left[splits]
            right = self.right[splits]
            can_merge = (
                (feature[left] == LEAF)
                & (feature[right] == LEAF)
                & (is_late[left] == is_late[right])
            )
            feature[splits[can_merge]] = LEAF
        return self._replace(feature=feature)


def build_trees(nodes: pa.Table) -> list[Tree]:
    """Build trees, in ascending id order, from rows of ``tree_id`` and the ``TREE_NODE`` fields."""
    # Only the keys are sorted, so that a large forest is copied just once.
    keys = nodes.select(["tree_id", "node_no"]).to_pandas().sort_values("node_no")
    indices_by_tree = [tree.index.to_numpy() for _, tree in keys.groupby("tree_id")]
    trees = [{} for _ in indices_by_tree]
    for name in TREE_NODE.names:
        column = nodes[name].to_numpy()
        for tree, row_indices in zip(trees, indices_by_tree):
            tree[name] = column[row_indices]
    return [Tree.from_nodes(tree) for tree in trees]


class Forest:
    """A tree ensemble that scores an order's risk as the mean ``late_share`` of the leaves it reaches.

    The thresholds of all trees divide the feature space into a grid with a constant risk per cell. If
    that grid is small, as it is for shallow trees, a row is scored inside the JVM with a single cell
    lookup, regardless of the number of trees. Otherwise an Arrow UDF traverses the trees in batches.
    Both paths add the same values in the same order, so their results are bit-identical.
    """

    def __init__(self, spark: SparkSession, trees: Sequence[Tree]):
        if not trees:
            raise ValueError("The model has no trees")
        if not all(
            np.isfinite(tree.late_share[tree.feature == LEAF]).all() for tree in trees
        ):
            raise ValueError("The model has a leaf without a late share")
        self.spark = spark
        self.trees = tuple(trees)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Forest":
        """Load a forest from a table with the ``FOREST_TREES`` schema."""
        return cls.from_nodes(table.selectExpr("tree_id", "inline(nodes)"))

    @classmethod
    def from_nodes(cls, table: DataFrame) -> "Forest":
        """Load a forest from rows of ``tree_id`` and the ``TREE_NODE`` fields."""
        nodes = table.limit(MAX_NODES + 1).toArrow()
        if len(nodes) > MAX_NODES:
            raise ValueError(f"The model has more than {MAX_NODES} nodes")
        return cls(table.sparkSession, build_trees(nodes))

    def cut_back(self, num_trees: int, max_depth: int) -> "Forest":
        """Return a forest of the first ``num_trees`` trees, each pruned to ``max_depth``."""
        return Forest(
            self.spark, [tree.cut_back(max_depth) for tree in self.trees[:num_trees]]
        )

    def with_risk(self, df: DataFrame, output_column: str = "risk") -> DataFrame:
        """Add the risk column to a batch or streaming DataFrame. Features must not be null or NaN."""
        if math.prod(self._bins.shape) > _MAX_GRID_CELLS:
            return df.withColumn(output_column, self.risk_by_walking())
        cell_index = "0"
        for bin_column, num_bins in zip(BIN_COLUMNS, self._bins.shape):
            cell_index = f"({cell_index}) * {num_bins} + {bin_column}"
        return (
            self._bins.with_numbers(df)
            .withColumn(output_column, F.get(self._grid, F.expr(cell_index)))
            .drop(*BIN_COLUMNS)
        )

    def risk_by_walking(self) -> Column:
        """Return a risk column computed by tree traversal. It needs no grid, so it suits deep or single-use forests."""
        return self._walk(*(F.col(name).cast("double") for name in FEATURES))

    @cached_property
    def _bins(self) -> FeatureBins:
        """Feature bins with the distinct thresholds as edges, excluding infinity because no value exceeds it."""
        feature = np.concatenate([tree.feature for tree in self.trees])
        threshold = np.concatenate([tree.threshold for tree in self.trees])
        edges = (
            np.unique(threshold[(feature == index) & (threshold < math.inf)])
            for index in range(len(FEATURES))
        )
        return FeatureBins(tuple(tuple(values.tolist()) for values in edges))

    @cached_property
    def _grid(self) -> Column:
        grid = np.zeros(self._bins.shape)

        def accumulate_leaves(tree: Tree, node: int, region: tuple[slice, ...]) -> None:
            axis = tree.feature[node]
            if axis == LEAF:
                grid[region] += tree.late_share[node]
                return
            split_index = bisect_left(self._bins.edges[axis], tree.threshold[node]) + 1
            start = region[axis].start
            stop = region[axis].stop
            for child, child_slice in (
                (tree.left[node], slice(start, min(stop, split_index))),
                (tree.right[node], slice(max(start, split_index), stop)),
            ):
                accumulate_leaves(
                    tree, child, (*region[:axis], child_slice, *region[axis + 1 :])
                )

        for tree in self.trees:
            accumulate_leaves(tree, 0, tuple(slice(0, size) for size in grid.shape))
        risks = grid.ravel() / len(self.trees)
        # A scalar subquery sends the array to tasks in binary form and keeps it out of the query plan string.
        return self.spark.createDataFrame(pa.table({"risks": [risks]})).scalar()

    @cached_property
    def _walk(self) -> Callable[..., Column]:
        # Broadcast plain tuples so that the workers don't have to import this package.
        broadcast_trees = self.spark.sparkContext.broadcast(
            [tuple(tree) for tree in self.trees]
        )

        @F.arrow_udf("double")
        def walk_forest(*columns: pa.Array) -> pa.Array:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            total = np.zeros(values.shape[1])
            for feature, threshold, left, right, late_share, _ in broadcast_trees.value:
                node = np.zeros(len(total), dtype=np.intp)
                active = np.flatnonzero(feature[node] != LEAF)
                while len(active):
                    current = node[active]
                    child = np.where(
                        values[feature[current], active] <= threshold[current],
                        left[current],
                        right[current],
                    )
                    node[active] = child
                    active = active[feature[child] != LEAF]
                total += late_share[node]
            return pa.array(total / len(broadcast_trees.value))

        return walk_forest
