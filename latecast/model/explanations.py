"""Attribute a risk score to the five features using exact Shapley values."""

from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.executors import ship_package
from latecast.model.features import FEATURES
from latecast.model.forest import LEAF, Forest, Tree

# Boolean membership masks with one row per coalition (feature subset), from the empty set to the full set.
_COALITION_MASKS = (
    np.arange(2 ** len(FEATURES))[:, None] >> np.arange(len(FEATURES)) & 1 == 1
)


def with_contributions(df: DataFrame, forest: Forest) -> DataFrame:
    """Explode each row with complete features into one per ``feature``, with its ``contribution`` and ``base_risk``.

    A split on a feature outside the coalition takes the mean of its children, weighted by their leaves' training counts.
    ``base_risk`` is the value of the empty coalition, and a row's contributions sum to its risk minus ``base_risk``.
    """
    ship_package(forest.spark)
    explain = partial(
        _compute_contributions, forest.spark.sparkContext.broadcast(forest.trees)
    )

    @F.arrow_udf("array<double>")
    def base_and_contributions(*columns: pa.Array) -> pa.Array:
        return explain(
            np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        )

    contributions = (
        F.struct(
            F.lit(name).alias("feature"), F.get("_shares", index).alias("contribution")
        )
        for index, name in enumerate(FEATURES, start=1)
    )
    explained = df.withColumn(
        "_shares",
        base_and_contributions(*(F.col(name).cast("double") for name in FEATURES)),
    )
    return explained.select(
        "*", F.inline(F.array(*contributions)), F.get("_shares", 0).alias("base_risk")
    ).drop("_shares")


def _compute_contributions(trees: Broadcast, values: np.ndarray) -> pa.Array:
    """Return each row's base risk and contributions, evaluating each tree once per occupied threshold grid cell."""
    weights = _shapley_weights()
    total = np.zeros((values.shape[1], 1 + len(FEATURES)))
    for tree in trees.value:
        cell_ids = np.zeros(values.shape[1], np.int64)
        for feature_index, column in enumerate(values):
            edges = np.unique(tree.threshold[tree.feature == feature_index])
            if cell_ids.max(initial=0) >= 2**32:
                cell_ids = np.unique(cell_ids, return_inverse=True)[1]
            cell_ids = cell_ids * (len(edges) + 1) + np.searchsorted(edges, column)
        _, unique_indices, inverse = np.unique(
            cell_ids, return_index=True, return_inverse=True
        )
        coalition_values, _ = _coalition_values(tree, 0, values[:, unique_indices])
        total += np.einsum(
            "sr,sf->rf",
            np.broadcast_to(
                coalition_values, (len(_COALITION_MASKS), len(unique_indices))
            ),
            weights,
        )[inverse]
    is_used = np.isin(
        np.arange(len(FEATURES)), np.concatenate([tree.feature for tree in trees.value])
    )
    total[:, 1:][:, ~is_used] = 0
    offsets = pa.array(np.arange(len(total) + 1) * total.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, total.ravel() / len(trees.value))


def _coalition_values(
    tree: Tree, node: int, values: np.ndarray
) -> tuple[np.ndarray | float, float]:
    """Return a node's expected value for each coalition and row, and the total weight of its leaves."""
    feature_index = tree.feature[node]
    if feature_index == LEAF:
        return tree.late_share[node], tree.weight[node]
    left, left_weight = _coalition_values(tree, tree.left[node], values)
    right, right_weight = _coalition_values(tree, tree.right[node], values)
    weight = left_weight + right_weight
    branch_value = np.where(values[feature_index] <= tree.threshold[node], left, right)
    return (
        np.where(
            _COALITION_MASKS[:, [feature_index]],
            branch_value,
            left + (right - left) * (right_weight / weight),
        ),
        weight,
    )


def _shapley_weights() -> np.ndarray:
    """Return each coalition's coefficient in the base risk and in each feature's contribution."""
    num_features = len(FEATURES)
    return np.array(
        [
            [
                not mask.any(),
                *(
                    (1 if is_member else -1)
                    / (num_features * comb(num_features - 1, mask.sum() - is_member))
                    for is_member in mask
                ),
            ]
            for mask in _COALITION_MASKS
        ]
    )
