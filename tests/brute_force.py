"""Brute-force reference implementations of the library's algorithms, using plain Python values."""

from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the normalized Mann-Whitney U statistic."""
    is_late = pd.Series(list(labels)) == 1
    ranks = pd.Series(list(scores)).round(9).rank()
    return (ranks[is_late].sum() - is_late.sum() * (is_late.sum() + 1) / 2) / (
        is_late.sum() * (~is_late).sum()
    )


def predict_forest_risk(trees: list[dict], features: Sequence[float]) -> float:
    probabilities = []
    for tree in trees:
        nodes = {node[0]: node for node in tree["nodes"]}
        _, feature, threshold, left, right, on_time_count, late_count = nodes[0]
        while feature >= 0:
            child = left if features[feature] <= threshold else right
            _, feature, threshold, left, right, on_time_count, late_count = nodes[child]
        probabilities.append(late_count / (on_time_count + late_count))
    return sum(probabilities) / len(probabilities)


def fit_decision_tree(
    rows: list[tuple], node_id: int = 1, max_depth: int = 5
) -> list[tuple]:
    """Fit a Gini decision tree in exact arithmetic and return its nodes. Each row has five features and a label."""
    depth = node_id.bit_length() - 1
    late_count = sum(row[-1] for row in rows)
    splits = []
    for feature in range(5 if depth < max_depth else 0):
        labels_by_value = defaultdict(list)
        for row in rows:
            labels_by_value[row[feature]].append(row[-1])
        left_count = left_late_count = 0
        for threshold in sorted(labels_by_value)[:-1]:
            left_count = left_count + len(labels_by_value[threshold])
            left_late_count = left_late_count + sum(labels_by_value[threshold])
            impurity = _weighted_gini(left_late_count, left_count) + _weighted_gini(
                late_count - left_late_count, len(rows) - left_count
            )
            splits.append((impurity, feature, threshold))
    if not splits or min(splits)[0] >= _weighted_gini(late_count, len(rows)):
        return [(node_id, depth, None, None, len(rows), late_count)]
    _, feature, threshold = min(splits)
    return [
        (node_id, depth, feature, float(threshold), len(rows), late_count),
        *fit_decision_tree(
            [row for row in rows if row[feature] <= threshold], 2 * node_id, max_depth
        ),
        *fit_decision_tree(
            [row for row in rows if row[feature] > threshold],
            2 * node_id + 1,
            max_depth,
        ),
    ]


def is_within_rank_error(
    value: float, values: pd.Series, quantile: float, rank_error: float = 0.01
) -> bool:
    """Return whether the value occurs in the data at a rank within the error tolerance of the given quantile."""
    min_rank = (values < value).sum() + 1
    max_rank = (values <= value).sum()
    target_rank = quantile * len(values)
    tolerance = rank_error * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def _weighted_gini(late_count: int, row_count: int) -> Fraction:
    return Fraction(2 * late_count * (row_count - late_count), row_count)
