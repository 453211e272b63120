"""An exact, deterministic decision tree that serves as an interpretable baseline for the forest."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from latecast.functions.numbers import total
from latecast.functions.shipping import LABEL, is_labelled
from latecast.model.features import FEATURES
from latecast.operators.rows import create_literal_df
from latecast.session import materialize

# Gains within this tolerance of each other are treated as tied, and gains at or below it as zero.
_GAIN_TOLERANCE = 1e-12


def grow_tree(
    features_df: DataFrame, max_depth: int = 5, distance_step_km: int = 500
) -> DataFrame:
    """Fit a decision tree on the labelled rows of a feature table using Gini impurity, and return its nodes.

    The root is node 1. Node k routes rows at or below its threshold to node 2k and the rest to node 2k + 1.
    Spark ML's trees pick thresholds from a sample; here every value is evaluated, and ties are broken by the
    first feature, then the lowest threshold. The orders are scanned once and aggregated into counts per
    combination of feature values, so each level of the tree is a single aggregation over those counts.
    """
    binned_distance = F.ceil(F.col("distance") / distance_step_km) * distance_step_km
    counts_df = materialize(
        features_df.where(is_labelled())
        .withColumn("distance", binned_distance.cast("double"))
        .groupBy(*FEATURES)
        .agg(F.count("*").alias("rows"), F.sum(LABEL).alias("late"))
    )
    node_counts = {1: tuple(counts_df.agg(total("rows"), total("late")).first())}
    splits: dict[int, tuple[int, float]] = {}
    for depth in range(max_depth):
        level_df = counts_df.withColumn(
            "node_no", F.expr(_node_assignment_sql(splits))
        ).where(F.col("node_no") >= 2**depth)
        for split in _best_splits(level_df):
            splits[split.node_no] = (split.feature_index, split.threshold)
            node_counts[2 * split.node_no] = (split.left_rows, split.left_late)
            node_counts[2 * split.node_no + 1] = (split.right_rows, split.right_late)
    nodes = [
        (node_no, node_no.bit_length() - 1, *splits.get(node_no, (None, None)), *counts)
        for node_no, counts in sorted(node_counts.items())
    ]
    schema = "node_no int, depth int, feature_index int, threshold double, row_count bigint, late_count bigint"
    return create_literal_df(features_df.sparkSession, nodes, schema)


def _node_assignment_sql(splits: dict[int, tuple[int, float]], node_no: int = 1) -> str:
    """Build a SQL expression that assigns each row to a leaf node under the current splits."""
    if node_no not in splits:
        return str(node_no)
    feature_index, threshold = splits[node_no]
    left_sql = _node_assignment_sql(splits, 2 * node_no)
    right_sql = _node_assignment_sql(splits, 2 * node_no + 1)
    return f"IF({FEATURES[feature_index]} <= {threshold!r}D, {left_sql}, {right_sql})"


def _best_splits(level_df: DataFrame) -> list[Row]:
    """Return the best split for each node in a tree level, skipping nodes with no gain above the tolerance."""
    value_counts_df = (
        level_df.select(
            "*", F.posexplode(F.array(*FEATURES)).alias("feature_index", "threshold")
        )
        .groupBy("node_no", "feature_index", "threshold")
        .agg(F.sum("rows").alias("rows"), F.sum("late").alias("late"))
    )
    feature_window = Window.partitionBy("node_no", "feature_index")
    child_counts = {}
    for count_col in ("rows", "late"):
        child_counts[f"left_{count_col}"] = F.sum(count_col).over(
            feature_window.orderBy("threshold")
        )
        child_counts[f"right_{count_col}"] = (
            F.sum(count_col).over(feature_window) - child_counts[f"left_{count_col}"]
        )
    parent_impurity = _weighted_gini_sql(
        "(left_late + right_late)", "(left_rows + right_rows)"
    )
    child_impurity = f"{_weighted_gini_sql('left_late', 'left_rows')} + {_weighted_gini_sql('right_late', 'right_rows')}"
    gain = F.expr(
        f"({parent_impurity} - ({child_impurity})) / (left_rows + right_rows)"
    )
    node_window = Window.partitionBy("node_no")
    return (
        value_counts_df.withColumns(child_counts)
        .where("right_rows > 0")
        .withColumn("gain", gain)
        .withColumn("best_gain", F.max("gain").over(node_window))
        .where(
            f"best_gain > {_GAIN_TOLERANCE} AND gain >= best_gain - {_GAIN_TOLERANCE}"
        )
        .withColumn(
            "choice",
            F.row_number().over(node_window.orderBy("feature_index", "threshold")),
        )
        .where("choice = 1")
        .collect()
    )


def _weighted_gini_sql(late_count_sql: str, row_count_sql: str) -> str:
    """Build a SQL expression for a node's Gini impurity, weighted by its row count."""
    return f"2 * {late_count_sql} * (1 - {late_count_sql} / {row_count_sql})"
