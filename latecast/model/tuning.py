"""Cross-validated grid search over a forest's number of trees and maximum depth."""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latecast.model.bins import BIN_COLUMNS
from latecast.model.evaluation import model_quality
from latecast.model.forest import build_trees
from latecast.model.risk_model import add_prediction
from latecast.model.training import (
    FittedForest,
    ForestSettings,
    GrownForest,
    hash_item_to_uniform,
)
from latecast.model.training_set import TrainingSet
from latecast.operators.rows import create_literal_df
from latecast.session import materialize

_SIZE_COLUMNS = ["num_trees", "max_depth"]

_SCORED_CELLS_PER_TASK = 100_000


@dataclass(frozen=True)
class SearchGrid:
    """The forest sizes to compare, and the base hyperparameters that they share."""

    num_trees: tuple[int, ...] = (10, 20, 50)
    max_depths: tuple[int, ...] = (5, 10, 15)
    folds: int = 5
    base: ForestSettings = ForestSettings()

    def sizes(self) -> list[tuple[int, int]]:
        return list(product(self.num_trees, self.max_depths))

    def largest(self) -> ForestSettings:
        return replace(
            self.base, num_trees=max(self.num_trees), max_depth=max(self.max_depths)
        )


def tune_forest(
    examples_df: DataFrame, grid: SearchGrid = SearchGrid()
) -> tuple[FittedForest, DataFrame]:
    """Return the best forest refitted on all examples, along with the cross-validation scores.

    The scores contain each size's per-fold ``auc``, its ``mean_auc`` and an ``is_best`` flag. Duplicates
    of an item share a fold, and ties go to fewer trees, then to lower depth. The examples are scanned twice,
    regardless of grid size.
    """
    fold = F.floor(hash_item_to_uniform("fold", grid.base.seed) * grid.folds).cast(
        "int"
    )
    training_set = TrainingSet.of(
        examples_df.withColumn("fold", fold), grid.base.max_bins, "fold"
    )
    scores_df = _cross_validate(training_set, grid)
    best_params = scores_df.where("is_best").select(_SIZE_COLUMNS).first()
    return (
        GrownForest.fit(training_set, replace(grid.base, **best_params.asDict())),
        scores_df,
    )


def _cross_validate(training_set: TrainingSet, grid: SearchGrid) -> DataFrame:
    spark = training_set.cells.sparkSession
    metrics_df = model_quality(
        _score_folds(training_set, grid), [*_SIZE_COLUMNS, "fold"], weight="copies"
    )
    trials_df = create_literal_df(
        spark,
        [(*size, fold) for size in grid.sizes() for fold in range(grid.folds)],
        "num_trees int, max_depth int, fold int",
    )
    scores_df = trials_df.join(metrics_df, [*_SIZE_COLUMNS, "fold"], "left").select(
        *_SIZE_COLUMNS,
        "fold",
        F.coalesce("row_count", F.lit(0)).alias("fold_rows"),
        "auc",
        F.avg("auc").over(Window.partitionBy(_SIZE_COLUMNS)).alias("mean_auc"),
    )
    rank = F.rank().over(Window.orderBy(F.desc("mean_auc"), *_SIZE_COLUMNS))
    return materialize(scores_df.withColumn("is_best", rank == 1))


def _score_folds(training_set: TrainingSet, grid: SearchGrid) -> DataFrame:
    """Score each validation fold with every forest size, fitted on the other folds.

    Trees are grown independently and top-down, so the first trees of a large forest, truncated to a
    smaller depth, form a random forest of that smaller size. One fit per fold therefore covers the whole grid.
    The forests are not collected to the driver; each is cogrouped with every hash bucket of its validation fold.
    """
    nodes_df = (
        grid.largest()
        .grower()
        .grow(training_set, [F.col("fold") != fold for fold in range(grid.folds)])
    )
    num_buckets = math.ceil(
        training_set.cells.count() / grid.folds / _SCORED_CELLS_PER_TASK
    )
    bucket = F.col("fold") * num_buckets + F.pmod(
        F.xxhash64(*BIN_COLUMNS), F.lit(num_buckets)
    )
    validation_df = training_set.cells.select(
        bucket.alias("part"), "fold", "label", "copies", *BIN_COLUMNS
    )
    first_bucket = F.col("forest_no") * num_buckets
    forests_df = nodes_df.withColumn(
        "part", F.explode(F.sequence(first_bucket, first_bucket + num_buckets - 1))
    ).drop("forest_no")

    def score_bucket(rows: pa.Table, forest_nodes: pa.Table) -> pa.Table:
        bins = np.stack([rows[name].to_numpy() for name in BIN_COLUMNS])
        trees = build_trees(forest_nodes)
        scored_rows = rows.select(["fold", "label", "copies"])
        for max_depth in set(grid.max_depths):
            risk_sum, trees_scored = np.zeros(len(rows)), 0
            for num_trees in sorted(set(grid.num_trees)):
                for tree in trees[trees_scored:num_trees]:
                    risk_sum += tree.cut_back(max_depth).risks(bins)
                    trees_scored += 1
                scored_rows = scored_rows.append_column(
                    f"risk_{num_trees}_{max_depth}", pa.array(risk_sum / trees_scored)
                )
        return scored_rows

    risk_columns = {size: "risk_{}_{}".format(*size) for size in grid.sizes()}
    schema = validation_df.select(
        "fold",
        "label",
        "copies",
        *(F.lit(0.0).alias(name) for name in risk_columns.values()),
    ).schema
    scored_df = (
        validation_df.groupBy("part")
        .cogroup(forests_df.groupBy("part"))
        .applyInArrow(score_bucket, schema)
    )
    risk_structs = [
        F.struct(
            F.lit(num_trees).alias("num_trees"),
            F.lit(max_depth).alias("max_depth"),
            F.col(name).alias("risk"),
        )
        for (num_trees, max_depth), name in risk_columns.items()
    ]
    return add_prediction(
        scored_df.select("fold", "label", "copies", F.inline(F.array(risk_structs)))
    )
