"""Train/test splitting and random forest training on labelled orders."""

from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.functions.shipping import LABEL, is_labelled
from latecast.model.bins import BIN_COLUMNS, FeatureBins
from latecast.model.features import FEATURES, ModeNumbering, feature_table, with_vector
from latecast.model.forest import LEAF, Forest
from latecast.model.risk_model import RiskModel, write_model
from latecast.model.spark_ml import read_forest_nodes, to_spark_ml_forest
from latecast.model.subtrees import ForestTrainer
from latecast.model.training_set import TrainingSet
from latecast.operators.rows import create_literal_df
from latecast.schemas import TREE_NODE
from latecast.sources.folders import Folder, new_scratch_folder
from latecast.sources.tables import materialize_as_parquet

SEED = 42
TEST_FRACTION = 0.2


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Every tree is fitted on a bootstrap sample using Gini impurity."""

    num_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    features_per_split: int = 3
    bootstrap_bundles: int = 100_000
    seed: int = SEED

    def grower(self) -> ForestTrainer:
        return ForestTrainer(
            self.num_trees,
            self.max_depth,
            self.max_bins,
            self.features_per_split,
            self.seed,
        )


def hash_item_to_uniform(salt: str, seed: int = SEED) -> Column:
    """Hash the order item ID, salt and seed to a deterministic, uniformly distributed value in [0, 1).

    Unlike ``rand``, this gives duplicates of an item the same value and is independent of partitioning.
    """
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}/{seed}"), "order_item_id"), 11)
        / 2.0**53
    )


def assign_split(test_fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Assign each order item to the ``train`` or ``test`` split."""
    return F.when(
        hash_item_to_uniform("split", seed) < test_fraction, "test"
    ).otherwise("train")


def build_labelled_examples(
    orders_df: DataFrame, mode_numbering: ModeNumbering, *extra_columns: str
) -> DataFrame:
    """Materialize the features, ``label`` and ``split`` of the labelled orders for reuse across fits."""
    labelled_df = feature_table(
        orders_df.where(is_labelled()), mode_numbering, *extra_columns
    )
    return materialize_as_parquet(
        labelled_df.withColumnRenamed(LABEL, "label").withColumn(
            "split", assign_split()
        ),
        "examples",
    )


class FittedForest:
    """A random forest fitted by Spark ML, which can be saved in the format that the scoring jobs load."""

    def __init__(
        self,
        spark: SparkSession,
        spark_model: RandomForestClassificationModel,
        bins: FeatureBins,
        settings: ForestSettings,
    ):
        self.settings = settings
        self._spark = spark
        self._fitted = spark_model
        self._bins = bins

    @classmethod
    def fit(cls, training_set: TrainingSet, settings: ForestSettings) -> "FittedForest":
        classifier = RandomForestClassifier(
            numTrees=settings.num_trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            featureSubsetStrategy=str(settings.features_per_split),
            impurity="gini",
            bootstrap=True,
            seed=settings.seed,
            weightCol="weight",
            cacheNodeIds=True,
        )
        spark_model = classifier.fit(training_set.bundles(settings.bootstrap_bundles))
        return cls(
            training_set.cells.sparkSession, spark_model, training_set.bins, settings
        )

    @cached_property
    def forest(self) -> Forest:
        return Forest.from_nodes(self._nodes)

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``risk`` and ``prediction`` columns to a DataFrame of features."""
        return RiskModel(self.forest).predict(features_df)

    def with_fitted_risk(self, features_df: DataFrame, output_column: str) -> DataFrame:
        """Add the risk predicted by the Spark ML model. Much slower than `predict`, but independent of it."""
        scored_df = self._fitted.transform(
            with_vector(self._bins.with_numbers(features_df), BIN_COLUMNS)
        )
        return scored_df.select(
            *features_df.columns, vector_to_array("probability")[1].alias(output_column)
        )

    def feature_importance(self) -> DataFrame:
        """Rank the features by normalised mean decrease in impurity."""
        importances = self._importances().tolist()
        ranked_indices = sorted(
            range(len(FEATURES)), key=lambda index: -importances[index]
        )
        rows = [
            (rank, FEATURES[index], index, importances[index])
            for rank, index in enumerate(ranked_indices, start=1)
        ]
        schema = "rank_no int, feature string, feature_index int, importance double"
        return create_literal_df(self._spark, rows, schema)

    def write(self, folder: Folder, mode_numbering: ModeNumbering) -> None:
        """Write the trees, settings, feature order and shipping mode encoding to a new folder."""
        metadata = {**asdict(self.settings), "features": list(FEATURES)}
        settings_df = self._spark.range(1, numPartitions=1).select(
            [F.lit(value).alias(name) for name, value in metadata.items()]
        )
        # Sample weights are whole numbers of orders, so casting the counts to integers is lossless.
        node_struct = F.struct(*TREE_NODE.names).cast(TREE_NODE)
        trees_df = self._nodes.groupBy("tree_id").agg(
            F.collect_list(node_struct).alias("nodes")
        )
        write_model(folder, trees_df, mode_numbering, settings_df)

    def save(self, path: str, mode_numbering: ModeNumbering) -> None:
        """Publish the model as the latest version under ``path``, for `load_model` to read."""
        with Folder(self._spark, path).new_version() as staging_folder:
            self.write(staging_folder, mode_numbering)

    def _importances(self) -> np.ndarray:
        return self._fitted.featureImportances.toArray()

    @cached_property
    def _nodes(self) -> DataFrame:
        """The tree nodes, with thresholds converted from bin indices to feature values."""
        threshold = self._bins.edge(
            F.col("feature_index"), F.col("threshold").cast("int")
        )
        return self._binned_nodes.withColumn(
            "threshold", F.coalesce(threshold, F.lit(0.0))
        )

    @cached_property
    def _binned_nodes(self) -> DataFrame:
        """The tree nodes, read back from a saved model because Spark ML exposes them only in that form."""
        model_folder = new_scratch_folder(self._spark, "fitted-forest")
        self._fitted.save(model_folder.path)
        return read_forest_nodes(model_folder)


class GrownForest(FittedForest):
    """A random forest trained by `ForestTrainer`, for trees too large for Spark ML to fit efficiently."""

    def __init__(
        self, binned_nodes_df: DataFrame, bins: FeatureBins, settings: ForestSettings
    ):
        self.settings = settings
        self._spark = binned_nodes_df.sparkSession
        self._binned_nodes = binned_nodes_df
        self._bins = bins

    @classmethod
    def fit(cls, training_set: TrainingSet, settings: ForestSettings) -> "GrownForest":
        nodes_df = settings.grower().grow(training_set, [F.lit(True)]).drop("forest_no")
        return cls(
            materialize_as_parquet(nodes_df, "grown-forest"),
            training_set.bins,
            settings,
        )

    def _importances(self) -> np.ndarray:
        """Compute feature importances. As in Spark ML, all trees with at least one split are weighted equally."""
        importances = np.zeros(len(FEATURES))
        for tree in self.forest.trees:
            impurity = tree.weight * tree.late_share * (1 - tree.late_share)
            is_split = tree.feature != LEAF
            gains = (
                impurity[is_split]
                - impurity[tree.left[is_split]]
                - impurity[tree.right[is_split]]
            )
            importances += np.bincount(tree.feature[is_split], gains, len(FEATURES)) / (
                gains.sum() or 1
            )
        return importances / (importances.sum() or 1)

    @cached_property
    def _fitted(self) -> RandomForestClassificationModel:
        return to_spark_ml_forest(Forest.from_nodes(self._binned_nodes))


def fit_forest(
    examples_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> FittedForest:
    """Fit a random forest on a DataFrame with feature columns and a ``label``."""
    return FittedForest.fit(TrainingSet.of(examples_df, settings.max_bins), settings)
