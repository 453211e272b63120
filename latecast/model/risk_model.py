"""The risk model used by the scoring jobs, and functions to save and load it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.functions.shipping import LABEL
from latecast.model.features import FEATURES, ModeNumbering, with_features
from latecast.model.forest import Forest
from latecast.model.spark_ml import read_spark_ml_model
from latecast.schemas import FOREST_TREES
from latecast.session import run_concurrently
from latecast.sources.folders import Folder
from latecast.sources.tables import read_parquet

# An order is predicted late if its risk exceeds this threshold.
LATE_THRESHOLD = 0.5


@dataclass(frozen=True)
class RiskModel:
    """A forest and the shipping mode encoding it was trained with, which defaults to the fixed serving index."""

    forest: Forest
    numbering: ModeNumbering | None = None

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of a late delivery, and the 0/1 ``prediction`` to rows with features."""
        return add_prediction(self.forest.with_risk(examples))

    def score(self, df: DataFrame) -> DataFrame:
        """Prepare the features of a batch or streaming DataFrame, then call `predict`."""
        return self.predict(with_features(df, self.numbering))

    def score_orders(self, orders: DataFrame) -> DataFrame:
        """Score order items that already have ``distance``, and rename the ground-truth column to ``label``."""
        return self.score(orders).withColumnRenamed(LABEL, "label")


def add_prediction(scored: DataFrame) -> DataFrame:
    """Add ``prediction`` by thresholding ``risk``: 1 for late, 0 for on time."""
    return scored.withColumn("prediction", (F.col("risk") > LATE_THRESHOLD).cast("int"))


def write_model(
    folder: Folder, trees: DataFrame, numbering: ModeNumbering, settings: DataFrame
) -> None:
    """Write the three tables that make up a saved model; ``settings`` includes the order of ``features``."""
    run_concurrently(
        folder.spark,
        [
            lambda: trees.write.parquet((folder / "trees").path),
            lambda: numbering.table.write.parquet((folder / "modes").path),
            lambda: settings.write.json((folder / "settings").path),
        ],
    )


def load_model(spark: SparkSession, path: str) -> RiskModel:
    """Load the latest model version under ``path``, or the specific version that ``path`` points to.

    Also supports a standalone Parquet table of trees, or a forest, pipeline or cross-validator saved by Spark ML;
    see `read_spark_ml_model`. Models without their own shipping mode encoding use the fixed serving index.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"There is no saved model at {path}")
    folder = Folder(spark, path).current()
    entries = folder.names()
    if "metadata" in entries:
        return RiskModel(*read_spark_ml_model(folder))
    if "trees" not in entries:
        return RiskModel(Forest.from_table(read_parquet(folder, FOREST_TREES)))
    forest, numbering, settings = run_concurrently(
        spark,
        [
            lambda: Forest.from_table(read_parquet(folder / "trees", FOREST_TREES)),
            lambda: ModeNumbering(read_parquet(folder / "modes", ModeNumbering.SCHEMA)),
            lambda: spark.read.json(
                (folder / "settings").path, "features array<string>"
            ).first(),
        ],
    )
    if tuple(settings.features) != FEATURES:
        raise ValueError(
            f"The model at {path} was trained on other features: {settings.features}"
        )
    return RiskModel(forest, numbering)
