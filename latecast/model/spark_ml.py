"""Read and write random forests in Spark ML's persistence format."""

import json
import re
import time
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from latecast.model.features import FEATURES, ModeNumbering
from latecast.model.forest import LEAF, Forest, Tree
from latecast.operators.rows import create_literal_df
from latecast.schemas import ORDER_FIELDS
from latecast.sources.folders import Folder, new_scratch_folder
from latecast.sources.tables import read_parquet

# Input column names used by external applications: the CSV export headers, plus two derived columns.
SPARK_ML_COLUMN_NAMES = {
    name: header
    for name, _, header in ORDER_FIELDS
    if name in (*FEATURES, "shipping_mode")
} | {
    "mode_index": "ShippingMode_index",
    "distance": "distance",
}

# Capped because Spark ML stores all labels of an indexer in a single list.
MAX_EXPORTED_MODES = 100_000

_PACKAGE = "org.apache.spark.ml."
_FOREST = "classification.RandomForestClassificationModel"
_TREE = "classification.DecisionTreeClassificationModel"
_ASSEMBLER = "feature.VectorAssembler"
_INDEXER = "feature.StringIndexerModel"

_SAVED_NODES_SCHEMA = """
treeID int,
nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
                leftChild int, rightChild int,
                split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>
"""


def read_forest_nodes(folder: Folder) -> DataFrame:
    """Read a saved forest's nodes as ``tree_id`` and the ``TREE_NODE`` fields, with weighted counts as doubles."""
    nodes = read_parquet(folder / "data", _SAVED_NODES_SCHEMA).select(
        "treeID", "nodeData.*"
    )
    # On tiny inputs a bootstrap sample can be empty; exclude such trees from the ensemble.
    return nodes.where("NOT rawCount <=> 0").selectExpr(
        "bigint(treeID) AS tree_id",
        "id AS node_no",
        "split.featureIndex AS feature_index",
        """IF(split.numCategories < 0, coalesce(get(split.leftCategoriesOrThreshold, 0), 0),
              raise_error('The forest splits on categories; only thresholds can be scored')) AS threshold""",
        "leftChild AS left_no",
        "rightChild AS right_no",
        "impurityStats[0] AS on_time_count",
        "impurityStats[1] AS late_count",
    )


def read_spark_ml_model(folder: Folder) -> tuple[Forest, ModeNumbering | None]:
    """Load a saved forest, pipeline or cross-validator to score exactly as Spark ML would. Reject any other model.

    A pipeline may index the shipping mode, and must then assemble the five features, in any order, by their internal
    names or `SPARK_ML_COLUMN_NAMES`. A standalone forest has no column names, so the order of `FEATURES` is assumed.
    """
    if "bestModel" in folder.names():
        folder = folder / "bestModel"
    *transformer_folders, classifier_folder = [
        folder / "stages" / name for name in (folder / "stages").names()
    ] or [folder]
    metadata = _read_metadata(classifier_folder)
    if (metadata["class"], metadata.get("numFeatures"), metadata.get("numClasses")) != (
        _PACKAGE + _FOREST,
        len(FEATURES),
        2,
    ):
        raise ValueError(
            f"{classifier_folder.path} is not a two-class random forest on {', '.join(FEATURES)}"
        )
    if len(set(metadata.get("thresholds", [1]))) > 1:
        raise ValueError(f"{classifier_folder.path} predicts by thresholds of its own")
    forest = Forest.from_nodes(read_forest_nodes(classifier_folder))
    if not transformer_folders:
        return forest, None

    stages = [_read_metadata(stage) for stage in transformer_folders]
    stage_types = [stage["class"].removeprefix(_PACKAGE) for stage in stages]
    if (
        stage_types not in ([_ASSEMBLER], [_INDEXER, _ASSEMBLER])
        or stages[-1]["outputCol"] != metadata["featuresCol"]
    ):
        raise ValueError(
            f"{folder.path} prepares its features in a way that can't be honoured: {', '.join(stage_types)}"
        )
    input_columns, numbering = stages[-1]["inputCols"], None
    if stage_types[0] == _INDEXER:
        if (
            _to_internal_name(stages[0].get("inputCol", "")) != "shipping_mode"
            or stages[0]["outputCol"] not in input_columns
        ):
            raise ValueError(f"{folder.path} has an indexer that can't be honoured")
        input_columns = [
            "mode_index" if name == stages[0]["outputCol"] else name
            for name in input_columns
        ]
        labels = read_parquet(
            transformer_folders[0] / "data", "labelsArray array<array<string>>"
        )
        numbering = ModeNumbering(
            labels.selectExpr(
                "posexplode(labelsArray[0]) AS (mode_index, shipping_mode)"
            )
        )
    return _remap_feature_indices(forest, input_columns), numbering


def write_spark_ml_model(
    forest: Forest, numbering: ModeNumbering | None, folder: Folder
) -> None:
    """Save a ``PipelineModel`` that any Spark session can load and apply to the columns in `SPARK_ML_COLUMN_NAMES`.

    If ``numbering`` is given, the pipeline includes an indexer that derives the mode index from the shipping mode.
    """
    stages = [
        VectorAssembler(
            inputCols=[SPARK_ML_COLUMN_NAMES[name] for name in FEATURES],
            outputCol="features",
        )
    ]
    if numbering is not None:
        modes = [
            row.shipping_mode
            for row in numbering.table.orderBy("mode_index").take(
                MAX_EXPORTED_MODES + 1
            )
        ]
        if len(modes) > MAX_EXPORTED_MODES:
            raise ValueError(
                f"The model numbers more than {MAX_EXPORTED_MODES} shipping modes"
            )
        columns = (
            SPARK_ML_COLUMN_NAMES["shipping_mode"],
            SPARK_ML_COLUMN_NAMES["mode_index"],
        )
        stages.insert(
            0, StringIndexerModel.from_labels(modes, *columns, handleInvalid="keep")
        )
    PipelineModel([*stages, to_spark_ml_forest(forest)]).save(folder.path)


def _read_metadata(stage: Folder) -> dict:
    """Read a stage's metadata, merged with its default and explicitly set parameters."""
    metadata = json.loads(
        stage.spark.read.text((stage / "metadata").path).first().value
    )
    return metadata.get("defaultParamMap", {}) | metadata["paramMap"] | metadata


def _to_internal_name(column: str) -> str | None:
    def normalize(name: str) -> str:
        return re.sub("[^a-z]", "", name.lower())

    return next(
        (
            name
            for name, header in SPARK_ML_COLUMN_NAMES.items()
            if normalize(column) in (normalize(name), normalize(header))
        ),
        None,
    )


def _remap_feature_indices(forest: Forest, input_columns: Sequence[str]) -> Forest:
    names = [_to_internal_name(column) for column in input_columns]
    if set(names) != set(FEATURES):
        raise ValueError(
            f"The model's inputs can't be honoured: {', '.join(input_columns)}"
        )
    index_map = np.array([*map(FEATURES.index, names), LEAF])
    return Forest(
        forest.spark,
        [tree._replace(feature=index_map[tree.feature]) for tree in forest.trees],
    )


def to_spark_ml_forest(forest: Forest) -> RandomForestClassificationModel:
    """Convert a forest by writing it in Spark ML's format and loading it, since Spark ML can only fit or load one."""
    spark = forest.spark
    folder = new_scratch_folder(forest.spark, "standard-forest")
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(forest.trees)
        for node in _to_spark_ml_nodes(tree)
    ]
    trees = [
        (tree_id, _build_metadata_json(spark, _TREE), 1.0)
        for tree_id in range(len(forest.trees))
    ]
    create_literal_df(spark, nodes, _SAVED_NODES_SCHEMA).coalesce(1).write.parquet(
        (folder / "data").path
    )
    trees_metadata = create_literal_df(
        spark, trees, "treeID int, metadata string, weights double"
    )
    trees_metadata.coalesce(1).write.parquet((folder / "treesMetadata").path)
    (folder / "metadata" / "part-00000").write_bytes(
        _build_metadata_json(spark, _FOREST, numTrees=len(trees)).encode()
    )
    model = RandomForestClassificationModel.load(folder.path)
    folder.discard()
    return model


def _to_spark_ml_nodes(tree: Tree) -> list[tuple]:
    """Return the tree's node records numbered breadth-first, since Spark ML needs every child after its parent."""
    nodes, queue = [], [0]
    for node_id, node in enumerate(queue):
        p_late = float(np.nan_to_num(tree.late_share[node]))
        split_fields = (-1, -1, (-1, [], -1))
        if tree.feature[node] != LEAF:
            split_fields = (
                len(queue),
                len(queue) + 1,
                (int(tree.feature[node]), [float(tree.threshold[node])], -1),
            )
            queue += [tree.left[node], tree.right[node]]
        raw_count = max(round(tree.weight[node]), 1)
        nodes.append(
            (
                node_id,
                float(p_late > 0.5),
                2 * p_late * (1 - p_late),
                [1 - p_late, p_late],
                raw_count,
                0.0,
                *split_fields,
            )
        )
    return nodes


def _build_metadata_json(
    spark: SparkSession, class_name: str, **parameters: int
) -> str:
    return json.dumps(
        {
            "class": _PACKAGE + class_name,
            "uid": class_name.rpartition(".")[2],
            "sparkVersion": spark.version,
            "timestamp": int(time.time() * 1000),
            "paramMap": {"impurity": "gini", **parameters},
            "defaultParamMap": {},
            "numFeatures": len(FEATURES),
            "numClasses": 2,
            **parameters,
        }
    )
