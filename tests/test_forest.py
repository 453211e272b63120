"""Check random forest scoring against direct tree traversal and Spark ML."""

from functools import cache
from itertools import permutations, product
from statistics import fmean

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from latecast.jobs.scoring import publish_pipeline_model
from latecast.model.evaluation import model_quality
from latecast.model.features import FEATURES, ModeNumbering, with_features, with_vector
from latecast.model.forest import Forest
from latecast.model.risk_model import load_model
from latecast.model.spark_ml import SPARK_ML_COLUMN_NAMES
from latecast.model.training import ForestSettings, fit_forest
from latecast.model.what_if import filter_valid_requests
from latecast.operators.rows import create_literal_df
from latecast.plans.inputs import read_table
from latecast.plans.scoring import explain_request_risk
from latecast.schemas import FOREST_TREES
from tests import brute_force
from tests.awkward import INF, forest_trees
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def examples(spark):
    return spark.range(1500, numPartitions=2).selectExpr(
        "int(id % 5) AS days_scheduled",
        "int(id % 7) AS category_id",
        "int(id % 3) AS quantity",
        "double(id % 4) AS mode_index",
        "double(pmod(hash(id), 20)) * 250 AS distance",
        "int(pmod(hash(id, 1), 10) < days_scheduled + mode_index + distance / 2500) AS label",
    )


def assert_scores_like_spark_ml(forest, spark_model, examples_df):
    scored_df = forest.with_risk(spark_model.transform(examples_df))
    actual, expected = zip(
        *collect_rows(scored_df.select("risk", vector_to_array("probability")[1]))
    )
    assert actual == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("threshold", [0.0, -0.0, 950.5, INF, -INF])
def test_grid_lookup_matches_tree_traversal_at_and_around_thresholds(spark, threshold):
    stump = [
        (0, 4, threshold, 1, 2, 1, 1),
        (1, -1, 0.0, -1, -1, 3, 1),
        (2, -1, 0.0, -1, -1, 1, 9),
    ]
    trees = [*forest_trees(), {"tree_id": 99, "nodes": stump}]
    rows = list(
        product(
            [-1, 2, 3, 4],
            [40, 41],
            [1, 2],
            [0, 1],
            [-0.0, 0.0, 5e-324, 950.5, 950.50001, -1e300],
        )
    )
    forest = Forest.from_table(
        create_literal_df(spark, [tree.values() for tree in trees], FOREST_TREES)
    )
    features_df = create_literal_df(
        spark, rows, ", ".join(f"{name} double" for name in FEATURES)
    )
    for *values, lookup_risk, traversal_risk in collect_rows(
        forest.with_risk(features_df).select("*", forest.risk_by_walking())
    ):
        assert (
            lookup_risk
            == traversal_risk
            == pytest.approx(brute_force.predict_forest_risk(trees, values))
        )


def test_cross_validated_spark_ml_pipeline_can_be_served(spark, examples, folder):
    classifier = RandomForestClassifier(numTrees=5, seed=1)
    cv_model = CrossValidator(
        estimator=Pipeline(
            stages=[
                VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                classifier,
            ]
        ),
        estimatorParamMaps=ParamGridBuilder().addGrid(classifier.maxDepth, [4]).build(),
        evaluator=BinaryClassificationEvaluator(),
        numFolds=2,
    ).fit(examples)
    cv_model.save((folder / "model").path)
    assert_scores_like_spark_ml(
        load_model(spark, (folder / "model").path).forest, cv_model, examples
    )


@pytest.mark.parametrize("weight", ["0.45 + label / 10", "1 / 1500"])
def test_weighted_pipeline_with_custom_feature_order_matches_spark_ml(
    spark, examples, folder, weight
):
    training_df = examples.withColumns(
        {SPARK_ML_COLUMN_NAMES[name]: F.col(name) for name in FEATURES}
        | {"weight": F.expr(weight)}
    )
    assembler = VectorAssembler(
        inputCols=[SPARK_ML_COLUMN_NAMES[name] for name in sorted(FEATURES)],
        outputCol="features",
    )
    pipeline_model = Pipeline(
        stages=[
            assembler,
            RandomForestClassifier(numTrees=3, weightCol="weight", seed=1),
        ]
    ).fit(training_df)
    pipeline_model.save((folder / "model").path)
    assert_scores_like_spark_ml(
        load_model(spark, (folder / "model").path).forest, pipeline_model, training_df
    )


@pytest.mark.parametrize(
    "inputs, rescaled", [(FEATURES, True), (("label", *FEATURES[1:]), False)]
)
def test_load_model_rejects_unsupported_pipeline(
    spark, examples, folder, inputs, rescaled
):
    stages = [
        VectorAssembler(
            inputCols=list(inputs), outputCol="raw" if rescaled else "features"
        )
    ]
    stages += [Normalizer(inputCol="raw", outputCol="features")] * rescaled
    Pipeline(stages=[*stages, RandomForestClassifier(numTrees=1)]).fit(examples).save(
        (folder / "model").path
    )
    with pytest.raises(ValueError, match="can't be honoured"):
        load_model(spark, (folder / "model").path)


def test_exported_model_preserves_shipping_mode_encoding(spark, examples, folder):
    orders_df = examples.withColumn(
        "shipping_mode", F.expr("nullif(string(3 - mode_index), '0.0')")
    ).drop("mode_index")
    mode_encoding = ModeNumbering.fit(orders_df)
    fit_forest(
        with_features(orders_df, mode_encoding), ForestSettings(num_trees=3)
    ).save((folder / "own").path, mode_encoding)
    export_path = publish_pipeline_model(
        spark, (folder / "own").path, (folder / "export").path
    )

    expected = collect_rows(
        load_model(spark, (folder / "own").path)
        .score(orders_df)
        .select(*orders_df.columns, "risk")
    )
    renamed_df = orders_df.withColumnsRenamed(SPARK_ML_COLUMN_NAMES)
    scored_df = PipelineModel.load(export_path).transform(renamed_df)
    assert_rows_equal(
        scored_df.select(*renamed_df.columns, vector_to_array("probability")[1]),
        expected,
    )
    assert_rows_equal(
        load_model(spark, export_path)
        .score(orders_df)
        .select(*orders_df.columns, "risk"),
        expected,
    )


def test_contributions_match_brute_force_shapley_values(spark, awkward_dir):
    def evaluate_subtree(nodes, node_no, known_features):
        _, feature, threshold, left, right, on_time, late = nodes[node_no]
        if feature < 0:
            return late / (on_time + late), on_time + late
        (left_risk, left_count), (right_risk, right_count) = evaluate_subtree(
            nodes, left, known_features
        ), evaluate_subtree(nodes, right, known_features)
        count = left_count + right_count
        if feature in known_features:
            return (
                left_risk if known_features[feature] <= threshold else right_risk
            ), count
        return (left_risk * left_count + right_risk * right_count) / count, count

    @cache
    def evaluate_coalition(coalition: frozenset) -> float:
        return fmean(
            evaluate_subtree(
                {node[0]: node for node in tree["nodes"]}, 0, dict(coalition)
            )[0]
            for tree in forest_trees()
        )

    requests_df = filter_valid_requests(
        read_table(spark, awkward_dir, "scoring_requests")
    )
    requests_df = with_features(
        requests_df.withColumnRenamed("distance_km", "distance")
    )
    explanations = (
        explain_request_risk(spark, awkward_dir)
        .join(requests_df, "request_id")
        .collect()
    )
    assert len(explanations) == 5 * requests_df.count() > 0
    for row in explanations:
        feature_values = [(index, row[name]) for index, name in enumerate(FEATURES)]
        current_feature = feature_values[FEATURES.index(row.feature)]
        coalitions = [
            frozenset(ordering[: ordering.index(current_feature)])
            for ordering in permutations(feature_values)
        ]
        shapley_value = fmean(
            evaluate_coalition(coalition | {current_feature})
            - evaluate_coalition(coalition)
            for coalition in coalitions
        )
        expected = (
            shapley_value,
            evaluate_coalition(frozenset()),
            evaluate_coalition(frozenset(feature_values)),
        )
        assert (row.contribution, row.base_risk, row.risk) == pytest.approx(
            expected, abs=1e-12
        )


def test_pruned_deep_forest_matches_shallow_forest(spark, examples, folder):
    """With row and feature sampling disabled, Spark ML chooses the same splits regardless of `maxDepth`."""
    classifier = RandomForestClassifier(bootstrap=False, featureSubsetStrategy="all")
    assembled_df = with_vector(examples)
    classifier.setParams(numTrees=3, maxDepth=9).fit(assembled_df).save(
        (folder / "deep").path
    )
    shallow_model = classifier.setParams(numTrees=2, maxDepth=3).fit(assembled_df)
    assert_scores_like_spark_ml(
        load_model(spark, (folder / "deep").path).forest.cut_back(2, 3),
        shallow_model,
        assembled_df,
    )


def test_evaluation_metrics_match_spark_ml(examples):
    scored_df = examples.selectExpr(
        "label",
        "days_scheduled / 5 AS risk",
        "double(days_scheduled > 2) AS prediction",
    )
    metrics = model_quality(scored_df).first()
    auc_evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    assert metrics.auc == pytest.approx(auc_evaluator.evaluate(scored_df))
    metric_names = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_f1": "f1",
    }
    for column_name, spark_metric in metric_names.items():
        assert metrics[column_name] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=spark_metric).evaluate(
                scored_df
            )
        )


def test_load_model_raises_for_missing_empty_or_unsupported_model(
    spark, examples, folder
):
    with pytest.raises(FileNotFoundError):
        load_model(spark, (folder / "nothing").path)
    with pytest.raises(ValueError, match="no trees"):
        load_model(spark, folder.path)
    LogisticRegression(maxIter=1).fit(with_vector(examples)).save(
        (folder / "linear").path
    )
    with pytest.raises(ValueError, match="not a two-class random forest"):
        load_model(spark, (folder / "linear").path)
