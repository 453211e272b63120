"""Test subtree-based forest training against Spark ML decision trees. All orders are synthetic."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from latecast.model.bins import BIN_COLUMNS
from latecast.model.features import ModeNumbering, with_vector
from latecast.model.risk_model import load_model
from latecast.model.training import ForestSettings, GrownForest, hash_item_to_uniform
from latecast.model.training_set import TrainingSet
from latecast.model.tuning import SearchGrid, tune_forest
from latecast.operators.rows import create_literal_df
from latecast.session import materialize
from tests import brute_force
from tests.compare import collect_rows, to_pandas

NUM_ORDERS = 30_000


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(NUM_ORDERS).selectExpr(
        "id AS order_item_id",
        "pmod(hash(id, 1), 6) AS days_scheduled",
        "pmod(hash(id, 2), 30) AS category_id",
        "pmod(hash(id, 3), 8) AS quantity",
        "double(pmod(hash(id, 4), 4)) AS mode_index",
        "double(pmod(hash(id, 5), 9000)) AS distance",
    )
    return df.selectExpr(
        "*",
        "int(pmod(hash(order_item_id), 100) < 12 * days_scheduled + distance / 300) label",
    )


@pytest.fixture(scope="module")
def counted(examples):
    return TrainingSet.of(examples, max_bins=32)


def test_tree_without_feature_subsampling_matches_spark_ml(counted):
    """Use very large cell counts so that bootstrap proportions are nearly identical to those of the full dataset."""
    cells_df = counted.cells.withColumn(
        "copies", F.expr("bigint(copies * 1e8) * (1000 + pmod(hash(distance), 1000))")
    )
    settings = ForestSettings(num_trees=1, max_depth=6, features_per_split=5)
    model = GrownForest.fit(replace(counted, cells=cells_df), settings)
    vectors_df = with_vector(cells_df, BIN_COLUMNS)
    spark_tree = DecisionTreeClassifier(maxDepth=6, weightCol="copies").fit(vectors_df)
    scored_df = spark_tree.transform(vectors_df).select(
        *cells_df.columns, vector_to_array("probability")[1].alias("expected")
    )
    risks = to_pandas(
        model.predict(model.with_fitted_risk(scored_df.drop(*BIN_COLUMNS), "converted"))
    )
    assert (risks.risk - risks.expected).abs().max() < 1e-5 and (
        risks.risk - risks.converted
    ).abs().max() < 1e-12
    importances = (
        to_pandas(model.feature_importance()).sort_values("feature_index").importance
    )
    assert list(importances) == pytest.approx(
        list(spark_tree.featureImportances.toArray()), abs=1e-5
    )


def test_grid_search_handles_empty_folds(examples, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("A deep forest was left to Spark ML"),
    )
    tuned_model, scores_df = tune_forest(examples.where("order_item_id < 4"))
    best_trials = to_pandas(scores_df.where("is_best"))
    assert (
        len(best_trials) == 5
        and best_trials.fold_rows.sum() == 4
        and tuned_model.forest.trees
    )
    with pytest.raises(ValueError, match="no labelled orders"):
        tune_forest(examples.where("order_item_id = 0"))


def test_forest_is_independent_of_partitioning_and_subtree_size(counted):
    grower = ForestSettings(num_trees=3, max_depth=15).grower()
    nodes_df = materialize(grower.grow(counted, [F.lit(True)]))
    repartitioned_set = replace(counted, cells=counted.cells.repartition(5))
    small_subtree_nodes_df = replace(grower, subtree_cells=4_000).grow(
        repartitioned_set, [F.lit(True)]
    )
    assert sorted(collect_rows(small_subtree_nodes_df)) == sorted(
        collect_rows(nodes_df)
    )
    bootstrap_sizes = [
        root.on_time_count + root.late_count
        for root in nodes_df.where("node_no = 0").collect()
    ]
    assert len(set(bootstrap_sizes)) == 3 and bootstrap_sizes == pytest.approx(
        [NUM_ORDERS] * 3, rel=0.03
    )
    assert 2**15 - 1 <= nodes_df.agg(F.max("node_no")).first()[0] < 2**16 - 1


def test_grid_search_on_many_cells_scores_all_candidates_without_spark_ml_fit(
    spark, examples, folder, monkeypatch
):
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("A deep forest was left to Spark ML"),
    )
    monkeypatch.setattr("latecast.model.tuning._SCORED_CELLS_PER_TASK", 8_000)
    grid = SearchGrid(num_trees=(2, 4), max_depths=(4, 15), folds=2)
    tuned_model, scores_df = tune_forest(examples, grid)
    assert (
        tuned_model.settings.max_depth == 4
        and len(tuned_model.forest.trees) == tuned_model.settings.num_trees
    )

    folds_df = examples.withColumn("fold", F.floor(hash_item_to_uniform("fold") * 2))
    training_set = TrainingSet.of(folds_df, 32, "fold")
    nodes_df = (
        grid.largest()
        .grower()
        .grow(training_set, [F.expr("fold = 1"), F.expr("fold = 0")])
    )
    forest = GrownForest(
        nodes_df.where("forest_no = 1"), training_set.bins, grid.largest()
    ).forest
    trials = scores_df.where("fold = 1").collect()
    assert len(trials) == 4
    for trial in trials:
        risk = forest.cut_back(trial.num_trees, trial.max_depth).risk_by_walking()
        held_out = to_pandas(
            folds_df.where("fold = 1").select("label", F.round(risk, 9).alias("risk"))
        )
        assert trial.fold_rows == len(held_out)
        assert trial.auc == pytest.approx(
            brute_force.auc(held_out.label, held_out.risk)
        )

    tuned_model.save(
        folder.path, ModeNumbering(create_literal_df(spark, [], ModeNumbering.SCHEMA))
    )
    comparison_df = load_model(spark, folder.path).forest.with_risk(
        tuned_model.predict(examples), "reloaded"
    )
    assert comparison_df.where("risk = reloaded").count() == NUM_ORDERS
