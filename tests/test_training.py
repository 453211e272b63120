"""Test the predictive performance of fitted models on held-out orders."""

import pytest
from pyspark.sql import functions as F

from latecast.functions.shipping import SHIPPING_MODES
from latecast.jobs.training import prepare_orders, train_model, write_feature_table
from latecast.model.features import FEATURES
from latecast.model.training import ForestSettings, fit_forest, build_labelled_examples
from latecast.model.training_set import TrainingSet
from latecast.plans import training
from latecast.plans.inputs import load_gazetteer, read_orders
from latecast.plans.inputs_sql import (
    LABELLED,
    FITTED_MODE_INDICES,
    ORDER_TIME,
    VALID_EVENTS,
)
from latecast.plans.scoring_sql import ORDER_SCORES
from latecast.plans.training_sql import FEATURE_TABLE
from latecast.sources.tables import read_report
from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
    to_pandas,
)


@pytest.fixture(scope="module")
def items(sample_dir):
    columns = f"order_item_id, shipping_mode, late_delivery_risk AS label, {ORDER_TIME} AS ordered_at"
    return to_pandas(
        run_sql(
            f"SELECT DISTINCT {columns} FROM order_items WHERE {LABELLED}", sample_dir
        )
    )


@pytest.fixture(scope="module")
def examples(spark, sample_dir):
    return build_labelled_examples(
        *prepare_orders(
            read_orders(spark, sample_dir), load_gazetteer(spark, sample_dir)
        )
    )


def compute_baseline_auc(train, test):
    """Return the test AUC of a baseline that scores each order by its shipping mode's training late rate."""
    late_rates = test.shipping_mode.map(train.groupby("shipping_mode").label.mean())
    return brute_force.auc(test.label, late_rates.fillna(train.label.mean()))


def assert_test_auc_meets_baseline(scores_df, items):
    scored = items.merge(to_pandas(scores_df), how="outer", validate="1:1")
    assert (
        len(scored) == len(items) and (scored.prediction == (scored.risk > 0.5)).all()
    )
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert (
        brute_force.auc(test.label, test.risk)
        >= compute_baseline_auc(train, test) - 0.01
    )


def test_default_forest_meets_baseline_auc(spark, sample_dir, items):
    assert_test_auc_meets_baseline(
        training.train_forest_default(spark, sample_dir), items
    )


def test_training_job_meets_baseline_auc_and_publishes_reports(
    spark, sample_dir, items, folder
):
    scores_df = train_model(
        read_orders(spark, sample_dir), load_gazetteer(spark, sample_dir), folder
    )
    assert_test_auc_meets_baseline(scores_df, items)
    assert (folder.current() / "reports").names() == [
        "column_profile",
        "correlations",
        "cross_validation",
        "default_forest",
        "geocoding_coverage",
        "identical_columns",
        "outliers",
        "tuned_forest",
    ]
    test = to_pandas(scores_df.where("split = 'test'"))
    report = read_report(folder.current(), "tuned_forest").first()
    assert report.auc == pytest.approx(
        brute_force.auc(test.label, test.risk), abs=0.005
    )


def test_grid_search_evaluates_nine_candidates_on_five_balanced_folds(
    spark, sample_dir, items
):
    trials = to_pandas(training.tune_forest_grid(spark, sample_dir))
    trials_by_params = trials.groupby(["num_trees", "max_depth"])
    assert list(trials_by_params.fold.apply(sorted)) == [[0, 1, 2, 3, 4]] * 9
    assert (
        (trials.fold_rows / trials_by_params.fold_rows.transform("sum"))
        .between(0.17, 0.23)
        .all()
    )
    assert list(trials.mean_auc) == pytest.approx(
        list(trials_by_params.auc.transform("mean"))
    )
    assert list(trials.mean_auc[trials.is_best]) == [trials.mean_auc.max()] * 5
    train = items.merge(
        to_pandas(training.train_test_split(spark, sample_dir).where("split = 'train'"))
    )
    assert trials.mean_auc.max() >= compute_baseline_auc(train, train) - 0.01


def test_time_split_backtest_meets_baseline_auc(spark, sample_dir, items):
    scored = items.merge(
        to_pandas(training.time_split_backtest(spark, sample_dir)), validate="1:1"
    )
    train = items[items.ordered_at < "2017-01-01"]
    test = items[items.ordered_at >= "2017-01-01"]
    assert set(scored.order_item_id) == set(test.order_item_id)
    assert list(scored.order_month) == [
        ts.date().replace(day=1) for ts in scored.ordered_at
    ]
    assert (
        brute_force.auc(scored.label, scored.risk)
        >= compute_baseline_auc(train, test) - 0.01
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_reloaded_model_scores_match_fitted_model(spark, data_dir):
    sql = f"SELECT DISTINCT order_item_id, late_delivery_risk AS label, true AS same FROM order_items WHERE {LABELLED}"
    assert_matches_sql(
        training.model_save_reload(spark, data_dir).drop("risk_before", "risk_after"),
        sql,
        data_dir,
    )


def test_stream_scoring_uses_training_mode_indices(spark, awkward_dir):
    scored_df = training.train_and_serve_stream(spark, awkward_dir)
    unseen_index_sql = "(SELECT count(DISTINCT shipping_mode) FROM order_items)"
    sql = f"""
        SELECT line_id, coalesce(fitted_index, {unseen_index_sql})::INT AS mode_index
        FROM ({VALID_EVENTS}) LEFT JOIN ({FITTED_MODE_INDICES}) USING (shipping_mode)
    """
    matching_df = scored_df.where("abs(risk - batch_risk) < 1e-12")
    assert_matches_sql(matching_df.select("line_id", "mode_index"), sql, awkward_dir)


def test_modes_with_much_higher_late_rates_get_higher_risk_scores(
    spark, sample_dir, items
):
    events = to_pandas(
        run_sql(f"SELECT line_id, shipping_mode FROM ({VALID_EVENTS})", sample_dir)
    )
    scored = to_pandas(training.train_and_serve_stream(spark, sample_dir)).merge(events)
    risks = scored.groupby("shipping_mode").risk.mean()
    rates = (
        items[items.shipping_mode.isin(SHIPPING_MODES)]
        .groupby("shipping_mode")
        .label.mean()
    )
    mode_pairs = [
        (high, low)
        for high in rates.index
        for low in rates.index
        if rates[high] - rates[low] > 0.3
    ]
    assert mode_pairs and all(risks[high] > risks[low] for high, low in mode_pairs)


def test_saved_and_retrained_models_are_evaluated_on_same_test_set(
    spark, sample_dir, items
):
    metrics = to_pandas(
        training.retrained_model_comparison(spark, sample_dir)
    ).set_index("model")
    splits = to_pandas(training.train_test_split(spark, sample_dir))
    scores = to_pandas(run_sql(ORDER_SCORES, sample_dir)).merge(items).merge(splits)
    train = scores[scores.split == "train"]
    test = scores[scores.split == "test"]
    assert list(metrics.row_count) == [len(test)] * 2 and list(
        metrics.index[metrics.is_best]
    ) == [metrics.auc.idxmax()]
    assert metrics.auc["saved"] == pytest.approx(brute_force.auc(test.label, test.risk))
    assert metrics.auc["retrained"] >= compute_baseline_auc(train, test) - 0.01


def test_scheduled_days_and_shipping_mode_are_most_important_features(
    spark, sample_dir
):
    ranked = to_pandas(
        training.forest_feature_importance(spark, sample_dir)
    ).sort_values("rank_no")
    assert sorted(ranked.feature) == sorted(
        FEATURES
    ) and ranked.importance.sum() == pytest.approx(1)
    assert set(ranked.feature[:2]) == {"days_scheduled", "mode_index"}


def test_baseline_tree_matches_brute_force_search(spark, data_dir):
    features = "days_scheduled, category_id, quantity, mode_index, ceil(distance / 500) * 500, late_delivery_risk"
    rows = collect_rows(
        run_sql(f"SELECT {features} FROM ({FEATURE_TABLE}) WHERE {LABELLED}", data_dir)
    )
    assert_rows_equal(
        training.grow_risk_tree(spark, data_dir), brute_force.fit_decision_tree(rows)
    )


def test_feature_table_is_written_with_vectors_mode_indices_and_report(
    spark, awkward_dir, folder
):
    rows = write_feature_table(
        read_orders(spark, awkward_dir), load_gazetteer(spark, awkward_dir), folder
    ).collect()
    assert all(
        list(row.features.toArray()) == [row[name] for name in FEATURES] for row in rows
    )
    report = read_report(folder.current(), "filled_distances").first()
    assert (report.row_count, report.filled_distances) == (
        len(rows),
        sum(row.distance_filled for row in rows),
    )
    sql = f"SELECT shipping_mode, fitted_index AS mode_index FROM ({FITTED_MODE_INDICES}) WHERE shipping_mode IS NOT NULL"
    assert_matches_sql(
        spark.read.parquet((folder.current() / "modes").path), sql, awkward_dir
    )


def test_seeded_forest_is_independent_of_partitioning(examples):
    settings = ForestSettings(num_trees=3)
    first_df, second_df = (
        fit_forest(df, settings).predict(examples)
        for df in (examples, examples.repartition(5))
    )
    assert_rows_equal(first_df, collect_rows(second_df))


def test_bootstrap_bundles_preserve_label_counts_and_meet_baseline_auc(examples, items):
    """Replicate the training data 40 times so that it exceeds the bundle count, as any large history would."""
    replicated_df = examples.where("split = 'train'").withColumn(
        "copy", F.explode(F.expr("sequence(1, 40)"))
    )
    bundles_df = TrainingSet.of(replicated_df, max_bins=32).bundles(10_000)
    assert_rows_equal(
        bundles_df.groupBy("label").sum("weight"),
        collect_rows(replicated_df.groupBy("label").count()),
    )
    assert bundles_df.count() < 20_000
    scored_df = fit_forest(
        replicated_df, ForestSettings(bootstrap_bundles=10_000)
    ).predict(examples)
    assert_test_auc_meets_baseline(scored_df.distinct(), items)


def test_training_raises_without_labelled_orders(spark, empty_dir):
    with pytest.raises(ValueError, match="no labelled orders"):
        training.train_forest_default(spark, empty_dir)
