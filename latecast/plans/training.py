"""Build features from the order history, then train, tune and save models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.functions.times import parse_order_date, utc_month
from latecast.jobs.training import (
    evaluate_on_test_set,
    get_item_scores,
    prepare_orders,
    train_model,
    write_feature_table,
)
from latecast.model.baseline_tree import grow_tree
from latecast.model.destination_history import destination_features
from latecast.model.evaluation import compare_models
from latecast.model.features import (
    ModeNumbering,
    compare_numberings,
    feature_table,
    with_features,
)
from latecast.model.risk_model import load_model
from latecast.model.training import (
    ForestSettings,
    fit_forest,
    build_labelled_examples,
    assign_split,
)
from latecast.model.tuning import tune_forest
from latecast.operators.events import parse_valid_events
from latecast.plans.inputs import (
    read_event_lines,
    load_gazetteer,
    read_orders,
    replay_table,
    load_saved_model,
)
from latecast.schemas import BIGINT, DOUBLE, INT, build_schema
from latecast.sources.folders import new_scratch_folder
from latecast.sources.tables import publish_table, write_reports
from latecast.streaming.scoring import ScoringSinks, scoring_job

# Hyperparameters for the serving model when the grid search is skipped to save time.
SERVING_SETTINGS = ForestSettings(num_trees=50, max_depth=5)


def order_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five model features and the label for every order item."""
    features_df = write_feature_table(
        read_orders(spark, data_dir),
        load_gazetteer(spark, data_dir),
        new_scratch_folder(spark, "features"),
    )
    return features_df.drop("distance_filled", "features")


def destination_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a missing zip code flag and point-in-time city and state late rates for each item."""
    return publish_table(
        destination_features(read_orders(spark, data_dir)),
        new_scratch_folder(spark, "destination-features"),
    )


def shipping_mode_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frequency-based shipping mode index with the fixed serving index."""
    return compare_numberings(read_orders(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order item to the training or test set using a deterministic 80/20 split."""
    items_df = (
        read_orders(spark, data_dir)
        .groupBy("order_item_id")
        .agg(F.count("*").alias("row_count"))
    )
    return items_df.withColumn("split", assign_split())


def train_forest_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default forest on the training set, report test metrics, and score every labelled item."""
    examples_df, _ = _load_examples(spark, data_dir)
    model = fit_forest(examples_df.where("split = 'train'"))
    write_reports(
        new_scratch_folder(spark, "default-forest"),
        {"default_forest": evaluate_on_test_set(model, examples_df)},
    )
    return get_item_scores(model.predict(examples_df))


def tune_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation over nine parameter combinations, refit the best, and report test metrics."""
    examples_df, _ = _load_examples(spark, data_dir)
    best_model, cv_scores_df = tune_forest(examples_df.where("split = 'train'"))
    write_reports(
        new_scratch_folder(spark, "tuning"),
        {"tuned_forest": evaluate_on_test_set(best_model, examples_df)},
    )
    return cv_scores_df.withColumn(
        "labelled_rows", F.lit(examples_df.count()).cast(BIGINT)
    ).select(
        "num_trees",
        "max_depth",
        "fold",
        "labelled_rows",
        "fold_rows",
        "auc",
        "mean_auc",
        "is_best",
    )


def train_delivery_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and score every labelled item with the model it saves."""
    return train_model(
        read_orders(spark, data_dir),
        load_gazetteer(spark, data_dir),
        new_scratch_folder(spark, "model"),
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a saved and reloaded model gives each item the same risk as the fitted Spark ML model."""
    examples_df, mode_indexer = _load_examples(spark, data_dir)
    model = fit_forest(examples_df, SERVING_SETTINGS)
    path = new_scratch_folder(spark, "model").path
    model.save(path, mode_indexer)
    original_scores_df = model.with_fitted_risk(examples_df.distinct(), "risk_before")
    comparison_df = load_model(spark, path).forest.with_risk(
        original_scores_df, "risk_after"
    )
    return comparison_df.selectExpr(
        "order_item_id",
        "label",
        "risk_before",
        "risk_after",
        "abs(risk_before - risk_after) <= 1e-12 AS same",
    )


def train_and_serve_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, score the event stream with it, and compare with the in-memory model's batch scores."""
    scratch_dir = new_scratch_folder(spark, "serving")
    examples_df, mode_indexer = _load_examples(spark, data_dir)
    fitted_model = fit_forest(examples_df, SERVING_SETTINGS)
    fitted_model.save((scratch_dir / "model").path, mode_indexer)

    replay = replay_table(data_dir, "order_event_lines", scratch_dir)
    prediction_schema = build_schema(
        line_id=BIGINT, mode_index=INT, risk=DOUBLE, late_risk_prediction=INT
    )
    sinks = ScoringSinks.in_folder(scratch_dir, replay.stream.schema, prediction_schema)
    serving_model = load_model(spark, (scratch_dir / "model").path)
    replay.feed(
        scoring_job(replay.stream, serving_model, sinks, scratch_dir / "checkpoint")
    )

    events_df = with_features(
        parse_valid_events(read_event_lines(spark, data_dir)), mode_indexer
    )
    batch_scores_df = fitted_model.with_fitted_risk(events_df, "batch_risk").select(
        "line_id", "batch_risk"
    )
    return (
        sinks.predictions.read()
        .withColumnRenamed("late_risk_prediction", "prediction")
        .join(batch_scores_df, "line_id")
    )


def time_split_backtest(
    spark: SparkSession, data_dir: str, first_test_month: str = "2017-01-01"
) -> DataFrame:
    """Train a forest on orders before ``first_test_month`` and score orders from that month onwards."""
    geocoded_df, mode_indexer = _load_prepared_orders(spark, data_dir)
    orders_with_month_df = geocoded_df.withColumn(
        "order_month", utc_month(parse_order_date(F.col("order_date")))
    )
    examples_df = build_labelled_examples(
        orders_with_month_df, mode_indexer, "order_month"
    )
    is_test_period = F.col("order_month") >= F.to_date(F.lit(first_test_month))
    scored_df = fit_forest(
        examples_df.where(~is_test_period), SERVING_SETTINGS
    ).predict(examples_df.where(is_test_period))
    return scored_df.select(
        "order_item_id", "order_month", "label", "risk", "prediction"
    ).distinct()


def retrained_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a retrained forest with the saved model on the same test set, to decide which to serve."""
    geocoded_df, mode_indexer = _load_prepared_orders(spark, data_dir)
    examples_df = build_labelled_examples(geocoded_df, mode_indexer, "shipping_mode")
    retrained_model = fit_forest(examples_df.where("split = 'train'"), SERVING_SETTINGS)
    test_df = examples_df.where("split = 'test'")
    baseline_scores_df = load_saved_model(spark, data_dir).score(
        test_df.drop("mode_index")
    )
    return compare_models(
        {"saved": baseline_scores_df, "retrained": retrained_model.predict(test_df)}
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five features by importance in a forest fitted on all labelled orders."""
    examples_df, _ = _load_examples(spark, data_dir)
    return fit_forest(examples_df, SERVING_SETTINGS).feature_importance()


def grow_risk_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single exact decision tree on all labelled orders and return its nodes."""
    return grow_tree(
        feature_table(
            *prepare_orders(
                read_orders(spark, data_dir), load_gazetteer(spark, data_dir)
            )
        )
    )


def _load_prepared_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ModeNumbering]:
    return prepare_orders(
        read_orders(spark, data_dir, spread=True), load_gazetteer(spark, data_dir)
    )


def _load_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ModeNumbering]:
    geocoded_df, mode_indexer = _load_prepared_orders(spark, data_dir)
    return build_labelled_examples(geocoded_df, mode_indexer), mode_indexer
