"""Score stored orders and requests with the saved model, and evaluate its predictions."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from latecast.jobs.scoring import answer_requests, publish_pipeline_model, score_history
from latecast.model import diagnostics, evaluation, what_if
from latecast.model.features import ModeNumbering, with_features
from latecast.model.spark_ml import SPARK_ML_COLUMN_NAMES
from latecast.operators.events import parse_valid_events
from latecast.plans.inputs import (
    read_event_lines,
    load_gazetteer,
    load_geocoded_orders,
    read_orders,
    read_table,
    load_saved_model,
    get_table_folder,
)
from latecast.session import run_concurrently
from latecast.sources.folders import new_scratch_folder


def score_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved model's risk score and prediction for every order item."""
    model = load_saved_model(spark, data_dir)
    return score_history(
        read_orders(spark, data_dir),
        load_gazetteer(spark, data_dir),
        model,
        new_scratch_folder(spark, "scores"),
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction and confidence for each what-if request, or a rejection reason if it is invalid."""
    requests_dir, model_dir = (
        get_table_folder(spark, data_dir, name)
        for name in ("scoring_requests", "forest_trees")
    )
    return answer_requests(spark, requests_dir.path, model_dir.path)


def request_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation rule violations for each what-if request."""
    return what_if.find_rule_violations(read_table(spark, data_dir, "scoring_requests"))


def request_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the risk of each valid what-if request across shipping modes."""
    return what_if.compare_modes(
        read_table(spark, data_dir, "scoring_requests"),
        load_saved_model(spark, data_dir),
    )


def explain_request_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values of the five features for each valid what-if request."""
    requests_df = read_table(spark, data_dir, "scoring_requests", spread=True)
    return what_if.explain_requests(requests_df, load_saved_model(spark, data_dir))


def export_standard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved model as a Spark ML pipeline and score the valid requests using only that pipeline."""
    model_dir = get_table_folder(spark, data_dir, "forest_trees")
    pipeline = PipelineModel.load(
        publish_pipeline_model(
            spark, model_dir.path, new_scratch_folder(spark, "standard-model").path
        )
    )
    requests_df = what_if.filter_valid_requests(
        read_table(spark, data_dir, "scoring_requests")
    )
    features_df = with_features(
        requests_df.withColumnRenamed("distance_km", "distance")
    ).withColumnsRenamed(SPARK_ML_COLUMN_NAMES)
    scored_df = pipeline.transform(features_df).withColumn(
        "risk", vector_to_array("probability")[1]
    )
    return scored_df.selectExpr("request_id", "risk", "int(prediction) AS prediction")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's confusion matrix, accuracy, precision, recall and F1 on the order history."""
    return evaluation.classification_metrics(_score_order_history(spark, data_dir))


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's exact ROC AUC on the order history."""
    return evaluation.model_quality(_score_order_history(spark, data_dir)).select(
        "late_count", "on_time_count", "auc"
    )


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the saved model's ROC curve in at most 1,000 steps."""
    return evaluation.roc_curve(_score_order_history(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flagged order counts, precision and recall at each risk threshold."""
    return evaluation.threshold_sweep(_score_order_history(spark, data_dir))


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk with the observed late rate in each risk band."""
    return evaluation.calibration(_score_order_history(spark, data_dir))


def model_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model by market and shipping mode."""
    return evaluation.model_quality(
        _score_order_history(spark, data_dir), ["market", "shipping_mode"]
    ).selectExpr(
        "market",
        "shipping_mode",
        "row_count",
        "late_count / row_count AS late_rate",
        "(true_positives + false_positives) / row_count AS flagged_rate",
        "accuracy",
        "auc",
    )


def mode_encoding_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions that change when shipping modes use the frequency index instead of the serving index."""
    mode_indexer = ModeNumbering.fit(read_orders(spark, data_dir))
    return diagnostics.encoding_skew(
        load_geocoded_orders(spark, data_dir),
        load_saved_model(spark, data_dir),
        mode_indexer,
    )


def missing_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how imputing a missing feature with 0 (e.g. after a failed geocode) affects predictions."""
    return diagnostics.missing_feature_impact(
        load_geocoded_orders(spark, data_dir), load_saved_model(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the order history and the live event feed."""
    events_df = parse_valid_events(read_event_lines(spark, data_dir))
    return diagnostics.feature_drift(load_geocoded_orders(spark, data_dir), events_df)


def _score_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    model, geocoded_df = run_concurrently(
        spark,
        [
            lambda: load_saved_model(spark, data_dir),
            lambda: load_geocoded_orders(spark, data_dir),
        ],
    )
    return model.score_orders(geocoded_df)
