"""Jobs that build a feature table, or train and save a tuned model, from raw orders and a gazetteer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.jobs.profiling import build_quality_reports
from latecast.model.evaluation import model_quality
from latecast.model.features import ModeNumbering, feature_table, with_vector
from latecast.model.risk_model import load_model
from latecast.model.training import FittedForest, fit_forest, build_labelled_examples
from latecast.model.tuning import SearchGrid, tune_forest
from latecast.operators.geocoding import attach_distance, compute_geocode_coverage
from latecast.operators.joins import LookupTable
from latecast.session import run_concurrently
from latecast.sources.folders import Folder
from latecast.sources.tables import read_parquet, write_reports


def prepare_orders(
    orders: DataFrame, gazetteer: LookupTable
) -> tuple[DataFrame, ModeNumbering]:
    """Return the inputs for feature engineering: the orders with distances added, and the fitted mode encoding."""
    return attach_distance(orders, gazetteer), ModeNumbering.fit(orders)


def write_feature_table(
    orders: DataFrame, gazetteer: LookupTable, output: Folder
) -> DataFrame:
    """Publish the feature table with its vector column, the mode encoding and a count of imputed distances.

    Returns the feature table read back from storage.
    """
    geocoded_df, mode_encoding = prepare_orders(orders, gazetteer)
    geocoded_df = geocoded_df.withColumn("distance_filled", F.col("distance").isNull())
    features_df = with_vector(
        feature_table(geocoded_df, mode_encoding, "distance_filled")
    )
    with output.new_version() as staging_dir:
        run_concurrently(
            output.spark,
            [
                lambda: features_df.write.parquet((staging_dir / "features").path),
                lambda: mode_encoding.table.write.parquet((staging_dir / "modes").path),
            ],
        )
        imputation_stats_df = read_parquet(
            staging_dir / "features", features_df.schema
        ).selectExpr(
            "count(*) AS row_count", "count_if(distance_filled) AS filled_distances"
        )
        write_reports(staging_dir, {"filled_distances": imputation_stats_df})
    return read_parquet(output.current() / "features", features_df.schema)


def train_model(
    orders: DataFrame,
    gazetteer: LookupTable,
    output: Folder,
    grid: SearchGrid = SearchGrid(),
) -> DataFrame:
    """Profile the orders, fit a baseline and a tuned forest, and publish the tuned model with all reports.

    Outliers are counted but not removed, and the test set is held out from all training. Returns the saved
    model's score for each labelled item.
    """
    geocoded_df, mode_encoding = prepare_orders(orders, gazetteer)
    examples = build_labelled_examples(geocoded_df, mode_encoding)
    train_df = examples.where("split = 'train'")

    def write_profiling_reports(staging_dir: Folder) -> None:
        write_reports(
            staging_dir,
            {
                **build_quality_reports(orders),
                "geocoding_coverage": compute_geocode_coverage(orders, gazetteer),
            },
        )

    def evaluate_baseline(staging_dir: Folder) -> None:
        write_reports(
            staging_dir,
            {
                "default_forest": evaluate_on_test_set(
                    fit_forest(train_df, grid.base), examples
                )
            },
        )

    def tune_and_save(staging_dir: Folder) -> None:
        tuned_model, cv_scores = tune_forest(train_df, grid)
        tuned_model.write(staging_dir, mode_encoding)
        write_reports(
            staging_dir,
            {
                "cross_validation": cv_scores,
                "tuned_forest": evaluate_on_test_set(tuned_model, examples),
            },
        )

    with output.new_version() as staging_dir:
        run_concurrently(
            output.spark,
            [
                partial(step, staging_dir)
                for step in (tune_and_save, write_profiling_reports, evaluate_baseline)
            ],
        )
    return get_item_scores(load_model(output.spark, output.path).predict(examples))


def evaluate_on_test_set(model: FittedForest, examples: DataFrame) -> DataFrame:
    """Compute AUC, accuracy and weighted precision, recall and F1 on the test split."""
    return model_quality(model.predict(examples.where("split = 'test'")))


def get_item_scores(scored_examples: DataFrame) -> DataFrame:
    """Deduplicate to one row per item. Duplicates of an item all have the same score."""
    return scored_examples.select(
        "order_item_id", "label", "split", "risk", "prediction"
    ).distinct()
