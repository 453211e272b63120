"""Batch scoring of historical orders, what-if requests and stored events with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.model.risk_model import RiskModel, load_model
from latecast.model.spark_ml import write_spark_ml_model
from latecast.model.what_if import score_requests
from latecast.operators.events import parse_valid_events
from latecast.operators.geocoding import attach_distance
from latecast.operators.joins import LookupTable
from latecast.operators.statistics import batch_end, aggregate_mode_stats
from latecast.schemas import SCORING_REQUESTS
from latecast.sources.documents import STATS_DOCUMENT, from_documents, to_documents
from latecast.sources.folders import Folder
from latecast.sources.logs import DailyPartitionedTable
from latecast.sources.tables import publish_table, read_parquet


def score_history(
    orders_df: DataFrame, gazetteer: LookupTable, model: RiskModel, output_dir: Folder
) -> DataFrame:
    """Publish the label, risk score and prediction for every order item, and return the published table."""
    scored_df = model.score_orders(attach_distance(orders_df, gazetteer))
    return publish_table(
        scored_df.select("order_item_id", "label", "risk", "prediction"), output_dir
    )


def answer_requests(
    spark: SparkSession, requests_path: str, model_path: str
) -> DataFrame:
    """Score each what-if request in a Parquet table with the saved model."""
    model = load_model(spark, model_path)
    return score_requests(
        read_parquet(Folder(spark, requests_path), SCORING_REQUESTS), model
    )


def publish_pipeline_model(
    spark: SparkSession, model_path: str, output_path: str
) -> str:
    """Publish a saved model as a Spark ML pipeline, and return the path to pass to ``PipelineModel.load``."""
    model = load_model(spark, model_path)
    output_dir = Folder(spark, output_path)
    with output_dir.new_version() as staging_dir:
        write_spark_ml_model(model.forest, model.numbering, staging_dir)
    return output_dir.current().path


def backfill_statistics(
    lines_df: DataFrame, model: RiskModel, output_dir: Folder
) -> DataFrame:
    """Rebuild the streaming job's statistics documents from stored event lines, batched by ``received_at``.

    Overwrites existing documents with the same batch times. Returns all documents in the table after the backfill.
    """
    stats_df = aggregate_mode_stats(
        model.score(parse_valid_events(lines_df)), batch_end(F.col("received_at"))
    )
    stats_table = DailyPartitionedTable(
        output_dir, STATS_DOCUMENT, "batch_time", "json"
    )
    stats_table.replace_times(to_documents(stats_df))
    return from_documents(stats_table.read())
