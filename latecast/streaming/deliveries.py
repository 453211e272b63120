"""Streaming job that scores order items from incoming CSV exports."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latecast.model.risk_model import RiskModel
from latecast.operators.geocoding import attach_distance
from latecast.operators.joins import LookupTable
from latecast.operators.order_records import parse_order_lines
from latecast.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, build_schema
from latecast.sources.folders import Folder
from latecast.sources.logs import FileBatchLog
from latecast.streaming.fanout import Route, fanout_job
from latecast.streaming.runner import StreamJob

_SCORE_SCHEMA = build_schema(
    order_item_id=BIGINT,
    distance=DOUBLE,
    distance_known=BOOLEAN,
    risk=DOUBLE,
    prediction=INT,
)
_ERROR_SCHEMA = build_schema(reason=STRING, column_name=STRING)
_REQUIRED_FOR_SCORING = (
    "order_item_id",
    "days_scheduled",
    "category_id",
    "quantity",
    "shipping_mode",
    "latitude",
    "longitude",
    "order_city",
    "order_state",
    "order_country",
)


def build_delivery_scoring_job(
    lines_df: DataFrame,
    gazetteer: LookupTable,
    model: RiskModel,
    folder: Folder,
    parse: Callable[[DataFrame], DataFrame] = parse_order_lines,
) -> tuple[StreamJob, FileBatchLog]:
    """Build a job that scores the valid records in a stream of export lines, and return it with its output log.

    Scores retain each line's source metadata columns. Invalid lines are written to ``quarantine`` in the
    same folder. Unknown destinations are scored with distance 0 and ``distance_known`` set to false.
    """
    score_log = FileBatchLog(
        folder / "scores",
        StructType([*lines_df.drop("line_text").schema, *_SCORE_SCHEMA]),
    )
    quarantine_log = FileBatchLog(
        folder / "quarantine", StructType([*lines_df.schema, *_ERROR_SCHEMA])
    )
    routes = [
        Route("scores", score_log, "reason IS NULL"),
        Route("quarantine", quarantine_log, "reason IS NOT NULL"),
    ]

    def score_batch(batch_df: DataFrame) -> DataFrame:
        parsed_df = parse(batch_df).select(
            *lines_df.columns, *_ERROR_SCHEMA.names, *_REQUIRED_FOR_SCORING
        )
        # Join per micro-batch so that skewed destination keys can be salted if the gazetteer is too large to broadcast.
        enriched_df = attach_distance(parsed_df, gazetteer).withColumn(
            "distance_known", F.col("distance").isNotNull()
        )
        return model.score(enriched_df).select(
            *lines_df.columns, *_SCORE_SCHEMA.names, *_ERROR_SCHEMA.names
        )

    return (
        fanout_job(lines_df, routes, folder / "checkpoint").preparing(score_batch),
        score_log,
    )
