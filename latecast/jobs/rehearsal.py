"""End-to-end run on the order history: event replay, scoring, dashboard refresh and health check."""

import math
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.numbers import total
from latecast.jobs.monitoring import check_health, refresh_dashboard
from latecast.model.risk_model import RiskModel
from latecast.operators.events import encode_events
from latecast.operators.geocoding import attach_distance
from latecast.operators.joins import LookupTable
from latecast.operators.statistics import DASHBOARD_DOCUMENTS, combine_stats
from latecast.session import materialize
from latecast.sources.folders import Folder
from latecast.sources.lines import read_line_stream, write_lines
from latecast.sources.tables import write_reports
from latecast.streaming.replay import compute_batch_count
from latecast.streaming.scoring import ScoringSinks, scoring_job


def replay_orders(
    orders_df: DataFrame, gazetteer: LookupTable, model: RiskModel, output_dir: Folder
) -> DataFrame:
    """Replay every order as an event through the streaming job, writing all files and logs to a new ``output_dir``.

    Returns a reconciliation of the prediction and statistics logs by shipping mode. Their order counts must match.
    """
    spark = output_dir.spark
    events_dir = output_dir / "events"
    write_lines(encode_events(attach_distance(orders_df, gazetteer)), events_dir.path)

    file_count = len(spark.read.text(events_dir.path).inputFiles())
    line_stream = read_line_stream(
        spark,
        events_dir.path,
        files_per_batch=math.ceil(file_count / compute_batch_count(events_dir)),
    )
    sinks = ScoringSinks.in_folder(output_dir, line_stream.schema)
    scoring_job(line_stream, model, sinks, output_dir / "checkpoint").catch_up()

    # Read lazily inside the health check, so an unreadable log still appears in the health report.
    @cache
    def get_prediction_summary() -> DataFrame:
        return materialize(_summarize_predictions(sinks.predictions.read()))

    def probe_predictions() -> DataFrame:
        # There is only one row per mode, so coalesce to a single partition to avoid a shuffle.
        summary_df = get_prediction_summary().coalesce(1)
        return summary_df.agg(
            total("logged_orders").alias("row_count"),
            F.max("latest_time").alias("latest_time"),
        )

    refresh_dashboard(
        sinks.statistics.newest(DASHBOARD_DOCUMENTS), output_dir / "dashboard"
    )
    write_reports(
        output_dir,
        {
            "health": check_health(
                spark, sinks.predictions, sinks.statistics, probe_predictions
            )
        },
    )
    return _compare_logs(get_prediction_summary(), sinks.statistics.read())


def _summarize_predictions(predictions_df: DataFrame) -> DataFrame:
    """Aggregate predictions by shipping mode, so the health check and reconciliation can share a single scan."""
    return predictions_df.groupBy("shipping_mode").agg(
        F.count("*").alias("logged_orders"),
        F.sum("late_risk_prediction").alias("flagged_orders"),
        F.max("event_time").alias("latest_time"),
    )


def _compare_logs(prediction_summary_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    stats_summary_df = combine_stats(stats_df).withColumnsRenamed(
        {"shipping_mode": "mode", "order_count": "stats_orders"}
    )
    return prediction_summary_df.join(
        stats_summary_df, F.expr("shipping_mode <=> mode"), "full"
    ).selectExpr(
        "coalesce(shipping_mode, mode) AS shipping_mode",
        "logged_orders",
        "flagged_orders",
        "stats_orders",
        "avg_risk",
        "avg_distance",
    )
