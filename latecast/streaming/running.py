"""Streaming aggregations whose results are independent of micro-batch boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.numbers import total
from latecast.functions.shipping import is_known_mode
from latecast.functions.times import DAY, MINUTE, SECOND, micros_between
from latecast.model.evaluation import RISK_DECIMALS
from latecast.operators.statistics import BATCH_SECONDS
from latecast.sources.folders import Folder
from latecast.sources.logs import KeyedTable
from latecast.streaming.runner import StreamJob

# Spark's watermark starts at 1970 and drops earlier rows, so timestamps are shifted forward for windowing, then back.
# The offset exceeds 1970 years and is divisible by every whole number of days up to 16.
_WINDOW_OFFSET_MICROS = 720_720 * DAY


def create_upsert_job(
    aggregated_df: DataFrame, keys: Sequence[str], folder: Folder
) -> tuple[StreamJob, KeyedTable]:
    """Create a job that upserts a streaming aggregate's changed rows after each batch, and return it with its table.

    Update mode writes rows as soon as they change, so the latest windows are visible without waiting for more data.
    """
    table = KeyedTable(folder / "table", aggregated_df.schema, keys)
    return (
        StreamJob(
            aggregated_df, table.upsert, folder / "checkpoint", output_mode="update"
        ),
        table,
    )


def aggregate_market_totals(scored_df: DataFrame) -> DataFrame:
    """Aggregate orders, flagged orders, sales and risk-weighted sales by ``market`` and ``shipping_mode``."""
    return scored_df.groupBy("market", "shipping_mode").agg(
        F.count("*").alias("order_count"),
        F.sum("prediction").alias("flagged_count"),
        total("sales").alias("total_sales"),
        total(F.expr("sales * risk")).alias("sales_at_risk"),
        F.max("event_time").alias("last_event_time"),
    )


def aggregate_minute_windows(
    scored_df: DataFrame, tolerance_minutes: int = 10
) -> DataFrame:
    """Aggregate volume, risk and distance by one-minute event-time window (``window_start``) and ``shipping_mode``.

    Events whose event time and arrival time differ by more than the tolerance only count as ``too_late`` or
    ``too_early`` in their arrival window, so clock skew cannot advance the watermark. With input in arrival
    order, an event can lag the latest one by twice the tolerance, so state is retained for that long.
    """
    delay = micros_between("event_time", "received_at")
    tolerance = tolerance_minutes * MINUTE
    arrival_status = (
        F.when(delay > tolerance, "late")
        .when(delay < -tolerance, "early")
        .otherwise("timely")
    )
    windowed_df = (
        scored_df.withColumn("timing", arrival_status)
        .withColumn(
            "counted_at",
            _shift_timestamp(F.expr("IF(timing = 'timely', event_time, received_at)")),
        )
        .withWatermark("counted_at", f"{2 * tolerance_minutes} minutes")
        .groupBy(F.window("counted_at", "1 minute"), "shipping_mode")
        .agg(
            F.expr("count_if(timing = 'timely')").alias("order_count"),
            F.expr("avg(IF(timing = 'timely', prediction, NULL))").alias("avg_risk"),
            F.expr("avg(IF(timing = 'timely', distance, NULL))").alias("avg_distance"),
            F.expr("count_if(timing = 'late')").alias("too_late"),
            F.expr("count_if(timing = 'early')").alias("too_early"),
        )
    )
    return _extract_window_start(windowed_df, "window_start")


def aggregate_sliding_market_risk(
    scored_df: DataFrame, duration: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Aggregate risk and find the highest-risk line by sliding arrival-time window (``window_start``) and ``market``.

    Input must be ordered by arrival time, to within one window duration.
    """
    windowed_df = (
        scored_df.withColumn(
            "rank_key", F.struct(-F.round("risk", RISK_DECIMALS), "line_id")
        )
        .withColumn("received_at", _shift_timestamp("received_at"))
        .withWatermark("received_at", duration)
        .groupBy(F.window("received_at", duration, slide), "market")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("prediction").alias("flagged_count"),
            F.avg("risk").alias("mean_risk"),
            F.min("rank_key")["line_id"].alias("top_line_id"),
        )
    )
    return _extract_window_start(windowed_df, "window_start")


def aggregate_feed_quality(parsed_df: DataFrame) -> DataFrame:
    """Count rejected lines and valid events that are late, early or have an unknown mode, by arrival ``hour_start``.

    An event is late if it took more than one batch interval to arrive. The state is one row per hour, so
    no watermark is needed and input may arrive in any order.
    """
    is_valid = F.col("reason").isNull()
    delay = F.when(is_valid, micros_between("event_time", "received_at"))
    hourly_df = parsed_df.groupBy(
        F.window(_shift_timestamp("received_at"), "1 hour")
    ).agg(
        F.count("*").alias("line_count"),
        F.count("reason").alias("rejected_count"),
        F.count_if(is_valid & ~is_known_mode(F.col("shipping_mode"))).alias(
            "unknown_mode_count"
        ),
        F.count_if(delay > BATCH_SECONDS * SECOND).alias("late_count"),
        F.count_if(delay < 0).alias("early_count"),
        F.max(delay).alias("max_delay_micros"),
    )
    return _extract_window_start(hourly_df, "hour_start")


def _shift_timestamp(
    timestamp: Column | str, offset_micros: int = _WINDOW_OFFSET_MICROS
) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + offset_micros)


def _extract_window_start(df: DataFrame, output_column: str) -> DataFrame:
    return df.select(
        _shift_timestamp("window.start", -_WINDOW_OFFSET_MICROS).alias(output_column),
        "*",
    ).drop("window")
