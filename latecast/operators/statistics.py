"""Build per-mode documents for the statistics log and compute dashboard metrics from it."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from latecast.functions.numbers import finite_or_null, weighted_mean
from latecast.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    period_start,
    utc_time_of_day,
)
from latecast.operators.ordering import get_first_per_key, add_row_numbers, get_top_rows
from latecast.schemas import STATS_LOG

BATCH_SECONDS = 5
DASHBOARD_DOCUMENTS = 100
TABLE_DOCUMENTS = 10


def aggregate_mode_stats(
    scored_df: DataFrame, batch_time: Column, batch_key: str | None = None
) -> DataFrame:
    """Aggregate scored events into one statistics document per batch time and shipping mode.

    ``avg_risk`` is the fraction of orders predicted late, not their mean probability. ``doc_id`` depends only on
    the mode and ``batch_key`` (or the batch time if no key is given), so a rewritten document keeps the same ID.
    """
    stats_df = scored_df.groupBy(batch_time.alias("batch_time"), "shipping_mode").agg(
        F.avg("prediction").alias("avg_risk"),
        F.avg("distance").alias("avg_distance"),
        F.count("*").alias("order_count"),
    )
    batch_id = F.lit(batch_key) if batch_key else F.unix_micros("batch_time")
    return stats_df.withColumn(
        "doc_id", F.md5(F.concat_ws("/", batch_id, "shipping_mode"))
    ).select(STATS_LOG.names)


def batch_end(received_at: Column) -> Column:
    """Return the end of the clock-aligned batch interval that contains ``received_at``."""
    return period_start(received_at, BATCH_SECONDS * SECOND) + F.expr(
        f"INTERVAL {BATCH_SECONDS} SECONDS"
    )


def combine_stats(stats_df: DataFrame) -> DataFrame:
    """Merge each shipping mode's documents, weighted by order count, as if its orders were a single batch."""
    weight = F.col("order_count")
    return stats_df.groupBy("shipping_mode").agg(
        F.sum(weight).alias("order_count"),
        weighted_mean(F.col("avg_risk"), weight).alias("avg_risk"),
        weighted_mean(F.col("avg_distance"), weight).alias("avg_distance"),
        F.count("*").alias("documents"),
    )


def rank_latest_stats(
    stats_df: DataFrame, limit: int = DASHBOARD_DOCUMENTS
) -> DataFrame:
    """Return the latest ``limit`` documents, with their recency rank in ``row_no``."""
    return get_top_rows(stats_df, _latest_first_order(), limit)


def get_recent_stats(
    stats_df: DataFrame, limit: int = DASHBOARD_DOCUMENTS
) -> DataFrame:
    """Return the latest ``limit`` ranked documents without ``doc_id``, as shown on the dashboard."""
    return rank_latest_stats(stats_df, limit).drop("doc_id")


def compute_headline_kpis(recent_df: DataFrame) -> DataFrame:
    """Compute the dashboard KPIs. ``avg_risk`` overweights small batches; ``weighted_risk`` does not."""
    kpis_df = recent_df.agg(
        *_build_kpi_exprs(), F.max("batch_time").alias("last_batch_time")
    )
    return kpis_df.withColumn("last_update", utc_time_of_day(F.col("last_batch_time")))


def compute_risk_by_mode(recent_df: DataFrame) -> DataFrame:
    """Compute each shipping mode's volume, risk sum (as in a stacked bar), and unweighted and weighted mean risk."""
    return recent_df.groupBy("shipping_mode").agg(
        F.count("*").alias("documents"),
        F.sum("order_count").alias("order_count"),
        F.sum("avg_risk").alias("risk_sum"),
        F.avg("avg_risk").alias("risk_mean"),
        weighted_mean(F.col("avg_risk"), F.col("order_count")).alias("risk_weighted"),
    )


def get_volume_vs_distance(recent_df: DataFrame) -> DataFrame:
    """Return one data point of order volume versus mean distance per document."""
    return recent_df.select("shipping_mode", "avg_distance", "order_count")


def get_latest_by_mode(stats_df: DataFrame) -> DataFrame:
    """Return the latest document per shipping mode and its lag in seconds behind the overall latest batch."""
    latest_df = get_first_per_key(stats_df, ["shipping_mode"], _latest_first_order())
    max_batch_time = stats_df.agg(F.max("batch_time")).scalar()
    lag_seconds = micros_between("batch_time", max_batch_time) / SECOND
    return latest_df.select(
        "shipping_mode",
        "batch_time",
        "avg_risk",
        "avg_distance",
        "order_count",
        lag_seconds.alias("lag_seconds"),
    )


def compute_kpi_history(
    stats_df: DataFrame, limit: int = DASHBOARD_DOCUMENTS, block_rows: int = 4096
) -> DataFrame:
    """Compute rolling KPIs over the latest ``limit`` documents as of each batch time.

    Rows are numbered latest first and partitioned into blocks. Rows just past a block's end are
    replicated into it, so the window can be evaluated independently in each partition.
    """
    block_rows = max(block_rows, limit)
    numbered_df = add_row_numbers(stats_df.drop("avg_distance"), _latest_first_order())
    primary_block = F.expr(f"row_no div {block_rows}")
    # Each row is needed by the frames of the ``limit - 1`` preceding rows, and by the next row to detect a new batch.
    blocks = F.expr(
        f"sequence(greatest(row_no - {limit - 1}, 0) div {block_rows}, (row_no + 1) div {block_rows})"
    )
    block_window = Window.partitionBy("block").orderBy("row_no")
    is_batch_start = (
        ~F.lag("batch_time").over(block_window).eqNullSafe(F.col("batch_time"))
    )
    kpis_df = numbered_df.withColumn("block", F.explode(blocks)).select(
        "batch_time",
        *_build_kpi_exprs(block_window.rowsBetween(0, limit - 1)),
        (is_batch_start & (F.col("block") == primary_block)).alias("wanted"),
    )
    return kpis_df.where("wanted").drop("wanted")


def compute_hourly_rollup(stats_df: DataFrame) -> DataFrame:
    """Compute order-weighted statistics per hour and mode, deduplicating on all columns except ``doc_id``."""
    weight = F.col("order_count")
    deduplicated_df = stats_df.groupBy(stats_df.drop("doc_id").columns).agg(
        F.count("*").alias("writes")
    )
    return deduplicated_df.groupBy(
        period_start("batch_time", HOUR).alias("hour_start"), "shipping_mode"
    ).agg(
        F.count("*").alias("documents"),
        F.expr("sum(writes - 1)").alias("repeats_dropped"),
        F.sum(weight).alias("order_count"),
        weighted_mean(finite_or_null(F.col("avg_risk")), weight).alias("avg_risk"),
        weighted_mean(finite_or_null(F.col("avg_distance")), weight).alias(
            "avg_distance"
        ),
    )


def _latest_first_order() -> list[Column]:
    """Return a deterministic latest-first sort order, breaking ties within a batch by mode and ID."""
    return [F.desc("batch_time"), F.asc_nulls_last("shipping_mode"), F.asc("doc_id")]


def _build_kpi_exprs(window: WindowSpec | None = None) -> list[Column]:
    aggregates = (
        F.count("*"),
        F.sum("order_count"),
        F.avg("avg_risk"),
        F.expr("sum(avg_risk * order_count)"),
    )
    doc_count, order_count, avg_risk, flagged_count = (
        a if window is None else a.over(window) for a in aggregates
    )
    return [
        doc_count.alias("documents"),
        F.coalesce(order_count, F.lit(0)).alias("total_orders"),
        avg_risk.alias("avg_risk"),
        F.try_divide(flagged_count, order_count).alias("weighted_risk"),
    ]
