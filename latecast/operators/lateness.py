"""Observed late-delivery rates by shipping mode, distance, month and destination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latecast.functions.geo import location_key
from latecast.functions.numbers import total, weighted_mean
from latecast.functions.shipping import LABEL, is_labelled
from latecast.functions.times import parse_order_date, utc_month
from latecast.operators.geocoding import compute_route_amounts
from latecast.operators.joins import LookupTable


def late_rate_by_mode(orders: DataFrame, gazetteer: LookupTable) -> DataFrame:
    """Compute volume, late rate and mean distance per shipping mode. Each metric ignores its own missing values."""
    measures = {
        "items": F.lit(1),
        "labelled": F.when(is_labelled(), 1),
        "late": F.when(is_labelled(), F.col(LABEL)),
    }
    routes = compute_route_amounts(orders, gazetteer, ["shipping_mode"], measures)
    return routes.groupBy("shipping_mode").agg(
        total("items").alias("row_count"),
        total("labelled").alias("labelled_rows"),
        F.expr("sum(late) / sum(labelled)").alias("late_rate"),
        total(F.when(F.isnotnull("distance"), F.col("items"))).alias("distance_rows"),
        weighted_mean(F.col("distance"), F.col("items")).alias("avg_distance"),
    )


def late_rate_by_distance(
    orders: DataFrame, gazetteer: LookupTable, band_km: int = 1000
) -> DataFrame:
    """Compute late rate and mean delay per shipping mode and distance band. Null distances form their own band."""
    delay = F.expr("bigint(days_real) - days_scheduled")
    measures = {
        "items": F.lit(1),
        "late": F.col(LABEL),
        "timed": F.when(delay.isNotNull(), 1),
        "delay": delay,
    }
    band = (F.floor(F.col("distance") / band_km) * band_km).cast("int")
    return (
        compute_route_amounts(
            orders.where(is_labelled()), gazetteer, ["shipping_mode"], measures
        )
        .groupBy("shipping_mode", band.alias("band_km"))
        .agg(
            total("items").alias("row_count"),
            F.expr("sum(late) / sum(items)").alias("late_rate"),
            F.expr("sum(delay) / sum(timed)").alias("avg_delay_days"),
        )
    )


def compute_monthly_trend(orders: DataFrame) -> DataFrame:
    """Compute volume and late rate per market and month, along with the previous calendar month's rate."""
    monthly_stats = (
        orders.where(is_labelled())
        .groupBy(
            "market",
            utc_month(parse_order_date(F.col("order_date"))).alias("order_month"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.avg(LABEL).alias("late_rate"),
        )
    )
    window = Window.partitionBy("market").orderBy("order_month")
    is_consecutive = F.add_months(F.lag("order_month").over(window), 1) == F.col(
        "order_month"
    )
    return monthly_stats.withColumn(
        "previous_late_rate", F.when(is_consecutive, F.lag("late_rate").over(window))
    )


def find_riskiest_destinations(
    orders: DataFrame, top_n: int = 10, min_rows: int = 20
) -> DataFrame:
    """Return each market's ``top_n`` destinations by late rate, among those with at least ``min_rows`` labelled rows."""
    destinations = (
        orders.where(is_labelled())
        .select("market", location_key().alias("location_str"), LABEL)
        .dropna()
        .groupBy("market", "location_str")
        .agg(F.count("*").alias("row_count"), F.sum(LABEL).alias("late_count"))
        .where(F.col("row_count") >= min_rows)
        .withColumn("late_rate", F.expr("late_count / row_count"))
    )
    window = Window.partitionBy("market").orderBy(
        F.desc("late_rate"), F.desc("row_count"), "location_str"
    )
    ranked = destinations.withColumn("rank_no", F.row_number().over(window))
    return ranked.where(F.col("rank_no") <= top_n).select(
        "market", "rank_no", "location_str", "row_count", "late_count", "late_rate"
    )


def audit_labels(orders: DataFrame) -> DataFrame:
    """Count labels by delivery status and by whether shipping took longer than scheduled.

    This exposes mislabelled rows and shows that both columns leak the target, so neither can be a model feature.
    """
    days_outcome = F.expr("""CASE WHEN days_real > days_scheduled THEN 'over'
                WHEN days_real = days_scheduled THEN 'equal'
                WHEN days_real < days_scheduled THEN 'under'
                ELSE 'unknown' END""")
    late_count = F.count_if(F.col(LABEL) == 1)
    on_time_count = F.count_if(F.col(LABEL) == 0)
    counts = orders.groupBy("delivery_status", days_outcome.alias("days_outcome")).agg(
        late_count.alias("late_count"),
        on_time_count.alias("on_time_count"),
        (F.count("*") - late_count - on_time_count).alias("unlabelled_count"),
    )
    return counts.selectExpr(
        "*",
        """CASE WHEN delivery_status = 'Late delivery' THEN on_time_count
                WHEN delivery_status IS NOT NULL THEN late_count
                ELSE 0 END AS contradicting_count""",
    )
