"""Historical late-delivery features per destination, computed point-in-time to avoid label leakage."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latecast.functions.shipping import LABEL, is_labelled
from latecast.functions.times import parse_order_date
from latecast.operators.ordering import add_preceding_aggregates
from latecast.session import run_concurrently
from latecast.sources.tables import materialize_as_parquet

_LOCATION_KEYS = {
    "city": ["order_city", "order_state", "order_country"],
    "state": ["order_state", "order_country"],
}


def destination_features(orders: DataFrame) -> DataFrame:
    """Return each item's missing zip code flag and the prior outcome count and late rate of its city and state.

    An outcome is a labelled item with parseable dates. It becomes known at the later of its order and shipping times,
    and counts only for items ordered strictly after that. Null location keys never match, and duplicates count once.

    Order and outcome events are range-partitioned by state and time, which spreads a skewed location over many tasks.
    Each partition is seeded with the totals of the preceding ones. A city's key includes its state, so one shuffle
    serves the running sums at both levels. Order events keep their ids through the shuffle, which avoids a join back.
    """
    ordered_at, shipped_at = (
        parse_order_date(F.col(name)) for name in ("order_date", "shipping_date")
    )
    parsed_orders = orders.withColumns(
        {"ordered_at": ordered_at, "shipped_at": shipped_at}
    )
    is_outcome = is_labelled() & F.expr(
        "ordered_at IS NOT NULL AND shipped_at IS NOT NULL"
    )
    items = parsed_orders.select(
        "order_item_id",
        F.isnull("order_zipcode").alias("is_zip_code_missing"),
        *_LOCATION_KEYS["city"],
        "ordered_at",
        F.when(is_outcome, F.greatest("ordered_at", "shipped_at")).alias("known_at"),
        LABEL,
    )
    spark = orders.sparkSession
    # The session's shuffle partitions are sized for one row per item, but each item produces two events.
    num_partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = materialize_as_parquet(
        _build_events(items, num_partitions), "destination-events"
    )
    totals = materialize_as_parquet(
        _aggregate_partition_totals(events, _LOCATION_KEYS["city"]),
        "destination-totals",
    )
    for prior_totals in run_concurrently(
        spark,
        [
            partial(_prior_partition_totals, totals, *level)
            for level in _LOCATION_KEYS.items()
        ],
    ):
        events = events.unionByName(prior_totals, allowMissingColumns=True)
    features = events.repartitionById(num_partitions, "part")
    for level, place in _LOCATION_KEYS.items():
        features = _with_cumulative_stats(features, level, place)
    feature_columns = [
        f"{level}_{stat}"
        for level in _LOCATION_KEYS
        for stat in ("items", "risk_encoded")
    ]
    return features.where("outcomes = 0").select(
        "order_item_id", "is_zip_code_missing", *feature_columns
    )


def _build_events(items: DataFrame, num_partitions: int) -> DataFrame:
    """Expand items into deduplicated order (``outcomes`` = 0) and outcome (``outcomes`` = 1) events.

    ``part`` is the range partition id. Within a state, orders sort before outcomes with the same timestamp, so those
    outcomes are excluded from their history.
    """
    events = items.selectExpr(
        "*",
        f"stack(2, ordered_at, 0, 0, known_at, 1, {LABEL}) AS (time, outcomes, late)",
    )
    order_columns = (
        f"IF(outcomes = 0, {name}, NULL) AS {name}"
        for name in ("order_item_id", "is_zip_code_missing")
    )
    return (
        events.where("outcomes = 0 OR time IS NOT NULL")
        # The id splits even a single hot timestamp. Duplicates stay co-located, so distinct() needs no extra shuffle.
        .repartitionByRange(
            num_partitions,
            *_LOCATION_KEYS["state"],
            "time",
            "outcomes",
            "order_item_id",
        )
        .withColumn("part", F.spark_partition_id())
        .distinct()
        .selectExpr(
            *_LOCATION_KEYS["city"], "part", "time", "outcomes", "late", *order_columns
        )
    )


def _aggregate_partition_totals(df: DataFrame, place: Sequence[str]) -> DataFrame:
    return df.groupBy(*place, "part").agg(
        F.sum("outcomes").alias("outcomes"), F.sum("late").alias("late")
    )


def _prior_partition_totals(
    totals: DataFrame, level: str, place: Sequence[str]
) -> DataFrame:
    """Sum preceding partitions' outcomes into one seed event per location and partition. Its null time sorts first."""
    aggregates = {"known": (F.sum, "outcomes"), "known_late": (F.sum, "late")}
    prior_totals = add_preceding_aggregates(
        _aggregate_partition_totals(totals, place), ["part"], aggregates, place
    ).where("known > 0")
    return prior_totals.selectExpr(
        *place,
        "part",
        "known AS outcomes",
        "known_late AS late",
        f"'{level}' AS only_for",
    )


def _with_cumulative_stats(
    events: DataFrame, level: str, place: Sequence[str]
) -> DataFrame:
    """Add the location's cumulative outcome count and late rate as of each event."""
    is_included = F.expr(f"only_for IS NULL OR only_for = '{level}'")
    for name in place:
        is_included &= F.isnotnull(name)
    time_window = Window.partitionBy(*place, "part").orderBy("time", "outcomes")
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    outcome_count, late_count = (
        F.sum(F.when(is_included, F.col(name)).otherwise(0)).over(running_window)
        for name in ("outcomes", "late")
    )
    return events.withColumns(
        {
            f"{level}_items": outcome_count,
            f"{level}_risk_encoded": F.try_divide(late_count, outcome_count),
        }
    )
