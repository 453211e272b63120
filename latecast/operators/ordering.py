"""Order-dependent operations that avoid sorting an entire table or group in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latecast.session import materialize

SortOrder = Sequence[Column | str]
Aggregate = Callable[[str], Column]


def get_top_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with a leading 1-based ``row_no``. Each task emits at most ``limit`` rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def preview_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of a wide table ordered by ``key``, as in `get_top_rows`.

    The key column is scanned first, so predicate pushdown can skip row groups that contain no matching key.
    """
    max_key = df.select(key).orderBy(key).limit(limit).agg(F.max(key)).first()[0]
    return get_top_rows(
        df.where(F.col(key).isNull() | (F.col(key) <= F.lit(max_key))), [key], limit
    )


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row per key. Spark applies a group limit before the shuffle, so hot keys don't cause skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def add_row_numbers(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a consecutive, 1-based ``row_no`` in the given sort order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row counts of
    the preceding partitions. Ties are broken by source partition ID, so a large run of tied rows can be
    spread across many partitions.
    """
    sort_keys = [*order_by, "_origin"]
    partitioned = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    last_row_no = F.sum("rows").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (last_row_no - F.col("last_id")).alias("_shift")
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of data size.
    numbered = partitioned.join(F.broadcast(offsets), "_range").withColumn(
        "row_no", F.expr("_id + _shift")
    )
    return numbered.drop("_origin", "_range", "_id", "_shift")


def add_preceding_aggregates(
    df: DataFrame,
    order_by: SortOrder,
    aggregates: Mapping[str, tuple[Aggregate, str]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over all preceding rows in each group; they are null for a group's first row.

    ``aggregates`` maps each output column to a function (``F.sum``, ``F.min`` or ``F.max``) and its input column.
    ``order_by`` must be unique within a group. Rows are range-partitioned, and each partition starts from a
    seed row that aggregates the preceding partitions, so a group of any size is spread across many tasks.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumns({name: F.col(source) for name, (_, source) in aggregates.items()})
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    def aggregate_preceding(
        input_df: DataFrame, partition_by: Sequence[str], window_order: SortOrder
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*window_order)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )

    partial_aggs = partitioned.groupBy(*group_by, "_range").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    seeds = aggregate_preceding(partial_aggs, group_by, ["_range"]).withColumn(
        "_seed", F.lit(True)
    )
    seeded = partitioned.unionByName(seeds, allowMissingColumns=True)
    aggregated = aggregate_preceding(
        seeded, [*group_by, "_range"], [F.desc("_seed"), *order_by]
    )
    return aggregated.where("_seed IS NULL").drop("_seed", "_range")
