"""Join helpers that handle large lookup tables and skewed keys."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.numbers import total
from latecast.operators.ordering import SortOrder, add_row_numbers
from latecast.schemas import STRING
from latecast.session import materialize, run_concurrently

BROADCAST_LIMIT_BYTES = 64 * 2**20
HOT_KEY_FRACTION = 0.001

_BYTES_PER_FIELD = 16

# A single task merges all sketches, so cap their number. This still gives a large cluster enough parallelism.
_MAX_SKETCHES = 16_384


class LookupTable:
    """A lookup table with one row per join key, used to enrich DataFrames of any size.

    The table is materialized once and its size estimated. Up to ``broadcast_limit`` bytes, it is broadcast
    to avoid a shuffle. Larger tables use a shuffle hash join, which avoids sorting, with hot keys salted
    across many tasks.
    """

    def __init__(
        self, table: DataFrame, key: str, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ):
        self.key = key
        self.table = materialize(table)
        string_bytes = (
            F.coalesce(F.octet_length(f.name), F.lit(0))
            for f in table.schema
            if f.dataType == STRING
        )
        row_bytes = sum(string_bytes, F.lit(_BYTES_PER_FIELD * len(table.columns)))
        self.row_count, size_bytes = self.table.agg(
            F.count("*"), total(row_bytes)
        ).first()
        self._fits_broadcast = size_bytes <= broadcast_limit

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough for a broadcast join."""
        return self._fits_broadcast

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup table to ``df``. Rows with a null or unmatched key get null lookup columns."""
        if self._fits_broadcast:
            return df.join(F.broadcast(self.table), self.key, "left")
        return self._salted_join(df)

    def attach_to_sums(self, df: DataFrame, measure_cols: Collection[str]) -> DataFrame:
        """Left-join like `attach_to`, for callers that only need sums of ``measure_cols``.

        If the join needs a shuffle, ``df`` is pre-aggregated by all other columns. This reduces a hot key to its
        distinct rows and avoids the scan that finds the keys to salt.
        """
        if self._fits_broadcast:
            return self.attach_to(df)
        group_cols = [name for name in df.columns if name not in measure_cols]
        aggregated = df.groupBy(group_cols).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )
        return aggregated.join(self.table.hint("shuffle_hash"), self.key, "left")

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Anti-join ``df`` against the lookup table. Keys in ``df`` must also be unique, so no salting is applied."""
        keys = self.table.select(self.key)
        return df.join(
            keys.hint("broadcast" if self._fits_broadcast else "shuffle_hash"),
            self.key,
            "left_anti",
        )

    def _salted_join(self, df: DataFrame) -> DataFrame:
        key = F.col(self.key)
        # A stream can't be scanned for hot keys up front. If it may be skewed, join each micro-batch instead.
        hot_keys = (
            []
            if df.isStreaming
            else find_frequent_values(df, self.key, HOT_KEY_FRACTION)
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = F.when(key.isNull() | key.isin(hot_keys), num_partitions).otherwise(
            1
        )
        # Salting by source partition also spreads exact duplicates, which a row hash would not.
        salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
        salted_table = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(
            salted_table.hint("shuffle_hash"), [self.key, "_salt"], "left"
        ).drop("_salt")


def find_frequent_values(df: DataFrame, column: str, support: float) -> list:
    """Return at most ``1 / support`` values, including all whose relative frequency exceeds ``support``.

    Nulls are ignored. Uses a single-pass Misra-Gries sketch and does not shuffle the rows.
    """
    return (
        df.select(column)
        .dropna()
        .coalesce(_MAX_SKETCHES)
        .freqItems([column], support)
        .first()[0]
    )


def positional_join(
    left: DataFrame, right: DataFrame, left_order: SortOrder, right_order: SortOrder
) -> DataFrame:
    """Join two DataFrames on their row number (``row_no``) in the given sort orders, regardless of partitioning.

    Unmatched rows are dropped.
    """
    numbered_left, numbered_right = run_concurrently(
        left.sparkSession,
        [
            lambda: add_row_numbers(left, left_order),
            lambda: add_row_numbers(right, right_order),
        ],
    )
    return numbered_left.join(numbered_right, "row_no")
