"""Spark runtime helpers for corpus operators: id deduplication, Arrow tasks on bounded slices, and materialization."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latecast.executors import ship_package
from latecast.llm.arrays import lengths_to_bounds
from latecast.sources.folders import Folder, new_scratch_folder
from latecast.sources.tables import read_parquet

# The columns of an output batch, as lists, NumPy arrays or Arrow arrays.
Columns = Sequence

# Per-byte operations allocate several arrays of eight times this size, which should fit in the CPU cache.
SLICE_BYTES = 2**19
SLICE_ROWS = 4096

# Shuffle files are not needed once a result is materialized. By default, Spark keeps them until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content_col`` value.

    Only the ids are shuffled unless there are duplicates.
    """
    df = df.where(F.col(id_col).isNotNull())
    if (
        df.groupBy(id_col)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .isEmpty()
    ):
        return df
    row_struct = F.struct("*")
    sort_key = F.struct(content_col, F.xxhash64(F.to_json(row_struct)))
    return (
        df.groupBy(id_col)
        .agg(F.max_by(row_struct, sort_key).alias("chosen"))
        .select("chosen.*")
    )


def prepare_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with its ``doc_id``, its ``text`` (empty if null) and any ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text, *extra_cols)
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance per-key aggregates before joining them back to rows whose join key may be skewed.

    Spark splits a skewed key across tasks only if it shuffles both sides of the join. Without the hint, it would
    reuse the partitioning of the aggregation.
    """
    return aggregated_df.hint("rebalance")


def text_slices(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices bounded by ``text`` size and row count. An oversized text gets its own slice."""
    for batch in batches:
        bounds = lengths_to_bounds(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(bounds, bounds[start] + max_bytes, "right"))
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def map_partitions(
    df: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``task`` over the Arrow batches of each partition."""
    return df.mapInArrow(_wrap_arrow_task(df.sparkSession, task, schema), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` produced by `text_slices`."""
    return map_partitions(
        df, lambda batches: map(func, text_slices(batches, max_rows=max_rows)), schema
    )


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``task`` over the Arrow batches of each group."""
    return df.groupBy(*keys).applyInArrow(
        _wrap_arrow_task(df.sparkSession, task, schema), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must ensure that groups are small."""
    return stream_groups(
        df, keys, lambda batches: [func(pa.Table.from_batches(batches))], schema
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def materialize(
    df: DataFrame, folder: Folder, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to ``folder`` as Parquet and read it back, so it is computed once and survives executor loss."""
    with session_settings(folder.spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(**options or {}).parquet(folder.path)
    return read_parquet(folder, df.schema)


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch space, for a result that outlives its operator's `workspace`."""
    return materialize(df, new_scratch_folder(df.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a temporary folder in the shared scratch space and delete it on exit."""
    folder = new_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.discard()


def _wrap_arrow_task(spark: SparkSession, task: Callable, schema: str) -> Callable:
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return run_task
