"""Start and resume streaming queries, and persist state between micro-batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from latecast.operators.rows import create_literal_df
from latecast.operators.statistics import BATCH_SECONDS
from latecast.session import is_local
from latecast.sources.folders import Folder
from latecast.sources.tables import read_parquet

DEFAULT_TRIGGER_INTERVAL = f"{BATCH_SECONDS} seconds"

_MAINTENANCE_INTERVAL_SECONDS = 60

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_DEFAULT_STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job here waits for a watermark to emit rows, so no-data micro-batches would have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its ``foreachBatch`` handler and checkpoint location.

    After a failure, Spark retries the uncommitted batch with the same ID, so ``on_batch`` must be idempotent.
    ``upkeep`` is a maintenance hook that runs even while the stream is idle, and ``finish`` may raise if a bounded
    run ends with pending work. ``max_partitions`` caps the shuffle partitions of a stream known to be small,
    since every state partition writes its own files in every batch.
    """

    rows: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    checkpoint: Folder
    output_mode: str = "append"
    upkeep: Callable[[], None] = lambda: None
    finish: Callable[[], None] = lambda: None
    max_partitions: int | None = None

    def preparing(self, transform: Callable[[DataFrame], DataFrame]) -> "StreamJob":
        """Return a copy of the job that first transforms each batch, for operations unsupported on streams."""
        return replace(
            self,
            on_batch=lambda batch_df, batch_id: self.on_batch(
                transform(batch_df), batch_id
            ),
        )

    def start(self, interval: str = DEFAULT_TRIGGER_INTERVAL) -> StreamingQuery:
        """Start the query in the background with a processing-time trigger of ``interval``."""
        return self._start(processingTime=interval)

    def run_forever(self, interval: str = DEFAULT_TRIGGER_INTERVAL) -> None:
        """Like `start`, but block until the query is stopped, and raise if it fails."""
        query = self.start(interval)
        while not query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS):
            self.upkeep()

    def run_until_idle(
        self,
        interval: str = DEFAULT_TRIGGER_INTERVAL,
        input_steps: Iterable[None] = (None,),
    ) -> None:
        """Like `start`, but process all available input after each of ``input_steps`` (which may add more) and stop."""
        query = self.start(interval)
        try:
            for _ in input_steps:
                query.processAllAvailable()
        finally:
            query.stop()
        self.upkeep()
        self.finish()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()
        self.upkeep()
        self.finish()

    def _start(self, **trigger) -> StreamingQuery:
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self.on_batch
        )
        with _temporary_stream_conf(self.rows.sparkSession, self.max_partitions):
            return writer.trigger(**trigger).start(
                checkpointLocation=(self.checkpoint / "progress").path
            )


def get_stream_id(checkpoint: Folder) -> str:
    """Get or create a stream ID that is stable for the lifetime of the checkpoint.

    Batch IDs restart at 0 with every new checkpoint. Combining them with the stream ID makes them unique, so
    multiple streams can write to the same log.
    """
    if not checkpoint.values("stream"):
        (checkpoint / f"stream={uuid.uuid4().hex[:12]}").create()
    return checkpoint.values("stream")[0]


def make_batch_key(stream_id: str, batch_id: int) -> str:
    """Build the idempotency key for writing a batch to a log. Keys from the same stream sort in batch order."""
    return f"{stream_id}-{batch_id:010d}"


class BatchStateTable:
    """A table that persists state from one micro-batch to the next.

    Spark's built-in keyed state sends all rows for a key to a single task. Storing state in a table lets a batch
    pre-aggregate and split hot keys with ordinary DataFrame operations. State is versioned by batch ID,
    so a retried batch starts from the same state as its first attempt.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self._folder = folder
        self._schema = schema
        self._saved_here: list[Folder] = []

    def before(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return create_literal_df(self._folder.spark, [], self._schema)
        return read_parquet(self._folder / f"after={batch_id - 1}", self._schema)

    def save(self, rows: DataFrame, batch_id: int) -> None:
        version_name = f"after={batch_id}"
        if (self._folder / version_name).exists():
            return
        with self._folder.publishing(version_name) as staging_dir:
            rows.select(self._schema.names).write.parquet(staging_dir.path)
        self._saved_here.append(self._folder / version_name)
        # Only the current batch can still be retried, and it only needs the previous batch's state.
        while len(self._saved_here) > 2:
            self._saved_here.pop(0).discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across multiple writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _temporary_stream_conf(
    spark: SparkSession, max_partitions: int | None
) -> Iterator[None]:
    """Apply defaults for unset options while a query starts and copies the session config, then restore the config."""
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (*_DEFAULT_STREAM_CONF, _SHUFFLE_PARTITIONS_KEY)
    }
    for key, value in _DEFAULT_STREAM_CONF.items():
        spark.conf.set(key, original_conf[key] or value)
    # The state partition count can't change later. Use the core count only in local mode, as a cluster may scale out.
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if original_conf[_SHUFFLE_PARTITIONS_KEY] is None and is_local(spark):
        num_partitions = spark.sparkContext.defaultParallelism
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY, min(num_partitions, max_partitions or num_partitions)
    )
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
