"""Replay stored tables as micro-batches, to backfill a streaming job or test it on historical data."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latecast.sources.folders import Folder
from latecast.sources.tables import MIN_TASK_BYTES, read_parquet
from latecast.streaming.runner import StreamJob

_MIN_BATCHES = 3
_BATCH_BYTES_PER_CORE = 128 * 2**20
_BYTES_PER_PARTITION = 2 * 2**20


@dataclass(frozen=True)
class Replay:
    """A file stream over ``inbox``, with its size in bytes, its batch count and any staged slices to move there."""

    stream: DataFrame
    inbox: Folder
    size: int
    batches: int
    slices: tuple[Folder, ...] = ()

    def feed(self, job: StreamJob) -> None:
        """Run a job built on `stream` until it has processed every row."""
        tuned_job = replace(
            job, max_partitions=1 + math.ceil(self.size / _BYTES_PER_PARTITION)
        )
        if not self.slices:
            tuned_job.catch_up()
            return
        # Wait once more: processAllAvailable can return after a poll that started before the last slice arrived.
        tuned_job.run_until_idle("0 seconds", chain(self.deliveries(), [None]))

    def deliveries(self) -> Iterator[None]:
        """Move the slices into ``inbox`` one at a time, yielding after each so that it can be processed."""
        if not self.slices:
            yield
        for slice_id, slice_dir in enumerate(self.slices):
            slice_dir.move_to(self.inbox / f"slice-{slice_id}")
            yield


def replay(table: Folder, schema: StructType, scratch_dir: Folder) -> Replay:
    """Replay a Parquet table in arbitrary order, using a repartitioned copy if it has fewer files than batches."""
    input_dir = table
    num_batches = compute_batch_count(table)
    num_files = len(read_parquet(table, schema).inputFiles())
    if num_files < num_batches:
        input_dir = scratch_dir / "inbox"
        read_parquet(table, schema).repartition(
            num_batches * _compute_files_per_batch(table)
        ).write.parquet(input_dir.path)
        num_files = len(read_parquet(input_dir, schema).inputFiles())
    files_per_batch = max(num_files // num_batches, 1)
    reader = table.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return Replay(
        reader.parquet(input_dir.path),
        input_dir,
        table.contents().size,
        math.ceil(num_files / files_per_batch),
    )


def replay_table_in_order(
    table: Folder, schema: StructType, scratch_dir: Folder, time_column: str
) -> Replay:
    """Replay a Parquet table in chronological slices of roughly equal size.

    Rows with equal timestamps stay in the same slice. Boundaries are approximate quantiles, which avoids a global sort.
    """
    num_batches = compute_batch_count(table)
    time_micros = F.unix_micros(time_column).cast("double").alias("_time")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        read_parquet(table, schema)
        .select(time_micros)
        .approxQuantile("_time", quantiles, 0.1 / num_batches)
    )
    splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
    source_df = read_parquet(table, schema).select("*", time_micros)
    sliced_df = Bucketizer(
        splits=splits, inputCol="_time", outputCol="slice"
    ).transform(source_df)
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "inbox"
    files_per_slice = _compute_files_per_batch(table)
    salt = F.pmod(F.xxhash64(*schema.names), F.lit(files_per_slice))
    output_df = sliced_df.selectExpr(*schema.names, "int(slice) AS slice").repartition(
        num_batches * files_per_slice, "slice", salt
    )
    output_df.write.partitionBy("slice").parquet(staging_dir.path)
    input_dir.create()
    stream_df = table.spark.readStream.schema(schema).parquet(
        input_dir.path, recursiveFileLookup=True
    )
    slices = tuple(
        staging_dir / f"slice={slice_id}" for slice_id in staging_dir.numbers("slice")
    )
    return Replay(stream_df, input_dir, table.contents().size, len(slices), slices)


def compute_batch_count(table: Folder) -> int:
    """Return the number of replay batches needed to keep each batch within the cluster's capacity."""
    num_cores = table.spark.sparkContext.defaultParallelism
    return max(
        _MIN_BATCHES,
        math.ceil(table.contents().size / (num_cores * _BATCH_BYTES_PER_CORE)),
    )


def _compute_files_per_batch(table: Folder) -> int:
    max_files_by_size = (
        table.contents().size // compute_batch_count(table) // MIN_TASK_BYTES + 1
    )
    return min(max_files_by_size, table.spark.sparkContext.defaultParallelism)
