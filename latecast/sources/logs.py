"""File-based tables with idempotent batch appends, upserts and partition overwrites."""

import uuid
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from latecast.functions.times import utc_date
from latecast.operators.ordering import get_first_per_key
from latecast.operators.rows import create_literal_df
from latecast.schemas import BIGINT
from latecast.session import materialize
from latecast.sources.folders import Folder
from latecast.sources.tables import JSON_OPTIONS


class Log(Protocol):
    """An append-only store with idempotent batch writes."""

    schema: StructType

    def append(self, df: DataFrame, batch_key: str | None = None) -> None:
        """Append the `schema` columns of ``df``. Writes are deduplicated by ``batch_key``, if one is given."""

    def read(self) -> DataFrame:
        """Return all rows appended so far."""


class FileBatchLog:
    """A `Log` backed by Parquet or JSON files, with one ``batch=<key>`` subfolder per write."""

    def __init__(
        self, folder: Folder, schema: StructType, file_format: str = "parquet"
    ):
        self.folder = folder
        self.schema = schema
        self._format = file_format
        self._options = JSON_OPTIONS if file_format == "json" else {}

    def append(self, df: DataFrame, batch_key: str | None = None) -> None:
        partition_name = f"batch={batch_key or uuid.uuid4()}"
        if (self.folder / partition_name).exists():
            return
        with self.folder.publishing(partition_name) as staging_dir:
            df.select(self.schema.names).write.save(
                staging_dir.path, self._format, **self._options
            )

    def read(self) -> DataFrame:
        spark = self.folder.spark
        if not self.folder.exists():
            return create_literal_df(spark, [], self.schema)
        reader = spark.read.options(**self._options, recursiveFileLookup=True)
        return reader.load(self.folder.path, self._format, self.schema)


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by a single stream.

    Each batch writes only its changed rows, so write cost is independent of table size. Reads return the
    latest row per key. Every ``snapshot_every`` batches, the changes are compacted into a full snapshot,
    which bounds the number of folders a reader has to merge. Files written by the current run and superseded
    by a snapshot are retained for active readers until the next snapshot, then deleted.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 100,
    ):
        self.folder = folder
        self.schema = schema
        self._keys = keys
        self._snapshot_every = snapshot_every
        self._in_use: list[Folder] = []
        self._replaced: list[Folder] = []

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. Retrying an already written batch leaves the table unchanged."""
        if (self.folder / f"changes={batch_id}").exists():
            # A stateful stream only commits its state once the batch has been fully evaluated.
            df.write.format("noop").mode("append").save()
            return
        self._in_use.append(self._write(df, "changes", batch_id))
        if (batch_id + 1) % self._snapshot_every == 0:
            snapshot_dir = self._write(self.read(), "snapshot", batch_id)
            for expired_dir in self._replaced:
                expired_dir.discard()
            self._replaced, self._in_use = self._in_use, [snapshot_dir]

    def read(self) -> DataFrame:
        spark = self.folder.spark
        snapshot_id = max(self.folder.numbers("snapshot"), default=-1)
        subdirs = [f"snapshot={snapshot_id}"] if snapshot_id >= 0 else []
        subdirs += [
            f"changes={batch_id}"
            for batch_id in self.folder.numbers("changes")
            if batch_id > snapshot_id
        ]
        if not subdirs:
            return create_literal_df(spark, [], self.schema)
        reader = spark.read.schema(
            StructType([*self.schema, StructField("batch_id", BIGINT)])
        )
        versioned_df = reader.parquet(
            *((self.folder / subdir).path for subdir in subdirs)
        )
        return get_first_per_key(versioned_df, self._keys, [F.desc("batch_id")]).drop(
            "batch_id"
        )

    def _write(self, df: DataFrame, prefix: str, batch_id: int) -> Folder:
        with self.folder.publishing(f"{prefix}={batch_id}") as staging_dir:
            df.withColumn("batch_id", F.lit(batch_id).cast(BIGINT)).write.parquet(
                staging_dir.path
            )
        return self.folder / f"{prefix}={batch_id}"


class DailyPartitionedTable:
    """A table partitioned by the UTC date of ``time_column``, with a separate partition for null timestamps.

    Each write atomically publishes the affected partitions as ``version=N/day=D``. Reads load each
    partition from the latest version that contains it.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        time_column: str,
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.schema = schema
        self._time_column = time_column
        self._format = file_format
        self._options = JSON_OPTIONS if file_format == "json" else {}

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df``, leaving other partitions unchanged."""
        dated_df = df.select(
            *self.schema.names, utc_date(self._time_column).alias("day")
        )
        with self.folder.drafting() as staging_dir:
            # Rebalancing avoids small files while still splitting skewed days across multiple tasks.
            writer = dated_df.hint("rebalance", "day").write.partitionBy("day")
            writer.save(staging_dir.path, self._format, **self._options)
            if staging_dir.values("day"):
                staging_dir.move_to(self.folder.next_version())
            else:
                staging_dir.discard()

    def replace_times(self, df: DataFrame) -> None:
        """Upsert rows by timestamp, preserving the other rows in the affected partitions."""
        if self.folder.versions():
            df = materialize(df.select(self.schema.names))
            times_df = df.select(self._time_column).distinct()
            days_df = times_df.select(
                utc_date(self._time_column).alias("day")
            ).distinct()
            unchanged_df = (
                self.read()
                .join(days_df, "day", "left_semi")
                .join(times_df, self._time_column, "left_anti")
            )
            df = df.unionByName(unchanged_df.drop("day"))
        self.replace_days(df)

    def read(self) -> DataFrame:
        """Return the current rows, including the ``day`` column for partition pruning."""
        spark = self.folder.spark
        schema = StructType([*self.schema, StructField("day", DateType())])
        latest_version_by_day = {
            day: version
            for version in self.folder.versions()
            for day in version.values("day")
        }
        if not latest_version_by_day:
            return create_literal_df(spark, [], schema)
        paths = [
            (version / f"day={day}").path
            for day, version in latest_version_by_day.items()
        ]
        reader = spark.read.options(**self._options, basePath=self.folder.path)
        return reader.load(paths, self._format, schema).select(schema.names)
