"""An LSM-style index of line hashes, stored as levelled sorted runs and compacted as batches are added."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.runtime import SHUFFLE_CLEANUP_SETTINGS, session_settings
from latecast.sources.folders import Folder

_ENTRY_SCHEMA = "line_hash binary, n_docs long, keeper long"

# Lets a sort-merge join reuse the sort order of a run's files instead of sorting them again.
MERGE_SETTINGS = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class Run(NamedTuple):
    """A sorted run holding the entries of batches ``first`` through ``last``."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        return f"run={self.first}-{self.last}-{self.level}"


class LineRuns:
    """Index from each line hash to its document count (``n_docs``) and largest document id (``keeper``).

    A run is a table bucketed and sorted by hash, so a batch's anti-joins read it without a shuffle. Each batch adds
    one run to level 0. When that level has ``fanout`` runs, they are compacted into the single run of level 1, and a
    level ``k`` that reaches ``fanout ** (k + 1)`` batches is compacted into the next in the same way. The number of
    runs is therefore logarithmic in the number of batches.

    A line is *common* once it occurs in ``min_documents`` documents; after that, its count is no longer exact. Runs
    are published atomically and are immutable. Runs superseded by compaction are ignored, and the caller is
    responsible for deleting them. An index must always be opened with the same ``min_documents`` and ``buckets``.
    """

    def __init__(
        self, folder: Folder, min_documents: int, buckets: int, fanout: int = 4
    ):
        self.folder = folder
        self.min_documents = min_documents
        self.buckets = buckets
        self.fanout = fanout

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        stored_runs = [
            Run(*map(int, value.split("-"))) for value in self.folder.values("run")
        ]
        active_runs: list[Run] = []
        for run in sorted(
            stored_runs, key=lambda run: (run.first, -run.last, -run.level)
        ):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add_batch(self, batch_id: int, occurrences: DataFrame) -> None:
        """Add distinct (``line_hash``, ``doc_id``) pairs. The documents must not appear in any earlier batch.

        Batch ids must increase. A batch that is already indexed is skipped, so a failed job is safe to retry.
        The new run omits redundant entries: lines that are already common and have a larger ``keeper``.
        """
        runs = self.runs()
        if runs and batch_id <= runs[-1].last:
            return
        entries = occurrences.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        entries = entries.repartition(self.buckets, "line_hash")
        for run in runs:
            known_common = (
                self._common(self._read(run))
                .toDF("known_hash", "known_keeper")
                .hint("merge")
            )
            is_redundant = (F.col("line_hash") == F.col("known_hash")) & (
                F.col("keeper") <= F.col("known_keeper")
            )
            entries = entries.join(known_common, is_redundant, "left_anti")
        self._write(Run(batch_id, batch_id, 0), entries)
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the ``line_hash`` and ``keeper`` of every common line."""
        return self._common(self._merged(self.runs()))

    def _compact(self) -> None:
        runs = self.runs()
        level, runs_to_merge = 0, [run for run in runs if run.level == 0]
        while runs[-1].last - runs_to_merge[0].first + 1 >= self.fanout ** (level + 1):
            level += 1
            runs_to_merge = [run for run in runs if run.level <= level]
        if level:
            merged = self._merged(runs_to_merge).repartition(self.buckets, "line_hash")
            self._write(
                Run(runs_to_merge[0].first, runs_to_merge[-1].last, level), merged
            )

    def _common(self, entries: DataFrame) -> DataFrame:
        return entries.where(F.col("n_docs") >= self.min_documents).select(
            "line_hash", "keeper"
        )

    def _merged(self, runs: list[Run]) -> DataFrame:
        if len(runs) == 1:
            return self._read(runs[0])
        entries = self.folder.spark.range(0).select(
            F.lit(b"").alias("line_hash"), "id", "id"
        )
        for run in runs:
            entries = entries.union(self._read(run))
        aggregations = [
            F.sum("n_docs").alias("n_docs"),
            F.max("keeper").alias("keeper"),
        ]
        return (
            entries.toDF("line_hash", "n_docs", "keeper")
            .groupBy("line_hash")
            .agg(*aggregations)
        )

    def _write(self, run: Run, entries: DataFrame) -> None:
        """Write a run as bucketed, sorted Parquet.

        Spark stores bucketing metadata in its catalog, so a run is temporarily registered as an external table
        while it is written or opened.
        """
        spark = self.folder.spark
        table = _generate_table_name()
        with self.folder.publishing(run.name) as staging_folder, session_settings(
            spark, MERGE_SETTINGS
        ):
            writer = entries.write.bucketBy(self.buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(table, format="parquet", path=staging_folder.uri())
            spark.sql(f"DROP TABLE {table}")

    def _read(self, run: Run) -> DataFrame:
        spark = self.folder.spark
        table = _generate_table_name()
        location = (
            (self.folder / run.name).uri().replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        entries = spark.table(table)
        spark.sql(f"DROP TABLE {table}")
        return entries


def _generate_table_name() -> str:
    return f"latecast_line_run_{uuid.uuid4().hex}"
