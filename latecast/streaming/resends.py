"""Deduplicate lines that a feed resends within a short interval, so that no order is scored twice."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latecast.functions.times import MINUTE, micros_between, period_start
from latecast.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from latecast.session import run_concurrently
from latecast.sources.folders import Folder
from latecast.sources.logs import FileBatchLog
from latecast.streaming.runner import (
    BatchStateTable,
    StreamJob,
    make_batch_key,
    cached,
    get_stream_id,
)

# A session is an original line plus its duplicates. It stays open until the inactivity gap has elapsed.
_DEDUP_STATE_SCHEMA = build_schema(
    digest=STRING, line_id=BIGINT, received_at=TIMESTAMP, last_seen=TIMESTAMP
)
_LOG_ENTRY_SCHEMA = build_schema(
    line_id=BIGINT, received_at=TIMESTAMP, line_text=STRING, copies=BIGINT
)


class ResendDeduplicator:
    """Drops a line if an identical one, original or duplicate, arrived less than ``gap_minutes`` earlier.

    Batches must arrive in ``received_at`` order. Original lines are logged immediately with their text.
    Duplicates in later batches are logged as additional ``copies``, without text. Spark's built-in deduplication
    is unsuitable because it neither counts duplicates nor extends the timeout on each one.
    """

    def __init__(self, folder: Folder, gap_minutes: int = 10):
        self._quiet = gap_minutes * MINUTE
        self._checkpoint = folder / "checkpoint"
        self._identity = get_stream_id(self._checkpoint)
        self._open_chains = BatchStateTable(
            self._checkpoint / "open_chains", _DEDUP_STATE_SCHEMA
        )
        self._log = FileBatchLog(folder / "kept", _LOG_ENTRY_SCHEMA)

    def job(self, lines_df: DataFrame) -> StreamJob:
        """Create the deduplication job for a stream of ``line_id``, ``received_at`` and ``line_text``."""
        return StreamJob(lines_df, self._process, self._checkpoint)

    def kept_lines(self) -> DataFrame:
        """Return the deduplicated lines."""
        return self._log.read().where("line_text IS NOT NULL").drop("copies")

    def copies(self) -> DataFrame:
        """Return the number of occurrences of each deduplicated line so far, including the original."""
        return (
            self._log.read()
            .groupBy("line_id", "received_at")
            .agg(F.sum("copies").alias("copies"))
        )

    def _process(self, lines_df: DataFrame, batch_id: int) -> None:
        with cached(
            self._extend(self._open_chains.before(batch_id), lines_df)
        ) as sessions_df:
            latest_micros = (
                sessions_df.agg(F.unix_micros(F.max("last_seen"))).first()[0] or 0
            )
            open_sessions_df = sessions_df.where(
                F.unix_micros("last_seen") > latest_micros - self._quiet
            )
            run_concurrently(
                lines_df.sparkSession,
                [
                    lambda: self._log.append(
                        sessions_df.where("copies > 0"),
                        make_batch_key(self._identity, batch_id),
                    ),
                    lambda: self._open_chains.save(open_sessions_df, batch_id),
                ],
            )

    def _extend(self, open_sessions_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Sessionize a batch together with the open sessions. ``copies`` counts only the lines from this batch."""
        # Identical lines in one gap-sized time bucket always share a session, so pre-aggregate to reduce the shuffle.
        partial_sessions_df = (
            lines_df.groupBy("line_text", period_start("received_at", self._quiet))
            .agg(
                F.expr("min(struct(received_at, line_id))").alias("first"),
                F.max("received_at").alias("last_seen"),
                F.count("*").alias("copies"),
            )
            .selectExpr(
                "sha2(line_text, 256) AS digest",
                "first.*",
                "line_text",
                "last_seen",
                "copies",
            )
            .unionByName(
                open_sessions_df.withColumn("copies", F.lit(0)),
                allowMissingColumns=True,
            )
        )
        window_spec = Window.partitionBy("digest").orderBy("received_at", "copies")
        is_new_session = (
            micros_between(F.lag("last_seen").over(window_spec), "received_at")
            >= self._quiet
        )
        return (
            partial_sessions_df.withColumn("after_quiet", is_new_session)
            .withColumn("chain_no", F.count_if("after_quiet").over(window_spec))
            .groupBy("digest", "chain_no")
            .agg(
                F.expr("min(struct(received_at, copies, line_id, line_text))").alias(
                    "first"
                ),
                F.max("last_seen").alias("last_seen"),
                F.sum("copies").alias("copies"),
            )
            .select(
                "digest",
                "first.line_id",
                "first.received_at",
                "first.line_text",
                "last_seen",
                "copies",
            )
        )
