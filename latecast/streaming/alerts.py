"""Alerts for shipping modes with sustained high risk in the logged statistics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latecast.functions.numbers import finite_or_null
from latecast.functions.times import MINUTE, SECOND, micros_between, period_start
from latecast.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP,
    TIMESTAMP_ARRAY,
    build_schema,
)
from latecast.session import run_concurrently
from latecast.sources.folders import Folder
from latecast.sources.logs import FileBatchLog, KeyedTable
from latecast.streaming.runner import (
    BatchStateTable,
    StreamJob,
    make_batch_key,
    cached,
    get_stream_id,
)

ALERT_SCHEMA = build_schema(
    shipping_mode=STRING, started_at=TIMESTAMP, alerted_at=TIMESTAMP
)
ALERTED_RUN_SCHEMA = build_schema(
    shipping_mode=STRING,
    started_at=TIMESTAMP,
    alerted_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    readings=BIGINT,
    peak_risk=DOUBLE,
)

# A segment is a single low-risk reading or a run of high-risk readings. Only its first few timestamps are stored.
_RUN_SEGMENT_SCHEMA = build_schema(
    shipping_mode=STRING,
    first_times=TIMESTAMP_ARRAY,
    ended_at=TIMESTAMP,
    readings=BIGINT,
    peak_risk=DOUBLE,
    announced=BOOLEAN,
)
_BLOCK_DURATION = 10 * MINUTE


@dataclass(frozen=True)
class AlertRule:
    """Alert after ``readings`` consecutive values above ``risk``, with gaps of at most ``max_gap_seconds``."""

    risk: float = 0.5
    readings: int = 3
    max_gap_seconds: int = 60


class RiskAlertMonitor:
    """Monitors a stream of statistics documents. Batches must arrive in ``batch_time`` order.

    A reading is the maximum finite risk per shipping mode and timestamp, so duplicate writes have no
    effect. Each alert is appended to `alerts` once, as soon as its run reaches the required length, and
    `runs` tracks that run until it ends.
    """

    def __init__(self, folder: Folder, rule: AlertRule = AlertRule()):
        self.alerts = FileBatchLog(folder / "alerts", ALERT_SCHEMA)
        self.runs = KeyedTable(
            folder / "runs", ALERTED_RUN_SCHEMA, ["shipping_mode", "started_at"]
        )
        self._rule = rule
        self._checkpoint = folder / "checkpoint"
        self._identity = get_stream_id(self._checkpoint)
        self._latest = BatchStateTable(
            self._checkpoint / "latest_stretches", _RUN_SEGMENT_SCHEMA
        )

    def job(self, stats_df: DataFrame) -> StreamJob:
        return StreamJob(
            stats_df.select("shipping_mode", "batch_time", "avg_risk"),
            self._process,
            self._checkpoint,
        )

    def _process(self, stats_df: DataFrame, batch_id: int) -> None:
        has_min_readings = F.col("readings") >= self._rule.readings
        with cached(
            self._stretches(self._latest.before(batch_id), stats_df)
        ) as segments_df:
            runs_df = segments_df.where(has_min_readings).withColumns(
                {
                    "started_at": F.element_at("first_times", 1),
                    "alerted_at": F.element_at("first_times", -1),
                }
            )
            # Keep two segments: later documents may push the last reading over the threshold and merge them.
            recency_rank = F.row_number().over(
                Window.partitionBy("shipping_mode").orderBy(F.desc("ended_at"))
            )
            latest_df = segments_df.withColumns(
                {"age": recency_rank, "announced": has_min_readings}
            ).where("age <= 2")
            writes = [
                lambda: self.runs.upsert(
                    runs_df.select(ALERTED_RUN_SCHEMA.names), batch_id
                ),
                lambda: self._latest.save(latest_df, batch_id),
            ]
            new_alerts_df = runs_df.where("NOT announced")
            if new_alerts_df.count():
                writes.append(
                    lambda: self.alerts.append(
                        new_alerts_df, make_batch_key(self._identity, batch_id)
                    )
                )
            run_concurrently(stats_df.sparkSession, writes)

    def _stretches(self, state_df: DataFrame, stats_df: DataFrame) -> DataFrame:
        """Merge readings into segments, first within short time buckets and then across bucket boundaries.

        The second pass only merges each bucket's first and last segments, so no task processes an entire shipping mode.
        """
        documents_df = stats_df.select(
            "shipping_mode",
            F.array("batch_time").alias("first_times"),
            F.col("batch_time").alias("ended_at"),
            F.lit(1).alias("readings"),
            finite_or_null(F.col("avg_risk")).alias("peak_risk"),
            F.lit(False).alias("announced"),
        )
        readings_df = (
            documents_df.unionByName(state_df)
            .groupBy("shipping_mode", "ended_at")
            .agg(
                F.min("first_times").alias("first_times"),
                *(
                    F.max(name).alias(name)
                    for name in ("readings", "peak_risk", "announced")
                ),
            )
        )
        bucketed_df = readings_df.withColumn(
            "part", period_start("ended_at", _BLOCK_DURATION)
        )
        bucket_segments_df = self._join_neighbours(bucketed_df, may_join=F.lit(True))
        bucket_window = Window.partitionBy("shipping_mode", "part").orderBy("ended_at")
        boundary_flagged_df = bucket_segments_df.withColumns(
            {
                "is_first": F.lag("ended_at").over(bucket_window).isNull(),
                "is_last": F.lead("ended_at").over(bucket_window).isNull(),
            }
        ).withColumn("part", F.expr("IF(is_first OR is_last, NULL, part)"))
        return self._join_neighbours(
            boundary_flagged_df, may_join=F.col("is_first")
        ).drop("part")

    def _join_neighbours(self, segments_df: DataFrame, may_join: Column) -> DataFrame:
        """Merge consecutive high-risk segments within the maximum gap, per shipping mode and ``part``."""
        rule = self._rule
        window_spec = Window.partitionBy("shipping_mode", "part").orderBy("ended_at")
        gap_micros = micros_between(
            F.lag("ended_at").over(window_spec), F.element_at("first_times", 1)
        )
        both_high_risk = (F.col("peak_risk") > rule.risk) & (
            F.lag("peak_risk").over(window_spec) > rule.risk
        )
        is_continuation = (
            may_join & both_high_risk & (gap_micros <= rule.max_gap_seconds * SECOND)
        )
        segment_keys = ["shipping_mode", "part", "stretch_no"]
        earliest_times = F.collect_list(
            F.when(F.col("place") <= rule.readings, F.col("first_times"))
        )
        return (
            segments_df.withColumn("begins", ~is_continuation.eqNullSafe(True))
            .withColumn("stretch_no", F.count_if("begins").over(window_spec))
            .withColumn(
                "place",
                F.row_number().over(
                    Window.partitionBy(segment_keys).orderBy("ended_at")
                ),
            )
            .groupBy(segment_keys)
            .agg(
                F.slice(
                    F.sort_array(F.flatten(earliest_times)), 1, rule.readings
                ).alias("first_times"),
                F.sum("readings").alias("readings"),
                *(
                    F.max(name).alias(name)
                    for name in ("ended_at", "peak_risk", "announced")
                ),
            )
        )
