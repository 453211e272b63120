"""Fault injection for testing the recovery of streaming jobs."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from latecast.sources.logs import Log
from latecast.streaming.runner import StreamJob


class PlannedFault(Exception):
    """Raised to simulate a failure."""


def crash_after_batch(job: StreamJob, batch_id: int) -> bool:
    """Run a job and fail it after the given batch is written but before it is committed to the checkpoint.

    Returns whether the job reached that batch.
    """

    def write_then_crash(batch_df: DataFrame, current_batch_id: int) -> None:
        job.on_batch(batch_df, current_batch_id)
        if current_batch_id == batch_id:
            raise PlannedFault(f"Stopped after writing batch {batch_id}")

    try:
        replace(job, on_batch=write_then_crash).catch_up()
    except StreamingQueryException as error:
        if PlannedFault.__name__ not in str(error):
            raise
        return True
    return False


def inject_duplicate_batch(job: StreamJob, batch_id: int) -> StreamJob:
    """Return a copy of the job that processes the given batch twice, simulating a retry after a crash."""

    def write_twice(batch_df: DataFrame, current_batch_id: int) -> None:
        for _ in range(2 if current_batch_id == batch_id else 1):
            job.on_batch(batch_df, current_batch_id)

    return replace(job, on_batch=write_twice)


class FaultInjectingLog:
    """A `Log` wrapper that fails the given write attempts (1-based) and delegates the rest."""

    def __init__(self, log: Log, *failing_attempts: int):
        self.schema = log.schema
        self._log = log
        self._refused_writes = failing_attempts
        self._writes = 0

    def append(self, df: DataFrame, batch_key: str | None = None) -> None:
        self._writes += 1
        if self._writes in self._refused_writes:
            raise PlannedFault(f"Write {self._writes} refused")
        self._log.append(df, batch_key)

    def read(self) -> DataFrame:
        return self._log.read()
