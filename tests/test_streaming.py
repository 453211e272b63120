"""Test the streaming jobs under restarts, sink failures and empty batches."""

from dataclasses import replace

import pytest

from latecast.operators.events import parse_valid_events
from latecast.plans import live_sql
from latecast.plans.inputs import read_table, replay_table, load_saved_model
from latecast.plans.inputs_sql import VALID_EVENTS
from latecast.schemas import ORDER_EVENT_LINES
from latecast.streaming import running
from latecast.streaming.alerts import RiskAlertMonitor
from latecast.streaming.drills import crash_after_batch
from latecast.streaming.replay import replay, replay_table_in_order
from latecast.streaming.resends import ResendDeduplicator
from latecast.streaming.runner import StreamJob
from tests.compare import assert_matches_sql

FEED_TABLE = "order_event_lines"


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return load_saved_model(spark, awkward_dir)


def run_with_crash_after_each_batch(source, job_factory):
    """Crash between each batch's write and commit, then restart from persisted state and reprocess the batch."""
    for batch_id, _ in enumerate(source.deliveries()):
        assert crash_after_batch(job_factory(), batch_id)
        job_factory().catch_up()


def test_marker_files_do_not_count_as_batches(spark, awkward_dir, folder, tmp_path):
    read_table(spark, awkward_dir, FEED_TABLE).coalesce(1).write.parquet(
        (folder / "table").path
    )
    for number in range(9):
        (tmp_path / "table" / f"_marker{number}").touch()
    source = replay(folder / "table", ORDER_EVENT_LINES, folder / "scratch")
    batch_sizes = []
    source.feed(
        StreamJob(
            source.stream,
            lambda df, _: batch_sizes.append(df.count()),
            folder / "checkpoint",
        )
    )
    assert len(batch_sizes) == source.batches == 3 and all(batch_sizes)


def test_ordered_replay_writes_one_file_per_batch(spark, awkward_dir, folder):
    read_table(spark, awkward_dir, FEED_TABLE).repartition(20).write.parquet(
        (folder / "table").path
    )
    source = replay_table_in_order(
        folder / "table", ORDER_EVENT_LINES, folder / "scratch", "received_at"
    )
    assert [batch_folder.contents().files for batch_folder in source.slices] == [
        1,
        1,
        1,
    ]


def test_running_totals_do_not_double_count_after_restarts(awkward_dir, model, folder):
    source = replay_table(awkward_dir, FEED_TABLE, folder, in_order_of="received_at")
    totals = running.aggregate_market_totals(
        model.score(parse_valid_events(source.stream))
    )
    job, table = running.create_upsert_job(totals, ["market", "shipping_mode"], folder)
    run_with_crash_after_each_batch(source, lambda: job)
    assert_matches_sql(table.read(), live_sql.MARKET_TOTALS, awkward_dir)


def test_minute_windows_count_excluded_late_and_early_events(
    awkward_dir, model, folder
):
    source = replay_table(awkward_dir, FEED_TABLE, folder, in_order_of="received_at")
    minute_windows = running.aggregate_minute_windows(
        model.score(parse_valid_events(source.stream))
    )
    job, table = running.create_upsert_job(
        minute_windows, ["window_start", "shipping_mode"], folder
    )
    source.feed(job)
    sql = f"""
        SELECT count(*) FILTER (event_time < received_at - INTERVAL 10 MINUTE) AS late,
               count(*) FILTER (event_time > received_at + INTERVAL 10 MINUTE) AS early
        FROM ({VALID_EVENTS})
    """
    assert_matches_sql(
        table.read().selectExpr("sum(too_late) AS late", "sum(too_early) AS early"),
        sql,
        awkward_dir,
    )


def test_resends_are_deduplicated_across_restarts(awkward_dir, folder):
    source = replay_table(awkward_dir, FEED_TABLE, folder, in_order_of="received_at")
    run_with_crash_after_each_batch(
        source, lambda: ResendDeduplicator(folder).job(source.stream)
    )
    assert_matches_sql(
        ResendDeduplicator(folder).copies(), live_sql.DEDUPLICATED_LINES, awkward_dir
    )
    full_lines_sql = f"FROM order_event_lines SEMI JOIN ({live_sql.DEDUPLICATED_LINES}) USING (line_id)"
    assert_matches_sql(
        ResendDeduplicator(folder).kept_lines(), full_lines_sql, awkward_dir
    )


def test_alerts_are_written_exactly_once_and_open_runs_survive_restarts(
    awkward_dir, folder
):
    source = replay_table(awkward_dir, "stats_log", folder, in_order_of="batch_time")
    run_with_crash_after_each_batch(
        source, lambda: RiskAlertMonitor(folder).job(source.stream)
    )
    assert_matches_sql(
        RiskAlertMonitor(folder).runs.read(), live_sql.HIGH_RISK_RUNS, awkward_dir
    )
    alerts_sql = (
        f"SELECT shipping_mode, started_at, alerted_at FROM ({live_sql.HIGH_RISK_RUNS})"
    )
    assert_matches_sql(RiskAlertMonitor(folder).alerts.read(), alerts_sql, awkward_dir)
