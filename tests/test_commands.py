"""End-to-end tests that run the jobs on files through the CLI. The malformed input lines are synthetic."""

from pathlib import Path
from unittest import mock

import pytest

from latecast import cli
from latecast.jobs.ingest import (
    read_ingested_orders,
    read_quarantined_lines,
    read_history,
)
from latecast.plans import geocoding_sql, monitoring_sql, scoring_sql
from latecast.schemas import ORDER_FIELDS
from latecast.sources.csv_files import read_csv
from latecast.sources.tables import read_report
from latecast.streaming.alerts import RiskAlertMonitor
from tests.awkward import (
    CSV_HEADER,
    csv_line,
    make_event_line,
    make_order_item,
    make_geocode_response_body,
    write_file,
)
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def run(spark):
    def run_command(command: str, *flags: str, **options) -> int:
        arguments = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        with mock.patch.object(cli, "build_session", return_value=spark):
            return cli.main([command, *flags, *arguments])

    return run_command


@pytest.fixture
def tables(awkward_dir):
    return {path.stem: path for path in Path(awkward_dir).iterdir()}


@pytest.fixture
def history(tables):
    return {"orders": tables["order_items"], "replies": tables["geocode_responses"]}


def test_ingest_maps_columns_by_header_and_is_idempotent(run, folder, tmp_path):
    record = make_order_item(7, order_city="São Paulo", sales=1.5)
    header = ",".join(field.title for field in reversed(ORDER_FIELDS))
    lines = [header, csv_line(dict(reversed(record.items()))), "too,short"]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode("latin-1"))
    for _ in range(2):
        run(
            "ingest",
            exports=tmp_path / "export.csv",
            output=tmp_path / "table",
            encoding="ISO-8859-1",
        )
    assert_rows_equal(read_ingested_orders(folder / "table"), [tuple(record.values())])
    assert_rows_equal(
        read_quarantined_lines(folder / "table"),
        [("export.csv", 2, "too,short", "bad_shape", None)],
    )


def test_merge_is_order_independent_and_idempotent(run, folder, tmp_path):
    def write_export(name, delivered_at, *items):
        lines = [
            csv_line(make_order_item(item_id, order_status=status))
            for item_id, status in items
        ]
        return write_file(tmp_path / name, [CSV_HEADER, *lines], delivered_at)

    initial_path = write_export(
        "start.csv", 0, (1, "start"), (1, "start"), (2, "start")
    )
    older_path = write_export(
        "older.csv", 100, (2, "older"), (3, "older"), (4, "older")
    )
    newer_path = write_export(
        "newer.csv", 200, (2, "draft"), (2, "newer"), (3, "newer")
    )
    for export_path in (newer_path, older_path, newer_path):
        run(
            "merge",
            orders=initial_path,
            exports=export_path,
            output=tmp_path / "history",
        )
    merged_df = read_history(folder / "history").select(
        "order_item_id", "order_status", "change_kind"
    )
    expected = [
        (1, "start", "kept"),
        (2, "newer", "updated"),
        (3, "newer", "inserted"),
        (4, "older", "inserted"),
    ]
    assert_rows_equal(merged_df, expected)


def test_small_merge_does_not_rewrite_history(run, folder, tmp_path):
    initial_path = write_file(
        tmp_path / "start.csv",
        [CSV_HEADER, *(csv_line(make_order_item(item_id)) for item_id in range(50))],
    )
    for item_id in (1, 99):
        export_path = write_file(
            tmp_path / f"{item_id}.csv",
            [CSV_HEADER, csv_line(make_order_item(item_id, quantity=2))],
        )
        run(
            "merge",
            orders=initial_path,
            exports=export_path,
            output=tmp_path / "history",
        )
    assert (folder / "history").current().names() == ["changes", "quarantine"]
    merged_df = read_ingested_orders(folder / "history").select(
        "order_item_id", "quantity"
    )
    assert_rows_equal(
        merged_df,
        [(item_id, 2 if item_id in (1, 99) else None) for item_id in [*range(50), 99]],
    )


def test_score_accepts_stored_gazetteer_instead_of_geocode_responses(
    spark, run, history, tables, awkward_dir, folder, tmp_path
):
    spark.read.parquet(str(history["replies"])).write.parquet(str(tmp_path / "replies"))
    run(
        "gazetteer",
        "--once",
        replies=tmp_path / "replies",
        output=tmp_path / "gazetteer",
    )
    inputs = {
        "orders": history["orders"],
        "replies": tmp_path / "gazetteer",
        "model": tables["forest_trees"],
    }
    run("score", **inputs, output=tmp_path / "scores")
    assert_matches_sql(
        spark.read.parquet((folder / "scores").current().path),
        scoring_sql.ORDER_SCORES,
        awkward_dir,
    )


def test_model_trained_on_csv_scores_requests(spark, run, tables, folder, tmp_path):
    modes = [("First Class", 1), ("First Class", 1), ("Standard Class", 0)] * 30
    records = [
        make_order_item(n, shipping_mode=mode, late_delivery_risk=label)
        for n, (mode, label) in enumerate(modes)
    ]
    orders_path = write_file(
        tmp_path / "orders.csv", [CSV_HEADER, *map(csv_line, records)]
    )
    run(
        "train",
        orders=orders_path,
        replies=tables["geocode_responses"],
        model=tmp_path / "model",
    )
    run(
        "what-if",
        requests=tables["scoring_requests"],
        model=tmp_path / "model",
        output=tmp_path / "answers",
    )

    late_predictions_df = spark.read.parquet((folder / "answers").current().path).where(
        "verdict = 'late'"
    )
    late_modes_df = late_predictions_df.join(
        spark.read.parquet(str(tables["scoring_requests"])), "request_id"
    ).select("shipping_mode")
    assert_rows_equal(late_modes_df.distinct(), [("First Class",)])


def test_totals_and_alerts_reflect_streamed_events(
    spark, run, tables, folder, tmp_path
):
    input_dir = tmp_path / "inbox"
    model_path = tables["forest_trees"]
    stats_dir = tmp_path / "documents"
    outputs = {
        "predictions": tmp_path / "predictions",
        "statistics": stats_dir,
        "state": tmp_path / "state",
    }
    for i in range(3):
        write_file(input_dir / f"{i}.txt", [make_event_line()])
        run("serve", "--once", source=input_dir, model=model_path, **outputs)
    run(
        "totals",
        "--once",
        events=input_dir,
        model=model_path,
        output=tmp_path / "totals",
    )
    run("alerts", "--once", statistics=stats_dir, output=tmp_path / "watch")

    totals_df = spark.read.parquet((folder / "totals" / "table").path)
    assert_rows_equal(
        totals_df.select("market", "order_count", "flagged_count"), [("Europe", 3, 3)]
    )
    assert_rows_equal(
        RiskAlertMonitor(folder / "watch").alerts.read().select("shipping_mode"),
        [("First Class",)],
    )


def test_serve_raises_when_model_is_missing(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(
            "serve",
            **{
                name: tmp_path / name
                for name in ("source", "model", "predictions", "statistics", "state")
            },
        )


def test_each_export_is_parsed_by_its_own_header_and_scored_once(
    spark, run, tables, folder, tmp_path
):
    inputs = {
        "exports": tmp_path / "inbox",
        "replies": tables["geocode_responses"],
        "model": tables["forest_trees"],
    }
    for item_id, reorder in ((1, list), (2, reversed)):
        header = ",".join(reorder(CSV_HEADER.split(",")))
        record = dict(reorder(make_order_item(item_id).items()))
        write_file(
            tmp_path / "inbox" / f"{item_id}.csv",
            [header, csv_line(record), "too,short"],
        )
        run("serve-exports", "--once", **inputs, output=tmp_path / "out")
    scores_df = spark.read.parquet((folder / "out" / "scores").path).select(
        "file_name", "order_item_id", "distance_known"
    )
    assert_rows_equal(scores_df, [("1.csv", 1, False), ("2.csv", 2, False)])
    assert spark.read.parquet((folder / "out" / "quarantine").path).count() == 2


def test_geocode_retries_only_unresolved_destinations(
    spark, run, tables, awkward_dir, tmp_path, monkeypatch
):
    success_body = make_geocode_response_body([2.35, 48.85])
    monkeypatch.setenv(
        "LATECAST_GEOCODER_URL", "https://geocoder.invalid/?text={location}"
    )
    for geocoder in (
        lambda location: (
            (None, None) if location.startswith("Hot") else (200, success_body)
        ),
        lambda location: (200, success_body),
    ):
        with mock.patch("latecast.commands.http_geocoder", return_value=geocoder):
            run("geocode", orders=tables["order_items"], replies=tmp_path / "replies")
    responses_df = spark.read.parquet(str(tmp_path / "replies")).dropDuplicates(
        ["response_id"]
    )
    sql = f"SELECT location_str, 1 + (location_str LIKE 'Hot%')::BIGINT AS count FROM ({geocoding_sql.DESTINATIONS})"
    assert_matches_sql(responses_df.groupBy("location_str").count(), sql, awkward_dir)


def test_history_jobs_publish_one_row_per_item(
    spark, run, history, tables, folder, tmp_path
):
    run("coordinates", **history, output=tmp_path / "coordinates")
    run("features", **history, output=tmp_path / "features")
    run("score", **history, model=tables["forest_trees"], output=tmp_path / "scores")
    published_dfs = [
        read_csv(spark, ((folder / "coordinates").current() / "locations").path),
        spark.read.parquet(((folder / "features").current() / "features").path),
        spark.read.parquet((folder / "scores").current().path),
    ]
    assert {df.count() for df in published_dfs} == {
        spark.read.parquet(str(history["orders"])).count()
    }


def test_profile_writes_all_reports(run, tables, folder):
    run("profile", orders=tables["order_items"], output=folder.path)
    report_names = (folder.current() / "reports").names()
    assert len(report_names) == 8 and all(
        read_report(folder.current(), name).count() for name in report_names
    )


def test_rehearse_writes_dashboard_and_health_report(run, history, tables, folder):
    run("rehearse", **history, model=tables["forest_trees"], output=folder.path)
    assert (
        read_report((folder / "dashboard").current(), "headline").first().total_orders
        > 0
    )
    assert_rows_equal(read_report(folder, "health").select("overall"), [("ok",)] * 2)


def test_archive_and_backfill_are_idempotent(
    spark, run, tables, awkward_dir, folder, tmp_path
):
    for _ in range(2):
        run(
            "archive", predictions=tables["prediction_log"], output=tmp_path / "archive"
        )
        run(
            "backfill",
            lines=tables["order_event_lines"],
            model=tables["forest_trees"],
            output=tmp_path / "rebuilt",
        )
    archive_count_df = spark.read.parquet(
        (folder / "archive").current().path
    ).selectExpr("count(*) AS n")
    assert_matches_sql(
        archive_count_df, "SELECT count(*) AS n FROM prediction_log", awkward_dir
    )
    backfilled_df = spark.read.json((folder / "rebuilt").current().path).select(
        "order_count"
    )
    assert_matches_sql(
        backfilled_df,
        f"SELECT order_count FROM ({monitoring_sql.REBUILT_STATS})",
        awkward_dir,
    )


def test_query_command_writes_named_query_result(spark, run, awkward_dir, folder):
    run(
        "query",
        name="scoring.request_rule_violations",
        data_dir=awkward_dir,
        output=folder.path,
    )
    assert_matches_sql(
        spark.read.parquet(folder.current().path),
        scoring_sql.RULE_VIOLATIONS,
        awkward_dir,
    )
