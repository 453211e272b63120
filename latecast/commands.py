"""Job entry points for a shell or scheduler. Each command takes its input and output locations.

Secrets are read from environment variables to keep them out of process lists and job logs.
"""

import os
from dataclasses import replace
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from latecast.jobs.geocoding import export_coordinates, geocode_backlog
from latecast.jobs.ingest import ingest_files, load_orders, merge_exports
from latecast.jobs.monitoring import (
    Compactor,
    archive_predictions,
    changed_days,
    check_health,
    refresh_dashboard,
    roll_up_statistics,
)
from latecast.jobs.profiling import profile_orders
from latecast.jobs.rehearsal import replay_orders
from latecast.jobs.scoring import (
    answer_requests,
    backfill_statistics,
    publish_pipeline_model,
    score_history,
)
from latecast.jobs.training import train_model, write_feature_table
from latecast.model.risk_model import load_model
from latecast.model.what_if import explain_requests
from latecast.operators.events import parse_valid_events
from latecast.operators.geocoding import build_gazetteer
from latecast.operators.joins import LookupTable
from latecast.operators.order_records import parse_exports
from latecast.operators.statistics import DASHBOARD_DOCUMENTS
from latecast.schemas import (
    GEOCODE_RESPONSES,
    ORDER_EVENT_LINES,
    PREDICTION_LOG,
    PREDICTION_HEADERS,
    SCORING_REQUESTS,
)
from latecast.sources.database import Database, DatabaseLog
from latecast.sources.documents import StatsCollection, stats_stream
from latecast.sources.folders import Folder
from latecast.sources.geocoder import http_geocoder
from latecast.sources.lines import (
    read_file_stream,
    is_socket,
    read_line_stream,
    assign_line_ids,
    read_lines,
)
from latecast.sources.logs import FileBatchLog, Log
from latecast.sources.tables import publish_table, read_parquet, read_report
from latecast.sources.timed_log import TimedLog
from latecast.streaming.alerts import RiskAlertMonitor
from latecast.streaming.deliveries import build_delivery_scoring_job
from latecast.streaming.gazetteer import create_gazetteer_job, load_gazetteer
from latecast.streaming.runner import DEFAULT_TRIGGER_INTERVAL, StreamJob
from latecast.streaming.running import aggregate_market_totals, create_upsert_job
from latecast.streaming.scoring import ScoringSinks, quarantine_log, scoring_job

_PREDICTIONS_TABLE = "predictions"
_STATISTICS_COLLECTION = "statistics"


def ingest(
    spark: SparkSession, exports: str, output: str, encoding: str | None = None
) -> None:
    """Load CSV exports into a typed order table and quarantine invalid lines."""
    ingest_files(Folder(spark, exports), Folder(spark, output), encoding)


def merge(
    spark: SparkSession,
    orders: str,
    exports: str,
    output: str,
    encoding: str | None = None,
) -> None:
    """Upsert new and corrected items from CSV exports into the order history.

    The first merge starts from --orders. Later merges start from the history under --output.
    """
    parsed_df = parse_exports(read_lines(spark, exports, encoding=encoding))
    merge_exports(
        load_orders(Folder(spark, orders), encoding), parsed_df, Folder(spark, output)
    )


def profile(
    spark: SparkSession, orders: str, output: str, encoding: str | None = None
) -> None:
    """Profile the order table: missing values, duplicate columns, correlations, outliers and distributions."""
    profile_orders(load_orders(Folder(spark, orders), encoding), Folder(spark, output))


def geocode(
    spark: SparkSession, orders: str, replies: str, encoding: str | None = None
) -> None:
    """Geocode all unresolved destinations and append the responses to --replies.

    Set LATECAST_GEOCODER_URL to the service URL, including the API key and a {location} placeholder for the query.
    """
    geocoder = http_geocoder(os.environ["LATECAST_GEOCODER_URL"])
    response_log = FileBatchLog(Folder(spark, replies), GEOCODE_RESPONSES)
    geocode_backlog(
        load_orders(Folder(spark, orders), encoding),
        response_log.read(),
        geocoder,
        response_log,
    )


def gazetteer(
    spark: SparkSession,
    replies: str,
    output: str,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Maintain a table of the latest coordinates per destination, which other jobs can use instead of raw responses."""
    response_stream = spark.readStream.schema(GEOCODE_RESPONSES).parquet(
        replies, recursiveFileLookup=True
    )
    job, _ = create_gazetteer_job(response_stream, Folder(spark, output))
    _run_job(job, interval, once)


def coordinates(
    spark: SparkSession,
    orders: str,
    replies: str,
    output: str,
    encoding: str | None = None,
) -> None:
    """Export the destination coordinates of every order item as CSV."""
    export_coordinates(
        *_load_orders_and_gazetteer(spark, orders, replies, encoding),
        Folder(spark, output),
    )
    read_report(Folder(spark, output).current(), "coverage").show()


def features(
    spark: SparkSession,
    orders: str,
    replies: str,
    output: str,
    encoding: str | None = None,
) -> None:
    """Write the five model features and the label for every order item."""
    write_feature_table(
        *_load_orders_and_gazetteer(spark, orders, replies, encoding),
        Folder(spark, output),
    )


def train(
    spark: SparkSession,
    orders: str,
    replies: str,
    model: str,
    encoding: str | None = None,
) -> None:
    """Tune, evaluate and save a late-delivery model, along with reports on its training data."""
    train_model(
        *_load_orders_and_gazetteer(spark, orders, replies, encoding),
        Folder(spark, model),
    )
    read_report(Folder(spark, model).current(), "tuned_forest").show(vertical=True)


def score(
    spark: SparkSession,
    orders: str,
    replies: str,
    model: str,
    output: str,
    encoding: str | None = None,
) -> None:
    """Write the risk score and prediction for every item in the order history."""
    risk_model = load_model(spark, model)
    score_history(
        *_load_orders_and_gazetteer(spark, orders, replies, encoding),
        risk_model,
        Folder(spark, output),
    )


def what_if(spark: SparkSession, requests: str, model: str, output: str) -> None:
    """Publish a prediction and confidence for each what-if request, or its validation error."""
    publish_table(answer_requests(spark, requests, model), Folder(spark, output))


def explain(spark: SparkSession, requests: str, model: str, output: str) -> None:
    """Attribute the risk score of each valid what-if request to the five model features."""
    risk_model = load_model(spark, model)
    requests_df = read_parquet(Folder(spark, requests), SCORING_REQUESTS)
    publish_table(explain_requests(requests_df, risk_model), Folder(spark, output))


def export_model(spark: SparkSession, model: str, output: str) -> None:
    """Publish a saved model as a Spark ML pipeline, which other applications can load without this package."""
    publish_pipeline_model(spark, model, output)


def serve(
    spark: SparkSession,
    source: str,
    model: str,
    predictions: str,
    statistics: str,
    state: str,
    table: str = _PREDICTIONS_TABLE,
    collection: str = _STATISTICS_COLLECTION,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    once: bool = False,
    compacting: bool = False,
) -> None:
    """Score the order event stream, logging predictions and per-mode statistics for each micro-batch.

    Database credentials are read from LATECAST_DB_USER and LATECAST_DB_PASSWORD, and the JDBC driver class
    from LATECAST_DB_CLASS.
    """
    risk_model = load_model(spark, model)
    line_stream = read_line_stream(spark, source)
    state_dir = Folder(spark, state)
    sinks = ScoringSinks(
        _open_prediction_log(spark, predictions, table),
        StatsCollection(spark, statistics, collection),
        quarantine_log(state_dir, line_stream.schema),
    )
    job = scoring_job(
        line_stream,
        risk_model,
        sinks,
        state_dir / "checkpoint",
        resumable=not is_socket(source),
    )
    compact_logs = Compactor(
        [sinks.predictions, sinks.statistics] if compacting else []
    )

    def run_maintenance() -> None:
        job.upkeep()
        compact_logs()

    _run_job(replace(job, upkeep=run_maintenance), interval, once)


def serve_exports(
    spark: SparkSession,
    exports: str,
    replies: str,
    model: str,
    output: str,
    encoding: str | None = None,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Score order items from CSV exports as they arrive in a directory, processing each file once."""
    risk_model = load_model(spark, model)
    line_stream = read_file_stream(spark, exports, encoding)
    job, _ = build_delivery_scoring_job(
        line_stream,
        _load_gazetteer(spark, replies),
        risk_model,
        Folder(spark, output),
        parse=lambda batch_df: parse_exports(assign_line_ids(batch_df)),
    )
    _run_job(job, interval, once)


def totals(
    spark: SparkSession,
    events: str,
    model: str,
    output: str,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Maintain running totals of orders and sales at risk by market and shipping mode."""
    scored_stream = load_model(spark, model).score(
        parse_valid_events(read_line_stream(spark, events))
    )
    job, totals_table = create_upsert_job(
        aggregate_market_totals(scored_stream),
        ["market", "shipping_mode"],
        Folder(spark, output),
    )
    _run_job(job, interval, once)
    totals_table.read().show()


def alerts(
    spark: SparkSession,
    statistics: str,
    output: str,
    collection: str = _STATISTICS_COLLECTION,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Monitor file-based statistics and log an alert when a shipping mode is high-risk for three consecutive batches."""
    document_stream = stats_stream(Folder(spark, statistics) / collection)
    _run_job(
        RiskAlertMonitor(Folder(spark, output)).job(document_stream), interval, once
    )


def dashboard(
    spark: SparkSession,
    statistics: str,
    output: str,
    collection: str = _STATISTICS_COLLECTION,
) -> None:
    """Publish dashboard KPIs and chart data from the latest statistics."""
    latest_stats_df = StatsCollection(spark, statistics, collection).newest(
        DASHBOARD_DOCUMENTS
    )
    refresh_dashboard(latest_stats_df, Folder(spark, output)).show(truncate=False)


def health(
    spark: SparkSession,
    predictions: str,
    statistics: str,
    table: str = _PREDICTIONS_TABLE,
    collection: str = _STATISTICS_COLLECTION,
) -> int:
    """Check that the prediction and statistics logs are readable and non-empty. Exit with 0 only if both are."""
    logs = _open_prediction_log(spark, predictions, table), StatsCollection(
        spark, statistics, collection
    )
    health_df = check_health(spark, *logs)
    health_df.show(truncate=False)
    return 0 if health_df.where("NOT healthy").isEmpty() else 1


def compact(
    spark: SparkSession,
    statistics: str,
    predictions: str | None = None,
    collection: str = _STATISTICS_COLLECTION,
) -> None:
    """Compact small files in file-based logs into a few files per hour, without stopping the streaming job."""
    logs = [StatsCollection(spark, statistics, collection)]
    Compactor(
        [*logs, _open_prediction_log(spark, predictions, _PREDICTIONS_TABLE)]
        if predictions
        else logs
    )()


def archive(
    spark: SparkSession, predictions: str, output: str, table: str = _PREDICTIONS_TABLE
) -> None:
    """Copy the prediction log to a date-partitioned archive, processing only the days that changed."""
    with changed_days(
        _open_prediction_log(spark, predictions, table), Folder(spark, output)
    ) as predictions_df:
        archive_predictions(predictions_df, Folder(spark, output))


def roll_up(
    spark: SparkSession,
    statistics: str,
    output: str,
    collection: str = _STATISTICS_COLLECTION,
) -> None:
    """Aggregate per-batch statistics into an hourly history, processing only the days that changed."""
    with changed_days(
        StatsCollection(spark, statistics, collection), Folder(spark, output)
    ) as stats_df:
        roll_up_statistics(stats_df, Folder(spark, output))


def backfill(spark: SparkSession, lines: str, model: str, output: str) -> None:
    """Rebuild per-batch statistics from stored event lines after an outage or model change."""
    lines_df = read_parquet(Folder(spark, lines), ORDER_EVENT_LINES)
    backfill_statistics(lines_df, load_model(spark, model), Folder(spark, output))


def rehearse(
    spark: SparkSession,
    orders: str,
    replies: str,
    model: str,
    output: str,
    encoding: str | None = None,
) -> None:
    """Replay the order history through the streaming job, dashboard and health check in a new directory."""
    risk_model = load_model(spark, model)
    replay_orders(
        *_load_orders_and_gazetteer(spark, orders, replies, encoding),
        risk_model,
        Folder(spark, output),
    ).show()


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a directory of Parquet tables, then show the first rows or write the full result."""
    result_df = resolve_name(f"latecast.plans.{name}")(spark, data_dir)
    if output is None:
        result_df.show(truncate=False)
    else:
        publish_table(result_df, Folder(spark, output))


COMMANDS = (
    ingest,
    merge,
    profile,
    geocode,
    gazetteer,
    coordinates,
    features,
    train,
    score,
    what_if,
    explain,
    export_model,
    serve,
    serve_exports,
    totals,
    alerts,
    dashboard,
    health,
    compact,
    archive,
    roll_up,
    backfill,
    rehearse,
    query,
)


def _load_orders_and_gazetteer(
    spark: SparkSession, orders: str, replies: str, encoding: str | None
) -> tuple[DataFrame, LookupTable]:
    return load_orders(Folder(spark, orders), encoding), _load_gazetteer(spark, replies)


def _load_gazetteer(spark: SparkSession, path: str) -> LookupTable:
    saved_gazetteer = load_gazetteer(Folder(spark, path))
    return saved_gazetteer or build_gazetteer(
        spark.read.schema(GEOCODE_RESPONSES).parquet(path, recursiveFileLookup=True)
    )


def _open_prediction_log(spark: SparkSession, uri: str, table: str) -> Log:
    if not uri.startswith("jdbc:"):
        return TimedLog(Folder(spark, uri), PREDICTION_LOG, "event_time")
    user, password, driver_class = (
        os.environ.get(f"LATECAST_DB_{name}") for name in ("USER", "PASSWORD", "CLASS")
    )
    return DatabaseLog(
        spark,
        Database(uri, user, password, driver_class),
        table,
        PREDICTION_LOG,
        PREDICTION_HEADERS,
    )


def _run_job(job: StreamJob, interval: str, once: bool) -> None:
    if once:
        job.catch_up()
    else:
        job.run_forever(interval)
