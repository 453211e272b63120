"""Queries for ingesting and serializing orders: CSV exports and JSON events."""

from pyspark.sql import DataFrame, SparkSession

from latecast.jobs.ingest import ingest_exports, merge_exports
from latecast.operators.events import EVENT_COLUMNS, encode_events, parse_events
from latecast.operators.order_records import (
    infer_column_types,
    parse_order_lines,
    get_rejected_lines,
)
from latecast.plans.inputs import (
    read_event_lines,
    read_export_lines,
    load_geocoded_orders,
    read_orders,
    read_table,
)
from latecast.sources.folders import new_scratch_folder
from latecast.sources.lines import restore_files, write_lines
from latecast.sources.tables import materialize_as_parquet


def order_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore CSV files from the archived export lines and load them into a typed order table."""
    folder = new_scratch_folder(spark, "ingest")
    lines_df = restore_files(
        read_table(spark, data_dir, "order_csv_lines"), (folder / "exports").path
    )
    return ingest_exports(parse_order_lines(lines_df), folder / "orders")


def order_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected CSV lines with their rejection reasons."""
    rejected_df = get_rejected_lines(
        parse_order_lines(read_export_lines(spark, data_dir))
    )
    return rejected_df.select("line_id", "file_name", "reason", "column_name")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each CSV export column from all of its values."""
    return infer_column_types(read_export_lines(spark, data_dir))


def order_items_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into the order history and return each item with its change type."""
    parsed_df = parse_order_lines(read_export_lines(spark, data_dir))
    history_df = merge_exports(
        read_orders(spark, data_dir), parsed_df, new_scratch_folder(spark, "history")
    )
    return history_df.select(
        "order_item_id",
        "order_status",
        "delivery_status",
        "days_real",
        "late_delivery_risk",
        "sales",
        "change_kind",
        "file_name",
    )


def order_events_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored event line into typed columns, with nulls for missing or invalid fields."""
    return parse_events(read_event_lines(spark, data_dir)).select(
        "line_id", *EVENT_COLUMNS
    )


def order_events_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order history as event lines and return each line with the fields the streaming job parses."""
    encoded_df = encode_events(load_geocoded_orders(spark, data_dir, spread=True))
    lines_df = materialize_as_parquet(
        encoded_df.select("order_item_id", "line_text"), "encoded-orders"
    )
    write_lines(lines_df, new_scratch_folder(spark, "events").path)
    return parse_events(lines_df).drop("reason")
