"""Parse and serialize order events in JSON Lines format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.numbers import finite_or_null
from latecast.functions.text import quoted
from latecast.functions.times import parse_event_time, parse_order_date
from latecast.operators.rows import add_column_evaluated_once, parse_json_object

# Event fields as (column name, JSON key, expected type of the JSON value).
EVENT_FIELDS = (
    ("event_time", "timestamp", "string"),
    ("days_scheduled", "Days for shipment (scheduled)", "int"),
    ("category_id", "Category Id", "int"),
    ("quantity", "Order Item Quantity", "int"),
    ("shipping_mode", "Shipping Mode", "string"),
    ("distance", "distance", "double"),
    ("market", "Market", "string"),
    ("sales", "Sales", "double"),
)
EVENT_COLUMNS = tuple(name for name, _, _ in EVENT_FIELDS)
REQUIRED_FOR_SCORING = (
    "event_time",
    "days_scheduled",
    "category_id",
    "quantity",
    "distance",
)

_UTC_NO_OFFSET_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed event columns, adding a rejection ``reason`` if the event can't be scored.

    A missing or invalid value nulls only its own column. The reason is ``bad_json`` if the line is not a single
    complete JSON object; otherwise it is the name of the first null column in `REQUIRED_FOR_SCORING`.
    """
    json_schema = ", ".join(
        f"{quoted(key)} {json_type}" for _, key, json_type in EVENT_FIELDS
    )
    parsed = parse_json_object(lines, "_json", "line_text", json_schema)
    payload = F.col("_json")
    values = {name: payload[key] for name, key, _ in EVENT_FIELDS}
    values["event_time"] = parse_event_time(values["event_time"])
    values |= {name: finite_or_null(values[name]) for name in ("distance", "sales")}
    event = F.when(
        payload.isNotNull(),
        F.struct(*(value.alias(name) for name, value in values.items())),
    )
    null_checks = " ".join(
        f"WHEN _event.{name} IS NULL THEN '{name}'" for name in REQUIRED_FOR_SCORING
    )
    return add_column_evaluated_once(parsed, "_event", event).selectExpr(
        *map(quoted, lines.columns),
        "_event.*",
        f"CASE WHEN _event IS NULL THEN 'bad_json' {null_checks} END AS reason",
    )


def parse_valid_events(lines: DataFrame) -> DataFrame:
    """Parse events and return only those that are valid for scoring."""
    return parse_events(lines).where("reason IS NULL").drop("reason")


def encode_events(orders: DataFrame) -> DataFrame:
    """Serialize each order item as a JSON event in ``line_text``. Requires a ``distance`` column."""
    values = {name: F.col(name) for name in EVENT_COLUMNS}
    values["event_time"] = parse_order_date(F.col("order_date"))
    values["sales"] = finite_or_null(values["sales"])
    event = F.struct(*(values[name].alias(key) for name, key, _ in EVENT_FIELDS))
    return orders.withColumn("line_text", F.to_json(event, _UTC_NO_OFFSET_OPTIONS))
