"""Timestamp parsing and arithmetic. All functions use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Spark's parsers are lenient about padding and partial timestamps, so validate the exact format first.
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_ORDER_DATE = r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d\z"


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fractional digits. Returns null for invalid timestamps."""
    return F.when(
        text.rlike(_ISO_TIME), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_order_date(text: Column) -> Column:
    """Parse ``M/d/yyyy H:mm``. Returns null for invalid timestamps."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("M/d/yyyy H:mmX"))
    return F.when(text.rlike(_ORDER_DATE), parsed)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``period_micros`` microseconds."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_time_of_day(timestamp: Column) -> Column:
    """Format the UTC time of day as ``HH:mm:ss``, truncating fractional seconds."""
    seconds = F.pmod(F.unix_seconds(timestamp), F.lit(DAY // SECOND))
    formatted = F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )
    return F.when(timestamp.isNotNull(), formatted)
