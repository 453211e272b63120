"""Column name quoting and strict patterns for parsing numbers and CSV records from string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?\d++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Matches one CSV field: quoted (inner quotes doubled), unquoted or empty. Possessive quantifiers keep matching linear.
CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'


def quoted(name: str) -> str:
    """Quote a column name with backticks so that spaces, dots and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def csv_fields(line: Column, unquote: bool = True) -> Column:
    """Split a CSV record into fields. Returns null if a quoted field is not closed at a field boundary."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(
        terminated_line, F.lit(rf"\G({CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{CSV_FIELD_PATTERN}),)*+\z"),
        F.transform(fields, _unquote) if unquote else fields,
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
