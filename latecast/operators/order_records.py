"""Strict line-level parsing of CSV order exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.numbers import is_finite
from latecast.functions.text import (
    CSV_FIELD_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    csv_fields,
)
from latecast.operators.joins import LookupTable
from latecast.operators.ordering import get_first_per_key
from latecast.operators.rows import create_literal_df, add_column_evaluated_once
from latecast.schemas import BIGINT, DOUBLE, INT, ORDER_FIELDS, ORDER_ITEMS, STRING

# Fast-path patterns for values guaranteed valid for each type, such as empty fields and numbers too short to overflow.
_PLAIN_FIELD_PATTERNS = {
    INT: r"(?:-?\d{1,9}+)?+",
    BIGINT: r"(?:-?\d{1,18}+)?+",
    DOUBLE: r"(?:-?\d{1,99}+(?:\.\d*+)?+)?+",
    STRING: f"(?>{CSV_FIELD_PATTERN})",
}

# ``from_csv`` treats U+FFFF as a line separator, so it is replaced with a placeholder token during parsing.
_CSV_LINE_END = "\uffff"
_LINE_END_TOKEN = "{U+FFFF/7c1d9e52a4b84f60}"

# From narrowest to widest.
_INFERABLE_TYPES = ("int", "bigint", "double", "string")
_AS_INT, _AS_BIGINT, _AS_DOUBLE, _AS_TEXT = range(len(_INFERABLE_TYPES))


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse whole files with `parse_order_lines`, using each file's header to determine its field order.

    The header is the first non-empty line of a ``file_path`` by ``line_id``. It may use titles or column names in any
    order, but must list every field exactly once. Otherwise, all the file's lines get the ``reason`` ``bad_header``.
    """
    with_headers = LookupTable(_parse_file_headers(lines), "file_path").attach_to(lines)
    records = with_headers.where(
        "line_text != '' AND NOT line_text <=> _header"
    ).withColumn("_delivered", F.col("line_text"))
    reordered_text = F.transform(
        F.array(csv_fields(F.col("line_text"), unquote=False)), _reorder_fields
    )[0]
    normalized_text = (
        F.when(F.isnull("_header"), "unreadable")
        .when(
            F.col("_places") == ",".join(map(str, range(len(ORDER_FIELDS)))),
            F.col("line_text"),
        )
        .otherwise(F.coalesce(reordered_text, "line_text"))
    )
    parsed = parse_order_lines(
        add_column_evaluated_once(records, "line_text", normalized_text)
    )
    overrides = {
        "line_text": F.col("_delivered"),
        "reason": F.expr("IF(_header IS NULL, 'bad_header', reason)"),
    }
    return parsed.withColumns(overrides).drop("_header", "_places", "_delivered")


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` in schema field order into typed order columns, skipping headers and empty lines.

    Invalid lines get nulls and a ``reason``: ``bad_shape`` for an unclosed quote or wrong field count,
    ``missing_id``, or ``bad_value`` along with the ``column_name`` of the first invalid field.

    Spark's CSV parser is too permissive for validation. A fast-path regex accepts nearly all lines, the
    rest are validated field by field, and only valid lines reach the parser.
    """
    text = F.col("line_text")
    is_fast_path = text.rlike(_plain_record_pattern())
    validation_result = F.transform(F.array(csv_fields(text)), _validate_fields)[0]
    validated = add_column_evaluated_once(
        _filter_data_lines(lines), "_fault", F.when(~is_fast_path, validation_result)
    )

    valid_text = F.when(
        F.col("_fault.reason").isNull(),
        F.replace(text, F.lit(_CSV_LINE_END), F.lit(_LINE_END_TOKEN)),
    )
    schema = ", ".join(
        f"{field.name} {field.data_type.simpleString()}" for field in ORDER_FIELDS
    )
    field_exprs = (
        (
            f"replace(_record.{name}, '{_LINE_END_TOKEN}', '{_CSV_LINE_END}') AS {name}"
            if data_type == STRING
            else f"_record.{name}"
        )
        for name, data_type, _ in ORDER_FIELDS
    )
    parsed = validated.withColumn(
        "_record", F.from_csv(valid_text, schema, {"escape": '"'})
    )
    return parsed.selectExpr(*lines.columns, "_fault.*", *field_exprs)


def get_accepted_records(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid order records from the output of `parse_order_lines`."""
    return parsed.where("reason IS NULL").select(*ORDER_ITEMS.names, *extra_columns)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines from the output of `parse_order_lines`, with their validation errors."""
    return parsed.where("reason IS NOT NULL").drop(*ORDER_ITEMS.names)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each field, and count its non-numeric values.

    Uses every line with the expected field count. Fields with no values default to string.
    """
    tokenized = add_column_evaluated_once(
        _filter_data_lines(lines), "fields", csv_fields(F.col("line_text"))
    )
    records = tokenized.where(F.array_size("fields") == len(ORDER_FIELDS))
    values = records.select(F.posexplode("fields").alias("position", "value")).where(
        "value != ''"
    )
    type_index = F.expr(
        f"""CASE WHEN NOT value RLIKE r'{DECIMAL_PATTERN}' THEN {_AS_TEXT}
                 WHEN NOT value RLIKE r'{INTEGER_PATTERN}' THEN {_AS_DOUBLE}
                 WHEN try_cast(value AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {_AS_INT}
                 WHEN try_cast(value AS bigint) IS NOT NULL THEN {_AS_BIGINT}
                 ELSE {_AS_DOUBLE} END"""
    )
    column_stats = (
        values.select(
            F.expr("position + 1").alias("column_no"), type_index.alias("type_no")
        )
        .groupBy("column_no")
        .agg(
            F.max("type_no").alias("type_no"),
            F.count("*").alias("filled_count"),
            F.count_if(F.col("type_no") == _AS_TEXT).alias("non_numeric_count"),
        )
    )
    numbered_names = [
        (column_no, field.name) for column_no, field in enumerate(ORDER_FIELDS, start=1)
    ]
    columns = create_literal_df(
        lines.sparkSession, numbered_names, "column_no int, column_name string"
    )
    inferred_type = F.get(_texts(_INFERABLE_TYPES), F.col("type_no"))
    return (
        columns.join(column_stats, "column_no", "left")
        .fillna({"type_no": _AS_TEXT, "filled_count": 0, "non_numeric_count": 0})
        .select(
            "column_no",
            "column_name",
            inferred_type.alias("inferred_type"),
            "filled_count",
            "non_numeric_count",
        )
    )


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with a valid ``_header``, with each schema field's header position in ``_places``."""
    # Headers never contain digits, so null out lines that do to avoid sorting the record text.
    header = F.when(~F.col("line_text").rlike(r"\d"), F.col("line_text")).alias(
        "_header"
    )
    non_empty_lines = lines.where("line_text != ''").select(
        "file_path", "line_id", header
    )
    first_lines = get_first_per_key(non_empty_lines, ["file_path"], ["line_id"])
    labels = F.transform(
        F.split(F.lower("_header"), ","), lambda label: F.btrim(label, F.lit('" '))
    )
    positions = F.zip_with(
        _texts(ORDER_ITEMS.names),
        _texts([field.title.lower() for field in ORDER_FIELDS]),
        lambda name, title: F.greatest(
            F.array_position("labels", name), F.array_position("labels", title)
        )
        - 1,
    )
    headers = first_lines.withColumn("labels", labels).withColumn("places", positions)
    valid_headers = headers.where(
        (F.array_size("labels") == len(ORDER_FIELDS)) & (F.array_min("places") >= 0)
    )
    return valid_headers.selectExpr(
        "file_path",
        "_header",
        "array_join(CAST(places AS array<string>), ',') AS _places",
    )


def _reorder_fields(fields: Column) -> Column:
    reordered = F.transform(
        F.split("_places", ","), lambda position: F.get(fields, position.cast("int"))
    )
    return F.when(
        F.array_size(fields) == len(ORDER_FIELDS), F.array_join(reordered, ",")
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    return lines.where((text != "") & ~text.startswith(f"{ORDER_FIELDS[0].title},"))


def _plain_record_pattern() -> str:
    patterns = (
        (
            r"\d{1,18}+"
            if f.name == "order_item_id"
            else _PLAIN_FIELD_PATTERNS[f.data_type]
        )
        for f in ORDER_FIELDS
    )
    return rf"\A{','.join(patterns)}\z"


def _validate_fields(fields: Column) -> Column:
    """Validate a line's fields and return a struct of ``reason`` and ``column_name``, both null if it is valid."""
    names = [field.name for field in ORDER_FIELDS]
    types = [field.data_type.simpleString() for field in ORDER_FIELDS]
    first_invalid_pos = F.array_position(
        F.zip_with(fields, _texts(types), _matches_type), False
    ).cast("int")
    record_error = F.when(
        ~F.array_size(fields).eqNullSafe(len(ORDER_FIELDS)), "bad_shape"
    ).when(F.get(fields, names.index("order_item_id")) == "", "missing_id")
    return F.struct(
        record_error.when(first_invalid_pos > 0, "bad_value").alias("reason"),
        F.when(
            record_error.isNull(), F.get(_texts(names), first_invalid_pos - 1)
        ).alias("column_name"),
    )


def _texts(values: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(map(repr, values))})")


def _matches_type(field: Column, type_name: Column) -> Column:
    """Check whether a field is empty, is string-typed, or has a valid format and range for its numeric type."""
    in_range = (
        F.when(type_name == "int", field.try_cast("int"))
        .otherwise(field.try_cast("bigint"))
        .isNotNull()
    )
    return (
        F.when((type_name == "string") | (field == ""), True)
        .when(
            type_name == "double",
            field.rlike(DECIMAL_PATTERN) & is_finite(field.try_cast("double")),
        )
        .otherwise(field.rlike(INTEGER_PATTERN) & in_range)
    )
