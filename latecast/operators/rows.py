"""Shared DataFrame helpers for the other operators."""

import secrets
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized on every run so that input data cannot spoof the sentinel.
_END_SENTINEL = f"_end_{secrets.token_hex(8)}"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side values, such as column names or model settings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed text, ensuring it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It can't
    inline generator output, so the expression is wrapped in a single-element ``explode``.
    """
    return df.withColumn(col_name, F.explode_outer(F.array(expr)))


def parse_json_object(
    df: DataFrame, col_name: str, json_col: Column | str, fields_ddl: str
) -> DataFrame:
    """Parse ``json_col`` into a struct column, which is null unless the input is exactly one complete JSON object.

    ``from_json`` stops at the end of the first object and ignores the rest. To detect trailing text, the
    input is wrapped in a two-element array whose second element must be the end sentinel.
    """
    wrapped = F.concat(F.lit("["), json_col, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = F.from_json(
        wrapped,
        f"array<struct<{fields_ddl}, {_END_SENTINEL} boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_object = (F.size(col_name) == 2) & F.get(col_name, 1)[_END_SENTINEL]
    return df.withColumn(col_name, parsed).withColumn(
        col_name, F.when(is_single_object, F.get(col_name, 0))
    )
