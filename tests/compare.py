"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from latecast.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_arrow_table(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow with timezone-naive UTC timestamps, regardless of the local time zone."""
    table = df.toArrow()
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = to_arrow_table(result) if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    return (
        to_arrow_table(result) if isinstance(result, DataFrame) else result
    ).to_pandas()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle, in descending order."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return sorted(counts, reverse=True)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = to_arrow_table(df)
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, collect_rows(expected))


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-13) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error doesn't change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]
