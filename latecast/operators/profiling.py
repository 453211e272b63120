"""Column-level data profiling. The number of scans is independent of the number of columns.

Numeric columns are unpivoted and grouped by position. Spark can use whole-stage codegen for that, whereas a
single row of several hundred aggregates falls back to interpreted execution.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from latecast.functions.numbers import finite_or_null, overflow_safe_aggregate
from latecast.functions.text import quoted
from latecast.operators.rows import create_literal_df

# A HyperLogLog sketch with 2^14 registers estimates a distinct count with a standard error of about 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 256
_SCREENING_ROWS = 500

_PROFILE_SCHEMA = """
column_no int, null_count bigint, value_count bigint, mean double, stddev double,
min_number double, max_number double, min_text string, max_text string
"""


def profile_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with its null and non-null counts, mean, standard deviation, min and max.

    NaN and empty strings count as non-null, but numeric statistics use only finite values. Non-numeric
    columns get their min and max as strings. Each column is read once.
    """
    numeric_cols, string_cols = {}, {}
    for column_no, field in enumerate(table.schema, start=1):
        type_group = (
            numeric_cols if isinstance(field.dataType, NumericType) else string_cols
        )
        type_group[column_no] = F.col(quoted(field.name))
    profiles = create_literal_df(table.sparkSession, [], _PROFILE_SCHEMA)
    for columns, profile_func in (
        (numeric_cols, _profile_numbers),
        (string_cols, _profile_strings),
    ):
        if columns:
            profiles = profiles.unionByName(
                profile_func(table, columns), allowMissingColumns=True
            )
    names = create_literal_df(
        table.sparkSession,
        enumerate(table.columns, start=1),
        "column_no int, column_name string",
    )
    named_profiles = names.join(profiles, "column_no", "left").fillna(
        0, ["null_count", "value_count"]
    )
    return named_profiles.select("column_name", *profiles.columns)


def estimate_column_cardinality(table: DataFrame) -> DataFrame:
    """Estimate each column's distinct count, with an exact check for whether the column is constant."""
    estimates = {
        table.columns[row.position]: row for row in _sketch_columns(table).collect()
    }
    # Two distinct hashes imply two distinct values, but a single hash could be a collision, so compare min and max.
    maybe_constant = [name for name, row in estimates.items() if row.estimate == 1]
    min_max_differ = [
        F.min(quoted(name)) < F.max(quoted(name)) for name in maybe_constant
    ]
    has_multiple_values = (
        dict(zip(maybe_constant, table.select(min_max_differ).first()))
        if maybe_constant
        else {}
    )
    column_stats = []
    for name in table.columns:
        _, value_count, estimate = estimates.get(name, (None, 0, 0))
        estimate = 2 if has_multiple_values.get(name) else min(estimate, value_count)
        column_stats.append((name, value_count, estimate, estimate <= 1))
    schema = "column_name string, value_count bigint, distinct_estimate bigint, is_constant boolean"
    return create_literal_df(table.sparkSession, column_stats, schema)


def find_identical_column_pairs(table: DataFrame) -> DataFrame:
    """Return the column pairs whose string values match on every row, using null-safe equality.

    A single mismatch rules out a pair, so a small sample prunes nearly all pairs. The remaining candidates
    are verified against the full table in a single scan that reads only their columns.
    """
    names = table.columns
    sample_rows = table.selectExpr(*(f"string({quoted(name)})" for name in names)).take(
        _SCREENING_ROWS
    )
    candidates = [
        (names[a], names[b])
        for a, b in combinations(range(len(names)), 2)
        if all(row[a] == row[b] for row in sample_rows)
    ]
    pairs = create_literal_df(
        table.sparkSession,
        [(pair_no, *pair) for pair_no, pair in enumerate(candidates)],
        "pair_no int, column_a string, column_b string",
    )
    if sample_rows and candidates:
        count_exprs = (
            F.count_if(~_equal_as_strings(table, a, b)) for a, b in candidates
        )
        mismatch_counts = table.select(
            _stack_columns(count_exprs).alias("pair_no", "differing")
        )
        pairs = pairs.join(
            mismatch_counts.where("differing = 0"), "pair_no", "left_semi"
        )
    return pairs.drop("pair_no")


def _stack_columns(values: Iterable[Column]) -> Column:
    """Unpivot columns of the same type into one (position, value) row per column."""
    return F.posexplode(F.array(*values))


def _profile_numbers(table: DataFrame, columns: Mapping[int, Column]) -> DataFrame:
    unpivoted = table.select(
        _stack_columns(c.cast("double") for c in columns.values()).alias(
            "position", "value"
        )
    )
    value = finite_or_null(F.col("value"))
    min_value = F.min(value)
    max_value = F.max(value)
    stddev = overflow_safe_aggregate(F.stddev, value)
    profiles = unpivoted.groupBy("position").agg(
        (F.count("*") - F.count("value")).alias("null_count"),
        F.count("value").alias("value_count"),
        overflow_safe_aggregate(F.avg, value).alias("mean"),
        # Floating-point error from merging moments across tasks can give a constant column a nonzero stddev.
        F.when(min_value == max_value, stddev * 0).otherwise(stddev).alias("stddev"),
        min_value.alias("min_number"),
        max_value.alias("max_number"),
    )
    return profiles.withColumn(
        "column_no", F.get(F.lit(list(columns)), "position")
    ).drop("position")


def _profile_strings(table: DataFrame, columns: Mapping[int, Column]) -> DataFrame:
    """Profile columns as strings, pre-aggregating per Arrow batch because Spark's sort-based string min/max is slow."""
    column_numbers = list(columns)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "column_no": pa.array(column_numbers, pa.int32()),
                    "nulls": [column.null_count for column in batch.columns],
                    "filled": [
                        len(column) - column.null_count for column in batch.columns
                    ],
                    "extremes": pa.array(
                        [pc.min_max(column) for column in batch.columns]
                    ),
                }
            )

    # Binary values sort in the same order as Spark strings and don't have to be valid UTF-8.
    binary_df = table.select(
        [
            c.cast("string").cast("binary").alias(f"c{column_no}")
            for column_no, c in columns.items()
        ]
    )
    schema = "column_no int, nulls long, filled long, extremes struct<min binary, max binary>"
    return (
        binary_df.mapInArrow(profile_batches, schema)
        .groupBy("column_no")
        .agg(
            F.sum("nulls").alias("null_count"),
            F.sum("filled").alias("value_count"),
            F.min("extremes.min").cast("string").alias("min_text"),
            F.max("extremes.max").cast("string").alias("max_text"),
        )
    )


def _sketch_columns(table: DataFrame) -> DataFrame:
    """Compute each column's ``value_count`` and HLL ``estimate``, hashing values to support all types and empty strings."""
    names = [quoted(name) for name in table.columns]
    hashes = table.selectExpr(
        [f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}" for name in names]
    )
    sketches = (
        f"struct(count({name}) AS filled, hll_sketch_agg({name}, {_SKETCH_BITS}) AS hll)"
        for name in names
    )
    # Merge the per-task sketches in two stages so that no single task has to read them all.
    return (
        hashes.groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(F.expr(f"array({', '.join(sketches)})").alias("sketches"))
        .select(F.posexplode("sketches").alias("position", "sketch"))
        .groupBy("position")
        .agg(
            F.sum("sketch.filled").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch.hll")).alias("estimate"),
        )
    )


def _equal_as_strings(table: DataFrame, name_a: str, name_b: str) -> Column:
    a = F.col(quoted(name_a))
    b = F.col(quoted(name_b))
    data_type = table.schema[name_a].dataType
    strings_equal = a.cast("string").eqNullSafe(b.cast("string"))
    if data_type != table.schema[name_b].dataType:
        return strings_equal
    # Equal values of one type have the same string form, so the expensive cast is only needed for 0.0 vs. -0.0.
    if isinstance(data_type, FloatType | DoubleType):
        return F.when(a == 0, strings_equal).otherwise(a.eqNullSafe(b))
    return a.eqNullSafe(b)
