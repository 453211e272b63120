"""Single-pass, overflow-safe Pearson correlation between DataFrame columns.

Each partition is aggregated to one row of moments per column pair, and these partial aggregates are merged in the
same way.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.executors import ship_package
from latecast.functions.numbers import clamp
from latecast.functions.text import quoted
from latecast.operators.rows import create_literal_df


class _Moments(NamedTuple):
    """Counts, means, standard deviations and correlations for groups of (x, y) pairs."""

    size: np.ndarray | float
    mean_x: np.ndarray | float
    mean_y: np.ndarray | float
    spread_x: np.ndarray | float = 0.0
    spread_y: np.ndarray | float = 0.0
    r: np.ndarray | float = 0.0


_MOMENTS_SCHEMA = ", ".join(
    ["a long", "b long", *(f"{name} double" for name in _Moments._fields)]
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, over the rows where both are finite.

    ``r`` is null where either column is constant on those rows.
    """
    ship_package(df.sparkSession)
    numeric_df = df.select(
        [
            F.col(quoted(name)).cast("double").alias(f"c{n}")
            for n, name in enumerate(columns)
        ]
    )
    upper_triangle_df = (
        numeric_df.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
        .groupBy("a", "b")
        .applyInArrow(_merge_partition_moments, _MOMENTS_SCHEMA)
    )
    pairs_df = create_literal_df(
        df.sparkSession,
        [
            (*sorted((a, b)), columns[a], columns[b])
            for a, b in product(range(len(columns)), repeat=2)
        ],
        "a long, b long, column_a string, column_b string",
    )
    r = F.when(F.expr("a = b"), 1.0).otherwise(clamp(F.col("r"), -1.0, 1.0))
    return pairs_df.join(upper_triangle_df, ["a", "b"], "left").select(
        "column_a",
        "column_b",
        F.expr("bigint(coalesce(size, 0))").alias("pair_count"),
        F.when(F.expr("spread_x > 0 AND spread_y > 0"), r).alias("r"),
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments_by_pair: dict[tuple[int, int], list[_Moments]] = {}
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        finite_mask = np.isfinite(values)
        for a, b in combinations_with_replacement(range(len(values)), 2):
            both_finite = finite_mask[a] & finite_mask[b]
            if pair_count := np.count_nonzero(both_finite):
                moments_by_pair.setdefault((a, b), []).append(
                    _pool(
                        _Moments(
                            np.ones(pair_count),
                            values[a][both_finite],
                            values[b][both_finite],
                        )
                    )
                )
    rows = [
        {"a": a, "b": b, **_pool(_Moments(*np.transpose(moments)))._asdict()}
        for (a, b), moments in moments_by_pair.items()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _merge_partition_moments(tasks: pa.Table) -> pa.Table:
    pooled = _pool(_Moments(*(tasks[name].to_numpy() for name in _Moments._fields)))
    return pa.Table.from_pylist(
        [{"a": tasks["a"][0].as_py(), "b": tasks["b"][0].as_py(), **pooled._asdict()}]
    )


def _pool(moments: _Moments) -> _Moments:
    """Merge per-group moments into overall moments. A single pair is treated as a group with zero variance."""
    weights = moments.size / moments.size.sum()
    mean_x, std_x, between_x, within_x = _standardise(
        weights, moments.mean_x, moments.spread_x
    )
    mean_y, std_y, between_y, within_y = _standardise(
        weights, moments.mean_y, moments.spread_y
    )
    r = (weights * (between_x * between_y + moments.r * within_x * within_y)).sum()
    return _Moments(moments.size.sum(), mean_x, mean_y, std_x, std_y, r)


def _standardise(
    weights: np.ndarray, means: np.ndarray, stds: np.ndarray | float
) -> tuple:
    """Return the overall mean and std, then each group's mean offset and std in units of the overall std."""
    scale = np.ldexp(0.5, np.frexp(max(np.abs(means).max(), np.max(stds)))[1])
    # Centring on the first mean gives exact zeros if all values are equal.
    offsets = means / scale - means[0] / scale
    stds = stds / scale
    shift = (weights * offsets).sum()
    offsets -= shift
    std = np.sqrt((weights * (offsets**2 + stds**2)).sum())
    return (
        (means[0] / scale + shift) * scale,
        std * scale,
        offsets / (std or 1),
        stds / (std or 1),
    )
