"""Distribution statistics for numeric columns: quartiles, outliers, histograms and density curves.

Only finite values are included. Exact statistics are all derived from `value_counts`, which avoids skew: even a
value that makes up a third of a column is shuffled as one row per task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.numbers import is_finite, total, overflow_safe_aggregate
from latecast.functions.text import quoted
from latecast.operators.ordering import add_preceding_aggregates
from latecast.operators.rows import create_literal_df
from latecast.session import materialize

# Outliers lie more than this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

# Interpolated fences carry floating-point error, so a value within this tolerance of one is not an outlier.
_FENCE_TOLERANCE = 1e-9
_DENSITY_FLOOR = 1e-12


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences (``copies``) of each finite ``value`` per ``column_name`` and materialize the result."""
    counts_df = (
        _unpivot_finite_values(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
    )
    return materialize(counts_df)


def compute_exact_quartiles(counts_df: DataFrame) -> DataFrame:
    """Compute each column's count, min, max, linearly interpolated quartiles and IQR fences from `value_counts`."""
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("copies").alias("value_count")
    )
    ranked_df = add_preceding_aggregates(
        counts_df, ["value"], {"smaller": (F.sum, "copies")}, ["column_name"]
    )
    quartiles_df = (
        _join_column_stats(ranked_df.fillna(0, "smaller"), totals_df)
        .groupBy("column_name", "value_count")
        .agg(
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            _quantile(0.25).alias("q1"),
            _quantile(0.5).alias("median"),
            _quantile(0.75).alias("q3"),
        )
    )
    return _add_fences(quartiles_df)


def compute_approximate_fences(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.001
) -> DataFrame:
    """Compute each column's approximate quartiles, within ``relative_error`` of their rank, and its IQR fences."""
    numeric_df = df.selectExpr(
        *(
            f"IF(abs(double({quoted(name)})) < double('Infinity'), double({quoted(name)}), NULL) AS c{index}"
            for index, name in enumerate(columns)
        )
    )
    column_quartiles = numeric_df.approxQuantile(
        numeric_df.columns, [0.25, 0.75], relative_error
    )
    rows = [
        (name, *(quartiles or (None, None)))
        for name, quartiles in zip(columns, column_quartiles)
    ]
    return _add_fences(
        create_literal_df(
            df.sparkSession, rows, "column_name string, q1 double, q3 double"
        )
    )


def count_outliers(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.001
) -> DataFrame:
    """Count the values strictly outside the fences from `compute_approximate_fences`, in two scans for all columns."""
    fences_df = compute_approximate_fences(df, columns, relative_error)
    counts_df = (
        _join_column_stats(_unpivot_finite_values(df, columns), fences_df)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("value_count"),
            F.expr("count_if(value < lower_fence OR value > upper_fence)").alias(
                "outlier_count"
            ),
        )
    )
    return (
        fences_df.join(counts_df, "column_name", "left")
        .fillna(0, ["value_count", "outlier_count"])
        .select(
            "column_name",
            "value_count",
            "q1",
            "q3",
            "lower_fence",
            "upper_fence",
            "outlier_count",
        )
    )


def compute_boxplot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers (the most extreme values within the fences) and outlier counts."""
    counts_df = value_counts(df, columns)
    flagged_df = _join_column_stats(
        counts_df, compute_exact_quartiles(counts_df)
    ).withColumn("side", _outlier_side())
    inlier_value = F.expr("IF(side IS NULL, value, NULL)")
    stats_df = flagged_df.groupBy(
        "column_name", "value_count", "q1", "median", "q3"
    ).agg(
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        total(F.expr("IF(side = 'low', copies, 0)")).alias("low_outliers"),
        total(F.expr("IF(side = 'high', copies, 0)")).alias("high_outliers"),
    )
    columns_df = create_literal_df(df.sparkSession, zip(columns), "column_name string")
    return columns_df.join(stats_df, "column_name", "left").fillna(
        0, ["value_count", "low_outliers", "high_outliers"]
    )


def find_outlier_rows(
    df: DataFrame, columns: Sequence[str], key_column: str
) -> DataFrame:
    """Return the distinct keys whose values lie outside the exact fences, with the column and the fence exceeded."""
    fences_df = compute_exact_quartiles(value_counts(df, columns))
    joined_df = _join_column_stats(
        _unpivot_finite_values(df, columns, key_column), fences_df
    )
    outliers_df = joined_df.withColumn("side", _outlier_side()).where(
        "side IS NOT NULL"
    )
    return outliers_df.selectExpr(
        quoted(key_column),
        "column_name",
        "value AS observed",
        "side",
        "IF(side = 'low', lower_fence, upper_fence) AS fence",
    ).distinct()


def compute_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-empty bins of each column's equal-width histogram. The last bin includes the maximum.

    The bin width is the smaller of the Sturges and Freedman-Diaconis estimates.
    """
    counts_df = value_counts(df, columns)
    bin_params_df = compute_exact_quartiles(counts_df).selectExpr(
        "column_name",
        "minimum",
        "maximum - minimum AS span",
        "span / (log2(value_count) + 1) AS sturges",
        "nullif(2 * (q3 - q1) / pow(value_count, 1 / 3), 0) AS freedman_diaconis",
        "IF(span = 0, 1, ceil(span / least(sturges, freedman_diaconis))) AS bin_count",
    )
    bin_no = F.expr(
        "least(floor(try_divide(bin_count * (value - minimum), span)), bin_count - 1)"
    )
    bins_df = (
        _join_column_stats(counts_df, bin_params_df)
        .groupBy("column_name", bin_no.alias("bin_no"), "bin_count", "minimum", "span")
        .agg(F.sum("copies").alias("value_count"))
    )
    return bins_df.selectExpr(
        "column_name",
        "bin_no",
        "bin_count",
        "minimum + bin_no * span / bin_count AS bin_start",
        "minimum + (bin_no + 1) * span / bin_count AS bin_end",
        "value_count",
    )


def compute_density_curve(
    df: DataFrame, columns: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on an evenly spaced grid from each column's minimum to maximum.

    Each value is exploded only to the grid points within the cutoff radius ``reach``. The combined contribution of
    more distant values is below double precision at the smallest reported density. Constant columns have no curve.
    """
    stats_df = (
        _unpivot_finite_values(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("minimum"),
            F.expr("max(value) - min(value)").alias("span"),
            (
                overflow_safe_aggregate(F.stddev, F.col("value"))
                * F.expr("pow(count(*), -0.2D)")
            ).alias("bandwidth"),
        )
    )
    density_tolerance = _DENSITY_FLOOR * math.ulp(1.0)
    kde_params_df = stats_df.where("span > 0 AND bandwidth > 0").withColumns(
        {
            "step": F.col("span") / (num_points - 1),
            "reach": F.expr(
                f"bandwidth * sqrt(-2 * least(0, ln({density_tolerance}D) + ln(bandwidth)))"
            ),
        }
    )
    kde_params_df = materialize(kde_params_df)
    x = F.expr(f"minimum + point_no * span / {num_points - 1}")
    nearby_points = F.sequence(
        F.expr("int(greatest(0, floor((value - reach - minimum) / step)))"),
        F.expr(f"int(least({num_points - 1}, ceil((value + reach - minimum) / step)))"),
    )
    scaled_distance = (x - F.col("value")) / F.col("bandwidth")
    kernel_sums_df = (
        _join_column_stats(value_counts(df, columns), kde_params_df)
        .withColumn("point_no", F.explode(nearby_points))
        .groupBy("column_name", "point_no")
        .agg(
            F.sum(
                F.col("copies") * F.exp(-0.5 * scaled_distance * scaled_distance)
            ).alias("kernel_sum")
        )
    )
    grid_df = kde_params_df.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    density = F.expr("kernel_sum / (value_count * bandwidth * sqrt(2 * pi()))")
    return grid_df.join(kernel_sums_df, ["column_name", "point_no"], "left").select(
        "column_name",
        "point_no",
        x.alias("x"),
        F.when(density >= _DENSITY_FLOOR, density).otherwise(0.0).alias("density"),
    )


def _unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], *key_columns: str
) -> DataFrame:
    id_columns = [quoted(key) for key in key_columns]
    value_columns = [quoted(name) for name in columns]
    numeric_df = df.selectExpr(
        *id_columns, *(f"double({name}) AS {name}" for name in value_columns)
    )
    return numeric_df.unpivot(id_columns, value_columns, "column_name", "value").where(
        is_finite("value")
    )


def _join_column_stats(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Broadcast join the column statistics, which have one row per column regardless of data size."""
    return df.join(F.broadcast(stats_df), "column_name")


def _quantile(probability: float) -> Column:
    position = f"{probability}D * (value_count - 1)"
    lower, upper = (
        f"max(IF(smaller <= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({position} - floor({position})) * ({upper} - {lower})")


def _add_fences(quartiles_df: DataFrame) -> DataFrame:
    margin = IQR_MULTIPLIER * F.expr("q3 - q1")
    return quartiles_df.withColumns(
        {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}
    )


def _outlier_side() -> Column:
    return F.when(F.expr("lower_fence - value") > _FENCE_TOLERANCE, "low").when(
        F.expr("value - upper_fence") > _FENCE_TOLERANCE, "high"
    )
