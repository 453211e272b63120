"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Squaring overflows above about 2^512. Dividing by this power of two is exact and brings any double below that limit.
_OVERFLOW_SCALE = 2.0**600


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if their weights sum to zero."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def overflow_safe_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> Column:
    """Apply an aggregate such as mean or stddev to finite values, rescaling if sums or squares could overflow."""
    return F.when(F.max(F.abs(value)) < 1e140, agg_func(value)).otherwise(
        agg_func(value / _OVERFLOW_SCALE) * _OVERFLOW_SCALE
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the inclusive range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
