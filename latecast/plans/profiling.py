"""Data profiling queries for the order table: column statistics, distributions and outliers."""

from pyspark.sql import DataFrame, SparkSession

from latecast.jobs.profiling import drop_duplicate_columns
from latecast.operators import cleaning, correlation, distributions, profiling
from latecast.operators.ordering import preview_rows
from latecast.plans.inputs import read_orders
from latecast.schemas import CORRELATION_COLUMNS, DISTRIBUTION_COLUMNS
from latecast.sources.folders import new_scratch_folder


def order_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 order rows with the lowest item IDs."""
    return preview_rows(read_orders(spark, data_dir), "order_item_id", 100)


def order_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, mean, dispersion, minimum and maximum for each order column."""
    return profiling.profile_columns(read_orders(spark, data_dir))


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each order column to detect constant and identifier columns."""
    return profiling.estimate_column_cardinality(read_orders(spark, data_dir))


def identical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of order columns that have the same value in every row."""
    return profiling.find_identical_column_pairs(read_orders(spark, data_dir))


def drop_identical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order table without duplicate columns and return the mapping to the retained columns."""
    return drop_duplicate_columns(
        read_orders(spark, data_dir), new_scratch_folder(spark, "narrowed-orders")
    )


def prune_order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unused, redundant, PII, identifier and post-shipment columns from the order table."""
    return cleaning.prune_columns(read_orders(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric order columns."""
    return correlation.correlation_matrix(
        read_orders(spark, data_dir, spread=True), CORRELATION_COLUMNS
    )


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside each column's IQR fences, using approximate quartiles."""
    return distributions.count_outliers(
        read_orders(spark, data_dir), DISTRIBUTION_COLUMNS
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for each column."""
    return distributions.compute_boxplot_stats(
        read_orders(spark, data_dir), DISTRIBUTION_COLUMNS
    )


def outlier_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items with outlier values beyond the box plot whiskers."""
    return distributions.find_outlier_rows(
        read_orders(spark, data_dir), DISTRIBUTION_COLUMNS, "order_item_id"
    )


def histogram_auto_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each column, choosing the bin count from the data."""
    return distributions.compute_histogram(
        read_orders(spark, data_dir), DISTRIBUTION_COLUMNS
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed 200-point density curve for each column."""
    return distributions.compute_density_curve(
        read_orders(spark, data_dir), DISTRIBUTION_COLUMNS
    )
