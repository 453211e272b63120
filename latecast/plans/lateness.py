"""Descriptive queries on late deliveries in the order history, independent of any model."""

from pyspark.sql import DataFrame, SparkSession

from latecast.operators import lateness
from latecast.plans.inputs import load_gazetteer, read_orders


def late_rate_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, late rate and mean distance per shipping mode."""
    return lateness.late_rate_by_mode(
        read_orders(spark, data_dir), load_gazetteer(spark, data_dir)
    )


def late_rate_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late rate and mean delay per shipping mode and 1,000 km distance band."""
    return lateness.late_rate_by_distance(
        read_orders(spark, data_dir), load_gazetteer(spark, data_dir)
    )


def monthly_late_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume and late rate per market."""
    return lateness.compute_monthly_trend(read_orders(spark, data_dir))


def riskiest_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten destinations by late rate in each market."""
    return lateness.find_riskiest_destinations(read_orders(spark, data_dir))


def late_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the late label against the delivery status and actual shipping days."""
    return lateness.audit_labels(read_orders(spark, data_dir))
