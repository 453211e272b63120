"""Queries for destination geocoding and shipping distances."""

from pyspark.sql import DataFrame, SparkSession

from latecast.jobs.geocoding import export_coordinates
from latecast.operators import geocoding, position_checks
from latecast.plans.inputs import (
    load_gazetteer,
    load_geocoded_orders,
    read_orders,
    replay_table,
    read_geocode_responses,
)
from latecast.sources.folders import new_scratch_folder
from latecast.streaming.gazetteer import create_gazetteer_job


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct destinations in the order history with their item counts."""
    return geocoding.get_distinct_locations(read_orders(spark, data_dir))


def hot_destinations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations with at least 0.5% of all items, where a geocoding error has the most impact."""
    return geocoding.find_hot_destinations(read_orders(spark, data_dir))


def geocode_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored geocoder response into coordinates or a failure reason."""
    parsed_df = geocoding.parse_responses(read_geocode_responses(spark, data_dir))
    return parsed_df.select(
        "response_id", "location_str", "outcome", "dest_lat", "dest_lon"
    )


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many order rows resolve to destination coordinates."""
    return geocoding.compute_geocode_coverage(
        read_orders(spark, data_dir), load_gazetteer(spark, data_dir)
    )


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unresolved destinations that need a first geocoding request or a retry."""
    return geocoding.find_unresolved_destinations(
        read_orders(spark, data_dir), read_geocode_responses(spark, data_dir)
    )


def geocode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations whose geocoder responses have conflicting coordinates, with their item counts."""
    return position_checks.find_geocode_conflicts(
        read_orders(spark, data_dir), read_geocode_responses(spark, data_dir)
    )


def store_position_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores whose orders have missing, zero, swapped or outlying coordinates, which invalidate distances."""
    return position_checks.find_store_position_errors(read_orders(spark, data_dir))


def geocode_orders_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every item's destination coordinates as CSV, and read them back."""
    exported_df = export_coordinates(
        read_orders(spark, data_dir),
        load_gazetteer(spark, data_dir),
        new_scratch_folder(spark, "export"),
    )
    return exported_df.select("order_item_id", "location_str", "dest_lat", "dest_lon")


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance from each item's store to its destination, or null if either is unknown."""
    return load_geocoded_orders(spark, data_dir).selectExpr(
        "order_item_id", "distance AS distance_km"
    )


def gazetteer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream geocoder responses and upsert each destination's latest coordinates into the gazetteer table."""
    folder = new_scratch_folder(spark, "gazetteer")
    response_replay = replay_table(data_dir, "geocode_responses", folder)
    job, gazetteer_table = create_gazetteer_job(response_replay.stream, folder)
    response_replay.feed(job)
    return gazetteer_table.read()
