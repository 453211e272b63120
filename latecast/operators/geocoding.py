"""Enrich order items with coordinates and distances from stored geocoder responses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latecast.functions.geo import haversine_km, location_key
from latecast.functions.numbers import total
from latecast.operators.joins import LookupTable, find_frequent_values
from latecast.operators.rows import add_column_evaluated_once, parse_json_object

HTTP_OK = 200


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome``, plus ``dest_lat`` and ``dest_lon`` when the outcome is ``ok``.

    Responses are GeoJSON, with the best match first and longitude before latitude. Only the first match is used.
    The other outcomes are ``http_error``, ``no_match`` (empty feature list) and ``bad_body``.
    """
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    body = F.when(is_http_ok, F.col("response_body"))
    parsed = parse_json_object(responses, "_body", body, "features variant")
    features = F.col("_body.features")
    coords = F.struct(
        _extract_coordinate(features, 0).alias("lon"),
        _extract_coordinate(features, 1).alias("lat"),
    )
    no_match = F.size(F.try_variant_get(features, "$", "array<variant>")) == 0
    has_coords = F.expr("_found.lon IS NOT NULL AND _found.lat IS NOT NULL")
    outcome = (
        F.when(~is_http_ok, "http_error")
        .when(has_coords, "ok")
        .when(no_match, "no_match")
    )
    return (
        add_column_evaluated_once(parsed, "_found", coords)
        .withColumns(
            {
                "outcome": outcome.otherwise("bad_body"),
                "dest_lat": F.when(has_coords, F.col("_found.lat")),
                "dest_lon": F.when(has_coords, F.col("_found.lon")),
            }
        )
        .drop("_body", "_found")
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return one row per location with its latest valid coordinates, latest outcome and request count.

    Responses are ordered by request time, then by ID, so the result doesn't depend on arrival order.
    Also supports streaming DataFrames.
    """
    locations = (
        parse_responses(responses.where("location_str IS NOT NULL"))
        .groupBy("location_str")
        .agg(
            F.expr(
                "max(struct(requested_at, response_id, dest_lat, dest_lon)) FILTER (WHERE outcome = 'ok')"
            ).alias("usable"),
            F.expr("max(struct(requested_at, response_id, outcome))").alias("newest"),
            F.count("*").alias("attempts"),
            F.expr("count_if(outcome = 'ok')").alias("usable_replies"),
        )
    )
    return locations.selectExpr(
        "location_str",
        "usable.dest_lat",
        "usable.dest_lon",
        "usable.requested_at AS resolved_at",
        "attempts",
        "usable_replies",
        "newest.requested_at AS last_requested_at",
        "newest.outcome AS last_outcome",
    )


def build_gazetteer(responses: DataFrame) -> LookupTable:
    """Build a coordinate lookup table for all locations with a valid response."""
    return build_gazetteer_from_summary(
        summarize_responses(responses.where(F.col("http_status") == HTTP_OK))
    )


def build_gazetteer_from_summary(summary: DataFrame) -> LookupTable:
    """Build the coordinate lookup table from the stored output of `summarize_responses`."""
    resolved = summary.where("dest_lat IS NOT NULL")
    return LookupTable(
        resolved.select("location_str", "dest_lat", "dest_lon"), "location_str"
    )


def attach_coordinates(orders: DataFrame, gazetteer: LookupTable) -> DataFrame:
    """Add ``location_str``, ``dest_lat`` and ``dest_lon``. Rows with an unmatched destination are kept."""
    return gazetteer.attach_to(orders.withColumn("location_str", location_key()))


def attach_distance(orders: DataFrame, gazetteer: LookupTable) -> DataFrame:
    """Add the coordinates and the ``distance`` in km from store to destination, null if either is unknown."""
    return _add_distance(attach_coordinates(orders, gazetteer))


def compute_route_amounts(
    orders: DataFrame,
    gazetteer: LookupTable,
    group_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return the ``group_by``, ``distance`` and ``measures`` columns, preserving sums per group and distance.

    If the gazetteer is too large to broadcast, orders are pre-aggregated by group, store position and destination.
    """
    routes = orders.select(
        *group_by,
        "latitude",
        "longitude",
        location_key().alias("location_str"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return _add_distance(gazetteer.attach_to_sums(routes, measures)).select(
        *group_by, "distance", *measures
    )


def compute_geocode_coverage(orders: DataFrame, gazetteer: LookupTable) -> DataFrame:
    """Count the order rows with and without coordinates, and those with a null join key.

    Rows are pre-aggregated by destination, so only distinct destinations are joined.
    """
    geocoded = _count_items_per_location(orders).join(
        gazetteer.table, "location_str", "left"
    )
    filters = {
        "row_count": "true",
        "located_rows": "dest_lat IS NOT NULL",
        "failed_rows": "dest_lat IS NULL",
        "keyless_rows": "location_str IS NULL",
    }
    counts = geocoded.select(
        [
            total(F.expr(f"IF({cond}, item_count, 0)")).alias(name)
            for name, cond in filters.items()
        ]
    )
    return counts.selectExpr(
        "*",
        "try_divide(100D * located_rows, row_count) AS located_pct",
        "try_divide(100D * failed_rows, row_count) AS failed_pct",
    )


def get_distinct_locations(orders: DataFrame) -> DataFrame:
    """Return the distinct destinations to geocode, with their order item counts."""
    return _count_items_per_location(orders).where("location_str IS NOT NULL")


def find_unresolved_destinations(orders: DataFrame, responses: DataFrame) -> DataFrame:
    """Return order destinations with no valid response yet, with their attempt count and latest outcome."""
    destinations = get_distinct_locations(orders).join(
        summarize_responses(responses), "location_str", "left"
    )
    unresolved = destinations.where("dest_lat IS NULL").fillna(0, "attempts")
    return unresolved.select(
        "location_str", "item_count", "attempts", "last_requested_at", "last_outcome"
    )


def find_hot_destinations(orders: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Return destinations that account for at least ``min_fraction`` of the items with a non-null destination.

    A frequent-items sketch finds a few hundred candidates and a second scan counts them exactly, so the
    long tail of destinations is never shuffled.
    """
    keys = orders.select(location_key().alias("location_str")).dropna()
    candidates = find_frequent_values(keys, "location_str", min_fraction)
    key = F.col("location_str")
    counts = keys.groupBy(F.when(key.isin(candidates), key).alias("location_str"))
    counts = counts.agg(F.count("*").alias("estimated_rows"))
    counts = counts.withColumn(
        "total_rows", F.sum("estimated_rows").over(Window.partitionBy())
    )
    return counts.where(
        key.isNotNull() & (F.expr("estimated_rows / total_rows") >= min_fraction)
    )


def _add_distance(geocoded: DataFrame) -> DataFrame:
    return geocoded.withColumn(
        "distance", haversine_km("latitude", "longitude", "dest_lat", "dest_lon")
    )


def _count_items_per_location(orders: DataFrame) -> DataFrame:
    return orders.groupBy(location_key().alias("location_str")).agg(
        F.count("*").alias("item_count")
    )


def _extract_coordinate(features: Column, index: int) -> Column:
    value = F.try_variant_get(
        features, f"$[0].geometry.coordinates[{index}]", "variant"
    )
    # A plain cast would also accept booleans and quoted numbers.
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))
