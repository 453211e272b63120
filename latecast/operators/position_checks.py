"""Data quality checks for the store and destination coordinates used by the distance feature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.geo import haversine_km
from latecast.functions.numbers import is_finite
from latecast.operators.geocoding import (
    build_gazetteer,
    get_distinct_locations,
    parse_responses,
)
from latecast.operators.joins import LookupTable
from latecast.operators.ordering import get_first_per_key
from latecast.session import materialize

# Positions further apart than this (roughly the width of a town) are treated as different locations.
POSITION_TOLERANCE_KM = 10

_STORE_ADDRESS_COLUMNS = ("customer_street", "customer_city", "customer_state")


def find_geocode_conflicts(
    orders: DataFrame, responses: DataFrame, tolerance_km: float = POSITION_TOLERANCE_KM
) -> DataFrame:
    """Return destinations where an earlier valid response is more than ``tolerance_km`` from the current one.

    One of the two responses is wrong, which affects the distance of all ``item_count`` items shipped there.
    """
    valid_responses = parse_responses(responses).where("outcome = 'ok'")
    response_coords = valid_responses.selectExpr(
        "location_str", "dest_lat AS reply_lat", "dest_lon AS reply_lon"
    )
    conflicts = (
        build_gazetteer(responses)
        .attach_to(response_coords)
        .withColumn(
            "shift_km", haversine_km("reply_lat", "reply_lon", "dest_lat", "dest_lon")
        )
        .groupBy("location_str")
        .agg(
            F.count("*").alias("usable_replies"),
            F.count_if(F.col("shift_km") > tolerance_km).alias("conflicting_replies"),
            F.max("shift_km").alias("max_shift_km"),
        )
        .where("conflicting_replies > 0")
    )
    return get_distinct_locations(orders).join(conflicts, "location_str")


def find_store_position_errors(
    orders: DataFrame, tolerance_km: float = POSITION_TOLERANCE_KM
) -> DataFrame:
    """Count order rows that deviate from their store's most frequent position, by store address and ``fault``.

    ``fault`` is ``missing``, ``zero``, ``swapped`` (latitude and longitude reversed) or ``elsewhere`` (otherwise
    beyond ``tolerance_km``). Rows with an incomplete address are excluded.
    """
    positions = materialize(
        orders.dropna(subset=list(_STORE_ADDRESS_COLUMNS))
        .groupBy(
            F.concat_ws(", ", *_STORE_ADDRESS_COLUMNS).alias("store"),
            "latitude",
            "longitude",
        )
        .agg(F.count("*").alias("row_count"))
    )
    has_coords = (is_finite("latitude") & is_finite("longitude")).eqNullSafe(True)
    is_zero = F.expr("latitude = 0 AND longitude = 0")
    most_frequent = get_first_per_key(
        positions.where(has_coords & ~is_zero),
        ["store"],
        [F.desc("row_count"), "latitude", "longitude"],
    )
    stores = LookupTable(
        most_frequent.selectExpr(
            "store", "latitude AS usual_lat", "longitude AS usual_lon"
        ),
        "store",
    )
    exceeds_tolerance = F.col("error_km") > tolerance_km
    error_type = (
        F.when(~has_coords, "missing")
        .when(is_zero, "zero")
        .when(
            exceeds_tolerance
            & F.expr("latitude = usual_lon AND longitude = usual_lat"),
            "swapped",
        )
        .when(exceeds_tolerance, "elsewhere")
    )
    return (
        stores.attach_to(positions)
        .withColumn(
            "error_km", haversine_km("latitude", "longitude", "usual_lat", "usual_lon")
        )
        .groupBy("store", error_type.alias("fault"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("error_km").alias("max_error_km"),
        )
        .where("fault IS NOT NULL")
    )
