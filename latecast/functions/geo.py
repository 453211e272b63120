"""Destination keys and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from latecast.functions.numbers import clamp, is_finite

EARTH_RADIUS_KM = 6371.0


def location_key(
    city: str = "order_city", state: str = "order_state", country: str = "order_country"
) -> Column:
    """Return the geocoder query string ``city, state, country``, or null if any part is null."""
    return F.concat(city, F.lit(", "), state, F.lit(", "), country)


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the great-circle distance in km for coordinates in degrees, or null if any is null or non-finite."""
    lat1_rad, lon1_rad, lat2_rad, lon2_rad = (
        F.radians(degrees) for degrees in (lat1, lon1, lat2, lon2)
    )
    hav_central_angle = _haversine(lat2_rad - lat1_rad) + F.cos(lat1_rad) * F.cos(
        lat2_rad
    ) * _haversine(lon2_rad - lon1_rad)
    # Clamp because floating-point error can push the sum slightly outside [0, 1].
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(hav_central_angle, 0.0, 1.0)))
    return F.when(is_finite(lat1_rad + lon1_rad + lat2_rad + lon2_rad), distance)


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)
