"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, greatest, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance in km between two points in degrees; exactly 0 if equal."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlng = sin(radians(lng_b - lng_a) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng**2
    )
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))
