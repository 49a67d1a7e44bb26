"""Distances between airports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two points given in degrees, or null if either is missing or out of range."""
    haversine = _haversine(lat_b - lat_a) + (
        F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * _haversine(lon_b - lon_a)
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(
        _is_valid_coordinate(lat_a, lon_a) & _is_valid_coordinate(lat_b, lon_b),
        distance,
    )


def _haversine(degrees: Column) -> Column:
    return F.sin(F.radians(degrees) / 2) ** 2


def _is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)
