"""Coordinate and distance expressions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are within their valid ranges."""
    return col("lat").between(-90, 90) & col("lon").between(-180, 180)


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a straight-line (chord) distance to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord_km / (2 * EARTH_RADIUS_KM), lit(1.0)))


def distance_km(a: Column, b: Column) -> Column:
    """Compute the haversine distance between two structs with non-null ``lat`` and ``lon``."""
    lat_term = F.pow(sin(radians(b["lat"] - a["lat"]) / 2), 2)
    lon_term = F.pow(sin(radians(b["lon"] - a["lon"]) / 2), 2)
    haversine = lat_term + cos(radians(a["lat"])) * cos(radians(b["lat"])) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_km() -> tuple[Column, Column, Column]:
    """Convert ``lat``/``lon`` to geocentric x, y, z, avoiding pole and antimeridian edge cases."""
    lat, lon = radians("lat"), radians("lon")
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)
