"""Positions and great-circle distance on a spherical Earth. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def has_valid_coordinates_sql(lat: str = "lat", lon: str = "lon") -> str:
    """Return `has_valid_coordinates` as a SQL string."""
    return (
        f"({lat} IS NOT NULL AND {lat} >= -90 AND {lat} <= 90"
        f" AND {lon} IS NOT NULL AND {lon} >= -180 AND {lon} <= 180)"
    )


def has_valid_coordinates(lat: str = "lat", lon: str = "lon") -> Column:
    """Check whether both coordinates are present and in range. Never null; NaN is out of range."""
    return F.expr(has_valid_coordinates_sql(lat, lon))


def haversine_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the central angle's haversine, which sorts like distance but is cheaper."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) * 0.5D), 2)"
    lon_term = f"pow(sin(radians({lon_b} - {lon_a}) * 0.5D), 2)"
    return f"({lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term})"


def arc_km_sql(haversine: str, radius_km: float = EARTH_RADIUS_KM) -> str:
    """Return SQL for the arc length of a haversine, which can round above 1 at antipodal points."""
    return f"({2 * radius_km}D * nanvl(asin(sqrt({haversine})), pi() / 2))"


def distance_km(
    lat_a: str, lon_a: str, lat_b: str, lon_b: str, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Return great-circle kilometres between two valid positions; null if a coordinate is null."""
    return F.expr(arc_km_sql(haversine_sql(lat_a, lon_a, lat_b, lon_b), radius_km))


def unit_vector_sql(lat: str = "lat", lon: str = "lon") -> dict[str, str]:
    """Return the `unit_vector` components as SQL strings."""
    return {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }


def unit_vector(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert a position to unit-sphere `x`, `y`, `z`, avoiding pole and date line edge cases."""
    return {axis: F.expr(sql) for axis, sql in unit_vector_sql(lat, lon).items()}


def chord_length(km: float) -> float:
    """Return the Euclidean distance between two unit vectors that are `km` apart on the surface."""
    return 2 * math.sin(min(km / (2 * EARTH_RADIUS_KM), math.pi / 2))
