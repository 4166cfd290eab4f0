"""Coordinate and distance expressions for stored GeoJSON points."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, asin, cos, get, radians, sin, sqrt, when

# The Earth's mean radius.
EARTH_RADIUS_M = 6_371_008.8


def get_longitude(point: Column) -> Column:
    return get(point["coordinates"], 0)


def get_latitude(point: Column) -> Column:
    return get(point["coordinates"], 1)


def has_two_coordinates(point: Column) -> Column:
    return (
        get_longitude(point).isNotNull()
        & get_latitude(point).isNotNull()
        & (array_size(point["coordinates"]) == 2)
    )


def coordinates_in_range(longitude: Column, latitude: Column) -> Column:
    return (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)


def is_valid_point(point: Column) -> Column:
    """Check that a point has exactly two coordinates, both in range."""
    return has_two_coordinates(point) & coordinates_in_range(
        get_longitude(point), get_latitude(point)
    )


def flatten_point(point: Column) -> list[Column]:
    """Flatten a point into ``geo_lon``, ``geo_lat`` and ``geo_empty`` for tools without nested types."""
    return [
        get_longitude(point).alias("geo_lon"),
        get_latitude(point).alias("geo_lat"),
        (array_size(point["coordinates"]) == 0).alias("geo_empty"),
    ]


def haversine_distance_m(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance in metres between two positions given in degrees."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def chord_length_m(distance_m: float) -> float:
    """Convert a great-circle distance to its straight-line chord length, both in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def to_ecef(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred (ECEF) ``x``, ``y`` and ``z`` in metres, assuming a sphere.

    A grid over these axes has no discontinuity at the antimeridian or the poles.
    """
    lon = radians(longitude)
    lat = radians(latitude)
    return {
        "x": EARTH_RADIUS_M * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_M * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }
