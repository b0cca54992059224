"""Geospatial functions on the WGS84 ellipsoid and on a sphere. Coordinates are in degrees, longitude first."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A (longitude, latitude) pair of numeric literals or column names.
Point = tuple[str | float, str | float]

# WGS84 equatorial radius (metres), flattening and derived constants.
EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
SECOND_ECCENTRICITY_SQUARED = ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED)

# The radius of curvature is smallest along a meridian at the equator and largest at the poles.
MIN_CURVATURE_RADIUS = POLAR_RADIUS**2 / EQUATORIAL_RADIUS
MAX_CURVATURE_RADIUS = EQUATORIAL_RADIUS**2 / POLAR_RADIUS

# Earth radius in metres for spherical queries on GeoJSON documents.
SPHERE_RADIUS = 6_378_100.0

# Margin in metres that widens chord length bounds to allow for floating-point error.
CHORD_TOLERANCE = 1e-3


def coordinates_sql(point: Point) -> list[str]:
    return [
        coordinate if isinstance(coordinate, str) else f"({float(coordinate)!r}D)"
        for coordinate in point
    ]


def great_circle_sql(start: Point, end: Point) -> str:
    """Return SQL for the haversine distance in metres. Evaluates to null if any coordinate is null."""
    (lng1, lat1), (lng2, lat2) = coordinates_sql(start), coordinates_sql(end)
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    )
    return f"{2 * SPHERE_RADIUS!r}D * atan2(sqrt({haversine}), sqrt(abs(1 - ({haversine}))))"


def great_circle_metres(start: Point, end: Point) -> Column:
    return F.expr(great_circle_sql(start, end))


def to_ecef(lng_col: str, lat_col: str) -> dict[str, Column]:
    """Convert to Earth-centred, Earth-fixed (ECEF) coordinates in metres, where chord length is Euclidean distance."""
    eccentricity_sq = f"{ECCENTRICITY_SQUARED!r}D"
    prime_vertical_radius = f"{EQUATORIAL_RADIUS!r}D / sqrt(1 - {eccentricity_sq} * pow(sin(radians({lat_col})), 2))"
    return {
        "x": F.expr(
            f"{prime_vertical_radius} * cos(radians({lat_col})) * cos(radians({lng_col}))"
        ),
        "y": F.expr(
            f"{prime_vertical_radius} * cos(radians({lat_col})) * sin(radians({lng_col}))"
        ),
        "z": F.expr(
            f"{prime_vertical_radius} * (1 - {eccentricity_sq}) * sin(radians({lat_col}))"
        ),
    }


def chord_bounds(distance_metres: float) -> tuple[float, float]:
    """Return the minimum and maximum chord length for a given geodesic distance."""
    min_chord, max_chord = (
        2 * radius * math.sin(min(distance_metres / (2 * radius), math.pi / 2))
        for radius in (MIN_CURVATURE_RADIUS, MAX_CURVATURE_RADIUS)
    )
    return min_chord - CHORD_TOLERANCE, max_chord + CHORD_TOLERANCE


def max_candidate_chord(chord: Column) -> Column:
    """Return the longest chord whose geodesic distance could still be at most that of ``chord``."""
    half_angle = F.asin(F.least(chord / (2 * MIN_CURVATURE_RADIUS), F.lit(1.0)))
    sine_at_max_radius = F.sin(
        half_angle * (MIN_CURVATURE_RADIUS / MAX_CURVATURE_RADIUS)
    )
    return sine_at_max_radius * (2 * MAX_CURVATURE_RADIUS) + CHORD_TOLERANCE


def geojson_point(lng_col: str, lat_col: str) -> Column:
    """Build a GeoJSON Point struct, or null if either coordinate is null."""
    point = F.struct(
        F.lit("Point").alias("type"), F.array(lng_col, lat_col).alias("coordinates")
    )
    return F.when(F.col(lng_col).isNotNull() & F.col(lat_col).isNotNull(), point)


def wkt_point(lng_col: str, lat_col: str) -> Column:
    """Format a point as well-known text (WKT), such as ``POINT(-46.6333 -23.5505)``."""
    return F.format_string("POINT(%s %s)", lng_col, lat_col)
