"""Spherical point-in-polygon tests for GeoJSON. Edges are minor great-circle arcs; a ring encloses the smaller area."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions.constants import struct_array_literal

_EDGE_FIELDS = [f"{endpoint}{axis}" for endpoint in "ab" for axis in range(3)]


def polygon_contains(polygon: Mapping, lng_col: str, lat_col: str) -> Column:
    """Return whether a point is inside a Polygon or any part of a MultiPolygon, excluding holes.

    Rings may be concave, use either winding order, cross the antimeridian or enclose a pole.
    """
    if polygon.get("type") not in ("Polygon", "MultiPolygon") or not polygon.get(
        "coordinates"
    ):
        raise ValueError(
            "the zone must be a GeoJSON Polygon or MultiPolygon with coordinates"
        )
    lng_rad = F.radians(lng_col)
    lat_rad = F.radians(lat_col)
    point = [
        F.cos(lat_rad) * F.cos(lng_rad),
        F.cos(lat_rad) * F.sin(lng_rad),
        F.sin(lat_rad),
    ]
    parts = (
        [polygon["coordinates"]]
        if polygon["type"] == "Polygon"
        else polygon["coordinates"]
    )
    part_predicates = (
        reduce(
            operator.and_,
            (~_ring_contains(hole, point) for hole in holes),
            _ring_contains(exterior, point),
        )
        for exterior, *holes in parts
    )
    return reduce(operator.or_, part_predicates)


def _ring_contains(ring: Sequence[Sequence[float]], point: Sequence[Column]) -> Column:
    """Return whether the ring contains the point, using signed triangle areas (Van Oosterom and Strackee, 1983).

    The triangles formed by the point's antipode and each edge sum to the area on the opposite side of the ring
    from the point. The point is therefore inside if that area exceeds a hemisphere.
    """
    if len({tuple(vertex[:2]) for vertex in ring}) < 3:
        raise ValueError("a ring needs three different corners")
    lng_rad, lat_rad = np.radians([vertex[:2] for vertex in ring]).T
    vertices = np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lng_rad),
            np.cos(lat_rad) * np.sin(lng_rad),
            np.sin(lat_rad),
        ]
    )
    edge_coords = np.hstack([vertices, np.roll(vertices, -1, axis=0)]).tolist()
    schema = ", ".join(f"{name} double" for name in _EDGE_FIELDS)
    edges = struct_array_literal(
        (dict(zip(_EDGE_FIELDS, edge, strict=True)) for edge in edge_coords), schema
    )

    def add_half_area(acc: Column, edge: Column) -> Column:
        a, b = (
            [edge[f"{endpoint}{axis}"] - point[axis] for axis in range(3)]
            for endpoint in "ab"
        )
        normal = [
            a[axis - 2] * b[axis - 1] - a[axis - 1] * b[axis - 2] for axis in range(3)
        ]
        return acc + F.atan2(_dot(point, normal), _dot(a, b))

    is_inside = F.abs(F.aggregate(edges, F.lit(0.0), add_half_area)) > math.pi
    # Cheap prefilter: a spherical cap that covers all vertices and is smaller than a hemisphere contains the ring.
    centroid = vertices.mean(axis=0)
    min_dot = float((vertices @ centroid).min())
    return (
        (_dot(point, centroid.tolist()) >= min_dot - 1e-12) & is_inside
        if min_dot > 0
        else is_inside
    )


def _dot(left: Sequence[Column], right: Sequence[Column | float]) -> Column:
    return reduce(operator.add, map(operator.mul, left, right))
