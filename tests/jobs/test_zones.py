"""Tests for spherical point-in-polygon checks."""

import itertools

import numpy as np
import pytest

from feira.functions.polygons import polygon_contains
from feira.jobs.zones import SOUTH_EAST_POLYGON, places_within
from feira.plans.geography import PLACES
from feira.sources.scratch import create_literal_df
from tests.support import collect_tuples


def inside(spark, rings, points):
    points_df = create_literal_df(spark, points, "lng double, lat double")
    return collect_tuples(
        points_df.where(
            polygon_contains({"type": "Polygon", "coordinates": rings}, "lng", "lat")
        )
    )


def is_point_in_ring(ring, lng, lat):
    """Check containment by ray casting in a gnomonic projection centred on 45° west, where great circles are straight."""

    def project(longitude, latitude):
        return np.tan(np.radians(longitude + 45)), np.tan(
            np.radians(latitude)
        ) / np.cos(np.radians(longitude + 45))

    x, y = project(lng, lat)
    edges = itertools.pairwise(project(*vertex) for vertex in ring)
    return (
        sum(
            (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay)
            for (ax, ay), (bx, by) in edges
        )
        % 2
    )


def test_finds_places_within_concave_polygon_with_hole(spark, small_dir, store):
    actual = collect_tuples(places_within(spark, small_dir, store.root))
    outer, hole = SOUTH_EAST_POLYGON["coordinates"]
    places = collect_tuples(
        store.read(PLACES), "zip_code_prefix", "location.coordinates"
    )
    in_outer = [
        (prefix, *point) for prefix, point in places if is_point_in_ring(outer, *point)
    ]
    assert actual == [
        place for place in in_outer if not is_point_in_ring(hole, *place[1:])
    ]
    assert 0 < len(actual) < len(in_outer) < len(places)


@pytest.mark.parametrize("direction", [1, -1])
def test_edges_follow_great_circles_regardless_of_winding_order(spark, direction):
    ring = [[-40, 50], [40, 50], [40, 60], [-40, 60]][::direction]
    assert inside(
        spark, [ring], [(0.0, 55.0), (0.0, 63.0), (180.0, -63.0), (None, 60.0)]
    ) == [(0.0, 63.0)]


def test_handles_rings_crossing_antimeridian_or_enclosing_pole(spark):
    points = [(-175.0, 0.0), (0.0, 0.0), (10.0, -89.0), (10.0, 89.0)]
    assert (
        inside(spark, [[[170, -5], [-170, -5], [-170, 5], [170, 5]]], points)
        == points[:1]
    )
    assert inside(spark, [[[0, -1], [120, -1], [240, -1]]], points) == points[2:3]


def test_rejects_invalid_polygons(spark):
    with pytest.raises(ValueError, match="Polygon"):
        polygon_contains({"type": "Point", "coordinates": [0, 0]}, "lng", "lat")
    with pytest.raises(ValueError, match="three"):
        inside(spark, [[[0, 0], [1, 1], [0, 0]]], [])
