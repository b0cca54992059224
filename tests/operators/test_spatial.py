"""Tests for distances (against published values) and spatial joins (against a brute-force reference)."""

import math
import random

import pytest

from feira.functions.geodesy import (
    EQUATORIAL_RADIUS,
    SPHERE_RADIUS,
    great_circle_metres,
)
from feira.operators import spatial
from feira.operators.geodesics import with_geodesic_metres
from feira.operators.spatial import find_nearest_target, sum_weight_within_radius
from feira.sources.scratch import create_literal_df
from tests.support import evaluate, collect_tuples


def dms_to_degrees(degrees: int, minutes: int, seconds: float) -> float:
    return degrees + minutes / 60 + seconds / 3600


# Endpoints of the standard worked example for Vincenty's formulae.
FLINDERS_PEAK = (dms_to_degrees(144, 25, 29.5244), -dms_to_degrees(37, 57, 3.7203))
BUNINYONG = (dms_to_degrees(143, 55, 35.3839), -dms_to_degrees(37, 39, 10.1561))


@pytest.mark.parametrize(
    ("start", "end", "metres"),
    [
        (FLINDERS_PEAK, BUNINYONG, 54_972.271),
        ((0, 0), (0, 90), 10_001_965.729),
        ((175, 0), (-175, 0), EQUATORIAL_RADIUS * math.radians(10)),
        ((-46.6, -23.5), (-46.6, -23.5), 0.0),
    ],
)
def test_geodesic_distance_matches_known_values(spark, start, end, metres):
    assert with_geodesic_metres(
        spark.range(1), start, end
    ).first().metres == pytest.approx(metres, abs=1e-3)


def test_antipodal_distance_is_half_circumference(spark):
    assert evaluate(spark, great_circle_metres((10, 20), (-170, -20))) == pytest.approx(
        math.pi * SPHERE_RADIUS
    )


def generate_points(seed: int) -> list[tuple[float, float]]:
    """Generate (lng, lat) points in a dense cluster, over a sparse region, across the date line and near a pole."""
    rng = random.Random(seed)
    city = [(rng.gauss(-46.6, 0.2), rng.gauss(-23.5, 0.2)) for _ in range(90)]
    country = [(rng.uniform(-74, -34), rng.uniform(-34, 5)) for _ in range(40)]
    date_line = [
        (rng.choice([-1, 1]) * rng.uniform(179.7, 180), rng.uniform(10, 10.3))
        for _ in range(8)
    ]
    pole = [(rng.uniform(-180, 180), rng.uniform(89.7, 90)) for _ in range(8)]
    return sorted([*city, *country, *date_line, *pole, (-45.0, -22.5)])


ORIGINS = generate_points(1)
TARGETS = generate_points(2)


@pytest.fixture(scope="module")
def all_distances(spark) -> dict[tuple, list[tuple[float, int]]]:
    pairs = [
        (*origin, *target, target_id)
        for origin in ORIGINS
        for target_id, target in enumerate(TARGETS, start=1)
    ]
    pairs_df = create_literal_df(
        spark, pairs, "lng double, lat double, lng2 double, lat2 double, number bigint"
    )
    distances = {origin: [] for origin in ORIGINS}
    for row in with_geodesic_metres(
        pairs_df.repartition(4), ("lng", "lat"), ("lng2", "lat2")
    ).collect():
        distances[row.lng, row.lat].append((row.metres, row.number))
    return distances


@pytest.fixture
def sides(spark, monkeypatch):
    monkeypatch.setattr(spatial, "CELL_POINTS", 4)
    target_rows = [
        (*target, target_id) for target_id, target in enumerate(TARGETS, start=1)
    ]
    return (
        create_literal_df(spark, ORIGINS, "lng double, lat double"),
        create_literal_df(spark, target_rows, "lng double, lat double, number bigint"),
    )


def test_nearest_target_matches_brute_force(sides, all_distances, any_tasks):
    expected = [
        (*origin, min(distances)[1]) for origin, distances in all_distances.items()
    ]
    assert (
        collect_tuples(find_nearest_target(*sides, "number"), "lng", "lat", "number")
        == expected
    )


@pytest.mark.parametrize("radius", [0.0, 50_000.0, 2_500_000.0])
def test_weight_within_radius_matches_brute_force(sides, all_distances, radius):
    totals = [
        (*origin, sum(weight for metres, weight in pairs if metres <= radius))
        for origin, pairs in all_distances.items()
    ]
    assert collect_tuples(sum_weight_within_radius(*sides, "number", radius)) == [
        total for total in totals if total[2]
    ]


def test_uses_exact_distance_at_radius_boundary(sides, all_distances):
    origin = ORIGINS[20]
    target_distance = sorted(all_distances[origin])[60][0]
    for radius in (target_distance - 1e-4, target_distance + 1e-4):
        expected = sum(
            weight for metres, weight in all_distances[origin] if metres <= radius
        )
        assert (*origin, expected) in collect_tuples(
            sum_weight_within_radius(*sides, "number", radius)
        )
