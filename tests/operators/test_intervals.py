"""Test interval operators against brute-force pairwise comparisons."""

import random
from typing import NamedTuple

import pytest

from feira.operators.intervals import (
    select_non_overlapping,
    find_best_covering_interval,
    count_overlaps,
)
from feira.operators.sizing import find_hot_groups
from feira.sources.scratch import create_literal_df
from tests.support import collect_tuples


class Interval(NamedTuple):
    key: str
    lower: int
    upper: int
    priority: int

    def overlaps(self, other: "Interval") -> bool:
        return (
            self != other
            and self.key == other.key
            and self.lower < other.upper
            and other.lower < self.upper
        )


def generate_intervals() -> list[Interval]:
    """Generate intervals for one hot key, several small keys, a chain of overlaps and a group with identical bounds."""
    rng = random.Random(3)
    starts = [(rng.choice("aaaabcdefg"), rng.randrange(100)) for _ in range(220)]
    bounds = [
        (key, lower, lower + rng.choice([1, 1, 2, 5, 30])) for key, lower in starts
    ]
    bounds += [("stairs", 2 * i, 2 * i + 3) for i in range(30)] + [("pile", 5, 9)] * 20
    return [Interval(*entry, priority) for priority, entry in enumerate(bounds)]


INTERVALS = generate_intervals()


@pytest.fixture
def intervals(spark):
    return create_literal_df(
        spark, INTERVALS, "key string, lower bigint, upper bigint, priority bigint"
    )


def test_overlap_counts_match_brute_force(intervals, any_tasks):
    expected = []
    for interval in INTERVALS:
        overlapping = [
            (other.lower, other.priority)
            for other in INTERVALS
            if interval.overlaps(other)
        ]
        expected.append(
            (
                interval.priority,
                len(overlapping),
                any(
                    other < (interval.lower, interval.priority) for other in overlapping
                ),
            )
        )
    assert (
        collect_tuples(
            count_overlaps(intervals, "key"),
            "priority",
            "overlap_count",
            "starts_later",
        )
        == expected
    )


def test_finds_best_covering_interval_for_each_point(spark, intervals, any_tasks):
    points = [
        (key, point)
        for key in ("a", "b", "stairs", "pile", "unknown")
        for point in range(-1, 132)
    ]
    expected = []
    for key, point in points:
        priorities = [
            interval.priority
            for interval in INTERVALS
            if interval.key == key and interval.lower <= point < interval.upper
        ]
        expected += [(key, point, min(priorities))] if priorities else []
    duplicated_points_df = create_literal_df(spark, points * 2, "key string, at bigint")
    assert collect_tuples(
        find_best_covering_interval(
            duplicated_points_df,
            intervals,
            "key",
            find_hot_groups(duplicated_points_df, ["key"]),
        )
    ) == sorted(expected)


def test_non_overlapping_selection_matches_sequential_greedy(intervals, any_tasks):
    selected = []
    for interval in INTERVALS:
        if not any(interval.overlaps(other) for other in selected):
            selected.append(interval)
    assert collect_tuples(select_non_overlapping(intervals, "key")) == sorted(selected)
