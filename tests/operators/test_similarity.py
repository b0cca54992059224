"""Tests for similarity joins (against a brute-force reference) and connected components."""

import itertools
import random
from fractions import Fraction

import pytest

from feira.operators import similarity
from feira.operators.components import connected_components
from feira.operators.similarity import find_similar_pairs, similarity_join
from feira.sources.scratch import create_literal_df
from tests.support import collect_tuples


def generate_names(seed: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("abç ", k=rng.randrange(9))) for _ in range(200)}
    )


def score(left_name: str, right_name: str) -> Fraction:
    left, right = (
        {
            f"  {word} "[start : start + 3]
            for word in name.split()
            for start in range(len(word) + 1)
        }
        for name in (left_name, right_name)
    )
    return Fraction(len(left & right), len(left | right) or 1)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_NAMES", 10)


@pytest.mark.parametrize("threshold", ["0.1", "0.3", "0.6", "1"])
def test_similarity_join_returns_each_pair_once(spark, threshold):
    left_names = generate_names(1)
    right_names = generate_names(2)
    scored = [
        (left, right, score(left, right))
        for left in left_names
        for right in right_names
    ]
    left_df = create_literal_df(spark, zip([*left_names, None]), "one string")
    right_df = create_literal_df(spark, zip(right_names), "other string")
    matches_df = similarity_join(left_df, "one", right_df, "other", float(threshold))
    assert collect_tuples(matches_df) == [
        (left, right, float(jaccard))
        for left, right, jaccard in scored
        if jaccard >= Fraction(threshold)
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.6"])
def test_self_join_returns_each_pair_once(spark, threshold):
    names = generate_names(3)
    actual = collect_tuples(
        find_similar_pairs(
            create_literal_df(spark, zip(names), "name string"),
            "name",
            float(threshold),
        )
    )
    expected = [
        pair
        for pair in itertools.combinations(names, 2)
        if score(*pair) >= Fraction(threshold)
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_pairs(create_literal_df(spark, [["a"]], "name string"), "name", 0)


def test_connected_components_handles_long_chains_stars_and_cycles(spark, any_tasks):
    chain = [(node, node + 1) for node in range(199)]
    star = [(1000, leaf) for leaf in range(1001, 1080)]
    cycles = [(2000, 2001), (2001, 2002), (2002, 2000), (3000, 3001), (3001, 3000)]
    edges_df = create_literal_df(
        spark, chain + star + cycles, "left bigint, right bigint"
    )
    members = {}
    for node, component in collect_tuples(connected_components(edges_df)):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == [
        list(range(200)),
        list(range(1000, 1080)),
        [2000, 2001, 2002],
        [3000, 3001],
    ]
    assert all(component in nodes for component, nodes in members.items())
