"""Test exact quantiles against NumPy on edge-case distributions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feira.operators import quantiles
from feira.operators.quantiles import Quantile, quantiles_from_counts, group_quantiles
from feira.sources.scratch import create_literal_df
from tests.support import assert_same_rows

QUANTILES = {
    f"p{percent}": Quantile("value", percent / 100) for percent in (0, 50, 95, 100)
}

_random = random.Random(1)
GROUPS = {
    "spread": [_random.gauss(0, 1) for _ in range(401)],
    "outliers": [-1e15, 1e15, *(5 + _random.random() / 1e6 for _ in range(300))],
    "two piles": [1.0] * 50 + [9.0] * 50,
    "constant": [7.0] * 60,
    "doubling": [2.0**power for power in range(120)],
    "gappy": [None] * 40 + [1.0, 2.0, 10.0],
    "no values": [None] * 30,
    "single": [3.0],
    None: [float(i % 7) for i in range(90)],
}


def expected_rows() -> list[dict]:
    def compute_quantile(values, probability):
        non_null_values = [value for value in values if value is not None]
        return (
            float(np.quantile(non_null_values, probability))
            if non_null_values
            else None
        )

    return [
        {
            "name": name,
            "size": len(values),
            **{
                label: compute_quantile(values, q.share)
                for label, q in QUANTILES.items()
            },
        }
        for name, values in GROUPS.items()
    ]


@pytest.fixture
def rows(spark):
    pairs = [(name, value) for name, values in GROUPS.items() for value in values]
    return create_literal_df(spark, pairs, "name string, value double")


def test_group_quantiles_match_numpy(rows, any_tasks):
    assert_same_rows(
        group_quantiles(rows, ["name"], QUANTILES, F.count("*").alias("size")),
        expected_rows(),
    )


def test_quantiles_from_counts_match_numpy(rows, any_tasks):
    counts_df = rows.groupBy("name", "value").count()
    assert_same_rows(
        quantiles_from_counts(
            counts_df, ["name"], QUANTILES, F.sum("count").alias("size")
        ),
        expected_rows(),
    )


def test_quantiles_stay_exact_with_poor_estimates_and_coarse_histograms(
    rows, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(quantiles, "BINS", 64)
    monkeypatch.setattr(quantiles, "FIRST_GUESS_MARGIN", 0.0)
    assert_same_rows(
        group_quantiles(rows, ["name"], QUANTILES, F.count("*").alias("size")),
        expected_rows(),
    )
