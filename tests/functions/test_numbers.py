"""Tests for exact ratios and rounding."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feira.functions import numbers
from feira.sources.scratch import create_literal_df
from tests.support import evaluate


@pytest.mark.parametrize(
    ("numerator", "denominator", "expected"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("49999999999.99", 10**13, "0.00"),
        ("10.00", 3, "3.33"),
    ],
)
def test_ratio_rounds_half_away_from_zero_without_double_rounding(
    spark, numerator, denominator, expected
):
    rounded = numbers.rounded_ratio(F.col("a"), F.col("b"), 12, 2)
    assert evaluate(spark, rounded, a=Decimal(numerator), b=denominator) == Decimal(
        expected
    )


def test_division_by_zero_returns_null(spark):
    quotients = F.array(
        numbers.ratio("a", "b"), numbers.rounded_ratio(F.col("a"), F.col("b"), 12, 2)
    )
    assert evaluate(spark, quotients, a=1, b=0) == [None, None]


def test_mean_of_repeating_decimals_rounds_exact_half_up(spark):
    rows = [
        (Decimal("0.01"), 3),
        (Decimal("0.01"), 3),
        (Decimal("0.04"), 3),
        (Decimal("0.00"), 0),
    ]
    df = create_literal_df(spark, rows, "total decimal(20,2), items bigint")
    assert df.agg(numbers.rounded_mean_of_ratios("total", "items", 12)).first()[
        0
    ] == Decimal("0.01")
