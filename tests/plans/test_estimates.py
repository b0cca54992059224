"""Tests for sketch-based estimates against exact results."""

import math

import pytest

from feira.plans import estimates
from tests.support import collect_dicts, run_sql, sample_dir

EXACT_COUNTS_SQL = """
SELECT coalesce(month, 'all') AS period, count(*) AS item_rows, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers, count(DISTINCT seller_id) AS sellers,
    count(DISTINCT product_id) AS products
FROM order_items JOIN (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS month FROM shop_orders) USING (order_id)
GROUP BY ROLLUP (month) HAVING item_rows > 0
"""

SORTED_LATENCIES_SQL = """
SELECT suite, engine, label, concurrency, list(latency_ms ORDER BY latency_ms) AS latencies FROM query_timings
WHERE suite <> 'tuning' AND error_message IS NULL AND latency_ms IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request) -> str:
    """Return the dataset directory. Only the large dataset exceeds the capacity of a sketch."""
    return (
        sample_dir("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimated = {
        row.pop("period"): row
        for row in collect_dicts(estimates.distinct_counts(spark, data_dir))
    }
    exact = {row.pop("period"): row for row in run_sql(EXACT_COUNTS_SQL, data_dir)}
    assert estimated == {
        period: pytest.approx(row, rel=0.05) for period, row in exact.items()
    }
    assert all(
        estimated[period]["item_rows"] == row["item_rows"]
        for period, row in exact.items()
    )


def test_latency_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact = {
        tuple(row.values())[:4]: row["latencies"]
        for row in run_sql(SORTED_LATENCIES_SQL, data_dir)
    }
    estimated = {
        tuple(row[:4]): row
        for row in estimates.latency_percentiles(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for step, latencies in exact.items():
        count = len(latencies)
        assert estimated[step].n == count
        for percentile in (50, 95, 99):
            lower_bound = latencies[
                max(math.floor((percentile / 100 - 0.001) * count) - 1, 0)
            ]
            upper_bound = latencies[
                min(math.ceil((percentile / 100 + 0.001) * count), count - 1)
            ]
            assert lower_bound <= estimated[step][f"p{percentile}_ms"] <= upper_bound
