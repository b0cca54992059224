"""Tests for exploration, quality checks and reports against hand-computed results on a small dataset."""

import pytest

from feira.plans import exploration, load_tests, profiling, quality, reports
from tests.rows import customer, item, order, payment, product, review
from tests.support import parse_utc, collect_tuples, write_tables


def with_delivery_dates(row, delivered_date, estimated_date):
    return row | {
        "order_delivered_customer_date": delivered_date,
        "order_estimated_delivery_date": estimated_date,
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    base_timing = {
        "run_id": 1,
        "suite": "scalability",
        "engine": "document",
        "concurrency": 10,
    }
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        categories=[
            {"product_category_name": "cama", "product_category_name_english": "bed"}
        ],
        customers=[
            customer("c1") | {"login_email": "a@b"},
            customer("c2") | {"customer_state": "rj"},
        ],
        products=[product("p1"), product("p2", "nova")],
        shop_orders=[
            with_delivery_dates(
                order("o1", purchased="2018-01-01 10:00"),
                "2018-01-03 22:00",
                "2018-01-06 10:00",
            ),
            with_delivery_dates(
                order("o2", purchased="2018-01-07 23:00"),
                "2018-01-13 23:00",
                "2018-01-12 23:00",
            ),
            order("o3", customer_id="c2", purchased="2016-12-31 23:00"),
            order("o4", "Lost", "nobody", "2018-02-01 10:00"),
        ],
        order_items=[
            item("o1", 1, 10),
            item("o1", 1, 10),
            item("o2", 1, 40),
            item("gone", 0, 20, product_id="p2"),
        ],
        order_payments=[
            *[payment("o1", 1, 10)] * 2,
            payment("o2", 1, 31),
            payment("o2", 2, 9, "voucher"),
        ],
        order_reviews=[
            review(1, None, "bom", 5),
            review(2, None, "", 5),
            review(3, None, None, 2),
        ],
        query_timings=[
            base_timing | {"label": label, "latency_ms": ms}
            for label, ms in [("A", 10), ("C", 11), ("C", 31)]
        ],
    )


def test_lines_per_order(spark, shop):
    expected = [("order_items", 1, 2), ("order_items", 2, 1), ("order_payments", 2, 2)]
    assert collect_tuples(exploration.lines_per_order(spark, shop)) == expected


def test_order_volume_by_month_weekday_and_hour(spark, shop):
    assert collect_tuples(
        exploration.monthly_volume(spark, shop), "year_month", "orders", "last_purchase"
    ) == [
        ("2016-12", 1, parse_utc("2016-12-31 23:00")),
        ("2018-01", 2, parse_utc("2018-01-07 23:00")),
        ("2018-02", 1, parse_utc("2018-02-01 10:00")),
    ]
    matrix = collect_tuples(
        exploration.weekday_hour_matrix(spark, shop), "weekday", "h10", "h23", "total"
    )
    assert [row for row in matrix if row[-1]] == [
        (0, 1, 0, 1),
        (3, 1, 0, 1),
        (5, 0, 1, 1),
        (6, 0, 1, 1),
    ]
    assert len(matrix) == 7


def test_value_counts(spark, shop):
    status_counts_df = (
        exploration.value_counts(spark, shop)
        .where("field = 'order_status'")
        .drop("field")
    )
    assert collect_tuples(status_counts_df) == [
        ("Lost", 1, 25, 2),
        ("delivered", 3, 75, 1),
    ]


def test_category_sales_and_scores(spark, shop):
    assert collect_tuples(exploration.best_selling_categories(spark, shop)) == [
        (1, "bed", 3, 10)
    ]
    assert collect_tuples(exploration.category_scores(spark, shop, min_scores=6)) == [
        ("bed", 6, 4)
    ]


def test_review_scores(spark, shop):
    scores_df = exploration.review_scores(spark, shop).drop("share_pct")
    assert collect_tuples(scores_df) == [(2, 1, 100, 4, 5), (5, 2, 50, 4, 5)]


def test_delivery_metrics(spark, shop):
    assert collect_tuples(exploration.delivery_metrics(spark, shop)) == [
        (3, 1, pytest.approx(100 / 3), 4, 5, -1)
    ]
    assert collect_tuples(reports.delivery_by_state(spark, shop)) == [
        ("SP", 2, 4.25, 0.75)
    ]


def test_payments_by_state(spark, shop):
    assert collect_tuples(reports.payments_by_state(spark, shop)) == [
        ("SP", "boleto", 2, 20.5, 1, 1),
        ("SP", "voucher", 1, 9, 1, 2),
    ]


def test_profiling_reports(spark, shop):
    profile_df = profiling.table_profile(spark, shop).where(
        "table_name IN ('order_items', 'shop_orders')"
    )
    assert collect_tuples(profile_df) == [
        ("order_items", 4, 7, 0, 0, 1),
        ("shop_orders", 4, 8, 12, 37.5, 0),
    ]
    null_counts_df = profiling.null_report(spark, shop).where(
        "column_name = 'order_delivered_customer_date'"
    )
    assert collect_tuples(null_counts_df, "nulls", "null_pct") == [(2, 50)]
    patterns_df = profiling.null_patterns(spark, shop).where(
        "table_name = 'shop_orders'"
    )
    assert collect_tuples(
        patterns_df.selectExpr("size(missing_columns)", "row_count", "share_pct")
    ) == [(2, 2, 50), (4, 2, 50)]
    price_stats_df = profiling.describe_numbers(spark, shop).where(
        "column_name = 'price'"
    )
    assert collect_tuples(price_stats_df) == [
        ("order_items", "price", 4, 20, pytest.approx(200**0.5), 10, 10, 15, 25, 40)
    ]


def test_value_key_and_referential_integrity_violations(spark, shop):
    assert collect_tuples(
        quality.value_violations(spark, shop).where("violations > 0").drop("table_name")
    ) == [
        ("customer_state", 2, 1),
        ("login_email", 2, 1),
        ("order_item_id", 4, 1),
        ("order_status", 4, 1),
    ]
    duplicate_keys_df = (
        quality.key_violations(spark, shop)
        .where("repeated_keys > 0")
        .drop("key_columns")
    )
    assert collect_tuples(duplicate_keys_df) == [
        ("order_items", 4, 3, 1, 2),
        ("order_payments", 4, 3, 1, 2),
    ]
    assert collect_tuples(
        quality.integrity_report(spark, shop).where("NOT intact"),
        "parent_table",
        "orphan_rows",
    ) == [
        ("customers", 1),
        ("sellers", 4),
        ("shop_orders", 1),
    ]


def test_scaling_factor(spark, shop):
    factors = collect_tuples(
        load_tests.scaling_factor(spark, shop), "label", "n_orders", "p95_ms", "factor"
    )
    assert factors == [
        ("A", 1, 10, pytest.approx(3)),
        ("C", 4, pytest.approx(30), pytest.approx(3)),
    ]
