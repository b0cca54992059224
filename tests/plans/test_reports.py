"""Tests for business reports."""

from datetime import date
from decimal import Decimal

from feira.functions.dates import utc
from feira.plans import reports, reports_sql
from tests.rows import item, order, product
from tests.support import for_each_query, collect_tuples, write_tables


@for_each_query(
    {
        reports.top_categories: reports_sql.TOP_CATEGORIES,
        reports.monthly_trend: reports_sql.MONTHLY_TREND,
        reports.segment_summary: reports_sql.SEGMENT_SUMMARY,
        reports.sellers_by_state: reports_sql.SELLERS_BY_STATE,
        reports.payments_by_state: reports_sql.PAYMENTS_BY_STATE,
        reports.delivery_by_state: reports_sql.DELIVERY_BY_STATE,
        reports.order_totals: reports_sql.ORDER_TOTALS,
        reports.state_dashboard: reports_sql.STATE_DASHBOARD,
        reports.payments_in_periods: reports_sql.PAYMENTS_IN_PERIODS,
        reports.open_orders: reports_sql.OPEN_ORDERS,
    }
)
def test_matches_sql(compare_with_sql, query, sql):
    compare_with_sql(query, sql)


def test_weights_months_equally_and_counts_order_in_each_category(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        categories=[
            {"product_category_name": "cama", "product_category_name_english": "bed"}
        ],
        products=[product("p1", "cama"), product("p2", "untranslated")],
        shop_orders=[
            order("o1", purchased="2018-01-01"),
            order("o2", purchased="2018-02-01"),
            order("o3", "shipped"),
        ],
        order_items=[
            *(item("o1", item_id, 10) for item_id in (1, 2, 3, 3)),
            item("o2", 1, 50, freight=1),
            item("o2", 2, 5, product_id="p2"),
            item("o3", 1, 999),
        ],
    )
    assert collect_tuples(reports.top_categories(spark, data_dir)) == [
        (1, "bed", Decimal(81), 2, Decimal(30)),
        (2, "sin_categoria", Decimal(5), 1, Decimal(5)),
    ]
    assert collect_tuples(reports.monthly_trend(spark, data_dir)) == [
        (date(2018, 1, 1), 1, 30),
        (date(2018, 2, 1), 2, 56),
    ]


def test_dashboard_filters_by_state_and_start_date(spark, small_dir):
    recent_rows, all_time_rows = (
        collect_tuples(reports.state_dashboard(spark, small_dir, ["SP"], utc(year)))
        for year in (2018, 2000)
    )
    assert [row[0] for row in recent_rows + all_time_rows] == ["SP", "SP"]
    assert recent_rows[0][1] < all_time_rows[0][1]
