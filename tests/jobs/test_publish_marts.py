"""Tests for building and publishing the data marts."""

from feira.jobs import publish_marts, publish_marts_sql
from feira.plans import marts, marts_sql, reports, reports_sql
from feira.sources.tables import Tables
from tests.rows import order, payment
from tests.support import (
    assert_same_rows,
    parse_utc,
    for_each_query,
    run_sql,
    collect_tuples,
    write_tables,
)


@for_each_query(
    {
        publish_marts.publish_sales: marts_sql.SALES_BY_CATEGORY_MONTH,
        publish_marts.publish_segments: marts_sql.CUSTOMER_SEGMENTS,
        publish_marts.publish_sellers: marts_sql.SELLER_PERFORMANCE,
        publish_marts.refresh_after_changes: publish_marts_sql.CONTROL_TOTALS,
    }
)
def test_matches_reference_sql(compare_with_sql, query, sql):
    compare_with_sql(query, sql)


def test_five_customers_get_distinct_rfm_quintiles(spark, tmp_path):
    spend_by_customer = {"a": 50, "b": 40, "c": 10, "d": 20, "e": 30}
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            order(
                customer_id,
                customer_id=customer_id,
                purchased=f"2018-03-0{9 - days_ago}",
            )
            for days_ago, customer_id in enumerate(spend_by_customer)
        ],
        order_payments=[
            payment(order_id, 1, amount)
            for order_id, amount in spend_by_customer.items()
        ],
    )
    mart = publish_marts.publish_segments(
        spark, data_dir, as_of=parse_utc("2018-03-08 12:00")
    )
    assert collect_tuples(
        mart, "customer_id", "days_since_last", "rfm_score", "segment"
    ) == [
        ("a", 0, 111, "champion"),
        ("b", 0, 222, "loyal"),
        ("c", 1, 335, "big_spender"),
        ("d", 2, 444, "at_risk"),
        ("e", 3, 553, "at_risk"),
    ]


def test_reports_read_last_committed_version(spark, odd_dir, store, stopped):
    tables = Tables(spark, odd_dir)
    publish_marts.refresh_marts(store, tables["shop_orders"], tables)
    with stopped():
        publish_marts.refresh_marts(store, tables["shop_orders"].limit(0), tables)
    for report, sql in {
        reports.top_categories: reports_sql.TOP_CATEGORIES,
        reports.segment_summary: reports_sql.SEGMENT_SUMMARY,
        reports.sellers_by_state: reports_sql.SELLERS_BY_STATE,
    }.items():
        assert_same_rows(report(spark, store.root), run_sql(sql, odd_dir))


def test_refresh_retries_all_marts_after_build_failure(
    spark, odd_dir, store, monkeypatch
):
    build_calls, original_build = [], marts.build

    def build_with_transient_failure(name, *args):
        build_calls.append(name)
        if build_calls.count(name) == 1 and name == marts.SELLERS:
            raise OSError("made-up failure")
        return original_build(name, *args)

    monkeypatch.setattr(marts, "build", build_with_transient_failure)
    tables = Tables(spark, odd_dir)
    publish_marts.refresh_marts(store, tables["shop_orders"], tables)
    assert sorted(build_calls) == sorted(
        [marts.SALES, marts.SEGMENTS, marts.SELLERS] * 2
    )
    assert (store.latest_version(), set(store.snapshot().tables)) == (
        1,
        set(build_calls),
    )
