"""Tests for data quality reports on value, key and referential integrity violations."""

from feira.jobs.validation import document_violations
from feira.plans import quality, quality_sql
from tests.rows import customer, item, order, payment
from tests.support import for_each_query, collect_tuples, write_tables


@for_each_query(
    {
        quality.value_violations: quality_sql.VALUE_VIOLATIONS,
        quality.key_violations: quality_sql.KEY_VIOLATIONS,
        quality.integrity_report: quality_sql.INTEGRITY_REPORT,
        quality.reject_counts: quality_sql.REJECT_COUNTS,
        quality.payment_fanout: quality_sql.PAYMENT_FANOUT,
    }
)
def test_matches_sql(compare_with_sql, query, sql):
    compare_with_sql(query, sql)


def test_fanout_excludes_order_with_one_item_and_one_payment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        shop_orders=[order("simple"), order("mixed")],
        order_items=[
            item("simple", 1, 1),
            item("simple", 1, 1),
            *(item("mixed", item_id, 1) for item_id in (1, 2, 3)),
        ],
        order_payments=[
            payment("simple", 1, 9),
            payment("mixed", 1, 4),
            payment("mixed", 2, 6),
        ],
    )
    assert collect_tuples(quality.payment_fanout(spark, data_dir)) == [
        ("mixed", 3, 2, 10, 30, 6, 20)
    ]


def test_order_with_invalid_item_is_quarantined_with_all_items(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customers=[customer("c1")],
        shop_orders=[order("good"), order("bad")],
        order_items=[
            item("good", 1, 5),
            item("bad", 1, 3),
            item("bad", 2, -1),
            item("bad", 3, 4),
        ],
        order_payments=[payment("bad", 1, 6)],
    )
    document_violations(spark, data_dir, store.root)
    invalid_orders = collect_tuples(
        store.read("orders_summary_invalid"),
        "order_id",
        "items.price",
        "payment_total",
        "broken_rules",
    )
    assert invalid_orders == [("bad", [3, -1, 4], 6, ["item_minimum"])]
