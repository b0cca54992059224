"""Tests for surrogate key assignment."""

from feira.jobs import rekey
from tests.rows import customer, item, order, product
from tests.support import assert_same_rows, run_sql, collect_tuples, write_tables

MAPPABLE_LINES_SQL = """
SELECT DISTINCT order_id, order_item_id, product_id, seller_id, customer_id FROM order_items
JOIN shop_orders USING (order_id) JOIN customers USING (customer_id) JOIN products USING (product_id)
JOIN sellers USING (seller_id)
"""


def test_order_lines_with_valid_foreign_keys_get_mapped_surrogate_keys(
    spark, data_dir, store
):
    order_lines = rekey.assign_surrogate_keys(spark, data_dir, store.root)
    assert_same_rows(
        order_lines.select(order_lines.columns[:5]),
        run_sql(MAPPABLE_LINES_SQL, data_dir),
    )
    for entity in rekey.SOURCE_TABLES:
        key_map = dict(collect_tuples(store.read(f"{entity}_keys")))
        assert len(set(key_map.values())) == len(key_map)
        assert (
            set(collect_tuples(order_lines, f"{entity}_id", f"{entity}_key"))
            <= key_map.items()
        )


def test_surrogate_keys_are_stable_across_datasets(
    spark, odd_dir, store, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path,
        customers=[customer()],
        sellers=[{"seller_id": "s1"}],
        products=[product()],
        shop_orders=[order("o1")],
        order_items=[item("o1", 1, 5), item("o1", 2, 5, product_id="unknown")],
    )
    with caplog.at_level("INFO", "feira"):
        (id_key_pair,) = collect_tuples(
            rekey.assign_surrogate_keys(spark, data_dir), "order_id", "order_key"
        )
    assert "1 order lines rekeyed, 1 skipped" in caplog.text
    rekey.assign_surrogate_keys(spark, odd_dir, store.root)
    assert id_key_pair in collect_tuples(store.read("order_keys"))
