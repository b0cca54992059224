"""Tests for table inventory, obsolete folder detection and bucketing."""

import re
from pathlib import Path

import pytest

from feira.jobs import order_table, order_table_sql, upkeep
from feira.plans import marts, marts_sql
from feira.sources.order_years import create_orders_table
from feira.sources.tables import Tables
from tests.support import assert_same_rows, executed_plan, run_sql, collect_tuples


def test_inventory_compares_actual_and_expected_row_counts(spark, store):
    for name, count in {"right": 2, "wrong": 3, "unchecked": 1, "bare": 0}.items():
        store.publish(name, spark.range(count))
    assert collect_tuples(
        upkeep.inventory(store, {"right": 2, "wrong": 2, "absent": 5}),
        "table_name",
        "rows",
        "status",
    ) == [
        ("absent", None, "missing"),
        ("bare", 0, "empty"),
        ("right", 2, "ok"),
        ("unchecked", 1, "ok"),
        ("wrong", 3, "unexpected"),
    ]


def test_only_folders_of_expired_versions_are_obsolete(spark, store):
    store.publish("steady", spark.range(1))
    oldest, *_ = [store.publish("changing", spark.range(1)) for _ in range(3)]
    Path(store.data_dir, "somebody else's").mkdir()
    ((path, size),) = collect_tuples(upkeep.obsolete_folders(store, kept_versions=2))
    assert size > 0 and all(path in file for file in oldest.read().inputFiles())
    assert oldest.read().count() == 1


@pytest.fixture
def colocated(spark, odd_dir, store):
    """Return a bucketed store with its catalog entries dropped to simulate a new session."""
    tables = Tables(spark, odd_dir)
    create_orders_table(store, tables["shop_orders"])
    for name in ("order_items", "order_payments", "sellers", "order_changes"):
        store.publish(name, tables[name])
    upkeep.colocate_orders(store, buckets=4)
    for table in spark.sql("SHOW TABLES LIKE 'feira_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    return store


def test_colocated_tables_join_without_shuffle(spark, odd_dir, colocated, tiny_tasks):
    mart = marts.build(marts.SELLERS, Tables(spark, colocated.root))
    assert_same_rows(mart, run_sql(marts_sql.SELLER_PERFORMANCE, odd_dir))
    assert set(re.findall(r"hashpartitioning\((\w+)#\d+, \d", executed_plan(mart))) == {
        "seller_id"
    }
    assert not re.search(r"hashpartitioning\(.*order_id", executed_plan(mart))


def test_colocated_tables_support_pruning_and_inserts(spark, odd_dir, colocated):
    for query, sql in {
        order_table.orders_between: order_table_sql.ORDERS_BETWEEN,
        order_table.insert_new_orders: order_table_sql.ORDERS_AFTER_INSERT,
    }.items():
        assert_same_rows(query(spark, colocated.root), run_sql(sql, odd_dir))
    assert colocated.read("shop_orders").count() == len(
        run_sql(order_table_sql.ORDERS_AFTER_INSERT, odd_dir)
    )
