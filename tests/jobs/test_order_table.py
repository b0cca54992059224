"""Tests for the orders table and its yearly partitions."""

import re

from feira.functions.dates import utc
from feira.jobs import order_table, order_table_sql
from feira.sources.order_years import ORDERS, declared_years, create_orders_table
from feira.sources.tables import Tables
from tests.support import executed_plan, for_each_query, read_csv, collect_tuples


@for_each_query(
    {
        order_table.extend_years: order_table_sql.EXTENDED_YEAR_PARTITIONS,
        order_table.insert_new_orders: order_table_sql.ORDERS_AFTER_INSERT,
        order_table.orders_between: order_table_sql.ORDERS_BETWEEN,
        order_table.count_orders: order_table_sql.ORDER_COUNTS,
        order_table.find_orders: order_table_sql.ORDER_LOOKUP,
    }
)
def test_matches_reference_sql(compare_with_sql, query, sql):
    compare_with_sql(query, sql)


def test_add_year_partition_rewrites_only_default_partition(
    spark, odd_dir, store, stopped
):
    before = create_orders_table(
        store, Tables(spark, odd_dir)["shop_orders"], [2017, 2018]
    )
    with stopped():
        order_table.add_year_partition(store, 2016)
    assert declared_years(store.snapshot()) == [2017, 2018]
    assert [order_table.add_year_partition(store, 2016) for _ in range(2)] == [
        True,
        False,
    ]

    after = store.snapshot()
    rewritten = (
        after.tables[ORDERS].folders.keys() - before.tables[ORDERS].folders.keys()
    )
    assert {partition_dir.rpartition("=")[2] for partition_dir in rewritten} == {
        "orders_2016",
        "orders_default",
    }
    assert collect_tuples(after.read(ORDERS), "order_id") == collect_tuples(
        before.read(ORDERS), "order_id"
    )


def test_date_range_query_prunes_partitions(spark, odd_dir, store):
    def get_scanned_partitions(start, end):
        plan = executed_plan(
            order_table.orders_between(spark, odd_dir, store.root, start, end)
        )
        return set(
            re.findall(r"orders_\w+", re.search(r"PartitionFilters: .*", plan)[0])
        )

    assert get_scanned_partitions(utc(2018), utc(2018, 12, 31)) == {"orders_2018"}
    assert get_scanned_partitions(utc(2020, 6), utc(2021)) == {
        "orders_2020",
        "orders_default",
    }


def test_insert_new_orders_is_idempotent(spark, odd_dir, store):
    first_run, second_run = (
        order_table.insert_new_orders(spark, odd_dir, store.root) for _ in range(2)
    )
    assert first_run.count() == second_run.count()
    assert (
        not first_run.where("inserted").isEmpty()
        and second_run.where("inserted").isEmpty()
    )


def test_order_id_filter_is_pushed_down(spark, odd_dir):
    results = order_table.find_orders(spark, odd_dir, order_ids=["o1", "unknown", "o1"])
    assert collect_tuples(results, "order_id", "found") == [
        ("o1", True),
        ("unknown", False),
    ]
    assert re.search(r"PushedFilters: .*In\(order_id", executed_plan(results))


def test_counts_are_exported(spark, odd_dir, tmp_path):
    counts = order_table.count_orders(spark, odd_dir, report_dir=tmp_path)
    exported = read_csv(tmp_path, "*/counts.csv/*.csv")
    assert sorted(
        (row["window_name"], int(row["n_orders"])) for row in exported
    ) == collect_tuples(counts)


def test_store_used_as_data_dir_is_read_in_place(spark, odd_dir, store):
    create_orders_table(store, Tables(spark, odd_dir)["shop_orders"])
    files = order_table.orders_between(spark, store.root).inputFiles()
    assert files and all(store.root in file for file in files)


def test_each_file_is_sorted_by_purchase_time(spark, odd_dir, store):
    for file in (
        create_orders_table(store, Tables(spark, odd_dir)["shop_orders"])
        .read(ORDERS)
        .inputFiles()
    ):
        purchase_timestamps = [
            row.order_purchase_timestamp for row in spark.read.parquet(file).collect()
        ]
        assert purchase_timestamps == sorted(purchase_timestamps)
