"""Tests for the audit log and snapshots."""

import json

from feira.jobs import audit, order_table
from feira.plans import changes, changes_sql
from feira.sources.tables import Tables
from feira.streaming import audit_trail, live_tables
from feira.streaming.feed import Pace
from tests.rows import change, order, product
from tests.support import (
    add_file,
    assert_same_rows,
    parse_utc,
    for_each_query,
    run_sql,
    collect_tuples,
    write_tables,
)


@for_each_query(
    {
        audit.snapshot_current_orders: changes_sql.SNAPSHOT_DIFFERENCES,
        audit.search_audit_log: changes_sql.ARRIVAL_ENTRIES,
        changes.table_activity: changes_sql.TABLE_ACTIVITY,
    }
)
def test_matches_reference_sql(compare_with_sql, query, sql):
    compare_with_sql(query, sql)


def test_audit_log_matches_reference_sql(spark, data_dir):
    entries = audit.write_audit_log(spark, data_dir).drop("changes")
    assert_same_rows(entries, run_sql(changes_sql.AUDIT_ENTRIES, data_dir))


def test_audit_log_with_skewed_key_matches_reference_sql(spark, odd_dir, tiny_tasks):
    assert_same_rows(
        audit.write_audit_log(spark, odd_dir).drop("changes"),
        run_sql(changes_sql.AUDIT_ENTRIES, odd_dir),
    )


def test_audit_entries_contain_full_rows_and_are_deduplicated(spark, store, tmp_path):
    feed = [
        change(1, "2019-01-20", order("o1", "created"), "INSERT"),
        change(2, "2019-01-21", order("o1", "shipped")),
    ]
    data_dir = write_tables(tmp_path, order_changes=feed)
    audit.write_audit_log(spark, data_dir, store.root)
    add_file(
        data_dir,
        "order_changes",
        [feed[1], change(3, "2019-01-22", order("o1", "shipped"), "DELETE")],
    )
    entries = collect_tuples(
        audit.write_audit_log(spark, data_dir, store.root), "change_id", "changes"
    )
    inserted, updated, deleted = (json.loads(payload) for _, payload in entries)
    assert updated == {
        "before": inserted["inserted_row"],
        "after": deleted["deleted_row"],
    }
    assert updated["after"]["order_purchase_timestamp"] == "2018-03-01T00:00:00.000000Z"
    assert len(updated["after"]) == 8

    pattern = {"deleted_row": {"order_approved_at": None}}
    assert collect_tuples(
        audit.search_audit_log(spark, data_dir, store.root, pattern), "change_id"
    ) == [(3,)]


def test_streaming_audit_log_matches_reference_sql(compare_with_sql):
    compare_with_sql(
        lambda *args: audit_trail.follow_audit_log(*args).drop("changes"),
        changes_sql.AUDIT_ENTRIES,
    )


def test_stream_resumes_audit_log_after_redelivery_and_crash(
    spark, store, stopped, tmp_path
):
    statuses = ["approved", "invoiced", "shipped", "delivered"]
    feed = [
        change(change_id, f"2019-01-2{change_id}", order("o1", status))
        for change_id, status in enumerate(statuses)
    ]
    data_dir = write_tables(
        tmp_path, shop_orders=[order("o1", "created")], order_changes=feed[:1]
    )
    audit.write_audit_log(spark, data_dir, store.root)
    add_file(data_dir, "order_changes", feed[:3])
    add_file(data_dir, "order_changes", feed[3:])
    with stopped(after_commits=1):
        audit_trail.follow_audit_log(
            spark, data_dir, store.root, Pace(max_files_per_batch=1)
        )
    entries = audit_trail.follow_audit_log(spark, data_dir, store.root)
    assert collect_tuples(entries, "change_id", "status_before") == list(
        enumerate(["created", *statuses[:3]])
    )


def test_history_is_preserved_after_stream_overwrites_orders(spark, tmp_path):
    feed = [
        change(1, "2019-01-20", order("o1", "shipped")),
        change(2, "2019-01-20", order("new", "created"), "INSERT"),
    ]
    initial_orders = [order("o1", "approved"), order("o2", "invoiced"), order("idle")]
    data_dir = write_tables(tmp_path, shop_orders=initial_orders, order_changes=feed)
    live_tables.follow_orders(spark, data_dir, data_dir)
    add_file(
        data_dir,
        "order_changes",
        [
            change(3 + i, "2019-01-21", order(order_id))
            for i, order_id in enumerate(["o1", "o2", "new"])
        ],
    )
    live_tables.follow_orders(spark, data_dir)

    expected_status_before = [
        (1, "approved"),
        (2, None),
        (3, "shipped"),
        (4, "invoiced"),
        (5, "created"),
    ]
    assert (
        collect_tuples(
            audit.write_audit_log(spark, data_dir), "change_id", "status_before"
        )
        == expected_status_before
    )
    assert collect_tuples(
        changes.table_activity(spark, data_dir).where("table_name = 'orders'")
    ) == [("orders", 4, 4, 4)]
    expected_diff = [("idle", "N"), ("new", "I"), ("o1", "U"), ("o2", "U")]
    assert (
        collect_tuples(
            audit.snapshot_current_orders(spark, data_dir), "order_id", "operation"
        )
        == expected_diff
    )


def test_order_inserted_from_feed_counts_as_one_insert(spark, tmp_path):
    feed = [change(1, "2019-01-20", order("new"), "INSERT")]
    data_dir = write_tables(tmp_path, shop_orders=[order("old")], order_changes=feed)
    order_table.insert_new_orders(spark, data_dir, data_dir)
    assert collect_tuples(
        changes.table_activity(spark, data_dir).where("table_name = 'orders'")
    ) == [("orders", 2, 2, 0)]


def test_record_snapshot_updates_timestamps_only_for_changed_rows(
    spark, store, tmp_path
):
    products_by_day = {
        "2019-01-01": [product("same"), product("edited"), product("dropped")],
        "2019-01-02": [
            product("same", updated_at="2030-01-01"),
            product("edited", None),
            product("added"),
        ],
    }
    for day, products in products_by_day.items():
        products_df = Tables(spark, write_tables(tmp_path / day, products=products))[
            "products"
        ]
        diff_df = audit.record_snapshot(
            store, "products", products_df, "product_id", parse_utc(day)
        )
    assert collect_tuples(diff_df) == [
        ("added", "I", [], parse_utc("2019-01-02")),
        ("dropped", "D", [], None),
        ("edited", "U", ["product_category_name"], parse_utc("2019-01-02")),
        ("same", "N", [], parse_utc("2019-01-01")),
    ]
    snapshot_rows = collect_tuples(
        store.read("products_snapshot"), "product_id", "updated_at"
    )
    assert snapshot_rows == collect_tuples(
        diff_df.where("operation != 'D'"), "product_id", "updated_at"
    )
    assert (
        "".join(
            operation
            for (operation,) in collect_tuples(
                store.read(audit.SNAPSHOT_AUDIT_LOG), "operation"
            )
        )
        == "DIIIIU"
    )
