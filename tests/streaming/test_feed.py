"""Tests for streaming jobs with late and duplicate changes, multiple micro-batches and crash recovery."""

import time
from concurrent.futures import ThreadPoolExecutor

from feira.streaming import live_tables, live_tables_sql, monitoring, monitoring_sql
from feira.streaming.feed import Pace
from tests import odd_market
from tests.rows import change, customer, item, order, product
from tests.support import (
    add_file,
    assert_same_rows,
    for_each_query,
    rewrite_file,
    run_sql,
    collect_tuples,
    write_tables,
)

STREAMS = {
    live_tables.follow_orders: live_tables_sql.LIVE_ORDERS,
    live_tables.follow_documents: live_tables_sql.LIVE_DOCUMENTS,
    live_tables.follow_sales: live_tables_sql.LIVE_SALES,
    monitoring.publish_notices: monitoring_sql.NOTICES,
    monitoring.count_changes: monitoring_sql.HOURLY_CHANGES,
}


@for_each_query(STREAMS)
def test_matches_reference_sql(compare_with_sql, query, sql):
    compare_with_sql(query, sql)


@for_each_query(STREAMS)
def test_result_is_unaffected_by_batching_late_data_redelivery_and_crash(
    spark, store, stopped, tmp_path, query, sql
):
    changes = odd_market.tables()["order_changes"]
    data_dir = write_tables(
        tmp_path, **odd_market.tables() | {"order_changes": changes[:70]}
    )
    add_file(data_dir, "order_changes", changes[50:150])
    single_file_trigger = Pace(max_files_per_batch=1)
    bootstrap_commits = 0 if query.__module__ == monitoring.__name__ else 1
    with stopped(after_commits=bootstrap_commits + 1):
        query(spark, data_dir, store.root, single_file_trigger)
    assert_same_rows(
        query(spark, data_dir, store.root, single_file_trigger), run_sql(sql, data_dir)
    )

    add_file(data_dir, "order_changes", changes[150:])
    add_file(data_dir, "order_changes", changes[:100])
    assert_same_rows(
        query(spark, data_dir, store.root, single_file_trigger), run_sql(sql, data_dir)
    )


def test_writes_only_affected_groups_and_ignores_late_update_after_delete(
    spark, store, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        products=[product()],
        shop_orders=[
            order("o1", purchased="2018-01-05"),
            order("o2", purchased="2018-02-05"),
        ],
        order_items=[item("o1", 1, 10), item("o2", 1, 20)],
        order_changes=[
            change(1, "2019-01-20", order("o1", purchased="2018-01-05"), "DELETE")
        ],
    )
    assert collect_tuples(
        live_tables.follow_sales(spark, data_dir, store.root), "gross_sales"
    ) == [(20,)]
    (patch,) = store.snapshot().tables[live_tables.LIVE_SALES.name].patches
    assert spark.read.parquet(f"{store.data_dir}/{patch}").count() == 1

    version = store.latest_version()
    add_file(data_dir, "order_changes", [change(2, "2019-01-19", order("o1"))])
    assert collect_tuples(
        live_tables.follow_sales(spark, data_dir, store.root), "gross_sales"
    ) == [(20,)]
    assert store.latest_version() == version


def test_interval_trigger_processes_new_files_until_stopped(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path, order_changes=[change(1, "2019-01-20", order("o1"))]
    )

    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 60
        while store.latest_version() < version and time.monotonic() < deadline:
            time.sleep(0.05)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            monitoring.publish_notices,
            spark,
            data_dir,
            store.root,
            Pace(interval="100 milliseconds"),
        )
        wait_for_version(1)
        add_file(data_dir, "order_changes", [change(2, "2019-01-21", order("o1"))])
        wait_for_version(2)
        for query in spark.streams.active:
            query.stop()
    assert collect_tuples(job.result(), "change_id") == [(1,), (2,)]


@for_each_query(STREAMS)
def test_handles_batches_too_large_to_broadcast(
    spark, tmp_path, tiny_tasks, query, sql
):
    changes = odd_market.tables()["order_changes"]
    data_dir = write_tables(
        tmp_path, **odd_market.tables() | {"order_changes": changes[:130]}
    )
    add_file(data_dir, "order_changes", changes[100:])
    assert_same_rows(
        query(spark, data_dir, pace=Pace(max_files_per_batch=1)), run_sql(sql, data_dir)
    )


@for_each_query(
    {
        query: sql
        for query, sql in STREAMS.items()
        if query.__module__ == live_tables.__name__
    }
)
def test_ingests_rows_loaded_between_runs(spark, store, tmp_path, query, sql):
    tables = odd_market.tables()
    appended_tables = ("shop_orders", "order_items", "order_changes")
    data_dir = write_tables(
        tmp_path, **tables | {name: tables[name][:90] for name in appended_tables}
    )
    query(spark, data_dir, store.root)
    for name in appended_tables:
        add_file(data_dir, name, tables[name][90:])
    assert_same_rows(query(spark, data_dir, store.root), run_sql(sql, data_dir))


def test_before_and_after_metrics_survive_crash_between_batches(
    spark, store, stopped, tmp_path
):
    changes = odd_market.tables()["order_changes"]
    data_dir = write_tables(
        tmp_path, **odd_market.tables() | {"order_changes": changes[:130]}
    )
    add_file(data_dir, "order_changes", changes[100:])
    with stopped(after_commits=3):
        live_tables.follow_shop(
            spark, data_dir, store.root, Pace(max_files_per_batch=1)
        )
    expected = run_sql(live_tables_sql.MONTHLY_METRICS, data_dir)
    assert_same_rows(live_tables.follow_shop(spark, data_dir, store.root), expected)


def test_same_size_file_edits_propagate_to_all_live_tables(spark, store, tmp_path):
    data_dir = write_tables(tmp_path, customers=[customer()], products=[product()])
    sizes = set()
    for purchased, price in [("2018-01-05", 10), ("2018-02-05", 11)]:
        orders = [order("o1", purchased=purchased)]
        items = [item("o1", 1, price)]
        sizes.add(
            rewrite_file(data_dir, "shop_orders", orders)
            + rewrite_file(data_dir, "order_items", items)
        )
        after_df = live_tables.follow_shop(spark, data_dir, store.root).where(
            "stage = 'after'"
        )
        assert collect_tuples(
            after_df.selectExpr("month(year_month)", "orders", "documents", "revenue")
        ) == [(price - 9, 1, 1, price)]
    assert len(sizes) == 1
