"""Tests for behavior that matters at scale: pushdown, join strategies, skew, shuffles and task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feira.jobs import order_history, publish_marts, sync
from feira.plans import (
    documents,
    estimates,
    exploration,
    fuzzy,
    geography,
    marts,
    promotions,
    reports,
    routines,
)
from feira.sources.store import Transaction
from feira.sources.tables import Tables
from tests.support import assert_same_rows, executed_plan, collect_dicts, settings

SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def find_table_scan(table: str, plan: str) -> str:
    return re.search(rf"Location: .*/{table}\.parquet.*\n(.+\n)+", plan)[0]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = executed_plan(reports.state_dashboard(spark, small_dir))
    assert "GreaterThanOrEqual(order_purchase_timestamp" in find_table_scan(
        "shop_orders", plan
    )
    assert "In(customer_state" in find_table_scan("customers", plan)
    assert (
        "ReadSchema: struct<customer_id:string,customer_state:string>"
        in find_table_scan("customers", plan)
    )


@pytest.mark.parametrize(
    "query",
    [
        geography.warehouse_distances,
        geography.nearest_seller,
        geography.seller_reach,
        fuzzy.autocomplete,
        fuzzy.match_cities,
        promotions.discounted_items,
        routines.shipping_by_state,
        routines.category_completions,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, small_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        executed_plan(query(spark, small_dir)),
    )


def create_skewed_df(spark, **columns: str) -> DataFrame:
    """Build a large DataFrame where each column specified as "hot" has the same value in a third of the rows."""
    preset_exprs = {
        "hot": "if(id % 3 = 0, md5('0'), md5(string(id)))",
        "unique": "md5(string(id))",
    }
    return spark.range(30_000, numPartitions=8).selectExpr(
        *(f"{preset_exprs.get(spec, spec)} AS {name}" for name, spec in columns.items())
    )


def test_hot_product_key_triggers_skew_join(spark, tiny_tasks):
    items_df = create_skewed_df(
        spark,
        order_id="unique",
        order_item_id="1",
        product_id="hot",
        price="1.00",
        freight_value="0.50",
    )
    orders_df = create_skewed_df(
        spark,
        order_id="unique",
        order_status="'delivered'",
        order_purchase_timestamp="now()",
    )
    catalog_df = create_skewed_df(spark, product_id="unique", category="'bed'")
    with settings(spark, SMALL_PARTITION_CONF):
        assert "skew=true" in executed_plan(
            marts.sales_by_category_month(orders_df, items_df, catalog_df)
        )


@pytest.mark.parametrize(
    "query", [estimates.distinct_counts, exploration.category_scores]
)
def test_hot_order_keys_are_salted_without_changing_results(
    spark, small_dir, request, query
):
    expected = collect_dicts(query(spark, small_dir))
    request.getfixturevalue("tiny_tasks")
    salted_df = query(spark, small_dir)
    assert "_salt" in executed_plan(salted_df)
    assert_same_rows(salted_df, expected)


def test_report_on_store_reads_only_its_mart(spark, small_dir, store):
    publish_marts.publish_sales(spark, small_dir, store.root)
    files = reports.top_categories(spark, store.root).inputFiles()
    assert files and all(marts.SALES in file for file in files)


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, small_dir, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    tables = Tables(spark, small_dir)
    expected_df = documents.build_all_order_documents(tables)
    flaky_df = tables["shop_orders"].mapInArrow(
        fail_first_attempt, tables["shop_orders"].schema
    )
    run = sync.sync_orders(
        Tables(spark, small_dir, {"shop_orders": flaky_df}), store, "full"
    )
    assert run.inserted == expected_df.count()
    assert_same_rows(
        store.read(documents.ORDERS).select(expected_df.columns),
        collect_dicts(expected_df),
    )


def shuffle_keys(df: DataFrame) -> set[str]:
    return {
        re.sub(r"#\d+L?", "", key)
        for key in re.findall(r"hashpartitioning\((.*), \d+\)", executed_plan(df))
    }


def test_append_export_shuffles_only_on_order_id(spark, small_dir, store, monkeypatch):
    tables = Tables(spark, small_dir)
    original_append = Transaction.append
    keys = set()

    def spy_on_append(transaction, name, rows, partition_by):
        keys.update(shuffle_keys(rows))
        return original_append(transaction, name, rows, partition_by)

    monkeypatch.setattr(Transaction, "append", spy_on_append)
    export = order_history.OrderExport(
        tables["shop_orders"], tables["order_items"], tables["order_payments"]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        order_history.append_export(store, export)
    assert keys == {"order_id"}


def test_sales_mart_counts_orders_without_extra_shuffle(spark, small_dir, tiny_tasks):
    keys = shuffle_keys(marts.build(marts.SALES, Tables(spark, small_dir)))
    assert [key for key in keys if "year_month" in key] == ["year_month, category"]
