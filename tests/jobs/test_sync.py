"""Tests for syncing, validating and querying the document collections."""

import pytest

from feira.jobs import (
    order_collection,
    order_collection_sql,
    sync,
    sync_sql,
    upkeep,
    validation,
)
from feira.jobs.sync import EPOCH, SyncRun
from feira.plans import documents, quality_sql
from feira.sources.tables import Tables
from tests.rows import change, customer, item, order, payment, product, review
from tests.support import (
    add_file,
    arrow_table,
    assert_same_rows,
    parse_utc,
    for_each_query,
    collect_dicts,
    collect_tuples,
    write_tables,
)


@for_each_query(
    {
        sync.full_order_sync: sync_sql.FULLY_SYNCED_ORDERS,
        sync.caught_up_orders: sync_sql.INCREMENTALLY_SYNCED_ORDERS,
        sync.catch_up_log: sync_sql.INCREMENTAL_SYNC_LOG,
        sync.caught_up_catalog: sync_sql.INCREMENTALLY_SYNCED_CATALOG,
        order_collection.items_in_state: order_collection_sql.ITEMS_IN_STATE,
        order_collection.totals_by_state: order_collection_sql.TOTALS_BY_STATE,
        order_collection.find_documents: order_collection_sql.DOCUMENT_LOOKUP,
        order_collection.reconcile_statuses: order_collection_sql.RECONCILED_STATUSES,
        order_collection.stale_documents: order_collection_sql.STALE_DOCUMENTS,
        order_collection.attach_review_scores: order_collection_sql.ATTACHED_REVIEW_SCORES,
        validation.document_violations: quality_sql.DOCUMENT_VIOLATIONS,
    }
)
def test_matches_sql(compare_with_sql, query, sql):
    compare_with_sql(query, sql)


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    data_dir = write_tables(
        tmp_path,
        customers=[customer()],
        products=[product("p1", updated_at="2019-01-05")],
        shop_orders=[
            order("o1", "approved"),
            order("o2", "created"),
            order("stray", customer_id="unknown"),
        ],
        order_items=[item("o1", 2, 20), item("o1", 1, 70, 10), item("o1", 2, 20)],
        order_payments=[
            payment("o1", 2, 50, "voucher"),
            payment("o1", 1, 50, "boleto"),
        ],
        order_reviews=[
            review(1, None, None, 2),
            review(2, None, None, 4),
            review(3, None, None, 0),
        ],
    )
    return Tables(spark, data_dir)


def read_order_statuses(store) -> dict[str, str]:
    return dict(collect_tuples(store.read(documents.ORDERS), "order_id", "status"))


def test_item_and_payment_joins_do_not_fan_out(tables, store):
    assert sync.sync_orders(tables, store, "full") == SyncRun(0, 2, 2, 0, 2, EPOCH)
    assert sync.sync_orders(tables, store, "full") == SyncRun(0, 2, 0, 2, 2, EPOCH)
    assert collect_tuples(
        store.read(documents.ORDERS),
        "order_id",
        "items.price",
        "payment_total",
        "payment_type_main",
    ) == [
        ("o1", [70.0, 20.0], 100.0, "boleto"),
        ("o2", [], 0.0, None),
    ]


def test_full_sync_retains_orders_deleted_from_source(spark, tables, store):
    sync.sync_orders(tables, store, "full")
    remaining_orders = spark.createDataFrame(
        arrow_table("shop_orders", [order("o2", "shipped")])
    )
    sync.sync_orders(
        Tables(spark, tables.data_dir, {"shop_orders": remaining_orders}), store, "full"
    )
    assert read_order_statuses(store) == {"o1": "approved", "o2": "shipped"}


def test_high_water_mark_advances_only_on_successful_write(tables, store, stopped):
    sync.sync_orders(tables, store, "full")
    changes = [
        change(1, "2019-01-20", order("o1", "shipped")),
        change(2, "2019-01-21", order("o3"), "INSERT"),
    ]
    add_file(tables.data_dir, "order_changes", changes)
    with stopped():
        sync.sync_orders(tables, store, "incremental")
    assert read_order_statuses(store) == {"o1": "approved", "o2": "created"}
    assert sync.sync_orders(tables, store, "incremental") == SyncRun(
        1, 2, 1, 1, 3, parse_utc("2019-01-21")
    )

    version = store.latest_version()
    add_file(tables.data_dir, "order_changes", changes)
    assert sync.sync_orders(tables, store, "incremental").extracted == 0
    assert store.latest_version() == version


def test_late_change_is_applied_unless_superseded(tables, store):
    add_file(
        tables.data_dir,
        "order_changes",
        [change(1, "2019-01-25", order("o1", "delivered"))],
    )
    sync.sync_orders(tables, store, "incremental")
    late_changes = [
        change(2, "2019-01-22", order("o1", "shipped")),
        change(3, "2019-01-22", order("o2", "canceled")),
    ]
    add_file(tables.data_dir, "order_changes", late_changes)
    assert sync.sync_orders(tables, store, "incremental").high_water_mark == parse_utc(
        "2019-01-25"
    )
    assert read_order_statuses(store) == {"o1": "delivered", "o2": "canceled"}


def test_incremental_catalog_sync_extracts_only_new_rows(tables, store):
    first_run = sync.sync_products(
        tables, store, "full", run_at=parse_utc("2019-01-06")
    )
    assert first_run == SyncRun(1, 1, 1, 0, 1, parse_utc("2019-01-05"))
    add_file(tables.data_dir, "products", [product("p2", "", updated_at="2019-01-07")])
    assert (
        sync.sync_products(
            tables, store, "incremental", run_at=parse_utc("2019-01-08")
        ).extracted
        == 1
    )
    assert sync.sync_products(tables, store, "incremental").extracted == 0
    assert collect_tuples(
        store.read(documents.PRODUCTS), "product_id", "category", "etl_updated_at"
    ) == [
        ("p1", {"name_pt": "cama", "name_en": "cama"}, parse_utc("2019-01-06")),
        ("p2", None, parse_utc("2019-01-08")),
    ]


def test_attaching_scores_preserves_other_fields(spark, tables, store):
    sync.sync_orders(tables, store, "full")
    scores = {"o1": 4, "o2": None}
    expected = [
        row | {"review_score": scores[row["order_id"]]}
        for row in collect_dicts(store.read(documents.ORDERS))
    ]
    order_collection.attach_review_scores(spark, tables.data_dir, store.root)
    assert_same_rows(store.read(documents.ORDERS), expected)

    upkeep.compact_tables(store)
    assert len(store.snapshot().tables[documents.ORDERS].writes) == 1
    assert_same_rows(store.read(documents.ORDERS), expected)


def test_invalid_documents_are_stored_with_violated_rules(spark, tables, store):
    validation.document_violations(spark, tables.data_dir, store.root)
    assert collect_tuples(
        store.read("orders_summary_invalid"), "order_id", "broken_rules"
    ) == [("o2", ["min_items"])]
    assert collect_tuples(
        store.read("reviews_invalid"), "review_id", "broken_rules"
    ) == [("r3", ["score_range"])]


def test_catch_up_is_idempotent_and_preserves_high_water_mark(spark, tables, store):
    add_file(
        tables.data_dir,
        "order_changes",
        [change(1, "2019-02-20", order("o1", "shipped"))],
    )
    for job in (sync.caught_up_orders, sync.caught_up_catalog):
        first_result = collect_tuples(job(spark, tables.data_dir, store.root))
        version = store.latest_version()
        assert (
            collect_tuples(job(spark, tables.data_dir, store.root)),
            store.latest_version(),
        ) == (first_result, version)

    add_file(
        tables.data_dir,
        "order_changes",
        [change(2, "2019-02-21", order("o2", "shipped"))],
    )
    assert sync.catch_up_orders(tables, store, sync.BACKLOG_CUTOFFS) == [
        SyncRun(3, 1, 0, 1, 2, parse_utc("2019-02-21"))
    ]
