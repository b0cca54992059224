"""Integration tests for jobs that share a loaded store. All test data is synthetic."""

import re
import shutil
from datetime import date

import pytest

from feira.domain import Period
from feira.jobs import (
    load,
    masters,
    order_collection,
    order_history,
    order_table,
    publish_marts,
    sync,
    upkeep,
)
from feira.plans import documents, marts, reports
from feira.sources.scratch import create_literal_df
from feira.sources.store import Store
from feira.sources.tables import Tables
from feira.streaming import live_tables
from tests.rows import address, change, customer, item, order, payment, product
from tests.support import (
    add_file,
    parse_utc,
    executed_plan,
    export_tables,
    collect_tuples,
    write_tables,
)


def create_exports(spark, base_dir, **tables):
    return export_tables(
        Tables(spark, write_tables(base_dir, **tables)), base_dir / "exports"
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("shop")
    exports = create_exports(
        spark,
        base_dir,
        geolocation=[address(1, 1000, -46.0, -23.0)],
        customers=[customer("c1"), customer("idle")],
        sellers=[{"seller_id": "s1"}],
        products=[product("p1", "cama"), product("unsold", "cama")],
        shop_orders=[order("o1"), order("o2", "shipped", purchased="2017-05-01")],
        order_items=[item("o1", 1, 10), item("o2", 1, 7)],
        order_payments=[payment("o1", 1, 10), payment("o2", 1, 7)],
    )
    load.load_and_publish(exports, Store(spark, base_dir / "store"))
    return base_dir / "store"


@pytest.fixture
def shop(spark, loaded, tmp_path) -> Store:
    shutil.copytree(loaded, tmp_path / "store")
    return Store(spark, tmp_path / "store")


def monthly_revenue(shop):
    return collect_tuples(
        reports.monthly_trend(shop.spark, shop.root), "year_month", "revenue"
    )


def test_changed_purchase_time_does_not_double_count_revenue(spark, shop):
    add_file(
        shop.root,
        "order_changes",
        [change(1, "2019-01-20", order("o1", purchased="2018-07-01"))],
    )
    order_table.insert_new_orders(spark, shop.root)
    assert collect_tuples(
        publish_marts.publish_sales(spark, shop.root), "items_count", "gross_sales"
    ) == [(1, 10)]
    assert collect_tuples(
        marts.build(marts.SELLERS, Tables(spark, shop.root)),
        "total_orders",
        "gross_sales",
    ) == [(1, 10)]
    assert collect_tuples(
        reports.order_totals(spark, shop.root, parse_utc("2018-01-01"))
    ) == [("o1", "SP", 10)]
    assert collect_tuples(
        sync.full_order_sync(spark, shop.root), "order_id", "payment_total"
    ) == [("o1", 0.0), ("o2", 7.0)]


def test_later_export_can_reuse_order_id_with_separate_line_items(
    spark, shop, tmp_path
):
    new_tables = {
        "shop_orders": [order("o1", purchased="2019-01-05")],
        "order_items": [item("o1", 1, 3)],
    }
    load.load_tables(
        create_exports(spark, tmp_path, **new_tables), shop, list(new_tables)
    )
    assert monthly_revenue(shop) == [(date(2018, 3, 1), 10), (date(2019, 1, 1), 3)]
    totals = order_history.order_totals(shop.snapshot()).where("order_id = 'o1'")
    assert collect_tuples(totals, "items_total", "payment_total") == [(3, 0), (10, 10)]

    raw = Tables(spark, tmp_path)
    version = shop.latest_version()
    export = order_history.OrderExport(
        raw["shop_orders"], raw["order_items"], raw["order_payments"]
    )
    assert (order_history.append_export(shop, export), shop.latest_version()) == (
        0,
        version,
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.order_totals,
        reports.state_dashboard,
        reports.payments_by_state,
        reports.payments_in_periods,
    ],
)
def test_payment_reports_prune_partitions_and_skip_deduplication(spark, shop, report):
    plan = executed_plan(report(spark, shop.root))
    assert re.search(r"PartitionFilters: \[.*purchase_year", plan)
    assert re.search(r"PartitionFilters: \[.*partition_name", plan)
    assert "payment_sequential" not in plan


def test_single_order_batch_prunes_line_partitions_by_year(spark, shop):
    tables = Tables(spark, shop.root)
    plan = executed_plan(
        documents.build_documents_for_orders(
            tables["shop_orders"].where("order_id = 'o2'"), tables
        )
    )
    assert (
        len(re.findall(r"PartitionFilters: \[.*purchase_year#\d+ <= 2017", plan)) == 2
    )


def test_document_totals_prune_partitions_and_reflect_changed_purchase_time(
    spark, shop
):
    def get_recent_totals():
        return order_collection.totals_by_state(
            spark, shop.root, periods=[Period("recent", parse_utc("2018-01-01"))]
        )

    assert re.search(
        r"PartitionFilters: \[.*purchase_year#\d+ >= 2018",
        executed_plan(get_recent_totals()),
    )
    assert collect_tuples(get_recent_totals()) == [("recent", "SP", 1, 10)]
    add_file(
        shop.root,
        "order_changes",
        [change(1, "2019-01-20", order("o2", purchased="2018-05-01"))],
    )
    live_tables.follow_documents(spark, shop.root)
    assert collect_tuples(get_recent_totals(), "documents") == [(2,)]


def test_streaming_and_batch_jobs_share_tables(spark, shop):
    changes = [
        change(1, "2019-01-20", order("o2", purchased="2017-05-01")),
        change(2, "2019-01-21", order("o3"), "INSERT"),
    ]
    add_file(shop.root, "order_changes", changes)
    live_tables.follow_shop(spark, shop.root)
    assert monthly_revenue(shop) == [(date(2017, 5, 1), 7), (date(2018, 3, 1), 10)]
    assert collect_tuples(order_collection.stale_documents(spark, shop.root)) == []

    publish_marts.publish_sales(spark, shop.root)
    order_table.add_year_partition(shop, 2015)
    add_file(
        shop.root, "order_changes", [change(3, "2019-01-22", order("o1"), "DELETE")]
    )
    assert collect_tuples(live_tables.follow_shop(spark, shop.root)) == [
        ("after", date(2017, 5, 1), 1, 1, 7, 7, 1),
        ("after", date(2018, 3, 1), 1, 1, 0, 0, 0),
        ("before", date(2017, 5, 1), 1, 1, 7, 0, 0),
        ("before", date(2018, 3, 1), 1, 1, 10, 10, 1),
    ]
    assert collect_tuples(
        reports.order_totals(spark, shop.root, parse_utc("2017-01-01"))
    ) == [("o2", "SP", 7)]
    version = shop.latest_version()
    live_tables.follow_shop(spark, shop.root)
    assert shop.latest_version() == version


def test_edited_product_is_timestamped_and_synced_to_catalog(spark, shop):
    sync.sync_products(Tables(spark, shop.root), shop, "full")
    edits = create_literal_df(
        spark,
        [("p1", "mesa"), ("unknown", "x")],
        "product_id string, product_category_name string",
    )
    assert masters.apply_edits(shop, "products", edits) == 1
    run = sync.sync_products(Tables(spark, shop.root), shop, "incremental")
    assert (run.inserted, run.updated, run.total_documents) == (0, 1, 2)
    assert collect_tuples(
        shop.read(documents.PRODUCTS), "category.name_pt", "last_run"
    ) == [("cama", 1), ("mesa", 2)]
    with pytest.raises(ValueError, match="more than once"):
        masters.apply_edits(shop, "products", edits.union(edits))


def test_deletes_apply_referential_actions_in_one_commit(spark, shop):
    add_file(
        shop.root,
        "promotions",
        [{"promotion_id": name, "product_id": name} for name in ("p1", "unsold")],
    )
    tables = Tables(spark, shop.root)
    version = shop.latest_version()
    requests = {name: tables[name] for name in ("products", "customers", "categories")}
    assert collect_tuples(
        masters.delete_rows(tables, shop, requests, parse_utc("2030-01-01"))
    ) == [
        ("categories", "cama", "deleted", 0),
        ("customers", "c1", "refused", 2),
        ("customers", "idle", "deleted", 0),
        ("products", "p1", "refused", 2),
        ("products", "p1", "set_null", 0),
        ("products", "unsold", "deleted", 0),
        ("promotions", "unsold", "cascaded", 0),
    ]
    assert collect_tuples(
        shop.read("products"), "product_category_name", "updated_at"
    ) == [(None, parse_utc("2030-01-01"))]
    assert collect_tuples(shop.read("promotions"), "promotion_id") == [("p1",)]
    masters.delete_rows(tables, shop, requests)
    assert shop.latest_version() == version + 1


def test_compares_actual_and_expected_row_counts(shop, caplog):
    assert collect_tuples(
        upkeep.compare_counts(shop, {"customers": 2, "sellers": 3, "absent": 1})
    ) == [
        ("absent", 1, 0, -1, False),
        ("customers", 2, 2, 0, True),
        ("sellers", 3, 1, -2, False),
    ]
    assert "absent is empty" in caplog.text
