"""Tests for loading exports into a store. All file contents are synthetic."""

import pytest

from feira.jobs import load, sync
from feira.plans import documents, geography, quality, reports
from feira.sources.exports import Exports
from feira.sources.store import Store
from feira.sources.tables import Tables
from tests.rows import address, customer, item, order, payment, product, review
from tests.support import (
    parse_utc,
    export_tables,
    collect_dicts,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> Exports:
    """Exports with an out-of-country zip prefix whose rejection cascades to a customer, order, item and payment."""
    base_dir = tmp_path_factory.mktemp("shop")
    data_dir = write_tables(
        base_dir,
        geolocation=[
            address(9, 1000, -46.0, -23.0, "last"),
            address(1, 1000, -48.0, None, ""),
            address(5, 1000, 90.0, -24.0, " First"),
            address(2, 2000, 10.0, 50.0),
        ],
        categories=[
            {
                "product_category_name": "cama",
                "product_category_name_english": "bed",
                "specifications": '{"a":  1}',
            }
        ],
        customers=[
            customer("c1", 1000) | {"customer_unique_id": "A-B"},
            customer("abroad", 2000),
        ],
        sellers=[
            {"seller_id": "s1", "seller_zip_code_prefix": 1000},
            {"seller_id": "s2", "seller_state": "SPX"},
        ],
        products=[
            product("p1") | {"product_length_cm": 2, "product_photos_qty": 2},
            product("p2", "nova"),
        ],
        shop_orders=[
            order("o1"),
            order("old", purchased="2015-01-01"),
            order("o2", "Lost", "abroad"),
        ],
        order_items=[
            item("o1", 1, 10, 2),
            item("o1", 1, 10, 2),
            item("o1", 2, 0),
            item("o2", 0, -1, product_id="p9"),
        ],
        order_payments=[
            payment("o1", 1, 12),
            payment("o1", 2, 0, "cash"),
            payment("o2", 1, 5),
        ],
        order_reviews=[
            review(8, "later", None) | {"review_id": "r3"},
            review(3, "", ' a "b"\\\n📦 '),
            review(4, None, None, score=9),
        ],
    )
    return export_tables(Tables(spark, data_dir), base_dir / "exports")


@pytest.fixture(scope="module")
def loaded(spark, exports) -> Store:
    store = Store(spark)
    load.load_tables(exports, store)
    return store


EXPECTED_COUNTS = [
    ("categories", 1, 2, "OK"),
    ("customers", 2, 1, "OK"),
    ("geolocation", 4, 1, "OK"),
    ("order_items", 4, 2, "OK"),
    ("order_payments", 3, 1, "OK"),
    ("products", 2, 2, "OK"),
    ("sellers", 2, 2, "OK"),
    ("shop_orders", 3, 2, "OK"),
]


def test_rows_are_cleaned(loaded):
    assert collect_tuples(loaded.read("geolocation"), "lng", "lat", "city") == [
        (-46.0, -23.5, " First")
    ]
    assert collect_tuples(loaded.read("categories")) == [
        ("cama", "bed", False, '{"a":  1}'),
        ("nova", "nova", True, None),
    ]
    assert collect_tuples(loaded.read("customers"), "customer_unique_id") == [
        ("ab" + "0" * 30,)
    ]
    assert collect_tuples(
        loaded.read("products"),
        "product_id",
        "dims.length_cm",
        "specifications",
        "photos",
        "tags",
    ) == [
        ("p1", 2, '{"a":  1}', ["photo_1.jpg", "photo_2.jpg"], ["cama"]),
        ("p2", None, None, None, ["nova"]),
    ]
    assert collect_tuples(loaded.read("shop_orders"), "partition_name") == [
        ("orders_2018",),
        ("orders_default",),
    ]


def test_rejections_cascade_and_record_all_reasons(loaded):
    reasons_by_table = {
        table: collect_tuples(loaded.read(load.rejects_table_name(table)), "reasons")
        for table in load.RELATED_TABLES
    }
    assert {
        table: [reasons for (reasons,) in rows]
        for table, rows in reasons_by_table.items()
        if rows
    } == {
        "geolocation": [["outside_country"]],
        "customers": [["no_zip"]],
        "shop_orders": [["no_customer", "bad_status"]],
        "order_items": [["no_order", "no_product", "bad_item_id", "negative_price"]],
        "order_payments": [["bad_type", "bad_value"], ["no_order"]],
    }
    assert collect_tuples(load.load_outcomes(loaded, "order_items"), "accepted") == [
        (False,),
        (True,),
        (True,),
    ]


def test_load_resumes_after_crash_and_is_idempotent(exports, store, stopped):
    with stopped(after_commits=6):
        load.load_all(exports, store)
    assert "shop_orders" in store.snapshot() and "order_items" not in store.snapshot()
    assert collect_tuples(load.load_all(exports, store)) == EXPECTED_COUNTS
    assert [report.rows_inserted for report in load.load_tables(exports, store)] == [
        0
    ] * 8


def test_incremental_load_inserts_without_updating_existing_rows(
    spark, exports, store, tmp_path
):
    load.load_table("categories", exports, store)
    header = "product_category_name,product_category_name_english"
    (tmp_path / "categories.csv").write_text(
        f"{header}\ncama,couch\nmesa,table\n,nameless\n"
    )
    assert load.load_table(
        "categories", Exports(spark, tmp_path), store
    ) == load.LoadReport("categories", 3, 2, 0)
    translations = dict(collect_tuples(store.read("categories"), *header.split(",")))
    assert translations == {
        "cama": "bed",
        "nova": "nova",
        "mesa": "table",
        "": "nameless",
    }


def test_load_rejects_missing_keys_and_deduplicates_by_key(spark, store, tmp_path):
    header = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
    (tmp_path / "sellers.csv").write_text(
        f"{header}\n,1,a,SP\ns1,2,b,SP\ns1,1,c,SP\ns2,not a number,d,SP\n"
    )
    assert load.load_table(
        "sellers", Exports(spark, tmp_path), store
    ) == load.LoadReport("sellers", 4, 2, 1)
    assert collect_tuples(store.read("sellers").drop("updated_at")) == [
        ("s1", 1, "c", "SP"),
        ("s2", None, "d", "SP"),
    ]


def test_missing_file_is_skipped_with_warning(spark, store, tmp_path, caplog):
    assert collect_tuples(
        load.load_all(Exports(spark, tmp_path), store, ["sellers"])
    ) == [("sellers", 0, 0, "VACIA")]
    assert "sellers.csv, which does not exist" in caplog.text


def test_missing_file_leaves_loaded_table_and_rejects_unchanged(
    spark, loaded, tmp_path
):
    version = loaded.latest_version()
    assert collect_tuples(
        load.load_all(Exports(spark, tmp_path), loaded, ["customers"])
    ) == [("customers", 0, 1, "OK")]
    assert loaded.latest_version() == version


def test_queries_read_from_loaded_store(spark, loaded):
    assert collect_tuples(reports.top_categories(spark, loaded.root)) == [
        (1, "bed", 12, 1, 5)
    ]
    assert collect_tuples(
        geography.nearest_warehouse(spark, loaded.root), "customer_id", "warehouse"
    ) == [("c1", "SP")]


def test_loaded_edge_case_data_passes_quality_checks(spark, odd_exports, store):
    published = collect_dicts(load.load_and_publish(odd_exports, store))
    checks = collect_dicts(quality.reject_counts(spark, store.root))
    assert all(
        check["rows_checked"] > 0 and check["rows_failed"] == 0 for check in checks
    )
    for file in store.read("shop_orders").inputFiles():
        purchase_timestamps = [
            row.order_purchase_timestamp for row in spark.read.parquet(file).collect()
        ]
        assert purchase_timestamps == sorted(purchase_timestamps)
    assert (
        sum(row["documents"] for row in published) == store.read("shop_orders").count()
    )
    assert (
        sum(row["item_lines"] for row in published) == store.read("order_items").count()
    )


def test_load_reviews_keeps_first_occurrence_and_preserves_text(exports, store, caplog):
    for _ in range(2):
        reviews = load.load_reviews(exports, store)
    assert collect_tuples(reviews) == [
        ("r3", "o1", 3, None, ' a "b"\\\n📦 ', parse_utc("2018-03-09"), None, True),
        ("r4", "o1", 9, None, None, parse_utc("2018-03-09"), None, False),
    ]
    assert "1 reviews lack" in caplog.text
    assert documents.reviews_with_score(store.spark, store.root, score=9).count() == 1
    order_reviews = Tables(store.spark, store.root)["order_reviews"]
    assert collect_tuples(order_reviews, "line_no", "review_creation_date") == [
        (line_no, "2018-03-09 00:00:00") for line_no in (3, 4)
    ]


def test_places_and_sellers_get_geojson_points(exports, store):
    assert collect_tuples(load.load_places(exports, store)) == [
        (1000, "last", "SP", {"type": "Point", "coordinates": [-46.0, -23.0]})
    ]
    for _ in range(2):
        sellers = sync.sync_sellers(exports, store)
    assert collect_tuples(sellers, "seller_id", "state", "location.coordinates") == [
        ("s1", None, [-46.0, -23.5]),
        ("s2", "SP", None),
    ]


def test_rejected_orphan_rows_load_after_parent_order_arrives(
    spark, exports, loaded, store
):
    parent_tables = Tables(spark, loaded.root)
    assert load.load_table(
        "order_payments", exports, store, parent_tables
    ) == load.LoadReport("order_payments", 3, 1, 2)
    parent_tables = Tables(spark, loaded.root, {"shop_orders": exports["shop_orders"]})
    assert load.load_table(
        "order_payments", exports, store, parent_tables
    ) == load.LoadReport("order_payments", 3, 1, 1)
    assert collect_tuples(store.read("order_payments"), "order_id") == [
        ("o1",),
        ("o2",),
    ]
