"""Tests for the warehouse registry."""

import pytest

from feira.domain import Address, Warehouse
from feira.jobs import warehouses
from feira.plans import geography, geography_sql, routines
from feira.sources.store import Store
from tests.rows import address, customer
from tests.support import assert_same_rows, run_sql, collect_tuples, write_tables


def test_coverage_matches_sql(compare_with_sql):
    compare_with_sql(warehouses.warehouse_coverage, geography_sql.WAREHOUSE_COVERAGE)


def test_registration_does_not_overwrite_existing_warehouse(store):
    warehouses.register_warehouses(
        store, [Warehouse("north", -50.0, 0.0, address=Address(state="AP"))]
    )
    warehouses.register_warehouses(
        store, [Warehouse("north", 1.0, 1.0), Warehouse("south", -50.0, -30.0)]
    )
    assert collect_tuples(
        store.read(geography.WAREHOUSE_TABLE), "name", "lat", "address.state"
    ) == [
        ("north", 0.0, "AP"),
        ("south", -30.0, None),
    ]


def test_downstream_queries_reflect_warehouse_changeover(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        geolocation=[address(1, 1, -43.2096, -22.9035), address(2, 2, -38.5, -12.9)],
        customers=[customer("rio", 1), customer("salvador", 2), customer("lost", 3)],
    )
    changeover = warehouses.warehouse_changeover(spark, data_dir, data_dir)
    unmatched, rio, salvador = collect_tuples(changeover)
    assert unmatched == ("lost", None, None, None, None, None, 5, 5)
    assert rio[1:7] == ("RJ", "BH", 0.0, pytest.approx(339, abs=1), "MG", 5)
    assert salvador[1:3] + salvador[4:6] == ("BH", "NE", 0.0, "BA")

    assert collect_tuples(
        geography.nearest_warehouse(spark, data_dir), "warehouse"
    ) == [("BH",), ("NE",)]
    assert set(
        collect_tuples(geography.warehouse_distances(spark, data_dir), "warehouse")
    ) == {("BH",), ("NE",), ("SP",)}
    costs = routines.run_sql(
        spark, data_dir, "SELECT shipping_cost(customer_id) FROM customers"
    )
    assert collect_tuples(costs) == collect_tuples(changeover, "cost_after")

    store = Store(spark, data_dir)
    assert collect_tuples(
        store.read(geography.WAREHOUSE_TABLE).where("NOT active"), "name"
    ) == [("RJ",)]
    version = store.latest_version()
    warehouses.change_register(
        store, [warehouses.NORTH_EAST_WAREHOUSE], ["RJ", "unknown"]
    )
    assert store.latest_version() == version


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (geography.nearest_warehouse, geography_sql.NEAREST_WAREHOUSE),
        (geography.warehouse_distances, geography_sql.WAREHOUSE_DISTANCES),
    ],
    ids=["nearest", "all"],
)
def test_falls_back_to_join_when_too_many_sites_to_inline(
    spark, small_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(geography, "FEW_SITES", 2)
    assert_same_rows(query(spark, small_dir), run_sql(sql, small_dir))
