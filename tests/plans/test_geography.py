"""Tests for distances, shipping costs and warehouse siting."""

import math
from dataclasses import replace
from decimal import Decimal
from statistics import fmean

import pytest

from feira.domain import WAREHOUSES, Warehouse
from feira.plans import geography, geography_sql, routines
from feira.sources.scratch import create_literal_df
from feira.sources.tables import Tables
from tests.rows import address, customer
from tests.support import (
    assert_same_rows,
    for_each_query,
    run_sql,
    collect_tuples,
    write_tables,
)

LARGE_JOIN_QUERIES = {
    geography.nearest_seller: geography_sql.NEAREST_SELLER,
    geography.seller_reach: geography_sql.SELLER_REACH,
}
RIO_CLOSED = [
    replace(warehouse, active=warehouse.name != "RJ") for warehouse in WAREHOUSES
]


@for_each_query(
    {
        geography.warehouse_distances: geography_sql.WAREHOUSE_DISTANCES,
        geography.nearest_warehouse: geography_sql.NEAREST_WAREHOUSE,
        geography.customers_near_warehouse: geography_sql.CUSTOMERS_NEAR_WAREHOUSE,
        geography.places_near: geography_sql.PLACES_NEAR,
        geography.shipping_costs: geography_sql.SHIPPING_COSTS,
        **LARGE_JOIN_QUERIES,
    }
)
def test_matches_sql(compare_with_sql, query, sql):
    compare_with_sql(query, sql)


@for_each_query(LARGE_JOIN_QUERIES)
def test_matches_sql_with_skewed_groups(spark, odd_dir, tiny_tasks, query, sql):
    assert_same_rows(query(spark, odd_dir), run_sql(sql, odd_dir))


@pytest.fixture(scope="module")
def in_rio(tmp_path_factory) -> str:
    """Write two customers: one at the Rio warehouse (with a geolocation outlier) and one with an unknown zip prefix."""
    samples = [
        address(1, 20000, -43.2096, -22.9035),
        address(2, 20000, 0, 0),
        address(3, 20000, -43.2096, -22.9035),
    ]
    customers = [customer("local", 20000), customer("nowhere", 5)]
    return write_tables(
        tmp_path_factory.mktemp("rio"), geolocation=samples, customers=customers
    )


def test_inactive_warehouses_are_ignored(spark, in_rio):
    assert collect_tuples(
        geography.nearest_warehouse(spark, in_rio), "warehouse", "distance_m"
    ) == [("RJ", 0.0)]
    assert collect_tuples(
        geography.warehouse_distances(spark, in_rio, RIO_CLOSED),
        "position",
        "warehouse",
    ) == [
        (1, "BH"),
        (2, "SP"),
    ]
    assert geography.nearest_warehouse(spark, in_rio, []).isEmpty()


def test_centre_and_radius_are_configurable(spark, in_rio):
    counts = [
        geography.customers_near_warehouse(spark, in_rio, WAREHOUSES[2], km).count()
        for km in (330, 345)
    ]
    assert counts == [0, 1]
    assert collect_tuples(
        geography.places_near(spark, in_rio, -43.2, -22.9, 2),
        "zip_code_prefix",
        "position",
    ) == [(20000, 1)]


def test_shipping_quotes_match_in_python_and_sql_and_default_to_base_fee(spark, in_rio):
    request_rows = [
        ("local", None),
        ("local", "BH"),
        ("local", "RJ"),
        ("nowhere", "SP"),
        ("stranger", None),
    ]
    requests_df = create_literal_df(
        spark, request_rows, "customer_id string, warehouse string"
    )
    tables = Tables(spark, in_rio)
    quotes = collect_tuples(geography.quote_shipping(requests_df, tables, RIO_CLOSED))
    nearest_warehouse_cost = round(Decimal(5 + quotes[0][2] / 2), 2)
    assert [cost for *_, cost in quotes] == [
        nearest_warehouse_cost,
        nearest_warehouse_cost,
        5,
        5,
        5,
    ]

    routines.register_shipping_cost(tables, RIO_CLOSED)
    sql_quotes_df = spark.sql(
        "SELECT *, shipping_cost(customer_id, warehouse) FROM {requests}",
        requests=requests_df,
    )
    assert collect_tuples(sql_quotes_df) == [
        (customer_id, warehouse, cost) for customer_id, warehouse, _, cost in quotes
    ]


def test_siting_matches_k_means_over_individual_customers(spark, data_dir):
    sql = f"SELECT lng, lat FROM customers JOIN {geography_sql.PREFIX_POINTS} ON zip = customer_zip_code_prefix"
    customer_points = [(row["lng"], row["lat"]) for row in run_sql(sql, data_dir)]
    initial_warehouses = [*WAREHOUSES, Warehouse("XX", 100.0, 40.0)]

    def to_unit_vector(lng, lat):
        lng, lat = math.radians(lng), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    centroids = {warehouse.name: warehouse.point for warehouse in initial_warehouses}
    for _ in range(10):
        clusters = {name: [] for name in centroids}
        for point in customer_points:
            _, nearest = min(
                (math.dist(to_unit_vector(*point), to_unit_vector(*centroid)), name)
                for name, centroid in centroids.items()
            )
            clusters[nearest].append(point)
        centroids = {
            name: tuple(map(fmean, zip(*clusters[name]))) or centroid
            for name, centroid in centroids.items()
        }
    expected = [
        {"warehouse": name, "lng": lng, "lat": lat, "customers": len(clusters[name])}
        for name, (lng, lat) in centroids.items()
    ]
    assert_same_rows(
        geography.warehouse_siting(spark, data_dir, initial_warehouses), expected
    )
