"""Jobs that open and close warehouses and report coverage. Distances and shipping costs use the warehouse table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.domain import WAREHOUSES, Address, Warehouse
from feira.functions.geodesy import wkt_point
from feira.operators.geodesics import with_geodesic_metres
from feira.operators.sizing import materialize_unless_small
from feira.operators.spatial import sum_weight_within_radius
from feira.plans import geography
from feira.plans.geography import NEARBY_KM, POINT, WAREHOUSE_TABLE, ZIP
from feira.sources.store import Snapshot, Store
from feira.sources.tables import Tables

# Planned warehouse in Salvador, serving the north-east.
NORTH_EAST_WAREHOUSE = Warehouse(
    "NE", -38.5, -12.9, address=Address(city="Salvador", state="BA")
)


def register_warehouses(
    store: Store, warehouses: Sequence[Warehouse] = WAREHOUSES
) -> Snapshot:
    """Insert warehouses whose names are not yet registered. Existing rows are unchanged, even if inactive."""
    with store.transaction() as transaction:
        new_df = geography.create_warehouse_df(store.spark, warehouses)
        if WAREHOUSE_TABLE in transaction:
            new_df = new_df.join(transaction.read(WAREHOUSE_TABLE), "name", "left_anti")
        transaction.upsert(WAREHOUSE_TABLE, new_df, ["name"])
    return transaction


def change_register(
    store: Store, opened: Sequence[Warehouse] = (), closed: Sequence[str] = ()
) -> Snapshot:
    """Open and close warehouses in a single commit. Idempotent: repeating a change writes nothing.

    Opening an existing name relocates or reactivates that warehouse. Closing is a soft delete that marks the row
    inactive, and takes precedence over opening it in the same call. Closing an unknown name has no effect.
    """
    with store.transaction() as transaction:
        opened_df = geography.create_warehouse_df(store.spark, opened)
        existing_df = (
            transaction.read(WAREHOUSE_TABLE)
            if WAREHOUSE_TABLE in transaction
            else opened_df.limit(0)
        )
        merged_df = opened_df.unionByName(
            existing_df.join(opened_df, "name", "left_anti")
        )
        merged_df = merged_df.withColumn(
            "active", F.col("active") & ~F.col("name").isin(list(closed))
        )
        transaction.upsert(WAREHOUSE_TABLE, merged_df.subtract(existing_df), ["name"])
    return transaction


def warehouse_changeover(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    opened: Sequence[Warehouse] = (NORTH_EAST_WAREHOUSE,),
    closed: Sequence[str] = ("RJ",),
) -> DataFrame:
    """Apply the changes and return each customer's nearest warehouse, distance and shipping cost before and after.

    ``dispatch_state`` is the state that parcels ship from after the change. Customers without a known location get
    no warehouse and pay the base fee. A missing warehouse table is seeded with the three default warehouses.
    """
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)
    before = (
        store.snapshot()
        if WAREHOUSE_TABLE in store.snapshot()
        else register_warehouses(store)
    )
    snapshots = {"before": before, "after": change_register(store, opened, closed)}
    points_df = materialize_unless_small(geography.get_or_compute_prefix_points(tables))
    before_df, after_df = (
        geography.find_nearest_warehouses(
            points_df, geography.get_active_warehouses(tables.over(snapshot))
        ).selectExpr(
            ZIP, f"warehouse AS warehouse_{stage}", f"metres / 1000 AS km_{stage}"
        )
        for stage, snapshot in snapshots.items()
    )
    states_df = (
        snapshots["after"]
        .read(WAREHOUSE_TABLE)
        .selectExpr("name AS warehouse_after", "address.state AS dispatch_state")
    )
    routes_df = materialize_unless_small(
        before_df.join(after_df.join(states_df, "warehouse_after"), ZIP, "full")
    )
    customers_df = geography.get_customer_locations(tables).join(routes_df, ZIP, "left")
    return customers_df.selectExpr(
        "customer_id",
        *(f"{column}_{stage}" for column in ("warehouse", "km") for stage in snapshots),
        "dispatch_state",
        *(
            f"{geography.shipping_cost_sql(f'km_{stage}')} AS cost_{stage}"
            for stage in snapshots
        ),
    )


def warehouse_coverage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    warehouses: Sequence[Warehouse] = WAREHOUSES,
    radius_km: int = NEARBY_KM,
) -> DataFrame:
    """Register warehouses and return each active one's location, distance from the first and nearby customer count."""
    tables = Tables(spark, data_dir)
    primary_warehouse = warehouses[0]
    active_df = geography.get_active_warehouses(
        tables.over(register_warehouses(tables.store(store_dir), warehouses))
    )
    counts_df = geography.get_or_compute_prefix_points(tables).join(
        geography.count_customers_per_prefix(tables), ZIP
    )
    counts_df = counts_df.groupBy(*POINT).agg(F.sum("customers").alias("customers"))
    coverage_df = active_df.join(
        sum_weight_within_radius(active_df, counts_df, "customers", radius_km * 1000.0),
        list(POINT),
        "left",
    )
    return with_geodesic_metres(coverage_df, POINT, primary_warehouse.point).select(
        "warehouse",
        wkt_point("lng", "lat").alias("location_text"),
        (F.col("metres") / 1000).alias(f"km_from_{primary_warehouse.name.lower()}"),
        F.coalesce("customers", F.lit(0)).alias(f"customers_within_{radius_km}km"),
    )
