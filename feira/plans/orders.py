"""Shared transformations for order queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import MAXYEAR

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.domain import (
    ORDER_FIELDS,
    ORDER_KEY,
    PURCHASE_TIMESTAMP_COL,
    Period,
    in_any_period,
)
from feira.functions.dates import utc, utc_year
from feira.operators.groups import latest_per_key
from feira.operators.lookups import excluding, matching
from feira.sources.order_years import ORDERS
from feira.sources.scratch import create_literal_df
from feira.sources.tables import Tables

# Changes to an order are applied by event time; the publish sequence breaks ties.
CHANGE_VERSION_COLUMNS = ("updated_at", "change_id")

# Snapshot of each stored order before the change feed first modified it. Newly inserted orders have only their ID.
ORIGINAL_ORDERS_TABLE = "shop_orders_originals"


def filter_delivered(orders: DataFrame) -> DataFrame:
    return orders.where("order_status = 'delivered'")


def order_key(lines: DataFrame) -> list[str]:
    """Return the key for joining items or payments to orders. Only loaded lines have the purchase timestamp."""
    return [column for column in ORDER_KEY if column in lines.columns]


def deduplicate_items(items: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate items, selecting the item key and the given columns.

    Call this before any join: map-side aggregation drops duplicates within each task, so they cannot cause skew.
    """
    return _deduplicate_lines(items, "order_item_id", *columns)


def deduplicate_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate payments, selecting the payment key, the payment value and the given columns."""
    return _deduplicate_lines(payments, "payment_sequential", "payment_value", *columns)


def _deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate order lines. Lines with a purchase timestamp were deduplicated on load, so they skip the shuffle."""
    projected = lines.select(*order_key(lines), *columns)
    return (
        projected if PURCHASE_TIMESTAMP_COL in lines.columns else projected.distinct()
    )


def get_lines_for_orders(
    orders: DataFrame, tables: Tables, table_name: str
) -> DataFrame:
    """Return the items or payments for a small set of orders, pruning loaded tables to their purchase years."""
    periods = []
    if tables.dates_lines(table_name):
        years = orders.select(utc_year(PURCHASE_TIMESTAMP_COL)).distinct().collect()
        periods = [
            Period(str(year), utc(year), utc(year + 1) if year < MAXYEAR else None)
            for (year,) in years
        ]
    lines = tables.lines(table_name, periods)
    return matching(lines, orders, order_key(lines))


def with_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace ``customer_id`` with ``customer_state``, dropping orders with no matching customer."""
    return orders.join(
        customers.select("customer_id", "customer_state"), "customer_id"
    ).drop("customer_id")


def count_per_period(orders: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Count the orders purchased in each period in a single scan, including empty periods. Periods may overlap."""
    counts = (
        F.struct(
            F.lit(period.name).alias("window_name"),
            F.count_if(period.holds(PURCHASE_TIMESTAMP_COL)).alias("n_orders"),
        )
        for period in periods
    )
    return (
        orders.where(in_any_period(periods, PURCHASE_TIMESTAMP_COL))
        .agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
    )


def look_up_by_order_ids(
    df: DataFrame, order_ids: Sequence[str], tables: Tables
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct requested IDs and their rows. If ``order_ids`` is empty, use all IDs in the change feed."""
    if order_ids:
        requested_ids = create_literal_df(
            tables.spark, ([order_id] for order_id in set(order_ids)), "order_id string"
        )
        return requested_ids, df.where(F.col("order_id").isin(*order_ids))
    requested_ids = tables["order_changes"].select("order_id").distinct()
    return requested_ids, matching(df, requested_ids, ["order_id"])


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order, regardless of out-of-order or duplicate delivery."""
    return latest_per_key(changes, ["order_id"], CHANGE_VERSION_COLUMNS)


def get_original_orders(tables: Tables) -> DataFrame:
    """Return the orders as they were before the change feed, even if it has already been applied to the store."""
    if not (tables.is_stored(ORDERS) and ORIGINAL_ORDERS_TABLE in tables.stored):
        return tables[ORDERS]
    originals = tables[ORIGINAL_ORDERS_TABLE]
    return excluding(tables[ORDERS], originals, ["order_id"]).unionByName(
        originals.dropna(subset=[PURCHASE_TIMESTAMP_COL])
    )


def get_current_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the exported orders with each order's latest change applied as an upsert or a delete."""
    unchanged = excluding(orders, changes.select("order_id").distinct(), ["order_id"])
    upserts = get_latest_changes(changes).where(F.col("operation") != "DELETE")
    return unchanged.select("order_id", *ORDER_FIELDS).unionByName(
        upserts.select("order_id", *ORDER_FIELDS)
    )
