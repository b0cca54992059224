"""Append trusted order exports, where an order id may be reused for a different purchase across exports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.domain import ORDER_KEY, PURCHASE_TIMESTAMP_COL
from feira.functions.numbers import money_sum
from feira.jobs.publish_marts import refresh_marts
from feira.jobs.sync import replace_order_documents
from feira.operators.groups import union_all
from feira.operators.salting import auto_salted_join
from feira.plans import documents
from feira.sources import order_years
from feira.sources.store import Snapshot, Store
from feira.sources.tables import Tables

log = logging.getLogger(__name__)


class OrderExport(NamedTuple):
    """Orders with unique ids, and the items and payments that reference them by order id only."""

    orders: DataFrame
    items: DataFrame
    payments: DataFrame


def append_export(store: Store, export: OrderExport) -> int:
    """Insert new orders, keyed by id and purchase time, with their deduplicated lines. Return the new order count.

    No validation is performed, and all three tables are committed atomically. Existing orders and their lines are
    left unchanged, and lines with no matching order in the export are ignored.
    """
    with store.transaction() as transaction:
        orders = order_years.partition_and_sort(
            export.orders, order_years.declared_years(transaction)
        )
        insert_result = transaction.insert_absent(
            order_years.ORDERS, orders, ORDER_KEY, order_years.PARTITION_COLUMN
        )
        for table, lines in zip(
            order_years.LINE_TABLES, (export.items, export.payments), strict=True
        ):
            # Deduplicate after the join, which co-locates duplicates and drops the lines of other orders.
            new_lines = auto_salted_join(
                lines, insert_result.read().select(*ORDER_KEY), ["order_id"]
            ).distinct()
            new_lines = order_years.with_purchase_year(new_lines).sortWithinPartitions(
                order_years.PURCHASE_YEAR, PURCHASE_TIMESTAMP_COL
            )
            transaction.append(table, new_lines, order_years.PURCHASE_YEAR)
    log.info("%d orders appended", insert_result.count)
    return insert_result.count


def append_and_publish(
    tables: Tables, store: Store, exports: Sequence[OrderExport]
) -> DataFrame:
    """Append the exports in order, rebuild marts and documents from the stored tables, and return :func:`order_totals`.

    Customers, sellers, products and categories are read from ``tables`` if they are not in the store.
    """
    for export in exports:
        append_export(store, export)
    stored_tables = tables.over(store.snapshot())
    refresh_marts(store, stored_tables.orders(), stored_tables)
    with store.transaction() as transaction:
        replace_order_documents(transaction, stored_tables)
    return order_totals(transaction)


def order_totals(snapshot: Snapshot) -> DataFrame:
    """Return each stored purchase with its item count, item and payment totals, and whether it is ``published``."""
    collection = snapshot.read(documents.ORDERS)
    published_keys = collection.selectExpr(
        "order_id", f"purchase_date AS {PURCHASE_TIMESTAMP_COL}", "true AS document"
    )
    input_dfs = [
        *map(snapshot.read, (order_years.ORDERS, *order_years.LINE_TABLES)),
        published_keys,
    ]
    totals = (
        union_all(input_dfs)
        .groupBy(*ORDER_KEY)
        .agg(
            F.max("order_status").alias("order_status"),
            F.count("order_item_id").alias("item_count"),
            money_sum(F.col("price") + F.col("freight_value")).alias("items_total"),
            money_sum("payment_value").alias("payment_total"),
            (F.count("document") > 0).alias("published"),
        )
    )
    return totals.fillna(0)
