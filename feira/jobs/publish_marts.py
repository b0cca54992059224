"""Publish marts to a store atomically. Readers see the previous version until the new one is committed."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.domain import FEED_ENDS_AT, PURCHASE_TIMESTAMP_COL
from feira.functions.numbers import money_sum
from feira.operators.groups import union_all
from feira.operators.sizing import materialize_unless_small
from feira.plans import marts
from feira.plans.orders import get_current_orders, filter_delivered
from feira.session import run_concurrently
from feira.sources.store import Snapshot, Store
from feira.sources.tables import Tables

log = logging.getLogger(__name__)

# The column summed for each mart to sanity-check a new version.
CONTROL_TOTAL_COLUMNS = {
    marts.SALES: "gross_revenue",
    marts.SEGMENTS: "monetary_value",
    marts.SELLERS: "gross_sales",
}
VERSION_METADATA_KEY = "marts_version"


def publish_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the mart of sales by category and month."""
    return _publish_mart(spark, data_dir, store_dir, marts.SALES)


def publish_segments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = FEED_ENDS_AT,
) -> DataFrame:
    """Overwrite and return the customer segments mart, with recency measured at ``as_of``."""
    return _publish_mart(spark, data_dir, store_dir, marts.SEGMENTS, as_of)


def publish_sellers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the seller performance mart."""
    return _publish_mart(spark, data_dir, store_dir, marts.SELLERS)


def _publish_mart(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    mart_name: str,
    as_of: datetime = FEED_ENDS_AT,
) -> DataFrame:
    tables = Tables(spark, data_dir)
    mart = marts.build(mart_name, tables, as_of=as_of)
    return (
        tables.store(store_dir)
        .publish(mart_name, with_computed_at(mart))
        .read()
        .drop("computed_at")
    )


def with_computed_at(mart: DataFrame) -> DataFrame:
    """Add a ``computed_at`` column with the current timestamp."""
    return mart.withColumn("computed_at", F.current_timestamp())


def refresh_marts(
    store: Store, orders: DataFrame, tables: Tables, as_of: datetime = FEED_ENDS_AT
) -> Snapshot:
    """Rebuild all three marts concurrently and publish them in a single transaction.

    A failed attempt publishes nothing and is retried once, building the marts sequentially.
    """
    try:
        return _publish_all(store, orders, tables, as_of, side_by_side=True)
    except Exception:
        log.exception("refreshing the marts failed; rebuilding all three one at a time")
        return _publish_all(store, orders, tables, as_of, side_by_side=False)


def _publish_all(
    store: Store,
    orders: DataFrame,
    tables: Tables,
    as_of: datetime,
    *,
    side_by_side: bool,
) -> Snapshot:
    delivered_orders = materialize_unless_small(
        filter_delivered(orders).select(
            "order_id", "customer_id", "order_status", PURCHASE_TIMESTAMP_COL
        )
    )
    with store.transaction() as transaction:

        def rebuild_mart(mart_name: str) -> None:
            write_result = transaction.replace(
                mart_name,
                with_computed_at(
                    marts.build(mart_name, tables, delivered_orders, as_of)
                ),
            )
            log.info("%s: %d rows written", mart_name, write_result.count)

        if side_by_side:
            run_concurrently(
                store.spark,
                *(
                    partial(rebuild_mart, mart_name)
                    for mart_name in CONTROL_TOTAL_COLUMNS
                ),
            )
        else:
            for mart_name in CONTROL_TOTAL_COLUMNS:
                rebuild_mart(mart_name)
        transaction.notes[VERSION_METADATA_KEY] = (
            transaction.notes.get(VERSION_METADATA_KEY, 0) + 1
        )
    return transaction


def control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count and total amount of each published mart."""
    version = F.lit(snapshot.notes[VERSION_METADATA_KEY]).alias("version")
    return union_all(
        snapshot.read(mart_name).select(
            version,
            F.lit(mart_name).alias("mart"),
            F.count("*").alias("row_count"),
            money_sum(amount_col).alias("amount"),
        )
        for mart_name, amount_col in CONTROL_TOTAL_COLUMNS.items()
    )


def refresh_after_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime = FEED_ENDS_AT,
) -> DataFrame:
    """Rebuild all three marts from the current orders, and return their control totals before and after.

    If there is a change feed but no marts yet, a baseline is first built from the exported orders so that the totals
    show the effect of the feed.
    """
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)
    orders, before = tables.orders(), store.snapshot()
    if "order_changes" in tables:
        if VERSION_METADATA_KEY not in before.notes:
            before = refresh_marts(store, orders, tables, as_of)
        orders = get_current_orders(orders, tables["order_changes"])
    after = refresh_marts(store, orders, tables, as_of)
    return union_all(
        control_totals(snapshot)
        for snapshot in (before, after)
        if VERSION_METADATA_KEY in snapshot.notes
    )
