"""Keep the orders, order documents and sales mart in sync with the change feed.

These are the same tables that the batch jobs write and that reports and document queries read. Each order reflects its
latest change. A late-arriving older change neither overwrites an order nor restores a deleted one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.domain import ORDER_FIELDS, ORDER_KEY, PURCHASE_TIMESTAMP_COL
from feira.functions.dates import utc_month
from feira.functions.numbers import to_cents, from_cents, money_sum
from feira.jobs import order_collection, order_table, publish_marts, sync
from feira.operators.groups import union_all
from feira.operators.lookups import matching
from feira.operators.sizing import materialize_unless_small
from feira.plans import documents, marts
from feira.plans.orders import (
    ORIGINAL_ORDERS_TABLE,
    get_current_orders,
    get_lines_for_orders,
)
from feira.sources.order_years import (
    LINE_TABLES,
    ORDERS,
    PARTITION_COLUMN,
    PURCHASE_YEAR,
    declared_years,
    partition_and_sort,
)
from feira.sources.store import Snapshot, Transaction
from feira.sources.tables import Tables
from feira.streaming.feed import (
    Pace,
    applied_changes_table,
    run_stream,
    record_newer_changes,
)

log = logging.getLogger(__name__)

# Set when the orders were copied into the store by a stream rather than already loaded there.
COPIED_METADATA_KEY = "shop_orders_copied"

# The store version used as the baseline for the stream's before/after report.
BASELINE_METADATA_KEY = "stream_baseline_version"


@dataclass(frozen=True)
class LiveTable:
    """Defines how to build a table from its ``sources`` and apply each order's latest change to it.

    A ``cumulative`` table adds deltas to its existing values, so it must be rebuilt after another job writes to it.
    """

    name: str
    sources: Sequence[str]
    build: Callable[[Transaction, Tables], object]
    apply: Callable[[Transaction, Tables, DataFrame], None]
    cumulative: bool = False


def follow_shop(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Keep the orders, documents and sales mart up to date, committing each batch to all three atomically.

    Returns :func:`monthly_metrics` for two stages: before this job first read the feed, and after. Logs a warning if
    any documents do not match their orders at the end.
    """
    updater = _LiveTableUpdater(
        Tables(spark, data_dir), store_dir, LIVE_ORDERS, LIVE_DOCUMENTS, LIVE_SALES
    )
    store = updater.store
    with store.transaction() as transaction:
        before = store.snapshot(
            transaction.notes.setdefault(BASELINE_METADATA_KEY, transaction.version)
        )
    after = updater.follow(pace)
    tables = updater.tables.over(after)
    known_customer_orders_df = tables.latest_orders().join(
        updater.tables["customers"], "customer_id", "left_semi"
    )
    if mismatch_count := order_collection.find_mismatched_documents(
        after.read(documents.ORDERS), known_customer_orders_df
    ).count():
        log.warning(
            "%d orders of known customers disagree with their documents", mismatch_count
        )
    stages = {"before": before, "after": after}
    return union_all(
        monthly_metrics(snapshot).select(F.lit(stage).alias("stage"), "*")
        for stage, snapshot in stages.items()
    )


def follow_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Keep the orders table up to date. ``updated_at`` is null for orders unchanged since the export."""
    snapshot = _LiveTableUpdater(
        Tables(spark, data_dir), store_dir, LIVE_ORDERS
    ).follow(pace)
    orders_df = snapshot.read(ORDERS).drop(PARTITION_COLUMN)
    state_table = applied_changes_table(ORDERS)
    if state_table not in snapshot:
        return orders_df.selectExpr("*", "CAST(NULL AS timestamp) AS updated_at")
    return orders_df.join(
        snapshot.read(state_table).select("order_id", "updated_at"), "order_id", "left"
    )


def follow_documents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Keep the order documents up to date, removing those whose order is deleted or reassigned to an unknown customer."""
    snapshot = _LiveTableUpdater(
        Tables(spark, data_dir), store_dir, LIVE_DOCUMENTS
    ).follow(pace)
    return snapshot.read(documents.ORDERS).drop(
        "review_score", "etl_updated_at", "last_run", PURCHASE_YEAR
    )


def follow_sales(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the sales mart to match a full rebuild using the other tables as of job start."""
    return (
        _LiveTableUpdater(Tables(spark, data_dir), store_dir, LIVE_SALES)
        .follow(pace)
        .read(marts.SALES)
        .drop("computed_at")
    )


def monthly_metrics(snapshot: Snapshot) -> DataFrame:
    """Aggregate a snapshot's orders, documents and sales mart by purchase month."""
    paid_cents = to_cents(F.col("payment_total")).alias("paid")
    source_dfs = [
        snapshot.read(ORDERS).select(
            utc_month(PURCHASE_TIMESTAMP_COL).alias("year_month"), "order_id"
        ),
        snapshot.read(documents.ORDERS).select(
            utc_month("purchase_date").alias("year_month"), paid_cents
        ),
        snapshot.read(marts.SALES).select(
            "year_month", "gross_revenue", "orders_count"
        ),
    ]
    metrics_df = (
        union_all(source_dfs)
        .groupBy("year_month")
        .agg(
            F.count("order_id").alias("orders"),
            F.count("paid").alias("documents"),
            from_cents(F.sum("paid")).alias("payment_total"),
            money_sum("gross_revenue").alias("revenue"),
            F.sum("orders_count").alias("category_orders"),
        )
    )
    return metrics_df.fillna(0)


class _LiveTableUpdater:
    """Initializes live tables in a store and updates them from the change feed.

    Every commit records the fingerprints of each table and its sources. If another job has since changed any of them,
    the table is rebuilt if necessary and its previously applied changes are replayed.
    """

    def __init__(self, tables: Tables, store_dir: str | None, *live_tables: LiveTable):
        self.store = tables.store(store_dir)
        self._live = live_tables
        snapshot = self.store.snapshot()
        self.tables = (
            tables.over(snapshot)
            if ORDERS in snapshot and COPIED_METADATA_KEY not in snapshot.notes
            else tables
        )
        self._at_start = {
            name: self.tables.identity(name)
            for table in live_tables
            for name in table.sources
        }
        with self.store.transaction() as transaction:
            for table in live_tables:
                self._catch_up(transaction, table)
            self._note_bases(transaction)

    def follow(self, pace: Pace) -> Snapshot:
        def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
            for table in self._live:
                self._catch_up(transaction, table)
                table.apply(transaction, self.tables, batch)
            self._note_bases(transaction)

        run_stream(
            self.tables,
            self.store,
            "-".join(table.name for table in self._live),
            apply_batch,
            pace,
        )
        return self.store.snapshot()

    def _catch_up(self, transaction: Transaction, table: LiveTable) -> None:
        saved_fingerprints = transaction.notes.get(f"{table.name}_basis", {})
        fingerprints = self._basis(transaction.base, table)
        if saved_fingerprints == fingerprints:
            return
        if (
            table.cumulative
            or saved_fingerprints.get("sources") != fingerprints["sources"]
        ):
            table.build(transaction, self.tables)
        if (state_table := applied_changes_table(table.name)) in transaction:
            applied_df = transaction.read(state_table)
            transaction.clear(state_table)
            table.apply(transaction, self.tables, applied_df)

    def _note_bases(self, transaction: Transaction) -> None:
        transaction.notes |= {
            f"{table.name}_basis": self._basis(transaction, table)
            for table in self._live
        }

    def _basis(self, snapshot: Snapshot, table: LiveTable) -> dict:
        source_fingerprints = {name: self._at_start[name] for name in table.sources}
        current_tables = self.tables.over(snapshot)
        if LIVE_ORDERS in self._live and _reads_orders_from_store(
            self.tables, snapshot
        ):
            source_fingerprints[ORDERS] = current_tables.identity(ORDERS)
        return {
            "sources": source_fingerprints,
            "table": current_tables.identity(table.name),
        }


def _reads_orders_from_store(tables: Tables, snapshot: Snapshot) -> bool:
    return tables.is_stored(ORDERS) and tables.stored.store.root == snapshot.store.root


def _copy_orders(transaction: Transaction, tables: Tables) -> None:
    if not _reads_orders_from_store(tables, transaction):
        transaction.replace(
            ORDERS,
            partition_and_sort(tables[ORDERS], declared_years(transaction)),
            PARTITION_COLUMN,
        )
        transaction.clear(ORIGINAL_ORDERS_TABLE)
        transaction.notes[COPIED_METADATA_KEY] = True


def _merge_orders(transaction: Transaction, _tables: Tables, batch: DataFrame) -> None:
    changes_df = record_newer_changes(transaction, ORDERS, batch)
    if changes_df is not None:
        order_table.save_original_orders(
            transaction, transaction.read(ORDERS), changes_df.select("order_id")
        )
        updates_df = changes_df.selectExpr(
            "order_id", *ORDER_FIELDS, "operation = 'DELETE' AS deleted"
        )
        transaction.upsert(
            ORDERS,
            partition_and_sort(updates_df, declared_years(transaction)),
            ["order_id"],
            removed="deleted",
        )


def _rebuild_documents(
    transaction: Transaction, tables: Tables, batch: DataFrame
) -> None:
    changes_df = record_newer_changes(transaction, documents.ORDERS, batch)
    if changes_df is not None:
        documents_df = documents.build_documents_for_orders(
            changes_df.where("operation != 'DELETE'"), tables
        )
        documents_df = sync.to_storage_layout(
            documents_df, sync.SyncCheckpoint.of(transaction, documents.ORDERS).run
        )
        updates_df = (
            changes_df.select("order_id")
            .join(documents_df, "order_id", "left")
            .withColumn("gone", F.isnull("customer"))
        )
        transaction.upsert(documents.ORDERS, updates_df, ["order_id"], removed="gone")


def _build_sales(transaction: Transaction, tables: Tables) -> None:
    transaction.replace(
        marts.SALES, publish_marts.with_computed_at(marts.build(marts.SALES, tables))
    )


def _update_sales(transaction: Transaction, tables: Tables, batch: DataFrame) -> None:
    """Update the sales mart incrementally. All metrics, even the distinct order count, are additive over orders, so
    subtract the changed orders' previous contributions, add their new ones, and upsert only the affected groups.
    """
    state_table = applied_changes_table(marts.SALES)
    applied_df = transaction.read(state_table) if state_table in transaction else None
    changes_df = record_newer_changes(transaction, marts.SALES, batch)
    if changes_df is None:
        return
    before_df = matching(tables.orders(), changes_df, ["order_id"])
    if applied_df is not None:
        before_df = get_current_orders(
            before_df, matching(applied_df, changes_df, ["order_id"])
        )
    after_df = changes_df.where("operation != 'DELETE'")
    signed_df = materialize_unless_small(
        union_all(
            [
                before_df.selectExpr("*", "-1 AS sign"),
                after_df.selectExpr("*", "1 AS sign"),
            ]
        )
    )
    deltas_df = (
        marts.get_sold_items(
            signed_df,
            get_lines_for_orders(signed_df, tables, "order_items"),
            marts.get_product_categories(tables),
            "sign",
        )
        .groupBy(*marts.SALES_KEY, *ORDER_KEY, "sign")
        .agg(
            F.expr("sign AS orders_count"),
            F.expr("sum(sign) AS items_count"),
            F.expr("sum(sign * price) AS gross_sales"),
            F.expr("sum(sign * freight_value) AS total_freight"),
        )
    )
    totals_df = (
        union_all([transaction.read(marts.SALES), deltas_df])
        .groupBy(*marts.SALES_KEY)
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("orders_count", "items_count")
            ),
            *(
                money_sum(column).alias(column)
                for column in ("gross_sales", "total_freight")
            ),
            F.count("sign").alias("adjustments"),
        )
    )
    affected_df = marts.with_sales_metrics(
        totals_df.where("adjustments > 0").drop("adjustments")
    )
    updates_df = publish_marts.with_computed_at(affected_df).selectExpr(
        "*", "items_count = 0 AS emptied"
    )
    transaction.upsert(marts.SALES, updates_df, marts.SALES_KEY, removed="emptied")


LIVE_ORDERS = LiveTable(ORDERS, [ORDERS], _copy_orders, _merge_orders)
LIVE_DOCUMENTS = LiveTable(
    documents.ORDERS,
    [ORDERS, "customers", *LINE_TABLES],
    sync.replace_order_documents,
    _rebuild_documents,
)
LIVE_SALES = LiveTable(
    marts.SALES,
    [ORDERS, "order_items", "products", "categories"],
    _build_sales,
    _update_sales,
    cumulative=True,
)
