"""Maintain and search audit logs, built from the order change feed or from snapshot diffs of any table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.domain import EXPORTED_AT, FEED_ENDS_AT
from feira.functions.json_match import contains
from feira.operators.lookups import excluding, matching
from feira.operators.sizing import materialize_unless_small
from feira.plans.changes import build_audit_entries, diff_snapshots
from feira.plans.orders import get_current_orders, get_original_orders
from feira.session import run_concurrently
from feira.sources.scratch import materialize
from feira.sources.store import Store, Transaction
from feira.sources.tables import Tables

log = logging.getLogger(__name__)

AUDIT_LOG = "audit_log"
SNAPSHOT_AUDIT_LOG = "snapshot_audit_log"

# Default search pattern: orders whose status changed from shipped to delivered.
DELIVERED_CHANGE_PATTERN = {
    "before": {"order_status": "shipped"},
    "after": {"order_status": "delivered"},
}


def write_audit_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append an audit entry for each change not yet logged and return the full log. The log is append-only."""
    tables = Tables(spark, data_dir)
    changes = tables["order_changes"]
    with tables.store(store_dir).transaction() as transaction:
        if AUDIT_LOG in transaction:
            log_changes(
                tables,
                transaction,
                changes.join(transaction.read(AUDIT_LOG), "change_id", "left_anti"),
            )
        else:
            _append_audit_entries(
                transaction, build_audit_entries(changes, get_original_orders(tables))
            )
    return transaction.read(AUDIT_LOG)


def log_changes(tables: Tables, transaction: Transaction, changes: DataFrame) -> None:
    """Idempotently log a batch from the change feed. Only the affected orders' histories are shuffled."""
    change_keys_df = materialize_unless_small(
        changes.select("change_id", "order_id").distinct()
    )
    history_df = matching(
        tables["order_changes"],
        change_keys_df.select("order_id").distinct(),
        ["order_id"],
    )
    _append_audit_entries(
        transaction,
        build_audit_entries(history_df, get_original_orders(tables)).join(
            change_keys_df, "change_id", "left_semi"
        ),
    )


def _append_audit_entries(transaction: Transaction, audit_df: DataFrame) -> None:
    log.info(
        "%d audit entries added",
        transaction.insert_absent(AUDIT_LOG, audit_df, ["change_id"]).count,
    )


def search_audit_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pattern: Mapping[str, object] = DELIVERED_CHANGE_PATTERN,
) -> DataFrame:
    """Return the audit entries whose JSON contains ``pattern``. Builds the audit log first if it does not exist."""
    snapshot = Tables(spark, data_dir).store(store_dir).snapshot()
    audit_df = (
        snapshot.read(AUDIT_LOG)
        if AUDIT_LOG in snapshot
        else write_audit_log(spark, data_dir, snapshot.store.root)
    )
    matched_df = audit_df.where(contains(F.parse_json("changes"), pattern))
    return matched_df.select(
        "change_id", "record_pk", "operation", "changed_at", "changed_columns"
    )


def snapshot_table_name(table: str) -> str:
    return f"{table}_snapshot"


def record_snapshot(
    store: Store, table: str, df: DataFrame, key: str, taken_at: datetime
) -> DataFrame:
    """Store ``df`` as the table's snapshot, timestamping and auditing only rows changed since the previous one.

    Returns every key in either snapshot, marked as inserted (I), updated (U), deleted (D) or unchanged (N).
    """
    snapshot_ts = F.lit(taken_at)
    with store.transaction() as transaction:
        is_initial = snapshot_table_name(table) not in transaction
        previous_df = (
            df.withColumn("updated_at", snapshot_ts).limit(0)
            if is_initial
            else transaction.read(snapshot_table_name(table))
        )
        diff_df = materialize(diff_snapshots(previous_df, df.drop("updated_at"), key))
        after_cols = (f"after.{name}" for name in df.drop(key, "updated_at").columns)
        upsert_df = diff_df.select(
            key,
            *after_cols,
            snapshot_ts.alias("updated_at"),
            F.isnull("after").alias("deleted"),
        )
        audit_df = diff_df.select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("record_pk"),
            "operation",
            snapshot_ts.alias("changed_at"),
            "changed_columns",
            "changes",
        )
        run_concurrently(
            store.spark,
            partial(
                transaction.upsert,
                snapshot_table_name(table),
                upsert_df,
                [key],
                removed="deleted",
            ),
            partial(transaction.append, SNAPSHOT_AUDIT_LOG, audit_df),
        )
    changed_df = diff_df.select(
        key,
        "operation",
        F.coalesce("changed_columns", F.array()).alias("changed_columns"),
        F.when(F.col("operation") != "D", snapshot_ts).alias("updated_at"),
    )
    return changed_df.union(
        excluding(previous_df, diff_df, [key]).selectExpr(
            key, "'N'", "array()", "updated_at"
        )
    )


def snapshot_table(tables: Tables, store: Store, table: str, key: str) -> DataFrame:
    """Snapshot a table and count the rows inserted, updated, deleted and unchanged since its last snapshot."""
    return (
        record_snapshot(store, table, tables[table], key, datetime.now(UTC))
        .groupBy("operation")
        .count()
    )


def snapshot_current_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    taken_at: datetime = FEED_ENDS_AT,
    exported_at: datetime = EXPORTED_AT,
) -> DataFrame:
    """Snapshot the orders after applying the change feed. Uses the export as the baseline if no snapshot exists."""
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)
    if snapshot_table_name("orders") not in store.snapshot():
        store.publish(
            snapshot_table_name("orders"),
            get_original_orders(tables).withColumn("updated_at", F.lit(exported_at)),
        )
    orders_df = get_current_orders(tables["shop_orders"], tables["order_changes"])
    return record_snapshot(store, "orders", orders_df, "order_id", taken_at)
