"""Full and incremental syncs from the source tables to the document collections.

Each run commits its documents and high-water mark atomically, so an interrupted run commits neither. The mark
comes from source timestamps rather than the wall clock, so changes made during a run are not lost.
Documents are upserted but never deleted; the streaming job handles deletes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import UTC, datetime, timedelta
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.domain import EXPORTED_AT
from feira.functions.dates import utc
from feira.operators.lookups import matching
from feira.operators.sizing import materialize_unless_small
from feira.plans import documents
from feira.plans.orders import get_latest_changes
from feira.sources.exports import Exports
from feira.sources.order_years import PURCHASE_YEAR, with_purchase_year
from feira.sources.scratch import create_literal_df
from feira.sources.store import Snapshot, Store, Transaction, WriteResult
from feira.sources.tables import Tables

log = logging.getLogger(__name__)

EPOCH = utc(1970)

# A backlog is processed in one run per cutoff, plus a final run for the remaining changes.
BACKLOG_CUTOFFS = (utc(2019, 2),)


class SyncMode(StrEnum):
    FULL = "full"
    INCREMENTAL = "incremental"


class SyncCheckpoint(NamedTuple):
    """Sync state of a collection: last run number, high-water mark in epoch microseconds, and last change ID seen."""

    run: int = 0
    mark: int = 0
    last_change_id: int | None = None

    @classmethod
    def of(cls, snapshot: Snapshot, collection: str) -> SyncCheckpoint:
        return cls(**snapshot.notes.get(f"{collection}_progress", {}))

    def save(self, transaction: Transaction, collection: str) -> None:
        transaction.notes[f"{collection}_progress"] = self._asdict()

    @property
    def high_water_mark(self) -> datetime:
        return EPOCH + timedelta(microseconds=self.mark)


@dataclass(frozen=True)
class SyncRun:
    """Metrics for one sync run. An overwritten document counts as updated even if its content is unchanged."""

    run: int
    extracted: int
    inserted: int
    updated: int
    total_documents: int
    high_water_mark: datetime


def sync_orders(
    tables: Tables,
    store: Store,
    mode: SyncMode | str,
    *,
    until: datetime | None = None,
    run: int | None = None,
    run_at: datetime | None = None,
) -> SyncRun:
    """Run a full or incremental order sync.

    A full sync (run 0) upserts documents for the exported orders and resets the high-water mark. An incremental
    sync rebuilds the documents of orders changed after the mark and up to ``until``.
    """
    if (
        SyncMode(mode) is SyncMode.INCREMENTAL
        and documents.ORDERS not in store.snapshot()
    ):
        sync_orders(tables, store, SyncMode.FULL, run_at=run_at)
    with store.transaction() as transaction:
        if SyncMode(mode) is SyncMode.FULL:
            order_docs, checkpoint = (
                documents.build_all_order_documents(tables),
                SyncCheckpoint(),
            )
        else:
            prev_checkpoint = SyncCheckpoint.of(transaction, documents.ORDERS)
            changed_orders, checkpoint = _changed_orders(
                tables["order_changes"], prev_checkpoint, until
            )
            order_docs = (
                None
                if changed_orders is None
                else documents.build_documents_for_orders(
                    materialize_unless_small(changed_orders), tables
                )
            )
            checkpoint = checkpoint._replace(run=run or prev_checkpoint.run + 1)
        output_docs = (
            None
            if order_docs is None
            else to_storage_layout(order_docs, checkpoint.run, run_at)
        )
        return _upsert(
            transaction,
            documents.ORDERS,
            output_docs,
            "order_id",
            checkpoint,
            PURCHASE_YEAR,
        )


def _changed_orders(
    change_feed: DataFrame, prev_checkpoint: SyncCheckpoint, until: datetime | None
) -> tuple[DataFrame | None, SyncCheckpoint]:
    """Return the latest state of orders with pending changes (None if there are none) and the updated checkpoint.

    Late-arriving changes, published after the last run but timestamped at or before its high-water mark, are included.
    They are compared with the order's previously published changes, since one of those may be newer.
    """
    within_cutoff = F.lit(True) if until is None else F.col("updated_at") <= until
    after_mark = F.col("updated_at") > prev_checkpoint.high_water_mark
    is_unseen = (
        F.lit(True)
        if prev_checkpoint.last_change_id is None
        else F.col("change_id") > prev_checkpoint.last_change_id
    )
    is_pending = (after_mark & within_cutoff) | (is_unseen & ~after_mark)
    feed_stats = (
        change_feed.where(after_mark | is_unseen)
        .agg(
            F.max(F.when(is_pending, F.unix_micros("updated_at"))).alias("newest"),
            F.bool_or(~after_mark).alias("some_late"),
            F.greatest(F.max("change_id"), F.lit(prev_checkpoint.last_change_id)).alias(
                "last_change_id"
            ),
        )
        .first()
    )
    if feed_stats.newest is None:
        return None, prev_checkpoint
    changes = change_feed.where(is_pending)
    if feed_stats.some_late:
        changes = matching(
            change_feed.where(within_cutoff | ~after_mark),
            changes.select("order_id").distinct(),
            ["order_id"],
        )
    checkpoint = prev_checkpoint._replace(
        mark=max(prev_checkpoint.mark, feed_stats.newest),
        last_change_id=feed_stats.last_change_id,
    )
    return get_latest_changes(changes).where("operation != 'DELETE'"), checkpoint


def replace_order_documents(transaction: Transaction, tables: Tables) -> WriteResult:
    """Overwrite the order collection. Like a full sync, but also removes orders that are no longer in the source."""
    SyncCheckpoint().save(transaction, documents.ORDERS)
    return transaction.replace(
        documents.ORDERS,
        to_storage_layout(documents.build_all_order_documents(tables), 0),
        PURCHASE_YEAR,
    )


def full_order_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: datetime = EXPORTED_AT,
) -> DataFrame:
    """Run a full order sync and return the collection.

    Documents are denormalized, so applications can read an order with its customer, items and payments without
    joins. Each document is timestamped with ``run_at``.
    """
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)
    sync_orders(tables, store, SyncMode.FULL, run_at=run_at)
    return store.read(documents.ORDERS).drop("last_run", PURCHASE_YEAR)


def catch_up_orders(
    tables: Tables, store: Store, cutoffs: Sequence[datetime]
) -> list[SyncRun]:
    """Process the change feed incrementally from the last checkpoint. A missing collection gets a full sync first."""
    snapshot = store.snapshot()
    runs = (
        []
        if documents.ORDERS in snapshot
        else [sync_orders(tables, store, SyncMode.FULL)]
    )
    last_run = SyncCheckpoint.of(snapshot, documents.ORDERS).run
    for run_number, until in enumerate([*cutoffs[last_run:], None], start=last_run + 1):
        runs.append(
            sync_orders(
                tables, store, SyncMode.INCREMENTAL, until=until, run=run_number
            )
        )
    return runs


def caught_up_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoffs: Sequence[datetime] = BACKLOG_CUTOFFS,
) -> DataFrame:
    """Catch up with the change feed and return the collection, including the run that last wrote each document."""
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)
    catch_up_orders(tables, store, cutoffs)
    return store.read(documents.ORDERS).drop(
        "review_score", "etl_updated_at", PURCHASE_YEAR
    )


def catch_up_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoffs: Sequence[datetime] = BACKLOG_CUTOFFS,
) -> DataFrame:
    """Catch up with the change feed and return one row of metrics per run.

    Each row has the number of documents extracted, inserted and updated, plus the collection size and
    high-water mark after the run.
    """
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)
    runs = catch_up_orders(tables, store, cutoffs)
    counts_schema = (
        "extracted bigint, inserted bigint, updated bigint, total_documents bigint"
    )
    return create_literal_df(
        spark,
        map(astuple, runs),
        f"run int, {counts_schema}, high_water_mark timestamp",
    )


def sync_products(
    tables: Tables,
    store: Store,
    mode: SyncMode | str,
    *,
    until: datetime | None = None,
    run_at: datetime | None = None,
) -> SyncRun:
    """Run a full or incremental catalog sync for products updated up to ``until``.

    A full sync (run 1) loads them all. An incremental sync loads those updated after the high-water mark. The mark
    is capped at the run time so that a future-dated product cannot cause later updates to be skipped.
    """
    products = tables["products"]
    run_at = run_at or datetime.now(UTC)
    if until is not None:
        products = products.where(F.col("updated_at") <= until)
    with store.transaction() as transaction:
        prev_checkpoint = (
            SyncCheckpoint()
            if SyncMode(mode) is SyncMode.FULL
            else SyncCheckpoint.of(transaction, documents.PRODUCTS)
        )
        if prev_checkpoint.run:
            products = products.where(
                F.col("updated_at") > prev_checkpoint.high_water_mark
            )
        max_updated_micros = products.agg(
            F.max(F.unix_micros(F.least("updated_at", F.lit(run_at))))
        ).first()[0]
        checkpoint = SyncCheckpoint(
            prev_checkpoint.run + 1,
            prev_checkpoint.mark if max_updated_micros is None else max_updated_micros,
        )
        product_docs = _with_run_metadata(
            documents.build_product_documents(products, tables["categories"]),
            checkpoint.run,
            run_at,
        )
        is_noop = max_updated_micros is None and prev_checkpoint.run > 0
        return _upsert(
            transaction,
            documents.PRODUCTS,
            None if is_noop else product_docs,
            "product_id",
            checkpoint,
        )


def caught_up_catalog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoffs: Sequence[datetime] = BACKLOG_CUTOFFS,
) -> DataFrame:
    """Sync the catalog up to each remaining cutoff, then once without a cutoff, and return it."""
    tables = Tables(spark, data_dir)
    store = tables.store(store_dir)
    for until in [
        *cutoffs[SyncCheckpoint.of(store.snapshot(), documents.PRODUCTS).run :],
        None,
    ]:
        sync_products(tables, store, SyncMode.INCREMENTAL, until=until)
    return store.read(documents.PRODUCTS).drop("etl_updated_at")


def sync_sellers(exports: Exports, store: Store) -> DataFrame:
    """Upsert a document with a GeoJSON location for each exported seller, and return the collection."""
    seller_docs = documents.build_seller_documents(
        exports["sellers"], exports["geolocation"]
    )
    with store.transaction() as transaction:
        log.info(
            "%d seller documents written",
            transaction.upsert(documents.SELLERS, seller_docs, ["seller_id"]).count,
        )
    return transaction.read(documents.SELLERS)


def to_storage_layout(
    order_docs: DataFrame, run: int, run_at: datetime | None = None
) -> DataFrame:
    """Prepare order documents for storage by adding run metadata, a null review score and the partition column.

    Documents are partitioned by purchase year and sorted by date so that date filters can skip files and row groups.
    """
    docs_with_metadata = _with_run_metadata(
        order_docs.selectExpr("*", "CAST(NULL AS int) AS review_score"), run, run_at
    )
    return with_purchase_year(docs_with_metadata, "purchase_date").sortWithinPartitions(
        PURCHASE_YEAR, "purchase_date"
    )


def _with_run_metadata(docs: DataFrame, run: int, run_at: datetime | None) -> DataFrame:
    return docs.withColumns(
        {"etl_updated_at": F.lit(run_at or datetime.now(UTC)), "last_run": F.lit(run)}
    )


def _upsert(
    transaction: Transaction,
    collection: str,
    docs: DataFrame | None,
    key_col: str,
    checkpoint: SyncCheckpoint,
    partition_by: str | None = None,
) -> SyncRun:
    """Upsert ``docs`` and save the checkpoint, unless ``docs`` is None. Return metrics computed from stored data."""
    base_snapshot = transaction.base
    extracted_count = 0
    updated_count = 0
    existing_count = _count_documents(base_snapshot, collection)
    if docs is not None:
        write_result = transaction.upsert(
            collection, docs, [key_col], partition_by=partition_by
        )
        extracted_count = write_result.count
        if existing_count:
            updated_count = matching(
                base_snapshot.read(collection).select(key_col),
                write_result.read(),
                [key_col],
            ).count()
        checkpoint.save(transaction, collection)
        writes = sorted(transaction.tables[collection].writes)
        transaction.notes[f"{collection}_size"] = {
            "writes": writes,
            "documents": existing_count + extracted_count - updated_count,
        }
    inserted_count = extracted_count - updated_count
    result = SyncRun(
        checkpoint.run,
        extracted_count,
        inserted_count,
        updated_count,
        existing_count + inserted_count,
        checkpoint.high_water_mark,
    )
    log.info("%s: %s", collection, result)
    return result


def _count_documents(snapshot: Snapshot, collection: str) -> int:
    """Return the document count, using the cached value unless another job has written since the last run."""
    if collection not in snapshot:
        return 0
    cached_stats = snapshot.notes.get(f"{collection}_size", {})
    is_current = cached_stats.get("writes") == sorted(
        snapshot.tables[collection].writes
    )
    return (
        cached_stats["documents"] if is_current else snapshot.read(collection).count()
    )
