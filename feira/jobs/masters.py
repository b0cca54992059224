"""Update and delete stored customers, sellers, products and categories while preserving referential integrity."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.domain import EXPORTED_AT
from feira.jobs.sync import SyncMode, sync_products
from feira.operators.groups import union_all
from feira.operators.lookups import matching
from feira.plans import documents
from feira.plans.cleaning import CATEGORY
from feira.plans.orders import deduplicate_items
from feira.session import run_concurrently
from feira.sources.scratch import create_literal_df, materialize
from feira.sources.store import Store, Transaction
from feira.sources.tables import Tables

log = logging.getLogger(__name__)

PRIMARY_KEYS = {
    "products": "product_id",
    "sellers": "seller_id",
    "customers": "customer_id",
    "categories": CATEGORY,
    "promotions": "promotion_id",
}


class ForeignKey(NamedTuple):
    """A reference from ``child`` to the primary key of ``parent``. ``outcome`` is its ON DELETE action."""

    parent: str
    child: str
    outcome: str


FOREIGN_KEYS = (
    ForeignKey("products", "order_items", "refused"),
    ForeignKey("products", "promotions", "cascaded"),
    ForeignKey("sellers", "order_items", "refused"),
    ForeignKey("customers", "shop_orders", "refused"),
    ForeignKey("categories", "products", "set_null"),
)

_OUTCOME_SCHEMA = (
    "table_name string, record_id string, outcome string, blocking_rows bigint"
)


def store_masters(
    tables: Tables,
    store: Store,
    names: Sequence[str] = tuple(PRIMARY_KEYS),
    at: datetime = EXPORTED_AT,
) -> None:
    """Copy missing master tables into the store, uncleaned. Customers and sellers get ``at`` as ``updated_at``."""
    with store.transaction() as transaction:

        def copy_table(name: str) -> None:
            df = tables[name]
            needs_updated_at = name in ("customers", "sellers")
            transaction.replace(
                name, df.withColumn("updated_at", F.lit(at)) if needs_updated_at else df
            )

        run_concurrently(
            store.spark,
            *(partial(copy_table, name) for name in names if name not in transaction),
        )


def apply_edits(
    store: Store, table: str, edits: DataFrame, at: datetime | None = None
) -> int:
    """Apply partial updates to stored rows and return the number of rows updated.

    ``edits`` holds the primary key, which must be unique, and the columns to set; nulls overwrite existing values.
    Matched rows get ``at`` (default: now) as ``updated_at``, even if nothing else changes. Unknown keys are ignored.
    """
    with store.transaction() as transaction:
        edited_count = _apply_edits(transaction, table, edits, at or datetime.now(UTC))
    log.info("%s: %d rows edited", table, edited_count)
    return edited_count


def edit_from_file(
    store: Store, table: str, edits_path: str, at: datetime | None = None
) -> int:
    """Apply edits from a Parquet file or directory containing the table's primary key and the columns to set."""
    return apply_edits(store, table, store.spark.read.parquet(edits_path), at)


def edit_and_sync(
    store: Store, edits: Mapping[str, DataFrame], at: datetime
) -> DataFrame:
    """Apply a single-column edit to each given table, then sync the edited products to the catalog.

    Returns every row of these tables with the final ``value`` of that column and an ``edited`` flag. Product rows
    also include their document's English category name and the run that last wrote the document.
    """
    run_concurrently(
        store.spark,
        *(
            partial(apply_edits, store, table, batch, at)
            for table, batch in edits.items()
        ),
    )
    sync_products(
        Tables(store.spark, store.root), store, SyncMode.INCREMENTAL, run_at=at
    )
    snapshot = store.snapshot()

    def build_edit_report(table: str, batch: DataFrame) -> DataFrame:
        key_col, (edited_col,) = (
            PRIMARY_KEYS[table],
            batch.drop(PRIMARY_KEYS[table]).columns,
        )
        df = snapshot.read(table).join(
            batch.selectExpr(key_col, "true AS edited"), key_col, "left"
        )
        catalog_exprs = [
            "CAST(NULL AS string) AS catalog_name_en",
            "CAST(NULL AS int) AS last_run",
        ]
        if table == "products":
            df = df.join(
                snapshot.read(documents.PRODUCTS).select(
                    key_col, "category", "last_run"
                ),
                key_col,
                "left",
            )
            catalog_exprs = ["category.name_en AS catalog_name_en", "last_run"]
        record_exprs = (
            f"{key_col} AS record_id",
            f"{edited_col} AS value",
            "edited IS NOT NULL AS edited",
            "updated_at",
        )
        return df.selectExpr(f"'{table}' AS table_name", *record_exprs, *catalog_exprs)

    return union_all(build_edit_report(table, batch) for table, batch in edits.items())


def delete_rows(
    tables: Tables,
    store: Store,
    keys_by_table: Mapping[str, DataFrame],
    at: datetime | None = None,
) -> DataFrame:
    """Delete the rows listed in ``keys_by_table`` in a single transaction, processing tables in the given order.

    Enforces ``FOREIGN_KEYS``: deleting a row referenced by orders or items is ``refused``, with the reference count in
    ``blocking_rows``. Other rows are ``deleted``. A deleted product's promotions are ``cascaded``, and a deleted
    category's products are ``set_null``, with ``at`` as ``updated_at``. Returns one row per record and outcome. Unknown
    keys yield no row, so the operation is idempotent. Orders and items not in the store are read from ``tables``.
    """
    outcomes = [create_literal_df(store.spark, [], _OUTCOME_SCHEMA)]
    with store.transaction() as transaction:
        for table, keys in keys_by_table.items():
            outcomes += _delete_with_constraints(
                transaction,
                tables.over(transaction),
                table,
                keys,
                at or datetime.now(UTC),
            )
    return union_all(outcomes)


def delete_from_files(
    tables: Tables, store: Store, key_files: Mapping[str, str]
) -> DataFrame:
    """Delete the keys listed in each table's Parquet file or directory, unless orders or items reference them."""
    return delete_rows(
        tables,
        store,
        {table: store.spark.read.parquet(path) for table, path in key_files.items()},
    )


def _apply_edits(
    transaction: Transaction, table: str, edits: DataFrame, at: datetime
) -> int:
    key_cols = [PRIMARY_KEYS[table]]
    target_df = transaction.read(table)
    if unknown_cols := set(edits.columns) - set(target_df.columns):
        raise ValueError(f"{table} has no column {', '.join(sorted(unknown_cols))}")
    edited_df = (
        matching(target_df, edits, key_cols)
        .drop(*edits.drop(*key_cols).columns)
        .join(edits, key_cols)
    )
    return transaction.upsert(
        table,
        edited_df.withColumn("updated_at", F.lit(at)).select(*target_df.columns),
        key_cols,
    ).count


def _delete_with_constraints(
    transaction: Transaction, tables: Tables, table: str, keys: DataFrame, at: datetime
) -> list[DataFrame]:
    key_col = PRIMARY_KEYS[table]
    foreign_keys = [
        fk for fk in FOREIGN_KEYS if fk.parent == table and fk.child in tables
    ]
    requested_df = matching(
        transaction.read(table), keys.select(key_col).distinct(), [key_col]
    )
    candidates = requested_df.withColumn("blocking_rows", F.lit(0).cast("bigint"))
    for child in (fk.child for fk in foreign_keys if fk.outcome == "refused"):
        referencing_df = matching(tables.lines(child), requested_df, [key_col])
        reference_counts = (
            (
                deduplicate_items(referencing_df, key_col)
                if child == "order_items"
                else referencing_df
            )
            .groupBy(key_col)
            .count()
        )
        candidates = candidates.join(reference_counts, key_col, "left").withColumn(
            "blocking_rows", F.expr("blocking_rows + nvl(count, 0)")
        )
        candidates = candidates.drop("count")
    candidates = materialize(candidates)
    deleted_df = candidates.where("blocking_rows = 0").drop("blocking_rows")
    _apply_deletes(transaction, table, deleted_df)

    outcomes = [
        _build_outcome_rows(
            candidates,
            table,
            "if(blocking_rows > 0, 'refused', 'deleted')",
            "blocking_rows",
        )
    ]
    for _, child, outcome in foreign_keys:
        if outcome != "refused":
            if child not in transaction:
                transaction.replace(child, tables[child])
            orphans = matching(transaction.read(child), deleted_df, [key_col])
            if outcome == "cascaded":
                _apply_deletes(transaction, child, orphans)
            else:
                _apply_edits(
                    transaction,
                    child,
                    orphans.selectExpr(
                        PRIMARY_KEYS[child], f"CAST(NULL AS string) AS {key_col}"
                    ),
                    at,
                )
            outcomes.append(_build_outcome_rows(orphans, child, f"'{outcome}'"))
    return outcomes


def _apply_deletes(transaction: Transaction, table: str, df: DataFrame) -> None:
    transaction.upsert(
        table, df.withColumn("gone", F.lit(True)), [PRIMARY_KEYS[table]], removed="gone"
    )


def _build_outcome_rows(
    df: DataFrame, table: str, outcome_expr: str, blocking_rows_expr: str = "0L"
) -> DataFrame:
    outcome_df = df.selectExpr(
        f"'{table}'", PRIMARY_KEYS[table], outcome_expr, blocking_rows_expr
    )
    return outcome_df.toDF("table_name", "record_id", "outcome", "blocking_rows")
