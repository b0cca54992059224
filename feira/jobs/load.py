"""Load the shop's CSV exports into a store.

A load inserts only new keys, and commits the table atomically with its rejected rows, which are written to
``<table>_rejects``. Loads are therefore idempotent: a rerun or restart neither loses nor duplicates rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feira.domain import ORDER_KEY, PURCHASE_TIMESTAMP_COL
from feira.jobs.sync import replace_order_documents
from feira.operators.groups import latest_per_key, union_all
from feira.operators.lookups import matching
from feira.operators.sizing import materialize_unless_small
from feira.plans import cleaning, documents
from feira.plans.geography import PLACES, build_place_documents
from feira.session import run_concurrently
from feira.sources import order_years
from feira.sources.exports import Exports
from feira.sources.store import Store
from feira.sources.tables import Tables

log = logging.getLogger(__name__)

# Parent tables load in an earlier stage than their children. Tables within a stage load concurrently.
LOAD_STAGES = (
    ("geolocation", "categories", "sellers"),
    ("customers", "products"),
    ("shop_orders",),
    ("order_items", "order_payments"),
)
RELATED_TABLES = tuple(table for stage in LOAD_STAGES for table in stage)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one load. Rows read but neither inserted nor rejected were duplicates or already in the table."""

    table_name: str
    rows_read: int
    rows_inserted: int
    rows_rejected: int


def rejects_table_name(table: str) -> str:
    return f"{table}_rejects"


def load_table(
    table: str, exports: Exports, store: Store, parents: Tables | None = None
) -> LoadReport:
    """Validate one export against its ``parents`` (default: the store's own tables) and insert its new rows."""
    if table not in exports:
        log.warning("skipping %s, which does not exist", exports.path(table))
        # An initial load continues with no rows, creating an empty table that child tables can be validated against.
        if table in store.snapshot():
            return LoadReport(table, 0, 0, 0)
    validated_df = _validate_table(
        table, exports, parents or Tables(store.spark, store.root)
    )
    key_cols = [
        name
        for name in (*cleaning.PRIMARY_KEYS[table], PURCHASE_TIMESTAMP_COL)
        if name in validated_df.columns
    ]
    observation = Observation()
    with store.transaction() as transaction:
        df = validated_df.selectExpr("*", "true AS absent")
        if table in transaction:
            validated_df = materialize_unless_small(validated_df)
            existing_keys = matching(
                transaction.read(table), validated_df, key_cols
            ).selectExpr(*key_cols, "true AS present")
            df = validated_df.join(existing_keys, key_cols, "left").selectExpr(
                *validated_df.columns, "present IS NULL AS absent"
            )
        # Collect metrics in the final Spark stage, where retried tasks are not double-counted.
        observed_df = df.observe(
            observation,
            F.expr("coalesce(sum(copies), 0) AS rows_read"),
            F.expr("count_if(absent AND size(reasons) = 0) AS rows_inserted"),
            F.expr("count_if(size(reasons) > 0) AS rows_rejected"),
        )
        df = observed_df.where("absent OR size(reasons) > 0").drop("absent", "copies")
        if table == order_years.ORDERS:
            partition = order_years.purchase_partition(
                order_years.declared_years(transaction)
            )
            df = df.withColumn(
                order_years.PARTITION_COLUMN, F.when(F.size("reasons") == 0, partition)
            )
            transaction.append_or_reject(
                table,
                df,
                rejects_table_name(table),
                order_years.PARTITION_COLUMN,
                [PURCHASE_TIMESTAMP_COL],
            )
        elif table in order_years.LINE_TABLES:
            df = order_years.with_purchase_year(df)
            transaction.append_or_reject(
                table,
                df,
                rejects_table_name(table),
                order_years.PURCHASE_YEAR,
                [PURCHASE_TIMESTAMP_COL],
            )
        else:
            transaction.append_or_reject(table, df, rejects_table_name(table))
    report = LoadReport(table, **observation.get)
    log.info("%s", report)
    return report


def _validate_table(table: str, exports: Exports, parents: Tables) -> DataFrame:
    raw_df = exports.or_empty(table)
    match table:
        case "geolocation":
            return cleaning.clean_geolocation(raw_df)
        case "categories":
            return cleaning.clean_categories(
                raw_df, exports.or_empty("products"), exports.specifications()
            )
        case "customers":
            return cleaning.clean_customers(raw_df, parents["geolocation"])
        case "sellers":
            return cleaning.clean_sellers(raw_df)
        case "products":
            return cleaning.clean_products(raw_df, exports.specifications())
        case "shop_orders":
            return cleaning.clean_orders(raw_df, parents["customers"])
        case "order_items":
            orders = _resolve_parent_orders(exports, parents)
            return cleaning.clean_items(
                raw_df, orders, parents["products"], parents["sellers"]
            )
        case "order_payments":
            return cleaning.clean_payments(
                raw_df, _resolve_parent_orders(exports, parents)
            )
    raise ValueError(f"{table} is not one of {', '.join(RELATED_TABLES)}")


def _resolve_parent_orders(exports: Exports, parents: Tables) -> DataFrame:
    """Resolve each order id to its stored parent order: the one in the same export, otherwise the latest."""
    if "shop_orders" not in exports or not parents.is_stored("shop_orders"):
        return parents.latest_orders()
    tagged_dfs = [
        source["shop_orders"].withColumn("exported", F.lit(source is exports))
        for source in (exports, parents)
    ]
    keys = union_all(tagged_dfs).groupBy(*ORDER_KEY)
    keys = keys.agg(
        F.expr("any(exported) AS exported"), F.expr("any(NOT exported) AS stored")
    )
    return latest_per_key(
        keys, ["order_id"], ["exported", PURCHASE_TIMESTAMP_COL]
    ).where("stored")


def load_outcomes(store: Store, table: str) -> DataFrame:
    """Return a table's rows and the rejects from its last load, with ``accepted`` and ``reasons`` columns."""
    snapshot = store.snapshot()
    accepted_df = snapshot.read(table).selectExpr(
        "*", "true AS accepted", "CAST(array() AS array<string>) AS reasons"
    )
    rejected_df = snapshot.read(rejects_table_name(table)).selectExpr(
        "*", "false AS accepted"
    )
    return accepted_df.unionByName(rejected_df).drop(order_years.PURCHASE_YEAR)


def load_tables(
    exports: Exports, store: Store, tables: Sequence[str] = RELATED_TABLES
) -> list[LoadReport]:
    """Load the related tables in dependency order, so that rejecting a parent row also rejects its children."""
    if unknown_tables := set(tables) - set(RELATED_TABLES):
        raise ValueError(
            f"{', '.join(sorted(unknown_tables))}: not among {', '.join(RELATED_TABLES)}"
        )
    reports = []
    for stage in LOAD_STAGES:
        load_tasks = (
            partial(load_table, table, exports, store)
            for table in stage
            if table in tables
        )
        reports += run_concurrently(store.spark, *load_tasks)
    return reports


def load_all(
    exports: Exports, store: Store, tables: Sequence[str] = RELATED_TABLES
) -> DataFrame:
    """Load the related tables and return the read and stored row counts of each. Empty tables get status "VACIA"."""
    reports = load_tables(exports, store, tables)
    snapshot = store.snapshot()
    return union_all(
        snapshot.read(report.table_name).selectExpr(
            f"'{report.table_name}' AS table_name",
            f"{report.rows_read}L AS rows_read",
            "count(*) AS rows_loaded",
            "if(count(*) > 0, 'OK', 'VACIA') AS status",
        )
        for report in reports
    )


def load_reviews(exports: Exports, store: Store) -> DataFrame:
    """Overwrite the review collection with the first row per review id. Invalid reviews are kept, with a warning."""
    observation = Observation()
    reviews = documents.build_review_documents(exports["order_reviews"]).observe(
        observation,
        F.expr("count_if(NOT valid) AS invalid"),
        F.expr(
            "100 * count_if(review_comment_message IS NULL) / greatest(count(*), 1) AS silent_pct"
        ),
    )
    write_result = store.publish(documents.REVIEWS, reviews)
    metrics = observation.get
    log.info(
        "%d reviews loaded, %.1f%% without a message",
        write_result.count,
        metrics["silent_pct"],
    )
    if metrics["invalid"]:
        log.warning(
            "%d reviews lack an order, a creation date or a score from 1 to 5",
            metrics["invalid"],
        )
    return write_result.read().drop("line_no")


def load_places(exports: Exports, store: Store) -> DataFrame:
    """Overwrite the places collection with one GeoJSON document per postal prefix."""
    write_result = store.publish(PLACES, build_place_documents(exports["geolocation"]))
    log.info("%d places loaded", write_result.count)
    return write_result.read()


def load_and_publish(
    exports: Exports, store: Store, tables: Sequence[str] = RELATED_TABLES
) -> DataFrame:
    """Load the exports, rebuild the order document collection, and return the published totals per status."""
    load_tables(exports, store, tables)
    with store.transaction() as transaction:
        loaded_tables = Tables(store.spark, store.root)
        write_result = replace_order_documents(transaction, loaded_tables)
        order_count = loaded_tables.latest_orders().count()
        if write_result.count != order_count:
            raise RuntimeError(
                f"{order_count} loaded orders gave {write_result.count} documents, so none were published"
            )
    return documents.totals_by_status(write_result.read())
