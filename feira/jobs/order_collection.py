"""Query, reconcile and enrich the stored collection of order documents.

Each job uses the collection as of the last sync or streaming update, and runs a full sync if it does not exist yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.domain import (
    CUMULATIVE_PERIODS,
    PURCHASE_TIMESTAMP_COL,
    Period,
    matching_period_names,
)
from feira.functions.dates import utc
from feira.functions.numbers import to_cents, percentage
from feira.jobs.sync import SyncMode, sync_orders
from feira.operators.groups import union_all
from feira.plans.changes import diff_snapshots
from feira.plans.documents import ORDERS, VALID_SCORE, get_review_collection
from feira.plans.orders import get_current_orders, look_up_by_order_ids
from feira.sources.order_years import PURCHASE_YEAR, purchased_in
from feira.sources.scratch import materialize
from feira.sources.store import Store
from feira.sources.tables import Tables

DASHBOARD_PERIODS = (Period("since_2018", utc(2018)), *CUMULATIVE_PERIODS)


def items_in_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    state: str = "SP",
    status: str = "delivered",
) -> DataFrame:
    """Return order items for a customer state and status, numbered from 1. Orders without items get position 0."""
    store = _get_synced_store(Tables(spark, data_dir), store_dir)
    filtered_df = store.read(ORDERS).where(
        (F.col("customer.state") == state) & (F.col("status") == status)
    )
    return filtered_df.selectExpr(
        "order_id", "customer", "posexplode_outer(items) AS (earlier, item)"
    ).selectExpr(
        "order_id",
        "coalesce(earlier + 1, 0) AS position",
        "customer.customer_id",
        "customer.city",
        "item.*",
    )


def totals_by_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    periods: Sequence[Period] = DASHBOARD_PERIODS,
) -> DataFrame:
    """Return document counts and payment totals per purchase period and customer state, including unpaid orders."""
    store = _get_synced_store(Tables(spark, data_dir), store_dir)
    return (
        store.read(ORDERS)
        .where(purchased_in(periods, "purchase_date"))
        .select(
            "purchase_date",
            "customer.state",
            to_cents(F.col("payment_total")).alias("paid"),
        )
        .withColumn(
            "window_name", F.explode(matching_period_names(periods, "purchase_date"))
        )
        .where("window_name IS NOT NULL")
        .groupBy("window_name", "state")
        .agg(F.count("*").alias("documents"), (F.sum("paid") / 100).alias("total"))
    )


def find_documents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    order_ids: Sequence[str] = (),
) -> DataFrame:
    """Look up documents by order id (default: all ids in the change feed). Unknown ids are omitted."""
    tables = Tables(spark, data_dir)
    store = _get_synced_store(tables, store_dir)
    _, matched_df = look_up_by_order_ids(store.read(ORDERS), order_ids, tables)
    return matched_df.drop("etl_updated_at", "last_run", PURCHASE_YEAR)


def reconcile_statuses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare current order counts with document counts per status, and report overall coverage.

    Run this after a sync to check that the documents are consistent with the source tables.
    ``coverage_pct`` is the total document count as a percentage of all current orders.
    """
    tables = Tables(spark, data_dir)
    documents_df = _get_synced_store(tables, store_dir).read(ORDERS)
    source_df = _to_document_columns(_get_current_orders(tables))
    counts = (
        union_all(
            [
                source_df.selectExpr("*", "true AS current"),
                documents_df.selectExpr("*", "false AS current"),
            ]
        )
        .groupBy("status")
        .agg(
            F.expr("count_if(current) AS source_orders"),
            F.expr("count_if(NOT current) AS documents"),
        )
    )
    # The aggregation leaves one row per status, so an unpartitioned window is safe.
    global_window = Window.partitionBy()
    coverage = percentage(
        F.sum("documents").over(global_window),
        F.sum("source_orders").over(global_window),
    )
    return counts.selectExpr(
        "*",
        "abs(source_orders - documents) AS difference",
        "source_orders = documents AS consistent",
    ).withColumn("coverage_pct", coverage)


def stale_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the orders whose document is missing, outdated or orphaned, to explain count mismatches."""
    tables = Tables(spark, data_dir)
    return find_mismatched_documents(
        _get_synced_store(tables, store_dir).read(ORDERS), _get_current_orders(tables)
    )


def find_mismatched_documents(collection: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the ids whose document and source order differ, each with its ``finding`` and changed columns."""
    documents_df = collection.withColumn("customer_id", F.col("customer.customer_id"))
    finding_expr = "CASE operation WHEN 'I' THEN 'missing' WHEN 'D' THEN 'orphaned' ELSE 'outdated' END AS finding"
    return diff_snapshots(
        documents_df, _to_document_columns(orders), "order_id"
    ).selectExpr(
        "order_id",
        finding_expr,
        "before.status AS document_status",
        "after.status AS source_status",
        "changed_columns",
    )


def attach_review_scores(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Set each order document's score from its latest valid review, upserting only documents whose score changes.

    A sync leaves the score null, so run this afterwards. Returns every document's status, score and review count.
    """
    tables = Tables(spark, data_dir)
    store = _get_synced_store(tables, store_dir)
    scores = materialize(
        get_review_collection(tables)
        .where(VALID_SCORE)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("reviews"),
            F.max_by("review_score", "line_no").alias("latest_score"),
        )
    )
    with store.transaction() as transaction:
        outdated_df = (
            transaction.read(ORDERS)
            .join(scores, "order_id", "left")
            .where("NOT review_score <=> latest_score")
        )
        updated_df = outdated_df.withColumn("review_score", F.col("latest_score")).drop(
            "reviews", "latest_score"
        )
        transaction.upsert(ORDERS, updated_df, ["order_id"])
    enriched_df = transaction.read(ORDERS).join(scores, "order_id", "left")
    return enriched_df.selectExpr(
        "order_id", "status", "coalesce(reviews, 0) AS reviews", "review_score"
    )


def _get_current_orders(tables: Tables) -> DataFrame:
    return get_current_orders(tables.latest_orders(), tables["order_changes"])


def _to_document_columns(orders: DataFrame) -> DataFrame:
    """Select order columns and rename them to match the document schema."""
    return orders.selectExpr(
        "order_id",
        "customer_id",
        "order_status AS status",
        f"{PURCHASE_TIMESTAMP_COL} AS purchase_date",
    )


def _get_synced_store(tables: Tables, store_dir: str | None) -> Store:
    store = tables.store(store_dir)
    if ORDERS not in store.snapshot():
        sync_orders(tables, store, SyncMode.FULL)
    return store
