"""Validate review, geolocation and order documents against their collections' schema rules."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feira.functions.dates import parse_utc
from feira.functions.geodesy import geojson_point
from feira.operators.checks import matching_condition_names
from feira.operators.lookups import matching
from feira.plans.documents import build_documents_for_orders, build_order_headers
from feira.plans.geography import get_address_samples
from feira.plans.orders import order_key
from feira.plans.rules import DOCUMENT_VIOLATION_CONDITIONS
from feira.session import run_concurrently
from feira.sources.scratch import create_literal_df, materialize
from feira.sources.store import Transaction
from feira.sources.tables import Tables


class RuleCount(NamedTuple):
    collection: str
    rule: str
    documents: int
    violations: int


def document_violations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the violation count for each schema rule, and write invalid documents to ``<collection>_invalid``."""
    tables = Tables(spark, data_dir)
    locations = get_address_samples(tables["geolocation"]).withColumn(
        "location", geojson_point("lng", "lat")
    )
    collections = {
        "reviews": tables["order_reviews"].withColumn(
            "review_creation_date", parse_utc("review_creation_date")
        ),
        "geolocation": locations.drop("lng", "lat"),
    }
    with tables.store(store_dir).transaction() as transaction:
        validation_tasks = (
            partial(validate_documents, transaction, name, docs)
            for name, docs in collections.items()
        )
        order_summaries = _build_order_summaries(tables)
        build_full_docs = partial(_build_invalid_order_documents, tables)
        validate_orders = partial(
            validate_documents,
            transaction,
            "orders_summary",
            order_summaries,
            build_full_docs,
        )
        results = run_concurrently(spark, *validation_tasks, validate_orders)
    schema = "collection string, rule string, documents bigint, violations bigint"
    return create_literal_df(
        spark,
        [rule_count for rule_counts in results for rule_count in rule_counts],
        schema,
    )


def validate_documents(
    transaction: Transaction,
    collection: str,
    documents: DataFrame,
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> list[RuleCount]:
    """Write invalid documents with their ``broken_rules`` and count violations per rule, in a single pass.

    If ``documents`` has only the fields the rules need, ``complete`` builds the full invalid documents before writing.
    """
    violation_conditions = DOCUMENT_VIOLATION_CONDITIONS[collection]
    observation = Observation()
    violation_counts = (
        F.count_if(F.array_contains("broken_rules", rule)).alias(rule)
        for rule in violation_conditions
    )
    flagged_docs = documents.withColumn(
        "broken_rules", matching_condition_names(violation_conditions)
    )
    observed_docs = flagged_docs.observe(
        observation, F.count("*").alias("documents"), *violation_counts
    )
    invalid_docs = observed_docs.where("size(broken_rules) > 0")
    transaction.replace(
        f"{collection}_invalid",
        complete(materialize(invalid_docs)) if complete else invalid_docs,
    )
    metrics = observation.get
    return [
        RuleCount(collection, rule, metrics["documents"], metrics[rule])
        for rule in violation_conditions
    ]


def _build_order_summaries(tables: Tables) -> DataFrame:
    """Reduce each order's items to one worst-case item for validation. Partial aggregation handles any order size."""
    items = tables.lines("order_items")
    id_presence_aggs = (
        F.when(F.every(F.isnotnull(col_name)), "present").alias(col_name)
        for col_name in ("product_id", "seller_id")
    )
    min_amount_aggs = (
        F.min(col_name).alias(col_name) for col_name in ("price", "freight_value")
    )
    item_summaries = items.groupBy(*order_key(items)).agg(
        F.array(F.struct(*id_presence_aggs, *min_amount_aggs)).alias("items")
    )
    order_summaries = build_order_headers(
        tables.latest_orders(), tables["customers"]
    ).join(item_summaries, order_key(items), "left")
    return order_summaries.withColumn("items", F.coalesce("items", F.array()))


def _build_invalid_order_documents(tables: Tables, failing: DataFrame) -> DataFrame:
    orders = materialize(matching(tables.latest_orders(), failing, ["order_id"]))
    return build_documents_for_orders(orders, tables).join(
        failing.select("order_id", "broken_rules"), "order_id"
    )
