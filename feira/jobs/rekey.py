"""Map the source system's customer, seller, product and order IDs to surrogate keys."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feira.functions.text import stable_uuid
from feira.plans.orders import deduplicate_items, order_key
from feira.session import run_concurrently
from feira.sources.store import WriteResult
from feira.sources.tables import Tables

log = logging.getLogger(__name__)

SOURCE_TABLES = {
    "order": "shop_orders",
    "product": "products",
    "seller": "sellers",
    "customer": "customers",
}
REKEYED_ITEMS_TABLE = "keyed_order_items"


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write an ID-to-UUID mapping table ``<entity>_keys`` per entity, and the order items with all four keys.

    Each key is a deterministic hash of the source ID, so it is stable across runs and needs no mapping table join.
    Items with an unknown order, customer, product or seller are skipped and counted.
    """
    tables = Tables(spark, data_dir)
    key_cols = {
        entity: stable_uuid(entity, f"{entity}_id").alias(f"{entity}_key")
        for entity in SOURCE_TABLES
    }
    items = tables.lines("order_items")
    orders = tables.orders().join(tables["customers"], "customer_id", "left_semi")
    observation = Observation()
    flagged_items = (
        deduplicate_items(items, "product_id", "seller_id")
        .join(
            tables["products"].selectExpr("product_id", "true AS known_product"),
            "product_id",
            "left",
        )
        .join(
            tables["sellers"].selectExpr("seller_id", "true AS known_seller"),
            "seller_id",
            "left",
        )
        .join(orders.select(*order_key(items), "customer_id"), order_key(items), "left")
        .selectExpr(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "customer_id",
            "(known_product AND known_seller AND customer_id IS NOT NULL) IS TRUE AS mapped",
        )
        .observe(observation, F.expr("count_if(NOT mapped) AS skipped"))
    )
    with tables.store(store_dir).transaction() as transaction:

        def write_key_mapping(entity: str) -> WriteResult:
            return transaction.replace(
                f"{entity}_keys",
                tables[SOURCE_TABLES[entity]].select(f"{entity}_id", key_cols[entity]),
            )

        items_result, *_ = run_concurrently(
            spark,
            partial(
                transaction.replace,
                REKEYED_ITEMS_TABLE,
                flagged_items.where("mapped")
                .drop("mapped")
                .select("*", *key_cols.values()),
            ),
            *(partial(write_key_mapping, entity) for entity in SOURCE_TABLES),
        )
    log.info(
        "%d order lines rekeyed, %d skipped for a missing map",
        items_result.count,
        observation.get["skipped"],
    )
    return items_result.read()
