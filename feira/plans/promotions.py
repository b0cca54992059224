"""Promotion overlap detection, validation and matching to sales.

Periods are half-open intervals, ``[lower, upper)``. A null bound is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators.groups import union_all
from feira.operators.intervals import (
    select_non_overlapping,
    find_best_covering_interval,
    count_overlaps,
)
from feira.operators.sizing import find_hot_groups, materialize_unless_small
from feira.plans import rules
from feira.plans.orders import deduplicate_items, order_key
from feira.sources.tables import Tables

_VALID_DISCOUNT = rules.is_valid_sql("promotions", "discount_pct")
_UNBOUNDED = 2**63 - 1


def overlapping_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotions that overlap another promotion for the same product.

    Removing those flagged ``starts_later`` eliminates all overlaps.
    """
    intervals = _to_intervals(
        Tables(spark, data_dir)["promotions"], priority="promotion_id"
    )
    overlapping = count_overlaps(intervals, "product_id").where("overlap_count > 0")
    return overlapping.selectExpr(
        "priority AS promotion_id", "product_id", "overlap_count", "starts_later"
    )


def with_rejection_reasons(promotions: DataFrame, products: DataFrame) -> DataFrame:
    """Validate promotions in creation order and add a ``reasons`` array, which is empty for accepted promotions.

    A promotion is rejected for the first of these that applies: a reversed period, a discount outside 0 to 100, an
    unknown product, or an overlap with a previously accepted promotion. Rejected promotions do not block later ones.
    """
    known_products = products.selectExpr("product_id", "true AS known_product")
    error_expr = (
        f"CASE WHEN period.lower > period.upper THEN 'bad_period' WHEN NOT ({_VALID_DISCOUNT}) THEN 'bad_discount'"
        " WHEN known_product IS NULL THEN 'no_product' END AS fault"
    )
    validated = materialize_unless_small(
        promotions.join(known_products, "product_id", "left").selectExpr(
            *promotions.columns, error_expr
        )
    )
    candidates = _to_intervals(
        validated.where("fault IS NULL"), priority="struct(created_at, promotion_id)"
    )
    accepted = select_non_overlapping(candidates, "product_id")
    flagged = validated.join(
        accepted.selectExpr("priority.promotion_id", "true AS won"),
        "promotion_id",
        "left",
    )
    return flagged.selectExpr(
        *promotions.columns,
        "CASE WHEN fault IS NOT NULL THEN array(fault) WHEN won OR period.lower = period.upper THEN array()"
        " ELSE array('overlap') END AS reasons",
    )


def discounted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item sold during a promotion of its product, with the discount of the oldest matching promotion.

    Items are matched on purchase time, regardless of order status. This measures the cost of the promotions as
    submitted, so only those with a discount outside 0 to 100 are excluded.
    """
    tables = Tables(spark, data_dir)
    items = tables.lines("order_items")
    promotions = tables["promotions"].where(_VALID_DISCOUNT)
    purchases = tables.orders().selectExpr(
        *order_key(items), "unix_micros(order_purchase_timestamp) AS at"
    )
    sales = deduplicate_items(items, "product_id", "price").join(
        purchases, order_key(items)
    )
    intervals = _to_intervals(
        promotions, priority="struct(created_at, promotion_id, discount_pct)"
    )
    hot_keys = find_hot_groups(
        union_all(df.select("product_id") for df in (items, promotions)), ["product_id"]
    )
    return find_best_covering_interval(
        sales, intervals, "product_id", hot_keys
    ).selectExpr(
        "order_id",
        "order_item_id",
        "priority.promotion_id",
        "priority.discount_pct",
        "price",
        "CAST(price * priority.discount_pct * 0.01 AS decimal(10,2)) AS discount_amount",
    )


def _to_intervals(promotions: DataFrame, priority: str) -> DataFrame:
    """Convert promotion periods to intervals in epoch microseconds, dropping empty or reversed ones."""
    return promotions.select(
        "product_id",
        F.coalesce(F.unix_micros("period.lower"), F.lit(-_UNBOUNDED)).alias("lower"),
        F.coalesce(F.unix_micros("period.upper"), F.lit(_UNBOUNDED)).alias("upper"),
        F.expr(priority).alias("priority"),
    ).where("lower < upper")
