"""The three reporting marts: sales by category and month, customer segments and seller performance.

All include only delivered orders, deduplicate items and payments, and apply no other validation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.domain import FEED_ENDS_AT, ORDER_KEY, PURCHASE_TIMESTAMP_COL
from feira.functions.dates import utc_month, whole_days
from feira.functions.numbers import MONEY_TYPE, money_sum, ratio
from feira.operators.ordering import with_ntiles
from feira.plans.orders import (
    filter_delivered,
    deduplicate_items,
    deduplicate_payments,
    order_key,
)
from feira.sources.tables import Tables

SALES = "sales_category_month"
SEGMENTS = "customer_segments"
SELLERS = "seller_performance"

SALES_KEY = ("year_month", "category")

# Fallback for products whose category is missing or has no translation.
NO_CATEGORY = "sin_categoria"

QUINTILES = 5

# Segment rules on RFM quintiles, where 1 is the best; the first matching rule applies. The names match
# existing dashboards, although "big_spender" actually selects lower spenders with mid-range recency.
SEGMENT_RULES = {
    "champion": "r_score = 1 AND f_score <= 2 AND m_score <= 2",
    "loyal": "r_score <= 2 AND f_score <= 2",
    "at_risk": "r_score >= 4",
    "big_spender": "r_score >= 3 AND m_score >= 4",
    "regular": "true",
}


def build(
    name: str,
    tables: Tables,
    orders: DataFrame | None = None,
    as_of: datetime = FEED_ENDS_AT,
) -> DataFrame:
    """Build the named mart from ``orders``, which defaults to the exported orders."""
    orders = tables.orders() if orders is None else orders
    if name == SALES:
        return sales_by_category_month(
            orders, tables.lines("order_items"), get_product_categories(tables)
        )
    if name == SEGMENTS:
        return customer_segments(orders, tables.lines("order_payments"), as_of)
    if name == SELLERS:
        return seller_performance(
            orders, tables.lines("order_items"), tables["sellers"]
        )
    raise ValueError(f"there is no mart {name!r}")


def get_product_categories(tables: Tables) -> DataFrame:
    """Map each ``product_id`` to its reporting ``category``."""
    category_col = F.coalesce(
        "product_category_name_english", F.lit(NO_CATEGORY)
    ).alias("category")
    return (
        tables["products"]
        .join(tables["categories"], "product_category_name", "left")
        .select("product_id", category_col)
    )


def sales_by_category_month(
    orders: DataFrame, items: DataFrame, product_categories: DataFrame
) -> DataFrame:
    """Aggregate sales by purchase month and English category. An order counts in each of its categories."""
    sold_items = get_sold_items(orders, items, product_categories)
    return with_sales_metrics(
        sold_items.groupBy(*SALES_KEY).agg(
            F.count_distinct(*order_key(items)).alias("orders_count"),
            F.count("*").alias("items_count"),
            money_sum("price").alias("gross_sales"),
            money_sum("freight_value").alias("total_freight"),
        )
    )


def get_sold_items(
    orders: DataFrame,
    items: DataFrame,
    product_categories: DataFrame,
    *order_columns: str,
) -> DataFrame:
    """Return the deduplicated items of delivered orders with their purchase month, category and ``order_columns``."""
    order_months = filter_delivered(orders).select(
        *ORDER_KEY,
        utc_month(PURCHASE_TIMESTAMP_COL).alias("year_month"),
        *order_columns,
    )
    unique_items = deduplicate_items(items, "product_id", "price", "freight_value")
    # Join orders last so that items are still partitioned by order for the distinct order count.
    return unique_items.join(product_categories, "product_id").join(
        order_months, order_key(items)
    )


def with_sales_metrics(totals: DataFrame) -> DataFrame:
    """Add gross revenue, average item price and average freight, derived from the aggregated totals."""
    return totals.withColumns(
        {
            "gross_revenue": F.expr(
                f"CAST(gross_sales + total_freight AS {MONEY_TYPE})"
            ),
            "avg_item_price": ratio("gross_sales", "items_count"),
            "avg_freight": ratio("total_freight", "items_count"),
        }
    )


def customer_segments(
    orders: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute RFM metrics, quintiles and a segment for each paying customer. Recency is relative to ``as_of``."""
    delivered_payments = deduplicate_payments(payments).join(
        filter_delivered(orders).where("customer_id IS NOT NULL"), order_key(payments)
    )
    customer_metrics = delivered_payments.groupBy("customer_id").agg(
        F.max(PURCHASE_TIMESTAMP_COL).alias("last_order_date"),
        whole_days(F.max(PURCHASE_TIMESTAMP_COL), F.lit(as_of))
        .cast("int")
        .alias("days_since_last"),
        F.count_distinct(*order_key(payments)).alias("frequency"),
        money_sum("payment_value").alias("monetary_value"),
    )
    measures = {
        "r_score": F.unix_micros("last_order_date"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary_value") * 100,
    }
    segment_cases = " ".join(
        f"WHEN {rule} THEN '{segment}'" for segment, rule in SEGMENT_RULES.items()
    )
    return with_ntiles(customer_metrics, QUINTILES, measures, "customer_id").selectExpr(
        "*",
        "100 * r_score + 10 * f_score + m_score AS rfm_score",
        f"CASE {segment_cases} END AS segment",
    )


def seller_performance(
    orders: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute order and item counts, sales excluding freight, and average price per seller (all 0 if no sales)."""
    sold_items = deduplicate_items(items, "seller_id", "price").join(
        filter_delivered(orders), order_key(items)
    )
    sales = sold_items.groupBy("seller_id").agg(
        F.count_distinct(*order_key(items)).alias("total_orders"),
        F.count("*").alias("total_items"),
        money_sum("price").alias("gross_sales"),
        ratio(F.sum("price"), F.count("*")).alias("avg_price"),
    )
    return (
        sellers.select("seller_id", "seller_state", "seller_city")
        .join(sales, "seller_id", "left")
        .fillna(0)
    )
