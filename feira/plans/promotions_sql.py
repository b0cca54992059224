"""DuckDB reference queries for promotions, using pairwise comparison within each product."""

from feira.plans.orders_sql import ITEMS, rounded_ratio_sql

_PERIODS = """(
    SELECT *, coalesce(period.lower, '-infinity') AS since, coalesce(period.upper, 'infinity') AS before FROM promotions
)"""

OVERLAPPING_PROMOTIONS = f"""
SELECT a.promotion_id, a.product_id, count(*) AS overlap_count,
    bool_or((b.since, b.promotion_id) < (a.since, a.promotion_id)) AS starts_later
FROM {_PERIODS} a JOIN {_PERIODS} b ON a.product_id = b.product_id AND a.promotion_id <> b.promotion_id
WHERE greatest(a.since, b.since) < least(a.before, b.before) GROUP BY 1, 2
"""

DISCOUNTED_ITEMS = f"""
SELECT order_id, order_item_id, promotion_id, discount_pct, price,
    {rounded_ratio_sql("CAST(price AS DECIMAL(20,2)) * discount_pct * 100", "10000", "DECIMAL(10,2)")} AS discount_amount
FROM {ITEMS} JOIN shop_orders USING (order_id) JOIN {_PERIODS} USING (product_id)
WHERE discount_pct BETWEEN 0 AND 100 AND since <= order_purchase_timestamp AND order_purchase_timestamp < before
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY created_at, promotion_id) = 1
"""
