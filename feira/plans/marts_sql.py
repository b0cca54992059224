"""DuckDB reference queries for the three marts, parameterized by the orders relation."""

from __future__ import annotations

from feira.plans.marts import SEGMENT_RULES
from feira.plans.orders_sql import ITEMS, PAYMENTS, PURCHASED_UTC, utc_timestamp_sql

_SEGMENT_CASES = " ".join(
    f"WHEN {rule} THEN '{segment}'" for segment, rule in SEGMENT_RULES.items()
)


def sales_of(orders: str) -> str:
    return f"""
    SELECT CAST(date_trunc('month', {PURCHASED_UTC}) AS DATE) AS year_month,
        coalesce(product_category_name_english, 'sin_categoria') AS category,
        count(DISTINCT order_id) AS orders_count, count(*) AS items_count,
        CAST(sum(price) AS DECIMAL(20,2)) AS gross_sales, CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight,
        CAST(sum(price + freight_value) AS DECIMAL(20,2)) AS gross_revenue,
        CAST(sum(price) AS DOUBLE) / count(*) AS avg_item_price,
        CAST(sum(freight_value) AS DOUBLE) / count(*) AS avg_freight
    FROM {ITEMS} JOIN {orders} USING (order_id) JOIN products USING (product_id)
        LEFT JOIN categories USING (product_category_name)
    WHERE order_status = 'delivered' GROUP BY 1, 2
    """


def segments_of(orders: str) -> str:
    return f"""
    WITH buyers AS (
        SELECT customer_id, max(order_purchase_timestamp) AS last_order_date,
            CAST((epoch_us({utc_timestamp_sql("2019-03-01")}) - epoch_us(max(order_purchase_timestamp))) // 86400000000 AS INT)
                AS days_since_last,
            count(DISTINCT order_id) AS frequency, CAST(sum(payment_value) AS DECIMAL(20,2)) AS monetary_value
        FROM {orders} JOIN {PAYMENTS} USING (order_id)
        WHERE order_status = 'delivered' AND customer_id IS NOT NULL GROUP BY 1
    ), scored AS (
        SELECT *, ntile(5) OVER (ORDER BY last_order_date DESC, customer_id) AS r_score,
            ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS f_score,
            ntile(5) OVER (ORDER BY monetary_value DESC, customer_id) AS m_score
        FROM buyers
    )
    SELECT *, 100 * r_score + 10 * f_score + m_score AS rfm_score,
        CASE {_SEGMENT_CASES} END AS segment
    FROM scored
    """


def sellers_of(orders: str) -> str:
    return f"""
    SELECT seller_id, seller_state, seller_city, count(DISTINCT order_id) AS total_orders, count(price) AS total_items,
        CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS gross_sales,
        CAST(coalesce(sum(price), 0) AS DOUBLE) / greatest(count(price), 1) AS avg_price
    FROM sellers LEFT JOIN (FROM {ITEMS} JOIN {orders} USING (order_id) WHERE order_status = 'delivered')
        USING (seller_id)
    GROUP BY 1, 2, 3
    """


SALES_BY_CATEGORY_MONTH = sales_of("shop_orders")
CUSTOMER_SEGMENTS = segments_of("shop_orders")
SELLER_PERFORMANCE = sellers_of("shop_orders")
