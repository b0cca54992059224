"""DuckDB SQL for the expected state of the live tables after the entire change feed has been applied."""

from feira.plans.documents_sql import order_documents_sql
from feira.plans.marts_sql import sales_of
from feira.plans.orders_sql import CURRENT_ORDERS

LIVE_ORDERS = f"SELECT * FROM {CURRENT_ORDERS}"
LIVE_DOCUMENTS = order_documents_sql(CURRENT_ORDERS)
LIVE_SALES = sales_of(CURRENT_ORDERS)

MONTHLY_METRICS = """
WITH last_changes AS (
    FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1),
staged AS (
    SELECT 'before' AS stage, * FROM shop_orders
    UNION ALL BY NAME SELECT 'after' AS stage, * FROM shop_orders ANTI JOIN last_changes USING (order_id)
    UNION ALL BY NAME SELECT 'after' AS stage, * FROM last_changes WHERE operation <> 'DELETE'),
payments AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
sales AS (
    SELECT order_id, sum(price + freight_value) AS sold,
           count(DISTINCT coalesce(product_category_name_english, 'sin_categoria')) AS kinds
    FROM (SELECT DISTINCT * FROM order_items) JOIN products USING (product_id)
    LEFT JOIN categories USING (product_category_name) GROUP BY order_id)
SELECT stage, date_trunc('month', order_purchase_timestamp)::DATE AS year_month, count(*) AS orders,
       count(known) AS documents, coalesce(sum(paid) FILTER (known), 0)::DECIMAL(20, 2) AS payment_total,
       coalesce(sum(sold) FILTER (order_status = 'delivered'), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(kinds) FILTER (order_status = 'delivered'), 0)::BIGINT AS category_orders
FROM staged LEFT JOIN (SELECT customer_id, true AS known FROM customers) USING (customer_id)
LEFT JOIN payments USING (order_id) LEFT JOIN sales USING (order_id)
GROUP BY ALL
"""
