"""DuckDB SQL equivalents of the business reports."""

from feira.plans.marts_sql import (
    CUSTOMER_SEGMENTS,
    SALES_BY_CATEGORY_MONTH,
    SELLER_PERFORMANCE,
)
from feira.plans.orders_sql import (
    CURRENT_ORDERS,
    CUMULATIVE_PERIODS,
    PAYMENTS,
    PURCHASED_UTC,
    utc_timestamp_sql,
    rounded_ratio_sql,
)

_CUSTOMER_PAYMENTS = (
    f"{PAYMENTS} JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)"
)

TOP_CATEGORIES = f"""
SELECT row_number() OVER (ORDER BY sum(gross_revenue) DESC, category) AS position, category,
    CAST(sum(gross_revenue) AS DECIMAL(20,2)) AS revenue_2018, CAST(sum(orders_count) AS BIGINT) AS orders,
    CAST(CAST(avg(avg_item_price) AS DECIMAL(24,9)) AS DECIMAL(12,2)) AS avg_price
FROM ({SALES_BY_CATEGORY_MONTH}) WHERE year(year_month) = 2018 GROUP BY category ORDER BY position LIMIT 10
"""

MONTHLY_TREND = f"""
SELECT year_month, CAST(sum(orders_count) AS BIGINT) AS orders, CAST(sum(gross_revenue) AS DECIMAL(20,2)) AS revenue
FROM ({SALES_BY_CATEGORY_MONTH}) GROUP BY 1
"""

SEGMENT_SUMMARY = f"""
SELECT segment, count(*) AS clients,
    {rounded_ratio_sql("sum(monetary_value)", "count(*)", "DECIMAL(14,2)")} AS avg_lifetime_value,
    {rounded_ratio_sql("sum(frequency)", "count(*)")} AS avg_orders,
    CAST(round(avg(days_since_last)) AS INT) AS avg_days_since_last
FROM ({CUSTOMER_SEGMENTS}) GROUP BY 1
"""

SELLERS_BY_STATE = f"""
SELECT seller_state, count(*) AS total_sellers, CAST(sum(gross_sales) AS DECIMAL(20,2)) AS gross_sales_state,
    CAST(CAST(avg(avg_price) AS DECIMAL(24,9)) AS DECIMAL(12,2)) AS avg_price_state,
    row_number() OVER (ORDER BY sum(gross_sales) DESC, seller_state NULLS LAST) AS position
FROM ({SELLER_PERFORMANCE}) GROUP BY 1
"""

PAYMENTS_BY_STATE = f"""
SELECT customer_state, payment_type, count(*) AS payments, {rounded_ratio_sql("sum(payment_value)", "count(*)")} AS avg_value,
    {rounded_ratio_sql("sum(payment_installments)", "count(*)")} AS avg_installments,
    row_number() OVER (PARTITION BY customer_state ORDER BY count(*) DESC, payment_type NULLS LAST) AS position
FROM {_CUSTOMER_PAYMENTS} WHERE order_status = 'delivered' AND year({PURCHASED_UTC}) IN (2017, 2018) GROUP BY 1, 2
"""

DELIVERY_BY_STATE = f"""
SELECT customer_state, count(*) AS delivered_orders,
    {rounded_ratio_sql("sum(taken)", "CAST(count(taken) AS HUGEINT) * 86400000000", "DECIMAL(10,2)")} AS avg_days_to_deliver,
    {rounded_ratio_sql("sum(ahead)", "CAST(count(ahead) AS HUGEINT) * 86400000000", "DECIMAL(10,2)")} AS avg_days_anticipation
FROM (
    SELECT customer_state, epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS taken,
        epoch_us(order_estimated_delivery_date) - epoch_us(order_delivered_customer_date) AS ahead
    FROM shop_orders JOIN customers USING (customer_id) WHERE order_status = 'delivered'
) WHERE taken IS NOT NULL GROUP BY 1
"""

ORDER_TOTALS = f"""
SELECT order_id, customer_state, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total
FROM {_CUSTOMER_PAYMENTS} WHERE order_status = 'delivered' AND {PURCHASED_UTC} >= '2018-06-01' GROUP BY 1, 2
"""

STATE_DASHBOARD = f"""
SELECT customer_state, count(DISTINCT order_id) AS orders, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total
FROM {_CUSTOMER_PAYMENTS}
WHERE year({PURCHASED_UTC}) >= 2018 AND customer_state IN ('SP', 'RJ', 'MG', 'RS', 'PR', 'SC', 'BA', 'GO') GROUP BY 1
"""

PAYMENTS_IN_PERIODS = f"""
SELECT subset, customer_state, count(*) AS payments, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total
FROM {_CUSTOMER_PAYMENTS} JOIN (VALUES {CUMULATIVE_PERIODS}) periods(subset, since, before)
    ON {PURCHASED_UTC} >= since AND {PURCHASED_UTC} < before
GROUP BY 1, 2
"""

OPEN_ORDERS = f"""
SELECT order_status, count(*) AS orders,
    count(*) FILTER (order_estimated_delivery_date < {utc_timestamp_sql("2019-03-01")}) AS overdue,
    min(order_purchase_timestamp) AS oldest_purchase
FROM {CURRENT_ORDERS} WHERE order_status NOT IN ('delivered', 'canceled') GROUP BY 1
"""
