"""DuckDB SQL equivalents of the stored orders table queries, computed without partitioning."""

from feira.plans.orders_sql import CUMULATIVE_PERIODS, PURCHASED_UTC

EXTENDED_YEAR_PARTITIONS = f"""
SELECT 'orders_' || suffix AS partition_name, suffix IN ('2019', '2020') AS added, count(order_id) AS orders,
    min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM unnest(['2016', '2017', '2018', '2019', '2020', 'default']) partitions(suffix) LEFT JOIN shop_orders
    ON suffix = if(year({PURCHASED_UTC}) BETWEEN 2016 AND 2020, strftime({PURCHASED_UTC}, '%Y'), 'default')
GROUP BY suffix
"""

ORDERS_AFTER_INSERT = """
SELECT order_id, order_purchase_timestamp, customer_id, order_status, change_id IS NOT NULL AS inserted
FROM (FROM shop_orders UNION ALL BY NAME FROM order_changes WHERE operation <> 'DELETE')
QUALIFY row_number() OVER (PARTITION BY order_id, order_purchase_timestamp ORDER BY change_id NULLS FIRST) = 1
"""

ORDERS_BETWEEN = f"""
SELECT order_id, order_status, order_purchase_timestamp FROM shop_orders
WHERE {PURCHASED_UTC} >= '2018-01-01' AND {PURCHASED_UTC} <= '2018-12-31'
"""

ORDER_COUNTS = f"""
SELECT window_name, count(order_id) AS n_orders
FROM (VALUES {CUMULATIVE_PERIODS}, ('june_2018', '2018-06-01', '2018-07-01')) periods(window_name, since, before)
    LEFT JOIN shop_orders ON {PURCHASED_UTC} >= since AND {PURCHASED_UTC} < before
GROUP BY 1
"""

ORDER_LOOKUP = f"""
SELECT order_id, order_id IN (SELECT order_id FROM shop_orders) AS found, order_status,
    year({PURCHASED_UTC}) AS purchase_year
FROM (SELECT DISTINCT order_id FROM order_changes) LEFT JOIN shop_orders USING (order_id)
"""
