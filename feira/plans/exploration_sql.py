"""DuckDB SQL equivalents of the exploratory analysis queries."""

from feira.plans.orders_sql import PURCHASED_UTC

DELIVERY_DAYS = """(
    SELECT floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6) AS taken,
        floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400e6) AS promised
    FROM shop_orders WHERE order_status = 'delivered'
)"""

_TRANSLATED_ITEMS = "order_items JOIN products USING (product_id) JOIN categories USING (product_category_name)"

LINES_PER_ORDER = """
SELECT source, line_count, count(*) AS orders FROM (
    SELECT 'order_items' AS source, count(*) AS line_count FROM order_items GROUP BY order_id
    UNION ALL SELECT 'order_payments', count(*) FROM order_payments GROUP BY order_id
) GROUP BY 1, 2
"""

MONTHLY_VOLUME = f"""
SELECT strftime({PURCHASED_UTC}, '%Y-%m') AS year_month, year({PURCHASED_UTC}) AS year, month({PURCHASED_UTC}) AS month,
    count(*) AS orders, min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM shop_orders GROUP BY 1, 2, 3
"""

WEEKDAY_HOUR_MATRIX = f"""
SELECT weekday, {", ".join(f"count(*) FILTER (hour({PURCHASED_UTC}) = {hour}) AS h{hour:02d}" for hour in range(24))},
    count(order_id) AS total
FROM range(7) days(weekday) LEFT JOIN shop_orders ON isodow({PURCHASED_UTC}) - 1 = weekday GROUP BY 1
"""

VALUE_COUNTS = f"""
SELECT field, value, count(*) AS row_count, 100e0 * count(*) / sum(count(*)) OVER (PARTITION BY field) AS share_pct,
    row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) AS position
FROM (
    SELECT 'order_status' AS field, order_status AS value FROM shop_orders
    UNION ALL SELECT 'purchase_hour', CAST(hour({PURCHASED_UTC}) AS TEXT) FROM shop_orders
    UNION ALL SELECT 'customer_state', customer_state FROM customers
    UNION ALL SELECT 'seller_state', seller_state FROM sellers
    UNION ALL SELECT 'payment_type', payment_type FROM order_payments
    UNION ALL SELECT 'payment_installments', CAST(payment_installments AS TEXT) FROM order_payments
) WHERE value <> '' GROUP BY 1, 2
"""

BEST_SELLING_CATEGORIES = f"""
SELECT position, category, items_sold, CASE WHEN position <= 10 THEN middle END AS median_price FROM (
    SELECT product_category_name_english AS category, count(*) AS items_sold, median(CAST(price AS DOUBLE)) AS middle,
        row_number() OVER (ORDER BY count(*) DESC, product_category_name_english) AS position
    FROM {_TRANSLATED_ITEMS} GROUP BY 1
) WHERE position <= 20
"""

HISTOGRAMS = f"""
WITH raw(measure, value, low, high, bins) AS (
    SELECT 'price', price, 0, 1000, 60 FROM order_items
    UNION ALL SELECT 'freight_value', freight_value, 0, 150, 50 FROM order_items
    UNION ALL SELECT 'delivery_days', CAST(taken AS INT), 0, 80, 50 FROM {DELIVERY_DAYS}
    UNION ALL SELECT 'delay_days', CAST(taken - promised AS INT), -30, 30, 50 FROM {DELIVERY_DAYS}
), clipped AS (
    SELECT measure, bins, least(greatest(value, low), high) AS value, count(*) AS n
    FROM raw WHERE value IS NOT NULL GROUP BY 1, 2, 3
), spans AS (
    SELECT measure, bins, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM clipped GROUP BY 1, 2
), edges AS (
    SELECT *, low * bins + (high - low) * bin AS since, low * bins + (high - low) * (bin + 1) AS before
    FROM (SELECT *, unnest(range(bins)) AS bin FROM spans)
)
SELECT e.measure, bin, CAST(since AS DOUBLE) / e.bins AS bin_from, CAST(before AS DOUBLE) / e.bins AS bin_to,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count
FROM edges e LEFT JOIN clipped c
    ON c.measure = e.measure AND value * c.bins >= since AND value * c.bins < before + if(bin = e.bins - 1, 1, 0)
GROUP BY 1, 2, 3, 4
"""

REVIEW_SCORES = """
SELECT review_score, count(*) AS reviews, 100e0 * count(*) / sum(count(*)) OVER () AS share_pct,
    100e0 * count(*) FILTER (coalesce(review_comment_message, '') = '') / count(*) AS no_message_pct,
    (SELECT avg(review_score) FROM order_reviews) AS mean_score,
    (SELECT median(review_score) FROM order_reviews) AS median_score
FROM order_reviews WHERE review_score IS NOT NULL GROUP BY 1
"""

CATEGORY_SCORES = f"""
SELECT product_category_name_english AS category, count(review_score) AS scores, avg(review_score) AS mean_score
FROM {_TRANSLATED_ITEMS} JOIN shop_orders USING (order_id) JOIN order_reviews USING (order_id)
GROUP BY 1 HAVING count(review_score) >= 100
"""

DELIVERY_METRICS = f"""
SELECT count(*) AS delivered_orders, count(*) FILTER (taken <= promised) AS on_time_orders,
    100e0 * count(*) FILTER (taken <= promised) / nullif(count(*), 0) AS on_time_pct,
    avg(taken) AS avg_delivery_days, avg(promised) AS avg_estimated_days, avg(taken - promised) AS avg_delay_days
FROM {DELIVERY_DAYS}
"""
