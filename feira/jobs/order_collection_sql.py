"""DuckDB SQL equivalents of the order collection queries, computed from the source tables."""

from feira.plans.documents_sql import order_documents_sql
from feira.plans.orders_sql import (
    CURRENT_ORDERS,
    CUMULATIVE_PERIODS,
    ITEMS,
    PAYMENTS,
    PURCHASED_UTC,
    REVIEWS,
)

_ORDERS_WITH_CUSTOMERS = "shop_orders JOIN customers USING (customer_id)"

ITEMS_IN_STATE = f"""
SELECT order_id, count(order_item_id) OVER (PARTITION BY order_id ORDER BY order_item_id) AS position,
    customer_id, customer_city AS city, product_id, seller_id,
    CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value
FROM {_ORDERS_WITH_CUSTOMERS} LEFT JOIN {ITEMS} USING (order_id) WHERE customer_state = 'SP' AND order_status = 'delivered'
"""

TOTALS_BY_STATE = f"""
SELECT window_name, customer_state AS state, count(DISTINCT order_id) AS documents,
    CAST(coalesce(sum(payment_value), 0) AS DOUBLE) AS total
FROM {_ORDERS_WITH_CUSTOMERS} LEFT JOIN {PAYMENTS} USING (order_id)
JOIN (VALUES {CUMULATIVE_PERIODS}, ('since_2018', '2018-01-01', 'infinity')) periods(window_name, since, before)
    ON {PURCHASED_UTC} >= since AND {PURCHASED_UTC} < before
GROUP BY 1, 2
"""

DOCUMENT_LOOKUP = order_documents_sql(
    "(FROM shop_orders WHERE order_id IN (SELECT order_id FROM order_changes))",
    "CAST(NULL AS INT) AS review_score",
)

RECONCILED_STATUSES = f"""
SELECT *, abs(source_orders - documents) AS difference, source_orders = documents AS consistent,
    100e0 * sum(documents) OVER () / nullif(sum(source_orders) OVER (), 0) AS coverage_pct
FROM (
    SELECT coalesce(a.status, b.status) AS status, coalesce(a.n, 0) AS source_orders, coalesce(b.n, 0) AS documents
    FROM (SELECT order_status AS status, count(*) AS n FROM {CURRENT_ORDERS} GROUP BY 1) a
    FULL JOIN (SELECT order_status AS status, count(*) AS n FROM {_ORDERS_WITH_CUSTOMERS} GROUP BY 1) b
        ON a.status IS NOT DISTINCT FROM b.status
)
"""

STALE_DOCUMENTS = f"""
FROM (
    SELECT order_id,
        CASE WHEN kept.order_id IS NULL THEN 'missing' WHEN live.order_id IS NULL THEN 'orphaned'
            ELSE 'outdated' END AS finding,
        kept.order_status AS document_status, live.order_status AS source_status,
        CASE WHEN finding = 'outdated' THEN
            if(kept.customer_id IS DISTINCT FROM live.customer_id, ['customer_id'], [])
            || if(kept.order_purchase_timestamp <> live.order_purchase_timestamp, ['purchase_date'], [])
            || if(kept.order_status IS DISTINCT FROM live.order_status, ['status'], [])
        END AS changed_columns
    FROM (FROM {_ORDERS_WITH_CUSTOMERS}) kept FULL JOIN {CURRENT_ORDERS} live USING (order_id)
) WHERE finding <> 'outdated' OR len(changed_columns) > 0
"""

ATTACHED_REVIEW_SCORES = f"""
SELECT order_id, order_status AS status, count(line_no) AS reviews, arg_max(review_score, line_no) AS review_score
FROM {_ORDERS_WITH_CUSTOMERS} LEFT JOIN (FROM {REVIEWS} WHERE review_score BETWEEN 1 AND 5) USING (order_id) GROUP BY 1, 2
"""
