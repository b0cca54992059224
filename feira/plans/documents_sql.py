"""DuckDB SQL equivalents of the document queries."""

from __future__ import annotations

from feira.plans.orders_sql import ITEMS, PAYMENTS, REVIEWS


def order_documents_sql(orders_relation: str, *extra_columns: str) -> str:
    return f"""
    SELECT order_id, order_status AS status, order_purchase_timestamp AS purchase_date,
        struct_pack(customer_id, state := customer_state, city := customer_city) AS customer,
        coalesce(lines, []) AS items, CAST(coalesce(paid, 0) AS DOUBLE) AS payment_total,
        {", ".join(["payment_type_main", *extra_columns])}
    FROM {orders_relation} JOIN customers USING (customer_id)
    LEFT JOIN (
        SELECT order_id, list(struct_pack(
            product_id, seller_id, price := CAST(price AS DOUBLE), freight_value := CAST(freight_value AS DOUBLE)
        ) ORDER BY order_item_id) AS lines
        FROM {ITEMS} GROUP BY 1
    ) USING (order_id)
    LEFT JOIN (
        SELECT order_id, sum(payment_value) AS paid,
            first(payment_type ORDER BY payment_value DESC, payment_sequential) AS payment_type_main
        FROM {PAYMENTS} GROUP BY 1
    ) USING (order_id)
    """


ORDER_DOCUMENTS = order_documents_sql("shop_orders")

REVIEWS_WITH_SCORE = f"""
SELECT review_id, order_id, nullif(review_comment_title, '') AS review_comment_title,
    nullif(review_comment_message, '') AS review_comment_message
FROM {REVIEWS} WHERE review_score = 5
"""
