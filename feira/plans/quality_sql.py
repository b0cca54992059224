"""DuckDB reference queries for the data quality reports."""

from __future__ import annotations

from feira.plans.documents_sql import ORDER_DOCUMENTS
from feira.plans.orders_sql import (
    ITEMS,
    PAYMENT_TYPES,
    PAYMENTS,
    STATUSES,
    parse_timestamp_sql,
)
from feira.plans.rules import UNIQUE_KEYS


def _counts(
    output_columns: str,
    checks: dict[str, dict[str, str]],
    sources: dict[str, str] | None = None,
) -> str:
    """Build SQL returning one row per check: group name, check name, source row count and matching row count."""
    union_sql = " UNION ALL ".join(
        f"SELECT '{group}', '{check_name}', count(*), count(*) FILTER ({condition}) FROM {(sources or {}).get(group, group)}"
        for group, conditions in checks.items()
        for check_name, condition in conditions.items()
    )
    return f"SELECT * FROM ({union_sql}) counts({output_columns})"


def _is_orphan_sql(column: str, parent_table: str) -> str:
    return f"{column} IS NULL OR {column} NOT IN (SELECT parent.{column} FROM {parent_table} parent)"


def _invalid_state_sql(column: str) -> str:
    return f"NOT regexp_full_match({column}, '[A-Z][A-Z]')"


VALUE_VIOLATIONS = _counts(
    "table_name, column_name, rows_checked, violations",
    {
        "geolocation": {
            "geolocation_lat": "geolocation_lat < -33.75 OR geolocation_lat > 5.27",
            "geolocation_lng": "geolocation_lng < -73.99 OR geolocation_lng > -34.73",
            "geolocation_state": _invalid_state_sql("geolocation_state"),
        },
        "customers": {
            "customer_state": _invalid_state_sql("customer_state"),
            "login_email": r"NOT regexp_full_match(login_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')",
        },
        "sellers": {"seller_state": _invalid_state_sql("seller_state")},
        "products": {
            column: f"{column} < 0"
            for column in (
                "product_name_lenght",
                "product_description_lenght",
                "product_photos_qty",
            )
        },
        "shop_orders": {"order_status": f"order_status NOT IN {STATUSES}"},
        "order_items": {
            "order_item_id": "order_item_id < 1",
            "price": "price < 0",
            "freight_value": "freight_value < 0",
        },
        "order_payments": {
            "payment_sequential": "payment_sequential < 1",
            "payment_installments": "payment_installments < 1",
            "payment_value": "payment_value <= 0",
            "payment_type": f"payment_type NOT IN {PAYMENT_TYPES}",
        },
        "promotions": {"discount_pct": "discount_pct < 0 OR discount_pct > 100"},
    },
)

KEY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{", ".join(key)}' AS key_columns, count(*) AS rows_checked,
        count(*) FILTER (nth = 1) AS distinct_keys, count(*) FILTER (nth = 2) AS repeated_keys,
        coalesce(max(nth), 0) AS most_rows_of_one_key
    FROM (
        SELECT row_number() OVER (PARTITION BY {", ".join(key)}) AS nth
        FROM {table} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key)}
    )
    """ for table, key in UNIQUE_KEYS)

_ORPHANS = _counts(
    "child_table, parent_table, child_rows, orphan_rows",
    {
        "shop_orders": {"customers": _is_orphan_sql("customer_id", "customers")},
        "order_items": {
            "shop_orders": _is_orphan_sql("order_id", "shop_orders"),
            "products": _is_orphan_sql("product_id", "products"),
            "sellers": _is_orphan_sql("seller_id", "sellers"),
        },
        "order_payments": {"shop_orders": _is_orphan_sql("order_id", "shop_orders")},
        "order_reviews": {"shop_orders": _is_orphan_sql("order_id", "shop_orders")},
    },
)
INTEGRITY_REPORT = f"SELECT *, orphan_rows = 0 AS intact FROM ({_ORPHANS})"

REJECT_COUNTS = _counts(
    "table_name, check_name, rows_checked, rows_failed",
    {
        "shop_orders": {
            "no_customer": _is_orphan_sql("customer_id", "customers"),
            "bad_status": f"coalesce(order_status, '') NOT IN {STATUSES}",
        },
        "order_items": {
            "no_order": _is_orphan_sql("order_id", "shop_orders"),
            "no_product": _is_orphan_sql("product_id", "products"),
            "no_seller": _is_orphan_sql("seller_id", "sellers"),
            "bad_values": "order_item_id <= 0 OR price < 0 OR freight_value < 0",
        },
        "order_payments": {
            "no_order": _is_orphan_sql("order_id", "shop_orders"),
            "non_positive_value": "payment_value <= 0",
            "bad_values": "least(payment_value, payment_sequential, payment_installments) <= 0"
            f" OR coalesce(payment_type, '') NOT IN {PAYMENT_TYPES}",
        },
    },
)

DOCUMENT_VIOLATIONS = _counts(
    "collection, rule, documents, violations",
    {
        "reviews": {
            "required": f"order_id IS NULL OR review_score IS NULL OR {parse_timestamp_sql('review_creation_date')} IS NULL",
            "score_range": "review_score < 1 OR review_score > 5",
        },
        "geolocation": {
            "required": "geolocation_city || geolocation_state IS NULL OR geolocation_lat + geolocation_lng IS NULL",
            "zip_range": "geolocation_zip_code_prefix < 1000 OR geolocation_zip_code_prefix > 99999",
            "city_length": "length(geolocation_city) > 60",
            "state_pattern": _invalid_state_sql("geolocation_state"),
        },
        "orders_summary": {
            "status_enum": f"coalesce(status, '') NOT IN {STATUSES}",
            "customer_state": "struct_extract(customer, 'state') IS NULL",
            "min_items": "len(items) = 0",
            "item_required": "list_bool_or([item.product_id || item.seller_id IS NULL FOR item IN items])",
            "item_minimum": "list_bool_or([least(item.price, item.freight_value) < 0 FOR item IN items])",
        },
    },
    sources={"reviews": "order_reviews", "orders_summary": f"({ORDER_DOCUMENTS})"},
)

PAYMENT_FANOUT = f"""
SELECT *, CAST(paired_total - payment_total AS DECIMAL(20,2)) AS overstated_by FROM (
    SELECT order_id, count(DISTINCT order_item_id) AS item_count, count(DISTINCT payment_sequential) AS payment_count,
        CAST(coalesce(any_value(paid), 0) AS DECIMAL(20,2)) AS payment_total,
        CAST(coalesce(sum(payment_value), 0) AS DECIMAL(20,2)) AS paired_total, count(order_item_id) AS paired_items
    FROM shop_orders LEFT JOIN {ITEMS} USING (order_id)
        LEFT JOIN (SELECT *, sum(payment_value) OVER (PARTITION BY order_id) AS paid FROM {PAYMENTS}) USING (order_id)
    GROUP BY 1
) WHERE paired_total <> payment_total OR paired_items <> item_count
"""
