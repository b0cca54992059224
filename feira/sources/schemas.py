"""Explicit schemas for the input tables and their CSV exports. Schemas are never inferred."""

from __future__ import annotations

_ORDER_COLUMNS = {
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": "timestamp",
    "order_approved_at": "timestamp",
    "order_delivered_carrier_date": "timestamp",
    "order_delivered_customer_date": "timestamp",
    "order_estimated_delivery_date": "timestamp",
}

COLUMNS = {
    "geolocation": {
        "line_no": "bigint",
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "categories": {
        "product_category_name": "string",
        "product_category_name_english": "string",
        "specifications": "string",
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
        "login_email": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        # The source system misspells these two headers.
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "decimal(6,2)",
        "product_height_cm": "decimal(6,2)",
        "product_width_cm": "decimal(6,2)",
        "updated_at": "timestamp",
    },
    "shop_orders": {"order_id": "string", **_ORDER_COLUMNS},
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp",
        "price": "decimal(10,2)",
        "freight_value": "decimal(10,2)",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "decimal(10,2)",
    },
    "order_reviews": {
        "line_no": "bigint",
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    "order_changes": {
        "change_id": "bigint",
        "order_id": "string",
        "operation": "string",
        "updated_at": "timestamp",
        **_ORDER_COLUMNS,
    },
    "promotions": {
        "promotion_id": "string",
        "product_id": "string",
        "discount_pct": "decimal(5,2)",
        "period": "struct<lower:timestamp,upper:timestamp>",
        "created_at": "timestamp",
    },
    "query_timings": {
        "op_id": "bigint",
        "run_id": "bigint",
        "suite": "string",
        "engine": "string",
        "label": "string",
        "concurrency": "int",
        "started_at": "timestamp",
        "latency_ms": "double",
        "error_message": "string",
        "docs_examined": "bigint",
        "docs_returned": "bigint",
    },
}

# Tables the shop exports as files, in dependency order (parent tables first).
EXPORTS = (
    "geolocation",
    "categories",
    "customers",
    "sellers",
    "products",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
)

# Columns present in the tables but not in the exports.
NOT_EXPORTED = ("line_no", "login_email", "specifications", "updated_at")


def exported_columns(table: str) -> list[str]:
    """Return the columns of a table's export, in file order."""
    return [name for name in COLUMNS[table] if name not in NOT_EXPORTED]


def ddl(table: str, columns: list[str] | None = None) -> str:
    """Return the DDL schema string for a table or a subset of its columns."""
    return ", ".join(
        f"{name} {COLUMNS[table][name]}" for name in columns or COLUMNS[table]
    )
