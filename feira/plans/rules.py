"""Data validation rules, used to reject rows during the load and to count violations in the quality reports."""

from __future__ import annotations

from feira.domain import CITY_MAX_LENGTH, BRAZIL_BBOX, ORDER_STATUSES, PAYMENT_TYPES
from feira.operators.checks import ForeignKey

# Anchored so that the entire value must match.
STATE_PATTERN = r"\A[A-Z]{2}\z"
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Check constraints by table and column, as SQL predicate fragments.
COLUMN_CONSTRAINTS = {
    "geolocation": {
        "geolocation_lat": f"BETWEEN {BRAZIL_BBOX.south}D AND {BRAZIL_BBOX.north}D",
        "geolocation_lng": f"BETWEEN {BRAZIL_BBOX.west}D AND {BRAZIL_BBOX.east}D",
        "geolocation_state": f"RLIKE r'{STATE_PATTERN}'",
    },
    "customers": {
        "customer_state": f"RLIKE r'{STATE_PATTERN}'",
        "login_email": f"RLIKE r'{EMAIL_PATTERN}'",
    },
    "sellers": {"seller_state": f"RLIKE r'{STATE_PATTERN}'"},
    "products": {
        "product_name_lenght": ">= 0",
        "product_description_lenght": ">= 0",
        "product_photos_qty": ">= 0",
    },
    "shop_orders": {"order_status": f"IN {ORDER_STATUSES}"},
    "order_items": {"order_item_id": "> 0", "price": ">= 0", "freight_value": ">= 0"},
    "order_payments": {
        "payment_sequential": ">= 1",
        "payment_type": f"IN {PAYMENT_TYPES}",
        "payment_installments": ">= 1",
        "payment_value": "> 0",
    },
    "promotions": {"discount_pct": "BETWEEN 0 AND 100"},
}

# Keys that are expected to be unique within each table.
UNIQUE_KEYS = (
    ("geolocation", ["geolocation_zip_code_prefix"]),
    ("categories", ["product_category_name"]),
    ("customers", ["customer_id"]),
    ("customers", ["customer_unique_id"]),
    ("customers", ["login_email"]),
    ("sellers", ["seller_id"]),
    ("products", ["product_id"]),
    ("shop_orders", ["order_id"]),
    ("order_items", ["order_id", "order_item_id"]),
    ("order_payments", ["order_id", "payment_sequential"]),
    ("order_reviews", ["review_id"]),
)

FOREIGN_KEYS = (
    ForeignKey("shop_orders", "customers", "customer_id"),
    ForeignKey("order_items", "shop_orders", "order_id"),
    ForeignKey("order_items", "products", "product_id"),
    ForeignKey("order_items", "sellers", "seller_id"),
    ForeignKey("order_payments", "shop_orders", "order_id"),
    ForeignKey("order_reviews", "shop_orders", "order_id"),
)

# SQL predicates that match invalid documents, by collection and rule.
DOCUMENT_VIOLATION_CONDITIONS = {
    "reviews": {
        "required": "order_id IS NULL OR review_score IS NULL OR review_creation_date IS NULL",
        "score_range": "review_score NOT BETWEEN 1 AND 5",
    },
    "geolocation": {
        "required": "city IS NULL OR state IS NULL OR location IS NULL",
        "zip_range": "zip_code_prefix NOT BETWEEN 1000 AND 99999",
        "city_length": f"length(city) > {CITY_MAX_LENGTH}",
        "state_pattern": f"state NOT RLIKE r'{STATE_PATTERN}'",
    },
    "orders_summary": {
        "status_enum": f"status IS NULL OR status NOT IN {ORDER_STATUSES}",
        "customer_state": "customer.state IS NULL",
        "min_items": "size(items) = 0",
        "item_required": "exists(items, item -> item.product_id IS NULL OR item.seller_id IS NULL)",
        "item_minimum": "exists(items, item -> item.price < 0 OR item.freight_value < 0)",
    },
}


def is_valid_sql(table: str, column: str) -> str:
    """Build a SQL predicate that is true if the column satisfies its constraint, and null for null values."""
    return f"{column} {COLUMN_CONSTRAINTS[table][column]}"


def any_invalid_sql(table: str, *columns: str) -> str:
    """Build a SQL predicate that is true if any of ``columns`` (default: all constrained ones) is null or invalid."""
    return f"({' AND '.join(is_valid_sql(table, column) for column in columns or COLUMN_CONSTRAINTS[table])}) IS NOT TRUE"


def orphan_check_name(foreign_key: ForeignKey) -> str:
    """Return the name of a foreign key's referential integrity check, such as ``no_order``."""
    return f"no_{foreign_key.column.removesuffix('_id')}"
