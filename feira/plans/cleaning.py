"""Clean, deduplicate and validate raw export rows for the relational tables.

Each function returns one row per key, with two extra columns: ``copies``, the number of source rows for that key,
and ``reasons``, the validation checks that the row fails. Rows with empty ``reasons`` are valid and can be loaded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.domain import (
    CATEGORY_MAX_LENGTH,
    CITY_MAX_LENGTH,
    BRAZIL_BBOX,
    PAYMENT_TYPE_MAX_LENGTH,
    PURCHASE_TIMESTAMP_COL,
    STATE_MAX_LENGTH,
)
from feira.functions.json_match import has_keys, parse_json_variant
from feira.functions.text import truncate_text, normalize_hex_key
from feira.operators.checks import matching_condition_names
from feira.operators.groups import latest_per_key, union_all
from feira.operators.sizing import materialize_unless_small
from feira.plans.geography import ZIP, compute_median_points, compute_prefix_points
from feira.plans.rules import any_invalid_sql

CATEGORY = "product_category_name"

# Primary keys within a single export. In the store, order and order line keys also include the purchase timestamp.
PRIMARY_KEYS = {
    "geolocation": (ZIP,),
    "categories": (CATEGORY,),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
}

# The exports have photo counts but no file names. Products with multiple photos get these placeholders.
PLACEHOLDER_PHOTOS = ("photo_1.jpg", "photo_2.jpg")


def clean_geolocation(samples: DataFrame) -> DataFrame:
    """Aggregate samples to one point per ZIP prefix, with median coordinates and the first non-empty city and state."""

    def first_non_empty(column: str, max_length: int) -> Column:
        return F.min_by(
            truncate_text(column, max_length),
            F.when(F.col(column) != "", F.col("line_no")),
        ).alias(column)

    points = compute_median_points(
        samples,
        first_non_empty("city", CITY_MAX_LENGTH),
        first_non_empty("state", STATE_MAX_LENGTH),
        F.count("*").alias("copies"),
    )
    locations = points.select(
        ZIP,
        "lat",
        "lng",
        "city",
        "state",
        F.struct("lng", "lat").alias("location"),
        "copies",
    )
    flagged = locations.withColumn("inside", BRAZIL_BBOX.holds("lat", "lng"))
    return _with_rejection_reasons(
        flagged, "geolocation", {"outside_country": "inside IS NOT TRUE"}
    ).drop("inside")


def clean_categories(
    translations: DataFrame, products: DataFrame, specifications: DataFrame
) -> DataFrame:
    """Deduplicate translations and backfill categories found only in products, using their name as the translation."""
    # Both names are non-nullable at the source, so an empty cell represents an empty string.
    translated_categories = translations.fillna("").selectExpr(
        "*", "false AS backfilled"
    )
    product_categories = (
        products.select(truncate_text(CATEGORY, CATEGORY_MAX_LENGTH).alias(CATEGORY))
        .dropna()
        .distinct()
        .selectExpr(
            "*", f"{CATEGORY} AS product_category_name_english", "true AS backfilled"
        )
    )
    categories = (
        union_all([translated_categories, product_categories])
        .groupBy(CATEGORY)
        .agg(
            F.expr(
                "min(struct(backfilled, product_category_name_english)) AS preferred"
            ),
            F.expr("count_if(NOT backfilled) AS copies"),
        )
        .select(
            CATEGORY,
            "preferred.product_category_name_english",
            "preferred.backfilled",
            "copies",
        )
    )
    return _with_rejection_reasons(
        categories.join(_get_valid_specifications(specifications), CATEGORY, "left"),
        "categories",
        {},
    )


def clean_customers(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Clean customers and normalize ``customer_unique_id``. Flag those whose ZIP prefix has no coordinates."""
    known_prefixes = materialize_unless_small(
        compute_prefix_points(geolocation).selectExpr(ZIP, "true AS known_zip")
    )
    cleaned = _deduplicate_by_key(customers, "customers").select(
        "customer_id",
        normalize_hex_key("customer_unique_id").alias("customer_unique_id"),
        F.col("customer_zip_code_prefix").alias(ZIP),
        truncate_text("customer_city", CITY_MAX_LENGTH).alias("customer_city"),
        truncate_text("customer_state", STATE_MAX_LENGTH).alias("customer_state"),
        F.current_timestamp().alias("updated_at"),
        "copies",
    )
    validated = _with_rejection_reasons(
        cleaned.join(known_prefixes, ZIP, "left"),
        "customers",
        {"no_zip": "known_zip IS NULL"},
    )
    return validated.select(*cleaned.columns, "reasons")


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Clean sellers. A known ZIP prefix is not required."""
    max_lengths = {"seller_city": CITY_MAX_LENGTH, "seller_state": STATE_MAX_LENGTH}
    cleaned = _deduplicate_by_key(sellers, "sellers").withColumns(
        {
            name: truncate_text(name, max_length)
            for name, max_length in max_lengths.items()
        }
    )
    return _with_rejection_reasons(
        cleaned.withColumn("updated_at", F.current_timestamp()), "sellers", {}
    )


def clean_products(products: DataFrame, specifications: DataFrame) -> DataFrame:
    """Clean products and add nested dimensions, category JSON specifications, photos, tags and a load timestamp."""
    dimension_fields = ", ".join(
        f"'{dimension}_cm', product_{dimension}_cm"
        for dimension in ("length", "height", "width")
    )
    cleaned = (
        _deduplicate_by_key(products, "products")
        .withColumn(CATEGORY, truncate_text(CATEGORY, CATEGORY_MAX_LENGTH))
        .join(
            materialize_unless_small(_get_valid_specifications(specifications)),
            CATEGORY,
            "left",
        )
        .selectExpr(
            "product_id",
            CATEGORY,
            "product_name_lenght AS product_name_length",
            "product_description_lenght AS product_description_length",
            "product_photos_qty",
            f"if(product_length_cm IS NULL, NULL, named_struct({dimension_fields}, 'weight_g', product_weight_g)) AS dims",
            "specifications",
            f"if(product_photos_qty > 1, array{PLACEHOLDER_PHOTOS}, NULL) AS photos",
            f"if({CATEGORY} IS NULL, NULL, array({CATEGORY})) AS tags",
            "current_timestamp() AS updated_at",
            "copies",
        )
    )
    return _with_rejection_reasons(cleaned, "products", {})


def clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate orders and check that each has a known customer, a valid status and a purchase timestamp."""
    joined = _deduplicate_by_key(orders, "shop_orders").join(
        _select_parent_keys(customers, "customer"), "customer_id", "left"
    )
    checks = {
        "no_customer": "known_customer IS NULL",
        "bad_status": any_invalid_sql("shop_orders"),
        "no_purchase_time": f"{PURCHASE_TIMESTAMP_COL} IS NULL",
    }
    return _with_rejection_reasons(joined, "shop_orders", checks).select(
        *orders.columns, "copies", "reasons"
    )


def clean_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Clean order items and add the purchase timestamp. Require valid foreign keys and non-negative amounts."""
    joined = (
        _lines_with_purchase_time(items, "order_items", orders)
        .join(_select_parent_keys(products, "product"), "product_id", "left")
        .join(_select_parent_keys(sellers, "seller"), "seller_id", "left")
    )
    checks = {
        "no_order": f"{PURCHASE_TIMESTAMP_COL} IS NULL",
        "no_product": "known_product IS NULL",
        "no_seller": "known_seller IS NULL",
        "bad_item_id": any_invalid_sql("order_items", "order_item_id"),
        "negative_price": "price < 0",
        "negative_freight": "freight_value < 0",
        "missing_value": "price IS NULL OR freight_value IS NULL OR shipping_limit_date IS NULL",
    }
    validated = _with_rejection_reasons(joined, "order_items", checks)
    return validated.select(
        *items.columns[:2],
        PURCHASE_TIMESTAMP_COL,
        *items.columns[2:],
        "copies",
        "reasons",
    )


def clean_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean payments and add the purchase timestamp. Require a known order, a valid type and positive values."""
    joined = _lines_with_purchase_time(payments, "order_payments", orders)
    checks = {
        "no_order": f"{PURCHASE_TIMESTAMP_COL} IS NULL",
        "bad_sequential": any_invalid_sql("order_payments", "payment_sequential"),
        "bad_type": any_invalid_sql("order_payments", "payment_type"),
        "bad_installments": any_invalid_sql("order_payments", "payment_installments"),
        "bad_value": any_invalid_sql("order_payments", "payment_value"),
    }
    cleaned = joined.withColumn(
        "payment_type", truncate_text("payment_type", PAYMENT_TYPE_MAX_LENGTH)
    )
    validated = _with_rejection_reasons(cleaned, "order_payments", checks)
    return validated.select(
        *payments.columns[:2],
        PURCHASE_TIMESTAMP_COL,
        *payments.columns[2:],
        "copies",
        "reasons",
    )


def _deduplicate_by_key(df: DataFrame, table: str) -> DataFrame:
    """Deduplicate by primary key. If duplicates conflict, keep the smallest row so the result is deterministic."""
    key_columns = PRIMARY_KEYS[table]
    value_struct = F.struct(*(name for name in df.columns if name not in key_columns))
    deduplicated = df.groupBy(*key_columns).agg(
        F.min(value_struct).alias("rest"), F.count("*").alias("copies")
    )
    return deduplicated.select(*key_columns, "rest.*", "copies")


def _lines_with_purchase_time(
    lines: DataFrame, table: str, orders: DataFrame
) -> DataFrame:
    return _deduplicate_by_key(lines, table).join(
        orders.select("order_id", PURCHASE_TIMESTAMP_COL), "order_id", "left"
    )


def _select_parent_keys(parent_df: DataFrame, entity: str) -> DataFrame:
    return parent_df.selectExpr(f"{entity}_id", f"true AS known_{entity}")


def _get_valid_specifications(specifications: DataFrame) -> DataFrame:
    """Return at most one specification per category, considering only non-empty JSON objects."""
    valid_specifications = specifications.where(
        has_keys(parse_json_variant("specifications"))
    )
    return latest_per_key(valid_specifications, [CATEGORY], ["specifications"])


def _with_rejection_reasons(
    df: DataFrame, table: str, checks: Mapping[str, str]
) -> DataFrame:
    null_key_condition = " OR ".join(f"{name} IS NULL" for name in PRIMARY_KEYS[table])
    return df.withColumn(
        "reasons", matching_condition_names({"no_key": null_key_condition, **checks})
    )
