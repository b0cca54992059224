"""Build the nested order, product, seller and review documents that applications read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.domain import CITY_MAX_LENGTH, PURCHASE_TIMESTAMP_COL, STATE_MAX_LENGTH
from feira.functions.dates import parse_utc
from feira.functions.geodesy import geojson_point
from feira.functions.numbers import to_cents, from_cents
from feira.functions.text import truncate_text, empty_to_null
from feira.operators.groups import first_per_key
from feira.operators.lookups import matching
from feira.operators.sizing import materialize_unless_small
from feira.plans.geography import ZIP, compute_prefix_points
from feira.plans.orders import deduplicate_payments, get_lines_for_orders, order_key
from feira.sources.order_years import LINE_TABLES
from feira.sources.tables import Tables

# Collection names in the store.
ORDERS = "orders_summary"
PRODUCTS = "products_catalog"
SELLERS = "sellers_geo"
REVIEWS = "reviews"

VALID_SCORE = "review_score BETWEEN 1 AND 5"


def build_order_headers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one header per order with a known customer, containing its status, purchase timestamp and customer."""
    return orders.join(customers, "customer_id").selectExpr(
        "order_id",
        "order_status AS status",
        PURCHASE_TIMESTAMP_COL,
        "named_struct('customer_id', customer_id, 'state', customer_state, 'city', customer_city) AS customer",
    )


def with_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's distinct ``items``, sorted by ``order_item_id``.

    A document is one row, so an order's distinct items must fit in a task. Items are deduplicated before the shuffle.
    """
    item_struct = "struct(product_id, seller_id, double(price) AS price, double(freight_value) AS freight_value)"
    items_per_order = (
        items.selectExpr(
            *order_key(items), f"struct(order_item_id, {item_struct} AS item) AS line"
        )
        .groupBy(*order_key(items))
        .agg(F.expr("sort_array(collect_set(line)).item AS items"))
    )
    return documents.join(items_per_order, order_key(items), "left").withColumn(
        "items", F.coalesce("items", F.array())
    )


def with_payments(documents: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``payment_total`` and ``payment_type_main``, the type of the largest payment (ties go to the earliest)."""
    payment_summary = (
        deduplicate_payments(payments, "payment_type")
        .groupBy(*order_key(payments))
        .agg(
            F.expr("double(sum(payment_value)) AS payment_total"),
            F.expr(
                "min_by(payment_type, struct(-payment_value, payment_sequential)) AS payment_type_main"
            ),
        )
    )
    return documents.join(payment_summary, order_key(payments), "left").fillna(
        {"payment_total": 0.0}
    )


def build_order_documents(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build order documents. Items and payments are pre-aggregated per order to avoid join fan-out."""
    documents = with_payments(
        with_items(build_order_headers(orders, customers), items), payments
    )
    return documents.selectExpr(
        "order_id",
        "status",
        f"{PURCHASE_TIMESTAMP_COL} AS purchase_date",
        "customer",
        "items",
        "payment_total",
        "payment_type_main",
    )


def build_all_order_documents(tables: Tables) -> DataFrame:
    """Build one document per order ID from its latest purchase."""
    line_dfs = map(tables.lines, LINE_TABLES)
    return build_order_documents(tables.latest_orders(), tables["customers"], *line_dfs)


def build_documents_for_orders(orders: DataFrame, tables: Tables) -> DataFrame:
    """Build documents for a small set of orders, shuffling only the matching customers, items and payments."""
    customers = matching(
        tables["customers"], orders.select("customer_id").distinct(), ["customer_id"]
    )
    return build_order_documents(
        orders,
        customers,
        *(get_lines_for_orders(orders, tables, name) for name in LINE_TABLES),
    )


def totals_by_status(orders: DataFrame) -> DataFrame:
    """Aggregate order document counts and totals by status. Item totals include freight."""

    def add_item_cents(total: Column, item: Column) -> Column:
        return total + to_cents(item.price) + to_cents(item.freight_value)

    return orders.groupBy("status").agg(
        F.expr("count(*) AS documents"),
        F.expr("count_if(size(items) = 0) AS without_items"),
        F.expr("sum(size(items)) AS item_lines"),
        from_cents(
            F.sum(F.aggregate("items", F.lit(0).cast("bigint"), add_item_cents))
        ).alias("items_total"),
        from_cents(F.sum(to_cents(F.col("payment_total")))).alias("payment_total"),
    )


def build_product_documents(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build one document per product with embedded category names. The English name defaults to the Portuguese one."""
    category_struct = (
        "named_struct('name_pt', product_category_name,"
        " 'name_en', coalesce(nullif(product_category_name_english, ''), product_category_name))"
    )
    return products.join(categories, "product_category_name", "left").selectExpr(
        "product_id",
        f"if(product_category_name != '', {category_struct}, NULL) AS category",
        "product_weight_g AS weight_g",
        *(
            f"CAST(product_{dimension}_cm AS double) AS {dimension}_cm"
            for dimension in ("length", "height", "width")
        ),
        "product_photos_qty AS photos_qty",
        "product_name_lenght AS name_length",
        "product_description_lenght AS description_length",
    )


def build_seller_documents(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Build one document per seller, with the GeoJSON point of its ZIP prefix if available."""
    points = materialize_unless_small(compute_prefix_points(geolocation))
    return (
        sellers.withColumnRenamed("seller_zip_code_prefix", ZIP)
        .join(points, ZIP, "left")
        .select(
            "seller_id",
            ZIP,
            truncate_text("seller_city", CITY_MAX_LENGTH).alias("city"),
            truncate_text("seller_state", STATE_MAX_LENGTH).alias("state"),
            geojson_point("lng", "lat").alias("location"),
        )
    )


def build_review_documents(reviews: DataFrame) -> DataFrame:
    """Build one document per review ID from its first row in the export. Invalid reviews are flagged, not dropped."""
    cleaned = first_per_key(reviews, ["review_id"], "line_no").withColumns(
        {
            column: empty_to_null(column)
            for column in ("review_comment_title", "review_comment_message")
        }
        | {
            column: parse_utc(column)
            for column in ("review_creation_date", "review_answer_timestamp")
        }
    )
    valid_condition = (
        f"order_id IS NOT NULL AND review_creation_date IS NOT NULL AND {VALID_SCORE}"
    )
    return cleaned.selectExpr("*", f"coalesce({valid_condition}, false) AS valid")


def get_review_collection(tables: Tables) -> DataFrame:
    """Return the stored review documents, or build them from the raw table if they have not been loaded."""
    return tables.stored_or(
        REVIEWS, lambda: build_review_documents(tables["order_reviews"])
    )


def reviews_with_score(spark: SparkSession, data_dir: str, score: int = 5) -> DataFrame:
    """Return the reviews with the given score, including their titles and messages."""
    reviews = get_review_collection(Tables(spark, data_dir)).where(
        F.col("review_score") == score
    )
    return reviews.select(
        "review_id", "order_id", "review_comment_title", "review_comment_message"
    )
