"""Exploratory data analysis: volumes, distributions, review scores and delivery performance.

These queries profile the raw data, so duplicates and invalid values are included unless a function says otherwise.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.domain import BRAZIL_BBOX, PURCHASE_TIMESTAMP_COL
from feira.functions.dates import (
    floored_days,
    month_label,
    utc_date,
    utc_hour,
    utc_month,
)
from feira.functions.numbers import money_sum, percentage, ratio
from feira.operators.groups import top_per_key, union_all
from feira.operators.quantiles import Quantile, quantiles_from_counts
from feira.operators.salting import auto_salted_join
from feira.operators.sampling import deterministic_sample
from feira.operators.sizing import materialize_unless_small
from feira.plans.geography import get_address_samples
from feira.plans.orders import filter_delivered
from feira.sources import schemas
from feira.sources.exports import Exports
from feira.sources.scratch import create_literal_df
from feira.sources.tables import Tables

log = logging.getLogger(__name__)


class Binning(NamedTuple):
    """Histogram settings: values are clipped to ``low..high``, then their observed range is split into ``bins``."""

    low: int
    high: int
    bins: int


# Clipping range and bin count for each histogram.
HISTOGRAMS = {
    "price": Binning(0, 1000, 60),
    "freight_value": Binning(0, 150, 50),
    "delivery_days": Binning(0, 80, 50),
    "delay_days": Binning(-30, 30, 50),
}


def key_figures(exports: Exports) -> DataFrame:
    """Compute a one-row KPI summary directly from the CSV exports, reading each file once.

    Reports revenue, order, customer, seller and product counts, mean review score, on-time rate and the date range
    covered, before any loading or validation. Logs the row and column counts of each file.
    """
    orders = with_delivery_days(exports["shop_orders"])
    aggs_by_table = {
        "order_payments": [
            money_sum("payment_value").alias("total_revenue"),
            F.count_distinct("order_id").alias("orders_with_payments"),
        ],
        "shop_orders": [
            F.count_distinct("order_id").alias("total_orders"),
            percentage(
                F.expr("count_if(order_status = 'delivered' AND delay_days <= 0)"),
                F.expr("count_if(order_status = 'delivered')"),
            ).alias("on_time_pct"),
            utc_date(F.min(PURCHASE_TIMESTAMP_COL)).alias("first_day"),
            utc_date(F.max(PURCHASE_TIMESTAMP_COL)).alias("last_day"),
        ],
        "customers": [F.count_distinct("customer_id").alias("total_customers")],
        "sellers": [F.count_distinct("seller_id").alias("total_sellers")],
        "products": [F.count_distinct("product_id").alias("total_products")],
        "order_items": [F.count_distinct("order_id").alias("orders_with_items")],
        "order_reviews": [
            F.count_distinct("order_id").alias("orders_with_reviews"),
            F.avg("review_score").alias("avg_review"),
        ],
    }
    table_metrics = union_all(
        (orders if name == "shop_orders" else exports[name]).agg(
            F.count("*").alias(name), *aggregates
        )
        for name, aggregates in aggs_by_table.items()
    )
    merged = table_metrics.selectExpr(
        *(f"max({column}) AS {column}" for column in table_metrics.columns)
    )
    summary = merged.first()
    for name in aggs_by_table:
        log.info(
            "%s: read %d rows of %d columns",
            name,
            summary[name],
            len(schemas.exported_columns(name)),
        )
    return create_literal_df(exports.spark, [summary], merged.schema).select(
        "total_revenue",
        "total_orders",
        "total_customers",
        "total_sellers",
        "total_products",
        "orders_with_items",
        "orders_with_payments",
        "orders_with_reviews",
        "avg_review",
        ratio("total_revenue", "total_orders").alias("avg_order_value"),
        "on_time_pct",
        "first_day",
        "last_day",
    )


def lines_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of item count and payment count per order.

    Shows the fan-out from joining orders to either table, and the array sizes to expect in order documents.
    """
    tables = Tables(spark, data_dir)
    lines = union_all(
        tables[source].selectExpr(f"'{source}' AS source", "order_id")
        for source in ("order_items", "order_payments")
    )
    line_counts = lines.groupBy("source", "order_id").agg(
        F.count("*").alias("line_count")
    )
    return line_counts.groupBy("source", "line_count").agg(F.count("*").alias("orders"))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month, with each month's first and last purchase timestamp.

    Shows growth and seasonality. All order statuses are included, and months with no orders are omitted.
    """
    orders = Tables(spark, data_dir)["shop_orders"]
    monthly_stats = orders.groupBy(
        utc_month(PURCHASE_TIMESTAMP_COL).alias("first_day")
    ).agg(
        F.count("*").alias("orders"),
        F.min(PURCHASE_TIMESTAMP_COL).alias("first_purchase"),
        F.max(PURCHASE_TIMESTAMP_COL).alias("last_purchase"),
    )
    return monthly_stats.select(
        month_label("first_day").alias("year_month"),
        F.year("first_day").alias("year"),
        F.month("first_day").alias("month"),
        "orders",
        "first_purchase",
        "last_purchase",
    )


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot order counts by weekday (0 is Monday) and purchase hour, with zero-filled cells and a total per weekday.

    Intended for a heatmap of purchase activity. Hours are UTC.
    """
    orders = Tables(spark, data_dir)["shop_orders"]
    counts = orders.groupBy(
        F.weekday(utc_date(PURCHASE_TIMESTAMP_COL)).alias("weekday"),
        utc_hour(PURCHASE_TIMESTAMP_COL).alias("hour"),
    ).count()
    weekday_spine = spark.sql(
        "SELECT explode(sequence(0, 6)) AS weekday, 0 AS hour, 0L AS count"
    )
    hourly_aggs = [
        F.expr(f"sum(if(hour = {hour}, count, 0)) AS h{hour:02d}") for hour in range(24)
    ]
    return (
        counts.unionByName(weekday_spine)
        .groupBy("weekday")
        .agg(*hourly_aggs, F.sum("count").alias("total"))
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency, percentage and rank of each status, hour, state, payment type and installment count.

    Values are not normalized, so spelling variants appear as separate rows. Null and empty values are excluded,
    and the percentages for each field sum to 100.
    """
    tables = Tables(spark, data_dir)
    sources = [
        tables["shop_orders"].select(
            "order_status",
            utc_hour(PURCHASE_TIMESTAMP_COL).cast("string").alias("purchase_hour"),
        ),
        tables["customers"].select("customer_state"),
        tables["sellers"].select("seller_state"),
        tables["order_payments"].select(
            "payment_type", F.col("payment_installments").cast("string")
        ),
    ]
    values = union_all(source.unpivot([], None, "field", "value") for source in sources)
    counts = (
        values.where("value != ''")
        .groupBy("field", "value")
        .agg(F.count("*").alias("row_count"))
    )
    field_window = Window.partitionBy("field")
    return counts.withColumns(
        {
            "share_pct": percentage("row_count", F.sum("row_count").over(field_window)),
            "position": F.row_number().over(
                field_window.orderBy(F.desc("row_count"), "value")
            ),
        }
    )


def best_selling_categories(
    spark: SparkSession, data_dir: str, limit: int = 20, priced: int = 10
) -> DataFrame:
    """Return the top translated categories by items sold, with the median price for the first ``priced`` of them.

    Items with unknown or untranslated products are excluded. Categories that share a translation are merged.
    """
    tables = Tables(spark, data_dir)
    price_counts = (
        tables["order_items"]
        .groupBy("product_id", "price")
        .count()
        .join(_translated_products(tables), "product_id")
        .groupBy("category", "price")
        .agg(F.sum("count").alias("count"))
    )
    quantiles = {"median": Quantile("price", 0.5)}
    category_stats = quantiles_from_counts(
        price_counts, ["category"], quantiles, F.sum("count").alias("items_sold")
    )
    return top_per_key(
        category_stats, [], [F.desc("items_sold"), "category"], limit
    ).select(
        "position",
        "category",
        "items_sold",
        F.when(F.col("position") <= priced, F.col("median")).alias("median_price"),
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of price, freight, delivery time and delay, including empty bins.

    Values are scaled by 100 and binned as integers, so a value on a bin edge always falls in the higher bin. After
    clipping, a measure has at most 100,001 distinct values, regardless of input size.
    """
    tables = Tables(spark, data_dir)
    delivered_orders = with_delivery_days(filter_delivered(tables["shop_orders"]))

    def clip_scale_and_unpivot(df: DataFrame, *measures: str) -> DataFrame:
        scaled_exprs = (
            f"CAST(if({name} IS NULL, NULL, least(greatest({name}, {HISTOGRAMS[name].low}), {HISTOGRAMS[name].high}))"
            f" * 100 AS bigint) AS {name}"
            for name in measures
        )
        return (
            df.selectExpr(*scaled_exprs)
            .unpivot([], None, "measure", "value")
            .where("value IS NOT NULL")
        )

    values = clip_scale_and_unpivot(
        tables["order_items"], "price", "freight_value"
    ).union(clip_scale_and_unpivot(delivered_orders, "delivery_days", "delay_days"))
    num_bins_cases = " ".join(
        f"WHEN '{name}' THEN {binning.bins}" for name, binning in HISTOGRAMS.items()
    )
    counts_with_range = (
        values.groupBy("measure", "value")
        .count()
        .withColumn("low", F.min("value").over(Window.partitionBy("measure")))
        .withColumn("high", F.max("value").over(Window.partitionBy("measure")))
        .selectExpr(
            "*",
            "if(low = high, low - 50, low) AS start",
            "if(low = high, 100, high - low) AS span",
            f"CASE measure {num_bins_cases} END AS bins",
        )
    )
    bin_counts = (
        counts_with_range.selectExpr(
            "*", "least((value - start) * bins DIV span, bins - 1) AS bin"
        )
        .groupBy("measure", "start", "span", "bins", "bin")
        .agg(F.sum("count").alias("rows"))
        .groupBy("measure", "start", "span", "bins")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, rows))) AS counts"))
    )
    return bin_counts.selectExpr(
        "*", "explode(sequence(0, bins - 1)) AS bin"
    ).selectExpr(
        "measure",
        "bin",
        "(start * bins + span * bin) / (100 * bins) AS bin_from",
        "(start * bins + span * (bin + 1)) / (100 * bins) AS bin_to",
        "coalesce(counts[bin], 0) AS row_count",
    )


def review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and percentage without a message per score, plus the overall mean and median score.

    Scores outside 1 to 5 are included to surface bad data. Overall statistics are derived from the per-score counts.
    """
    reviews = Tables(spark, data_dir)["order_reviews"].where("review_score IS NOT NULL")
    score_counts = reviews.groupBy("review_score").agg(
        F.expr("count(*) AS reviews"),
        F.expr("count_if(coalesce(review_comment_message, '') = '') AS silent"),
    )
    cumulative_counts = score_counts.selectExpr(
        "*",
        "sum(reviews) OVER () AS total",
        "sum(reviews) OVER (ORDER BY review_score) - reviews AS lower_scores",
    )
    lower_median, upper_median = (
        f"max(if(lower_scores <= {index}, CAST(review_score AS double), NULL)) OVER ()"
        for index in ("(total - 1) DIV 2", "total DIV 2")
    )
    return cumulative_counts.select(
        "review_score",
        "reviews",
        percentage("reviews", "total").alias("share_pct"),
        percentage("silent", "reviews").alias("no_message_pct"),
        F.expr(
            "sum(CAST(review_score AS double) * reviews) OVER () / total AS mean_score"
        ),
        F.expr(f"({lower_median} + {upper_median}) / 2 AS median_score"),
    )


def category_scores(
    spark: SparkSession, data_dir: str, min_scores: int = 100
) -> DataFrame:
    """Compute the mean review score per translated category. A review counts once for each item in its order.

    Scores are pre-aggregated per order and then per product to avoid a many-to-many join of items and reviews.
    """
    tables = Tables(spark, data_dir)
    reviewed_orders = (
        tables["order_reviews"]
        .where("review_score IS NOT NULL")
        .groupBy("order_id")
        .agg(F.count("*").alias("scores"), F.sum("review_score").alias("points"))
        .join(tables["shop_orders"], "order_id", "left_semi")
    )
    return (
        auto_salted_join(
            tables["order_items"],
            materialize_unless_small(reviewed_orders),
            ["order_id"],
        )
        .groupBy("product_id")
        .agg(F.sum("scores").alias("scores"), F.sum("points").alias("points"))
        .join(_translated_products(tables), "product_id")
        .groupBy("category")
        .agg(
            F.sum("scores").alias("scores"),
            ratio(F.sum("points"), F.sum("scores")).alias("mean_score"),
        )
        .where(F.col("scores") >= min_scores)
    )


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate and the mean delivery time, estimated time and delay for delivered orders.

    Actual and estimated durations are floored to whole days before comparison. An order is on time if its delay is
    0 or less; orders with a missing date count as late.
    """
    on_time_count = F.count_if(F.col("delay_days") <= 0)
    return with_delivery_days(
        filter_delivered(Tables(spark, data_dir)["shop_orders"])
    ).agg(
        F.count("*").alias("delivered_orders"),
        on_time_count.alias("on_time_orders"),
        percentage(on_time_count, F.count("*")).alias("on_time_pct"),
        *(
            F.avg(column).alias(f"avg_{column}")
            for column in ("delivery_days", "estimated_days", "delay_days")
        ),
    )


def map_sample(
    spark: SparkSession, data_dir: str, size: int = 20_000, seed: int = 42
) -> DataFrame:
    """Return a seeded uniform sample of address points for a map, flagging those inside Brazil's bounding box."""
    points = get_address_samples(Tables(spark, data_dir)["geolocation"]).select(
        "line_no", "zip_code_prefix", "lat", "lng"
    )
    sample = deterministic_sample(points, "line_no", size, seed)
    return sample.withColumn(
        "on_map", F.coalesce(BRAZIL_BBOX.holds("lat", "lng"), F.lit(False))
    )


def with_delivery_days(orders: DataFrame) -> DataFrame:
    """Add the days from purchase to actual and estimated delivery, each rounded down, and their difference."""
    return orders.withColumns(
        {
            "delivery_days": floored_days(
                PURCHASE_TIMESTAMP_COL, "order_delivered_customer_date"
            ),
            "estimated_days": floored_days(
                PURCHASE_TIMESTAMP_COL, "order_estimated_delivery_date"
            ),
        }
    ).selectExpr("*", "delivery_days - estimated_days AS delay_days")


def _translated_products(tables: Tables) -> DataFrame:
    translated = tables["products"].join(tables["categories"], "product_category_name")
    return translated.selectExpr(
        "product_id", "product_category_name_english AS category"
    )
