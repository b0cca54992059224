"""Business reports on sales, customers, sellers, payments and deliveries.

Mart-based reports read the published mart when ``data_dir`` is a store that contains it, and otherwise build it
from the source tables. States and payment types are not normalized, and nulls form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.domain import (
    FEED_ENDS_AT,
    CUMULATIVE_PERIODS,
    ORDER_KEY,
    PURCHASE_TIMESTAMP_COL,
    Period,
    matching_period_names,
)
from feira.functions.dates import MICROS_PER_DAY, micros_between, utc
from feira.functions.numbers import (
    money_sum,
    rounded_mean,
    rounded_mean_of_ratios,
    rounded_ratio,
)
from feira.operators.groups import top_per_key
from feira.plans import marts
from feira.plans.orders import (
    get_current_orders,
    filter_delivered,
    deduplicate_payments,
    order_key,
    with_customer_state,
)
from feira.sources.tables import Tables

# Default states shown on the sales dashboard.
DASHBOARD_STATES = ("SP", "RJ", "MG", "RS", "PR", "SC", "BA", "GO")

# Terminal statuses. Orders in any other status are considered open.
CLOSED_STATUSES = ("delivered", "canceled")


def top_categories(
    spark: SparkSession, data_dir: str, year: int = 2018, limit: int = 10
) -> DataFrame:
    """Return the top categories by revenue for a year, breaking ties by name.

    Revenue is price plus freight of delivered items. The average price weights each month with sales equally.
    """
    revenue_col = f"revenue_{year}"
    category_totals = (
        _get_sales_mart(Tables(spark, data_dir), year)
        .groupBy("category")
        .agg(
            money_sum("gross_revenue").alias(revenue_col),
            F.sum("orders_count").alias("orders"),
            rounded_mean_of_ratios("gross_sales", "items_count", 12).alias("avg_price"),
        )
    )
    return top_per_key(
        category_totals, [], [F.desc(revenue_col), "category"], limit
    ).select("position", *category_totals.columns)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by month. An order is counted once per category it contains."""
    return (
        _get_sales_mart(Tables(spark, data_dir))
        .groupBy("year_month")
        .agg(
            F.sum("orders_count").alias("orders"),
            money_sum("gross_revenue").alias("revenue"),
        )
    )


def segment_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_ENDS_AT
) -> DataFrame:
    """Return each customer segment's size and average spend, order count and days since the last order.

    Helps marketing estimate the reach and customer value of a campaign targeting one segment. ``as_of`` applies
    only if the mart has to be built; a published mart keeps its original as-of time.
    """
    tables = Tables(spark, data_dir)
    customers = tables.stored_or(
        marts.SEGMENTS, lambda: marts.build(marts.SEGMENTS, tables, as_of=as_of)
    )
    return customers.groupBy("segment").agg(
        F.count("*").alias("clients"),
        rounded_mean("monetary_value", 14).alias("avg_lifetime_value"),
        rounded_mean("frequency", 12).alias("avg_orders"),
        rounded_mean("days_since_last", 10, 0).cast("int").alias("avg_days_since_last"),
    )


def sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by seller sales. The average price weights sellers equally, counting those with no sales as 0."""
    tables = Tables(spark, data_dir)
    sellers = tables.stored_or(
        marts.SELLERS, lambda: marts.build(marts.SELLERS, tables)
    )
    state_totals = sellers.groupBy("seller_state").agg(
        F.count("*").alias("total_sellers"),
        money_sum("gross_sales").alias("gross_sales_state"),
        rounded_mean_of_ratios("gross_sales", "total_items", 12).alias(
            "avg_price_state"
        ),
    )
    # An unpartitioned window is safe here because there is only one row per state.
    rank_window = Window.orderBy(
        F.desc("gross_sales_state"), F.asc_nulls_last("seller_state")
    )
    return state_totals.withColumn("position", F.row_number().over(rank_window))


def payments_by_state(
    spark: SparkSession,
    data_dir: str,
    since: datetime = utc(2017),
    before: datetime = utc(2019),
) -> DataFrame:
    """Return payment count, average value and average installments by state and payment type for delivered orders.

    Payments are counted individually, so an order with two payment types appears under both. ``position`` ranks
    the types by payment count within each state.
    """
    periods = [Period("report", since, before)]
    payment_stats = (
        filter_delivered(
            _payments_with_state(
                Tables(spark, data_dir), periods, "payment_type", "payment_installments"
            )
        )
        .groupBy("customer_state", "payment_type")
        .agg(
            F.count("*").alias("payments"),
            rounded_mean("payment_value", 12).alias("avg_value"),
            rounded_mean("payment_installments", 12).alias("avg_installments"),
        )
    )
    rank_window = Window.partitionBy("customer_state").orderBy(
        F.desc("payments"), F.asc_nulls_last("payment_type")
    )
    return payment_stats.withColumn("position", F.row_number().over(rank_window))


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average days from purchase to delivery, and from delivery to the estimated date, by state.

    Highlights slow shipping and overly conservative estimates. Days are fractional, and a negative
    ``avg_days_anticipation`` means that orders arrive late on average.
    """
    tables = Tables(spark, data_dir)
    delivered_orders = filter_delivered(tables["shop_orders"]).where(
        "order_delivered_customer_date IS NOT NULL"
    )
    return (
        with_customer_state(delivered_orders, tables["customers"])
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("delivered_orders"),
            _mean_days(PURCHASE_TIMESTAMP_COL, "order_delivered_customer_date").alias(
                "avg_days_to_deliver"
            ),
            _mean_days(
                "order_delivered_customer_date", "order_estimated_delivery_date"
            ).alias("avg_days_anticipation"),
        )
    )


def order_totals(
    spark: SparkSession, data_dir: str, since: datetime = utc(2018, 6)
) -> DataFrame:
    """Return the payment total and customer state of each delivered order purchased at or after ``since``.

    Orders with no payment or no matching customer are excluded. Purchases sharing an order ID get separate rows.
    """
    payments = filter_delivered(
        _payments_with_state(Tables(spark, data_dir), [Period("recent", since)])
    )
    return (
        payments.groupBy(*ORDER_KEY, "customer_state")
        .agg(money_sum("payment_value").alias("total"))
        .drop(PURCHASE_TIMESTAMP_COL)
    )


def state_dashboard(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = DASHBOARD_STATES,
    since: datetime = utc(2018),
) -> DataFrame:
    """Return the paid order count and payment total for each of ``states``, regardless of order status."""
    return (
        _payments_with_state(Tables(spark, data_dir), [Period("recent", since)])
        .where(F.col("customer_state").isin(*states))
        .groupBy("customer_state")
        .agg(
            F.count_distinct(*ORDER_KEY).alias("orders"),
            money_sum("payment_value").alias("total"),
        )
    )


def payments_in_periods(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = CUMULATIVE_PERIODS
) -> DataFrame:
    """Count and sum payments by state and purchase period, computing overlapping periods in a single pass.

    The default periods are nested, so the result shows each state's cumulative totals over the years.
    """
    return (
        _payments_with_state(Tables(spark, data_dir), periods)
        .withColumn(
            "subset", F.explode(matching_period_names(periods, PURCHASE_TIMESTAMP_COL))
        )
        .where("subset IS NOT NULL")
        .groupBy("subset", "customer_state")
        .agg(F.count("*").alias("payments"), money_sum("payment_value").alias("total"))
    )


def open_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_ENDS_AT
) -> DataFrame:
    """Summarize currently open orders by status, including how many are past their estimated delivery date."""
    tables = Tables(spark, data_dir)
    return (
        get_current_orders(tables["shop_orders"], tables["order_changes"])
        .where(~F.col("order_status").isin(*CLOSED_STATUSES))
        .groupBy("order_status")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("order_estimated_delivery_date") < as_of).alias("overdue"),
            F.min(PURCHASE_TIMESTAMP_COL).alias("oldest_purchase"),
        )
    )


def _get_sales_mart(tables: Tables, year: int | None = None) -> DataFrame:
    if marts.SALES in tables.stored:
        mart = tables.stored.read(marts.SALES)
        return (
            mart.where(F.col("year_month").between(date(year, 1, 1), date(year, 12, 1)))
            if year
            else mart
        )
    periods = [Period("year", utc(year), utc(year + 1))] if year else []
    items = tables.lines("order_items", periods)
    return marts.sales_by_category_month(
        tables.orders(periods), items, marts.get_product_categories(tables)
    )


def _payments_with_state(
    tables: Tables, periods: Sequence[Period], *payment_columns: str
) -> DataFrame:
    """Join deduplicated payments to the orders purchased in ``periods``, adding the customer's state."""
    payments = deduplicate_payments(
        tables.lines("order_payments", periods), *payment_columns
    )
    return payments.join(
        with_customer_state(tables.orders(periods), tables["customers"]),
        order_key(payments),
    )


def _mean_days(start_col: str, end_col: str) -> Column:
    # Cast to decimal: summing microseconds over roughly ten million deliveries would overflow a 64-bit integer.
    micros = micros_between(start_col, end_col).cast("decimal(20,0)")
    return rounded_ratio(
        F.sum(micros), F.count(micros).cast("decimal(19,0)") * MICROS_PER_DAY, 10, 2
    )
