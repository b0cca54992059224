"""Approximate metrics from mergeable sketches: each task shuffles a fixed-size summary instead of raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.domain import PURCHASE_TIMESTAMP_COL
from feira.functions.dates import month_label, utc_month
from feira.operators.salting import auto_salted_join
from feira.plans.load_tests import LOAD_SUITES, PERCENTILES
from feira.plans.orders import order_key
from feira.sources.tables import Tables

DISTINCT_COUNT_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_id",
    "sellers": "seller_id",
    "products": "product_id",
}

# A theta sketch keeps the 2**14 smallest hashes. It is exact up to that many IDs, with a 0.8% standard error beyond.
SKETCH_BITS = 14

# Each month's sketches are pre-merged across this many tasks, so no single task receives all the partial sketches.
MERGE_TASKS = 128

# Accuracy for percentile_approx: the relative rank error of a latency estimate is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_500


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers, sellers and products with sales, per month and over ``all`` months.

    Exact counts would shuffle every ID four times. Estimates are typically within 1%; ``item_rows`` is exact.
    """
    tables = Tables(spark, data_dir)
    items = tables.lines("order_items")
    orders = tables.orders().select(
        *order_key(items),
        "customer_id",
        utc_month(PURCHASE_TIMESTAMP_COL).alias("month"),
    )
    sketch_aggs = (
        F.theta_sketch_agg(column, SKETCH_BITS).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    )
    merge_aggs = [F.sum("item_rows").alias("item_rows")]
    merge_aggs += [
        F.theta_union_agg(name, SKETCH_BITS).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    ]
    return (
        auto_salted_join(items, orders, order_key(items))
        .withColumn("merge_task", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("month", "merge_task")
        .agg(F.count("*").alias("item_rows"), *sketch_aggs)
        .groupBy("month")
        .agg(*merge_aggs)
        .withColumn("period", F.explode(F.array(month_label("month"), F.lit("all"))))
        .groupBy("period")
        .agg(*merge_aggs)
        .withColumns(
            {name: F.theta_sketch_estimate(name) for name in DISTINCT_COUNT_COLUMNS}
        )
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles for each load-test step, pooling the successful operations of all runs."""
    operations = Tables(spark, data_dir)["query_timings"].where(
        F.col("suite").isin(*LOAD_SUITES)
    )
    estimates = F.percentile_approx(
        "latency_ms",
        [quantile.share for quantile in PERCENTILES.values()],
        RANK_ACCURACY,
    )
    return (
        operations.where("error_message IS NULL AND latency_ms IS NOT NULL")
        .groupBy("suite", "engine", "label", "concurrency")
        .agg(
            F.count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
