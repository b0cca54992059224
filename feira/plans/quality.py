"""Data quality reports for the raw tables. Counts include duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.numbers import MONEY_TYPE, money_sum
from feira.operators.checks import count_orphans, count_duplicate_keys, count_where
from feira.operators.groups import union_all
from feira.plans import rules
from feira.plans.orders import deduplicate_items, deduplicate_payments, order_key
from feira.sources.tables import Tables


def value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each column constraint. As with a SQL CHECK constraint, nulls pass.

    This shows what a database enforcing these constraints would reject. Values are not trimmed or truncated first.
    """
    tables = Tables(spark, data_dir)
    return union_all(
        count_where(
            tables[table],
            {
                column: f"NOT ({rules.is_valid_sql(table, column)})"
                for column in columns
            },
        ).selectExpr(
            f"'{table}' AS table_name",
            "name AS column_name",
            "total AS rows_checked",
            "matching AS violations",
        )
        for table, columns in rules.COLUMN_CONSTRAINTS.items()
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated values of each unique key. As in SQL, nulls are never considered duplicates."""
    tables = Tables(spark, data_dir)
    return union_all(
        count_duplicate_keys(tables[table], key).selectExpr(
            f"'{table}' AS table_name", f"'{', '.join(key)}' AS key_columns", "*"
        )
        for table, key in rules.UNIQUE_KEYS
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the child rows with a null or unmatched parent key for each foreign key between exports.

    Inner joins silently drop these orphan rows, so check this before trusting a report. A parent row counts as a
    match even if it is itself invalid.
    """
    return count_orphans(Tables(spark, data_dir), rules.FOREIGN_KEYS).selectExpr(
        "child AS child_table",
        "parent AS parent_table",
        "total AS child_rows",
        "orphans AS orphan_rows",
        "orphans = 0 AS intact",
    )


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders, items and payments each load check would reject (dry run). A row may fail several checks."""
    tables = Tables(spark, data_dir)
    value_checks = {
        "shop_orders": {"bad_status": rules.any_invalid_sql("shop_orders")},
        "order_items": {"bad_values": rules.any_invalid_sql("order_items")},
        "order_payments": {
            "non_positive_value": rules.any_invalid_sql(
                "order_payments", "payment_value"
            ),
            "bad_values": rules.any_invalid_sql("order_payments"),
        },
    }
    foreign_keys = [fk for fk in rules.FOREIGN_KEYS if fk.child in value_checks]
    check_name_cases = " ".join(
        f"WHEN '{fk.parent}' THEN '{rules.orphan_check_name(fk)}'"
        for fk in foreign_keys
    )
    orphan_counts = count_orphans(tables, foreign_keys).selectExpr(
        "child", f"CASE parent {check_name_cases} END", "total", "orphans"
    )
    invalid_counts = (
        count_where(tables[table], checks).selectExpr(f"'{table}'", "*")
        for table, checks in value_checks.items()
    )
    columns = ("table_name", "check_name", "rows_checked", "rows_failed")
    return union_all(
        counts.toDF(*columns) for counts in (orphan_counts, *invalid_counts)
    )


def payment_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose document would be wrong if items were joined to payments before aggregating.

    That join fans out, duplicating each payment per item and each item per payment. The error is derived from
    the counts, so the join itself is never performed.
    """
    tables = Tables(spark, data_dir)
    items = tables.lines("order_items")
    payments = tables.lines("order_payments")
    join_key = min(order_key(items), order_key(payments), key=len)
    order_totals = (
        union_all([deduplicate_items(items), deduplicate_payments(payments)])
        .groupBy(*join_key)
        .agg(
            F.count("order_item_id").alias("item_count"),
            F.count("payment_sequential").alias("payment_count"),
            money_sum("payment_value").alias("payment_total"),
        )
        .join(tables.orders().select(*join_key), join_key)
        .drop(*join_key[1:])
    )
    return (
        order_totals.selectExpr(
            "*",
            f"CAST(payment_total * greatest(item_count, 1) AS {MONEY_TYPE}) AS paired_total",
            "item_count * greatest(payment_count, 1) AS paired_items",
        )
        .where("paired_total != payment_total OR paired_items != item_count")
        .selectExpr(
            "*", f"CAST(paired_total - payment_total AS {MONEY_TYPE}) AS overstated_by"
        )
    )
