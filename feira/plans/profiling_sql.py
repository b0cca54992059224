"""DuckDB reference queries for profiling the raw exports."""

from __future__ import annotations

from feira.plans.orders_sql import rounded_ratio_sql
from feira.sources.schemas import EXPORTS, exported_columns

_NUMERIC_COLUMNS = {
    "order_items": ["order_item_id", "price", "freight_value"],
    "order_payments": ["payment_sequential", "payment_installments", "payment_value"],
    "order_reviews": ["review_score"],
    "products": exported_columns("products")[2:],
}


def _empty_to_null_sql(column: str) -> str:
    return f"CASE WHEN CAST({column} AS TEXT) <> '' THEN {column} END"


def _profile_sql(table: str) -> str:
    column_exprs = [_empty_to_null_sql(column) for column in exported_columns(table)]
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, {len(column_exprs)} AS column_count,
        {" + ".join(f"count(*) - count({expr})" for expr in column_exprs)} AS null_cells,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(column_exprs)} FROM {table})) AS duplicate_rows
    FROM {table}
    """


def _missing_columns_sql(table: str) -> str:
    null_cases = ", ".join(
        f"CASE WHEN {_empty_to_null_sql(column)} IS NULL THEN '{column}' END"
        for column in exported_columns(table)
    )
    missing_columns = f"list_filter([{null_cases}], lambda name: name IS NOT NULL)"
    return f"SELECT '{table}' AS table_name, {missing_columns} AS missing_columns FROM {table}"


_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({_empty_to_null_sql(column)}) AS missing,"
    f" count(*) AS total FROM {table}"
    for table in EXPORTS
    for column in exported_columns(table)
)

TABLE_PROFILE = f"""
SELECT table_name, row_count, column_count, null_cells,
    {rounded_ratio_sql("100 * null_cells", "row_count * column_count", "DECIMAL(5,2)")} AS null_pct, duplicate_rows
FROM ({" UNION ALL ".join(map(_profile_sql, EXPORTS))})
"""

NULL_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY null_pct DESC, table_name, column_name) AS position FROM (
    SELECT table_name, column_name, missing AS "nulls", {rounded_ratio_sql("100 * missing", "total", "DECIMAL(5,2)")} AS null_pct
    FROM ({_NULL_COUNTS}) WHERE missing > 0
)
"""

NULL_PATTERNS = f"""
SELECT table_name, missing_columns, count(*) AS row_count,
    100e0 * count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share_pct
FROM ({" UNION ALL ".join(map(_missing_columns_sql, EXPORTS))}) GROUP BY 1, 2
"""

NUMERIC_SUMMARY_STATS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
        min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
        max(v) AS max
    FROM (SELECT CAST({column} AS DOUBLE) AS v FROM {table})
    """ for table, columns in _NUMERIC_COLUMNS.items() for column in columns)
