"""DuckDB SQL equivalents of the audit entry, snapshot diff and activity count queries."""

from feira.domain import ORDER_FIELDS
from feira.plans.orders_sql import (
    CHANGES,
    CURRENT_ORDERS,
    ITEMS,
    ORDER_COLUMNS,
    utc_timestamp_sql,
)

_ORDER_STRUCT = f"struct_pack({ORDER_COLUMNS})"
_COLUMN_DIFF_CASES = ", ".join(
    f"CASE WHEN was.{name} IS DISTINCT FROM now.{name} THEN '{name}' END"
    for name in sorted(ORDER_FIELDS)
)
_CHANGED_COLUMNS = f"list_filter([{_COLUMN_DIFF_CASES}], lambda name: name IS NOT NULL)"

# Omits the JSON column, which has no fixed format.
AUDIT_ENTRIES = f"""
WITH history AS (
    SELECT *, {_ORDER_STRUCT} AS own, lag({_ORDER_STRUCT}) OVER in_time AS earlier, lag(operation) OVER in_time AS earlier_operation
    FROM {CHANGES} WINDOW in_time AS (PARTITION BY order_id ORDER BY updated_at, change_id)
), sides AS (
    SELECT history.*, CASE WHEN operation <> 'DELETE' THEN own END AS now,
        CASE WHEN operation = 'DELETE' THEN own WHEN operation = 'INSERT' OR earlier_operation = 'DELETE' THEN NULL
            ELSE coalesce(earlier, exported) END AS was
    FROM history LEFT JOIN (SELECT order_id, {_ORDER_STRUCT} AS exported FROM shop_orders) USING (order_id)
)
SELECT change_id, 'orders' AS table_name, order_id AS record_pk, operation[1] AS operation, updated_at AS changed_at,
    was.order_status AS status_before, now.order_status AS status_after,
    CASE WHEN was IS NOT NULL AND now IS NOT NULL THEN {_CHANGED_COLUMNS} END AS changed_columns
FROM sides
"""

ARRIVAL_ENTRIES = f"""
SELECT change_id, record_pk, operation, changed_at, changed_columns
FROM ({AUDIT_ENTRIES}) WHERE status_before = 'shipped' AND status_after = 'delivered'
"""

SNAPSHOT_DIFFERENCES = f"""
SELECT order_id, operation, if(operation = 'U', differing, []) AS changed_columns,
    CASE operation WHEN 'N' THEN {utc_timestamp_sql("2019-01-15")} WHEN 'D' THEN NULL
        ELSE {utc_timestamp_sql("2019-03-01")} END AS updated_at
FROM (
    SELECT order_id, {_CHANGED_COLUMNS} AS differing,
        CASE WHEN was IS NULL THEN 'I' WHEN now IS NULL THEN 'D'
            WHEN len(differing) > 0 THEN 'U' ELSE 'N' END AS operation
    FROM (SELECT order_id, {_ORDER_STRUCT} AS was FROM shop_orders)
        FULL JOIN (SELECT order_id, {_ORDER_STRUCT} AS now FROM {CURRENT_ORDERS}) USING (order_id)
)
"""

TABLE_ACTIVITY = f"""
SELECT 'orders' AS table_name, (SELECT count(*) FROM {CURRENT_ORDERS}) AS records,
    (SELECT count(*) FROM shop_orders) + count(*) FILTER (operation = 'INSERT') AS inserts,
    count(*) FILTER (operation = 'UPDATE') AS updates
FROM {CHANGES}
UNION ALL SELECT 'order_items', count(*), count(*), 0 FROM {ITEMS}
"""
