"""DuckDB SQL for the expected notifications and hourly counts over the entire change feed."""

from feira.plans.orders_sql import CHANGES

NOTICES = f"""
SELECT change_id, order_id, operation, updated_at, CAST(to_json(struct_pack(
    order_id, operation, updated_at := strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')
)) AS TEXT) AS payload
FROM {CHANGES} WHERE operation IN ('INSERT', 'UPDATE')
"""

HOURLY_CHANGES = f"""
SELECT date_trunc('hour', updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) FILTER (operation = 'INSERT') AS inserts, count(*) FILTER (operation = 'UPDATE') AS updates,
    count(*) FILTER (operation = 'DELETE') AS deletes, count(DISTINCT order_id) AS orders_touched
FROM {CHANGES} GROUP BY 1
"""
