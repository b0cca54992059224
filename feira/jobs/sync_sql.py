"""DuckDB SQL for the expected output of the sync jobs."""

from feira.plans.documents_sql import order_documents_sql
from feira.plans.orders_sql import ORDER_COLUMNS, utc_timestamp_sql

_RUN = f"if(updated_at <= {utc_timestamp_sql('2019-02-01')}, 1, 2)"

_EXTRACTED = f"""(
    FROM (
        SELECT {ORDER_COLUMNS}, 0 AS run FROM shop_orders
        UNION ALL
        SELECT {ORDER_COLUMNS}, run FROM (SELECT *, {_RUN} AS run FROM order_changes)
        QUALIFY row_number() OVER (PARTITION BY order_id, run ORDER BY updated_at DESC, change_id DESC) = 1
            AND operation <> 'DELETE'
    ) WHERE customer_id IN (SELECT customer_id FROM customers)
)"""

FULLY_SYNCED_ORDERS = order_documents_sql(
    "shop_orders",
    "CAST(NULL AS INT) AS review_score",
    f"{utc_timestamp_sql('2019-01-15')} AS etl_updated_at",
)

INCREMENTALLY_SYNCED_ORDERS = order_documents_sql(
    f"(FROM {_EXTRACTED} QUALIFY run = max(run) OVER (PARTITION BY order_id))",
    "run AS last_run",
)

INCREMENTAL_SYNC_LOG = f"""
WITH writes AS (SELECT run, run = min(run) OVER (PARTITION BY order_id) AS is_new FROM {_EXTRACTED})
SELECT n AS run, (SELECT count(*) FROM writes WHERE run = n) AS extracted,
    (SELECT count(*) FROM writes WHERE run = n AND is_new) AS inserted,
    (SELECT count(*) FROM writes WHERE run = n AND NOT is_new) AS updated,
    (SELECT count(*) FROM writes WHERE run <= n AND is_new) AS total_documents,
    coalesce((SELECT max(updated_at) FROM order_changes WHERE {_RUN} <= n), {utc_timestamp_sql("1970-01-01")}) AS high_water_mark
FROM range(3) runs(n)
"""

INCREMENTALLY_SYNCED_CATALOG = f"""
SELECT product_id,
    CASE WHEN product_category_name <> '' THEN struct_pack(
        name_pt := product_category_name,
        name_en := if(product_category_name_english <> '', product_category_name_english, product_category_name)
    ) END AS category,
    product_weight_g AS weight_g, CAST(product_length_cm AS DOUBLE) AS length_cm,
    CAST(product_height_cm AS DOUBLE) AS height_cm, CAST(product_width_cm AS DOUBLE) AS width_cm,
    product_photos_qty AS photos_qty, product_name_lenght AS name_length,
    product_description_lenght AS description_length, {_RUN} AS last_run
FROM products LEFT JOIN categories USING (product_category_name)
"""
