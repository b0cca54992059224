"""DuckDB SQL for the mart control totals before and after applying the change feed."""

from feira.plans.marts_sql import sales_of, segments_of, sellers_of
from feira.plans.orders_sql import CURRENT_ORDERS

CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT {version} AS version, '{mart_name}' AS mart, count(*) AS row_count,
        CAST(coalesce(sum({amount_col}), 0) AS DECIMAL(20,2)) AS amount
    FROM ({build_mart_sql(orders)})
    """
    for version, orders in ((1, "shop_orders"), (2, CURRENT_ORDERS))
    for mart_name, build_mart_sql, amount_col in (
        ("sales_category_month", sales_of, "gross_revenue"),
        ("customer_segments", segments_of, "monetary_value"),
        ("seller_performance", sellers_of, "gross_sales"),
    )
)
