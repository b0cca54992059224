"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Each of those modules is a reference implementation of the corresponding Spark module, written for clarity rather
than scale. The tests compare the results of the Spark plans against them.
"""

from __future__ import annotations

from feira.domain import ORDER_FIELDS

ORDER_COLUMNS = ", ".join(["order_id", *ORDER_FIELDS])
PURCHASED_UTC = "(order_purchase_timestamp AT TIME ZONE 'UTC')"

ITEMS = "(SELECT DISTINCT * FROM order_items)"
PAYMENTS = "(SELECT DISTINCT * FROM order_payments)"
CHANGES = "(SELECT DISTINCT * FROM order_changes)"
REVIEWS = "(SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1)"

STATUSES = "('delivered', 'shipped', 'canceled', 'approved', 'processing', 'unavailable', 'invoiced', 'created')"
PAYMENT_TYPES = "('credit_card', 'debit_card', 'boleto', 'voucher', 'not_defined')"

LATEST_CHANGES = """(
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
)"""

CURRENT_ORDERS = f"""(
    SELECT {ORDER_COLUMNS}, updated_at FROM {LATEST_CHANGES} WHERE operation <> 'DELETE'
    UNION ALL
    SELECT {ORDER_COLUMNS}, NULL FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_changes)
)"""

CUMULATIVE_PERIODS = """
    ('A', TIMESTAMP '2016-01-01', TIMESTAMP '2017-01-01'),
    ('B', TIMESTAMP '2016-01-01', TIMESTAMP '2018-01-01'),
    ('C', TIMESTAMP '2016-01-01', TIMESTAMP '2019-01-01')
"""


def utc_timestamp_sql(day: str) -> str:
    return f"TIMESTAMPTZ '{day} 00:00:00+00'"


def rounded_ratio_sql(
    numerator: str, denominator: str, data_type: str = "DECIMAL(12,2)"
) -> str:
    """Build SQL for a ratio rounded to two decimals (half away from zero) using integer arithmetic."""
    scaled_numerator = f"CAST(({numerator}) * 100 AS HUGEINT)"
    scaled_ratio = f"sign({scaled_numerator}) * ((2 * abs({scaled_numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0))"
    return f"CAST(CAST({scaled_ratio} AS DECIMAL(20,0)) * 0.01 AS {data_type})"


def parse_timestamp_sql(text_expr: str) -> str:
    """Build SQL that strictly parses ``yyyy-MM-dd HH:mm:ss`` as UTC, yielding null unless the text round-trips."""
    parsed = f"try_strptime({text_expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text_expr} THEN {parsed} AT TIME ZONE 'UTC' END"
