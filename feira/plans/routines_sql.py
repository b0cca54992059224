"""What the SQL functions return, in DuckDB SQL."""

from feira.plans.fuzzy_sql import COMPLETIONS
from feira.plans.geography_sql import SHIPPING_COSTS

SHIPPING_BY_STATE = f"""
SELECT customer_state, count(*) AS customers, min(nearest_cost) AS lowest_cost, max(nearest_cost) AS highest_cost,
    CAST(sum(nearest_cost) AS DECIMAL(20,2)) AS total_cost
FROM ({SHIPPING_COSTS}) JOIN customers USING (customer_id) GROUP BY 1
"""

CATEGORY_COMPLETIONS = (
    f"SELECT * EXCLUDE (term) FROM ({COMPLETIONS}) WHERE term = 'telefono'"
)
