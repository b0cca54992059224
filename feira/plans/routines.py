"""Spark SQL interface: temporary views for the tables, and SQL UDFs for shipping costs and category search.

Spark inlines each function body into the calling query's plan, so calling it on every row needs only one join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feira.domain import Warehouse
from feira.functions.geodesy import great_circle_sql
from feira.functions.trigrams import jaccard_sql, trigrams_sql
from feira.operators.sizing import materialize_unless_small
from feira.plans.fuzzy import SUGGESTION_SIMILARITY, SUGGESTIONS
from feira.plans.geography import (
    ZIP,
    get_customer_locations,
    shipping_cost_sql,
    compute_shipping_distances,
)
from feira.sources.tables import Tables

_SCALAR_FUNCTIONS = (
    f"""trigram_similarity(one STRING, other STRING) RETURNS DOUBLE
    RETURN {jaccard_sql(trigrams_sql("one"), trigrams_sql("other"))}""",
    f"""great_circle_metres(lng1 DOUBLE, lat1 DOUBLE, lng2 DOUBLE, lat2 DOUBLE) RETURNS DOUBLE
    RETURN {great_circle_sql(("lng1", "lat1"), ("lng2", "lat2"))}""",
)

_SHIPPING_FUNCTIONS = (
    """route_km(km_from MAP<STRING, DOUBLE>, warehouse STRING) RETURNS DOUBLE
    RETURN if(warehouse IS NULL, array_min(map_values(km_from)), km_from[warehouse])""",
    f"""shipping_cost(customer STRING, warehouse STRING DEFAULT NULL) RETURNS DECIMAL(10,2)
    RETURN {shipping_cost_sql(
        "route_km((SELECT any_value(km_from) FROM customer_distances WHERE customer_id = customer), warehouse)"
    )}""",
)

# Spark optimizes the ranking into a top-k. Filtering before it would let Spark push scoring down to every product row.
_COMPLETE_CATEGORY_FUNCTION = f"""
complete_category(typed STRING, most INT DEFAULT {SUGGESTIONS}, min_similarity DOUBLE DEFAULT {SUGGESTION_SIMILARITY}D)
RETURNS TABLE (position INT, category STRING, similarity_score DOUBLE, products_count BIGINT)
RETURN
    WITH scored AS (
        SELECT category, trigram_similarity(category, typed) AS score, products_count
        FROM (SELECT product_category_name AS category, count(*) AS products_count FROM products GROUP BY ALL)
        WHERE category IS NOT NULL
    ), ranked AS (
        SELECT row_number() OVER (ORDER BY score DESC, products_count DESC, category) AS position, * FROM scored
    )
    SELECT * FROM ranked WHERE position <= most AND score >= min_similarity
"""


def register_tables(tables: Tables) -> None:
    """Register every table as a temporary view, plus the ``trigram_similarity`` and ``great_circle_metres`` UDFs."""
    for name in tables.names():
        tables[name].createOrReplaceTempView(name)
    _register_functions(tables.spark, *_SCALAR_FUNCTIONS)


def register_shipping_cost(
    tables: Tables, warehouses: Sequence[Warehouse] | None = None
) -> None:
    """Register ``shipping_cost(customer, warehouse => NULL)``, which defaults to the nearest warehouse."""
    distances = materialize_unless_small(compute_shipping_distances(tables, warehouses))
    get_customer_locations(tables).join(distances, ZIP).createOrReplaceTempView(
        "customer_distances"
    )
    _register_functions(tables.spark, *_SHIPPING_FUNCTIONS)


def register_category_search(tables: Tables) -> None:
    """Register the table function ``complete_category(typed, most => 10, min_similarity => 0.2)``."""
    tables["products"].createOrReplaceTempView("products")
    _register_functions(tables.spark, *_SCALAR_FUNCTIONS, _COMPLETE_CATEGORY_FUNCTION)


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the tables in ``data_dir``, registering the UDFs it references."""
    tables = Tables(spark, data_dir)
    register_tables(tables)
    if "complete_category" in statement.lower():
        register_category_search(tables)
    if "shipping_cost" in statement.lower():
        register_shipping_cost(tables)
    return spark.sql(statement)


def shipping_by_state(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate by state the cost of shipping one parcel per customer from ``warehouse`` (default: the nearest)."""
    tables = Tables(spark, data_dir)
    register_shipping_cost(tables)
    return spark.sql(
        """
        SELECT customer_state, count(*) AS customers, min(cost) AS lowest_cost, max(cost) AS highest_cost,
            sum(cost) AS total_cost
        FROM (SELECT customer_state, shipping_cost(customer_id, :warehouse) AS cost FROM {customers})
        GROUP BY customer_state
        """,
        {"warehouse": warehouse},
        customers=tables["customers"],
    )


def category_completions(
    spark: SparkSession, data_dir: str, typed: str = "telefono"
) -> DataFrame:
    """Return autocomplete suggestions from ``complete_category`` for the search term ``typed``."""
    register_category_search(Tables(spark, data_dir))
    return spark.sql("SELECT * FROM complete_category(:typed)", {"typed": typed})


def _register_functions(spark: SparkSession, *definitions: str) -> None:
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
