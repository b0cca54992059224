"""DuckDB SQL versions of the fuzzy searches, using brute-force pairwise scoring."""

from __future__ import annotations


def _trigrams_sql(text: str) -> str:
    words = rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{Nd}}]+')"
    word_trigrams = (
        "[substr('  ' || word || ' ', i, 3) FOR i IN range(1, length(word) + 2)]"
    )
    return f"list_distinct(flatten([{word_trigrams} FOR word IN {words}]))"


def _scored_pairs_sql(left: str, left_col: str, right: str, right_col: str) -> str:
    """Build SQL for the name pairs that share a trigram, with their Jaccard similarity as ``score``."""
    return f"""(
    SELECT one, other, count(*) / (one_size + other_size - count(*)) AS score
    FROM (SELECT {left_col} AS one, len({_trigrams_sql(left_col)}) AS one_size, unnest({_trigrams_sql(left_col)}) AS gram
            FROM (SELECT DISTINCT {left_col} FROM {left}))
        JOIN (SELECT {right_col} AS other, len({_trigrams_sql(right_col)}) AS other_size,
            unnest({_trigrams_sql(right_col)}) AS gram FROM (SELECT DISTINCT {right_col} FROM {right})) USING (gram)
    GROUP BY one, other, one_size, other_size
    )"""


_TERM_SCORES = _scored_pairs_sql(
    "searches", "term", "products", "product_category_name"
)

PRODUCT_MATCHES = f"""
WITH searches(term, most) AS (VALUES ('telefono', 5), ('telefona', 10), ('celular', 10), ('esporte', 20))
SELECT term, row_number() OVER (PARTITION BY term ORDER BY score DESC, product_id) AS position,
    product_id, product_category_name, product_photos_qty, score AS similarity
FROM searches JOIN {_TERM_SCORES} ON one = term JOIN products ON other = product_category_name
WHERE score >= 0.3e0 AND (term <> 'esporte' OR product_photos_qty > 5) QUALIFY position <= most
"""

NEAREST_CATEGORIES = f"""
WITH searches(term, lowest) AS (VALUES ('casa_decoracon', 0.2e0), ('eletronik', 0e0))
SELECT term, row_number() OVER (PARTITION BY term ORDER BY score DESC NULLS LAST, product_category_name) AS position,
    product_category_name, CAST(CAST(coalesce(score, 0) AS DECIMAL(14,12)) AS DECIMAL(4,3)) AS similarity,
    1 - coalesce(score, 0) AS distance
FROM (SELECT DISTINCT term, lowest, product_category_name FROM searches, products)
    LEFT JOIN {_TERM_SCORES} ON one = term AND other = product_category_name
WHERE product_category_name IS NOT NULL AND coalesce(score, 0) >= lowest QUALIFY position <= 10
"""

COMPLETIONS = f"""
WITH searches(term) AS (VALUES ('telefono'), ('telefona'), ('celular'), ('esporte'), ('eletronik'), ('casa_decoracon'))
SELECT one AS term, row_number() OVER (PARTITION BY one ORDER BY score DESC, count(*) DESC, other) AS position,
    other AS category, score AS similarity_score, count(*) AS products_count
FROM {_TERM_SCORES} JOIN products ON other = product_category_name
WHERE score >= 0.2e0 GROUP BY one, other, score QUALIFY position <= 10
"""

CITY_MATCHES = f"""
SELECT one AS customer_city, other AS geolocation_city, score AS similarity,
    row_number() OVER (PARTITION BY one ORDER BY score DESC, samples DESC, other) = 1 AS is_best
FROM {_scored_pairs_sql("customers", "customer_city", "geolocation", "geolocation_city")}
    JOIN (SELECT geolocation_city AS other, count(*) AS samples FROM geolocation GROUP BY 1) USING (other)
WHERE score >= 0.3e0
"""

CITY_GROUPS = f"""
WITH RECURSIVE spellings AS (
    SELECT customer_city AS city, count(*) AS residents FROM customers WHERE customer_city IS NOT NULL GROUP BY 1
), links AS MATERIALIZED (
    FROM {_scored_pairs_sql("customers", "customer_city", "customers", "customer_city")} WHERE score >= 0.6e0
), reachable(origin, city) AS (
    SELECT city, city FROM spellings UNION SELECT origin, other FROM reachable JOIN links ON one = city
)
SELECT origin AS customer_city, max(residents) FILTER (city = origin) AS customers,
    first(city ORDER BY residents DESC, city) AS canonical_city, count(*) AS group_spellings
FROM reachable JOIN spellings USING (city) GROUP BY 1
"""
