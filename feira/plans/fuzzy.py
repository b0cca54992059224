"""Fuzzy matching of category and city names using trigram similarity.

Similarity is computed once per distinct name, never per product or customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions.constants import struct_array_literal
from feira.functions.trigrams import jaccard, trigrams, trigrams_sql
from feira.operators.components import connected_components
from feira.operators.groups import top_per_key
from feira.operators.similarity import find_similar_pairs, similarity_join
from feira.operators.sizing import materialize_unless_small
from feira.sources.scratch import materialize
from feira.sources.tables import Tables

CATEGORY = "product_category_name"

# Minimum similarity for a match, and the lower threshold used for suggestions.
MATCH_SIMILARITY = 0.3
SUGGESTION_SIMILARITY = 0.2

# Default result limit per search.
SUGGESTIONS = 10


@dataclass(frozen=True)
class Search:
    """A search term with its result limit and filter thresholds."""

    term: str
    limit: int = SUGGESTIONS
    min_similarity: float = MATCH_SIMILARITY
    min_photos: int | None = None


# Default searches, used when the caller provides none.
PRODUCT_SEARCHES = (
    Search("telefono", 5),
    Search("telefona"),
    Search("celular"),
    Search("esporte", 20, min_photos=6),
)
CATEGORY_SEARCHES = (
    Search("casa_decoracon", min_similarity=SUGGESTION_SIMILARITY),
    Search("eletronik", min_similarity=0),
)
TYPED_TERMS = (
    "telefono",
    "telefona",
    "celular",
    "esporte",
    "eletronik",
    "casa_decoracon",
)


def search_products(
    spark: SparkSession, data_dir: str, searches: Sequence[Search] = PRODUCT_SEARCHES
) -> DataFrame:
    """Return the products whose category name best matches each search term.

    A search may also require a minimum number of photos. Ties are broken by product ID.
    """
    products = Tables(spark, data_dir)["products"]
    matches = products.join(
        materialize_unless_small(find_matching_categories(products, searches)), CATEGORY
    ).where("min_photos IS NULL OR product_photos_qty >= min_photos")
    top_matches = _select_top_matches(matches, searches, "product_id")
    return top_matches.select(
        "term", "position", "product_id", CATEGORY, "product_photos_qty", "similarity"
    )


def nearest_categories(
    spark: SparkSession, data_dir: str, searches: Sequence[Search] = CATEGORY_SEARCHES
) -> DataFrame:
    """Return the category names most similar to each search term, for "did you mean" suggestions."""
    top_matches = _select_top_matches(
        find_matching_categories(Tables(spark, data_dir)["products"], searches),
        searches,
        CATEGORY,
    )
    return top_matches.selectExpr(
        "term",
        "position",
        CATEGORY,
        "CAST(similarity AS decimal(4,3)) AS similarity",
        "1 - similarity AS distance",
    )


def autocomplete(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = TYPED_TERMS,
    limit: int = SUGGESTIONS,
    min_similarity: float = SUGGESTION_SIMILARITY,
) -> DataFrame:
    """Suggest category names for each term, ranked by similarity and then product count, both descending.

    Terms with no matching category produce no rows.
    """
    searches = [Search(term, limit, min_similarity) for term in terms]
    categories = find_matching_categories(Tables(spark, data_dir)["products"], searches)
    top_matches = _select_top_matches(
        categories, searches, F.desc("products_count"), CATEGORY
    )
    return top_matches.selectExpr(
        "term",
        "position",
        f"{CATEGORY} AS category",
        "similarity AS similarity_score",
        "products_count",
    )


def find_matching_categories(
    products: DataFrame, searches: Sequence[Search]
) -> DataFrame:
    """Return the categories that meet each search's similarity threshold, with their product counts.

    The ``search`` column holds the index of the search in ``searches``.
    """
    search_array = struct_array_literal(
        ({"search": index, **asdict(search)} for index, search in enumerate(searches)),
        "search int, term string, limit int, min_similarity double, min_photos int",
    )
    categories = (
        products.where(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(F.count("*").alias("products_count"))
    )
    return (
        categories.withColumn("grams", trigrams(CATEGORY))
        .select("*", F.inline(search_array))
        .withColumn("similarity", jaccard("grams", trigrams_sql("term")))
        .where("similarity >= min_similarity")
        .drop("grams")
    )


def _select_top_matches(
    matches: DataFrame, searches: Sequence[Search], *tie_breakers: Column | str
) -> DataFrame:
    max_limit = max((search.limit for search in searches), default=0)
    return top_per_key(
        matches, ["search"], [F.desc("similarity"), *tie_breakers], max_limit
    ).where("position <= limit")


def match_cities(
    spark: SparkSession, data_dir: str, min_similarity: float = MATCH_SIMILARITY
) -> DataFrame:
    """Return all pairs of customer and geolocation city names that meet the similarity threshold.

    ``is_best`` flags the most similar match for each customer city, with ties broken by highest sample count.
    """
    tables = Tables(spark, data_dir)
    customer_cities = tables["customers"].select("customer_city").distinct()
    reference_cities = (
        tables["geolocation"]
        .groupBy("geolocation_city")
        .agg(F.count("*").alias("samples"))
    )
    pairs = similarity_join(
        customer_cities,
        "customer_city",
        reference_cities,
        "geolocation_city",
        min_similarity,
    )
    sort_order = [F.desc("similarity"), F.desc("samples"), "geolocation_city"]
    is_best = (
        F.row_number().over(Window.partitionBy("customer_city").orderBy(*sort_order))
        == 1
    )
    return pairs.select(
        "customer_city", "geolocation_city", "similarity", is_best.alias("is_best")
    )


def group_cities(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.6
) -> DataFrame:
    """Cluster similar spellings of customer cities using connected components.

    The most frequent spelling in each group is its canonical name. Spellings with identical trigram sets share
    one graph node, so they are never compared with each other.
    """
    customers = Tables(spark, data_dir)["customers"].where("customer_city IS NOT NULL")
    # A spelling with no words has no trigrams and matches nothing else, so use the raw text as its signature.
    signature_sql = f"coalesce(nullif(array_join(sort_array({trigrams_sql('customer_city')}), ''), ''), customer_city)"
    spellings = materialize(
        customers.groupBy("customer_city")
        .agg(F.count("*").alias("customers"))
        .selectExpr("*", f"{signature_sql} AS form")
    )
    nodes = spellings.groupBy("form").agg(F.min("customer_city").alias("node"))
    components = connected_components(find_similar_pairs(nodes, "node", min_similarity))
    signature_groups = nodes.join(components, "node", "left").selectExpr(
        "form", "coalesce(component, node) AS group"
    )
    members = materialize(spellings.join(signature_groups, "form").drop("form"))
    groups = members.groupBy("group").agg(
        F.expr(
            "min_by(customer_city, struct(-customers, customer_city)) AS canonical_city"
        ),
        F.expr("count(*) AS group_spellings"),
    )
    return members.join(materialize_unless_small(groups), "group").drop("group")
