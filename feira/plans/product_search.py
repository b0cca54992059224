"""Product search by JSON specification or tag."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.json_match import contains, parse_json_variant
from feira.sources.scratch import create_literal_df
from feira.sources.tables import Tables

# Default searches, used when the caller provides none.
SPECIFICATION_SEARCHES = {
    "warranty": {"warranty_months": 12},
    "colors": {"colors": ["verde", "ocre"]},
    "fragile": {"box": {"fragile": True}},
}
TAG_SEARCHES = {"tag": "celular"}


def search_specifications(
    spark: SparkSession,
    data_dir: str,
    specifications: Mapping[str, dict] = SPECIFICATION_SEARCHES,
    tags: Mapping[str, str] = TAG_SEARCHES,
) -> DataFrame:
    """Return the products matching each named search, by JSON containment on their specifications or by tag.

    Specifications and tags are defined per category, so each category's JSON is parsed only once.
    """
    tables = Tables(spark, data_dir)
    documents = tables["categories"].select(
        "product_category_name", parse_json_variant("specifications").alias("document")
    )
    matched_searches = F.array(
        *(
            F.when(contains(F.col("document"), pattern), name)
            for name, pattern in specifications.items()
        )
    )
    spec_matches = documents.select(
        F.explode(matched_searches).alias("search_name"), "product_category_name"
    )
    tag_matches = create_literal_df(
        spark, tags.items(), "search_name string, product_category_name string"
    )
    matched_categories = spec_matches.where("search_name IS NOT NULL").union(
        tag_matches
    )
    matched_products = tables["products"].join(
        matched_categories, "product_category_name"
    )
    return matched_products.select("search_name", "product_id", "product_category_name")
