"""Tests for fuzzy search, city name matching and document search."""

from feira.plans import (
    documents,
    documents_sql,
    fuzzy,
    fuzzy_sql,
    product_search,
    product_search_sql,
    routines,
)
from tests.rows import customer
from tests.support import (
    assert_same_rows,
    for_each_query,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_tables,
)

CITY_QUERIES = {
    fuzzy.match_cities: fuzzy_sql.CITY_MATCHES,
    fuzzy.group_cities: fuzzy_sql.CITY_GROUPS,
}


@for_each_query(
    {
        fuzzy.search_products: fuzzy_sql.PRODUCT_MATCHES,
        fuzzy.nearest_categories: fuzzy_sql.NEAREST_CATEGORIES,
        fuzzy.autocomplete: fuzzy_sql.COMPLETIONS,
        product_search.search_specifications: product_search_sql.SPECIFICATION_MATCHES,
        documents.reviews_with_score: documents_sql.REVIEWS_WITH_SCORE,
        **CITY_QUERIES,
    }
)
def test_matches_sql(compare_with_sql, query, sql):
    compare_with_sql(query, sql)


@for_each_query(CITY_QUERIES)
def test_matches_sql_with_skewed_groups(spark, odd_dir, tiny_tasks, query, sql):
    assert_same_rows(query(spark, odd_dir), run_sql(sql, odd_dir))


def test_autocomplete_accepts_same_parameters_in_python_and_sql(spark, odd_dir):
    python_rows = collect_dicts(
        fuzzy.autocomplete(
            spark, odd_dir, ["TELEFONI"], limit=2, min_similarity=0.1
        ).drop("term")
    )
    assert [row["category"] for row in python_rows] == ["telefonia", "telefonai"]
    statement = (
        "SELECT * FROM complete_category('telefoni', min_similarity => 0.1, most => 2)"
    )
    assert_same_rows(routines.run_sql(spark, odd_dir, statement), python_rows)


def test_city_grouping_is_transitive_and_keeps_punctuation_only_names_separate(
    spark, tmp_path
):
    cities = [
        "abcdefgh",
        "abcdefghijk",
        "abcdefghijklmno",
        "abcdefghijklmno",
        "--",
        "??",
    ]
    data_dir = write_tables(
        tmp_path,
        customers=[customer(f"c{i}", city=city) for i, city in enumerate(cities)],
    )
    assert collect_tuples(fuzzy.group_cities(spark, data_dir)) == [
        ("--", 1, "--", 1),
        ("??", 1, "??", 1),
        ("abcdefgh", 1, "abcdefghijklmno", 3),
        ("abcdefghijk", 1, "abcdefghijklmno", 3),
        ("abcdefghijklmno", 2, "abcdefghijklmno", 3),
    ]
