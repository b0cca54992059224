"""Tests for data profiling and exploratory chart queries."""

from datetime import date

from feira.plans import exploration, exploration_sql, profiling, profiling_sql
from feira.sources.tables import Tables
from tests.rows import customer, item, order, payment, review
from tests.support import (
    assert_same_rows,
    export_tables,
    for_each_query,
    collect_dicts,
    run_sql,
    collect_tuples,
    write_tables,
)

QUANTILE_QUERIES = {
    exploration.best_selling_categories: exploration_sql.BEST_SELLING_CATEGORIES,
    profiling.describe_numbers: profiling_sql.NUMERIC_SUMMARY_STATS,
}


@for_each_query(
    {
        exploration.lines_per_order: exploration_sql.LINES_PER_ORDER,
        exploration.monthly_volume: exploration_sql.MONTHLY_VOLUME,
        exploration.weekday_hour_matrix: exploration_sql.WEEKDAY_HOUR_MATRIX,
        exploration.value_counts: exploration_sql.VALUE_COUNTS,
        exploration.histograms: exploration_sql.HISTOGRAMS,
        exploration.review_scores: exploration_sql.REVIEW_SCORES,
        exploration.category_scores: exploration_sql.CATEGORY_SCORES,
        exploration.delivery_metrics: exploration_sql.DELIVERY_METRICS,
        profiling.table_profile: profiling_sql.TABLE_PROFILE,
        profiling.null_report: profiling_sql.NULL_REPORT,
        profiling.null_patterns: profiling_sql.NULL_PATTERNS,
        **QUANTILE_QUERIES,
    }
)
def test_matches_sql(compare_with_sql, query, sql):
    compare_with_sql(query, sql)


@for_each_query(QUANTILE_QUERIES)
def test_matches_sql_with_skewed_groups(spark, small_dir, tiny_tasks, query, sql):
    assert_same_rows(query(spark, small_dir), run_sql(sql, small_dir))


def test_histogram_edges_clipping_and_constant_values(spark, tmp_path):
    items = [
        item("o1", item_id, price, freight=7)
        for item_id, price in enumerate([-5, 499.99, 500, 5000])
    ]
    non_empty_bins_df = exploration.histograms(
        spark, write_tables(tmp_path, order_items=items)
    ).where("row_count > 0")
    assert collect_tuples(non_empty_bins_df, "measure", "bin", "row_count") == [
        ("freight_value", 25, 4),
        ("price", 0, 1),
        ("price", 29, 1),
        ("price", 30, 1),
        ("price", 59, 1),
    ]


def test_map_sample_preserves_source_values(spark, odd_dir):
    all_rows = run_sql(
        "SELECT line_no, geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat,"
        " geolocation_lng AS lng, (lat BETWEEN -33.75 AND 5.27 AND lng BETWEEN -73.99 AND -34.73) IS TRUE AS on_map"
        " FROM geolocation",
        odd_dir,
    )
    assert_same_rows(exploration.map_sample(spark, odd_dir), all_rows)
    sample = collect_dicts(exploration.map_sample(spark, odd_dir, size=5))
    assert len(sample) == 5 and all(row in all_rows for row in sample)


def test_key_figures_count_raw_rows(spark, tmp_path, caplog):
    on_time_dates = {
        "order_delivered_customer_date": "2018-03-04 20:00",
        "order_estimated_delivery_date": "2018-03-04",
    }
    data_dir = write_tables(
        tmp_path,
        customers=[customer()],
        shop_orders=[
            order("o1") | on_time_dates,
            order("o2", purchased="2018-12-31 23:59"),
        ],
        order_items=[item("o1", 1, 10), item("unknown", 1, 10)],
        order_payments=[payment("o1", 1, 15), payment("o1", 1, 15)],
        order_reviews=[review(1, None, "bom\ndemais", 5), review(2, None, None, 2)],
    )
    with caplog.at_level("INFO", "feira"):
        metrics_df = exploration.key_figures(
            export_tables(Tables(spark, data_dir), tmp_path / "exports")
        )
    assert collect_tuples(metrics_df) == [
        (30, 2, 1, 0, 0, 2, 1, 1, 3.5, 15.0, 50.0, date(2018, 3, 1), date(2018, 12, 31))
    ]
    assert "order_reviews: read 2 rows of 7 columns" in caplog.text
