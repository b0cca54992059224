"""Tests for promotion overlaps, discounts and admission."""

from collections import defaultdict

from feira.jobs import admission
from feira.plans import promotions, promotions_sql
from tests.support import (
    assert_same_rows,
    parse_utc,
    for_each_query,
    run_sql,
    collect_tuples,
)

QUERIES = {
    promotions.overlapping_promotions: promotions_sql.OVERLAPPING_PROMOTIONS,
    promotions.discounted_items: promotions_sql.DISCOUNTED_ITEMS,
}


@for_each_query(QUERIES)
def test_matches_sql(compare_with_sql, query, sql):
    compare_with_sql(query, sql)


@for_each_query(QUERIES)
def test_matches_sql_with_skewed_products(spark, odd_dir, tiny_tasks, query, sql):
    assert_same_rows(query(spark, odd_dir), run_sql(sql, odd_dir))


def compute_sequential_outcomes(data_dir: str) -> list[tuple]:
    """Compute the expected admission outcomes by processing promotions sequentially in creation order."""
    product_ids = {row["product_id"] for row in run_sql("FROM products", data_dir)}
    accepted_periods, outcomes = defaultdict(list), []
    for row in run_sql("FROM promotions ORDER BY created_at, promotion_id", data_dir):
        lower, upper = row["period"]["lower"] or parse_utc("0001-01-01"), row["period"][
            "upper"
        ] or parse_utc("9999-01-01")
        violations = {
            "bad_period": lower > upper,
            "bad_discount": not 0 <= row["discount_pct"] <= 100,
            "no_product": row["product_id"] not in product_ids,
            "overlap": any(
                max(lower, start) < min(upper, end)
                for start, end in accepted_periods[row["product_id"]]
            ),
        }
        outcome = next(
            (reason for reason, violated in violations.items() if violated), "accepted"
        )
        if outcome == "accepted":
            accepted_periods[row["product_id"]].append((lower, upper))
        outcomes.append((row["promotion_id"], row["product_id"], outcome))
    return sorted(outcomes)


def test_admission_matches_sequential_reference(spark, data_dir):
    assert collect_tuples(
        admission.admit_promotions(spark, data_dir)
    ) == compute_sequential_outcomes(data_dir)


def test_admission_matches_sequential_reference_with_skewed_products(
    spark, odd_dir, tiny_tasks
):
    assert collect_tuples(
        admission.admit_promotions(spark, odd_dir)
    ) == compute_sequential_outcomes(odd_dir)


def test_admission_rerun_overwrites_previous_output(spark, odd_dir, store):
    for _ in range(2):
        outcomes = collect_tuples(
            admission.admit_promotions(spark, odd_dir, store.root)
        )
    assert outcomes == compute_sequential_outcomes(odd_dir)
    assert store.read(admission.ACCEPTED_TABLE).count() == sum(
        outcome == "accepted" for *_, outcome in outcomes
    )
