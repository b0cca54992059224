"""Tests for the delivery and satisfaction models: prediction coverage, holdout accuracy and saved-model inference."""

from statistics import fmean, median

import pytest

from feira.jobs import delivery_model, satisfaction_model
from feira.plans.orders_sql import REVIEWS, parse_timestamp_sql
from feira.sources.tables import Tables
from tests.rows import order, review
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    sample_dir,
    collect_tuples,
    write_tables,
)

DELIVERED_ORDERS_SQL = """
SELECT order_id, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS actual_days
FROM shop_orders WHERE order_status = 'delivered' AND actual_days > 0
"""

LATER_REVIEWS_SQL = f"""
SELECT review_id, review_score <= 2 AS dissatisfied FROM {REVIEWS} WHERE review_score BETWEEN 1 AND 5
    AND review_comment_message <> '' AND {parse_timestamp_sql("review_creation_date")} >= '2018-07-01'
"""


def test_every_holdout_order_gets_a_prediction(spark, data_dir):
    predictions = delivery_model.backtest(spark, data_dir)
    expected = run_sql(
        f"{DELIVERED_ORDERS_SQL} AND order_purchase_timestamp >= '2018-07-01'", data_dir
    )
    assert_same_rows(
        predictions.where("predicted_days BETWEEN 0 AND 365").drop("predicted_days"),
        expected,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delivery_holdout_mae_beats_median_baseline_by_15_percent(spark, scale):
    training_rows = run_sql(
        f"{DELIVERED_ORDERS_SQL} AND order_delivered_customer_date < '2018-07-01'",
        sample_dir(scale),
    )
    baseline = median(row["actual_days"] for row in training_rows)
    predictions = collect_tuples(
        delivery_model.backtest(spark, sample_dir(scale)),
        "actual_days",
        "predicted_days",
    )
    mae = fmean(abs(actual - predicted) for actual, predicted in predictions)
    assert mae <= 0.85 * fmean(abs(actual - baseline) for actual, _ in predictions)


def test_saved_delivery_model_uses_only_purchase_time_features(spark, store, tmp_path):
    def make_order(
        order_id: str, month: str, estimated_day: int, delivered_day: int | None
    ) -> dict:
        return order(
            order_id,
            "delivered" if delivered_day else "shipped",
            purchased=f"{month}-01",
        ) | {
            "order_estimated_delivery_date": f"{month}-{estimated_day:02d}",
            "order_delivered_customer_date": delivered_day
            and f"{month}-{delivered_day:02d}",
        }

    orders = [make_order(f"old{day}", "2018-03", day, day - 1) for day in range(3, 28)]
    orders += [
        make_order(order_id, "2018-08", 11, delivered_day)
        for order_id, delivered_day in {"fast": 2, "slow": 30, "open": None}.items()
    ]
    data_dir = write_tables(tmp_path, shop_orders=orders)
    fast_prediction, slow_prediction = collect_tuples(
        delivery_model.backtest(spark, data_dir, store.root), "predicted_days"
    )
    assert (
        [fast_prediction]
        == [slow_prediction]
        == collect_tuples(
            delivery_model.predict_pending(Tables(spark, data_dir), store),
            "predicted_days",
        )
    )
    assert fast_prediction[0] == pytest.approx(9, abs=0.5)


def test_every_holdout_review_gets_a_probability(spark, data_dir):
    predictions = satisfaction_model.backtest(spark, data_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        predictions.drop("probability"), run_sql(LATER_REVIEWS_SQL, data_dir)
    )


def test_satisfaction_holdout_auc_meets_threshold_and_is_logged(spark, caplog):
    with caplog.at_level("INFO", "feira"):
        predictions = collect_dicts(
            satisfaction_model.backtest(spark, sample_dir("sf0.01"))
        )
    positive_scores, negative_scores = (
        [row["probability"] for row in predictions if row["dissatisfied"] is label]
        for label in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.8
    assert float(caplog.messages[-1].split()[-1]) == pytest.approx(auc, abs=0.005)


def test_saved_satisfaction_model_ignores_case_and_handles_unseen_words(
    spark, store, tmp_path
):
    # Synthetic reviews.
    training_reviews = [
        review(1, None, "ruim demais", 1),
        review(2, None, "bom demais", 5),
    ]
    holdout_reviews = [
        review(3 + i, None, text, day="2018-08-01")
        for i, text in enumerate(["RUIM", "ruim", "inédito", "📦"])
    ]
    data_dir = write_tables(tmp_path, order_reviews=training_reviews + holdout_reviews)
    probabilities = dict(
        collect_tuples(
            satisfaction_model.backtest(spark, data_dir, store.root),
            "review_id",
            "probability",
        )
    )
    assert (
        probabilities["r3"]
        == probabilities["r4"]
        > probabilities["r5"]
        == probabilities["r6"]
        == 0.5
    )
    saved_model_predictions = collect_tuples(
        satisfaction_model.predict_all(Tables(spark, data_dir), store),
        "review_id",
        "probability",
    )
    assert probabilities.items() <= set(saved_model_predictions)


def test_single_class_training_data_yields_neutral_probability(spark, tmp_path):
    reviews = [review(1, None, "ruim", 1), review(2, None, "ruim", 1, day="2018-08-01")]
    predictions = satisfaction_model.backtest(
        spark, write_tables(tmp_path, order_reviews=reviews)
    )
    assert collect_tuples(predictions) == [("r2", True, 0.5)]
