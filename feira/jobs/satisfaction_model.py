"""Predict customer dissatisfaction from review text.

The model is naive Bayes over the distinct words of the title and message, trained in one aggregation. Feature
hashing maps words to a fixed number of buckets, which bounds the model size regardless of training set size.
"""

from __future__ import annotations

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.dates import utc
from feira.functions.text import unaccented_words
from feira.operators.ordering import with_running_aggregates
from feira.operators.sizing import find_hot_groups, materialize_unless_small
from feira.plans.documents import VALID_SCORE, get_review_collection
from feira.sources.scratch import materialize
from feira.sources.store import Snapshot, Store
from feira.sources.tables import Tables

log = logging.getLogger(__name__)

WEIGHTS_TABLE = "satisfaction_weights"
PRIOR_METADATA_KEY = "satisfaction_prior"

# At 12 bytes per bucket, the weights stay under 13 MB and can always be broadcast.
NUM_HASH_BUCKETS = 2**20

# Additive smoothing: a pseudocount per word, split between the classes in proportion to their total word counts.
SMOOTHING = 4.0


def with_words(reviews: DataFrame) -> DataFrame:
    """Replace the title and message columns with a ``words`` array of their distinct tokens."""
    text_cols = ("review_comment_title", "review_comment_message")
    return reviews.withColumn(
        "words", F.array_distinct(unaccented_words(F.concat_ws(" ", *text_cols)))
    ).drop(*text_cols)


def train(store: Store, training_df: DataFrame) -> Snapshot:
    """Fit and save the model on ``words`` and the ``dissatisfied`` label. It predicts 0.5 if a class is missing."""
    class_totals = training_df.groupBy("dissatisfied").agg(
        F.count("*").alias("reviews"), F.sum(F.size("words")).alias("words")
    )
    class_stats = {row.dissatisfied: row for row in class_totals.collect()}
    prior_log_odds, weight_expr = 0.0, "0D"
    if len(class_stats) == 2:
        prior_log_odds = math.log(
            class_stats[True].reviews / class_stats[False].reviews
        )
        dissatisfied_word_share = (class_stats[True].words + 1) / (
            class_stats[True].words + class_stats[False].words + 2
        )
        weight_expr = (
            f"ln((count_if(dissatisfied) / {dissatisfied_word_share!r}D + {SMOOTHING}D)"
            f" / (count_if(NOT dissatisfied) / {1 - dissatisfied_word_share!r}D + {SMOOTHING}D))"
        )
    weights = (
        _hash_words(training_df)
        .where("slot IS NOT NULL")
        .groupBy("slot")
        .agg(F.expr(weight_expr).alias("weight"))
    )
    with store.transaction() as transaction:
        transaction.replace(WEIGHTS_TABLE, weights)
        transaction.notes[PRIOR_METADATA_KEY] = prior_log_odds
    return transaction


def predict(snapshot: Snapshot, reviews: DataFrame) -> DataFrame:
    """Replace ``words`` with the ``log_odds`` and ``probability`` of dissatisfaction. Reviews must be distinct."""
    log_odds = (
        F.round(F.coalesce(F.sum("weight"), F.lit(0.0)), 9)
        + snapshot.notes[PRIOR_METADATA_KEY]
    )
    return (
        _hash_words(reviews)
        .join(F.broadcast(snapshot.read(WEIGHTS_TABLE)), "slot", "left")
        .groupBy(*reviews.drop("words").columns)
        .agg(log_odds.alias("log_odds"))
        .selectExpr("*", "1 / (1 + exp(-log_odds)) AS probability")
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC for the ``dissatisfied`` label, counting ties as half, or None if a class is missing."""
    counts_by_score = predictions.groupBy("log_odds").agg(
        F.expr("CAST(count_if(dissatisfied) AS double) AS bad"),
        F.expr("CAST(count_if(NOT dissatisfied) AS double) AS good"),
    )
    counts_by_score = materialize_unless_small(
        counts_by_score.withColumn("everything", F.lit(True))
    )
    partition_cols = ["everything"]
    cumulative_counts = with_running_aggregates(
        counts_by_score,
        partition_cols,
        ["log_odds"],
        find_hot_groups(counts_by_score, partition_cols),
        sums={"beaten": F.col("good")},
    )
    return cumulative_counts.selectExpr(
        "try_divide(sum(bad * (beaten + good / 2)), sum(bad) * sum(good))"
    ).first()[0]


def backtest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    split_at: datetime = utc(2018, 7),
) -> DataFrame:
    """Train on reviews created before ``split_at`` and score the rest, using only reviews with a message.

    One- and two-star reviews are labeled as dissatisfied.
    """
    tables = Tables(spark, data_dir)
    valid_reviews = get_review_collection(tables).where(
        f"{VALID_SCORE} AND review_creation_date IS NOT NULL AND review_comment_message IS NOT NULL"
    )
    labeled_reviews = materialize(
        with_words(valid_reviews).selectExpr(
            "review_id",
            "review_score <= 2 AS dissatisfied",
            "review_creation_date",
            "words",
        )
    )
    is_training = F.col("review_creation_date") < split_at
    model_snapshot = train(tables.store(store_dir), labeled_reviews.where(is_training))
    predictions = materialize(
        predict(
            model_snapshot,
            labeled_reviews.where(~is_training).drop("review_creation_date"),
        )
    )
    log.info("area under the ROC curve: %s", area_under_roc(predictions))
    return predictions.drop("log_odds")


def predict_all(tables: Tables, store: Store) -> DataFrame:
    """Apply the saved model to every review with a message, whether or not it has a review score."""
    reviews = with_words(
        get_review_collection(tables).where("review_comment_message IS NOT NULL")
    )
    return predict(
        store.snapshot(), reviews.select("review_id", "review_score", "words")
    ).drop("log_odds")


def _hash_words(reviews: DataFrame) -> DataFrame:
    """Explode ``words`` and hash each to a bucket, ``slot``. A review without words keeps one row with a null slot."""
    words = reviews.withColumn("word", F.explode_outer("words")).drop("words")
    return words.selectExpr(
        "* EXCEPT (word)",
        f"if(word IS NULL, NULL, pmod(hash(word), {NUM_HASH_BUCKETS})) AS slot",
    )
