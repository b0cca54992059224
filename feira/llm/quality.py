"""Quality filtering with weak supervision (Dawid and Skene, 1979; Ratner et al., VLDB 2018).

Rules vote for or against a document, or abstain. Expectation-maximisation estimates each rule's accuracy from the
agreement between rules across the corpus, without labelled data. Documents are scored by their probability of being
good, so a single unreliable rule cannot reject one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.corpus import read_table
from feira.llm.text_measures import measure_text
from feira.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Fitting collects one count per vote pattern, so at most 3**MAX_RULES rows reach the driver regardless of corpus size.
MAX_RULES = 12

# Prior strength as a pseudo-count of documents, then (prior, min, max) for each estimate. Most documents are good, and
# rules rarely vote against those. Each rule detects only some kinds of bad text, so a positive vote is weaker evidence
# than a negative one. Without the bounds, the two classes could converge to long vs. short texts, or to one kind of
# bad text vs. everything else.
_PRIOR_DOCUMENTS = 20
_GOOD_CLASS_PRIOR = (0.85, 0.5, 0.95)
_ACCURACY_ON_GOOD = (0.99, 0.8, 0.9999)
_ACCURACY_ON_BAD = (0.35, 0.01, 0.45)


@dataclass(frozen=True)
class QualityRule:
    """Labelling function on the ratio of two text metrics. Votes positive within ``good``, negative outside
    ``tolerated``, and abstains in between or when the denominator is below ``min_units``.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]
    per: str = "n_words"
    min_units: int = 1

    def vote(self, metrics: Column) -> Column:
        """Return 1 (good), -1 (bad) or 0 (abstain)."""
        ratio = F.when(
            metrics[self.per] >= self.min_units,
            F.try_divide(metrics[self.measure], metrics[self.per]),
        )
        return (
            F.when(ratio.between(*self.good), 1)
            .when(~ratio.between(*self.tolerated), -1)
            .otherwise(0)
        )


RULES = (
    QualityRule("word_length", "word_chars", good=(3, 8), tolerated=(2, 14)),
    QualityRule("symbols", "n_symbols", good=(0, 0.05), tolerated=(0, 0.25)),
    QualityRule("plain_words", "n_plain_words", good=(0.85, 1), tolerated=(0.65, 1)),
    QualityRule(
        "function_words",
        "n_short_words",
        good=(0.15, 0.75),
        tolerated=(0.08, 0.95),
        min_units=20,
    ),
    QualityRule("capitals", "n_capital_words", good=(0, 0.1), tolerated=(0, 0.35)),
    QualityRule("letters", "n_letterless_words", good=(0, 0.1), tolerated=(0, 0.3)),
    QualityRule("emphasis", "n_emphatic_words", good=(0, 0.01), tolerated=(0, 0.15)),
    QualityRule(
        "sentences",
        "n_sentence_ends",
        good=(0.02, 0.4),
        tolerated=(0.004, 0.8),
        min_units=100,
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines",
        good=(0, 0.1),
        tolerated=(0, 0.35),
        per="n_lines",
        min_units=3,
    ),
    QualityRule(
        "repeated_phrases", "n_repeat_words", good=(0, 0.05), tolerated=(0, 0.2)
    ),
    QualityRule("stutter", "n_stutters", good=(0, 0.05), tolerated=(0, 0.25)),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents when it does not abstain."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_junk: Sequence[float]

    def probability(self, metrics: Column) -> Column:
        """Return the posterior probability that a text with these metrics is good."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, accuracy_on_good, accuracy_on_bad in zip(
            self.rules, self.accuracy_on_good, self.accuracy_on_junk, strict=True
        ):
            log_likelihood_ratios = F.lit(
                [
                    math.log((1 - accuracy_on_good) / accuracy_on_bad),
                    0.0,
                    math.log(accuracy_on_good / (1 - accuracy_on_bad)),
                ]
            )
            log_odds += F.get(log_likelihood_ratios, rule.vote(metrics) + 1)
        return 1 / (1 + F.exp(-log_odds))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics of each row in the ``documents`` table, and whether it passes the filter."""
    return score_quality(read_table(spark, data_dir, "documents"))


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text), returning its main metrics, ``base_failed``, ``kept``, its
    ``probability`` of being good, and the rules that voted against it (``objections``).

    A text fails the base checks if it has fewer than ten words (including null or empty text) or if over 20% of its
    words are in repeated phrases. Any other text is kept if it scores at least ``min_probability``. Metrics cover the
    full text. Every row is scored and used for fitting, even with a null or duplicate id. Other columns are ignored.
    Empty input produces empty output.
    """
    doc_metrics = materialize(
        docs.select("doc_id", measure_text("text").alias("measures"))
    )
    metrics = F.col("measures")
    probability = fit_label_model(doc_metrics, rules).probability(metrics)
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.vote(metrics) < 0, rule.name) for rule in rules))
    )
    return doc_metrics.withColumns(
        {"base_failed": _fails_base_checks(metrics), "probability": probability}
    ).select(
        "doc_id",
        *(
            f"measures.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        "base_failed",
        (~F.col("base_failed") & (F.col("probability") >= min_probability)).alias(
            "kept"
        ),
        "probability",
        F.array_join(failed_rules, ",").alias("objections"),
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows kept by :func:`score_quality` with all columns. Texts are read twice but never shuffled."""
    metrics = measure_text("text")
    model = fit_label_model(docs.select(metrics.alias("measures")), rules)
    return docs.where(
        ~_fails_base_checks(metrics) & (model.probability(metrics) >= min_probability)
    )


def _fails_base_checks(metrics: Column) -> Column:
    return (metrics.n_words < MIN_WORDS) | (
        100 * metrics.n_repeat_words > MAX_REPEAT_PERCENT * metrics.n_words
    )


def fit_label_model(
    doc_metrics: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit rule accuracies with expectation-maximisation, using the ``measures`` column of ``doc_metrics``.

    The model only depends on the count of each vote pattern, so a single aggregation serves all iterations.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    vote_patterns = (
        doc_metrics.groupBy(
            *(rule.vote(F.col("measures")).alias(rule.name) for rule in rules)
        )
        .count()
        .toArrow()
    )
    *votes, counts = (
        column.to_numpy()
        for column in vote_patterns.sort_by(
            [(rule.name, "ascending") for rule in rules]
        )
    )
    positive_votes = np.array(votes) > 0
    negative_votes = np.array(votes) < 0

    good_prob = np.where(negative_votes.any(axis=0), 0.1, 1.0)
    for _ in range(max_iterations):
        good_counts = counts * good_prob
        bad_counts = counts * (1 - good_prob)
        good_share = _estimate_smoothed_rate(
            good_counts.sum(), bad_counts.sum(), *_GOOD_CLASS_PRIOR
        )
        accuracy_on_good = _estimate_smoothed_rate(
            positive_votes @ good_counts,
            negative_votes @ good_counts,
            *_ACCURACY_ON_GOOD,
        )
        accuracy_on_bad = _estimate_smoothed_rate(
            negative_votes @ bad_counts, positive_votes @ bad_counts, *_ACCURACY_ON_BAD
        )
        # A rule may be uninformative, but a negative vote must never raise a document's score.
        accuracy_on_bad = np.maximum(accuracy_on_bad, 1 - accuracy_on_good)
        log_likelihood_ratios = (
            np.log(accuracy_on_good / (1 - accuracy_on_bad)) @ positive_votes
            + np.log((1 - accuracy_on_good) / accuracy_on_bad) @ negative_votes
        )
        prev_good_prob = good_prob
        good_prob = 1 / (
            1 + (1 - good_share) / good_share * np.exp(-log_likelihood_ratios)
        )
        if np.allclose(prev_good_prob, good_prob, rtol=0, atol=1e-9):
            break
    return LabelModel(
        rules, float(good_share), accuracy_on_good.tolist(), accuracy_on_bad.tolist()
    )


def _estimate_smoothed_rate(
    successes: np.ndarray,
    failures: np.ndarray,
    prior: float,
    min_rate: float,
    max_rate: float,
) -> np.ndarray:
    return np.clip(
        (successes + prior * _PRIOR_DOCUMENTS)
        / (successes + failures + _PRIOR_DOCUMENTS),
        min_rate,
        max_rate,
    )
