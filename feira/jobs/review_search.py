"""Full-text search over review titles and messages, backed by a stored inverted index.

Matching is case- and accent-insensitive. A search builds the index first if it is missing or if the
reviews have changed since it was built.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from feira.functions.stemming import stem
from feira.functions.text import ACCENTED_CHARS, UNACCENTED_CHARS, unaccented_words
from feira.operators.ordering import with_position
from feira.operators.sizing import materialize_unless_small
from feira.plans.documents import get_review_collection
from feira.sources.scratch import create_literal_df, materialize
from feira.sources.store import Snapshot, Store
from feira.sources.tables import Tables

INDEX_TABLE = "review_words"
STATISTICS_METADATA_KEY = "review_words_statistics"
SOURCE_METADATA_KEY = "review_words_basis"

# Weight of a title match relative to a message match.
TITLE_WEIGHT = 3

# Minimal stop word list for searches that do not use the full Portuguese list.
BASIC_STOP_WORDS = ("a", "o", "e", "de", "do", "da", "em", "com", "que")

# Standard BM25 parameters: k1 controls term frequency saturation and b controls length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

# A query is a sequence of words and quoted phrases, each optionally negated by a leading minus.
_CLAUSE = re.compile(r'(?P<minus>-?)(?:"(?P<phrase>[^"]*)"|(?P<word>\S+))')


def build_index(tables: Tables, store: Store) -> Snapshot:
    """Rebuild the inverted index: one row per word occurrence, with its review, field and position.

    Each file is sorted by word, so a search reads only the pages containing its terms. Rows are not shuffled
    by word, so frequent words stay spread across files instead of skewing one task.
    """
    observation = Observation()
    source_fingerprint = tables.identity("order_reviews")
    reviews = get_review_collection(tables).select(
        "review_id",
        unaccented_words("review_comment_title").alias("title"),
        unaccented_words("review_comment_message").alias("message"),
    )
    observed_reviews = reviews.observe(
        observation,
        F.expr("count_if(size(title) + size(message) > 0) AS reviews"),
        *(
            F.expr(f"coalesce(avg(nullif(size({field}), 0)), 1) AS {field}_words")
            for field in ("title", "message")
        ),
    )
    postings = (
        observed_reviews.selectExpr(
            "review_id", "stack(2, true, title, false, message) AS (in_title, words)"
        )
        .selectExpr("review_id", "in_title", "size(words) AS field_words", "words")
        .selectExpr(
            "review_id",
            "in_title",
            "field_words",
            "posexplode(words) AS (position, word)",
        )
    )
    with store.transaction() as transaction:
        transaction.replace(INDEX_TABLE, postings.sortWithinPartitions("word"))
        transaction.notes[STATISTICS_METADATA_KEY] = observation.get
        transaction.notes[SOURCE_METADATA_KEY] = source_fingerprint
    return transaction


def search_words(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    text: str = "Atraso de entrega com defeito PÉSSIMO",
) -> DataFrame:
    """Return reviews containing any keyword in ``text``, without stemming, scored by weighted hit count."""
    (clause,) = _analyse_clauses(spark, [(text, False, False)])
    query_terms = sorted(set(clause.words) - set(BASIC_STOP_WORDS))
    hits = (
        _get_or_build_index(spark, data_dir, store_dir)
        .read(INDEX_TABLE)
        .where(F.col("word").isin(query_terms))
        .groupBy("review_id")
        .agg(
            F.expr("CAST(count_if(in_title) AS int) AS title_hits"),
            F.expr("CAST(count_if(NOT in_title) AS int) AS message_hits"),
            F.expr("sort_array(collect_set(word)) AS matched_terms"),
        )
    )
    score_expr = f"{TITLE_WEIGHT} * title_hits + message_hits AS score"
    return hits.selectExpr(
        "review_id", "title_hits", "message_hits", score_expr, "matched_terms"
    )


def search_ranked(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    text: str = 'as entregas atrasadas de produtos quebrados -excelente -"muito bom"',
) -> DataFrame:
    """Return reviews matching the stemmed query, ranked by descending BM25F score.

    A review must match at least one query term other than a stop word, and contain every ``"quoted phrase"`` exactly
    within a single field. Reviews matching the stem of a ``-word`` or an exact ``-"phrase"`` are excluded.
    """
    raw_clauses = [
        (m["word"] or m["phrase"], m["word"] is None, m["minus"] == "-")
        for m in _CLAUSE.finditer(text)
    ]
    clauses = [
        clause for clause in _analyse_clauses(spark, raw_clauses) if clause.words
    ]
    stop_words = portuguese_stop_words()

    def get_stems(clause: Row) -> list[str]:
        content_stems = [
            word_stem
            for word, word_stem in zip(clause.words, clause.stems)
            if word not in stop_words
        ]
        return content_stems or (clause.stems if clause.is_phrase else [])

    included_stems = {
        word_stem
        for clause in clauses
        if not clause.excluded
        for word_stem in get_stems(clause)
    }
    excluded_stems = {
        word_stem
        for clause in clauses
        if clause.excluded and not clause.is_phrase
        for word_stem in get_stems(clause)
    }

    snapshot = _get_or_build_index(spark, data_dir, store_dir)
    index = snapshot.read(INDEX_TABLE)
    matches = _score_bm25(
        _filter_by_stems(index, sorted(included_stems | excluded_stems)),
        snapshot.notes[STATISTICS_METADATA_KEY],
    )
    matches = matches.where(
        ~F.arrays_overlap(
            "matched_stems", F.lit(sorted(excluded_stems)).cast("array<string>")
        )
    )
    for clause in clauses:
        if clause.is_phrase:
            join_type = "left_anti" if clause.excluded else "left_semi"
            matches = matches.join(
                _match_phrase(index, clause.words), "review_id", join_type
            )
    return with_position(matches, [F.desc("score"), "review_id"]).select(
        "position", *matches.columns
    )


def portuguese_stop_words() -> set[str]:
    """Return Spark's built-in Portuguese Snowball stop words, with accents removed."""
    accent_map = str.maketrans(ACCENTED_CHARS, UNACCENTED_CHARS)
    return {
        word.translate(accent_map)
        for word in StopWordsRemover.loadDefaultStopWords("portuguese")
    }


def _get_or_build_index(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Snapshot:
    tables = Tables(spark, data_dir)
    snapshot = tables.store(store_dir).snapshot()
    is_stale = "order_reviews" in tables and snapshot.notes.get(
        SOURCE_METADATA_KEY
    ) != tables.identity("order_reviews")
    return (
        build_index(tables, snapshot.store)
        if is_stale or INDEX_TABLE not in snapshot
        else snapshot
    )


def _analyse_clauses(
    spark: SparkSession, clauses: Sequence[tuple[str, bool, bool]]
) -> list[Row]:
    """Tokenize and stem query clauses with the same expressions used for the reviews."""
    clauses_df = create_literal_df(
        spark, clauses, "text string, is_phrase boolean, excluded boolean"
    )
    return (
        clauses_df.withColumn("words", unaccented_words("text"))
        .withColumn("stems", F.transform("words", stem))
        .collect()
    )


def _filter_by_stems(index: DataFrame, stems: Sequence[str]) -> DataFrame:
    """Return the postings whose stem is in ``stems``. Only distinct words are stemmed."""
    # Stemming rewrites at most the stem's last letter, so the rest is a safe prefix for pruning the sorted index.
    prefix_filters = (
        F.col("word").startswith(word_stem[:-1] or word_stem) for word_stem in stems
    )
    candidates = index.where(reduce(operator.or_, prefix_filters, F.lit(False)))
    stem_lookup = materialize(
        candidates.select("word").distinct().withColumn("stem", stem("word"))
    )
    return candidates.join(stem_lookup.where(F.col("stem").isin(*stems)), "word")


def _score_bm25(postings: DataFrame, corpus_stats: dict) -> DataFrame:
    avg_length_expr = f"if(in_title, {corpus_stats['title_words']!r}D, {corpus_stats['message_words']!r}D)"
    weight_expr = f"if(in_title, {TITLE_WEIGHT}, 1) / (1 - {BM25_B}D * (1 - field_words / {avg_length_expr}))"
    term_frequencies = materialize(
        postings.groupBy("review_id", "stem").agg(
            F.expr(f"sum({weight_expr}) AS frequency"),
            F.expr("count_if(in_title) AS title_hits"),
            F.expr("count_if(NOT in_title) AS message_hits"),
        )
    )
    idf_expr = f"ln(1 + ({corpus_stats['reviews']} - count(*) + 0.5D) / (count(*) + 0.5D)) AS rarity"
    term_score_expr = f"rarity * frequency * {BM25_K1 + 1}D / (frequency + {BM25_K1}D)"
    return (
        term_frequencies.join(
            materialize_unless_small(
                term_frequencies.groupBy("stem").agg(F.expr(idf_expr))
            ),
            "stem",
        )
        .groupBy("review_id")
        .agg(
            F.expr(f"round(sum({term_score_expr}), 9) AS score"),
            F.expr("sum(title_hits) AS title_hits"),
            F.expr("sum(message_hits) AS message_hits"),
            F.expr("sort_array(collect_list(stem)) AS matched_stems"),
        )
    )


def _match_phrase(index: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return one row per phrase match, where ``words`` occur consecutively in a single field of a review."""
    offsets = F.array(
        *(F.when(F.col("word") == word, offset) for offset, word in enumerate(words))
    )
    return (
        index.where(F.col("word").isin(*words))
        .select("*", F.explode(offsets).alias("offset"))
        .where("offset IS NOT NULL")
        .groupBy("review_id", "in_title", F.col("position") - F.col("offset"))
        .count()
        .where(F.col("count") == len(words))
    )
