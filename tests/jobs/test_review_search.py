"""Tests for keyword search and ranked search over reviews."""

import math
from collections import defaultdict
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from feira.functions.stemming import stem
from feira.functions.text import unaccented_words
from feira.jobs import review_search, review_search_sql
from feira.plans.documents import get_review_collection
from feira.sources.store import Store
from feira.sources.tables import Tables
from tests.rows import review
from tests.support import (
    add_file,
    assert_same_rows,
    collect_dicts,
    rewrite_file,
    run_sql,
    collect_tuples,
    write_tables,
)

# Synthetic reviews as (title, message) tuples.
REVIEWS = [
    ("Entrega", "chegou bem"),
    (None, "a entrega atrasou"),
    (None, "entregaram o produto quebrado e a caixa veio aberta"),
    ("Produto", "QUEBRADO, péssimo"),
    ("ótimo", "excelente entrega"),
    (None, None),
]


def test_keyword_search_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        review_search.search_words(spark, data_dir),
        run_sql(review_search_sql.KEYWORD_SEARCH, data_dir),
    )


def test_ranked_search_matches_brute_force_scoring(spark, data_dir):
    token_cols = {
        field: unaccented_words(f"review_comment_{field}")
        for field in ("title", "message")
    }
    stem_cols = {
        f"{field}_stems": F.transform(tokens, stem)
        for field, tokens in token_cols.items()
    }
    reviews = collect_dicts(
        get_review_collection(Tables(spark, data_dir)).withColumns(
            token_cols | stem_cols
        )
    )
    reviews = [row for row in reviews if row["title"] or row["message"]]
    avg_lengths = {
        field: fmean([len(row[field]) for row in reviews if row[field]] or [1])
        for field in token_cols
    }

    def term_frequency(row: dict, term: str) -> float:
        return sum(
            weight
            * row[f"{field}_stems"].count(term)
            / (0.25 + 0.75 * len(row[field]) / avg_lengths[field])
            for field, weight in {"title": 3, "message": 1}.items()
        )

    expected_scores = defaultdict(float)
    for term in ("entreg", "atras", "produt", "quebr"):
        matching_reviews = [row for row in reviews if term_frequency(row, term)]
        idf = math.log(
            1
            + (len(reviews) - len(matching_reviews) + 0.5)
            / (len(matching_reviews) + 0.5)
        )
        for row in matching_reviews:
            is_excluded = term_frequency(row, "excelent") or any(
                ("muito", "bom") in pairwise(row[field]) for field in token_cols
            )
            if not is_excluded:
                expected_scores[row["review_id"]] += (
                    idf
                    * 2.2
                    * term_frequency(row, term)
                    / (term_frequency(row, term) + 1.2)
                )

    results = collect_tuples(
        review_search.search_ranked(spark, data_dir), "position", "score", "review_id"
    )
    assert {review_id: score for _, score, review_id in results} == pytest.approx(
        dict(expected_scores)
    )
    assert [position for position, *_ in results] == list(range(1, len(results) + 1))
    assert results == sorted(results, key=lambda row: (-row[1], row[2]))


@pytest.fixture(scope="module")
def index_dir(spark, tmp_path_factory) -> str:
    """Return the root of a store containing only the index, so searches cannot fall back on the source reviews."""
    reviews = [review(line_no, *texts) for line_no, texts in enumerate(REVIEWS)]
    tables = Tables(
        spark, write_tables(tmp_path_factory.mktemp("reviews"), order_reviews=reviews)
    )
    return review_search.build_index(tables, Store(spark)).store.root


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("ENTREGAS", ["r0", "r4", "r1", "r2"]),
        ("entregas -excelentes -atraso", ["r0", "r2"]),
        ('"produto quebrado"', ["r2"]),
        ('quebrados -"produto quebrado"', ["r3"]),
        ('"e a"', ["r2"]),
        ("pessima", ["r3"]),
        ("a o e", []),
        ("-entrega", []),
        ("", []),
    ],
)
def test_inflections_phrases_exclusions_and_stop_words(
    spark, index_dir, text, expected
):
    results = collect_tuples(
        review_search.search_ranked(spark, index_dir, index_dir, text),
        "position",
        "review_id",
    )
    assert [review_id for _, review_id in results] == expected


def test_scores_match_hand_computed_bm25f(spark, index_dir):
    avg_message_length = (2 + 3 + 9 + 2 + 2) / 5
    term_frequencies = {"r2": 1 / (0.25 + 0.75 * 9 / avg_message_length), "r3": 3.0}
    idf = math.log(1 + (5 - 2 + 0.5) / (2 + 0.5))
    results = collect_dicts(
        review_search.search_ranked(spark, index_dir, index_dir, "produtos")
    )
    assert {row["review_id"]: row["score"] for row in results} == pytest.approx(
        {
            review_id: idf * 2.2 * tf / (tf + 1.2)
            for review_id, tf in term_frequencies.items()
        }
    )


def test_keyword_search_does_not_stem(spark, index_dir):
    results = review_search.search_words(
        spark, index_dir, index_dir, "a Entrega PESSIMO"
    )
    assert collect_tuples(results, "review_id", "score") == [
        ("r0", 3),
        ("r1", 1),
        ("r3", 1),
        ("r4", 1),
    ]


def test_index_is_reused_until_reviews_change(spark, store, tmp_path):
    data_dir = write_tables(tmp_path, order_reviews=[review(1, None, "atraso")])
    assert [
        review_search.search_words(spark, data_dir, store.root).count()
        for _ in range(2)
    ] == [1, 1]
    assert store.latest_version() == 1
    add_file(data_dir, "order_reviews", [review(2, None, "defeito")])
    assert review_search.search_words(spark, data_dir, store.root).count() == 2


def test_irregular_plurals_match_singular_forms(spark, store, tmp_path):
    singulars = "cartão botão ruim embalagem horrível original".split()
    plurals = "cartões botões ruins embalagens horríveis originais".split()
    reviews = [
        review(line_no, None, word)
        for line_no, word in enumerate([*singulars, *plurals, "mais"])
    ]
    data_dir = write_tables(tmp_path, order_reviews=reviews)
    for words in (singulars, plurals):
        results = review_search.search_ranked(
            spark, data_dir, store.root, " ".join([*words, "mal"])
        )
        assert collect_tuples(results, "review_id") == sorted(
            (f"r{line_no}",) for line_no in range(12)
        )


def test_index_is_refreshed_after_same_size_file_edit(spark, store, tmp_path):
    data_dir = write_tables(tmp_path)
    file_sizes = set()
    match_counts = []
    for word in ("defeito", "correto"):
        file_sizes.add(rewrite_file(data_dir, "order_reviews", [review(1, None, word)]))
        match_counts.append(
            review_search.search_ranked(spark, data_dir, store.root, "defeito").count()
        )
    assert (len(file_sizes), match_counts) == (1, [1, 0])
