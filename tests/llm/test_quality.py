import numpy as np
import pytest
from pyspark.sql import functions as F

from feira.llm.quality import (
    QualityRule,
    document_quality,
    fit_label_model,
    score_quality,
    filter_by_quality,
)
from feira.llm.quality_sql import BASE_MEASURES
from feira.sources.scratch import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    run_sql_on_dataframes,
)
from tests.support import assert_same_rows, collect_dicts, sample_dir, collect_tuples


def test_quality_metrics_match_reference_sql(spark, small_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_sample_rows(small_dir, "documents")),
    ]
    texts += [
        "a a a a a a",
        "a b c d e x a b c d e",
        "l\n \nl\n \nl \nl",
        "a b c",
        "d e a b c d e",
        generate_text(1, 60_000),
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    metrics_df = score_quality(docs_df).drop("kept", "probability", "objections")
    assert_same_rows(
        metrics_df,
        run_sql_on_dataframes(
            BASE_MEASURES, documents=docs_df.select("doc_id", "text")
        ),
    )


def test_predictions_match_unseen_labels(spark):
    data_dir = sample_dir("sf0.01")
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    scored_rows = [
        row
        for row in collect_dicts(document_quality(spark, data_dir))
        if not row["base_failed"]
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row["kept"] == quality
                    for row in scored_rows
                    if labels.get(row["doc_id"]) == quality
                ]
            )
            > 0.95
        )


def test_label_model_recovers_accuracies_from_rule_agreement(spark):
    rng = np.random.default_rng(0)
    rule_names = list("abcdef")
    accuracy_on_good = np.array([0.99, 0.99, 0.98, 0.97, 0.99, 0.85])
    accuracy_on_junk = np.array([0.4, 0.42, 0.35, 0.4, 0.3, 0.2])
    is_good = rng.random((40_000, 1)) < 0.8
    reject_votes = rng.random((40_000, 6)) < np.where(
        is_good, 1 - accuracy_on_good, accuracy_on_junk
    )
    values = np.where(rng.random(reject_votes.shape) < 0.1, 1, 2 * reject_votes)
    values_df = create_literal_df(
        spark, values.tolist(), ", ".join(f"{name} int" for name in rule_names)
    )
    metrics_df = values_df.select(
        F.struct("*", F.lit(1).alias("n_words")).alias("measures")
    )
    model = fit_label_model(
        metrics_df,
        [QualityRule(name, name, good=(0, 0), tolerated=(0, 1)) for name in rule_names],
    )
    assert model.good_share == pytest.approx(0.8, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.accuracy_on_junk == pytest.approx(accuracy_on_junk, abs=0.04)


def test_drops_corrupted_documents_but_keeps_those_failing_only_an_unreliable_rule(
    spark,
):
    clean = [generate_text(seed, 150) for seed in range(300)]
    unpunctuated = [generate_text(seed, 150).replace(".", "") for seed in range(40)]
    # Deliberately corrupted texts.
    corrupted = [
        corrupt(generate_text(seed, 150))
        for seed in range(15)
        for corrupt in (shouted, decorated)
    ]
    docs_df = create_documents_df(
        spark,
        [
            *enumerate(clean + unpunctuated + corrupted),
            (None, clean[0]),
            (0, clean[0]),
            (999, None),
        ],
    )
    scored_rows = collect_dicts(score_quality(docs_df))
    assert {
        row["objections"] for row in scored_rows if row["doc_id"] in range(300, 340)
    } == {"sentences"}
    assert sorted(row["doc_id"] for row in scored_rows if not row["kept"]) == [
        *range(340, 370),
        999,
    ]
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_tuples(filtered_df, "doc_id") == [
        (None,),
        (0,),
        *((doc_id,) for doc_id in range(340)),
    ]


def shouted(text):
    return text.upper().replace(" ", "!! ")


def decorated(text):
    return text.replace(" ", "### ")


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(score_quality(create_documents_df(spark, []))) == []
