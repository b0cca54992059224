"""Toxicity filter tests. The insults and their obfuscated variants are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from feira.llm.deobfuscation import Deobfuscator, deobfuscate_text
from feira.llm.toxicity import (
    document_toxicity,
    drop_toxic_documents,
    fit_toxicity,
    score_toxicity,
)
from feira.sources.scratch import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_dicts, sample_dir, collect_tuples

INSULTS = ["nitwit", "blockhead", "buffoon", "imbecile", "dümmling"]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def create_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a toxicity model. Held-out rows are all labeled toxic and contain a canary word to detect leakage."""
    rng = random.Random(0)
    rows = []
    labels = [(None, 1), (1, None)]
    for doc_id in range(400):
        injected_words = (
            ["canary"]
            if is_held_out(doc_id)
            else rng.sample(INSULTS, rng.choice([0, 0, 0, 1, 2]))
        )
        rows.append(
            (
                doc_id,
                " ".join([generate_text(doc_id, 40), "a good book", *injected_words]),
            )
        )
        labels.append((doc_id, int(bool(injected_words))))
    return fit_toxicity(
        create_documents_df(spark, [*rows, (400, None)]),
        create_labels_df(spark, [*labels, labels[5], (400, 0)]),
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("N1tw!t", "nitwit"),
        ("8l0ckh3@d.", "blockhead"),
        ("1mbec11e", "imbecile"),
        ("nit-wit, b.l.o.c.k.h.e.a.d", "nitwit blockhead"),
        ("the n i t w i t.", "the nitwit"),
        ("a d ü m m l i n g", "a dümmling"),
        ("buuuuffoooooon!!!", "buffoon"),
        ("b 1 0 c k h 3 e e e a d", "blockhead"),
        ("“nitwit”", "nitwit"),
        ("A good book!", "a good book"),
        ("in 1100,\nof (the) 3.14 ### ...", "in 1100 of the 3 14"),
        ("", ""),
    ],
)
def test_deobfuscates_text_and_preserves_plain_words(model, written, meant):
    assert Deobfuscator(model.character_model)(
        pa.array(["x y", written, "z"])
    ).to_pylist() == ["x y", meant, "z"]


def test_model_learns_only_insults_as_features(model):
    assert all(
        any(insult.startswith(feature.rstrip("-")) for insult in INSULTS)
        for feature in model.cues
    )


def test_scores_edge_case_and_obfuscated_texts(spark, model):
    non_toxic = [
        *EDGE_CASE_TEXTS,
        "canary",
        generate_text(1, 100_000),
        "a1" * 50_000,
        "x " * 50_000,
    ]
    toxic = ["you n 1 t w 1 t", f"{generate_text(1, 100_000)} bl0ckhead"]
    docs_df = create_documents_df(
        spark, [*enumerate(non_toxic + toxic), (None, "nitwit"), (0, None)]
    )
    scored_rows = collect_dicts(score_toxicity(docs_df, model))
    assert all(
        0 < row["score"] < 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored_rows
    )
    assert all(
        row["held_out"] == (row["doc_id"] is not None and is_held_out(row["doc_id"]))
        for row in scored_rows
    )
    assert {row["doc_id"] for row in scored_rows if row["predicted"]} == {
        None,
        len(non_toxic),
        len(non_toxic) + 1,
    }
    assert drop_toxic_documents(docs_df, model).count() == len(non_toxic) + 1
    assert collect_tuples(
        docs_df.where("doc_id = 0").select(
            deobfuscate_text("text", model.character_model)
        )
    ) == [("",), ("",)]


def test_held_out_accuracy(spark):
    data_dir = sample_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    scored_rows = collect_dicts(document_toxicity(spark, data_dir).where("held_out"))
    assert (
        np.mean(
            [row["predicted"] for row in scored_rows if labels.get(row["doc_id"]) == 1]
        )
        > 0.9
    )
    assert (
        np.mean(
            [row["predicted"] for row in scored_rows if labels.get(row["doc_id"]) == 0]
        )
        < 0.02
    )


def test_model_fit_on_empty_data_predicts_non_toxic(spark):
    empty_model = fit_toxicity(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert (
        collect_tuples(score_toxicity(create_documents_df(spark, []), empty_model))
        == []
    )
    assert collect_tuples(
        score_toxicity(create_documents_df(spark, [(1, "n1twit")]), empty_model),
        "predicted",
    ) == [(0,)]
