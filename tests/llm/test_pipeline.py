"""Corpus pipeline tests. All documents, including the low-quality and toxic ones, are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feira.sources.scratch import create_literal_df, materialize
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import collect_dicts, collect_tuples


def write_corpus(spark, output_dir, rows, labels):
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture
def corpus(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(100)]
    rows += [
        (doc_id, f"{generate_text(doc_id, 200)} nitwit") for doc_id in range(100, 120)
    ]
    rows += [
        (200, None),
        (201, "too short"),
        (202, generate_text(202, 200).upper().replace(" ", "!! ")),
    ]
    rows += [
        (300, f"{generate_text(300, 200)} n1tw1t"),
        (400, generate_text(1, 200)),
        (401, f"{generate_text(2, 200)}!\n{generate_text(401, 20_000)}"),
    ]
    rows += [
        (500, f"{generate_text(3, 200)} and some more"),
        (4, generate_text(4, 200)),
        (None, generate_text(600, 200)),
    ]
    rows += [(501, generate_text(5, 200).replace(". ", ".\n", 3))]
    return write_corpus(
        spark, tmp_path, rows, [(doc_id, int(doc_id >= 100)) for doc_id in range(120)]
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in {*collect_tuples(input_df, "doc_id")}
                - {*collect_tuples(docs_df, "doc_id")}
            }
        )
    assert dropped_ids == [{200, 201, 202}, {*range(100, 120), 300}, {400, 500}, {501}]
    assert collect_tuples(docs_df.where("doc_id = 401"), "text", "n_chars") == [
        (generate_text(401, 20_000), len(generate_text(401, 20_000)))
    ]

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus)
    assert collect_tuples(pieces_df.where("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in (None, *range(100), 401)
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        collect_dicts(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])))
        == []
    )
