import pytest

from feira.llm import licenses
from feira.llm.license_templates import LicenseTemplate
from feira.llm.licenses import license_spans, scan_licenses
from feira.llm.licenses_sql import PHRASE_OCCURRENCES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    run_sql_on_dataframes,
)
from tests.support import assert_same_rows, collect_tuples

# A synthetic 24-word license.
LICENSE_TEXT = (
    "anyone who finds this pamphlet may copy lend or recite its verses provided that the printer is thanked "
    "aloud before supper on market days"
)


def test_phrase_occurrences_match_sql(spark, small_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_sample_rows(small_dir, "documents")),
    ]
    texts += [
        "cc",
        "CC_BY",
        "cc cc by by cc-by",
        "écc by",
        "all rights",
        "General\nPUBLIC (License)",
        "cc by " * 500,
    ]
    texts += [f"{generate_text(1, 50_000)} all rights reserved"]
    docs = create_documents_df(spark, enumerate(texts))
    expected = run_sql_on_dataframes(
        PHRASE_OCCURRENCES, documents=docs.select("doc_id", "text")
    )
    assert_same_rows(scan_licenses(docs).drop("labels", "score"), expected)


@pytest.mark.parametrize("most_broadcast", [1000, 0])
def test_matches_edited_licenses_across_adjacent_diagonals(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_GRAMS", most_broadcast)
    words = LICENSE_TEXT.split()
    texts = [
        f"one two {LICENSE_TEXT.upper()}, {LICENSE_TEXT}",
        LICENSE_TEXT.replace("may copy", "may of course copy").replace(
            "thanked aloud", "thanked"
        ),
        LICENSE_TEXT.replace("verses", "poems"),
        LICENSE_TEXT.replace("printer", "baker"),
        " ".join(words[:12]),
        " ".join(words[12:] + words[:12]),
    ]
    spans = license_spans(
        create_documents_df(spark, enumerate(texts)),
        [LicenseTemplate("grant", LICENSE_TEXT, required=("printer",))],
    )
    assert collect_tuples(spans.drop("label")) == [
        (0, 2, 26, 1.0),
        (0, 26, 50, 1.0),
        (1, 0, 25, 23 / 25),
        (2, 0, 24, 23 / 24),
    ]


def test_assigns_license_labels_per_row(spark):
    mit_text = (
        "Permission is hereby granted, free of charge, to any person or firm obtaining a copy of this software and "
        "associated documentation (the Software), to deal in the Software without restriction"
    )
    rows = [
        (None, "Under CC BY-NC 4.0."),
        (1, f"All rights reserved. {mit_text}"),
        (2, mit_text),
        (3, None),
        (3, None),
        (3, "cc by"),
    ]
    assert collect_tuples(
        scan_licenses(create_documents_df(spark, rows)),
        "doc_id",
        "n_base",
        "base_labels",
        "labels",
        "score",
    ) == [
        (None, 1, "cc-by", "cc-by,cc-by-nc", 1.0),
        (1, 1, "reserved", "mit,reserved", 1.0),
        (2, 0, "", "mit", 28 / 30),
        *[(3, 0, "", "", 0.0)] * 2,
        (3, 1, "cc-by", "cc-by", 1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(scan_licenses(create_documents_df(spark, []))) == []


def test_single_gap_length_is_limited_only_by_score_threshold(spark):
    words = LICENSE_TEXT.split()
    texts = [
        " ".join(words[:12] + ["extra"] * num_inserted + words[12:])
        for num_inserted in (5, 8, 9)
    ]
    texts += [" ".join(words[:9] + words[9 + num_deleted :]) for num_deleted in (6, 7)]
    spans = license_spans(
        create_documents_df(spark, enumerate(texts)),
        [LicenseTemplate("grant", LICENSE_TEXT)],
    )
    assert collect_tuples(spans.drop("label")) == [
        (0, 0, 29, 24 / 29),
        (1, 0, 32, 0.75),
        (3, 0, 18, 0.75),
    ]


def test_spurious_hits_in_band_do_not_mask_matches(spark):
    words = LICENSE_TEXT.split()
    noisy_text = " ".join(words[:3] + ["extra"] * 10 + words[5:])
    spans = license_spans(
        create_documents_df(spark, [(0, noisy_text)]),
        [LicenseTemplate("grant", LICENSE_TEXT)],
    )
    assert collect_tuples(spans.drop("label")) == [(0, 13, 32, 19 / 24)]
    repetitive_text = " ".join(
        words[:8] + words[:3] + words[11:16] + words[:3] + words[19:]
    )
    spans = license_spans(
        create_documents_df(spark, [(0, f"{repetitive_text} {repetitive_text}")]),
        [LicenseTemplate("refrain", repetitive_text)],
    )
    assert collect_tuples(spans.drop("label")) == [(0, 0, 24, 1.0), (0, 24, 48, 1.0)]
