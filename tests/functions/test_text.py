"""Tests for text cleaning, trigrams, stemming and JSON containment. All inputs, valid or malformed, are synthetic."""

import uuid

import pytest
from pyspark.sql import functions as F

from feira.functions import text
from feira.functions.json_match import contains, has_keys, parse_json_variant
from feira.functions.stemming import stem
from feira.functions.trigrams import trigram_similarity, trigrams
from tests.support import evaluate


def test_truncate_text_counts_characters_and_preserves_whitespace(spark):
    assert [
        evaluate(spark, text.truncate_text("s", 2), s=value)
        for value in ("📦é!", " ", "")
    ] == ["📦é", " ", None]


def test_hex_keys_are_normalized_to_32_lowercase_characters(spark):
    assert evaluate(spark, text.normalize_hex_key("s"), s="AB-cd") == "abcd" + "0" * 28
    assert evaluate(spark, text.normalize_hex_key("s"), s="f" * 40) == "f" * 32


def test_stable_uuids_are_valid_and_differ_by_entity_type(spark):
    keys = evaluate(
        spark,
        F.array(text.stable_uuid("order", "s"), text.stable_uuid("seller", "s")),
        s="1",
    )
    assert keys[0] != keys[1]
    assert [(str(uuid.UUID(key)), uuid.UUID(key).version) for key in keys] == [
        (key, 8) for key in keys
    ]


def test_tokenization_splits_on_underscores_lowercases_and_strips_accents(spark):
    assert evaluate(spark, text.unaccented_words("s"), s="PÉSSIMO_serviço, 2x📦") == [
        "pessimo",
        "servico",
        "2x",
    ]


def test_words_are_padded_before_trigram_extraction(spark):
    assert set(evaluate(spark, trigrams("s"), s="Cat_a")) == {
        "  c",
        " ca",
        "cat",
        "at ",
        "  a",
        " a ",
    }


@pytest.mark.parametrize(
    ("one", "other", "expected"),
    [
        ("word", "two words", 4 / 11),
        ("Sao-Paulo", "paulo sao!", 1.0),
        ("são", "sao", 1 / 7),
        ("--", "--", 0.0),
    ],
)
def test_trigram_similarity(spark, one, other, expected):
    assert evaluate(spark, trigram_similarity("a", "b"), a=one, b=other) == expected


@pytest.mark.parametrize(
    ("family", "expected"),
    [
        ("entrega entregas entregue entregaram entregando", "entreg"),
        ("atraso atrasos atrasou atrasadas", "atras"),
        ("rapido rapidas rapidamente", "rap"),
        ("produto produtos", "produt"),
    ],
)
def test_inflections_share_a_stem(spark, family, expected):
    assert set(evaluate(spark, F.transform(F.split("s", " "), stem), s=family)) == {
        expected
    }


@pytest.mark.parametrize(
    ("document", "pattern", "expected"),
    [
        ('{"a": 12.0, "b": 1}', {"a": 12}, True),
        ('{"a": 1.2e1}', {"a": 12}, True),
        ('{"a": 1, "a": 12}', {"a": 12}, True),
        ('{"a": "12"}', {"a": 12}, False),
        ('{"a": 1}', {"a": True}, False),
        ('{"a": null}', {"a": None}, True),
        ("{}", {"a": None}, False),
        ('{"\\u0061": ["y", "z", "x"]}', {"a": ["x", "y"]}, True),
        ('{"a": "x"}', {"a": ["x"]}, False),
        ('{"a": [{"b": 1, "c": 2}]}', {"a": [{"b": 1}]}, True),
        ('{"A": 12}', {"a": 12}, False),
        ('[{"a": 12}]', {"a": 12}, False),
        ('{"a": 12} trailing', {"a": 12}, False),
    ],
)
def test_json_containment_compares_parsed_values(spark, document, pattern, expected):
    assert (
        evaluate(spark, contains(parse_json_variant("s"), pattern), s=document)
        is expected
    )


def test_has_keys_is_true_only_for_non_empty_objects(spark):
    actual = [
        evaluate(spark, has_keys(parse_json_variant("s")), s=value)
        for value in ('{"a": 1}', "{ }", "[1]", "{", "")
    ]
    assert actual == [True, False, False, False, False]
