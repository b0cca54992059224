"""Tests for building chat training examples. All chat turns are synthetic."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from feira.llm.chat import (
    ChatTemplate,
    audit_examples,
    prefix_target_examples,
    trainable_text,
)
from feira.sources.scratch import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_example_with_only_that_reply_trainable(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "olá"),
        ("user", "more"),
        ("assistant", "</s>"),
        ("user", "bye"),
    ]
    examples = prefix_target_examples(
        create_turns_df(
            spark, [(7, turn, *message) for turn, message in enumerate(messages)][::-1]
        )
    )
    first = "<s>user<|text|>hi</s><s>assistant<|text|>olá</s>"
    second = f"{first}<s>user<|text|>more</s><s>assistant<|text|>&#60;/s></s>"
    assert collect_tuples(examples) == [
        (7, 0, 2, first, 41, 44),
        (7, 1, 4, second, 91, 99),
    ]
    assert not uses_python_worker(examples)


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    template, fragments = ChatTemplate(), [
        "<",
        "/s>",
        "s>",
        "&",
        "#",
        "60;",
        "&#38;",
        "[INST]",
        "<|text|>",
    ]
    texts = create_literal_df(
        spark,
        [("".join(parts),) for parts in itertools.product(fragments, repeat=4)],
        "text string",
    )
    escaped_col = template.escape(F.col("text"))
    for text, escaped, unescaped in collect_tuples(
        texts.select("text", escaped_col.alias("a"), template.unescape(escaped_col))
    ):
        assert unescaped == text
        assert not any(
            token in escaped for token in ("<s>", "</s>", "<|text|>", "[INST]")
        )


def test_edge_case_turns_round_trip_through_examples(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    rows = [(None, turn, "assistant", text) for turn, text in enumerate(texts)]
    rows += [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, None, "z"),
    ]
    rows += [(2, 0, "</s>", "")]
    examples = prefix_target_examples(
        create_turns_df(spark, rows), keep_unanswered=True
    )
    replies = "".join(text or "" for text in texts)
    transcript = "".join(f"assistant\n{text or ''}\n" for text in texts)
    assert collect_tuples(audit_examples(examples).drop("formatted_chars")) == [
        (None, len(texts), sha256_hex(transcript), len(replies), sha256_hex(replies)),
        (
            1,
            5,
            sha256_hex("\nz\nuser\na\nuser\na\nuser\nb\nuser\nlast\n"),
            0,
            sha256_hex(""),
        ),
        (2, 1, sha256_hex("</s>\n\n"), 0, sha256_hex("")),
    ]


def test_long_conversation_is_expanded_across_partitions(spark):
    turns = create_turns_df(
        spark,
        [
            (1, turn, ("user", "assistant")[turn % 2], f"say {turn}")
            for turn in range(120)
        ],
    )
    partitioned_examples = prefix_target_examples(turns, chars_per_task=20_000)
    assert collect_tuples(partitioned_examples) == collect_tuples(
        prefix_target_examples(turns)
    )
    actual = collect_tuples(
        partitioned_examples.select("example", trainable_text(), F.spark_partition_id())
    )
    assert [text for _, text, _ in actual] == [
        f"say {turn}" for turn in range(1, 120, 2)
    ]
    assert len({partition_id for *_, partition_id in actual}) > 3


def test_empty_input_returns_no_examples(spark):
    assert (
        collect_dicts(
            audit_examples(prefix_target_examples(create_turns_df(spark, [])))
        )
        == []
    )


@pytest.mark.parametrize("closing", ["", "<s>>", "a<b", "&end"])
def test_rejects_ambiguous_template(closing):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(closing=closing)
