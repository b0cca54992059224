import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feira.llm.corpus import tokenizer_file
from feira.llm.piece_encoding import (
    PieceCodec,
    decode_ids,
    encode_texts,
    piece_frequencies,
)
from feira.llm.piece_model import PieceType
from feira.sources.scratch import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import sample_dir, collect_tuples

MODEL = tokenizer_file("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(MODEL)


def write_unigram_model(path, scores, byte_fallback=True):
    """Write a unigram model with synthetic pieces and the default normalizer, which collapses repeated spaces."""
    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
    ]
    pieces += [(f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256)]
    pieces += [(text, score, PieceType.NORMAL) for text, score in scores.items()]

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    path.write_bytes(
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, bytes([0x98, 0x02, byte_fallback]))
    )
    return str(path)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(" ▁\n\rtheinaé.=-1日😀", max_size=90) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_shortest_path_segmentation_matches_sentencepiece(codec, texts):
    assert codec.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts, num_threads=1)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705),
        min_size=1,
        max_size=8,
    )
)
def test_decoding_matches_sentencepiece(codec, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids)
    ]


def test_documents_round_trip(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_sample_rows(sample_dir("sf0.01"), "documents")),
    ]
    texts += [
        generate_text(1, 100_000),
        generate_text(2, 300).replace(" ", "").replace(".", ""),
        "a" * 50_001,
        f"{' ' * 333}x",
        "=" * 99,
    ]
    rows = [(None, "no id"), (0, None), *enumerate(texts)]
    encoded_df = encode_texts(create_documents_df(spark, rows), codec)
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""), "▁" not in (text or ""))
        for doc_id, text in rows
    ]
    assert collect_tuples(encoded_df, "doc_id", "ids", "round_trip") == expected
    decoded_df = decode_ids(encoded_df, codec)
    assert collect_tuples(decoded_df, "doc_id", "text") == [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows
    ]


def test_decodes_null_empty_control_and_out_of_range_ids(spark, codec):
    ids_df = create_literal_df(
        spark,
        enumerate([None, [], [1, 2], [None], [-1, 32_000]]),
        "number int, ids array<int>",
    )
    assert [
        text for _, text in collect_tuples(decode_ids(ids_df, codec), "number", "text")
    ] == ["", "", "", " ⁇ ", " ⁇  ⁇ "]


def test_token_counts_and_piece_frequencies(spark, codec):
    encoded_df = encode_texts(
        create_documents_df(spark, [(1, "the the\n"), (2, "the")]), codec
    )
    assert collect_tuples(encoded_df, "n_tokens", "n_byte_tokens") == [(1, 0), (3, 1)]
    assert collect_tuples(
        piece_frequencies(encoded_df, codec).where("count > 0"), "piece", "count"
    ) == [("<0x0A>", 1), ("▁the", 3)]


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        collect_tuples(
            decode_ids(encode_texts(create_documents_df(spark, []), codec), codec),
            "text",
        )
        == []
    )


def test_unigram_model_selects_most_likely_segmentation(tmp_path):
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3.25,
        "c": -3.5,
        "ab": -4.125,
        "bc": -3.0625,
        "▁a": -2.5,
        "▁ab": -9,
        "cab": -5,
    }
    path = write_unigram_model(tmp_path / "unigram.model", scores)
    reference = SentencePieceProcessor(model_file=path)
    codec = PieceCodec(path)
    texts = ["abc", "  ab   cab é ", "", "   ", "abcab" * 40]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [" ".join(text.split()) for text in texts]


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceCodec(
            write_unigram_model(
                tmp_path / "plain.model", {"▁": -1}, byte_fallback=False
            )
        )
