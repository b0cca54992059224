"""Encode text to SentencePiece ids and decode it back, matching the output of the SentencePiece library."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.batches import (
    MemoizedFunction,
    TokenizedTexts,
    to_list_array,
    map_texts,
    prefix_sums,
    split_between,
    to_numpy,
)
from feira.llm.corpus import read_table, tokenizer_file
from feira.llm.piece_model import PieceType, Piece, read_piece_model
from feira.llm.transducer import SPACE_MARKER, Transducer

# Decoded text of the unknown piece.
UNKNOWN_TEXT = " ⁇ "


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token ids of each row in the ``documents`` table, and whether they decode to the original text."""
    codec = PieceCodec(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    encoded = encode_texts(read_table(spark, data_dir, "documents"), codec)
    return encoded.select("doc_id", "ids", "n_tokens", "n_byte_tokens", "round_trip")


def encode_texts(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add the token ``ids`` of the full ``text`` to each row of ``docs``, without a shuffle.

    Also adds ``n_tokens``, ``n_byte_tokens`` (byte fallback tokens) and ``round_trip``, which is false when
    normalisation is lossy, such as when the text contains a space marker. Existing columns with these four names are
    overwritten. Null text is treated as empty and has no tokens. Only ``text`` is read, so null document ids and
    duplicate rows have no effect.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        byte_token_counts = np.diff(
            prefix_sums(codec.kinds[to_numpy(ids.values)] == PieceType.BYTE)[
                to_numpy(ids.offsets)
            ]
        )
        results = [
            ids,
            ids.value_lengths().cast(pa.int64()),
            byte_token_counts,
            pc.equal(codec.decode(ids), texts),
        ]
        return pa.StructArray.from_arrays(results, list(output_types))

    output_types = {
        "ids": "array<int>",
        "n_tokens": "bigint",
        "n_byte_tokens": "bigint",
        "round_trip": "boolean",
    }
    encoded = map_texts(
        encode_batch,
        ", ".join(f"{name} {data_type}" for name, data_type in output_types.items()),
        "text",
    )
    return docs.withColumns({name: encoded[name] for name in output_types})


def decode_ids(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, overwriting any existing one.

    An empty or null list decodes to an empty string. Control pieces are skipped, null or out-of-range ids decode as
    the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    return encoded.withColumn(
        "text", F.arrow_udf(lambda ids: codec.decode(ids), "string")("ids")
    )


def piece_frequencies(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return each ``piece_id`` with its ``piece`` text and total count in ``ids``, or 0 if it never occurs."""
    counts = (
        encoded.select(F.explode("ids").alias("piece_id")).groupBy("piece_id").count()
    )
    vocabulary = pa.table(
        {"piece_id": np.arange(len(codec.texts), dtype=np.int32), "piece": codec.texts}
    )
    return (
        encoded.sparkSession.createDataFrame(vocabulary)
        .join(counts, "piece_id", "left")
        .fillna(0, ["count"])
    )


class PieceCodec:
    """SentencePiece encoder and decoder. The model is compiled once on construction and shipped to the executors."""

    def __init__(self, path: str):
        model = read_piece_model(path)
        self.texts = pa.array([piece.text for piece in model.pieces])
        self.kinds = np.array([piece.kind for piece in model.pieces], np.int8)
        self._adds_prefix = model.adds_prefix
        self._squeezes_spaces = model.squeezes_spaces
        transducer = Transducer(model)
        self._separable = transducer.separable
        self._shortest_paths = MemoizedFunction(transducer.shortest_paths)
        # Store each piece's bytes twice: the regular form, then the start-of-text form without the normaliser's space.
        strip_leading_space = model.adds_prefix or model.squeezes_spaces
        surfaces = (
            _piece_to_bytes(piece, is_first and strip_leading_space)
            for is_first in (False, True)
            for piece in model.pieces
        )
        self._surfaces = pa.array(surfaces, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to ids, splitting at boundaries no piece can span so repeated words are encoded only once."""
        if self._squeezes_spaces:
            texts = pc.utf8_rtrim(
                pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                f" {SPACE_MARKER}",
            )
        if self._adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        segments = split_between(texts, self._separable)
        return segments.expand(self._shortest_paths(segments.vocabulary))

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode ids to text. Each id has exactly one arc in the inverse transducer, so this is a table lookup."""
        ids = to_numpy(encoded.flatten().fill_null(-1))
        ids = np.where(
            (ids >= 0) & (ids < len(self.kinds)),
            ids,
            int(np.argmax(self.kinds == PieceType.UNKNOWN)),
        )
        pieces = TokenizedTexts(
            self._surfaces,
            ids,
            prefix_sums(to_numpy(encoded.value_lengths().fill_null(0))),
        )
        if (is_control := self.kinds[ids] == PieceType.CONTROL).any():
            pieces = pieces.where(~is_control)
        pieces.ids[pieces.bounds[:-1][pieces.counts > 0]] += len(self.kinds)
        texts = pc.binary_join(
            to_list_array(pieces.bounds, self._surfaces.take(pieces.ids)), b""
        )
        return pa.array(map(_decode_utf8, texts.to_pylist()), pa.string())


def _piece_to_bytes(piece: Piece, strip_leading_space: bool) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes.fromhex(piece.text[3:-1])
    if piece.kind == PieceType.UNKNOWN:
        return UNKNOWN_TEXT.encode()
    return (
        (piece.text.removeprefix(SPACE_MARKER) if strip_leading_space else piece.text)
        .replace(SPACE_MARKER, " ")
        .encode()
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
