"""Read the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from enum import IntEnum
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

# Protobuf field numbers for the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages, in that order.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5

_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


class PieceModel(NamedTuple):
    """Pieces indexed by id, the score type (BPE merge ranks or unigram log probabilities) and normaliser settings."""

    pieces: list[Piece]
    merges_pairs: bool
    adds_prefix: bool
    squeezes_spaces: bool


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE or unigram model with byte fallback. Raise ValueError for features the transducer does not support."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer_spec, normaliser_spec = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALISER)
    )
    entries = (
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    )
    pieces = [
        Piece(
            entry[_TEXT].decode(),
            *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
            PieceType(entry.get(_KIND, 1)),
        )
        for entry in entries
    ]
    unsupported = {
        "an algorithm other than BPE or unigram": trainer_spec.get(_ALGORITHM, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "no byte fallback": not trainer_spec.get(_BYTE_FALLBACK),
        "spaces that are not marked before words": trainer_spec.get(_SPACE_AS_SUFFIX)
        or not normaliser_spec.get(_MARK_SPACES, 1),
        "a character map in its normaliser": normaliser_spec.get(_CHARACTER_MAP),
        "user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} has {' and '.join(reasons)}")
    adds_prefix, collapses_spaces = (
        bool(normaliser_spec.get(setting, 1))
        for setting in (_ADD_PREFIX, _SQUEEZE_SPACES)
    )
    return PieceModel(
        pieces, trainer_spec.get(_ALGORITHM) == _BPE, adds_prefix, collapses_spaces
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        yield field_number, (
            _read_varint(stream)
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
        )


def _read_varint(stream: BytesIO) -> int:
    continuation_bit, low_bits = divmod(ord(stream.read(1)), 128)
    return low_bits + 128 * _read_varint(stream) if continuation_bit else low_bits
