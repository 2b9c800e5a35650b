"""Parse SentencePiece model files, which are serialised protocol buffers."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

# Represents a space within a piece.
SPACE_MARK = "▁"

# Protobuf field numbers of ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5

_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """The type of a piece. Values match the enum in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float = 0.0
    kind: PieceType = PieceType.NORMAL


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary whose scores are log probabilities or, if `is_bpe`, merge priorities."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    add_prefix: bool = True
    squeeze_spaces: bool = True
    character_map: bytes = b""
    unknown_surface: str = " ⁇ "


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
        if data[pos - 1] < 0x80:
            return value, pos


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(data):
        tag, pos = _read_varint(data, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(data, pos)
        else:
            size, pos = (
                _read_varint(data, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = data[pos : pos + size], pos + size
        yield tag >> 3, value


def _parse_piece(data: bytes) -> Piece:
    fields = dict(_fields(data))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def parse_model(data: bytes) -> PieceModel:
    """Parse the contents of a `.model` file. Raise ValueError if it uses unsupported features."""
    fields = list(_fields(data))
    pieces = tuple(
        _parse_piece(value) for field_number, value in fields if field_number == _PIECE
    )
    trainer, normaliser = (
        dict(_fields(dict(fields).get(n, b""))) for n in (_TRAINER, _NORMALISER)
    )
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and BPE models are supported")
    if trainer.get(_SPACE_AS_SUFFIX) or not normaliser.get(_MARK_SPACES, True):
        raise ValueError(
            "only models that mark a space at the start of a piece are supported"
        )
    if any(piece.kind == PieceType.UNUSED for piece in pieces):
        raise ValueError("unused pieces are not supported")
    if any(
        piece.kind == PieceType.USER_DEFINED and " " in piece.text for piece in pieces
    ):
        raise ValueError("user-defined pieces with an unmarked space are not supported")
    return PieceModel(
        pieces,
        is_bpe=model_type == _BPE,
        add_prefix=bool(normaliser.get(_ADD_PREFIX, True)),
        squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        character_map=normaliser.get(_CHARACTER_MAP, b""),
        unknown_surface=trainer.get(
            _UNKNOWN_SURFACE, PieceModel.unknown_surface.encode()
        ).decode(),
    )
