"""Reads the vocabulary from a SentencePiece model file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

# Field numbers from the published SentencePiece protobuf schema, one line per message type.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_TRIMS_SPACES = 4

SPACE_MARK = "▁"


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Algorithm(IntEnum):
    UNIGRAM = 1
    BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """Pieces, scores and kinds indexed by id. Pieces use plain spaces instead of the space marker."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    adds_prefix: bool


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value |= (data[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | data[pos] << shift, pos + 1


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integer or bytes values, keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _last_field_value(fields: dict[int, list], field_number: int, default):
    return fields.get(field_number, [default])[-1]


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a lossless BPE or unigram model from the driver's local filesystem.

    A lossless model uses byte fallback and neither normalises characters nor trims whitespace.
    Raises ValueError for other models, and for those with user-defined or unused pieces.
    """
    model = _fields(Path(path).read_bytes())
    trainer, normaliser = (
        _fields(b"".join(model[field])) for field in (_TRAINER, _NORMALISER)
    )
    entries = [_fields(entry) for entry in model[_PIECES]]
    kinds = tuple(
        _last_field_value(entry, _KIND, PieceKind.NORMAL.value) for entry in entries
    )
    if (
        kinds.count(PieceKind.BYTE) != 256
        or {PieceKind.USER_DEFINED, PieceKind.UNUSED} & set(kinds)
        or _last_field_value(trainer, _SPACE_AS_SUFFIX, False)
        or _last_field_value(normaliser, _CHARACTER_MAP, b"")
        or _last_field_value(normaliser, _TRIMS_SPACES, True)
    ):
        raise ValueError(
            f"{path} isn't a lossless SentencePiece model of plain pieces."
        )
    return PieceModel(
        pieces=tuple(
            entry[_TEXT][-1].decode().replace(SPACE_MARK, " ") for entry in entries
        ),
        scores=tuple(
            struct.unpack("<f", _last_field_value(entry, _SCORE, bytes(4)))[0]
            for entry in entries
        ),
        kinds=kinds,
        algorithm=Algorithm(
            _last_field_value(trainer, _ALGORITHM, Algorithm.UNIGRAM)
        ).value,
        adds_prefix=bool(_last_field_value(normaliser, _ADDS_PREFIX, True)),
    )
