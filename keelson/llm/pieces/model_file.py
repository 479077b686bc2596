"""Parse the vocabulary and settings of a SentencePiece `.model` file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

# The whitespace marker used inside pieces.
SPACE = "▁"

# Enum values and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_ADD_DUMMY_PREFIX = 3


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary, indexed by piece id. Scores are log probabilities (unigram) or merge priorities (BPE)."""

    serialized: bytes
    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    is_bpe: bool
    adds_space: bool

    @property
    def unknown(self) -> int:
        return int(np.flatnonzero(self.kinds == UNKNOWN)[0])

    def text_pieces(self) -> dict[str, int]:
        """Map the text of each `NORMAL` piece to its id."""
        return {
            self.pieces[piece]: piece
            for piece in np.flatnonzero(self.kinds == NORMAL).tolist()
        }

    def byte_pieces(self) -> dict[int, int]:
        """Map each byte value to its piece id. Empty unless the model uses byte fallback for unknown characters."""
        return {
            int(self.pieces[piece][1:-1], 16): piece
            for piece in np.flatnonzero(self.kinds == BYTE).tolist()
        }


def read_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model from a local file on the driver."""
    serialized = Path(path).read_bytes()
    fields = list(_fields(serialized))
    pieces = [
        dict(_fields(value)) for field_number, value in fields if field_number == _PIECE
    ]
    trainer_spec = dict(
        _fields(
            b"".join(
                value for field_number, value in fields if field_number == _TRAINER
            )
        )
    )
    normalizer_spec = dict(
        _fields(
            b"".join(
                value for field_number, value in fields if field_number == _NORMALIZER
            )
        )
    )
    kinds = np.array([piece.get(_PIECE_KIND, NORMAL) for piece in pieces])
    model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
        raise ValueError(
            f"{path} is not a unigram or BPE model that marks the starts of words"
        )
    if not np.isin(kinds, (NORMAL, UNKNOWN, CONTROL, BYTE)).all():
        raise ValueError(
            f"{path} has user-defined or unused pieces, which are not supported"
        )
    return PieceModel(
        serialized,
        pieces=[piece[_PIECE_TEXT].decode() for piece in pieces],
        scores=np.array(
            [
                struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ]
        ),
        kinds=kinds,
        is_bpe=model_type == _BPE,
        adds_space=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while message[end] & 0x80:
        end += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset : end + 1])),
        end + 1,
    )
