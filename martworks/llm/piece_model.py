"""Read the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Enum values and field numbers of the model file's protobuf messages.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE, WHITESPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4

# The character that represents a space in the model file's pieces.
SPACE_MARK = "\u2581"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id, with spaces unescaped, and its normalization settings."""

    texts: list[str]
    scores: list[float]
    types: list[int]
    is_bpe: bool = False
    adds_space: bool = True
    # The serialized model, if its normalization rules modify text before tokenization.
    normalizer: bytes | None = None

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model, raising ``ValueError`` if it is unsupported."""
        data = Path(path).read_bytes()
        pieces = []
        specs = {TRAINER_SPEC: {}, NORMALIZER_SPEC: {}}
        for field_number, value in _iter_protobuf_fields(data):
            if field_number == PIECES:
                pieces.append(dict(_iter_protobuf_fields(value)))
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        trainer = specs[TRAINER_SPEC]
        normalizer = specs[NORMALIZER_SPEC]

        types = [piece.get(PIECE_TYPE, NORMAL) for piece in pieces]
        model_type = trainer.get(MODEL_TYPE, UNIGRAM)
        if model_type not in (UNIGRAM, BPE) or trainer.get(WHITESPACE_AS_SUFFIX):
            raise ValueError(
                f"{path} is not a unigram or BPE model with leading spaces"
            )
        if model_type == BPE and UNUSED in types:
            raise ValueError(f"{path} merges through unused pieces")
        needs_normalizer = normalizer.get(CHARACTER_MAP) or normalizer.get(
            REMOVE_EXTRA_WHITESPACES, True
        )
        return cls(
            texts=[
                piece[PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
            ],
            scores=[
                struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ],
            types=types,
            is_bpe=model_type == BPE,
            adds_space=bool(normalizer.get(ADD_DUMMY_PREFIX, True)),
            normalizer=data if needs_normalizer else None,
        )

    def ids_of_type(self, piece_type: int) -> dict[str, int]:
        """Return a text-to-id mapping for the pieces of the given type."""
        return {
            text: piece_id
            for piece_id, text in enumerate(self.texts)
            if self.types[piece_id] == piece_type
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = io.BytesIO(message)
    fixed_sizes = {1: 8, 5: 4}
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        value = fixed_sizes.get(wire_type) or _read_varint(stream)
        yield field_number, stream.read(value) if wire_type else value


def _read_varint(stream: io.BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)
