"""SentencePiece encoding and decoding.

No token can span a character pair that never occurs in the vocabulary. Texts are split into words
at these boundaries, and each distinct word in a batch is encoded once. A user-defined piece, such
as a chat turn marker, is a word of its own; overlaps are resolved by leftmost-longest match.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import transform, when

from martworks.llm.automaton import NO_PATTERN
from martworks.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from martworks.llm.tasks import (
    as_text,
    batch_udf,
    broadcast_per_worker,
    row_udf,
    with_fields,
)
from martworks.llm.viterbi import Viterbi

UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
# The first code points that take 1, 2, 3 and 4 bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)
# Hash table size for character pairs. A collision is harmless: it only skips a split.
PAIR_SLOTS = 2**20
ENCODING_SCHEMA = "token_ids array<int>, n_tokens long, round_trips boolean"


def _code_points(texts: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def _pair_slots(left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
    return (left_codes * 1031 + right_codes) & (PAIR_SLOTS - 1)


class PieceCodec:
    """Encodes text to token ids and decodes token ids to text."""

    def __init__(self, model: PieceModel):
        self._viterbi = Viterbi(model)
        self._unknown = model.types.index(UNKNOWN)
        self._prefix = " " if model.adds_space else ""
        self._normalizer = None
        if model.normalizer:
            self._normalizer = sentencepiece.SentencePieceProcessor(
                model_proto=model.normalizer
            )

        pairs = (
            a + b
            for text in model.ids_of_type(NORMAL)
            for a, b in itertools.pairwise(text)
        )
        self._in_no_piece = np.ones(PAIR_SLOTS, bool)
        self._in_no_piece[_pair_slots(*_code_points(pairs).reshape(-1, 2).T)] = False
        longest_first = sorted(model.ids_of_type(USER_DEFINED), key=len, reverse=True)
        self._user_defined = longest_first and re.compile(
            "|".join(map(re.escape, longest_first))
        )

        byte_ids = [piece_id for _, piece_id in sorted(model.ids_of_type(BYTE).items())]
        surfaces = dict(enumerate(map(str.encode, model.texts)))
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces |= dict.fromkeys(model.ids_of_type(CONTROL).values(), b"")
        surfaces[self._unknown] = UNKNOWN_TEXT.encode()
        self._byte_ids = np.array(byte_ids)
        self._surfaces = pa.array(surfaces.values(), pa.large_binary())

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids for each text."""
        texts = [self._normalized(text) for text in texts]
        code_points = _code_points(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._in_no_piece.take(
            _pair_slots(code_points[:-1], code_points[1:])
        )
        is_boundary[text_offsets] = True
        if self._user_defined:
            self._keep_whole(texts, text_offsets, is_boundary)
        word_offsets = np.flatnonzero(is_boundary)

        buffers = [
            None,
            pa.py_buffer(word_offsets * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        dict_array = words.dictionary_encode()
        ids_by_word = self._encode_words(dict_array.dictionary).take(dict_array.indices)
        text_ends = ids_by_word.offsets.to_numpy()[
            word_offsets.searchsorted(text_offsets[1:])
        ]
        return list(
            map(self._finished, np.split(ids_by_word.values.to_numpy(), text_ends)[:-1])
        )

    def decode(self, ids: Sequence[int]) -> str:
        """Decode in-vocabulary token ids to text."""
        _, _, utf8_buffer = self._surfaces.take(np.asarray(ids, np.int32)).buffers()
        return (
            utf8_buffer.to_pybytes().decode(errors="replace").removeprefix(self._prefix)
        )

    def _normalized(self, text: str) -> str:
        if self._normalizer:
            return self._normalizer.normalize(text).replace(SPACE_MARK, " ")
        return text and self._prefix + text

    def _keep_whole(
        self, texts: Sequence[str], offsets: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        """Update ``is_boundary`` in place so that each user-defined piece is a single word."""
        for text, offset in zip(texts, offsets):
            for match in self._user_defined.finditer(text):
                start = offset + match.start()
                end = offset + match.end()
                is_boundary[start:end] = False
                is_boundary[[start, end]] = True

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids for each UTF-32 encoded word."""
        _, byte_offsets, data = words.buffers()
        offsets = np.frombuffer(byte_offsets, np.int64, len(words) + 1) // 4
        code_points = np.frombuffer(data or b"", "<u4", offsets[-1])
        piece_ends = self._viterbi.piece_ends(code_points, offsets)

        is_byte_fallback = (piece_ends == self._unknown) & bool(len(self._byte_ids))
        counts = (piece_ends != NO_PATTERN).astype(np.int64)
        counts[is_byte_fallback] = np.searchsorted(
            UTF8_LENGTH_BOUNDARIES, code_points[is_byte_fallback], "right"
        )
        ids = np.repeat(piece_ends, counts).astype(np.int32)
        if is_byte_fallback.any():
            utf8_bytes = (
                code_points[is_byte_fallback].tobytes().decode("utf-32-le").encode()
            )
            ids[ids == self._unknown] = self._byte_ids[
                np.frombuffer(utf8_bytes, np.uint8)
            ]
        return pa.LargeListArray.from_arrays(
            np.append(0, counts.cumsum())[offsets], ids
        )

    def _finished(self, ids: np.ndarray) -> np.ndarray:
        """Collapse consecutive unknown tokens into one."""
        is_unknown = ids == self._unknown
        repeat_indices = np.flatnonzero(is_unknown[1:] & is_unknown[:-1])
        return np.delete(ids, repeat_indices) if len(repeat_indices) else ids


def encode(docs_df: DataFrame, model: PieceModel, column: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    Texts are never truncated, and a null or empty text has no tokens. Out-of-vocabulary characters
    use byte fallback if the model has byte pieces, and the unknown piece otherwise. This includes
    a literal U+2581, so it is not mistaken for a space. Duplicate rows are encoded identically,
    and empty input yields empty output. No shuffle is required.
    """
    codec = broadcast_per_worker(docs_df.sparkSession, lambda: PieceCodec(model))

    def encode_batch(texts: list[str]) -> list[tuple]:
        pairs = zip(codec.value.encode(texts), texts)
        return [(ids, len(ids), codec.value.decode(ids) == text) for ids, text in pairs]

    return with_fields(
        docs_df, batch_udf(encode_batch, ENCODING_SCHEMA)(as_text(column))
    )


def decode(df: DataFrame, model: PieceModel, column: str = "token_ids") -> DataFrame:
    """Add a ``text`` column decoded from the token ids. A null array decodes to an empty string.

    Control pieces are omitted. The unknown piece, null ids and out-of-vocabulary ids decode to
    U+2047, and invalid UTF-8 bytes decode to U+FFFD.
    """
    codec = broadcast_per_worker(df.sparkSession, lambda: PieceCodec(model))
    decode_udf = row_udf(lambda ids: (codec.value.decode(ids or []),), "text string")
    max_id = len(model.texts) - 1
    unknown_id = model.types.index(UNKNOWN)
    valid_ids = transform(
        column, lambda i: when(i.between(0, max_id), i).otherwise(unknown_id)
    )
    return with_fields(df, decode_udf(valid_ids))
