"""Viterbi segmentation of words into the pieces of a SentencePiece model.

An Aho-Corasick automaton built from the pieces scans each word once. At each position, its output
links list the pieces that end there, and each piece relaxes that position's best score. This gives
a Viterbi search without building a lattice.

Unigram scores are log probabilities and can be summed. BPE scores are merge ranks, so their sum is
meaningless. However, a piece sequence is the BPE encoding if and only if every adjacent pair is the
BPE encoding of its own text. For BPE models, a transition therefore scores 0 for such a pair and is
disallowed otherwise, so the same search yields the token ids the model was trained on.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

import numpy as np

from martworks.llm.automaton import NO_PATTERN, AhoCorasickAutomaton
from martworks.llm.piece_model import NORMAL, UNKNOWN, USER_DEFINED, PieceModel

IMPOSSIBLE_SCORE = -math.inf
# Score penalty for an unknown character, relative to the least likely piece.
UNKNOWN_PENALTY = 10.0
# Longer words are too rare to benefit from vectorized search.
LONGEST_BATCHED_WORD = 48
# Slots per cache (a prime). Together the caches use at most about 120 MB per worker.
CACHE_SLOTS = 700_001


class _CachedPairFunction:
    """A memoized function of two 32-bit integers, with scalar and vectorized lookups."""

    def __init__(self, function: Callable[[int, int], float], dtype: type):
        memoize = functools.lru_cache(CACHE_SLOTS // 2)
        self._of_key = memoize(lambda key: function(*divmod(key, 2**32)))
        self._keys = np.full(CACHE_SLOTS, -1)
        self._values = np.zeros(CACHE_SLOTS, dtype)

    def one(self, first: int, second: int) -> float:
        return self._of_key(first << 32 | second)

    def many(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        keys = firsts << 32 | seconds
        slots = keys % CACHE_SLOTS
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        values[misses] = list(map(self._of_key, keys[misses].tolist()))
        self._keys[slots[misses]], self._values[slots[misses]] = (
            keys[misses],
            values[misses],
        )
        return values


class Viterbi:
    """A Viterbi decoder for one model. A word of n characters has positions 0 to n."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._ids = model.ids_of_type(NORMAL)
        self._unknown = model.types.index(UNKNOWN)
        self._unknown_score = (
            0 if model.is_bpe else min(model.scores)
        ) - UNKNOWN_PENALTY
        self._lengths = np.array([len(text) for text in model.texts])
        self._lengths[self._unknown] = 1

        automaton = AhoCorasickAutomaton(self._ids | model.ids_of_type(USER_DEFINED))
        self._longest = np.array(automaton.longest)
        self._output_link = np.array(automaton.output_link)
        self._next_state = _CachedPairFunction(
            lambda state, code_point: automaton.step(state, chr(code_point)), np.int64
        )
        self._score = _CachedPairFunction(self._step_score, np.float32)

    def piece_ends(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each code point, or ``NO_PATTERN`` inside a piece.

        Word i is ``code_points[offsets[i] : offsets[i + 1]]``.
        """
        ends = np.full(len(code_points), NO_PATTERN)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        is_long = lengths > LONGEST_BATCHED_WORD
        for start, length in zip(starts[is_long], lengths[is_long]):
            self._search_one(
                code_points[start : start + length].tolist(),
                ends[start : start + length],
            )
        for length in np.unique(lengths[~is_long]):
            indices = starts[lengths == length] + np.arange(length)[:, np.newaxis]
            ends[indices] = self._search_many(code_points[indices])
        return ends

    def _search_one(self, word: list[int], ends: np.ndarray) -> None:
        best_score = [0.0]
        last_piece = [self._unknown]
        state = 0
        for end, code_point in enumerate(word, 1):
            state = self._next_state.one(state, code_point)
            best_score.append(best_score[-1] + self._unknown_score)
            last_piece.append(self._unknown)
            piece = self._longest.item(state)
            while piece != NO_PATTERN:
                start = end - self._lengths.item(piece)
                score = best_score[start] + self._score.one(last_piece[start], piece)
                if score > best_score[end]:
                    best_score[end], last_piece[end] = score, piece
                piece = self._output_link.item(piece)

        end = len(word)
        while end:
            ends[end - 1] = last_piece[end]
            end -= self._lengths.item(last_piece[end])

    def _search_many(self, words: np.ndarray) -> np.ndarray:
        """Run a vectorized ``_search_one`` on equal-length words, each a column of code points."""
        length, num_words = words.shape
        # Position p of word w is stored in cell p * num_words + w.
        best_score = np.zeros((length + 1) * num_words)
        last_piece = np.full((length + 1) * num_words, self._unknown)
        states = np.zeros(num_words, np.int64)
        position = np.arange(num_words)
        for code_points in words:
            states = self._next_state.many(states, code_points)
            position = position + num_words
            best_score[position] = (
                best_score[position - num_words] + self._unknown_score
            )
            cells, pieces = position, self._longest[states]
            while len(matched := np.flatnonzero(pieces != NO_PATTERN)):
                cells, pieces = cells[matched], pieces[matched]
                starts = cells - self._lengths[pieces] * num_words
                scores = best_score[starts] + self._score.many(
                    last_piece[starts], pieces
                )
                improved = np.flatnonzero(scores > best_score[cells])
                best_score[cells[improved]], last_piece[cells[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
                pieces = self._output_link[pieces]

        ends = np.full(length * num_words, NO_PATTERN)
        while len(position):
            ends[position - num_words] = last_piece[position]
            position = position - self._lengths[last_piece[position]] * num_words
            position = position[position >= num_words]
        return ends.reshape(length, num_words)

    def _step_score(self, previous: int, piece: int) -> float:
        # A user-defined piece is a standalone word, and no other segmentation of it scores higher.
        if self._model.types[piece] == USER_DEFINED:
            return 0.0
        if not self._model.is_bpe:
            return self._model.scores[piece]
        pair = [
            self._model.texts[piece_id]
            for piece_id in (previous, piece)
            if piece_id != self._unknown
        ]
        return 0.0 if self._merged("".join(pair)) == pair else IMPOSSIBLE_SCORE

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to ``text`` in rank order, leftmost first on ties."""
        parts = list(text)
        while merges := [
            (-self._model.scores[self._ids[merged]], index, merged)
            for index, merged in enumerate(map(str.__add__, parts, parts[1:]))
            if merged in self._ids
        ]:
            _, index, merged = min(merges)
            parts[index : index + 2] = [merged]
        return parts
