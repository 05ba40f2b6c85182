"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Inf. Theory, 1993).

Each language has a reference text. A document is greedily split into phrases, each the longest
substring of the reference that matches at that position. The reference's suffix automaton finds
these in one step per byte. Text in the same language parses into fewer, longer phrases. The phrase
count times the bits per phrase estimates the cross entropy, and the language with the lowest
estimate is predicted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    struct,
    substring,
    xxhash64,
)

from martworks.llm.tasks import as_text, batch_udf, broadcast_per_worker, with_fields

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# Parsing is vectorized over blocks of this many bytes. Phrases never cross a block boundary.
BLOCK_BYTES = 256
PADDING = b"\0"
# Per-phrase cost on top of encoding its offset. Prevents a bias toward very short references.
LENGTH_BITS = 8
PREDICTION_SCHEMA = "lang_pred string, score double, mean_match double"


def normalize_text(text: str) -> bytes:
    """Return the lowercased words as space-delimited, space-padded UTF-8; empty if no letters."""
    words = LETTERS.findall(text.lower())
    return f" {' '.join(words)} ".encode() if words else b""


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 are the substrings of ``reference``."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0

    def add_state(
        state_transitions: dict[int, int], state_link: int, state_depth: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_link.append(state_link)
        depth.append(state_depth)
        return len(transitions) - 1

    for byte in reference:
        state = last
        last = add_state({}, 0, depth[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if depth[target] > depth[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_link[target], depth[state] + 1
            )
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


class CrossParser:
    """A reference text's suffix automaton, as a table that starts a new phrase on a mismatch.

    Each entry is the next state's row offset, bitwise complemented if the byte starts a phrase.
    """

    def __init__(self, reference: bytes):
        self.bits_per_phrase = math.log2(len(reference)) + LENGTH_BITS
        # Column 0 is for bytes missing from the reference; each counts as its own phrase.
        columns = {
            byte: index for index, byte in enumerate(sorted({*PADDING, *reference}), 1)
        }
        self._columns = np.array(
            [columns.get(byte, 0) for byte in range(256)], np.uint8
        )

        transitions = build_suffix_automaton(reference)
        width = len(columns) + 1
        table = np.full((len(transitions), width), ~0, np.int32)
        table[:, columns[PADDING[0]]] = 0
        for byte, target in transitions[0].items():
            table[:, columns[byte]] = ~(target * width)
        for state, state_transitions in enumerate(transitions[1:], 1):
            for byte, target in state_transitions.items():
                table[state, columns[byte]] = target * width
        self._table = table.ravel()

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of ``blocks``."""
        states, phrase_counts = np.zeros((2, blocks.shape[1]), np.int32)
        for next_bytes in blocks:
            entries = self._table.take(states + self._columns.take(next_bytes))
            new_phrase_mask = entries >> 31
            phrase_counts -= new_phrase_mask
            states = entries ^ new_phrase_mask
        return phrase_counts


class LanguageModel:
    """A classifier with one cross-parser per language whose reference text contains a letter.

    The parsers are hundreds of times larger than the texts, so each worker builds its own lazily.
    """

    def __init__(self, references: Mapping[str, str]):
        normalized = {
            language: normalize_text(references[language])
            for language in sorted(references)
        }
        self.languages = [language for language, text in normalized.items() if text]
        self._examples = [normalized[language] for language in self.languages]
        self._built: list[CrossParser] = []

    @property
    def _parsers(self) -> list[CrossParser]:
        self._built = self._built or list(map(CrossParser, self._examples))
        return self._built

    def count_phrases(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return phrase counts with one row per text and one column per language."""
        block_counts = [len(text) // BLOCK_BYTES + 1 for text in texts]
        padded = (
            text.ljust(n * BLOCK_BYTES, PADDING) for text, n in zip(texts, block_counts)
        )
        blocks = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
        )
        by_block = np.column_stack(
            [parser.count_phrases(blocks) for parser in self._parsers]
        )
        return np.add.reduceat(by_block, np.cumsum(block_counts) - block_counts)

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float, float]]:
        """Return the predicted language, score and mean match length for each text."""
        undetermined = (UNDETERMINED, 0.0, 0.0)
        if not self.languages:
            return [undetermined] * len(texts)
        normalized = [normalize_text(text) for text in texts]
        phrase_counts = self.count_phrases(normalized)
        costs = np.array([parser.bits_per_phrase for parser in self._parsers])

        def classify(n_bytes: int, counts: np.ndarray) -> tuple[str, float, float]:
            bits = counts * costs
            best, *others = bits.argsort(kind="stable")
            runner_up_bits = bits[others[0]] if others else n_bytes * costs[best]
            return (
                self.languages[best],
                1 - bits[best] / runner_up_bits,
                n_bytes / counts[best],
            )

        return [
            classify(len(text), counts) if text else undetermined
            for text, counts in zip(normalized, phrase_counts)
        ]


def train_language_model(
    labelled_docs: DataFrame,
    texts_per_language: int = 256,
    passage_chars: int = 256,
    max_languages: int = 64,
) -> LanguageModel:
    """Build each language's reference text from a bounded sample of ``text`` and ``lang``.

    Samples the ``texts_per_language`` distinct texts with the smallest hashes, so duplicates count
    once and the result is deterministic. Each contributes one passage of ``passage_chars``
    characters at a hash-derived offset. With the defaults, a Latin-script language uses about
    15 MB per Python worker. Rows with a null label or no letters are ignored. Raises
    ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    texts = labelled_docs.filter(col("lang").isNotNull() & _has_letter("text")).select(
        "lang", "text", xxhash64("text").alias("hash")
    )
    counts = texts.groupBy("lang").agg(
        approx_count_distinct("hash").alias("distinct_texts")
    )
    counts = counts.limit(max_languages + 1).toArrow()
    if counts.num_rows > max_languages:
        raise ValueError(f"lang has more than max_languages={max_languages} values")

    # Hashes are uniform, so estimate rank from the hash and drop most rows before the shuffle.
    estimated_rank = (col("hash") / 2.0**64 + 0.5) * col("distinct_texts")
    n_offsets = greatest(length("text") - passage_chars + 1, lit(1))
    passage = substring("text", pmod("hash", n_offsets).cast("int") + 1, passage_chars)
    sample = (
        texts.join(
            broadcast(labelled_docs.sparkSession.createDataFrame(counts)), "lang"
        )
        .filter(estimated_rank <= 2 * texts_per_language + 32)
        .select("lang", "hash", passage.alias("passage"))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("hash"))
        )
        .filter(col("place") <= texts_per_language)
        .select("lang", as_text("passage"))
    )
    passages = defaultdict(list)
    for language, text in sorted(sample.collect()):
        passages[language].append(text)
    return LanguageModel(
        {language: " ".join(parts) for language, parts in passages.items()}
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mean_match``, based only on each row's full text.

    ``score``, from 0 to 1, is the fraction of bits the predicted language saves over the runner-up.
    ``mean_match`` is its mean phrase length in bytes. Ties are broken alphabetically. The result is
    ``und`` with zeros if the text is null or has no letters, or if the model has no languages.
    Duplicate rows get the same result, and empty input gives empty output. Does not shuffle.
    """
    broadcast_model = broadcast_per_worker(docs.sparkSession, lambda: model)
    predict_udf = batch_udf(
        lambda texts: broadcast_model.value.predict(texts), PREDICTION_SCHEMA
    )
    return with_fields(docs, predict_udf(as_text(column)))


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_match: float = 2.5, column: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, whose text is in one of the model's languages or a mix of them.

    Drops texts that are null, have no letters, or have a mean match length below ``min_match``
    bytes for their best language, as is typical of other scripts and random letters. If the model
    has no languages, every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(_has_letter(column))
    packed = docs.select(struct("*").alias("row"), col(column).alias("text"))
    return (
        identify_language(packed, model)
        .filter(col("mean_match") >= min_match)
        .select("row.*")
    )


def _has_letter(column: str) -> Column:
    return col(column).rlike(r"\p{L}")
