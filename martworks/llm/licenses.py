"""Detect the licenses that a text mentions or is published under.

A single Aho-Corasick pass over the text's words finds every notice phrase, grant phrase and
``SPDX-License-Identifier`` tag. The expression after each tag is then parsed and evaluated.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from martworks.llm.license_terms import (
    RESTRICTION_LEVELS,
    LICENSE_CATEGORIES,
    UNKNOWN,
    Expression,
    evaluate,
)
from martworks.llm.tasks import as_bytes, broadcast_per_worker, row_udf, with_fields
from martworks.llm.words import NORMALIZATION_TABLE

# Names of the three most common licenses, mapped to their families.
BASE_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# The base notices plus names and distinctive phrases of other licenses.
NOTICES = BASE_NOTICES | {
    "mit licence": "mit",
    "permission is hereby granted, free of charge": "mit",
    "apache licence": "apache",
    "apache software license": "apache",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "open database license": "odbl",
    "business source license": "busl",
    "server side public license": "sspl",
    "cc0 1.0": "cc0",
    "cc by 3.0": "cc-by",
    "cc by 4.0": "cc-by",
    "cc by-sa": "cc-by-sa",
    "cc by-nd": "cc-by-nd",
    "cc by-nc": "cc-by-nc",
    "cc by-nc-sa": "cc-by-nc-sa",
    "cc by-nc-nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution-sharealike": "cc-by-sa",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "free and unencumbered software": "unlicense",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
# Phrases that indicate a license grant when a notice follows within ``MAX_GRANT_DISTANCE`` words.
GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "terms of",
)
MAX_GRANT_DISTANCE = 8
SPDX_TAG = "spdx-license-identifier"
# Confidence that a license applies, given an SPDX tag, an explicit grant or only a mention.
TAG_SCORE = 1.0
GRANT_SCORE = 0.9
MENTION_SCORE = 0.5

SCAN_RESULT_SCHEMA = """
    n_words long, notices array<struct<word: long, n_words: int, phrase: string, label: string>>,
    expressions array<string>, labels array<string>, terms string, score double
"""


class PhraseMatch(NamedTuple):
    """A matched phrase and its zero-based word offset. Only notices have a label."""

    word: int
    n_words: int
    phrase: str
    label: str | None


def _normalize_words(text: bytes) -> str:
    """Surround each normalized word with single spaces so phrases match only whole words."""
    return b" ".join([b"", *text.translate(NORMALIZATION_TABLE).split(), b""]).decode(
        "latin-1"
    )


class LicenseScanner:
    """Scans a text for the given license notices and for SPDX tags."""

    def __init__(self, notices: Mapping[str, str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in (
            dict.fromkeys([SPDX_TAG, *GRANT_PHRASES]) | dict(notices)
        ).items():
            key = _normalize_words(phrase.encode())
            self._automaton.add_word(key, (key.count(" ") - 1, phrase, label))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        """Scan ``text`` and return a tuple matching ``SCAN_RESULT_SCHEMA``."""
        words = _normalize_words(text)
        matches = sorted(
            self._places(words), key=lambda match: (match.word, -match.n_words)
        )
        notices = [match for match in matches if match.label]
        expressions = _parse_spdx_expressions(
            text, [match for match in matches if match.phrase == SPDX_TAG]
        )

        labels = {match.label for match in notices}.union(
            *(expr.labels for expr in expressions)
        )
        levels = [expr.demand for expr in expressions] or _get_restriction_levels(
            notices
        )
        category = LICENSE_CATEGORIES[max(levels)] if levels else None
        score = TAG_SCORE if expressions else _notice_score(matches)
        expression_texts = [expr.text for expr in expressions]
        return (
            words.count(" ") - 1,
            notices,
            expression_texts,
            sorted(labels),
            category,
            score,
        )

    def _places(self, words: str) -> Iterator[PhraseMatch]:
        word_count, prev_end = 0, 0
        for end, (n_words, phrase, label) in self._automaton.iter(words):
            word_count += words.count(" ", prev_end, end)
            prev_end = end
            yield PhraseMatch(word_count - n_words, n_words, phrase, label)


def _parse_spdx_expressions(
    text: bytes, tags: Sequence[PhraseMatch]
) -> list[Expression]:
    """Parse from each tag's colon to the line end or next tag, skipping malformed expressions."""
    if not tags:
        return []
    in_word = np.frombuffer(text.translate(NORMALIZATION_TABLE), np.uint8) != ord(" ")
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    limits = [*(starts[tag.word] for tag in tags[1:]), len(text)]
    expressions = []
    for tag, limit in zip(tags, limits):
        line = (
            text[ends[tag.word + tag.n_words - 1] : limit].partition(b"\n")[0].lstrip()
        )
        if line.startswith(b":") and (
            expression := evaluate(line[1:].decode(errors="replace"))
        ):
            expressions.append(expression)
    return expressions


def _get_restriction_levels(notices: Sequence[PhraseMatch]) -> list[int]:
    """Return the notices' restriction levels, skipping nested matches such as GPL in Lesser GPL."""
    levels, max_end = [], 0
    for notice in notices:
        if notice.word + notice.n_words > max_end:
            max_end = notice.word + notice.n_words
            levels.append(RESTRICTION_LEVELS.get(notice.label, UNKNOWN))
    return levels


def _notice_score(matches: Sequence[PhraseMatch]) -> float:
    score, grant_window_end = 0.0, 0
    for match in matches:
        if match.label:
            score = max(
                score, GRANT_SCORE if match.word < grant_window_end else MENTION_SCORE
            )
        else:
            grant_window_end = match.word + match.n_words + MAX_GRANT_DISTANCE
    return score


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, column: str = "text"
) -> DataFrame:
    """Scan each document's full text and add license detection columns.

    Words are runs of ASCII letters, digits and characters from other scripts. Matching is
    case-insensitive for A-Z.

    * ``n_words``: the word count.
    * ``notices``: every notice match, including overlapping ones, in text order.
    * ``expressions``: the well-formed SPDX expressions. Malformed ones are skipped.
    * ``labels``: the distinct, sorted license families from notices and expressions.
    * ``terms``: the most restrictive category among the expressions, falling back to the notices;
      null if there are neither.
    * ``score``: the confidence of the strongest evidence, from 0 (none) to 1 (an SPDX tag).

    Null text is treated as empty. Duplicate rows get the same result, and empty input gives empty
    output.
    """
    scanner = broadcast_per_worker(docs.sparkSession, lambda: LicenseScanner(notices))
    scan_udf = row_udf(lambda text: scanner.value.scan(text), SCAN_RESULT_SCHEMA)
    return with_fields(docs, scan_udf(as_bytes(column)))
