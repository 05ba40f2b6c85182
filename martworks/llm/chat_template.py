r"""Column expressions that render and parse the chat template.

A turn is ``<|role|>\ntext</s>\n``. Control tokens in the text are escaped by inserting a backslash
after their first character, even if backslashes are already there. Content therefore cannot open or
close a turn, all other text is unchanged, and removing one backslash restores the original.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
)

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# Control tokens of this and other common templates: <|, <s>, </s>, [INST] and [/INST].
_OPENER = r"([<\[])"
_MARK = r"(?=\\*+(?:\||/?s>|/?INST\]))"


def escape(text: Column) -> Column:
    return regexp_replace(text, _OPENER + _MARK, r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _OPENER + r"\\" + _MARK, "$1")


def render_turn(role: Column, text: Column) -> Column:
    """Render one turn with the template. Special characters in the role are percent-encoded."""
    parts = (
        lit(ROLE_START),
        url_encode(role),
        lit(ROLE_END),
        escape(text),
        lit(TURN_END),
    )
    return concat(*parts)


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_span_texts(formatted: Column | str, spans: Column | str) -> Column:
    """Extract the unescaped text of each span in a loss mask."""
    return transform(
        spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )
