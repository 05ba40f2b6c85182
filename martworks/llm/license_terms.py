"""License restriction levels and SPDX expression evaluation using the shunting-yard algorithm."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "permissive",
    "weak-copyleft",
    "copyleft",
    "unknown",
    "restricted",
)
PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, UNKNOWN, RESTRICTED = range(
    len(LICENSE_CATEGORIES)
)

# License families, named by their SPDX identifier without the version.
FAMILIES = {
    PERMISSIVE: "0bsd apache bsd bsl cc-by cc0 isc mit psf public-domain unlicense wtfpl zlib",
    WEAK_COPYLEFT: "cddl epl lgpl mpl",
    COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl",
    RESTRICTED: "busl cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd proprietary sspl",
}
RESTRICTION_LEVELS = {
    label: level for level, labels in FAMILIES.items() for label in labels.split()
}
# Exceptions that let other code link with a copyleft work.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linking-exception",
)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")
VERSION = re.compile(r"-\d.*|\+")
PROSE = re.compile(
    r"""^\s*+ ([A-Za-z]++) \s++ (?!(?:and|or|with)\b) [a-z]     # "See the file"
    | (?<![\w-]) (?:and|or|with) \s++
      ( later\b | [a-z]++ (?=\s++ (?!(?:and|or|with)\b) [a-z]) )  # "or later", "and so on"
    """,
    re.VERBOSE,
)


class Expression(NamedTuple):
    """A lowercased, fully parenthesized expression with its restriction level and families."""

    text: str
    demand: int
    labels: frozenset[str]


@dataclass
class _Operand:
    """An identifier with its preceding operator and counts of opening and closing parentheses."""

    name: str
    operator: str = ""
    opens: int = 0
    closes: int = 0

    @property
    def label(self) -> str:
        return VERSION.sub("", self.name)

    def __str__(self) -> str:
        return (
            f"{self.operator} {'(' * self.opens}{self.name}{')' * self.closes}".lstrip()
        )


class _Clause(NamedTuple):
    """A span of operands from ``first`` to ``last``. Clauses combine without copying operands."""

    first: _Operand
    last: _Operand
    demand: int


def evaluate(line: str) -> Expression | None:
    """Evaluate the SPDX expression at the start of ``line``; return None if malformed or prose.

    ``WITH`` binds tightest, then ``AND``, then ``OR``. ``OR`` takes the less restrictive operand's
    level, ``AND`` takes the more restrictive, and a linking exception lowers copyleft to weak
    copyleft. Text after a complete expression, such as a comment terminator or "and so on", is
    ignored.
    """
    operands: list[_Operand] = []
    stack: list[_Clause] = []
    try:
        for token in _to_postfix(_strip_trailing_prose(line).lower()):
            if token in PRECEDENCE:
                right = stack.pop()
                stack.append(_combine_clauses(stack.pop(), token, right))
            else:
                operands.append(operand := _Operand(token))
                stack.append(
                    _Clause(
                        operand, operand, RESTRICTION_LEVELS.get(operand.label, UNKNOWN)
                    )
                )
    except ValueError:
        return None
    labels = frozenset(
        operand.label for operand in operands if operand.operator != "with"
    )
    return Expression(" ".join(map(str, operands)), stack[0].demand, labels)


def _strip_trailing_prose(line: str) -> str:
    """Truncate the line where prose begins, so its words are not parsed as unknown licenses."""
    for match in PROSE.finditer(line):
        if (match[1] or match[2]).lower() not in RESTRICTION_LEVELS:
            return line[: match.start()]
    return line


def _to_postfix(line: str) -> Iterator[str]:
    operator_stack: list[str] = []
    expect_operand, depth = True, 0
    for token in (match[0] for match in TOKEN.finditer(line)):
        if expect_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif (
            expect_operand
            and token not in PRECEDENCE
            and token.isascii()
            and token[0].isalnum()
        ):
            yield token
            expect_operand = False
        elif not expect_operand and token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            yield from iter(operator_stack.pop, "(")
            depth -= 1
        else:
            break
    if expect_operand or depth:
        raise ValueError("an operand or a bracket is missing")
    yield from reversed(operator_stack)


def _combine_clauses(left: _Clause, operator: str, right: _Clause) -> _Clause:
    if operator != "with":
        level = (min if operator == "or" else max)(left.demand, right.demand)
    elif left.first is not left.last or right.first is not right.last:
        raise ValueError("WITH joins one license and one exception")
    else:
        allows_linking = any(name in right.first.name for name in LINKING_EXCEPTIONS)
        level = (
            WEAK_COPYLEFT if allows_linking and left.demand == COPYLEFT else left.demand
        )
    left.first.opens += 1
    right.first.operator = operator
    right.last.closes += 1
    return _Clause(left.first, right.last, level)
