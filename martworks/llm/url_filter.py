"""Allow or block URLs using a large rule list, evaluating only a few candidate rules per URL.

Each rule is converted to a regular expression and a set of literal tokens that any matching URL
must contain. The rule is indexed by whichever of those tokens is least frequent across all URLs.
A URL's tokens are then used to look up candidate rules, and only their expressions are evaluated.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    split,
)

from martworks.llm.tasks import as_text, broadcast_per_worker, row_udf, with_fields
from martworks.llm.words import ascii_lower

ALLOW, BLOCK = "allow", "block"
TOKEN = re.compile("[A-Za-z0-9]+")
# Regex for ``^`` in a pattern: the start or end of the URL, or any non-token character.
SEPARATOR = r"(?:\A|[^A-Za-z0-9]|\Z)"
# Index key for rules with no complete token, which are candidates for every URL.
ANY_URL = ""
VERDICT_SCHEMA = "host string, path string, rule string, verdict string, pattern string"


@dataclass(frozen=True)
class Rule:
    """A rule's source text and verdict. Create one with ``site_rule`` or ``pattern_rule``."""

    text: str
    verdict: str
    is_site: bool
    expression: str
    tokens: frozenset[str]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"{self.text} must {ALLOW} or {BLOCK}, not {self.verdict}")


def site_rule(verdict: str, text: str) -> Rule:
    """Build a ``host/path`` rule matching the host or its subdomains with path prefix ``/path``."""
    host, slash, path = text.partition("/")
    path_regex = re.escape(slash + path) if slash else r"(?![^/?#])"
    expression = rf"(?:[^/?#]*\.)?(?i:{re.escape(host)}){path_regex}"
    return Rule(text, verdict, True, expression, _whole_tokens(f"^{host}/{path}*"))


def pattern_rule(verdict: str, text: str) -> Rule:
    """Build a case-insensitive wildcard rule that matches anywhere after the scheme.

    ``*`` matches any characters, and ``^`` matches a separator or the start or end of the URL.
    """
    parts = (
        SEPARATOR.join(map(re.escape, part.split("^"))) for part in text.split("*")
    )
    # Atomic groups commit to each part's first match, which prevents catastrophic backtracking.
    expression = "(?is)" + "".join(f"(?>.*?{part})" for part in parts)
    return Rule(text, verdict, False, expression, _whole_tokens(f"*{text}*"))


def _whole_tokens(pattern: str) -> frozenset[str]:
    """Extract tokens, skipping those next to a wildcard as they may be only part of a URL token."""
    return frozenset(
        match[0].lower()
        for match in TOKEN.finditer(pattern)
        if "*" not in (pattern[match.start() - 1], pattern[match.end()])
    )


class RuleIndex:
    """An index of rules keyed by their rarest token, based on per-token URL counts."""

    def __init__(self, rules: Sequence[Rule], url_counts: Mapping[str, int]):
        self._by_token: dict[str, list[Rule]] = defaultdict(list)
        self._compiled: dict[str, re.Pattern] = {}
        for rule in rules:
            token_frequencies = (
                (url_counts.get(token, 0), token) for token in rule.tokens
            )
            _, rarest_token = min(token_frequencies, default=(0, ANY_URL))
            self._by_token[rarest_token].append(rule)

    def candidates(self, address: str) -> list[Rule]:
        """Return the rules indexed by any token of ``address``, a URL without its scheme."""
        tokens = {ANY_URL, *map(str.lower, TOKEN.findall(address))}
        return [rule for token in tokens for rule in self._by_token.get(token, ())]

    def fitting(self, address: str) -> list[Rule]:
        """Return the matching rules, longest first, with block rules winning ties."""
        matches = [
            rule
            for rule in self.candidates(address)
            if self._regex(rule).match(address)
        ]
        return sorted(
            matches,
            key=lambda rule: (-len(rule.text), rule.verdict != BLOCK, rule.text),
        )

    def _regex(self, rule: Rule) -> re.Pattern:
        if rule.expression not in self._compiled:
            self._compiled[rule.expression] = re.compile(rule.expression, re.ASCII)
        return self._compiled[rule.expression]


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW, column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` to every row.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    ``rule`` is the longest matching site rule and ``pattern`` the longest matching pattern, or
    null. The verdict comes from the site rule, falling back to the pattern and then ``default``.
    A URL that is null or has no ``://`` gets an empty host and path. Duplicate rows get the same
    verdict, and empty input produces empty output.

    The URL column is scanned twice and never shuffled. The amount of data collected and broadcast
    is bounded by the size of the rule list.
    """
    address = regexp_extract(as_text(column), "(?s)://(.*)", 1)
    host = ascii_lower(regexp_extract(address, "^[^/?#]*", 0))
    path = regexp_extract(address, "^[^/?#]*([^?#]*)", 1)
    url_counts = _count_urls_per_token(pages, address, rules)
    index = broadcast_per_worker(
        pages.sparkSession, lambda: RuleIndex(rules, url_counts)
    )

    def classify_url(address: str, host: str, path: str) -> tuple:
        matches = index.value.fitting(address)
        site = next((rule for rule in matches if rule.is_site), None)
        pattern = next((rule for rule in matches if not rule.is_site), None)
        verdict = (site or pattern).verdict if matches else default
        return host, path, site and site.text, verdict, pattern and pattern.text

    return with_fields(
        pages, row_udf(classify_url, VERDICT_SCHEMA)(address, host, path)
    )


def _count_urls_per_token(
    pages: DataFrame, address: Column, rules: Sequence[Rule]
) -> dict[str, int]:
    """Count the URLs that contain each rule token."""
    joined_tokens = " ".join(sorted(set().union(*(rule.tokens for rule in rules))))
    rule_tokens = pages.sparkSession.range(1).select(
        explode(split(lit(joined_tokens), " ")).alias("token")
    )
    tokens = array_distinct(regexp_extract_all(lower(address), lit(TOKEN.pattern), 0))
    url_tokens = pages.select(explode(tokens).alias("token"))
    counts = (
        url_tokens.join(broadcast(rule_tokens), "token", "semi")
        .groupBy("token")
        .count()
    )
    return dict(counts.collect())
