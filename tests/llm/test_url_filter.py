"""Tests for URL filtering. All URLs and rules are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martworks.llm.jobs import SITE_RULES
from martworks.llm.url_filter import (
    ALLOW,
    BLOCK,
    RuleIndex,
    classify_urls,
    pattern_rule,
    site_rule,
)
from martworks.operators.combine import create_literal_df
from tests.compare import assert_same_rows

URL_VERDICT_CASES = [
    (
        "https://A.Example.COM/en/x?q#f",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        BLOCK,
        None,
    ),
    (
        "http://www.example.com/en/",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
        None,
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW, None),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW, None),
    ("http://example.com/en", "example.com", "/en", "com/", ALLOW, None),
    ("http://example.com?/en/", "example.com", "", None, ALLOW, None),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, ALLOW, None),
    ("://net/es/\nx", "net", "/es/\nx", "net/es/", BLOCK, None),
    (
        "http://É.org/go/http://a.net/fr/",
        "É.org",
        "/go/http://a.net/fr/",
        None,
        ALLOW,
        None,
    ),
    ("http://big-CASINO.org/", "big-casino.org", "/", None, BLOCK, "^casino^"),
    ("http://casino.com/", "casino.com", "/", "com/", ALLOW, "^casino^"),
    ("http://occasino.org/", "occasino.org", "/", None, ALLOW, None),
    ("example.com/en/", "", "", None, ALLOW, None),
    ("", "", "", None, ALLOW, None),
    (None, "", "", None, ALLOW, None),
    (None, "", "", None, ALLOW, None),
]


def test_longest_site_rule_takes_precedence_over_pattern_rules(spark):
    urls_df = create_literal_df(
        spark, (row[:1] for row in URL_VERDICT_CASES), "url string"
    )
    assert_same_rows(
        classify_urls(urls_df, [*SITE_RULES, pattern_rule(BLOCK, "^casino^")]),
        URL_VERDICT_CASES,
    )


def test_default_verdict_applies_without_rules(spark):
    urls_df = create_literal_df(spark, [("http://a.org/",)], "url string")
    assert classify_urls(urls_df, [], default=BLOCK).first().verdict == BLOCK


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length():
    index = RuleIndex([site_rule(ALLOW, "a.org/"), site_rule(BLOCK, "org/xy")], {})
    assert [rule.verdict for rule in index.fitting("a.org/xyz")] == [BLOCK, ALLOW]
    with pytest.raises(ValueError, match="must allow or block"):
        site_rule("maybe", "a.org")


def test_candidate_rules_are_selected_by_rare_tokens():
    rules = [site_rule(BLOCK, f"site{number}.com/en/") for number in range(5000)]
    index = RuleIndex(rules, {"com": 900, "en": 500, "site7": 3})
    assert index.candidates("www.site7.com/en/") == [rules[7]]
    assert index.candidates("www.other.com/en/") == []


def test_many_wildcards_do_not_backtrack_on_long_url():
    index = RuleIndex([pattern_rule(BLOCK, "a*a*a*a*a*a*b")], {})
    assert not index.fitting("a" * 200_000)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("aAb./*^", max_size=5), max_size=8), st.text("aAb./?", max_size=10)
)
def test_index_lookup_matches_brute_force(rule_texts, url):
    def matches_pattern(text: str) -> bool:
        regex_by_char = {"*": ".*", "^": "(?:^|[./?]|$)", ".": r"\."}
        return bool(
            re.search(
                "".join(regex_by_char.get(c, c) for c in text), url, re.IGNORECASE
            )
        )

    def matches_site(text: str) -> bool:
        (host, path), (domain, path_prefix) = (
            re.match("([^/?]*)([^?]*)", value).groups() for value in (url, text)
        )
        return f".{host}".lower().endswith(f".{domain}".lower()) and path.startswith(
            path_prefix
        )

    for make_rule, predicate in (
        (pattern_rule, matches_pattern),
        (site_rule, matches_site),
    ):
        matched_rules = RuleIndex(
            [make_rule(BLOCK, text) for text in rule_texts], {"a": 1}
        ).fitting(url)
        assert sorted(rule.text for rule in matched_rules) == sorted(
            filter(predicate, rule_texts)
        )
