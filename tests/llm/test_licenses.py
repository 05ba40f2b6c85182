"""License detection tests. The notices and SPDX tags are synthetic and do not license anything."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martworks.llm.license_terms import RESTRICTION_LEVELS, LICENSE_CATEGORIES, evaluate
from martworks.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import documents

SPDX_TAG = "SPDX-License-Identifier:"
LICENSE_CASES = {
    "Released under the MIT\n  License.": (5, ["mit"], "permissive", 0.9),
    "We compared the Apache_License with it": (7, ["apache"], "permissive", 0.5),
    "permit license, mit licensed, émit license": (6, [], None, 0.0),
    "GNU Lesser General Public License": (5, ["gpl", "lgpl"], "weak-copyleft", 0.5),
    "MIT License. All rights reserved.": (5, ["mit", "proprietary"], "restricted", 0.5),
    f"é /* {SPDX_TAG} MIT OR GPL-2.0+ */ AND x": (
        11,
        ["gpl", "mit"],
        "permissive",
        1.0,
    ),
    f"{SPDX_TAG} MIT\n{SPDX_TAG} LicenseRef-Own": (
        9,
        ["licenseref-own", "mit"],
        "unknown",
        1.0,
    ),
    f"{SPDX_TAG} (MIT OR": (5, [], None, 0.0),
    "an SPDX license identifier names it": (6, [], None, 0.0),
    "word " * 100_000 + "mit license": (100_002, ["mit"], "permissive", 0.5),
    "": (0, [], None, 0.0),
    None: (0, [], None, 0.0),
}


def test_scan_returns_labels_terms_and_score_for_notices_and_tags(spark):
    rows = scan_licenses(documents(spark, LICENSE_CASES)).collect()
    assert {
        r.text: (r.n_words, r.labels, r.terms, r.score) for r in rows
    } == LICENSE_CASES


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["a", "B", "ab", "é"])),
    st.sampled_from([" ", ",\n", "_", "\0"]),
)
def test_finds_all_occurrences_of_overlapping_phrases(words, separator):
    phrases = ["a", "a a", "a b a", "b a", "é b"]
    scanner = LicenseScanner(dict(zip(phrases, phrases)))
    n_words, notices, *_ = scanner.scan(separator.join(words).encode())
    lowercase_words = [word.lower() for word in words]
    expected = [
        (start, phrase)
        for start in range(len(words))
        for phrase in phrases
        if lowercase_words[start:][: len(phrase.split())] == phrase.split()
    ]
    assert n_words == len(words)
    assert sorted((notice.word, notice.phrase) for notice in notices) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("line", "text", "terms"),
    [
        (
            "MIT OR GPL-3.0 AND SSPL-1.0",
            "(mit or (gpl-3.0 and sspl-1.0))",
            "permissive",
        ),
        (
            "(MIT OR GPL-3.0) AND SSPL-1.0",
            "((mit or gpl-3.0) and sspl-1.0)",
            "restricted",
        ),
        ("MIT and ISC and MPL-2.0.", "((mit and isc) and mpl-2.0)", "weak-copyleft"),
        (
            "GPL-3.0 WITH GCC-exception-3.1",
            "(gpl-3.0 with gcc-exception-3.1)",
            "weak-copyleft",
        ),
        (
            "MIT AND GPL-2.0 WITH Own-note",
            "(mit and (gpl-2.0 with own-note))",
            "copyleft",
        ),
        ("CC-BY-NC-4.0) -->", "cc-by-nc-4.0", "restricted"),
        pytest.param("(" * 5000 + "0BSD" + ")" * 5000, "0bsd", "permissive", id="deep"),
    ],
)
def test_expressions_respect_precedence_and_parentheses(line, text, terms):
    expression = evaluate(line)
    assert (expression.text, LICENSE_CATEGORIES[expression.demand]) == (text, terms)


@pytest.mark.parametrize(
    ("line", "labels"),
    [
        ("MIT and then we went home", {"mit"}),
        ("GPL-2.0 or later", {"gpl"}),
        ("(MIT OR Apache-2.0) with no warranty", {"mit", "apache"}),
        ("mit or zlib at your choice", {"mit", "zlib"}),
        ("GPL-2.0-or-later and curl", {"gpl", "curl"}),
        ("curl and beerware or MIT", {"curl", "beerware", "mit"}),
        ("MIT AND Beerware applies here", {"mit", "beerware"}),
        (" See the file LICENSE", None),
    ],
)
def test_ignores_prose_but_keeps_unknown_license_names(line, labels):
    expression = evaluate(line)
    assert (expression and expression.labels) == labels


def test_evaluates_long_expression_without_truncation():
    names = [f"licenseref-own{n}" for n in range(100_000)]
    expression = evaluate(" OR ".join([*names, "MIT"]))
    assert (expression.labels, LICENSE_CATEGORIES[expression.demand]) == (
        {*names, "mit"},
        "permissive",
    )


@pytest.mark.parametrize(
    "line", ["", "OR MIT", "MIT AND", "(MIT", "()", "(MIT OR ISC) WITH x"]
)
def test_malformed_expression_returns_none(line):
    assert evaluate(line) is None


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.recursive(
        st.sampled_from(["mit", "mpl", "gpl", "sspl"]),
        lambda inner: st.tuples(inner, st.sampled_from([" and ", " or "]), inner).map(
            "".join
        )
        | inner.map("({})".format),
    )
)
def test_returns_lowest_restriction_level_that_satisfies_expression(line):
    def is_satisfied_at(max_level: int) -> bool:
        return eval(
            line,
            {label: level <= max_level for label, level in RESTRICTION_LEVELS.items()},
        )

    assert evaluate(line).demand == min(
        filter(is_satisfied_at, range(len(LICENSE_CATEGORIES)))
    )
