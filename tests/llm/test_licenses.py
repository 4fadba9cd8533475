"""Test license detection against expected labels and a brute-force scan with every rule."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlake.llm.license_rules import RULES, LicenseRule
from flightlake.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_normalized_words

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "A Creative Commons Attribution-ShareAlike 3.0 Unported License": ["cc-by-sa-3.0"],
    "See https://creativecommons.org/licenses/by-nd/2.5/": ["cc-by-nd-2.5"],
    "cc cc BY\nme": ["cc-by"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation, either version 3 "
    "of the License, or (at your option) any later version.": ["gpl-3.0-or-later"],
    "Dual-licensed: GPLv2, or the MIT License.": ["gpl-2.0", "mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "# SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Copyright (c) 2021 Nobody. ALL RIGHTS RESERVED.": ["copyright", "reserved"],
    "Tous droits réservés": ["reserved"],
    "Все права защищены.": ["reserved"],
    "WSZELKIE PRAWA ZASTRZEŻONE": ["reserved"],
    "Toute reproduction, même partielle, est interdite.": ["reserved"],
    "Released under the NetHack General Public License.": ["ngpl"],
    "Open Government Licence – Canada": ["ogl-canada-2.0"],
    "Llama 3.1 Community License Agreement": ["llama"],
    "You may use it under the same terms as Perl itself.": ["perl"],
    "The Software shall be used for Good, not Evil.": ["json"],
    "https://www.gnu.org/licenses/old-licenses/lgpl-2.1.html": ["lgpl-2.1"],
    "This copy is for your personal, non-commercial use only.": ["non-commercial"],
    "The Eiffel Forum License is compatible with the GNU GPL.": ["efl-2.0"],
    "That information is already in the public domain.": [],
    "This is not licensed under the GNU General Public License.": [],
    "Das ist mit Abstand das Beste; small rights reserved; acc by": [],
}


def reference_scan(text, rules=RULES):
    """Apply every rule without the keyword prefilter and compare all matches pairwise."""
    normalized = " ".join(split_normalized_words(text))
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def suppresses(other, current):
        other_span, span = (
            set(range(first, last + 1)) for first, last, _ in (other, current)
        )
        priority_diff = rules[other[2]].priority - rules[current[2]].priority
        wins_tiebreak = priority_diff == 0 and (
            span < other_span or span == other_span and other[2] < current[2]
        )
        return wins_tiebreak or priority_diff > 0 and bool(span & other_span)

    return sorted(
        (*current, any(suppresses(other, current) for other in matches))
        for current in matches
    )


def detections(row):
    return [(d.first_word, d.last_word, d.rule, d.suppressed) for d in row.detections]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [*enumerate([*NOTICES, " ".join(NOTICES) * 3]), *EDGE_CASE_ROWS]
    return list(zip(rows, scan_licenses(documents(spark, rows)).collect(), strict=True))


def test_notices_get_most_specific_label(scanned):
    assert {
        input_row[1]: row.labels for input_row, row in scanned[: len(NOTICES)]
    } == NOTICES
    assert all((0 < row.score <= 1) == bool(row.labels) for _, row in scanned)


def test_keyword_prefilter_and_local_suppression_match_reference_scan(scanned):
    for (doc_id, text, *_), row in scanned:
        assert (row.doc_id, row.n_words) == (doc_id, len(split_normalized_words(text)))
        assert detections(row) == reference_scan(text)


@settings(max_examples=2500, database=None, deadline=None, derandomize=True)
@given(st.sampled_from(RULES), st.data())
def test_every_match_contains_a_rule_keyword(rule, data):
    words = data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
    assert set(words) & set(rule.keywords)


def test_rule_patterns_are_unique():
    assert len({rule.pattern for rule in RULES}) == len(RULES)


def test_priority_overrides_length_and_equal_priority_partial_overlaps_are_kept(spark):
    rules = [
        LicenseRule("long", ("a",), "a b c", 0, 0.5),
        LicenseRule("inner", ("b",), "b c", 0, 0.9),
        LicenseRule("overlapping", ("c",), "c d", 0, 0.6),
        LicenseRule("twin", ("c",), "c d", 0, 0.7),
        LicenseRule("strong", ("x",), "x a", 1, 0.1),
    ]
    results = scan_licenses(
        documents(spark, [(1, "a b c d"), (2, "x a b c")]), rules
    ).collect()
    assert [(row.labels, row.score) for row in results] == [
        (["long", "overlapping"], 0.6),
        (["strong"], 0.1),
    ]


def test_locates_thousands_of_notices_in_one_document(spark):
    (row,) = scan_licenses(documents(spark, [(1, "CC BY 4.0, " * 5000)])).collect()
    assert [d.first_word for d in row.detections if not d.suppressed] == list(
        range(0, 20_000, 4)
    )
