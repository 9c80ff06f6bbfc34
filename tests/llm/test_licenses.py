"""Test license detection and resolution of overlapping matches. All notices are synthetic."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lectern.llm import queries
from lectern.llm.licenses import Rule, read_rules, scan_licenses
from tests.llm.support import documents, make_edge_case_documents, split_words
from tests.support.rows import assert_same_rows

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted"
BSD_GRANT += " etc" * 30
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3"],
    "GNU Affero General Public License v3.0": ["agpl-3"],
    "Free under the GNU General Public License.": ["gpl"],
    "Photo: CC BY-SA 4.0": ["cc-by-sa"],
    "Photo: CC BY-NC-ND 4.0": ["cc-by-nc", "cc-by-nc-nd"],
    "see https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "MPL 2.0 or, at your option, the ISC License": ["isc", "mpl-2"],
    BSD_GRANT: ["bsd"],
    BSD_GRANT
    + " may be used to endorse or promote products derived from this software": [
        "bsd-3-clause"
    ],
    "This code is not licensed under the GPL.": [],
    "Our work is in the public domain.": ["public-domain"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "She submit licenses; the apache flew, acc by nc.": [],
}


def find_base_phrase_positions(text):
    words = split_words(text)
    return sorted(
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start] == phrase.split()[0]
        and words[start : start + len(phrase.split())] == phrase.split()
    )


def test_loads_over_200_unique_rules():
    patterns = [rule.pattern for rule in read_rules()]
    assert len(set(patterns)) == len(patterns) > 200


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    for rule in read_rules():
        pattern = re.sub(r"\( \\w\+\)\{\d+,\d+\}", "", rule.pattern)
        assert set(rule.keywords) & set(
            data.draw(st.from_regex(pattern, fullmatch=True)).split(" ")
        ), rule


def test_notices_have_expected_labels(spark):
    scans = (
        scan_licenses(documents(spark, enumerate(NOTICES))).orderBy("doc_id").collect()
    )
    assert [sorted({d.label for d in scan.detections}) for scan in scans] == list(
        NOTICES.values()
    )


def test_resolves_overlaps_by_containment_then_priority_then_order(spark):
    rules = [
        Rule("first", "name", ["b"], "a b"),
        Rule("second", "name", ["b"], "b c"),
        Rule("higher", "tag", ["c"], "c d"),
        Rule("longer", "hint", ["e"], "c d e"),
    ]
    scans = scan_licenses(
        documents(spark, enumerate(["a b c", "x b c d", "c d e", "a b c d"])), rules
    )
    actual = [
        [(d.label, d.start, d.end) for d in scan.detections]
        for scan in scans.orderBy("doc_id").collect()
    ]
    assert actual == [
        [("first", 0, 2)],
        [("higher", 2, 4)],
        [("longer", 0, 3)],
        [("first", 0, 2), ("higher", 2, 4)],
    ]


def test_reports_all_base_phrase_occurrences(spark):
    rows = make_edge_case_documents() + [
        (
            1,
            "cc by nc CC-BY-NC-SA; it is not licensed under_the\nMIT license. Apache License, Version 2.0",
        ),
        (2, "under the mit licenses, écc by nc, apache license version 20"),
        (3, "word " * 300_000 + "under the MIT License"),
    ]
    actual = [
        (
            scan.doc_id,
            scan.n_words,
            [(d.start, d.label) for d in scan.detections if d.kind == "base"],
        )
        for scan in scan_licenses(documents(spark, rows)).collect()
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, len(split_words(text)), find_base_phrase_positions(text))
            for doc_id, text in rows
        ],
    )


def test_report_matches_brute_force_on_corpus(spark, corpus, corpus_texts):
    report = queries.license_report(spark, corpus.folder).collect()
    expected = []
    for doc_id, text in corpus_texts:
        matches = dict(find_base_phrase_positions(text))
        position_range = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(split_words(text)),
                len(matches),
                *position_range,
                ",".join(sorted(set(matches.values()))),
            )
        )
    assert_same_rows([row[:6] for row in report], expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in report
    )
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in report
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark)).isEmpty()
