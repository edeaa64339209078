import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_input_columns_preserved,
    documents,
    with_conflicting_columns,
    tokenize_words,
)
from tillbook.llm.license_rules import RULES, parse_rules
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.queries import license_findings

# These notices are synthetic test data and do not describe this file's license.
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Photo: CC BY. Text: All\nRIGHTS reserved!": ["cc-by", "reserved"],
    "# the GNU Lesser General Public\n# License, version 2.1": ["lgpl-2.1"],
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version": ["gpl-2.0-or-later"],
    "This is not licensed under the GNU General Public License v3.": [],
    "SPDX-License-Identifier: BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "https://creativecommons.org/licenses/by-sa/3.0/ and GPLv3": [
        "cc-by-sa",
        "gpl-3.0",
    ],
    "Er kommt mit Lizenz; submit licenses; acc by; gplx": [],
    f"{LONG_TEXT} Released under the MIT License": ["mit"],
}
BASE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}


def test_prefers_highest_priority_and_longest_match(spark):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(NOTICES), *EDGE_CASE_DOCUMENTS])
    )
    rows = scan_licenses(docs).collect()
    assert [row.labels for row in rows] == [
        *NOTICES.values(),
        *[[]] * len(EDGE_CASE_DOCUMENTS),
    ]
    assert all(
        (row.score > 0) == bool(row.labels)
        and row.n_words == len(tokenize_words(row.text))
        for row in rows
    )
    assert [
        (*detection[:3], detection.suppressed) for detection in rows[0].detections
    ] == [
        (2, 8, "cc-by-nc-sa", False),
        (2, 5, "cc-by-nc", True),
        (2, 4, "cc-by", True),
    ]
    assert_input_columns_preserved(rows, {"score", "labels", "n_words"})
    assert scan_licenses(documents(spark, [])).collect() == []


def test_breaks_priority_ties_by_rule_order_and_keeps_partial_overlaps(spark):
    rules = parse_rules("first  <a> b\nsecond  a <b>\nthird  b <c>", "name", 70)
    assert scan_licenses(documents(spark, [(1, "a b c")]), rules).first().labels == [
        "first",
        "third",
    ]


def test_every_rule_can_match_and_keyword_prefilter_has_no_false_negatives(spark):
    fast_settings = settings(phases=[Phase.generate], database=None, derandomize=True)
    simple_patterns = (
        rule.pattern.replace(r"\w", "x").replace(r"\d", "1") for rule in RULES
    )
    texts = [
        find(st.from_regex(pattern, fullmatch=True), bool, settings=fast_settings)
        for pattern in simple_patterns
    ]
    patterns = [re.compile(f" (?={rule.pattern} )") for rule in RULES]
    assert len(RULES) > 250
    for rule, row in zip(
        RULES, scan_licenses(documents(spark, enumerate(texts))).collect(), strict=True
    ):
        assert (0, row.n_words, rule.label, rule.kind) in [
            detection[:4] for detection in row.detections
        ]
        assert len(row.detections) == sum(
            len(pattern.findall(f" {row.text} ")) for pattern in patterns
        )


def test_counts_base_phrases_regardless_of_context(spark, tmp_path):
    rows = list(enumerate([*NOTICES, "cc by cc by cc", None, ""]))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for (_, text), row in zip(
        rows, sorted(license_findings(spark, str(tmp_path)).collect()), strict=True
    ):
        words = tokenize_words(text)
        matches = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(b" ") + 1] == phrase.split()
        }
        labels = sorted(set(matches.values()))
        expected = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            ",".join(labels),
        )
        assert row[1:6] == expected
        assert row.labels == ",".join(sorted({*labels, *NOTICES.get(text, [])}))
        assert row.score == pytest.approx(0.5, abs=0.5)
