import re

from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm.license_rules import RULES, LicenseRule
from casemill.llm.licenses import SignatureScanner, scan_licenses
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_doc_rows,
    tokenize_alphanumeric,
    get_executed_plan,
    generate_words,
)
from tests.support import assert_rows

NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the 'License')": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
    "the GNU Lesser General Public\n * License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, "
    "or (at your option) any later version.": ["gpl-3.0-or-later"],
    "released as GPLv2": ["gpl-2.0"],
    "Photo: CC BY-NC-SA 4.0; text: CC BY": ["cc-by", "cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Creative Commons Attribution-NoDerivatives": ["cc-by-nd"],
    "© 2020. All Rights Reserved. Tous droits réservés.": ["reserved"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "This file is not licensed under the GNU General Public License but the ISC license.": [
        "isc"
    ],
    "Ich fahre mit dem Zug. Submit licenses to the Apache tribe's general public.": [],
}


def test_assigns_most_specific_license_label(table):
    long_text = " ".join(generate_words(1, 100_000)) + " MIT License" * 5000
    cases = {**NOTICES, **dict.fromkeys(EDGE_CASE_TEXTS, []), long_text: ["mit"]}
    rows = make_doc_rows(cases) + [(None, "released as GPLv2")] * 2
    docs_df = table(f"{DOCS_SCHEMA}, labels int", [(*row, 1) for row in rows])
    scanned_df = scan_licenses(docs_df)
    expected = [
        (doc_id, len(tokenize_alphanumeric(text)), cases[text], bool(cases[text]))
        for doc_id, text in rows
    ]
    assert_rows(
        scanned_df.selectExpr("doc_id", "n_words", "labels", "score > 0"), expected
    )
    assert "Exchange" not in get_executed_plan(scanned_df)
    assert scan_licenses(docs_df.limit(0)).count() == 0


def test_priority_and_containment_resolve_overlaps():
    patterns = {
        "strong": ("b c", 2),
        "crossed": ("c d e f", 1),
        "long": ("e f g", 1),
        "inner": ("f g", 1),
    }
    patterns |= {"twin": ("e f g", 1), "neighbour": ("g h", 1)}
    scanner = SignatureScanner(
        [
            LicenseRule(label, (pattern[0],), pattern, priority, 1.0)
            for label, (pattern, priority) in patterns.items()
        ]
    )
    _, detections = scanner("a B-c d e f g h")
    assert [(d.label, d.start, d.end) for d in detections if not d.suppressed] == [
        ("strong", 1, 3),
        ("long", 4, 7),
        ("neighbour", 6, 8),
    ]
    assert {d.label for d in detections if d.suppressed} == {"crossed", "inner", "twin"}


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.sampled_from(RULES), st.data())
def test_keyword_prefilter_has_no_false_negatives(rule, data):
    text = data.draw(
        st.from_regex(re.compile(rule.pattern.replace(r"\S+", "word")), fullmatch=True)
    )
    assert set(rule.keywords) & set(text.split())
    assert text.split() == tokenize_alphanumeric(text)
