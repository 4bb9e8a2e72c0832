"""Test SPDX expression evaluation, and license phrase matching against a brute-force search."""

import random

import pytest

from dimweave.llm.license_expressions import RESTRICTION_SCORES, evaluate_expression
from dimweave.llm.licenses import NOTICES, license_inventory, scan_licenses
from tests.llm.made_up import (
    documents,
    generate_edge_case_rows,
    split_normalized_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("line", "labels", "as_strict_as", "expression"),
    [
        ("MIT", "mit", "mit", "MIT"),
        ("GPL-2.0+ or MIT */", "gpl,mit", "mit", "GPL-2.0+ OR MIT"),
        ("MIT OR ISC AND GPL-3.0", "gpl,isc,mit", "mit", "MIT OR ISC AND GPL-3.0"),
        (
            "( MIT OR ISC ) AND GPL-3.0.",
            "gpl,isc,mit",
            "gpl",
            "(MIT OR ISC) AND GPL-3.0",
        ),
        ("CC0-1.0 AND GPLv2 WITH GCC-exception-2.0", "cc0,gpl", "lgpl", None),
        ("GPL-2.0 WITH Font-exception-2.0", "gpl", "gpl", None),
        ("CC-BY-NC-4.0 applies here", "cc-by-nc", "cc-by-nc", "CC-BY-NC-4.0"),
        ("(" * 3000 + "LicenseRef-Mine" + ")" * 3000, "unknown", "unknown", None),
    ],
    ids=range(8),
)
def test_evaluates_spdx_expressions(line, labels, as_strict_as, expression):
    expected = labels.split(","), RESTRICTION_SCORES[as_strict_as], expression or line
    assert evaluate_expression(line) == expected


@pytest.mark.parametrize(
    "line", ["", "OR MIT", "MIT AND", "(MIT", "MIT)", "()", "(A OR B) WITH C"]
)
def test_malformed_expressions_are_unknown_licenses(line):
    assert evaluate_expression(line) == (
        ["unknown"],
        RESTRICTION_SCORES["unknown"],
        None,
    )


def test_finds_all_license_phrase_occurrences(spark):
    rng = random.Random(1)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "nc",
        "MIT",
        "License",
        "ümit",
        "GNU General\nPublic",
        "licenses",
    ]
    rows = [(n, rng.choice(" _,").join(rng.choices(fragments, k=n))) for n in range(60)]
    rows += [
        *generate_edge_case_rows(),
        (60, f"{generate_text(rng, 50_000)} Apache License"),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        words = split_normalized_words(text)
        matches = [
            (pos, phrase)
            for phrase, phrase_words in ((phrase, phrase.split()) for phrase in NOTICES)
            for pos, word in enumerate(words)
            if word == phrase_words[0]
            and words[pos : pos + len(phrase_words)] == phrase_words
        ]
        labels = sorted({NOTICES[phrase] for _, phrase in matches})
        restriction = max(map(RESTRICTION_SCORES.get, labels), default=0.0)
        expected.append((doc_id, len(words), sorted(matches), labels, restriction))

    actual = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    assert_same_rows(
        [(*r[:2], [n[:2] for n in r.notices], *r[3:]) for r in actual], expected
    )


def test_spdx_tags_are_parsed_to_end_of_line_and_counted_by_source(spark):
    tagged_text = "é // SPDX-License-Identifier: MIT OR GPL-2.0\nAND AGPL-3.0 spdx-license-identifier"
    docs = documents(
        spark, [(1, "plain", None, "a"), (2, tagged_text, None, "a"), (3, "ISC")]
    )
    [notices] = [
        row.notices for row in scan_licenses(docs).collect() if row.doc_id == 2
    ]
    assert [(n.word, n.expression, n.restriction) for n in notices] == [
        (1, "MIT OR GPL-2.0", RESTRICTION_SCORES["mit"]),
        (13, None, RESTRICTION_SCORES["unknown"]),
    ]
    labelled_rows = [("a", label, 1, 16) for label in ("gpl", "mit", "unknown")]
    assert_same_rows(
        license_inventory(docs), [*labelled_rows, ("a", None, 1, 1), (None, None, 1, 1)]
    )


def test_handles_empty_corpus(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
