"""Test CRF language identification on held-out documents and per word on code-switched text."""

import random

import pytest

from dimweave.llm.language_id import identify_languages, train_language_crf
from tests.llm.made_up import (
    SYLLABLES,
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def generate_monolingual_docs(rng: random.Random, count: int) -> list[tuple]:
    langs = rng.choices(list(SYLLABLES), [8, 1, 1], k=count)
    return [
        (n, generate_text(rng, rng.randint(3, 60), lang), lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def field(spark):
    rows = generate_monolingual_docs(random.Random(1), 1500) + generate_edge_case_rows(
        long_words=100
    )
    return train_language_crf(
        with_conflicting_columns(documents(spark, rows)), sample_bytes=60_000
    )


def test_classifies_held_out_documents(spark, field):
    rows = generate_monolingual_docs(random.Random(2), 300)
    predictions = identify_languages(documents(spark, rows), field).collect()
    assert (
        sum(
            row.lang_pred == rows[row.doc_id][2] and row.score > 0.7
            for row in predictions
        )
        >= 297
    )


def test_labels_code_switched_spans_and_ambiguous_words(spark, field):
    rng = random.Random(3)
    segments = [("ka", 12), ("öl", 30), ("жа", 8), ("ka", 10)]
    mixed = " ".join(generate_text(rng, n_words, lang) for lang, n_words in segments)
    rows = [
        (1, mixed),
        (2, "kaki nito ta moshi kura"),
        (3, "ölung beräch ta schen übeit"),
    ]
    mixed, first, second = sorted(
        identify_languages(documents(spark, rows), field).collect()
    )
    assert mixed.spans == [(0, 12, "ka"), (12, 30, "öl"), (42, 8, "жа"), (50, 10, "ka")]
    assert (mixed.lang_pred, mixed.score) == ("öl", pytest.approx(0.5, abs=0.03))
    assert (first.spans, second.spans) == ([(0, 5, "ka")], [(0, 5, "öl")])


def test_handles_edge_case_rows(spark, field):
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, generate_edge_case_rows())), field
    ).collect()
    expected = [
        (doc_id, lang if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text, lang, _ in generate_edge_case_rows()
    ]
    assert_same_rows([row[:2] for row in predictions], expected)
    for row in predictions:
        assert row[2:] == (0, []) if row.lang_pred == "und" else 0 < row.score <= 1


def test_handles_empty_corpus(spark):
    untrained_crf = train_language_crf(documents(spark, []))
    assert identify_languages(documents(spark, []), untrained_crf).collect() == []
    actual_df = identify_languages(documents(spark, [(1, "ka")]), untrained_crf)
    assert_same_rows(actual_df, [(1, "und", 0, [])])
