"""Test the toxicity model's gradients and held-out accuracy, using synthetic toxic terms."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dimweave.llm import toxicity
from dimweave.llm.gru import AttentiveGru
from dimweave.plans.constants import create_literal_df
from tests.llm.made_up import (
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, measure_peak_bytes


def generate_corpus(rng: random.Random, count: int, suffixes: list[str]) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fifth document has three toxic terms."""
    rows = []
    for doc_id in range(count):
        words = generate_text(
            rng, rng.randint(5, 120), rng.choice(["ka", "öl"])
        ).split()
        for _ in range(3 * (doc_id % 5 == 0)):
            toxic_term = rng.choice(["grolb", "fnurz"]) + rng.choice(suffixes)
            words.insert(rng.randrange(len(words)), toxic_term)
        rows.append((doc_id, " ".join(words)))
    return rows


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_corpus(random.Random(1), 300, ["", "er", "ish", "s"])
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    label_rows += [(0, 0), (None, 1), (7, None), (9001, 1), (9006, 0), (123_456, 1)]
    docs_df = with_conflicting_columns(
        documents(spark, rows + generate_edge_case_rows())
    )
    return toxicity.train_toxicity(docs_df, labels(spark, label_rows))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = (values.shape for values in AttentiveGru.untrained(3, 2, rng).parameters)
    network = AttentiveGru(*(rng.normal(size=shape) for shape in shapes))
    inputs = rng.normal(size=(3, 5, 2))
    logit_grads = np.array([0.7, -1.3])
    mask = np.arange(5)[:, None] < [5, 3]

    param_grads, input_grads = network.gradients(inputs, mask, logit_grads)
    for values, gradient in zip(
        [*network.parameters, inputs], [*param_grads, input_grads]
    ):
        for index in np.ndindex(values.shape):
            baseline = logit_grads @ network.logits(inputs, mask)
            values[index] += 1e-7
            delta = logit_grads @ network.logits(inputs, mask) - baseline
            assert gradient[index] == pytest.approx(delta / 1e-7, abs=1e-4)


@pytest.mark.parametrize("count", [0, 1, 64, 65, 112, 113, 1000])
def test_windows_cover_every_word_and_overlap(count):
    windows = toxicity.Windows.over(np.array([7]), np.array([count]))
    assert set(windows.places[windows.present]) == set(range(7, 7 + count))
    assert all(0 < stride < toxicity.WINDOW for stride in np.diff(windows.start))


def test_classifies_held_out_documents_with_unseen_inflections(spark, model):
    rows = generate_corpus(random.Random(2), 300, ["ed", "ington"])
    scores = toxicity.score_toxicity(documents(spark, rows), model).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in scores) >= 297


def test_detects_toxicity_at_end_of_long_document_and_keeps_edge_cases(spark, model):
    toxic_row = (
        1,
        generate_text(random.Random(3), 20_000) + " grolb ka fnurzish ki grolber",
    )
    docs_df = with_conflicting_columns(
        documents(spark, [toxic_row, *generate_edge_case_rows()])
    )
    scores = {
        row.doc_id: row for row in toxicity.score_toxicity(docs_df, model).collect()
    }
    assert scores[1].score > 0.5 and scores[1].worst_window == 20_005 - toxicity.WINDOW
    assert scores[9001][1:] == scores[9002][1:] == (0.0, 0, None)
    assert_same_rows(
        toxicity.drop_toxic(docs_df, model), docs_df.filter("NOT doc_id <=> 1")
    )


def test_fitting_large_vocabulary_uses_bounded_memory():
    rng = random.Random(4)
    texts = pa.array([rng.randbytes(600).hex(" ", 6).encode() for _ in range(2000)])
    peak_bytes = measure_peak_bytes(
        lambda: toxicity.fit_toxicity(texts, np.arange(len(texts)) % 2 == 0)
    )
    assert peak_bytes < 30 * texts.nbytes


def test_reading_examples_in_chunks_does_not_change_model(monkeypatch):
    texts = pa.array(
        [
            b"",
            *(text.encode() for _, text in generate_corpus(random.Random(5), 50, [""])),
            b"",
        ]
    )
    is_toxic = np.arange(len(texts)) % 5 == 1
    unchunked_model = toxicity.fit_toxicity(texts, is_toxic)
    monkeypatch.setattr(toxicity, "_BYTES_AT_ONCE", 100)
    np.testing.assert_equal(
        toxicity.fit_toxicity(texts, is_toxic).parameters, unchunked_model.parameters
    )


def test_empty_input(spark):
    untrained_model = toxicity.train_toxicity(documents(spark, []), labels(spark, []))
    assert (
        toxicity.score_toxicity(documents(spark, []), untrained_model).collect() == []
    )
    assert (
        toxicity.drop_toxic(
            documents(spark, [(1, "grolb"), (2, None)]), untrained_model
        ).count()
        == 2
    )
