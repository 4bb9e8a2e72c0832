"""Test forward-backward against path enumeration, and the model against plain Python counts."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from dimweave.llm.language_model import score_texts, train_language_model
from dimweave.llm.markov import first_token_mask, forward, forward_backward
from tests.llm import made_up
from tests.llm.made_up import (
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

END_TOKEN = None


def tokenize_text(text: str | None) -> list:
    return [*made_up.split_on_whitespace(made_up.ascii_lower(text)), END_TOKEN]


def reference_log10_likelihood(emissions, start, transition) -> float:
    total, prior = 0.0, start
    for column in emissions.T:
        joint = prior * column
        total += math.log10(joint.sum())
        prior = joint / joint.sum() @ transition
    return total


def test_posteriors_match_path_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 4, 5, 5, 10])
    emissions, start, transition = (rng.random(shape) for shape in ((3, 10), 3, (3, 3)))
    posteriors = np.zeros((3, 10))
    transition_counts = np.zeros((3, 3))
    log_likelihood = 0.0
    for positions in (list(range(a, b)) for a, b in pairwise(offsets) if a < b):
        weights = {
            path: start[path[0]]
            * emissions[path, positions].prod()
            * math.prod(transition[state_pair] for state_pair in pairwise(path))
            for path in product(range(3), repeat=len(positions))
        }
        total = sum(weights.values())
        log_likelihood += math.log(total)
        for path, weight in weights.items():
            posteriors[path, positions] += weight / total
            for state_pair in pairwise(path):
                transition_counts[state_pair] += weight / total

    actual = forward_backward(emissions, first_token_mask(offsets), start, transition)
    assert actual == (
        pytest.approx(posteriors),
        pytest.approx(transition_counts),
        pytest.approx(log_likelihood),
    )


@pytest.mark.parametrize("leak", [0.3, 1e-30], ids=["forgetful", "never_forgetting"])
def test_forward_is_exact_for_sequence_spanning_many_chunks(leak):
    emissions = np.random.default_rng(2).uniform(0.98, 1, (2, 3000))
    start = np.array([0.99, 0.01])
    transition = np.array([[1 - leak, leak], [leak, 1 - leak]])
    _, scales = forward(
        emissions, first_token_mask(np.array([0, 3000])), start, transition
    )
    expected = reference_log10_likelihood(emissions, start, transition)
    assert np.log10(scales).sum() == pytest.approx(expected, abs=1e-9)


def test_training_increases_likelihood_and_scores_match_reference(spark):
    rng = random.Random(3)
    texts = [
        generate_text(rng, rng.randint(1, 150), rng.choice(["ka", "жа"]))
        for _ in range(330)
    ]
    training = [*enumerate(texts[:300]), *generate_edge_case_rows()]
    held_out = list(enumerate(texts[300:], 300))
    model = train_language_model(
        documents(spark, training), 3, iterations=3, frequent_words=400
    )
    assert all(prev < curr for prev, curr in pairwise(model.history))

    counts = Counter(token for row in training for token in tokenize_text(row[1]))
    token_ids = {
        word.decode(): n for n, word in enumerate(model.frequent.to_pylist(), 2)
    } | {END_TOKEN: 0}
    total_mass = counts.total() + 0.5 * (len(counts) + 1)
    rare_mass = (
        sum(n + 0.5 for token, n in counts.items() if token not in token_ids) + 0.5
    )
    expected = []
    for _, text, *_ in training + held_out:
        tokens, hmm = tokenize_text(text), model.chain
        emissions = hmm.emission[:, [token_ids.get(token, 1) for token in tokens]]
        emissions *= [
            1 if t in token_ids else (counts[t] + 0.5) / rare_mass for t in tokens
        ]
        score = reference_log10_likelihood(emissions, hmm.start, hmm.transition)
        unigram = sum(
            math.log10((counts[token] + 0.5) / total_mass) for token in tokens
        )
        expected.append(
            (len(tokens), sum(token in counts for token in tokens), score, unigram)
        )

    docs = with_conflicting_columns(documents(spark, training + held_out))
    rows = score_texts(docs, model).collect()
    actual = sorted(
        (row.n_tokens, row.n_known, row.score, row.unigram_score) for row in rows
    )
    assert model.train_tokens == counts.total()
    assert np.array(actual) == pytest.approx(np.array(sorted(expected)), rel=1e-9)
    assert (
        sum(
            row.score - row.unigram_score
            for row in rows
            if row.doc_id in range(300, 330)
        )
        > 0
    )


def test_handles_empty_corpus(spark):
    model = train_language_model(documents(spark, []), iterations=1)
    assert score_texts(documents(spark, []), model).collect() == []
    [row] = score_texts(documents(spark, [(1, "all unseen")]), model).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and row.score == pytest.approx(
        math.log10(1 / 8)
    )
