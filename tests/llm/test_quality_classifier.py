"""Test word vector similarity and the quality classifier's accuracy on held-out synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from dimweave.llm.quality_classifier import fit_network, train_quality
from dimweave.llm.training import sample_per_label
from dimweave.llm.word_vectors import DIMENSIONS, build_word_vectors
from dimweave.plans.constants import create_literal_df
from tests.llm.made_up import (
    documents,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

JUNK_TRANSFORMS = (str.upper, "{0}###".format, "{0} |".format, "{0} {0} {0}".format)


def generate_corpus(rng: random.Random, count: int) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fourth document is low quality."""
    rows = []
    for doc_id in range(count):
        transform = str if doc_id % 4 else rng.choice(JUNK_TRANSFORMS)
        words = generate_text(
            rng, rng.randint(10, 120), rng.choice(["ka", "öl"])
        ).split()
        rows.append((doc_id, " ".join(map(transform, words))))
    return rows


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, label int")


def test_similar_contexts_give_similar_vectors_regardless_of_partitioning(spark):
    rows = [
        (1, "the small cat sleeps here"),
        (2, "the small dog sleeps here"),
        (3, "12 # tax = 9"),
    ]
    vectors, single_partition_vectors = (
        build_word_vectors(documents(spark, rows, num_partitions))
        for num_partitions in (3, 1)
    )
    cat, dog, tax = vectors.pool(pa.array([b"cat", b"dog", b"tax"]))[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and cat @ tax < 0.6
    assert np.array_equal(vectors.table, single_partition_vectors.table)


def test_scores_held_out_documents_and_edge_cases(spark):
    rows = generate_corpus(random.Random(1), 600) + generate_edge_case_rows()
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    label_rows += [(1, 0), (None, 1), (2, None), (9001, 0), (9006, 1), (123_456, 1)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    model = train_quality(docs_df, labels(spark, label_rows), most_examples=300)

    scores = docs_df.select("doc_id", model.score(col("text"))).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert (
        sum(
            (scores_by_id[doc_id] >= 0.3) == (doc_id % 4 > 0)
            for doc_id in range(400, 600)
        )
        >= 198
    )
    assert (
        scores_by_id[9001] == pytest.approx(scores_by_id[9002])
        and scores_by_id[9010] > 0.5
    )


def test_probabilities_are_calibrated_with_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 30))
    targets = (rng.random(6000) < np.where(features[:, 0] > 0, 0.85, 0.15)).astype(int)
    network = fit_network(features[:2000], targets[:2000], np.ones(2000))
    probabilities = network.probabilities(features[2000:])
    accuracy = ((probabilities > 0.5) == targets[2000:]).mean()
    assert network.temperature > 1
    assert np.maximum(probabilities, 1 - probabilities).mean() == pytest.approx(
        accuracy, abs=0.05
    )


def test_stratified_sample_is_bounded_and_keeps_rare_labels(spark):
    df = spark.range(5000).selectExpr("id", "IF(id < 3, 'rare', 'common') AS label")
    counts_df = sample_per_label(df, lit(2), 400).groupBy("label", "label_rows").count()
    common, rare = sorted(counts_df.collect())
    assert rare == ("rare", 3, 3) and common[1] == 4997 and 75 <= common[2] <= 100


def test_empty_input(spark):
    model = train_quality(documents(spark, []), labels(spark, []))
    assert documents(spark, []).select(model.score(col("text"))).collect() == []
    assert (
        documents(spark, [(1, None)]).select(model.score(col("text"))).first()[0] == 0.5
    )
