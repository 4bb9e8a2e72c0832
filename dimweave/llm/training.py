"""Shared classifier training utilities: bounded stratified sampling and an optimiser."""

from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from dimweave.llm.corpus import doc_id
from dimweave.plans.constants import create_literal_df

MAX_LABELS = 500
# Per-example overhead added to the text size, so that empty texts also count towards the budget.
EXAMPLE_BYTES = 100

_BUCKETS_PER_DOUBLING = 4
_MAX_BUCKETS = MAX_LABELS * 64 * _BUCKETS_PER_DOUBLING


def sample_per_label(df: DataFrame, cost: Column, budget: int) -> DataFrame:
    """Return a deterministic sample stratified by ``label``, splitting ``budget`` equally.

    Rows are hashed into buckets of exponentially increasing size, and whole buckets are selected
    if their ``cost`` fits the remaining budget. A label's first bucket is always selected. Adds the
    hash as ``draw`` and the label's total row count as ``label_rows``. Rows are deduplicated.
    """
    bucket_expr = floor(
        log2(shiftrightunsigned("draw", 1) + 1.0) * _BUCKETS_PER_DOUBLING
    )
    df = df.withColumn("draw", xxhash64("*")).withColumn("lot", bucket_expr)
    stats_df = df.groupBy("label", "lot").agg(
        count("*").alias("label_rows"), F.sum(cost)
    )
    bucket_stats = sorted(stats_df.limit(_MAX_BUCKETS + 1).collect())
    label_groups = [
        list(buckets) for _, buckets in groupby(bucket_stats, lambda row: row.label)
    ]
    if len(bucket_stats) > _MAX_BUCKETS or len(label_groups) > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")

    selected = []
    for buckets in label_groups:
        remaining = budget / len(label_groups)
        label_rows = sum(row.label_rows for row in buckets)
        for label, bucket_id, _, bucket_cost in buckets:
            if bucket_cost <= remaining or bucket_id == buckets[0].lot:
                selected.append((label, bucket_id, label_rows))
                remaining -= bucket_cost
    selected = create_literal_df(df.sparkSession, selected, stats_df.schema[:3])
    return (
        df.join(broadcast(selected), ["label", "lot"])
        .drop("lot")
        .dropDuplicates(["draw"])
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``doc_id``, ``text``, ``label`` and ``label_rows`` for up to ``max_examples`` docs.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Rows with a null in either are dropped and
    conflicting labels resolve to 1. If several texts share an id, the maximum is used.
    """
    doc_labels = labels.select(
        doc_id(), (col("label").cast("int") > 0).alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = sample_per_label(doc_labels, lit(1), max_examples).drop("draw")
    texts = docs.select(doc_id(), "text").join(broadcast(sample), "doc_id")
    return texts.groupBy(*sample.columns).agg(F.max("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the given parameters in place."""

    def __init__(self, parameters: list[np.ndarray], weight_decay: float = 0.0):
        self._parameters = parameters
        self._decay = weight_decay
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        state = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for parameter, gradient, first_moment, second_moment in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter *= 1 - learning_rate * self._decay
            parameter -= (
                learning_rate
                * correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
