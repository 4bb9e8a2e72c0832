"""A quality classifier: a two-layer network on pooled word vectors, with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from dimweave.llm.arrays import binary_array, get_binary_buffers
from dimweave.llm.tasks import map_texts
from dimweave.llm.training import Adam, sample_labelled_texts, sigmoid
from dimweave.llm.word_vectors import POOLED_SIZE, WordVectors, build_word_vectors

MAX_EXAMPLES = 20_000

_HIDDEN_SIZE = 32
_STEPS = 1500
_BATCH = 128
_RATE = 0.01
_DECAY = 0.1
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 61)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    spread: np.ndarray
    # The weights and biases of the hidden layer, followed by those of the output layer.
    layers: list[np.ndarray]
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._activations(features)[2] / self.temperature)

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each array in ``layers``."""
        inputs, hidden, logits = self._activations(features)
        output_grad = (sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(output_grad, self.layers[2]) * (hidden > 0)
        return [
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            output_grad @ hidden,
            output_grad.sum(keepdims=True),
        ]

    def _activations(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.layers[0] + self.layers[1], 0)
        return inputs, hidden, hidden @ self.layers[2] + self.layers[3]


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for each full text.

        Null is treated as empty text, and identical texts get equal scores. Only ``text`` is read.
        """
        return map_texts(self._score, text, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.network.probabilities(self.vectors.pool(texts)))


def train_quality(
    docs: DataFrame, labels: DataFrame, most_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Build word vectors from all ``docs`` and train on at most ``most_examples`` documents.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null labels are dropped, and 1 takes
    precedence if a document has both. Only pooled vectors are collected to the driver, never texts.
    With no training examples (e.g. an empty table), every text scores 0.5.
    """
    vectors = build_word_vectors(docs)

    def pool(texts: pa.Array) -> pa.Array:
        return binary_array(
            vectors.pool(texts).ravel(), np.arange(len(texts) + 1) * POOLED_SIZE
        )

    examples = sample_labelled_texts(docs, labels, most_examples).select(
        xxhash64("doc_id").alias("draw"),
        "label",
        "label_rows",
        map_texts(pool, col("text"), "binary").alias("pooled"),
    )
    table = examples.toArrow().sort_by("draw")
    features = get_binary_buffers(table["pooled"].combine_chunks())[0].view(np.float32)
    targets = table["label"].to_numpy().astype(int)
    # Reweight to correct for the sample's bias towards the minority class.
    weights = table["label_rows"].to_numpy() / np.bincount(targets)[targets]
    return QualityModel(
        vectors, fit_network(features.reshape(-1, POOLED_SIZE), targets, weights)
    )


def fit_network(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Network:
    """Train on 80% of the weighted examples and calibrate the temperature on the rest."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_SIZE))
    layers = [
        hidden_weights,
        np.zeros(_HIDDEN_SIZE),
        np.zeros(_HIDDEN_SIZE),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), layers)
    network = Network(features.mean(axis=0), features.std(axis=0) + 0.01, layers)

    held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    train_weights = weights * ~held_out
    batches = rng.choice(
        len(labels), (_STEPS, _BATCH), p=train_weights / train_weights.sum()
    )
    optimiser = Adam(layers, _DECAY)
    for step, batch in enumerate(batches):
        optimiser.step(
            network.gradients(features[batch], labels[batch]),
            _RATE * (1 - step / _STEPS),
        )
    return _calibrate_temperature(
        network, features[held_out], labels[held_out], weights[held_out]
    )


def _calibrate_temperature(
    network: Network, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Network:
    """Grid-search the temperature. Platt's label smoothing keeps it finite on separable data."""
    if not len(labels):
        return network
    smoothing = 1 / (np.bincount(labels)[labels] + 2)
    targets = np.where(labels, 1 - smoothing, smoothing)

    def loss(candidate: Network) -> float:
        probs = candidate.probabilities(features).clip(1e-12, 1 - 1e-12)
        return -weights @ (targets * np.log(probs) + (1 - targets) * np.log1p(-probs))

    return min(
        (replace(network, temperature=float(value)) for value in _TEMPERATURES),
        key=loss,
    )
