"""Toxicity scoring with a bidirectional GRU over sliding windows.

Each word is represented as the sum of its own embedding and the embeddings of its character affixes
and trigrams, so inflected and out-of-vocabulary forms are recognised. Every window of a text gets a
logit, and the text's logit is the log of their mean odds: one clearly toxic passage dominates a
long text, while weak signals do not accumulate with length. Training needs only document labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from dimweave.llm import arrays
from dimweave.llm.corpus import doc_id, store
from dimweave.llm.gru import AttentiveGru
from dimweave.llm.spelling import FEATURE_BITS, Spellings
from dimweave.llm.tasks import Batches, map_batches, map_texts, encode_utf8
from dimweave.llm.training import (
    EXAMPLE_BYTES,
    Adam,
    sample_labelled_texts,
    sample_per_label,
    sigmoid,
)
from dimweave.llm.words import NOT_ALPHANUMERIC, split_words
from dimweave.plans.scratch import scratch_scope

THRESHOLD = 0.5
WINDOW, STRIDE = 64, 48
MAX_EXAMPLES = 20_000
SAMPLE_BYTES = 8 << 20

_MAX_AFFIX_LENGTH = 7
_EMBEDDING, _HIDDEN = 8, 8
_WINDOWS_AT_ONCE, _BYTES_AT_ONCE = 512, 1 << 17
_FEWEST_STEPS, _MOST_STEPS = 60, 120
_TEXTS_PER_LABEL = 16
_UNFAMILIAR_TEXTS = 1
_WINDOWS_PER_STEP = 96
_LONG_TEXT_WORDS = 2000
_NETWORK_RATE, _EMBEDDING_RATE = 0.05, 0.1
# Soft cutoff on the likelihood-ratio statistic for trusting a feature's association with the label.
_SIGNIFICANCE_THRESHOLD = 18.0
_SCORE_SCHEMA = "struct<score: double, n_windows: long, worst_window: long>"


@dataclass(frozen=True)
class Windows:
    """Sliding windows covering a batch of texts. A text's last window is aligned to its end."""

    text: np.ndarray
    start: np.ndarray
    # Shape (step, window): word positions, and a mask that is false where a short text is padded.
    places: np.ndarray
    present: np.ndarray

    @classmethod
    def over(cls, offsets: np.ndarray, word_counts: np.ndarray) -> "Windows":
        max_starts = np.maximum(word_counts - WINDOW, 0)
        window_counts = -(-max_starts // STRIDE) + (word_counts > 0)
        text_ids = arrays.lengths_to_run_ids(window_counts)
        starts = np.minimum(
            arrays.concat_ranges(0, window_counts) * STRIDE, max_starts[text_ids]
        )
        positions = starts + np.arange(WINDOW)[:, None]
        mask = positions < word_counts[text_ids]
        return cls(text_ids, starts, offsets[text_ids] + positions * mask, mask)

    def inputs(
        self, vectors: np.ndarray, ids: np.ndarray, selection: slice | np.ndarray
    ) -> tuple:
        """Return the network inputs and padding mask for the selected windows of word ``ids``."""
        mask = self.present[:, selection]
        return vectors.take(ids[:, selection], axis=1) * mask, mask


@dataclass(frozen=True)
class ToxicityModel:
    embeddings: np.ndarray
    network: AttentiveGru

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ToxicityModel":
        """Initialise a model that classifies every text as non-toxic."""
        network = AttentiveGru.untrained(_EMBEDDING, _HIDDEN, rng)
        network.bias[:] = -2
        return cls(np.zeros((1 << FEATURE_BITS, _EMBEDDING), np.float32), network)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.network.parameters]

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's score, window count and the word offset of its most toxic window."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        windows = Windows.over(words.offsets, words.counts)
        vectors = Spellings.of(words.vocabulary, _MAX_AFFIX_LENGTH).embed(
            self.embeddings
        )
        odds = self.window_odds(windows, vectors, words.ids[windows.places])
        counts = np.bincount(windows.text, minlength=len(texts))
        mean_odds = np.bincount(windows.text, odds, len(texts)) / np.maximum(counts, 1)
        ranked_starts = np.append(windows.start[np.lexsort((-odds, windows.text))], 0)
        worst_window = pa.array(
            ranked_starts[arrays.lengths_to_offsets(counts)[:-1]], mask=counts == 0
        )
        columns = [mean_odds / (1 + mean_odds), counts, worst_window]
        return pa.StructArray.from_arrays(
            columns, ["score", "n_windows", "worst_window"]
        )

    def window_odds(
        self, windows: Windows, vectors: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        logits = np.empty(len(windows.text))
        for start in range(0, len(logits), _WINDOWS_AT_ONCE):
            chunk = slice(start, start + _WINDOWS_AT_ONCE)
            logits[chunk] = self.network.logits(*windows.inputs(vectors, ids, chunk))
        return np.exp(logits)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document for toxicity across all of its windows.

    Returns ``doc_id``, ``score`` (0 to 1), ``n_windows`` and ``worst_window`` for each row.
    ``worst_window`` is the word offset of the most toxic window, with ties going to the earliest.
    A text that is null or has no words scores 0 and has no windows. Duplicate rows get the same
    score, empty input yields no rows, and other columns are ignored.
    """
    prediction = map_texts(model.judge, col("text"), _SCORE_SCHEMA).alias("verdict")
    return docs.select(doc_id(), prediction).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(
        map_texts(model.judge, col("text"), _SCORE_SCHEMA).score < threshold
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most_examples: int = MAX_EXAMPLES,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on up to ``most_examples`` whole documents totalling about ``sample_bytes``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null labels are dropped, and conflicting
    labels resolve to 1. If either class has no examples, the model always predicts non-toxic.

    Training runs on the bounded sample in one task. Only the fixed-size parameters are collected.
    """
    labelled = sample_labelled_texts(docs, labels, most_examples)
    labelled = labelled.select(
        "doc_id", "label", encode_utf8(col("text")).alias("text")
    )
    with scratch_scope():
        cost = length("text") + EXAMPLE_BYTES
        sample = sample_per_label(store(labelled, "labelled"), cost, sample_bytes)
        sample = (
            sample.repartition(1).sortWithinPartitions("draw").select("text", "label")
        )
        fitted = map_batches(
            sample, _fit_parameters, "number int, values binary"
        ).toArrow()
    model = ToxicityModel.untrained(np.random.default_rng(0))
    for index, values in zip(
        fitted["number"].to_pylist(), fitted["values"], strict=True
    ):
        model.parameters[index].flat = np.frombuffer(values.as_buffer(), np.float32)
    return model


def fit_toxicity(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    """Fit a model by minimising cross-entropy over class-balanced mini-batches."""
    rng = np.random.default_rng(0)
    model = ToxicityModel.untrained(rng)
    words, counts = _dictionary_encode_words(texts)
    class_indices = [
        np.flatnonzero((is_toxic == label) & (counts > 0)) for label in (False, True)
    ]
    if not all(map(len, class_indices)):
        return model

    all_ids = words.indices.to_numpy()
    offsets = arrays.lengths_to_offsets(counts)
    all_spellings = Spellings.joined(
        [
            Spellings.of(words.dictionary[chunk], _MAX_AFFIX_LENGTH)
            for chunk in _parts(words.dictionary)
        ]
    )
    model.embeddings[:, 0] = _initial_feature_weights(
        np.split(all_ids, offsets[1:-1]), all_spellings, is_toxic
    )
    optimiser = Adam(model.network.parameters)
    # Use fewer steps on small training sets to avoid overfitting.
    num_steps = np.clip(2 * min(map(len, class_indices)), _FEWEST_STEPS, _MOST_STEPS)
    batches = np.hstack(
        [
            _sample_texts(rng, indices, counts[indices], num_steps)
            for indices in class_indices
        ]
    )
    for step, batch in enumerate(batches):
        windows = Windows.over(offsets[batch], counts[batch])
        vocabulary, ids = np.unique(all_ids[windows.places], return_inverse=True)
        spellings = all_spellings.take(vocabulary)
        # Mask all words of some non-toxic texts so that out-of-vocabulary text scores as non-toxic.
        vectors = np.pad(spellings.embed(model.embeddings), ((0, 0), (0, 1)))
        ids[:, windows.text < _UNFAMILIAR_TEXTS] = len(vocabulary)
        logit_grads = _logit_gradients(
            model.window_odds(windows, vectors, ids), windows.text, is_toxic[batch]
        )

        # A few windows account for nearly all of the gradient, so backpropagate only through those.
        top_windows = np.argsort(-np.abs(logit_grads))[:_WINDOWS_PER_STEP]
        inputs, mask = windows.inputs(vectors, ids, top_windows)
        network_grads, input_grads = model.network.gradients(
            inputs, mask, logit_grads[top_windows]
        )
        word_grads = arrays.sum_by_group(
            ids[:, top_windows][mask], input_grads[:, mask], vectors.shape[1]
        )
        rows, embedding_grads = spellings.table_gradient(word_grads[:, :-1])
        lr_scale = min(1.0, 2 * (1 - step / num_steps))
        optimiser.step(network_grads, lr_scale * _NETWORK_RATE)
        model.embeddings[rows] -= lr_scale * _EMBEDDING_RATE * embedding_grads
    return model


def _fit_parameters(batches: Batches) -> Iterator[list]:
    """Fit a model on all batches and yield one row per parameter, or nothing for empty input."""
    if examples := list(batches):
        sample = pa.concat_batches(examples)
        model = fit_toxicity(
            sample["text"], sample["label"].to_numpy(zero_copy_only=False)
        )
        for index, values in enumerate(model.parameters):
            yield [[index], [values.tobytes()]]


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words encoded against a shared vocabulary, and the word count of each text."""
    word_chunks = []
    counts = np.zeros(len(texts), np.int64)
    for chunk in _parts(texts):
        words = split_words(texts[chunk], NOT_ALPHANUMERIC)
        word_chunks.append(words.spellings)
        counts[chunk] = words.counts
    return (
        pa.chunked_array(word_chunks, pa.binary()).dictionary_encode().combine_chunks(),
        counts,
    )


def _parts(values: pa.Array) -> Iterator[slice]:
    """Slice into small chunks, as tokenizing and hashing use tens of times the input's memory."""
    return arrays.chunk_slices(arrays.get_binary_buffers(values)[1], _BYTES_AT_ONCE)


def _sample_texts(
    rng: np.random.Generator, text_ids: np.ndarray, lengths: np.ndarray, num_steps: int
) -> np.ndarray:
    """Sample one label's texts for each step, downweighting very long ones as they cost more."""
    weights = 1 / np.maximum(lengths, _LONG_TEXT_WORDS)
    return rng.choice(
        text_ids, (num_steps, _TEXTS_PER_LABEL), p=weights / weights.sum()
    )


def _logit_gradients(
    odds: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the texts' mean cross-entropy with respect to each window's logit."""
    total_odds = np.bincount(text_ids, odds)
    errors = (sigmoid(np.log(total_odds / np.bincount(text_ids))) - is_toxic) / len(
        is_toxic
    )
    return (errors[text_ids] * odds / total_odds[text_ids]).astype(np.float32)


def _initial_feature_weights(
    texts: list[np.ndarray], spellings: Spellings, is_toxic: np.ndarray
) -> np.ndarray:
    """Compute initial feature weights: log-count ratios scaled by statistical significance.

    A toxic text may have only two informative words among thousands. With these weights, the
    network finds them in far fewer examples and steps than with random initialisation.
    """
    doc_freqs = np.zeros((2, 1 << FEATURE_BITS))
    for label, ids in zip(is_toxic, texts, strict=True):
        doc_freqs[int(label), spellings.take(ids).features] += 1
    priors = doc_freqs.sum(axis=1, keepdims=True) / doc_freqs.sum()
    log_lift = np.log((doc_freqs + priors) / ((doc_freqs.sum(axis=0) + 1) * priors))
    statistic = 2 * (doc_freqs * log_lift).sum(axis=0)
    return (
        0.25
        * np.maximum(log_lift[1] - log_lift[0] - 1, 0)
        * sigmoid((statistic - _SIGNIFICANCE_THRESHOLD) / 2)
    )
