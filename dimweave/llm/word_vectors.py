"""Word vectors built by random indexing over a whole corpus and pooled per document.

Every word has a sparse random *index vector*. Its *context vector* is the sum of the index vectors
of all its neighbours in the corpus, rotated by their distance (Sahlgren, Holst and Kanerva, 2008).
Each word is indexed by both spelling and word shape, so that rare and out-of-vocabulary words also
get a useful vector. Both are hashed into a fixed-size table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dimweave.llm import arrays
from dimweave.llm.tasks import Batches, chunk_batches, sum_over_partitions, encode_utf8
from dimweave.llm.words import TokenizedTexts, split_words, hash_words

SLOT_BITS = 14
DIMENSIONS = 32
CONTEXT_RADIUS = 2

_NUM_SLOTS = 2 << SLOT_BITS
# Upper bin edges for the histogram of cosine similarities between adjacent words.
_COSINE_EDGES = np.array([0.3, 0.5, 0.7, 0.8, 0.9, 0.97, 0.99999], np.float32)
POOLED_SIZE = 2 * DIMENSIONS + len(_COSINE_EDGES) + 2
_WORD_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class WordVectors:
    """L2-normalised context vectors: spelling slots first, then word shape slots."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean vector, adjacent-word cosine histogram and 1/sqrt(word count)."""
        words = split_words(texts, lower=False)
        slots = _get_word_slots(words).T
        text_ids = arrays.lengths_to_run_ids(words.counts)
        sums = np.zeros((len(texts), 2 * DIMENSIONS))
        cosines = np.zeros(len(text_ids), np.float32)
        for start in range(0, len(text_ids), _WORD_BATCH_SIZE):
            batch_text_ids = text_ids[start : start + _WORD_BATCH_SIZE]
            vectors = self.table.take(
                slots[start : start + _WORD_BATCH_SIZE + 1], axis=0
            )
            vectors = vectors.reshape(-1, 2 * DIMENSIONS)
            run_starts = arrays.find_run_starts(batch_text_ids)
            sums[batch_text_ids[run_starts]] += np.add.reduceat(
                vectors[: len(batch_text_ids)], run_starts
            )
            dot_products = np.einsum("ij,ij->i", vectors[:-1], vectors[1:])
            cosines[start : start + len(dot_products)] = dot_products / 2

        pairs = np.flatnonzero(text_ids[:-1] == text_ids[1:])
        histogram = np.zeros((len(texts), len(_COSINE_EDGES) + 1))
        bins = text_ids[pairs] * histogram.shape[1] + np.searchsorted(
            _COSINE_EDGES, cosines[pairs]
        )
        np.add.at(histogram.reshape(-1), bins, 1.0)
        lengths = np.maximum(words.counts, 1)[:, None]
        return np.hstack([sums / lengths, histogram / lengths, lengths**-0.5]).astype(
            np.float32
        )


def build_word_vectors(docs: DataFrame) -> WordVectors:
    """Build context vectors for all words in a single pass over the ``text`` column."""
    texts = docs.select(encode_utf8(col("text")).alias("text"))
    contexts = sum_over_partitions(texts, _add_contexts, _NUM_SLOTS * DIMENSIONS)
    contexts = contexts.reshape(_NUM_SLOTS, DIMENSIONS)
    norms = np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    return WordVectors((contexts / norms).astype(np.float32))


def _add_contexts(batches: Batches, contexts: np.ndarray) -> None:
    """Add neighbours' index vectors to ``contexts``. Each has a +1 and a -1 at random positions."""
    plus_dims, minus_dims = np.random.default_rng(0).integers(
        DIMENSIONS, size=(2, _NUM_SLOTS)
    )
    for batch in chunk_batches(batches):
        words = split_words(batch["text"], lower=False)
        slots = _get_word_slots(words)
        row_offsets = slots * DIMENSIONS
        text_ids = arrays.lengths_to_run_ids(words.counts)
        for distance in range(1, CONTEXT_RADIUS + 1):
            same_text = (text_ids[:-distance] == text_ids[distance:]).astype(np.float64)
            left = slice(-distance)
            right = slice(distance, None)
            for word, neighbour, shift in (
                (left, right, distance),
                (right, left, -distance),
            ):
                for dims, increments in (
                    (plus_dims, same_text),
                    (minus_dims, -same_text),
                ):
                    for columns in ((dims + shift) % DIMENSIONS)[slots[:, neighbour]]:
                        for offsets in row_offsets[:, word]:
                            np.add.at(contexts, offsets + columns, increments)


def _get_word_slots(words: TokenizedTexts) -> np.ndarray:
    """Return each word's spelling slot and shape slot, as two rows.

    A shape encodes the bucketed length and the character classes of the first two and last bytes.
    """
    data, offsets = arrays.get_binary_buffers(words.vocabulary)
    char_class = np.minimum(np.arange(256), 128)
    for low, high in ("az", "AZ", "09"):
        char_class[ord(low) : ord(high) + 1] = ord(low)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.minimum((last - first) // 3, 5)
    for position in (first, np.minimum(first + 1, last), last):
        shapes = shapes << 8 | char_class[data[position]]
    spelling_slots = arrays.top_bits(hash_words(words.vocabulary), SLOT_BITS)
    shape_slots = arrays.top_bits(arrays.splitmix64(shapes), SLOT_BITS) + (
        1 << SLOT_BITS
    )
    return (
        np.stack([spelling_slots, shape_slots]).astype(np.intp).take(words.ids, axis=1)
    )
