"""TF-IDF vectors over word shingles, and their weighted MinHash signatures.

Signatures use improved consistent weighted sampling (Ioffe, 2010): the probability that two texts
match in a sample equals their weighted Jaccard similarity.
"""

from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dimweave.llm import arrays
from dimweave.llm.tasks import Batches, chunk_batches, sum_over_partitions, encode_utf8
from dimweave.llm.words import split_words, hash_words

FREQUENCY_BITS = 20
# Smoothing term added to every shingle's relative document frequency. Without it, a large cluster
# of near-duplicates would downweight exactly the shingles that its members share.
BACKGROUND_SHARE = 0.02

_DRAW_BITS = 11
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class ShingleVectors:
    """Sparse vectors holding each text's distinct shingle hashes, ascending, and their weights."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counted(cls, texts: pa.Array, shingle_words: int) -> "ShingleVectors":
        """Build count vectors. A text with 1 to ``shingle_words`` words yields a single shingle."""
        words = split_words(texts)
        padding = shingle_words - 1
        padded = np.insert(
            hash_words(words.spellings), np.repeat(words.offsets[1:], padding), 0
        )
        counts = np.maximum(words.counts - padding, words.counts > 0)
        starts = arrays.concat_ranges(
            words.offsets[:-1] + padding * np.arange(len(texts)), counts
        )
        hashes = arrays.SubstringHashes(padded).between(starts, starts + shingle_words)
        hashes = arrays.splitmix64(hashes)
        offsets = arrays.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        run_starts = arrays.find_run_starts(hashes, arrays.lengths_to_run_ids(counts))
        term_freqs = np.diff(run_starts, append=len(hashes))
        return cls(hashes[run_starts], term_freqs, np.searchsorted(run_starts, offsets))

    def similarities(self, text_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Compute a text's exact weighted Jaccard similarity to others. All must have shingles."""
        span = slice(self.offsets[text_id], self.offsets[text_id + 1])
        shingles = self.shingles[span]
        weights = self.weights[span]
        counts = self.offsets[other_ids + 1] - self.offsets[other_ids]
        indices = arrays.concat_ranges(self.offsets[other_ids], counts)
        starts = arrays.lengths_to_offsets(counts)[:-1]
        other_shingles = self.shingles[indices]
        other_weights = self.weights[indices]
        positions = np.searchsorted(shingles[:-1], other_shingles)
        min_weights = np.minimum(weights[positions], other_weights) * (
            shingles[positions] == other_shingles
        )
        intersection = np.add.reduceat(min_weights, starts)
        return intersection / (
            weights.sum() + np.add.reduceat(other_weights, starts) - intersection
        )

    def signatures(self, samples: int) -> pa.Array:
        """Return ``samples`` 32-bit values per text as bytes, empty if the text has no shingles."""
        non_empty_ids = np.flatnonzero(np.diff(self.offsets))
        min_hashes = np.empty((len(non_empty_ids), samples), np.uint64)
        log_weights = np.log(self.weights).astype(np.float32)[:, None]
        for row, text_id in enumerate(non_empty_ids):
            span = slice(self.offsets[text_id], self.offsets[text_id + 1])
            min_hashes[row] = _weighted_samples(
                self.shingles[span], log_weights[span], samples
            )
        sizes = np.where(np.diff(self.offsets), samples, 0)
        values = arrays.splitmix64(min_hashes.ravel()).astype(np.uint32)
        return arrays.binary_array(values, arrays.lengths_to_offsets(sizes))


@dataclass(frozen=True)
class TfIdf:
    """A fixed-size table of inverse document frequencies, indexed by shingle hash."""

    shingle_words: int
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> ShingleVectors:
        tf = ShingleVectors.counted(texts, self.shingle_words)
        idf = self.idf[arrays.top_bits(tf.shingles, FREQUENCY_BITS)]
        return ShingleVectors(tf.shingles, tf.weights * idf, tf.offsets)


def fit_tf_idf(docs: DataFrame, shingle_words: int) -> TfIdf:
    """Fit IDF weights for hashed shingles over the whole corpus, without shuffling shingles.

    Hash collisions inflate document frequencies. As a fraction of all documents, that error does
    not grow with the corpus: it is about 0.05% for texts of 500 words.
    """
    texts = docs.select(encode_utf8(col("text")).alias("text"))
    count_fn = partial(_count_documents, shingle_words=shingle_words)
    totals = sum_over_partitions(texts, count_fn, (1 << FREQUENCY_BITS) + 1)
    doc_freqs = (totals[:-1] + 1) / (totals[-1] + 1)
    return TfIdf(
        shingle_words,
        np.log1p(np.e / (doc_freqs + BACKGROUND_SHARE)).astype(np.float32),
    )


def _count_documents(batches: Batches, totals: np.ndarray, shingle_words: int) -> None:
    for batch in chunk_batches(batches):
        shingles = ShingleVectors.counted(batch["text"], shingle_words).shingles
        np.add.at(
            totals, arrays.top_bits(shingles, FREQUENCY_BITS).astype(np.intp), 1.0
        )
        totals[-1] += len(batch)


def _weighted_samples(
    shingles: np.ndarray, log_weights: np.ndarray, samples: int
) -> np.ndarray:
    """Return each sample's minimum-rank shingle hash, combined with its quantised log weight."""
    r_table, beta_table, log_c_table = _build_sampling_tables(samples)
    columns = np.arange(samples)
    min_ranks = np.full(samples, np.inf, np.float32)
    min_hashes = np.zeros(samples, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        chunk = slice(start, start + _SHINGLE_BATCH_SIZE)
        rows = shingles[chunk].view(np.uint16).reshape(-1, 4) % (1 << _DRAW_BITS)
        r = r_table.take(rows[:, 0], 0)
        beta = beta_table.take(rows[:, 1], 0)
        levels = np.floor(log_weights[chunk] / r + beta)
        ranks = log_c_table.take(rows[:, 2], 0) - r * (levels - beta + 1)
        best = ranks.argmin(axis=0)
        candidates = shingles[chunk][best] + levels[best, columns].astype(
            np.int64
        ).view(np.uint64)
        min_hashes = np.where(ranks[best, columns] < min_ranks, candidates, min_hashes)
        min_ranks = np.minimum(min_ranks, ranks[best, columns])
    return min_hashes


@cache
def _build_sampling_tables(samples: int) -> tuple[np.ndarray, ...]:
    """Build tables of Ioffe's r, beta and ln c, each indexed by separate bits of a shingle hash."""
    rng = np.random.default_rng(0)
    shape = (1 << _DRAW_BITS, samples)
    tables = rng.gamma(2, 1, shape), rng.random(shape), np.log(rng.gamma(2, 1, shape))
    return tuple(table.astype(np.float32) for table in tables)
