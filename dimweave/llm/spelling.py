"""Hashed subword features: the full word, its prefixes and suffixes, and its character trigrams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dimweave.llm import arrays

FEATURE_BITS = 18


@dataclass(frozen=True)
class Spellings:
    """Per-word feature indices into an embedding table with ``2 ** FEATURE_BITS`` rows."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, max_affix_length: int) -> "Spellings":
        data, bounds = arrays.get_binary_buffers(words)
        hasher = arrays.SubstringHashes(data)
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        is_char_start[bounds] = True
        byte_offsets = np.flatnonzero(is_char_start)
        char_bounds = np.searchsorted(byte_offsets, bounds)
        word_starts = char_bounds[:-1]
        word_ends = char_bounds[1:]

        def hash_features(
            feature_type: int, starts: np.ndarray, ends: np.ndarray
        ) -> np.ndarray:
            hashes = arrays.splitmix64(
                hasher.between(byte_offsets[starts], byte_offsets[ends]), feature_type
            )
            return arrays.top_bits(hashes, FEATURE_BITS)

        num_affixes = np.minimum(word_ends - word_starts - 1, max_affix_length)
        num_trigrams = np.maximum(word_ends - word_starts - 2, 0)
        offsets = arrays.lengths_to_offsets(1 + 2 * num_affixes + num_trigrams)
        features = np.empty(offsets[-1], np.int32)
        features[offsets[:-1]] = hash_features(0, word_starts, word_ends)
        for size in range(1, max_affix_length + 1):
            word_ids = np.flatnonzero(num_affixes >= size)
            features[offsets[word_ids] + 2 * size - 1] = hash_features(
                1, word_starts[word_ids], word_starts[word_ids] + size
            )
            features[offsets[word_ids] + 2 * size] = hash_features(
                2, word_ends[word_ids] - size, word_ends[word_ids]
            )
        trigram_starts = arrays.concat_ranges(word_starts, num_trigrams)
        features[arrays.concat_ranges(offsets[1:] - num_trigrams, num_trigrams)] = (
            hash_features(3, trigram_starts, trigram_starts + 3)
        )
        return cls(features, offsets)

    @classmethod
    def joined(cls, parts: list["Spellings"]) -> "Spellings":
        """Concatenate one or more ``parts``, preserving word order."""
        counts = np.concatenate([np.diff(part.offsets) for part in parts])
        return cls(
            np.concatenate([part.features for part in parts]),
            arrays.lengths_to_offsets(counts),
        )

    def take(self, words: np.ndarray) -> "Spellings":
        counts = self.offsets[words + 1] - self.offsets[words]
        indices = arrays.concat_ranges(self.offsets[words], counts)
        return Spellings(self.features[indices], arrays.lengths_to_offsets(counts))

    def embed(self, embeddings: np.ndarray) -> np.ndarray:
        """Sum each word's feature embeddings, returning one column per word."""
        sums = np.empty((embeddings.shape[1], len(self.offsets) - 1), embeddings.dtype)
        for chunk in arrays.chunk_slices(self.offsets, 1 << 14):
            starts = self.offsets[chunk]
            vectors = embeddings.take(
                self.features[starts[0] : self.offsets[chunk.stop]], axis=0
            )
            sums[:, chunk] = np.add.reduceat(vectors, starts - starts[0]).T
        return sums

    def table_gradient(self, output_grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through :meth:`embed`, returning the row indices used and their gradients."""
        is_used = np.zeros(1 << FEATURE_BITS, bool)
        is_used[self.features] = True
        row_ids = np.cumsum(is_used)[self.features] - 1
        word_ids = arrays.lengths_to_run_ids(np.diff(self.offsets))
        return (
            np.flatnonzero(is_used),
            arrays.sum_by_group(row_ids, output_grad[:, word_ids], is_used.sum()).T,
        )
