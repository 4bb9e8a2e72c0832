"""Byte-level and word-level views of a batch of texts, with a common interface for searching."""

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa

from dimweave.llm.arrays import get_binary_buffers
from dimweave.llm.words import split_words, hash_words


class Sequences(ABC):
    """A batch of UTF-8 texts whose symbols are indexed consecutively across the batch."""

    # Approximate bytes of text per symbol. Only used to size work; never affects results.
    typical_bytes: int
    # Index of each text's first symbol, followed by the total symbol count.
    bounds: np.ndarray

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = get_binary_buffers(texts)

    @abstractmethod
    def symbols(self) -> np.ndarray:
        """Return small integer IDs that match exactly when the symbols do, within this batch."""

    @abstractmethod
    def hashes(self) -> np.ndarray:
        """Return unsigned integer hashes of the symbols that are consistent across batches."""

    @abstractmethod
    def start(self, rows: np.ndarray, symbol_indices: np.ndarray) -> np.ndarray:
        """Return each symbol's start byte offset within its row's text."""

    @abstractmethod
    def end(self, rows: np.ndarray, symbol_indices: np.ndarray) -> np.ndarray:
        """Return each symbol's exclusive end byte offset within its row's text."""


class ByteSequences(Sequences):
    """Sequences with one symbol per byte."""

    typical_bytes = 1

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.bounds = self.byte_bounds

    def symbols(self) -> np.ndarray:
        return self.data

    def hashes(self) -> np.ndarray:
        return self.data

    def start(self, rows: np.ndarray, symbol_indices: np.ndarray) -> np.ndarray:
        return symbol_indices - self.bounds[rows]

    def end(self, rows: np.ndarray, symbol_indices: np.ndarray) -> np.ndarray:
        return self.start(rows, symbol_indices) + 1


class WordSequences(Sequences):
    """Sequences with one symbol per whitespace-delimited word, without normalization."""

    typical_bytes = 6

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self._words = split_words(texts, lower=False)
        self._lengths = np.diff(get_binary_buffers(self._words.spellings)[1])
        self.bounds = self._words.offsets

    def symbols(self) -> np.ndarray:
        # Permute the IDs: in first-seen order, new words would form long ascending runs, which
        # induced sorting processes one element at a time.
        permutation = np.argsort(hash_words(self._words.vocabulary)).astype(np.int32)
        return permutation[self._words.ids]

    def hashes(self) -> np.ndarray:
        return hash_words(self._words.spellings)

    def start(self, rows: np.ndarray, symbol_indices: np.ndarray) -> np.ndarray:
        return self._words.starts[symbol_indices] - self.byte_bounds[rows]

    def end(self, rows: np.ndarray, symbol_indices: np.ndarray) -> np.ndarray:
        return self.start(rows, symbol_indices) + self._lengths[symbol_indices]
