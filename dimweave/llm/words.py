"""Vectorized tokenization of text batches, without allocating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dimweave.llm.arrays import (
    SubstringHashes,
    binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    splitmix64,
)

# The two supported sets of separator bytes. Non-ASCII characters are never separators.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened in order."""

    spellings: pa.Array
    # Index of each text's first word, followed by the total word count.
    offsets: np.ndarray
    # Byte offset of each word in the concatenated texts.
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in :attr:`vocabulary`."""
        return self._encoded.indices.to_numpy()

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in the given vocabulary, or -1 if it is missing."""
        return pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.spellings.dictionary_encode()


def find_word_boundaries(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the concatenated UTF-8 texts."""
    data, text_offsets = get_binary_buffers(texts)
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[text_offsets] = False
    return (
        np.flatnonzero(in_word & ~mid_word[:-1]),
        np.flatnonzero(in_word & ~mid_word[1:]) + 1,
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> TokenizedTexts:
    """Split UTF-8 texts on ``separators``, lowercasing ASCII letters if ``lower`` is set."""
    data, text_offsets = get_binary_buffers(texts)
    starts, ends = find_word_boundaries(texts, separators)
    word_bytes = data.tobytes().translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    words = binary_array(
        np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(ends - starts)
    )
    return TokenizedTexts(words, np.searchsorted(starts, text_offsets), starts)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    data, offsets = get_binary_buffers(words)
    return splitmix64(SubstringHashes(data).between(offsets[:-1], offsets[1:]))
