"""Ragged arrays and hashes in numpy, for the work inside one task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several adjoining runs starts, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of several adjoining runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal values starts in any of the equally long ``keys``."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sum_by_group(groups: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """For each of ``rows``, the sums of its values in each of ``size`` groups."""
    groups = groups.astype(np.intp, copy=False)
    return np.array([np.bincount(groups, row, size) for row in rows], np.float64)


def chunk_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Cut a series of runs into portions of whole runs with about ``size`` elements each."""
    cuts = [*find_run_starts(offsets[:-1] // size).tolist(), len(offsets) - 1]
    return (slice(first, last) for first, last in pairwise(cuts))


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a binary array without nulls. The bytes are not copied."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value per run of ``data``, holding the run's elements as they are in memory."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: pa.Array, owner: np.ndarray, rows: int) -> pa.Array:
    """``rows`` lists that share ``values``, which are in the order of their ``owner`` rows."""
    offsets = lengths_to_offsets(np.bincount(owner, minlength=rows))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def splitmix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of integers, by the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64((salt + 1) * _GOLDEN_RATIO % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The slot of each 64-bit hash in a table with ``2 ** bits`` slots."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


class SubstringHashes:
    """Polynomial hashes of any substrings of ``data``, each in constant time."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        base = (2 * seed + 1) * _GOLDEN_RATIO % 2**64
        self._undo = np.cumprod(np.full(len(data) + 1, pow(base, -1, 2**64), np.uint64))
        terms = np.cumprod(np.full(len(data) + 1, base, np.uint64))
        terms[1:] *= data + np.uint16(1)
        self._sums = np.cumsum(terms, out=terms)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._undo[starts]
