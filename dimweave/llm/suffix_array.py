"""Suffix array (SA-IS) and permuted longest common prefix (PLCP) array construction for one shard.

See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction"
(2011), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from dimweave.llm.arrays import lengths_to_offsets, concat_ranges


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order. Symbols must be small non-negative integers."""
    if not len(symbols):
        return np.empty(0, np.int32)
    terminated = np.zeros(len(symbols) + 1, np.int32)
    terminated[:-1] = symbols
    terminated[:-1] += 1
    return _sort_suffixes(terminated)[1:]


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its lexicographic predecessor, in text order.

    Only irreducible values, where the two suffixes are preceded by different symbols, require a
    comparison. Every other value is one less than the previous value.
    """
    size, itemsize = len(data), data.itemsize
    predecessor = np.full(size, size, np.int32)
    predecessor[suffixes[1:]] = suffixes[:-1]
    prev_symbols = np.concatenate(
        [[-1], data[:-1], [-2]], dtype=np.result_type(data, np.int16)
    )
    irreducible = np.flatnonzero(prev_symbols[:size] != prev_symbols[predecessor])
    lcp_bytes = _common_prefix_lengths(
        data.view(np.uint8), irreducible * itemsize, predecessor[irreducible] * itemsize
    )
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + lcp_bytes // itemsize
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    max_lengths = len(data) - np.maximum(left, right)
    lcp = np.zeros(len(left), np.int32)
    active_pairs, offset = np.arange(len(left)), 0
    while len(active_pairs):
        diff_bits = (
            uint64_view[left[active_pairs] + offset]
            ^ uint64_view[right[active_pairs] + offset]
        )
        lcp[active_pairs] += (
            np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
        )
        offset += 8
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > offset)
        ]
    return np.minimum(lcp, max_lengths)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique zero sentinel."""
    text = text.astype(np.min_scalar_type(text.max()))
    is_s_type = _classify_suffix_types(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]).astype(np.int32) + 1
    buckets = _Buckets(text, is_s_type)

    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    order = lms_index[
        buckets.induce(lms_positions[np.argsort(text[lms_positions], kind="stable")])
    ]
    order = order[order >= 0]
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks.max() + 1 < len(lms_positions):
        order = _sort_suffixes(ranks)
    return buckets.induce(lms_positions[order])


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). The last is always S-type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_ascending = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings, given their sorted ``order``."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    is_distinct = np.ones(len(order) - 1, bool)
    if len(same_length):
        sizes = lengths[same_length]
        mismatches = (
            text[concat_ranges(starts[same_length], sizes)]
            != text[concat_ranges(starts[same_length + 1], sizes)]
        )
        is_distinct[same_length] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(sizes)[:-1]
        )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_offsets(is_distinct)
    return ranks


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type suffixes before S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        sizes = np.bincount(text)
        s_counts = np.bincount(text[is_s_type], minlength=len(sizes))
        self._bounds = lengths_to_offsets(sizes)
        slot_types = np.tile([False, True], len(sizes))
        self._small_slot = np.repeat(
            slot_types, np.column_stack([sizes - s_counts, s_counts]).ravel()
        )
        self._after_small = np.concatenate([[False], is_s_type[:-1]])
        self._after_large = np.concatenate([[False], ~is_s_type[:-1]])

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        size = len(self._text)
        symbols = self._text[sorted_lms]
        tail_offsets = np.cumsum(np.bincount(symbols))[symbols] - np.arange(
            len(sorted_lms)
        )
        slots = np.zeros(size, np.int32)
        slots[self._bounds[1:][symbols] - tail_offsets] = sorted_lms
        self._scan(
            slots, ~self._small_slot, self._bounds[:-1].copy(), self._after_large
        )
        slots = slots[:0:-1].copy()
        self._scan(
            slots, self._small_slot[:0:-1], size - self._bounds[1:], self._after_small
        )
        return np.append(np.int32(size - 1), slots[::-1])

    def _scan(
        self,
        slots: np.ndarray,
        fill_mask: np.ndarray,
        bucket_heads: np.ndarray,
        induce_mask: np.ndarray,
    ) -> None:
        """Scan ``slots`` once, inserting each suffix's predecessor at the head of its bucket.

        All slots before the next unfilled one are final, so that block can be vectorized.
        """
        unfilled = bytearray(fill_mask.tobytes() + b"\x01")
        unfilled_view = np.frombuffer(unfilled, np.uint8)
        start = 0
        while start < len(slots):
            end = unfilled.index(1, start)
            block = slots[start:end]
            start = end
            induced = block.compress(induce_mask.take(block)) - 1
            symbols = self._text.take(induced)
            order = symbols.argsort(kind="stable")
            symbols = symbols.take(order)
            positions = (
                bucket_heads.take(symbols)
                + np.arange(len(order))
                - symbols.searchsorted(symbols)
            )
            slots[positions] = induced.take(order)
            unfilled_view[positions] = 0
            bucket_heads.put(symbols, positions + 1)
