"""Benchmark decontamination by binary search in suffix arrays of the training texts.

A word-level suffix array is built locally for each shard of documents. Every suffix of every
benchmark item is looked up in each array, which yields all maximal exact matches with their
positions. No document text is shuffled if the benchmark fits in one block.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    md5,
    size,
    sort_array,
    struct,
)

from dimweave.llm import arrays
from dimweave.llm.corpus import doc_id, store, row_as_struct
from dimweave.llm.suffix_array import suffix_array
from dimweave.llm.tasks import map_texts, encode_utf8
from dimweave.llm.words import NOT_ALPHANUMERIC, split_words

WINDOW = 10
BLOCK_BYTES = 4 << 20

_MATCH_FIELDS = ["start", "length", "item_id", "item_start"]
_MATCH_RESULT_SCHEMA = (
    "struct<n_words: long,"
    " matches: array<struct<start: long, length: long, item_id: string, item_start: long>>>"
)
# Sentinels that terminate a run of training words and a benchmark item. They never match.
_STRETCH_END, _ITEM_END = 0, -1
_ITEM_OVERHEAD_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find exact matches of at least ``window`` words of an item, or of an entire shorter item.

    ``benchmark`` has ``item_id`` and ``text``. It is sent to the tasks in blocks of about
    ``block_bytes``, with one pass over the documents per block. Null texts, empty texts and an
    empty benchmark produce no matches. Items that share an id count as one. An item with a null id
    still matches but is not listed in ``item_ids``. Duplicate documents each get their own row,
    empty input produces no rows, and other columns are ignored.

    Returns per row ``doc_id``, ``n_words``, ``n_hit`` (words inside matches), ``longest_match``,
    ``item_ids`` (sorted as strings) and ``matches``: every maximal match, including ties, as its
    ``start`` in the document, ``length``, ``item_id`` and ``item_start``, measured in words.
    """
    results = _with_matches(docs, doc_id(), benchmark, window, block_bytes)
    return results.select(
        "doc_id",
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
        sort_array(array_distinct(array_compact("matches.item_id"))).alias("item_ids"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` in which :func:`find_contamination` finds no match."""
    results = _with_matches(docs, row_as_struct(), benchmark, window, block_bytes)
    return results.filter(size("matches") == 0).select("row.*")


def _with_matches(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Return each document's ``passthrough_col``, ``n_words`` and ``matches`` across all blocks."""
    if window < 1:
        raise ValueError("window must be at least 1")
    join_key = struct(doc_id(), md5(encode_utf8(col("text"))).alias("digest")).alias(
        "key"
    )

    def search_block(block: _Block) -> DataFrame:
        match_result = map_texts(block.search, col("text"), _MATCH_RESULT_SCHEMA).alias(
            "finding"
        )
        return (
            docs.select(join_key, passthrough_col, match_result)
            .select("*", "finding.*")
            .drop("finding")
        )

    def materialize_matches(block: _Block) -> DataFrame:
        matched_docs = (
            search_block(block).filter(size("matches") > 0).select("key", "matches")
        )
        return store(matched_docs.dropDuplicates(["key"]), "matches")

    blocks = _iter_benchmark_blocks(benchmark, window, block_bytes)
    results = search_block(next(blocks))
    if remaining_results := [materialize_matches(block) for block in blocks]:
        extra_matches = reduce(DataFrame.union, remaining_results).groupBy("key")
        extra_matches = extra_matches.agg(
            flatten(collect_list("matches")).alias("more")
        )
        results = results.join(extra_matches, "key", "left")
        results = results.withColumn(
            "matches", concat("matches", coalesce("more", array()))
        )
    return results.withColumn("matches", sort_array("matches"))


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc.reach, match.start + match.length)
        return make_state(
            acc.covered + max_end - greatest(acc.reach, match.start), max_end
        )

    return aggregate(matches, make_state(lit(0), lit(0)), merge_match).covered


@dataclass(frozen=True)
class _Block:
    """A block of benchmark items as one array of word symbols, with a sentinel after each item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    item_starts: np.ndarray
    # The minimum match length for each item, in words.
    needed: np.ndarray

    @classmethod
    def of(
        cls, item_ids: list[str | None], texts: list[bytes], window: int
    ) -> "_Block":
        words = split_words(pa.array(texts, pa.binary()), NOT_ALPHANUMERIC)
        symbols = np.insert(words.ids + 1, words.offsets[1:], _ITEM_END)
        min_lengths = np.where(
            words.counts > 0, np.minimum(words.counts, window), window
        )
        starts = arrays.lengths_to_offsets(words.counts + 1)
        return cls(
            pa.array(item_ids, pa.string()),
            words.vocabulary,
            symbols,
            starts,
            min_lengths,
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count and maximal matches for each text in a shard."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        symbols = np.insert(
            words.places_in(self.vocabulary) + 1, words.offsets[1:], _STRETCH_END
        )
        # Only long enough runs of in-vocabulary words can contain a match, so index only those.
        starts, ends = arrays.find_true_runs(symbols != _STRETCH_END)
        long_enough = ends - starts >= self.needed.min(initial=len(symbols))
        indexed = arrays.concat_ranges(
            starts[long_enough], (ends - starts + 1)[long_enough]
        )

        raw_matches = np.hstack(
            [np.empty((3, 0), np.int64), *self._maximal_matches(symbols[indexed])]
        )
        positions, lengths, suffixes = raw_matches[:, np.argsort(raw_matches[0])]
        text_starts = arrays.lengths_to_offsets(words.counts + 1)
        text_idx = np.searchsorted(text_starts, indexed[positions], "right") - 1
        item_idx = np.searchsorted(self.item_starts, suffixes, "right") - 1
        start = indexed[positions] - text_starts[text_idx]
        item_start = suffixes - self.item_starts[item_idx]
        fields = [start, lengths, self.item_ids.take(item_idx), item_start]
        matches = pa.StructArray.from_arrays(fields, _MATCH_FIELDS)
        result_fields = [words.counts, arrays.list_array(matches, text_idx, len(texts))]
        return pa.StructArray.from_arrays(result_fields, ["n_words", "matches"])

    def _maximal_matches(self, shard: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays with three rows: shard positions, match lengths and block positions.

        All item suffixes narrow their suffix array ranges together, one word at a time. Entries
        that leave a range at a given depth match exactly that many words.
        """
        index = suffix_array(shard)
        min_lengths = np.repeat(self.needed, np.diff(self.item_starts))
        suffixes = np.flatnonzero(self.symbols != _ITEM_END)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(index))
        depth = 0
        while len(suffixes):
            word = self.symbols[suffixes + depth]
            new_low = _bisect(shard[depth:], index, word, low, high)
            new_high = _bisect(shard[depth:], index, word + 1, new_low, high)
            long_enough = depth >= min_lengths[suffixes]
            for starts, ends in (
                (low[long_enough], new_low[long_enough]),
                (new_high[long_enough], high[long_enough]),
            ):
                shard_positions = index[arrays.concat_ranges(starts, ends - starts)]
                block_positions = np.repeat(suffixes[long_enough], ends - starts)
                is_maximal = (
                    shard[shard_positions - 1] != self.symbols[block_positions - 1]
                )
                yield np.stack(
                    [
                        shard_positions,
                        np.full_like(shard_positions, depth),
                        block_positions,
                    ]
                )[:, is_maximal]
            is_active = new_low < new_high
            suffixes = suffixes[is_active]
            low = new_low[is_active]
            high = new_high[is_active]
            depth += 1


def _bisect(
    symbols: np.ndarray,
    index: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the first position in each range of ``index`` whose symbol is at least its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = symbols[index[mid]] < targets[active]
        low[active[is_below]] = mid[is_below] + 1
        high[active[~is_below]] = mid[~is_below]
        active = active[low[active] < high[active]]
    return low


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_Block]:
    """Yield the deduplicated items in one or more blocks, fetching one partition at a time."""
    items = benchmark.select(
        col("item_id").cast("string"), encode_utf8(col("text"))
    ).distinct()
    item_ids, texts, size_bytes = [], [], 0
    for item_id, text in items.toLocalIterator():
        if size_bytes >= block_bytes:
            yield _Block.of(item_ids, texts, window)
            item_ids, texts, size_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        size_bytes += len(text) + _ITEM_OVERHEAD_BYTES
    yield _Block.of(item_ids, texts, window)
