"""Exact deduplication of long repeated substrings, with one suffix array per shard.

A *window* is a substring of ``window`` bytes. The corpus is sharded by content so that identical
windows land in the same shard, regardless of where they occur:

1. A window's *anchor* (its minimizer) is the minimum hash over its substrings of a fixed shorter
   length. Adjacent windows usually share an anchor, and are grouped into a *piece*.
2. Anchors are counted across the corpus. An anchor that occurs once cannot belong to a duplicate.
   The pieces of every other anchor are partitioned by its *home*, one of the locations where it
   occurs. Anchors along a repeated passage share a home, so its pieces are merged before the shuffle.
3. A suffix array is built for each shard by induced sorting (SA-IS). Adjacent suffixes whose common
   prefix is at least a window long are duplicates.

A skewed anchor with too many pieces is salted across several shards (flagged by the ``dealt``
column). Each of those shards forwards one copy of every distinct window to another pass, which uses
longer anchors to separate them. Hashes only determine partitioning; equality is always checked on
the bytes themselves.

Repeated passages of a given word count, regardless of byte length, are found by running the same
search over words instead of bytes. Text offsets are in bytes in both cases.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    crc32,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dimweave.llm import arrays
from dimweave.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    let,
    aggregate_by_key,
    store,
    materialize_result,
    row_as_struct,
)
from dimweave.llm.sequences import ByteSequences, Sequences, WordSequences
from dimweave.llm.suffix_array import permuted_lcp_array, suffix_array
from dimweave.llm.tasks import (
    Batches,
    chunk_batches,
    chunk_batches_by_group,
    map_batches,
    encode_utf8,
)
from dimweave.llm.words import find_word_boundaries

WINDOW = 400
PASSAGE_WORDS = 50
PIECES_PER_ANCHOR = 64

_ANCHORS_PER_HOME = 24
_EXCERPT_WINDOWS = 1 << 17
# Rows that match on this key have the same id and text, and therefore the same repeats.
_DOCUMENT_KEY = ["id", "checksum"]
# An excerpt is a slice of a document's text starting at byte offset ``origin``.
_EXCERPT_KEY = [*_DOCUMENT_KEY, "origin"]
_TEXTS_SCHEMA = "id long, checksum long, origin long, text binary"
# ``next`` is the start offset of the window that follows a piece's last window.
_PIECES_SCHEMA = (
    "id long, checksum long, origin long, start long, end long, next long, anchor long, "
    "occurrences int"
)
_FINDINGS_SCHEMA = "id long, checksum long, start long, end long, text binary"


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
    passage_words: int | None = None,
) -> DataFrame:
    """Find all bytes covered by a ``window``-byte substring that occurs more than once.

    Occurrences may be in the same text and may overlap. All of them are removed, so no tie-breaking
    is needed: duplicate rows lose all their text. Nothing is removed from null texts or texts
    shorter than a window. Empty input returns no rows, and other columns are ignored.
    ``pieces_per_anchor`` limits shard skew and does not affect the result.

    For each input row, returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal runs, as ``start``
    and ``end`` byte offsets) and ``kept`` (the remaining bytes).

    A passage of many words can still be shorter than a window. If ``passage_words`` is set, an extra
    ``passages`` column holds the maximal byte runs covered by repeated sequences of that many words,
    ignoring differences in whitespace. This does not affect ``kept``.
    """
    if passage_words is not None and passage_words < 2:
        raise ValueError("passage_words must be at least 2")
    annotated_df = _with_removed_runs(docs, doc_id(), window, pieces_per_anchor)
    columns = [
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "removed",
        _remove_runs(col("bytes"), col("removed")).cast("binary").alias("kept"),
    ]
    if passage_words is None:
        return annotated_df.select(*columns)
    find_runs = partial(
        _find_repeated_passages,
        _select_keyed_texts(docs),
        passage_words,
        pieces_per_anchor,
    )
    return _with_runs(annotated_df, "passages", find_runs).select(*columns, "passages")


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, least_words: int = 0
) -> DataFrame:
    """Return ``docs`` with the runs found by :func:`find_repeats` removed from ``text``.

    If ``least_words`` is set, runs with fewer words are kept, and every repeated substring of that
    many words is removed even if it is shorter than a window. This requires a second search over
    word-dense regions, using the smallest window that many words can fit in; choose ``window`` so
    that such regions are rare.

    A character partially covered by a run is removed entirely. Null texts stay null.
    """
    annotated_df = _with_removed_runs(
        docs, row_as_struct(), window, PIECES_PER_ANCHOR, least_words
    )

    def deduplicate_text(data: Column) -> Column:
        def expand_to_char_boundaries(run: Column) -> Column:
            start = _align_to_char_boundary(data, run.start, -1)
            end = _align_to_char_boundary(data, run.end, 1)
            return struct(start.alias("start"), end.alias("end"))

        def has_min_words(run: Column) -> Column:
            passage = _slice_bytes(data, run.start, run.end).cast("string")
            return regexp_count(passage, lit(WORD_PATTERN)) >= least_words

        return _remove_runs(
            data,
            F.filter(transform("removed", expand_to_char_boundaries), has_min_words),
        )

    text = col("row.text")
    text = when(
        size("removed") > 0, let(encode_utf8(text), deduplicate_text)
    ).otherwise(text)
    return annotated_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_removed_runs(
    docs: DataFrame,
    passthrough_col: Column,
    window: int,
    pieces_per_anchor: int,
    least_words: int = 0,
) -> DataFrame:
    """Return each document's ``passthrough_col``, ``bytes`` and runs to remove (``removed``)."""
    if window < 1 or pieces_per_anchor < 2:
        raise ValueError("window must be at least 1 and pieces_per_anchor at least 2")
    find_runs = partial(
        _find_repeated_runs,
        _select_keyed_texts(docs),
        window,
        pieces_per_anchor,
        least_words,
    )
    return _with_runs(_with_document_key(docs, passthrough_col), "removed", find_runs)


def _with_document_key(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    data = encode_utf8(col("text"))
    return docs.select(
        coalesce(doc_id(), crc32(data)).alias("id"),
        xxhash64(data).alias("checksum"),
        data.alias("bytes"),
        *passthrough_cols,
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return _with_document_key(docs).selectExpr(
        *_DOCUMENT_KEY, "0L AS origin", "bytes AS text"
    )


def _with_runs(
    keyed_df: DataFrame, col_name: str, find_runs: Callable[[], DataFrame]
) -> DataFrame:
    """Add a ``col_name`` column holding the runs that ``find_runs`` returns for each document."""
    joined_df = keyed_df.join(
        materialize_result(keyed_df.sparkSession, col_name, find_runs),
        _DOCUMENT_KEY,
        "left",
    )
    return joined_df.withColumn(col_name, coalesce("runs", array())).drop("runs")


def _find_repeated_runs(
    texts: DataFrame, window: int, pieces_per_anchor: int, least_words: int
) -> DataFrame:
    """Return the runs to remove per document, omitting documents with none."""
    spans = _find_repeated_spans(texts, window, pieces_per_anchor)
    min_bytes = 2 * least_words - 1
    if 0 < min_bytes < window:
        extract_dense = partial(
            _word_dense_excerpts, window=window, least_words=least_words
        )
        dense_df = store(map_batches(texts, extract_dense, _TEXTS_SCHEMA), "dense")
        spans = spans.union(
            _find_repeated_spans(dense_df, min_bytes, pieces_per_anchor)
        )
    return _spans_to_runs(spans)


def _find_repeated_passages(
    texts: DataFrame, words: int, pieces_per_anchor: int
) -> DataFrame:
    """Return the runs covered by repeated ``words``-word windows, omitting documents with none."""
    is_oversized = length("text") > _EXCERPT_WINDOWS
    split_df = map_batches(
        texts.filter(is_oversized), partial(_word_excerpts, words=words), _TEXTS_SCHEMA
    )
    excerpts = texts.filter(~is_oversized).union(split_df)
    return _spans_to_runs(
        _search_excerpts(excerpts, WordSequences, words, pieces_per_anchor)
    )


def _spans_to_runs(spans: DataFrame) -> DataFrame:
    spans = spans.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return spans.select(*_DOCUMENT_KEY, _merge_spans(col("spans")).alias("runs"))


def _find_repeated_spans(
    texts: DataFrame, window: int, pieces_per_anchor: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows in ``texts``."""
    # Split very long texts into overlapping excerpts, with each window in exactly one excerpt.
    excerpt_expr = f"substr(text, int(at) + 1, {_EXCERPT_WINDOWS + window - 1})"
    excerpts = texts.selectExpr(
        *_DOCUMENT_KEY,
        f"""inline(transform(sequence(0L, length(text), {_EXCERPT_WINDOWS}),
                             at -> struct(origin + at AS origin, {excerpt_expr} AS text)))""",
    )
    return _search_excerpts(excerpts, ByteSequences, window, pieces_per_anchor)


def _search_excerpts(
    excerpts: DataFrame, kind: type[Sequences], window: int, pieces_per_anchor: int
) -> DataFrame:
    """Return spans covering exactly the repeated ``window``-symbol windows, tokenized by ``kind``."""
    search = partial(
        _search_shards, kind=kind, window=window, pieces_per_anchor=pieces_per_anchor
    )
    span_dfs = []
    for level in count():
        anchor_size = window - window * 3 // 4 ** (level + 1)
        pieces = _find_shared_pieces(
            excerpts, kind, window, anchor_size, level, pieces_per_anchor
        )
        shards = pieces.repartition("shard").sortWithinPartitions("shard")
        findings = store(map_batches(shards, search, _FINDINGS_SCHEMA), "findings")
        span_dfs.append(findings.filter("text IS NULL"))
        excerpts = findings.filter("text IS NOT NULL").selectExpr(
            *_DOCUMENT_KEY, "start origin", "text"
        )
        if excerpts.isEmpty():
            return reduce(DataFrame.union, span_dfs)


def _word_excerpts(batches: Batches, words: int) -> Iterator[list]:
    """Split full texts into overlapping excerpts, with each ``words``-word window in exactly one."""
    stride = _EXCERPT_WINDOWS // WordSequences.typical_bytes
    for batch in chunk_batches(batches):
        texts = WordSequences(batch["text"])
        excerpt_counts = -(-_window_counts(texts.bounds, words) // stride)
        rows = arrays.lengths_to_run_ids(excerpt_counts)
        first_words = (
            texts.bounds[rows] + arrays.concat_ranges(0, excerpt_counts) * stride
        )
        last_words = (
            np.minimum(first_words + stride + words - 1, texts.bounds[rows + 1]) - 1
        )
        starts = texts.start(rows, first_words)
        ends = texts.end(rows, last_words)
        excerpts = _extract_excerpts(
            texts.data, texts.byte_bounds[rows] + starts, ends - starts
        )
        yield [*batch.select(_DOCUMENT_KEY).take(rows).columns, starts, excerpts]


def _window_counts(bounds: np.ndarray, window: int) -> np.ndarray:
    return np.maximum(np.diff(bounds) - window + 1, 0)


def _word_dense_excerpts(
    batches: Batches, window: int, least_words: int
) -> Iterator[list]:
    """Yield disjoint excerpts covering all ``least_words``-word substrings shorter than a window."""
    for batch in chunk_batches(batches):
        data, bounds = arrays.get_binary_buffers(batch["text"])
        word_starts, word_ends = find_word_boundaries(batch["text"])
        # The shortest span with that many words includes only one byte of its first and last words.
        span_ends = word_starts[least_words - 1 :] + 1
        span_starts = word_ends[: len(span_ends)] - 1
        is_short = span_ends - span_starts < window
        span_starts = span_starts[is_short]
        span_ends = span_ends[is_short]
        rows = np.searchsorted(bounds, span_starts, "right") - 1
        in_bounds = span_ends <= bounds[rows + 1]
        rows = rows[in_bounds]
        span_starts = span_starts[in_bounds]
        span_ends = span_ends[in_bounds]

        starts = np.maximum(span_ends - window + 1, bounds[rows])
        ends = np.minimum(span_starts + window - 1, bounds[rows + 1])
        is_new_excerpt = starts >= np.append(0, ends)[:-1]
        rows = rows[is_new_excerpt]
        starts = starts[is_new_excerpt]
        ends = ends[np.roll(is_new_excerpt, -1)]
        key_columns = batch.select(_DOCUMENT_KEY).take(rows).columns
        yield [
            *key_columns,
            starts - bounds[rows],
            _extract_excerpts(data, starts, ends - starts),
        ]


def _extract_excerpts(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return arrays.binary_array(
        data[arrays.concat_ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
    )


def _find_shared_pieces(
    excerpts: DataFrame,
    kind: type[Sequences],
    window: int,
    anchor_size: int,
    seed: int,
    pieces_per_anchor: int,
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once, with their text and ``shard`` key."""
    excerpts = excerpts.filter(length("text") >= window)
    locate = partial(
        _locate_pieces, kind=kind, window=window, anchor_size=anchor_size, seed=seed
    )
    locations_df = store(map_batches(excerpts, locate, _PIECES_SCHEMA), "anchors")
    bucket_bytes = (
        _ANCHORS_PER_HOME * (window - anchor_size + 2) // 2 * kind.typical_bytes
    )
    bucket_id = shiftright(xxhash64(*_EXCERPT_KEY), 1) + floor(
        col("start") / bucket_bytes
    )
    total = F.sum("occurrences").alias("total")
    home_bucket = F.min(bucket_id).alias("home")
    anchor_stats_df = aggregate_by_key(locations_df, "anchor", total, home_bucket)
    # Round up to a power of two so that adjacent anchors usually get the same shard count.
    num_shards = F.pow(2, ceil(log2(ceil(col("total") / pieces_per_anchor)))).cast(
        "long"
    )
    salt = pmod(
        xxhash64(*_EXCERPT_KEY, floor(col("start") / (8 * bucket_bytes))), num_shards
    )
    shard = xxhash64("home", num_shards, salt).alias("shard")
    is_salted = (num_shards > 1).alias("dealt")
    piece_struct = struct("start", "end", "next", shard, is_salted)
    shared_by_excerpt = locations_df.join(
        anchor_stats_df.filter("total > 1"), "anchor"
    ).groupBy(*_EXCERPT_KEY)
    sorted_pieces = sort_array(collect_set(piece_struct))
    merged_df = shared_by_excerpt.agg(
        let(sorted_pieces, _merge_adjacent_pieces).alias("pieces")
    )
    pieces_with_text = transform(
        "pieces",
        lambda piece: piece.withField(
            "text", _slice_bytes(col("text"), piece.start, piece.end)
        ),
    )
    pieces = excerpts.join(merged_df, _EXCERPT_KEY).select(
        *_EXCERPT_KEY, inline(pieces_with_text)
    )
    # Duplicate rows can produce excerpts of different lengths at one origin, which share their pieces.
    pieces = pieces.filter(length("text") >= window)
    return pieces.selectExpr(
        *_DOCUMENT_KEY, "origin + start AS origin", "shard", "dealt", "text"
    )


def _merge_adjacent_pieces(pieces: Column) -> Column:
    """Merge sorted pieces that have contiguous windows and belong to the same shard."""

    def is_boundary(left: Column, right: Column) -> Column:
        can_merge = (left.shard == right.shard) & (left.next == right.start)
        return ~can_merge.eqNullSafe(True)

    first_pieces = F.filter(
        pieces, lambda piece, i: is_boundary(get(pieces, i - 1), piece)
    )
    last_pieces = F.filter(
        pieces, lambda piece, i: is_boundary(piece, get(pieces, i + 1))
    )
    return zip_with(
        first_pieces, last_pieces, lambda first, last: first.withField("end", last.end)
    )


def _locate_pieces(
    batches: Batches, kind: type[Sequences], window: int, anchor_size: int, seed: int
) -> Iterator[list]:
    """Group each excerpt's consecutive windows into pieces by anchor."""
    hashes_per_window = window - anchor_size + 1
    for batch in chunk_batches(batches):
        texts = kind(batch["text"])
        bounds = texts.bounds
        eligible_rows = np.flatnonzero(_window_counts(bounds, window))
        if not len(eligible_rows):
            continue
        hasher = arrays.SubstringHashes(texts.hashes(), seed)
        hashes = hasher.between(slice(-anchor_size), slice(anchor_size, None))
        anchors = _sliding_minimum(hashes, hashes_per_window)

        excerpt_boundaries = np.concatenate(
            [bounds[eligible_rows], bounds[eligible_rows + 1] - window + 1]
        )
        split_points = np.union1d(arrays.find_run_starts(anchors), excerpt_boundaries)
        # Periodic text can keep the same anchor indefinitely, so split long pieces.
        piece_counts = -(-np.diff(split_points) // (4 * window))
        starts = np.repeat(split_points[:-1], piece_counts) + arrays.concat_ranges(
            0, piece_counts
        ) * (4 * window)
        ends = np.append(starts[1:], split_points[-1]) + window - 1
        # A piece can contain duplicate windows only if its anchor enters the window a second time.
        anchor_recurs = hashes[hashes_per_window - 1 :] == anchors
        anchor_recurs[starts] = False
        occurrences = 1 + np.logical_or.reduceat(anchor_recurs, starts)

        rows = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = ends <= bounds[rows + 1]
        rows, starts, ends, occurrences = (
            c[in_bounds] for c in (rows, starts, ends, occurrences)
        )
        span = texts.start(rows, starts), texts.end(rows, ends - 1)
        next_starts = texts.start(rows, ends - window + 1)
        signed_anchors = anchors[starts].view(np.int64)
        yield [
            *batch.select(_EXCERPT_KEY).take(rows).columns,
            *span,
            next_starts,
            signed_anchors,
            occurrences,
        ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _search_shards(
    batches: Batches, kind: type[Sequences], window: int, pieces_per_anchor: int
) -> Iterator[list]:
    """Yield repeated spans (null text) and excerpts for the next pass (non-null text)."""

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        # Duplicate rows all get the same salt, so a salted shard may need to be split further.
        sizes = np.diff(
            arrays.find_run_starts(batch["shard"].to_numpy()), append=len(batch)
        )
        positions = arrays.concat_ranges(0, sizes)
        is_salted = batch["dealt"].to_numpy(zero_copy_only=False)
        return np.flatnonzero(
            np.where(is_salted, positions % (4 * pieces_per_anchor), positions) == 0
        )

    for shard in chunk_batches_by_group(batches, find_group_starts):
        encoded = shard["text"].dictionary_encode()
        piece_ids = encoded.indices.to_numpy()
        pieces = kind(encoded.dictionary)
        piece_counts = np.bincount(piece_ids)
        repeated_starts, distinct_starts = _compare_windows(
            pieces.symbols(), pieces.bounds, piece_counts, window
        )

        rows, starts, ends = _windows_to_row_spans(
            repeated_starts, pieces, piece_ids, window
        )
        yield [
            *_to_document_spans(shard, rows, starts, ends),
            pa.nulls(len(rows), pa.binary()),
        ]

        # Identical windows share an anchor, so either all of them are salted or none are.
        first_rows = np.unique(piece_ids, return_index=True)[1]
        first_rows = first_rows[
            shard["dealt"].to_numpy(zero_copy_only=False)[first_rows]
        ]
        rows, starts, ends = _windows_to_row_spans(
            distinct_starts, pieces, piece_ids[first_rows], window
        )
        rows = first_rows[rows]
        offsets = pieces.byte_bounds[piece_ids[rows]] + starts
        yield [
            *_to_document_spans(shard, rows, starts, ends),
            _extract_excerpts(pieces.data, offsets, ends - starts),
        ]


def _compare_windows(
    data: np.ndarray, bounds: np.ndarray, piece_counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of repeated windows and of each distinct window's first occurrence.

    ``data`` holds distinct pieces delimited by ``bounds``; ``piece_counts`` gives their frequencies.
    """
    suffixes = suffix_array(data)
    content_ids = np.cumsum(permuted_lcp_array(data, suffixes)[suffixes] < window)
    window_counts = _window_counts(bounds, window)
    weights = np.zeros(len(data), np.int32)
    weights[arrays.concat_ranges(bounds[:-1], window_counts)] = np.repeat(
        piece_counts, window_counts
    )

    is_window = weights[suffixes] > 0
    starts = suffixes[is_window]
    group_starts = arrays.find_run_starts(content_ids[is_window])
    is_repeated = np.add.reduceat(weights[starts], group_starts) > 1
    is_repeated = np.repeat(is_repeated, np.diff(group_starts, append=len(starts)))
    return np.sort(starts[is_repeated]), np.sort(
        np.minimum.reduceat(starts, group_starts)
    )


def _windows_to_row_spans(
    window_starts: np.ndarray, pieces: Sequences, row_piece_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent windows into spans, and return (rows, starts, ends) for each row's piece."""
    piece_ids = np.searchsorted(pieces.bounds, window_starts, "right") - 1
    runs = arrays.find_run_starts(
        window_starts - np.arange(len(window_starts)), piece_ids
    )
    last_symbols = (
        window_starts[runs] + np.diff(runs, append=len(window_starts)) + window - 2
    )
    starts = pieces.start(piece_ids[runs], window_starts[runs])
    ends = pieces.end(piece_ids[runs], last_symbols)
    span_offsets = np.searchsorted(piece_ids[runs], np.arange(len(pieces.bounds)))
    span_counts = np.diff(span_offsets)[row_piece_ids]
    span_indices = arrays.concat_ranges(span_offsets[row_piece_ids], span_counts)
    return (
        arrays.lengths_to_run_ids(span_counts),
        starts[span_indices],
        ends[span_indices],
    )


def _to_document_spans(
    shard: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list:
    """Convert piece-relative spans to document-relative spans."""
    origins = shard["origin"].to_numpy()[rows]
    return [
        *shard.select(_DOCUMENT_KEY).take(rows).columns,
        origins + starts,
        origins + ends,
    ]


def _merge_spans(spans: Column) -> Column:
    """Merge spans into maximal runs, finding the gaps by sorting starts and ends independently."""
    sentinel = array(lit(None).cast("long"))
    ends = sort_array(spans.end)
    starts = sort_array(spans.start)
    candidate_gaps = _zip_spans(concat(sentinel, ends), concat(starts, sentinel))
    return let(
        F.filter(candidate_gaps, lambda gap: coalesce(gap.start < gap.end, lit(True))),
        lambda gaps: _zip_spans(array_compact(gaps.end), array_compact(gaps.start)),
    )


def _zip_spans(starts: Column, ends: Column) -> Column:
    return zip_with(starts, ends, lambda s, e: struct(s.alias("start"), e.alias("end")))


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _remove_runs(data: Column, runs: Column) -> Column:
    """Remove the sorted ``runs`` from ``data``, returning a string without validating its UTF-8."""

    def concat_remaining(data: Column, runs: Column) -> Column:
        starts = concat(array(lit(0)), runs.end)
        ends = concat(runs.start, array(length(data)))
        parts = zip_with(
            starts, ends, lambda s, e: _slice_bytes(data, s, e).cast("string")
        )
        return array_join(parts, "")

    # Bind the binary column with ``let`` to avoid copying the whole value for every run.
    return let(
        data, lambda bound_data: let(runs, partial(concat_remaining, bound_data))
    )


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``offset`` in the given ``direction``."""
    boundary = offset + 3 * direction
    for distance in (2, 1, 0):
        pos = offset + distance * direction
        is_continuation_byte = _slice_bytes(data, pos, pos + 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation_byte & (pos > 0), boundary).otherwise(pos)
    return boundary
