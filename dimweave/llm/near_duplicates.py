"""Near-duplicate detection with weighted MinHash LSH, verified by weighted Jaccard similarity.

Exact duplicates are collapsed first. Distinct texts that share a signature band form a bucket,
which is processed without materializing its candidate pairs:

1. The text with the most bucket collisions is the *pivot*, and the others are compared with it. All
   matches belong to the same class, so they do not need to be compared with each other.
2. Unmatched texts are compared with all other candidates assigned to that pivot.

Both steps run on tiles of bounded size, each of which returns only a spanning forest of its edges.
Duplicate classes are the connected components of the resulting graph.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnull,
    length,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from dimweave.llm import arrays
from dimweave.llm.components import connected_components
from dimweave.llm.corpus import (
    doc_id,
    aggregate_by_key,
    store,
    materialize_result,
    row_as_struct,
)
from dimweave.llm.tasks import (
    Batches,
    chunk_batches_by_group,
    map_batches,
    map_texts,
    encode_utf8,
)
from dimweave.llm.weighted_minhash import ShingleVectors, TfIdf, fit_tf_idf
from dimweave.plans.latest import deduplicate

_SAMPLE_BYTES = 4
# Fixed overhead added to each text's size, which limits the number of short texts per tile.
_MEMBER_BYTES = 8192
# Minimum number of blocks per pivot at which pruning non-candidates is worth the cost.
_CROWD_BLOCKS = 32
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchingConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 4 in 10,000 at the threshold and 1 in 100,000
    at 0.85. ``block_bytes`` bounds each side of a tile and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_samples: int = 5
    block_bytes: int = 2 << 20

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def least_agreement(self) -> float:
        """Minimum matching samples for a candidate: five standard deviations below expected."""
        expected = self.samples * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def find_near_duplicates(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Group documents into duplicate classes by transitive text similarity.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Identical texts, including
    duplicate rows, always share a class. Null is treated as empty text, and a text without words is
    not similar to any other. The threshold is inclusive. Empty input returns no rows, and other
    columns are ignored.

    Returns, for each input row, ``doc_id``, ``class_id`` (the minimum ``doc_id`` in its class, null
    only if all are null), ``class_size`` and ``is_duplicate`` (false when the two IDs are equal).
    """
    classes = _assign_duplicate_classes(docs, matching)
    members = docs.select(doc_id(), _text_digest()).join(classes, "digest")
    is_duplicate = ~col("doc_id").eqNullSafe(col("class_id"))
    return members.select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per class, keeping the minimum ``doc_id``."""
    representatives = _assign_duplicate_classes(docs, matching).filter("is_first")
    representatives = representatives.select(
        struct(col("class_id").alias("doc_id"), "digest").alias("key")
    )
    rows = docs.select(struct(doc_id(), _text_digest()).alias("key"), row_as_struct())
    return (
        deduplicate(rows, ["key"])
        .join(representatives, "key", "left_semi")
        .select("row.*")
    )


def _text_digest() -> Column:
    return substring(unhex(sha2(encode_utf8(col("text")), 256)), 1, 16).alias("digest")


def _assign_duplicate_classes(docs: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Return ``class_id``, ``class_size`` and the ``is_first`` flag for each text ``digest``."""

    def compute_classes() -> DataFrame:
        weighting = fit_tf_idf(docs, matching.shingle_words)
        signatures = store(
            _distinct_signatures(docs, weighting, matching), "signatures"
        )
        roots = connected_components(
            _find_verified_links(docs, signatures, weighting, matching)
        )
        with_roots = signatures.join(roots, signatures.digest == roots.node, "left")
        with_roots = with_roots.selectExpr(
            "digest", "doc_id", "copies", "coalesce(root, digest) AS root"
        )
        first = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
        classes = aggregate_by_key(
            with_roots, "root", first, F.sum("copies").alias("class_size")
        )
        return with_roots.join(classes, "root").selectExpr(
            "digest",
            "first.doc_id AS class_id",
            "class_size",
            "digest = first.digest AS is_first",
        )

    return materialize_result(docs.sparkSession, "classes", compute_classes)


def _distinct_signatures(
    docs: DataFrame, weighting: TfIdf, matching: MatchingConfig
) -> DataFrame:
    signature = map_texts(
        lambda texts: weighting.vectors(texts).signatures(matching.samples),
        col("text"),
        "binary",
    )
    signatures = docs.select(doc_id(), _text_digest(), signature.alias("signature"))
    return signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.first("signature").alias("signature"),
    )


def _find_verified_links(
    docs: DataFrame, signatures: DataFrame, weighting: TfIdf, matching: MatchingConfig
) -> DataFrame:
    """Return verified edges with the same connectivity as all similar pairs within buckets."""
    texts = deduplicate(
        docs.select(_text_digest(), encode_utf8(col("text")).alias("text")), ["digest"]
    )
    members = (
        _bucket_members(signatures, matching)
        .join(signatures, "digest")
        .join(texts, "digest")
    )
    members = store(
        members.withColumn("size", length("text") + _MEMBER_BYTES), "members"
    )

    memberships = members.select(
        explode("buckets").alias("bucket"), "digest", "size", "contacts"
    )
    pivots = aggregate_by_key(
        memberships, "bucket", F.max(struct("contacts", "digest")).digest.alias("pivot")
    )
    pivot_groups = memberships.join(pivots, "bucket").select("pivot", "digest", "size")
    pivot_groups = store(pivot_groups.distinct(), "circles")
    candidates = pivot_groups.filter("digest != pivot")

    compare = partial(
        _compare_candidates, members=members, weighting=weighting, matching=matching
    )
    pivot_edges = store(
        compare(pivot_groups.filter("digest = pivot"), candidates), "links"
    )
    matched = pivot_edges.selectExpr(
        "one AS pivot", "other AS digest", "true AS matched"
    )
    candidates = _prune_non_candidates(candidates, members, matching)
    candidates = store(
        candidates.join(matched, ["pivot", "digest"], "left"), "followers"
    )
    return pivot_edges.union(compare(candidates.filter("matched IS NULL"), candidates))


def _bucket_members(signatures: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Return texts that share a band, their ``buckets``, and total bucket size as ``contacts``."""
    bucket = explode(
        _hash_signature_parts(matching.bands, matching.band_samples)
    ).alias("bucket")
    memberships = signatures.filter(length("signature") > 0).select("digest", bucket)
    shared_buckets = aggregate_by_key(
        memberships, "bucket", count("*").alias("texts")
    ).filter("texts > 1")
    return (
        memberships.join(shared_buckets, "bucket")
        .groupBy("digest")
        .agg(collect_list("bucket").alias("buckets"), F.sum("texts").alias("contacts"))
    )


def _hash_signature_parts(n_parts: int, samples_per_part: int) -> Column:
    """Split the signature into ``n_parts`` slices and hash each together with its offset."""
    part_bytes = samples_per_part * _SAMPLE_BYTES
    offsets = sequence(lit(1), lit(n_parts * part_bytes), lit(part_bytes))
    return transform(
        offsets,
        lambda offset: xxhash64(offset, substring("signature", offset, part_bytes)),
    )


def _count_blocks(size: Column, matching: MatchingConfig) -> Column:
    return ceil(F.sum(size) / matching.block_bytes)


def _prune_non_candidates(
    candidates: DataFrame, members: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Drop texts in large pivot groups that share too few samples to form any candidate pair.

    No candidate pair is lost, and the cost stays linear for large buckets due only to boilerplate.
    """
    group_sizes = aggregate_by_key(
        candidates, "pivot", _count_blocks(col("size"), matching).alias("blocks")
    )
    large_groups = group_sizes.filter(col("blocks") >= _CROWD_BLOCKS)
    if large_groups.isEmpty():
        return candidates
    sample = explode(_hash_signature_parts(matching.samples, 1)).alias("sample")
    unique_sample_counts = (
        candidates.join(large_groups, "pivot")
        .join(members, "digest")
        .select("pivot", "digest", sample)
        .groupBy("pivot", "sample")
        .agg(count("*").alias("holders"), F.first("digest").alias("digest"))
        .filter("holders = 1")
        .groupBy("pivot", "digest")
        .count()
    )
    non_candidates = unique_sample_counts.filter(
        matching.samples - col("count") < matching.least_agreement
    )
    return candidates.join(non_candidates, ["pivot", "digest"], "left_anti")


def _compare_candidates(
    seekers: DataFrame,
    partners: DataFrame,
    members: DataFrame,
    weighting: TfIdf,
    matching: MatchingConfig,
) -> DataFrame:
    """Return edges from queries (``seekers``) to matching candidates (``partners``) per pivot.

    Each tile pairs one block of queries with one block of candidates.
    """
    combined = seekers.selectExpr("*", "true AS seeks").union(
        partners.selectExpr("*", "false")
    )
    is_query, size = col("seeks"), col("size")
    n_rows, n_columns = (
        _count_blocks(when(side, size), matching) for side in (is_query, ~is_query)
    )
    grid = aggregate_by_key(
        combined, "pivot", n_rows.alias("n_rows"), n_columns.alias("n_columns")
    ).dropna()
    tile_expr = """explode(IF(seeks,
        transform(sequence(0, n_columns - 1), c -> xxhash64(pivot, pmod(hash(digest), n_rows), c)),
        transform(sequence(0, n_rows - 1), r -> xxhash64(pivot, r, pmod(hash(digest), n_columns)))
    )) AS tile"""
    combined = combined.join(grid, "pivot").join(members, "digest")
    tiles = combined.selectExpr(
        tile_expr, "pivot", "digest", "seeks", "signature", "text"
    )
    # Tile sizes vary widely. Range partitioning balances them, whereas hashing would cause skew.
    tiles = tiles.repartitionByRange("tile").sortWithinPartitions(
        "tile", "pivot", "digest"
    )
    verify = partial(_verify_tiles, weighting=weighting, matching=matching)
    return map_batches(tiles, verify, "one binary, other binary")


def _verify_tiles(
    batches: Batches, weighting: TfIdf, matching: MatchingConfig
) -> Iterator[list]:
    def dictionary_encode(values: pa.Array) -> np.ndarray:
        return values.dictionary_encode().indices.to_numpy()

    def find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
        return arrays.find_run_starts(
            batch["tile"].to_numpy(), dictionary_encode(batch["pivot"])
        )

    for batch in chunk_batches_by_group(batches, find_tile_starts):
        signatures = (
            arrays.get_binary_buffers(batch["signature"])[0]
            .view(np.uint32)
            .reshape(len(batch), -1)
        )
        is_similar = partial(
            _is_similar, weighting.vectors(batch["text"]), signatures, matching
        )
        is_query, text_ids = batch["seeks"].to_numpy(
            zero_copy_only=False
        ), dictionary_encode(batch["digest"])
        edges = [
            edge
            for tile in np.split(np.arange(len(batch)), find_tile_starts(batch)[1:])
            for edge in _spanning_links(
                tile, is_query[tile], text_ids[tile], is_similar
            )
        ]
        yield [
            batch["digest"].take(endpoints)
            for endpoints in np.array(edges, np.int64).reshape(-1, 2).T
        ]


def _is_similar(
    vectors: ShingleVectors,
    signatures: np.ndarray,
    matching: MatchingConfig,
    row: int,
    others: np.ndarray,
) -> np.ndarray:
    """Return a mask of ``others`` that match ``row`` by both signature and exact similarity."""
    is_match = (signatures[others] == signatures[row]).sum(
        axis=1
    ) >= matching.least_agreement
    if is_match.any():
        similarities = vectors.similarities(row, others[is_match])
        is_match[np.flatnonzero(is_match)] = (
            similarities >= matching.threshold - _ROUNDING_TOLERANCE
        )
    return is_match


def _spanning_links(
    rows: np.ndarray,
    is_query: np.ndarray,
    component_ids: np.ndarray,
    is_similar: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges, merging each query's component with those of its matches."""
    for query in np.flatnonzero(is_query):
        candidates = np.flatnonzero(~is_query & (component_ids != component_ids[query]))
        matches = candidates[is_similar(rows[query], rows[candidates])]
        if len(matches):
            matched_components, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            component_ids[np.isin(component_ids, matched_components)] = component_ids[
                query
            ]
            yield from (
                (rows[query], matched_row)
                for matched_row in rows[matches[first_indices]]
            )
