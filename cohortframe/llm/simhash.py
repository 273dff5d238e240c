"""Cluster near-duplicate documents by SimHash, using a Gray-order hierarchical index (Tang et al. 2015).

Fingerprints that are adjacent in Gray order share most of their leading bits. The index is a tree over that order in
which each node stores the bits common to its subtree that no ancestor already stores. A search accumulates the Hamming
distance to these patterns as it descends, and prunes a subtree once the distance exceeds the threshold.

A single index would not fit in one task, so the distinct fingerprints are partitioned into overlapping shards that are
indexed separately. By the pigeonhole principle, two fingerprints that differ in at most d bits agree on at least one of
any d + 1 disjoint bit sets, so they always share a shard. Oversized shards are split recursively in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.expressions import let
from cohortframe.llm import batches
from cohortframe.llm.documents import deduplicate_by_id
from cohortframe.scaling.components import connected_components
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import get_min_task_count

SEED = 42

# Target shard size, and the threshold above which a shard is split again.
FINGERPRINTS_PER_SHARD = 4096
MOST_SHARD_FINGERPRINTS = 1 << 16

_MIN_SHARD_BITS = 4
_VISITS_AT_ONCE = 1 << 16


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit SimHash ``fingerprint``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Shingles are space-joined words, weighted by
    frequency; a text with fewer than ``shingle_words`` words is a single shingle. A bit is set if it is set in the XXH64
    hash of more than half the shingles, so ties give 0. Null or empty texts have fingerprint 0.
    """

    def fingerprint_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.chunks(record_batches):
            hashes = [
                _hash_shingles(text, shingle_words)
                for text in batches.encode_utf8(chunk["text"])
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "fingerprint": _majority_bits(hashes)}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, deriving the bit counts from one histogram per byte."""
    counts = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = batches.owners(batches.offsets(counts)).astype(np.int64) << 8
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.float64)
    bit_counts = [
        np.bincount(bin_offsets | byte_values, minlength=len(counts) << 8).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view(np.int64)
        .ravel()
    )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A binary tree over fingerprints in Gray order. Node ``i`` of a level has the children ``2i`` and ``2i + 1``."""

    def __init__(self, codes: np.ndarray) -> None:
        self.order = np.argsort(gray_rank(codes))
        self.codes = codes[self.order]
        # Build bottom-up. Each node gets a mask of its subtree's common bits and one fingerprint giving their values.
        common_masks = [np.full(len(codes), ~np.uint64(0))]
        self.patterns = [self.codes]
        while len(common_masks[-1]) > 1:
            left = np.arange(0, len(common_masks[-1]), 2)
            right = np.minimum(left + 1, len(common_masks[-1]) - 1)
            masks, patterns = common_masks[-1], self.patterns[-1]
            common_masks.append(
                masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            )
            self.patterns.append(patterns[left])
        self.masks = [
            masks & ~parent_masks[np.arange(len(masks)) // 2]
            for masks, parent_masks in zip(common_masks, common_masks[1:])
        ]

    def close_pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, all pairs of Gray-order positions whose fingerprints differ in at most ``distance`` bits.

        Each fingerprint queries the subtrees to the right of its own root-to-leaf path. The search is depth-first with
        a bounded batch size, so a dense cluster increases runtime but not memory usage.
        """
        positions = np.arange(len(self.codes), dtype=np.int32)
        for start_level, masks in enumerate(self.masks):
            has_right_sibling = ((positions >> start_level) & 1 == 0) & (
                (positions >> start_level) + 1 < len(masks)
            )
            queries = positions[has_right_sibling]
            stack = [
                (
                    start_level,
                    queries,
                    (queries >> start_level) + 1,
                    np.zeros(len(queries), np.uint8),
                )
            ]
            while stack:
                level, queries, nodes, partial_distances = stack.pop()
                diff_bits = (
                    self.codes[queries] ^ self.patterns[level][nodes]
                ) & self.masks[level][nodes]
                partial_distances = partial_distances + np.bitwise_count(diff_bits)
                candidates = np.flatnonzero(partial_distances <= distance)
                if level == 0:
                    yield queries[candidates], nodes[candidates]
                    continue
                for start in range(0, len(candidates), _VISITS_AT_ONCE):
                    parents = np.repeat(candidates[start : start + _VISITS_AT_ONCE], 2)
                    children = 2 * nodes[parents]
                    children[1::2] += 1
                    in_bounds = children < len(self.masks[level - 1])
                    stack.append(
                        (
                            level - 1,
                            queries[parents[in_bounds]],
                            children[in_bounds],
                            partial_distances[parents[in_bounds]],
                        )
                    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to the union-find array ``roots`` and return the smallest member of each element's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_shard_edges(
    shards: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest per shard: at most one edge per member, with the same components as all close pairs."""
    for batch in shards:
        for members in batch["members"]:
            index = GrayIndex(
                members.values.field("fingerprint").to_numpy().view(np.uint64)
            )
            doc_ids = members.values.field("doc_id").to_numpy()[index.order]
            sorted_ids, id_ranks = np.unique(doc_ids, return_inverse=True)
            roots = np.arange(len(doc_ids))
            for left, right in index.close_pairs(distance):
                roots = _union_components(roots, id_ranks[left], id_ranks[right])
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"node": sorted_ids[non_roots], "parent": sorted_ids[roots[non_roots]]}
            )


def _extend_mask(mask: Column, n_sets: int, max_bits: int) -> Column:
    """Return an array of ``mask`` ORed with each of ``n_sets`` disjoint sets of its unset bits, lowest bits first."""
    bits = F.lit([1 << position for position in range(63)] + [-(1 << 63)])
    free_bits = F.slice(
        F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0), 1, n_sets * max_bits
    )

    def build_mask(free_bits: Column, set_index: int) -> Column:
        bit_set = F.filter(
            free_bits, lambda _, position: position % n_sets == set_index
        )
        return F.aggregate(bit_set, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return let(
        free_bits,
        lambda free_bits: F.array(
            *(build_mask(free_bits, set_index) for set_index in range(n_sets))
        ),
    )


def _build_shards(distinct_df: DataFrame, distance: int) -> DataFrame:
    """Partition fingerprints into bounded ``members`` arrays, such that every close pair shares at least one."""
    spark = distinct_df.sparkSession
    shard_keys = ["mask", "pattern"]
    n_bits = max(
        _MIN_SHARD_BITS,
        math.ceil(math.log2(1 + distinct_df.count() / FINGERPRINTS_PER_SHARD)),
    )
    initial_masks = (
        spark.range(1)
        .select(_extend_mask(F.lit(0).cast("long"), distance + 1, n_bits))
        .first()[0]
    )
    pending_df = distinct_df.withColumn(
        "masks", F.lit(initial_masks).cast("array<long>")
    )
    completed_dfs = []
    while True:
        sharded_df = pending_df.select(
            "fingerprint", "doc_id", F.explode("masks").alias("mask")
        )
        sharded_df = sharded_df.withColumn(
            "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        # A shard with at most ``distance`` free bits cannot be split further, but it is necessarily small.
        is_oversized = (F.col("count") > MOST_SHARD_FINGERPRINTS) & (
            64 - F.bit_count("mask") > distance
        )
        oversized_df = sharded_df.groupBy(*shard_keys).count().where(is_oversized)
        if oversized_df.count() == 0:
            completed_dfs.append(sharded_df)
            break
        oversized_df = materialize(
            oversized_df.select(
                *shard_keys,
                _extend_mask(F.col("mask"), distance + 1, 64).alias("masks"),
            )
        )
        flagged_df = materialize(sharded_df.join(oversized_df, shard_keys, "left"))
        completed_dfs.append(flagged_df.where(F.col("masks").isNull()).drop("masks"))
        pending_df = flagged_df.where(F.col("masks").isNotNull())
    members = F.collect_set(F.struct("fingerprint", "doc_id")).alias("members")
    # Searching is expensive relative to shard size, so fix the partition count to stop AQE from coalescing by size.
    repartitioned_df = reduce(DataFrame.unionByName, completed_dfs).repartition(
        get_min_task_count(distinct_df), *shard_keys
    )
    return (
        repartitioned_df.groupBy(*shard_keys)
        .agg(members)
        .where(F.size("members") > 1)
        .select("members")
    )


def cluster_fingerprints(signed: DataFrame, max_distance: int = 3) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with one ``fingerprint`` per unique ``doc_id``."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    distinct_df = materialize(
        signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    find_edges = partial(_find_shard_edges, distance=max_distance)
    roots_df = connected_components(
        _build_shards(distinct_df, max_distance).mapInArrow(
            find_edges, "node long, parent long"
        )
    )
    joined_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    components_df = materialize(
        joined_df.select(
            "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
        )
    )
    # Both sides are materialized, so AQE can split the skewed partition of a heavily duplicated fingerprint.
    return signed.join(components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected if their fingerprints (see ``compute_fingerprints``) differ in at most ``max_distance``
    bits. The search is exact, so no pair is missed. Texts without words have fingerprint 0 and are matched like any
    other. Ids are deduplicated with ``deduplicate_by_id``. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return cluster_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )
