"""Build a trie of conversation prefixes, stored as node tables indexed by a minimal perfect hash.

Texts are read once and reduced to hashes. Each prefix is keyed by a 128-bit digest: the XOR of one hash per turn,
computed from the turn's content and depth. Long conversations are split into segments, which are hash-partitioned into
shards. Each shard assigns slots to its distinct prefixes, scatters counts into flat arrays and aggregates them
bottom-up along parent pointers. Every metric is a sum or minimum over conversations, so Spark can merge a node's
per-shard partial aggregates. A prefix produces one row per shard, regardless of how many conversations share it.

The first pass counts each node's members (the conversations with that prefix). The second computes subtree sums, with
each node counted in the shard of its smallest member ID.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.llm import batches
from cohortframe.llm.documents import repartition_and_group, word_count
from cohortframe.llm.perfect_hash import PerfectHash
from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import get_min_task_count

SEGMENT_TURNS = 1024
SHARD_TURNS = 250_000

NODE_KEY_COLUMNS = ["digest_high", "digest_low"]

_PARENT_KEY_COLUMNS = ["parent_high", "parent_low"]
_SUBTREE_SUM_COLUMNS = ["n_leaves", "saved_tokens"]
_NO_CONV_ID = np.iinfo(np.int64).max
_COLLISION_MESSAGE = "two different prefixes have the same digest"


class PrefixTrie(NamedTuple):
    """Trie ``nodes``, plus ``ends`` mapping each ``conv_id`` to its terminal node. Join on ``NODE_KEY_COLUMNS``."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``turn``, 1-based ``depth``, ``content`` hash and ``n_words``.

    Turns are ordered by ``turn``, nulls first. Ties are broken by ``role`` and ``text``, with nulls treated as empty
    strings. Duplicate rows count as separate turns, and rows with a null ``conv_id`` are dropped. Texts are hashed
    without truncation, and other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64("conv_id", "turn").alias("place"),
        role.alias("role"),
        text.alias("text"),
    )
    duplicate_keys = materialize(rows.groupBy("place").count().where("count > 1"))
    content_hash = F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
    )
    turns = stored_lookup_join(rows, duplicate_keys, ["place"]).select(
        "conv_id",
        "turn",
        F.when(F.col("count") > 1, F.struct("role", "text")).alias("tie"),
        F.substring(content_hash, 1, 16).alias("content"),
        word_count(F.col("text")).alias("n_words"),
    )
    return _add_depths(materialize(turns), ["turn", "tie"]).select(
        "conv_id", "turn", "depth", "content", "n_words"
    )


def _add_depths(turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number each conversation's rows, range-partitioning first to split conversations too large for one window."""
    range_partitioned = turns.withColumn(
        "piece", F.spark_partition_id()
    ).repartitionByRange("conv_id", *order, "piece")
    partitioned = materialize(
        range_partitioned.withColumn("piece", F.spark_partition_id())
    )
    partition_keys = ["conv_id", "piece"]
    row_offset = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("piece")
    ) - F.col("count")
    # Only a partition's first conversation can start in an earlier partition, so this has at most one row per partition.
    offsets = (
        partitioned.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, row_offset.alias("before"))
        .where("before > 0")
    )
    depth = F.zeroifnull("before") + F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order)
    )
    return partitioned.join(F.broadcast(offsets), partition_keys, "left").withColumn(
        "depth", depth
    )


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a prefix trie from the output of ``number_turns``. ``conv_ids`` can add conversations with no turns.

    Each distinct prefix is a node, including the empty prefix at ``depth`` 0, and the conversations that start with it
    are its members. A node has ``conv_id`` (the smallest member ID, whose turn at that depth gives the node's text),
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children`` and two subtree sums that include the node itself:
    ``n_leaves``, the number of leaf nodes, and ``saved_tokens``, the number of words that need no reprocessing if members
    share the work on a prefix. Duplicate conversations end at the same node. Empty input produces no nodes.
    """
    ids = turns.select("conv_id")
    if conv_ids is not None:
        ids = ids.union(conv_ids.select(F.col("conv_id").cast("long")).dropna())
    turn_hashes = (
        F.xxhash64("depth", F.substring("content", 1 + 8 * half, 8)).alias(name)
        for half, name in enumerate(NODE_KEY_COLUMNS)
    )
    hashed_turns = turns.select(
        "conv_id", F.col("depth").cast("long"), *turn_hashes, "n_words"
    )
    roots = ids.distinct().withColumns(
        dict.fromkeys(hashed_turns.columns[1:], F.lit(0).cast("long"))
    )
    hashed_turns = materialize(
        hashed_turns.unionByName(roots).withColumn(
            "segment", F.expr(f"depth div {SEGMENT_TURNS}")
        )
    )

    n_shards = max(
        get_min_task_count(hashed_turns), math.ceil(hashed_turns.count() / SHARD_TURNS)
    )
    shard = F.pmod(F.xxhash64("conv_id", "segment"), F.lit(n_shards))
    segments = materialize(_build_segments(hashed_turns).withColumn("shard", shard))
    partial_counts = materialize(
        _count_members(hashed_turns.withColumn("shard", shard), segments, n_shards)
    )
    nodes = _sum_subtrees(
        materialize(_merge_partial_counts(partial_counts)),
        partial_counts,
        segments,
        n_shards,
    )
    return PrefixTrie(
        nodes, segments.where("is_last").select("conv_id", *NODE_KEY_COLUMNS)
    )


def _build_segments(hashed_turns: DataFrame) -> DataFrame:
    """Return each segment with its last node's digest as the key and the previous segment's digest as the parent key."""
    segment_window = Window.partitionBy("conv_id").orderBy("segment")
    segment_hashes = hashed_turns.groupBy("conv_id", "segment").agg(
        *(F.bit_xor(name).alias(name) for name in NODE_KEY_COLUMNS)
    )
    return segment_hashes.select(
        "conv_id",
        "segment",
        *(
            F.bit_xor(name).over(segment_window).alias(name)
            for name in NODE_KEY_COLUMNS
        ),
        *(
            F.bit_xor(name).over(segment_window).bitwiseXOR(F.col(name)).alias(parent)
            for name, parent in zip(NODE_KEY_COLUMNS, _PARENT_KEY_COLUMNS)
        ),
        F.lead("segment").over(segment_window).isNull().alias("is_last"),
    )


class NodeTable:
    """One shard's trie nodes as flat arrays, built from rows with a digest, a ``depth`` and an optional parent digest.

    ``slots`` maps each row to its node's slot; several rows may share a slot. An unknown parent is stored as -1.
    """

    def __init__(
        self,
        digests: np.ndarray,
        depths: np.ndarray,
        parents: np.ndarray,
        has_parent: np.ndarray,
    ) -> None:
        self.index = PerfectHash(digests)
        self.slots = self.index.slots(digests)
        parent_slots = np.where(has_parent, self.index.slots(parents), -1)
        self.depths, self.parents = self.scatter(np.maximum, depths, 0), self.scatter(
            np.maximum, parent_slots, -1
        )
        if (self.depths[self.slots] != depths).any() or (
            self.parents[self.slots] != parent_slots
        )[has_parent].any():
            raise ArithmeticError(_COLLISION_MESSAGE)

    def scatter(
        self, reducer: np.ufunc, values: np.ndarray, identity: int
    ) -> np.ndarray:
        """Reduce per-row values to one value per slot."""
        reduced = np.full(len(self.index), identity, np.int64)
        reducer.at(reduced, self.slots, values)
        return reduced

    def accumulate(
        self, reducer: np.ufunc, values: np.ndarray, identity: int
    ) -> np.ndarray:
        """Apply ``scatter``, then aggregate each node into its parent bottom-up, stopping at segment boundaries."""
        totals = self.scatter(reducer, values, identity)
        levels = self.depths % SEGMENT_TURNS
        children = np.flatnonzero((self.parents >= 0) & (levels > 0))
        children = children[np.argsort(-levels[children], kind="stable")]
        for _, level in batches.iter_runs(levels[children]):
            reducer.at(totals, self.parents[children[level]], totals[children[level]])
        return totals


def _stack_int_columns(rows: pa.Table, *names: str) -> np.ndarray:
    """Stack integer columns into a 2D array, filling nulls with 0."""
    return np.column_stack([rows[name].fill_null(0).to_numpy() for name in names])


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _count_members(
    hashed_turns: DataFrame, segments: DataFrame, n_shards: int
) -> DataFrame:
    """Compute per-shard partial aggregates for each node: the member count ``n_convs`` and the minimum ``conv_id``."""
    # Seed every segment after the first with its preceding node. Seed rows have no words and add no members.
    seed_rows = segments.where("segment > 0").select(
        "shard",
        "conv_id",
        "segment",
        (F.col("segment") * SEGMENT_TURNS - 1).alias("depth"),
        *_alias_parent_as_node(),
    )
    return repartition_and_group(
        hashed_turns.unionByName(seed_rows, allowMissingColumns=True), "shard", n_shards
    ).applyInArrow(
        _count_shard,
        _long_columns_ddl(
            "shard",
            *NODE_KEY_COLUMNS,
            *_PARENT_KEY_COLUMNS,
            "depth",
            "n_words",
            "n_convs",
            "conv_id",
        ),
    )


def _alias_parent_as_node() -> list[Column]:
    return [
        F.col(parent).alias(name)
        for name, parent in zip(NODE_KEY_COLUMNS, _PARENT_KEY_COLUMNS)
    ]


def _count_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by(
        [(name, "ascending") for name in ("conv_id", "segment", "depth")]
    )
    conv_ids, segments, depths, n_words = _stack_int_columns(
        rows, "conv_id", "segment", "depth", "n_words"
    ).T
    turn_hashes = _stack_int_columns(rows, *NODE_KEY_COLUMNS)
    is_segment_start = np.append(
        True, (conv_ids[1:] != conv_ids[:-1]) | (segments[1:] != segments[:-1])
    )
    running_xor = np.bitwise_xor.accumulate(turn_hashes)
    digests = (
        running_xor
        ^ (running_xor ^ turn_hashes)[is_segment_start][np.cumsum(is_segment_start) - 1]
    )
    table = NodeTable(digests, depths, digests ^ turn_hashes, ~is_segment_start)
    member_ids = np.where(rows["n_words"].is_valid().to_numpy(), conv_ids, _NO_CONV_ID)
    parents = (
        pa.array(half, mask=table.parents < 0)
        for half in table.index.keys[table.parents].T
    )
    return pa.table(
        {
            "shard": pa.repeat(rows["shard"][0], len(table.index)),
            **dict(
                zip(
                    NODE_KEY_COLUMNS + _PARENT_KEY_COLUMNS,
                    [*table.index.keys.T, *parents],
                )
            ),
            "depth": table.depths,
            "n_words": table.scatter(np.maximum, n_words, 0),
            "n_convs": table.accumulate(
                np.add, np.roll(is_segment_start, -1).astype(np.int64), 0
            ),
            "conv_id": table.accumulate(np.minimum, member_ids, _NO_CONV_ID),
        }
    )


def _merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge per-shard counts into one row per node, including the node's own contribution to the subtree sums."""
    lineage_hash = F.when(
        F.col("n_convs") > 0, F.xxhash64("depth", *_PARENT_KEY_COLUMNS)
    )
    validated_depth = F.when(
        F.min(lineage_hash) == F.max(lineage_hash), F.max("depth")
    ).otherwise(F.raise_error(F.lit(_COLLISION_MESSAGE)))
    merged = partial_counts.groupBy(*NODE_KEY_COLUMNS).agg(
        *(F.max(name).alias(name) for name in _PARENT_KEY_COLUMNS),
        validated_depth.alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        ((F.sum("n_convs") - 1) * F.max("n_words")).alias("saved_tokens"),
    )
    merged = materialize(merged)
    child_counts = merged.groupBy(*_alias_parent_as_node()).agg(
        F.count("*").alias("n_children")
    )
    return (
        merged.drop(*_PARENT_KEY_COLUMNS)
        .join(child_counts, NODE_KEY_COLUMNS, "left")
        .withColumns(
            {
                "n_leaves": F.col("n_children").isNull().cast("long"),
                "n_children": F.zeroifnull("n_children"),
            }
        )
    )


def _sum_subtrees(
    nodes: DataFrame, partial_counts: DataFrame, segments: DataFrame, n_shards: int
) -> DataFrame:
    """Compute subtree sums, counting each node in the shard of its smallest member ID, which also holds its ancestors.

    Totals from a conversation's later segments are carried into each earlier segment at that segment's last node.
    """
    shard_nodes = partial_counts.select(
        "shard",
        *NODE_KEY_COLUMNS,
        *_PARENT_KEY_COLUMNS,
        F.when(F.col("n_convs") > 0, F.col("conv_id")).alias("member"),
    )
    owned_metrics = {
        name: F.when(F.col("member") == F.col("conv_id"), F.col(name))
        for name in _SUBTREE_SUM_COLUMNS
    }
    rows = (
        shard_nodes.join(nodes, NODE_KEY_COLUMNS)
        .withColumns(owned_metrics)
        .drop("member")
    )

    deep_nodes = nodes.where(F.col("depth") >= SEGMENT_TURNS).withColumn(
        "segment", F.expr(f"depth div {SEGMENT_TURNS} - 1")
    )
    next_segment_sums = deep_nodes.groupBy("conv_id", "segment").agg(
        *(F.sum(name).alias(name) for name in _SUBTREE_SUM_COLUMNS)
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(F.desc("segment"))
    carry_rows = (
        segments.where("NOT is_last")
        .join(next_segment_sums, ["conv_id", "segment"], "left")
        .withColumn("depth", (F.col("segment") + 1) * SEGMENT_TURNS - 1)
        .select(
            "shard",
            *NODE_KEY_COLUMNS,
            "depth",
            *(
                F.sum(name).over(reverse_window).alias(name)
                for name in _SUBTREE_SUM_COLUMNS
            ),
        )
    )

    attribute_columns = ["conv_id", "depth", "n_convs", "n_children"]
    partial_sums = repartition_and_group(
        rows.unionByName(carry_rows, allowMissingColumns=True), "shard", n_shards
    ).applyInArrow(
        _sum_shard,
        _long_columns_ddl(
            *NODE_KEY_COLUMNS,
            *attribute_columns,
            "parent_conv_id",
            *_SUBTREE_SUM_COLUMNS,
        ),
    )
    totals = partial_sums.groupBy(*NODE_KEY_COLUMNS, *attribute_columns).agg(
        F.max("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(name).alias(name) for name in _SUBTREE_SUM_COLUMNS),
    )
    return totals.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_SUBTREE_SUM_COLUMNS,
        *NODE_KEY_COLUMNS,
    )


def _sum_shard(rows: pa.Table) -> pa.Table:
    depths, conv_ids, *node_metrics = _stack_int_columns(
        rows, "depth", "conv_id", *_SUBTREE_SUM_COLUMNS
    ).T
    has_parent, is_node = (
        rows[name].is_valid().to_numpy() for name in (_PARENT_KEY_COLUMNS[0], "conv_id")
    )
    table = NodeTable(
        _stack_int_columns(rows, *NODE_KEY_COLUMNS),
        depths,
        _stack_int_columns(rows, *_PARENT_KEY_COLUMNS),
        has_parent,
    )
    slots = table.slots[is_node]
    min_conv_ids = np.empty(len(table.index), np.int64)
    min_conv_ids[slots] = conv_ids[is_node]
    result = rows.filter(is_node).drop_columns(
        ["shard", *_PARENT_KEY_COLUMNS, *_SUBTREE_SUM_COLUMNS]
    )
    result = result.append_column(
        "parent_conv_id",
        pa.array(min_conv_ids[table.parents[slots]], mask=~has_parent[is_node]),
    )
    for name, values in zip(_SUBTREE_SUM_COLUMNS, node_metrics):
        result = result.append_column(
            name, pa.array(table.accumulate(np.add, values, 0)[slots])
        )
    return result
