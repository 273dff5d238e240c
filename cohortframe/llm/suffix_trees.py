"""Remove repeated passages using a word-level suffix tree built as independent subtrees.

Suffixes are partitioned by their first word. Groups too large for one task are split on longer prefixes until they fit
(as in Mansour et al. 2011). Each task builds its group's subtree top-down. A deep internal node whose suffixes also
differ in their preceding word is a maximal repeat, and its occurrences outside the first document are removed. Nodes
above the subtrees, where even a long prefix is too frequent for one task, are computed with an aggregation.

The tree is truncated at a fixed depth to bound the number of words shuffled per suffix. A longer repeat appears as a
chain of overlapping nodes at that depth, which are merged per document. Identical candidate spans are inserted only
once, as leaves that count twice, and the repeats found for those leaves are propagated to each duplicate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.llm import batches
from cohortframe.llm.batches import TokenizedTexts, pack, unpack
from cohortframe.llm.documents import (
    repartition_and_group,
    join_groups,
    deduplicate_by_id,
    estimate_num_partitions,
)
from cohortframe.llm.repeat_sieve import (
    estimate_num_buckets,
    find_candidate_repeat_spans,
)
from cohortframe.llm.routing import FAN_OUT, ShuffleRouter
from cohortframe.scaling.joins import lookup_join
from cohortframe.scaling.scratch import materialize, shuffles_released, temporary_tables
from cohortframe.scaling.sizes import get_min_task_count

MOST_GROUP_SUFFIXES = 250_000

_BLOCK_SCHEMA = "group long, n_suffixes long, words binary, doc_ids binary, starts binary, copied binary"
_REPEAT_SCHEMA = "doc_id long, copied long, start long, end long, source_doc_id long, source_start long"
_SMALL_CHUNK_BYTES = 512 << 10
_SUFFIX_PARTITION_BATCH_SIZE = 75_000
_SUFFIX_SPLIT_BATCH_SIZE = 20_000
_SUFFIX_JOIN_BATCH_SIZE = 400_000
_NO_WORD = -1
_NOT_COPIED = -1


@dataclass(frozen=True)
class SuffixBatch:
    """A batch of dictionary-encoded suffixes.

    Each row of ``codes`` indexes into ``vocabulary`` and holds the preceding word, then the suffix's leading words.
    Positions beyond either end of the text are padded with the empty word. ``copied`` is the start offset of the
    suffix's candidate span if that span has duplicates in later documents, and ``_NOT_COPIED`` otherwise.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    copied: np.ndarray

    @classmethod
    def of_stretches(
        cls, spans: pa.RecordBatch, min_words: int, depth: int
    ) -> Iterator[SuffixBatch]:
        """Yield the suffixes of at least ``min_words`` words, in batches of bounded size regardless of span length."""
        words = TokenizedTexts.of(batches.encode_utf8(spans["text"]))
        (vocabulary, codes), bounds = words.encoded(), words.bounds
        padded_vocab = pa.concat_arrays([vocabulary, pa.array([b""], vocabulary.type)])
        word_rows = batches.owners(bounds)
        all_positions = batches.window_starts(bounds, min_words)
        for positions in np.array_split(
            all_positions, math.ceil(len(all_positions) / _SUFFIX_PARTITION_BATCH_SIZE)
        ):
            rows = word_rows[positions]
            span_start, span_end = bounds[rows], bounds[rows + 1]
            columns = [
                np.where(
                    (idx >= span_start) & (idx < span_end),
                    codes.take(idx, mode="clip"),
                    len(vocabulary),
                )
                for idx in (positions + offset for offset in range(-1, depth))
            ]
            doc_ids, starts, copied = (
                spans[name].to_numpy()[rows] for name in ("doc_id", "start", "copied")
            )
            yield cls(
                padded_vocab,
                np.column_stack(columns),
                doc_ids,
                starts + positions - span_start,
                copied,
            )

    @classmethod
    def of_blocks(cls, blocks: pa.Table | pa.RecordBatch) -> SuffixBatch:
        decompress = zstandard.ZstdDecompressor().decompress
        chunks = _split_batches([blocks], _SUFFIX_SPLIT_BATCH_SIZE)
        texts = (
            pa.array(map(decompress, batches.encode_utf8(chunk["words"])))
            for chunk in chunks
        )
        encoded = pa.chunked_array(
            pc.split_pattern(text, b" ").values.dictionary_encode() for text in texts
        )
        encoded = encoded.combine_chunks()
        starts = unpack(blocks["starts"])
        # Arrow's memory pool would otherwise retain the split words' memory, which NumPy cannot reuse in later steps.
        pa.default_memory_pool().release_unused()
        codes = encoded.indices.to_numpy().reshape(len(starts), -1)
        return cls(
            encoded.dictionary,
            codes,
            unpack(blocks["doc_ids"]),
            starts,
            unpack(blocks["copied"]),
        )

    @cached_property
    def empty_code(self) -> int:
        return pc.index(self.vocabulary, pa.scalar(b"", self.vocabulary.type)).as_py()

    def texts(self, codes: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode ``codes`` into one space-separated string per pair of consecutive ``bounds``."""
        word_lists = pa.ListArray.from_arrays(
            bounds.astype(np.int32),
            self.vocabulary.cast(pa.binary()).take(codes.ravel()),
        )
        return pc.binary_join(word_lists, b" ")

    def dealt(
        self, prefix_words: int, parents: np.ndarray, n_groups: np.ndarray
    ) -> pa.RecordBatch:
        """Hash-partition suffixes by prefix into ``n_groups`` groups per parent, and return one block per group."""
        word_hashes = batches.hash_values(self.vocabulary)
        prefix_hashes = batches.combine_hashes(
            word_hashes[column] for column in self.codes.T[1 : 1 + prefix_words]
        )
        groups = batches.combine_hashes(
            [parents, prefix_hashes % n_groups.astype(np.uint64)]
        ).view(np.int64)
        order = np.argsort(groups, kind="stable")
        bounds = batches.run_offsets(groups[order])
        texts = self.texts(self.codes[order], bounds * self.codes.shape[1])
        return pa.record_batch(
            {
                "group": groups[order[bounds[:-1]]],
                "n_suffixes": np.diff(bounds),
                "words": list(
                    map(
                        zstandard.ZstdCompressor(1).compress, batches.encode_utf8(texts)
                    )
                ),
                "doc_ids": pack(self.doc_ids[order], bounds, ascending=True),
                "starts": pack(self.starts[order], bounds),
                "copied": pack(self.copied[order], bounds),
            }
        )

    def maximal_nodes(
        self, min_words: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Build the subtree level by level, yielding ``(depth, leaves, sizes)`` for the maximal nodes of each level.

        Levels shallower than ``min_words`` are skipped, and the nodes at the truncation depth are yielded last. Each
        node's leaves are in corpus order.
        """
        prev_words, *levels = (
            np.where(column == self.empty_code, _NO_WORD, column)
            for column in self.codes.T
        )
        leaves, bounds = np.lexsort((self.starts, self.doc_ids)), np.array(
            [0, len(prev_words)]
        )

        def is_branching(words: np.ndarray) -> np.ndarray:
            min_codes = np.minimum.reduceat(words, bounds[:-1])
            return (min_codes != np.maximum.reduceat(words, bounds[:-1])) | (
                min_codes == _NO_WORD
            )

        for depth, level in enumerate(levels):
            next_words = level[leaves]
            if depth >= min_words:
                is_maximal = is_branching(next_words) & is_branching(prev_words[leaves])
                sizes = np.diff(bounds)
                yield depth, leaves[np.repeat(is_maximal, sizes)], sizes[is_maximal]
            has_next = next_words != _NO_WORD
            edges = (batches.owners(bounds).astype(np.int64) << 32 | next_words)[
                has_next
            ]
            order = np.argsort(edges, kind="stable")
            leaves, bounds = leaves[has_next][order], batches.run_offsets(edges[order])
            sizes = np.diff(bounds)
            is_internal = (sizes > 1) | (
                self.copied[leaves[bounds[:-1]]] != _NOT_COPIED
            )
            leaves, bounds = leaves[np.repeat(is_internal, sizes)], batches.offsets(
                sizes[is_internal]
            )
        yield len(levels), leaves, np.diff(bounds)


def _subtree_spans(blocks: pa.Table, route: ShuffleRouter) -> pa.Table:
    """Pair each leaf of a maximal node with the node's first leaf, and route the pairs by the later leaf's document.

    Two leaves with the same preceding word belong to a longer repeat. They are left to that repeat's node, except at
    the truncation depth.
    """
    suffixes = SuffixBatch.of_blocks(blocks)
    pair_arrays = []
    doc_ids = suffixes.doc_ids
    starts = suffixes.starts
    prev_words = suffixes.codes[:, 0]
    for depth, leaves, sizes in suffixes.maximal_nodes(
        blocks["least_depth"][0].as_py()
    ):
        first_leaves = np.repeat(leaves[batches.offsets(sizes)[:-1]], sizes)
        copied = suffixes.copied[leaves]
        is_maximal = (prev_words[leaves] != prev_words[first_leaves]) | (
            prev_words[leaves] == suffixes.empty_code
        )
        should_emit = is_maximal | (depth == suffixes.codes.shape[1] - 1)
        direct_case = doc_ids[leaves] > doc_ids[first_leaves], np.full(
            len(leaves), _NOT_COPIED
        )
        for is_later, copy_keys in (direct_case, (copied != _NOT_COPIED, copied)):
            pair_arrays.append(
                np.stack(
                    [leaves, first_leaves, copy_keys, np.full(len(leaves), depth)]
                )[:, should_emit & is_later]
            )
    pairs = np.hstack(pair_arrays)
    leaves, first_leaves, copied, depths = pairs[:, np.argsort(doc_ids[pairs[0]])]
    spans = {
        "doc_ids": doc_ids[leaves],
        "sources": doc_ids[first_leaves],
        "copied": copied,
        "shifts": starts[first_leaves] - starts[leaves],
        "starts": starts[leaves],
        "depths": depths,
    }
    return pa.table(
        route.deal(spans, route.bucket_of(spans["doc_ids"]), blocks["group"][0].as_py())
    )


def _split_batches(
    incoming: Iterable[pa.RecordBatch], size: int = _SUFFIX_PARTITION_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    for blocks in incoming:
        for _, rows in batches.iter_runs(
            np.cumsum(blocks["n_suffixes"].to_numpy()) // size
        ):
            yield blocks[rows]


def _repartition_suffixes(
    incoming: Iterator[pa.RecordBatch], prefix_words: int
) -> Iterator[pa.RecordBatch]:
    for blocks in _split_batches(incoming):
        parents, n_groups = (
            np.repeat(blocks[name], blocks["n_suffixes"])
            for name in ("group", "n_groups")
        )
        yield SuffixBatch.of_blocks(blocks).dealt(prefix_words, parents, n_groups)


def _find_upper_node_spans(
    blocks: DataFrame, depths: range, max_depth: int, route: ShuffleRouter
) -> DataFrame:
    """Compute the equivalent of ``_subtree_spans`` for nodes at ``depths`` whose leaves are not all in one subtree."""

    def extract_paths(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in map(SuffixBatch.of_blocks, _split_batches(incoming)):
            codes = suffixes.codes
            bounds = np.arange(len(suffixes.codes) + 1)
            leaf_columns = {
                name: getattr(suffixes, name)
                for name in ("doc_ids", "starts", "copied")
            }
            leaf_columns["before"] = suffixes.texts(codes[:, 0], bounds)
            for depth in depths:
                node_columns = {
                    "path": suffixes.texts(codes[:, 1 : 1 + depth], bounds * depth)
                }
                batch = pa.record_batch(
                    leaf_columns | node_columns | {"depths": np.full(len(codes), depth)}
                )
                yield batch.filter(codes[:, depth] != suffixes.empty_code)

    def route_spans(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            spans = {name: batch[name].to_numpy() for name in route.fields}
            yield route.deal(
                spans,
                route.bucket_of(spans["doc_ids"]),
                TaskContext.get().partitionId(),
            )

    schema = "doc_ids long, starts long, copied long, before binary, path binary, depths long"
    leaves = materialize(blocks.mapInArrow(extract_paths, schema))
    prev_word = F.col("before")
    nodes = leaves.groupBy("path").agg(
        F.min(F.struct("doc_ids", "starts", prev_word)).alias("first")
    )
    should_emit = (
        (prev_word != F.col("first.before"))
        | (F.length(prev_word) == 0)
        | (F.col("depths") == max_depth)
    )
    copy_keys = F.array(
        F.when(F.expr("doc_ids > first.doc_ids"), _NOT_COPIED),
        F.nullif("copied", F.lit(_NOT_COPIED)),
    )
    spans = (
        lookup_join(leaves, nodes, ["path"])
        .where(should_emit)
        .withColumn("copied", F.explode(copy_keys))
    )
    with_sources = spans.withColumns(
        {"sources": F.col("first.doc_ids"), "shifts": F.expr("first.starts - starts")}
    )
    return (
        with_sources.select(*route.fields)
        .dropna(subset="copied")
        .mapInArrow(route_spans, route.schema)
    )


def _merge_spans(shard: pa.Table, route: ShuffleRouter) -> pa.Table:
    """Merge a document's overlapping or adjacent spans into repeats when they share a source document and offset."""
    spans, keys = route.records(shard), ("shifts", "sources", "copied", "doc_ids")
    order = np.lexsort([spans[name] for name in keys])
    spans = {name: values[order] for name, values in spans.items()}
    bounds = reduce(np.union1d, (batches.run_offsets(spans[name]) for name in keys))
    packed_starts = batches.owners(bounds).astype(np.int64) << 32 | spans["starts"]
    merged_starts, merged_ends = batches.merge_intervals(
        packed_starts, packed_starts + spans["depths"] + 1
    )
    alignments, starts = np.divmod(merged_starts, 1 << 32)
    shifts, sources, copied, doc_ids = (
        spans[name][bounds[alignments]] for name in keys
    )
    repeats = {
        "doc_id": doc_ids,
        "copied": copied,
        "start": starts,
        "end": starts + merged_ends - merged_starts - 1,
    }
    return pa.table(
        repeats | {"source_doc_id": sources, "source_start": starts + shifts}
    )


def _find_suffix_tree_repeats(
    candidates: DataFrame, min_words: int, depth: int
) -> DataFrame:
    """Find the repeats in the candidate spans. Rows with ``copied`` set apply to that span's duplicates."""
    n_suffixes = (
        candidates.agg(F.sum(F.col("n_words") - (min_words - 1))).first()[0] or 0
    )
    n_groups = max(
        get_min_task_count(candidates), math.ceil(2 * n_suffixes / MOST_GROUP_SUFFIXES)
    )
    n_shards = max(
        get_min_task_count(candidates), math.ceil(n_suffixes / _SUFFIX_JOIN_BATCH_SIZE)
    )
    route = ShuffleRouter.to(
        n_shards, ["doc_ids", "sources"], ["copied", "shifts", "starts", "depths"]
    )

    def partition_suffixes(
        incoming: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.chunks(incoming, _SMALL_CHUNK_BYTES):
            for suffixes in SuffixBatch.of_stretches(chunk, min_words, depth):
                yield suffixes.dealt(
                    1, np.ones(1, np.int64), np.array([min(n_groups, FAN_OUT)])
                )

    # Sort to co-locate near-duplicate spans, so their identical suffixes share a block and compress well.
    blocks = materialize(
        candidates.orderBy("longest_word", "doc_id").mapInArrow(
            partition_suffixes, _BLOCK_SCHEMA
        )
    )
    prefix_words, final_blocks, span_dfs = 1, [], []
    while True:
        blocks = blocks.withColumn("least_depth", F.lit(max(prefix_words, min_words)))
        oversized = (
            blocks.groupBy("group")
            .agg(F.sum("n_suffixes").alias("size"))
            .where(f"size > {MOST_GROUP_SUFFIXES}")
        )
        if oversized.count() == 0:
            final_blocks.append(blocks)
            break
        n_splits = F.least(
            F.ceil(3 * F.col("size") / MOST_GROUP_SUFFIXES), F.lit(FAN_OUT)
        )
        split_counts = materialize(
            oversized.select("group", n_splits.alias("n_groups"))
        )
        joined = join_groups(blocks, split_counts, F.col("group"))
        fits = F.col("n_groups").isNull()
        final_blocks.append(joined.where(fits).drop("n_groups"))
        next_prefix_words = min(
            2 * prefix_words + 1,
            *(limit for limit in (min_words, depth, depth + 1) if limit > prefix_words),
        )
        if prefix_words >= min_words:
            span_dfs.append(
                _find_upper_node_spans(
                    joined.where(~fits),
                    range(prefix_words, next_prefix_words),
                    depth,
                    route,
                )
            )
        if prefix_words == depth:
            break
        prefix_words = next_prefix_words
        blocks = materialize(
            joined.where(~fits).mapInArrow(
                partial(_repartition_suffixes, prefix_words=prefix_words), _BLOCK_SCHEMA
            )
        )

    n_partitions = estimate_num_partitions(candidates, n_groups)
    groups = (
        reduce(DataFrame.union, final_blocks)
        .repartition(n_partitions, "group")
        .groupBy("group")
    )
    span_dfs.append(
        groups.applyInArrow(lambda group: _subtree_spans(group, route), route.schema)
    )
    return route.deliver(reduce(DataFrame.union, span_dfs)).applyInArrow(
        lambda shard: _merge_spans(shard, route), _REPEAT_SCHEMA
    )


def _find_cross_document_repeats(
    docs: DataFrame, min_words: int, depth: int, n_buckets: int
) -> DataFrame:
    """Find the passages each document repeats from earlier documents.

    Identical candidate spans are deduplicated, so only those in the first document are inserted into the tree.
    """
    candidates = find_candidate_repeat_spans(docs, min_words, n_buckets)
    candidates = materialize(
        candidates.withColumn("digest", F.unhex(F.sha2("text", 256)))
    )
    span_key = ["doc_id", "start"]
    aggregates = F.min(F.struct(*span_key)).alias("first"), F.max("doc_id").alias(
        "last_doc_id"
    )
    is_first = F.col("doc_id") == F.col("first.doc_id")
    has_duplicates = (F.struct(*span_key) == F.col("first")) & (
        F.col("last_doc_id") > F.col("doc_id")
    )
    flagged = materialize(
        lookup_join(
            candidates,
            materialize(candidates.groupBy("digest").agg(*aggregates)),
            ["digest"],
            "inner",
        )
        .withColumn("text", F.when(is_first, F.col("text")))
        .withColumn(
            "copied", F.when(has_duplicates, F.col("start")).otherwise(_NOT_COPIED)
        )
        .drop("digest", "last_doc_id")
    )
    repeats = materialize(
        _find_suffix_tree_repeats(
            flagged.where(is_first).drop("first"), min_words, depth
        )
    )

    is_direct = F.col("copied") == _NOT_COPIED
    source_cols = ["source_doc_id", "source_start"]
    repeats_by_span = repeats.where(~is_direct).groupBy(
        F.col("doc_id").alias("first_doc_id"), "copied"
    )
    repeats_by_span = repeats_by_span.agg(
        F.collect_list(F.struct("start", "end", *source_cols)).alias("repeats")
    )
    duplicates = flagged.where(~is_first).selectExpr(
        "doc_id",
        "first.doc_id AS first_doc_id",
        "first.start AS copied",
        "start - first.start AS shift",
    )
    propagated = lookup_join(
        duplicates, repeats_by_span, ["first_doc_id", "copied"]
    ).select("doc_id", "shift", F.inline("repeats"))
    shifted = propagated.selectExpr(
        "doc_id", "start + shift AS start", "end + shift AS end", *source_cols
    )
    return repeats.where(is_direct).drop("copied").unionByName(shifted)


def _extract_span_texts(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batches.chunks(incoming, _SMALL_CHUNK_BYTES):
        words, spans = (
            TokenizedTexts.of(batches.encode_utf8(chunk["text"])),
            chunk["spans"].flatten(),
        )
        bounds = words.bounds
        doc_offsets = np.repeat(
            bounds[:-1], pc.list_value_length(chunk["spans"]).fill_null(0)
        )
        starts, ends = batches.merge_intervals(
            *(spans.field(name).to_numpy() + doc_offsets for name in ("start", "end"))
        )
        rows = batches.owners(bounds)[starts]
        # A retained segment runs from a text's start or a removed span's end to the next removed span or text separator.
        keep_starts = np.sort(
            np.concatenate([words.text_starts[:-1], words.ends[ends - 1]])
        )
        keep_ends = np.sort(
            np.concatenate([words.text_starts[1:] - 1, words.starts[starts]])
        )
        segments = pa.array(
            [
                words.data[start:end]
                for start, end in zip(keep_starts.tolist(), keep_ends.tolist())
            ],
            pa.binary(),
        )
        segments_by_doc = batches.build_list_array(
            np.searchsorted(words.text_starts, keep_starts, "right") - 1,
            len(chunk),
            segments,
        )
        removed = batches.build_struct_array(
            start=starts - bounds[rows], end=ends - bounds[rows]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(bounds),
                "n_removed": np.bincount(rows, ends - starts, len(chunk)).astype(
                    np.int64
                ),
                "removed": batches.build_list_array(rows, len(chunk), removed),
                "text": pc.binary_join(segments_by_doc, b"").view(pa.string()),
                "repeats": chunk["spans"],
            }
        )


def remove_repeats(
    docs: DataFrame, min_words: int = 13, extra_depth: int = 3
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns one row per document with ``n_words``, ``n_removed``, the ``removed`` word spans, the remaining ``text``
    and ``repeats``.

    A word is removed if it is in a run of at least ``min_words`` consecutive words that also occurs in the input text
    of a document with a smaller id. Words are delimited by ASCII whitespace, which is not normalized. Passages repeated
    only within one document are kept. Spans are zero-based word offsets with an exclusive end.

    The ``repeats`` can be of any length, cover all removed words, and each point to their first occurrence. A repeat
    extends until the two texts diverge, or until it reaches a passage that first occurs elsewhere. The tree is
    truncated at depth ``min_words + extra_depth``, which is the minimum length of such a passage. ``extra_depth`` does
    not affect which words are removed.

    Null texts become empty strings. Ids are handled as in ``deduplicate_by_id``. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    n_buckets = estimate_num_buckets(docs)
    repeat_struct = F.struct("start", "end", "source_doc_id", "source_start")
    with shuffles_released(docs.sparkSession), temporary_tables() as keep:
        repeats = keep(
            _find_cross_document_repeats(
                docs, min_words, min_words + extra_depth, n_buckets
            )
        )
    spans_by_doc = repartition_and_group(repeats, "doc_id", n_buckets).agg(
        F.sort_array(F.collect_list(repeat_struct)).alias("spans")
    )
    schema = (
        "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string, "
        "repeats array<struct<start: long, end: long, source_doc_id: long, source_start: long>>"
    )
    docs_with_spans = docs.join(spans_by_doc, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return docs_with_spans.mapInArrow(_extract_span_texts, schema)
