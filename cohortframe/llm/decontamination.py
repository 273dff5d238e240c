"""Find benchmark text in documents using Wu-Manber multi-pattern search (Wu and Manber 1994).

The alphabet is the benchmark vocabulary and the patterns are its word windows. A shift table, indexed by the hash of
the last few words at the cursor, skips positions where no pattern can end. When the shift is zero, the same hash
selects a bucket of candidate patterns, which are verified word by word. Document texts are never shuffled, and are
read and tokenized once regardless of the benchmark size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.llm import batches
from cohortframe.llm.batches import TokenizedTexts
from cohortframe.llm.documents import repartition_and_group, deduplicate_by_id
from cohortframe.llm.shared_objects import SharedObjectStore
from cohortframe.scaling.scratch import materialize

_WORD_BYTES = batches.build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")
_BLOCK_WORDS = 3
_LANE_WORDS = 512
_COMPARISON_BATCH_SIZE = 1 << 18
_UNKNOWN_WORD_CODE = -1


class WuManber:
    """A Wu-Manber matcher for distinct, equal-length patterns given as rows of word codes."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        self.bits = max(10, (8 * len(patterns)).bit_length())
        max_offset = self.length - self.block
        self.shifts = np.full(
            1 << self.bits, max_offset + 1, np.min_scalar_type(max_offset + 1)
        )
        codes = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        for offset in range(max_offset + 1):
            self.shifts[self._block_hashes(codes, starts + offset)] = (
                max_offset - offset
            )
        keys = self._bucket_keys(codes, starts)
        self.by_key = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.by_key]

    def _block_hashes(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        combined = batches.combine_hashes(
            codes[starts + offset] for offset in range(self.block)
        )
        return (combined >> np.uint64(64 - self.bits)).astype(np.int64)

    def _bucket_keys(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return sort keys in which the suffix hash selects the bucket and the prefix hash orders its patterns."""
        suffixes = self._block_hashes(codes, starts + self.length - self.block)
        return suffixes << self.bits | self._block_hashes(codes, starts)

    def _stops(self, codes: np.ndarray) -> np.ndarray:
        """Return candidate start positions (zero shift). The scan is vectorized, with one cursor per lane of text."""
        n_starts = len(codes) - self.length + 1
        cursors = np.arange(0, n_starts, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, n_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._block_hashes(codes, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def search(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, including overlapping ones, as batches of start positions and pattern ids."""
        candidates = self._stops(codes)
        keys = self._bucket_keys(codes, candidates)
        bucket_starts = np.searchsorted(self.keys, keys)
        n_comparisons = np.searchsorted(self.keys, keys, "right") - bucket_starts
        for _, chunk in batches.iter_runs(
            np.cumsum(n_comparisons) // _COMPARISON_BATCH_SIZE
        ):
            starts = np.repeat(candidates[chunk], n_comparisons[chunk])
            pattern_ids = self.by_key[
                batches.concat_ranges(bucket_starts[chunk], n_comparisons[chunk])
            ]
            is_match = (
                codes[starts[:, None] + np.arange(self.length)]
                == self.patterns[pattern_ids]
            ).all(axis=1)
            yield starts[is_match], pattern_ids[is_match]


class _BenchmarkWindows:
    """An inverted index from benchmark windows of one length to the items that contain them."""

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ) -> None:
        patterns, pattern_ids = np.unique(
            codes[starts[:, None] + np.arange(length)], axis=0, return_inverse=True
        )
        self.matcher = WuManber(patterns)
        pairs = np.unique(pattern_ids.ravel() << 32 | items)
        self.items = pairs.astype(np.int32)
        self.item_bounds = batches.run_offsets(pairs >> 32)

    def items_of(
        self, rows: np.ndarray, pattern_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of packed ``row << 32 | item`` pairs for the given pattern matches."""
        pairs = np.unique(rows.astype(np.int64) << 32 | pattern_ids)
        item_starts = self.item_bounds[pairs.astype(np.int32)]
        n_items = self.item_bounds[pairs.astype(np.int32) + 1] - item_starts
        for _, chunk in batches.iter_runs(np.cumsum(n_items) // _COMPARISON_BATCH_SIZE):
            items = self.items[
                batches.concat_ranges(item_starts[chunk], n_items[chunk])
            ]
            yield np.unique(np.repeat(pairs[chunk] >> 32 << 32, n_items[chunk]) | items)


class _BenchmarkIndex:
    """The search index for one shard of benchmark items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TokenizedTexts.of(
            batches.encode_utf8(items["text"]), _WORD_BYTES
        ).lowered()
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary, codes = words.encoded()
        bounds = words.bounds
        lengths = np.minimum(np.diff(bounds), window)
        self.windows = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, np.diff(bounds) - length + 1, 0)
            starts = batches.concat_ranges(bounds[:-1], n_windows)
            self.windows.append(
                _BenchmarkWindows(
                    codes, starts, batches.owners(batches.offsets(n_windows)), length
                )
            )

    def occurrences(
        self, codes: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield batches of match starts, match length and ``row << 32 | item``, given each word's code and row."""
        for windows in self.windows:
            length = windows.matcher.length
            for starts, pattern_ids in windows.matcher.search(codes):
                in_same_row = rows[starts] == rows[starts + length - 1]
                row_items = [
                    starts[:0],
                    *windows.items_of(
                        rows[starts[in_same_row]], pattern_ids[in_same_row]
                    ),
                ]
                yield starts[in_same_row], length, np.concatenate(row_items)


def _find_batch_matches(
    docs: pa.RecordBatch, indexes: Sequence[_BenchmarkIndex]
) -> pa.RecordBatch:
    words = TokenizedTexts.of(batches.encode_utf8(docs["text"]), _WORD_BYTES).lowered()
    (vocabulary, batch_codes), bounds = words.encoded(), words.bounds
    rows = batches.owners(bounds)
    empty = np.zeros(0, np.int64)
    starts = empty
    ends = empty
    items = [pa.table({"row": empty, "item_id": pa.array([], pa.string())})]
    for index in indexes:
        codes = (
            pc.index_in(vocabulary, index.vocabulary)
            .fill_null(_UNKNOWN_WORD_CODE)
            .to_numpy()[batch_codes]
        )
        matches = list(index.occurrences(codes, rows))
        starts = np.concatenate(
            [starts, *(match_starts for match_starts, _, _ in matches)]
        )
        ends = np.concatenate(
            [ends, *(match_starts + length for match_starts, length, _ in matches)]
        )
        starts, ends = batches.merge_intervals(starts, ends)
        row_items = np.unique(
            np.concatenate([empty, *(pairs for _, _, pairs in matches)])
        )
        items.append(
            pa.table(
                {
                    "row": row_items >> 32,
                    "item_id": index.item_ids.take(row_items.astype(np.int32)),
                }
            )
        )
    spans = batches.build_struct_array(
        start=starts - bounds[rows[starts]], end=ends - bounds[rows[starts]]
    )
    by_row = pa.concat_tables(items).sort_by("row")
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(bounds),
            "spans": batches.build_list_array(rows[starts], len(docs), spans),
            "items": batches.build_list_array(
                by_row["row"].to_numpy(), len(docs), by_row["item_id"].combine_chunks()
            ),
        }
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    hit_percent: int = 5,
    share_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``n_words``, the matched ``spans``, ``n_hit``, ``items`` and ``contaminated`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word is a hit if it
    lies within a match of ``window`` consecutive words of a benchmark item (``item_id``, ``text``), or of an entire
    shorter item. Spans are zero-based, end-exclusive word offsets. ``items`` lists the distinct ids of the matched
    items, sorted as strings. A document is contaminated if at least ``hit_percent`` percent of its words are hits; a
    document without words never is. Items without words are ignored, and items with a null id produce hits but are not
    listed. Documents are deduplicated with ``deduplicate_by_id``. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.

    The benchmark is indexed in parallel, in shards of about ``share_bytes``. Each index is roughly 15 times that size
    and is stored in memory-mapped files shared by all workers on an executor.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_shards = max(1, math.ceil(n_bytes / share_bytes))
    shards = items.withColumn(
        "share", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    )
    index_store = SharedObjectStore(
        docs.sparkSession,
        repartition_and_group(shards, "share", n_shards),
        lambda shard: _BenchmarkIndex(shard, window),
    )

    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexes = index_store.load()
        return (
            _find_batch_matches(chunk, indexes)
            for chunk in batches.chunks(record_batches)
        )

    schema = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    hits = materialize(docs.mapInArrow(search_partition, schema))
    n_hit = F.col("n_hit")
    return (
        hits.withColumns(
            {
                "spans": F.sort_array("spans"),
                "items": F.sort_array(F.array_distinct(F.array_compact("items"))),
            }
        )
        .withColumn("n_hit", _covered_length(F.col("spans")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= hit_percent * F.col("n_words")),
        )
    )


def _covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span. The spans must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        covered = acc["covered"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(max_end.alias("reach"), covered.alias("covered"))

    initial = F.struct(
        F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("covered")
    )
    return F.aggregate(spans, initial, merge_span)["covered"]
