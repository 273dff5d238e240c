"""Prefilter a corpus to the spans that may contain repeated text, shuffling only a few bytes per word.

A suffix can fall under a deep suffix tree node only if its first window of words occurs more than once. Short window
hashes identify these candidates. Hash collisions cause a few false positives, but there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.llm import batches
from cohortframe.llm.batches import TokenizedTexts, unpack
from cohortframe.llm.routing import ShuffleRouter
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import get_min_task_count

# Target bytes of corpus text per bucket of window hashes.
BUCKET_TEXT_BYTES = 8 << 20

_LOW_32_BITS_MASK = 0xFFFFFFFF
_SORTED_BYTES = 32


def estimate_num_buckets(docs: DataFrame) -> int:
    """Estimate the number of buckets needed to keep bucket size bounded for this corpus."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(get_min_task_count(docs), math.ceil(n_bytes / BUCKET_TEXT_BYTES))


def find_candidate_repeat_spans(
    docs: DataFrame, window: int, n_buckets: int
) -> DataFrame:
    """Find each document's maximal spans in which every run of ``window`` words may occur elsewhere in the corpus.

    Each row has ``doc_id``, ``start``, ``n_words`` and ``text`` (the space-joined words as UTF-8). Heavily overlapping
    spans tend to share the same ``longest_word``, so it can be used as a sort key to colocate them.
    """
    hash_router, doc_router = (
        ShuffleRouter.to(n_buckets, ["doc_ids"], other_fields)
        for other_fields in (["starts", "tags"], ["starts"])
    )
    # A retried task must produce the same chunks, because some buckets may have already read its earlier output.
    sorted_docs = docs.sortWithinPartitions("doc_id")
    packed_windows = sorted_docs.mapInArrow(
        partial(_partition_windows, window=window, route=hash_router),
        hash_router.schema,
    )
    repeated_windows = hash_router.deliver(packed_windows).applyInArrow(
        lambda rows: _find_repeated_windows(rows, doc_router), doc_router.schema
    )
    spans = doc_router.deliver(repeated_windows).applyInArrow(
        lambda shard: _merge_windows(shard, window),
        "doc_id long, spans array<struct<start: long, n_words: long>>",
    )
    schema = "doc_id long, start long, n_words long, text binary, longest_word binary"
    return docs.join(materialize(spans), "doc_id").mapInArrow(
        _extract_span_texts, schema
    )


def _partition_windows(
    incoming: Iterator[pa.RecordBatch], window: int, route: ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each chunk's windows, deduplicating first so that frequent windows do not cause skew.

    Windows that repeat within a chunk go to a dedicated bucket for that chunk, all with the same hash tag.
    """
    for chunk in batches.chunks(incoming):
        yield from _partition_chunk(
            chunk["doc_id"].to_numpy(), *_hash_windows(chunk["text"], window), route
        )


def _hash_windows(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's hash, text index and start offset in that text. Tokenized words are freed on return."""
    parts, n_texts = [], 0
    for chunk in batches.chunks(
        [pa.record_batch({"text": texts})], batches.CHUNK_BYTES // 4
    ):
        words = TokenizedTexts.of(batches.encode_utf8(chunk["text"]))
        bounds = words.bounds
        positions = batches.window_starts(bounds, window)
        hashes = batches.window_hashes(words.hashes(), window)[positions]
        row_indices = batches.owners(bounds)[positions]
        parts.append(
            (
                hashes,
                row_indices + n_texts,
                (positions - bounds[row_indices]).astype(np.int32),
            )
        )
        n_texts += len(chunk)
    return tuple(map(np.concatenate, zip(*parts)))


def _partition_chunk(
    doc_ids: np.ndarray,
    hashes: np.ndarray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    route: ShuffleRouter,
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(hashes).astype(np.int32)
    is_run_start = np.diff(hashes[order], prepend=hashes[order[:1]] + 1) != 0
    distinct_indices = np.sort(order[is_run_start])
    repeated_indices = np.sort(order[~(is_run_start & np.roll(is_run_start, -1))])

    def select_windows(indices: np.ndarray, tag_mask: int) -> dict[str, np.ndarray]:
        return {
            "doc_ids": doc_ids[row_indices[indices]],
            "starts": starts[indices],
            "tags": hashes[indices] & np.uint64(tag_mask),
        }

    buckets = (hashes[distinct_indices] >> np.uint64(32)).view(
        np.int64
    ) % route.n_buckets
    yield route.deal(
        select_windows(distinct_indices, _LOW_32_BITS_MASK), buckets, doc_ids[0]
    )
    yield route.set_aside(select_windows(repeated_indices, 0), doc_ids[0])


def _find_repeated_windows(bucket: pa.Table, route: ShuffleRouter) -> pa.Table:
    """Find windows whose hash tag occurs more than once in the bucket, and partition them by document ID."""
    tags = unpack(bucket["tags"])
    sorted_keys = np.sort(tags << 32 | np.arange(len(tags)))
    counts = np.diff(batches.run_offsets(sorted_keys >> 32))
    repeated_indices = np.sort(
        sorted_keys[np.repeat(counts > 1, counts)] & _LOW_32_BITS_MASK
    )
    windows = {name: unpack(bucket[name])[repeated_indices] for name in route.fields}
    return pa.table(
        route.deal(
            windows, route.bucket_of(windows["doc_ids"]), bucket["bucket"][0].as_py()
        )
    )


def _merge_windows(shard: pa.Table, window: int) -> pa.Table:
    """Merge each document's consecutive windows into word spans."""
    doc_ids = pa.array(unpack(shard["doc_ids"])).dictionary_encode()
    positions = np.sort(
        doc_ids.indices.to_numpy().astype(np.int64) << 32 | unpack(shard["starts"])
    )
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = positions[is_run_start]
    run_ends = positions[np.roll(is_run_start, -1)]
    spans = batches.build_struct_array(
        start=run_starts & _LOW_32_BITS_MASK, n_words=run_ends - run_starts + window
    )
    spans_by_doc = batches.build_list_array(
        run_starts >> 32, len(doc_ids.dictionary), spans
    )
    return pa.table({"doc_id": doc_ids.dictionary, "spans": spans_by_doc})


def _extract_span_texts(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batches.chunks(incoming):
        span_rows = []
        for doc, text in zip(
            chunk.drop_columns("text").to_pylist(), batches.encode_utf8(chunk["text"])
        ):
            words = text.split()
            for span in doc["spans"]:
                span_words = words[span["start"] : span["start"] + span["n_words"]]
                content = {
                    "text": b" ".join(span_words),
                    "longest_word": max(span_words, key=len)[:_SORTED_BYTES],
                }
                span_rows.append({"doc_id": doc["doc_id"]} | span | content)
        yield pa.RecordBatch.from_pylist(span_rows)
