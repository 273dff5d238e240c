"""Score documents with a distributed Stupid Backoff language model (Brants et al. 2007).

For each order, documents are exploded into n-grams, which are aggregated into a hash-partitioned count table and
joined back to it, so the model never has to fit on one machine. The joined counts give each word's score, which is
summed per document.

One row per n-gram would shuffle many times the corpus size, so the data is stored in packed columns that a
``ShuffleRouter`` sends to their partitions and back. Each block of documents emits each distinct n-gram once with its
local count, which pre-aggregates frequent n-grams. An n-gram is identified by a 64-bit hash of its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortframe.llm import batches
from cohortframe.llm.batches import TokenizedTexts, pack, unpack
from cohortframe.llm.documents import repartition_and_group, deduplicate_by_id
from cohortframe.llm.routing import ShuffleRouter
from cohortframe.scaling.scratch import materialize, shuffles_released, temporary_tables
from cohortframe.scaling.sizes import get_min_task_count

PARTITION_NGRAMS = 1_000_000


def _build_word_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into blocks keyed by their first document ID, materialized so that they stay stable."""

    def encode_blocks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.chunks(record_batches):
            words = TokenizedTexts.of(batches.encode_utf8(chunk["text"])).lowered()
            doc_ids = chunk["doc_id"].to_numpy()
            vocabulary, codes = words.encoded()
            yield pa.record_batch(
                {
                    "block": doc_ids[:1],
                    "n_words": [len(words)],
                    "doc_ids": pack(doc_ids),
                    "bounds": pack(words.bounds),
                    "hashes": pack(batches.hash_values(vocabulary)),
                    "codes": pack(codes),
                }
            )

    schema = "block long, n_words long, doc_ids binary, bounds binary, hashes binary, codes binary"
    return materialize(
        deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
            encode_blocks, schema
        )
    )


def _extract_ngrams(
    block: pa.Table | pa.RecordBatch, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the hash of each n-gram in a block."""
    starts = batches.window_starts(unpack(block["bounds"]), n)
    word_hashes = unpack(block["hashes"]).view(np.uint64)[unpack(block["codes"])]
    return starts, batches.window_hashes(word_hashes, n)[starts]


def _partition_ngrams(blocks: DataFrame, n: int, n_partitions: int) -> GroupedData:
    """Hash-partition each block's distinct ``ngrams``, with their block-local ``counts`` and indices (``places``)."""
    router = ShuffleRouter.to(n_partitions, ["blocks", "places", "ngrams"], ["counts"])

    def explode_ngrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1]
            for batch in record_batches
            for row in range(len(batch))
        ):
            ngrams, counts = np.unique(_extract_ngrams(block, n)[1], return_counts=True)
            partition_ids = (ngrams >> np.uint64(32)) * np.uint64(
                n_partitions
            ) >> np.uint64(32)
            block_id = block["block"][0].as_py()
            source_columns = {
                "blocks": np.full(len(ngrams), block_id),
                "places": np.arange(len(ngrams)),
            }
            yield router.deal(
                source_columns | {"ngrams": ngrams, "counts": counts},
                partition_ids.view(np.int64),
                block_id,
            )

    return router.deliver(blocks.mapInArrow(explode_ngrams, router.schema))


def _build_count_table(partitioned_ngrams: GroupedData, least_count: int) -> DataFrame:
    """Sum ``counts`` per hash ``partition``, keeping the ``ngrams`` that occur at least ``least_count`` times."""

    def aggregate_counts(rows: pa.Table) -> pa.Table:
        ngrams = unpack(rows["ngrams"])
        sort_order = np.argsort(ngrams)
        run_starts = batches.run_offsets(ngrams[sort_order])[:-1]
        counts = np.add.reduceat(unpack(rows["counts"])[sort_order], run_starts)
        is_frequent = counts >= least_count
        packed = {
            "ngrams": pack(ngrams[sort_order[run_starts[is_frequent]]], ascending=True),
            "counts": pack(counts[is_frequent]),
        }
        return pa.table({"partition": rows["bucket"][:1], **packed})

    return partitioned_ngrams.applyInArrow(
        aggregate_counts, "partition long, ngrams binary, counts binary"
    )


def _join_counts(
    partitioned_ngrams: GroupedData, table: DataFrame, n: int, router: ShuffleRouter
) -> DataFrame:
    """Left join n-grams to the count table per partition and route each count (0 if unmatched) back to its block."""

    def join_partition(rows: pa.Table, count_table: pa.Table) -> pa.Table:
        match_indices = pc.index_in(
            unpack(rows["ngrams"]), pa.array(unpack(count_table["ngrams"]))
        )
        counts = (
            pa.array(unpack(count_table["counts"]))
            .take(match_indices)
            .fill_null(0)
            .to_numpy()
        )
        joined = {
            "blocks": unpack(rows["blocks"]),
            "places": n << 32 | unpack(rows["places"]),
            "counts": counts,
        }
        return pa.table(
            router.deal(
                joined,
                router.bucket_of(joined["blocks"]),
                pc.min(rows["bucket"]).as_py() or 0,
            )
        )

    return partitioned_ngrams.cogroup(
        repartition_and_group(table, "partition", router.n_buckets)
    ).applyInArrow(join_partition, router.schema)


def _counts_by_order(joined: pa.Table, order: int) -> list[np.ndarray]:
    """Return the corpus counts of a block's distinct n-grams, sorted by hash, for each n up to ``order``."""
    sort_keys = unpack(joined["places"])
    counts = unpack(joined["counts"])[np.argsort(sort_keys, kind="stable")]
    return np.split(
        counts, [np.count_nonzero(sort_keys < n << 32) for n in range(2, order + 1)]
    )


def _lookup_ngram_counts(
    block: pa.Table, distinct_counts: np.ndarray, n: int, without_own: bool
) -> np.ndarray:
    """Return the corpus count of the n-gram ending at each word of a block, or 0 where there is none."""
    starts, ngrams = _extract_ngrams(block, n)
    bounds = unpack(block["bounds"])
    sort_order = np.argsort(ngrams, kind="stable")
    ngram_ids = batches.owners(batches.run_offsets(ngrams[sort_order]))
    counts = distinct_counts[ngram_ids]
    if without_own:
        doc_counts = np.diff(
            batches.run_offsets(
                ngram_ids.astype(np.int64) << 32
                | batches.owners(bounds)[starts[sort_order]]
            )
        )
        counts = np.maximum(counts - np.repeat(doc_counts, doc_counts), 0)
    counts_by_word = np.zeros(bounds[-1], np.int64)
    counts_by_word[starts[sort_order] + n - 1] = counts
    return counts_by_word


def _sum_scores(
    block: pa.Table,
    joined: pa.Table,
    order: int,
    backoff: float,
    corpus_words: int,
    without_own: bool,
) -> pa.Table:
    bounds = unpack(block["bounds"])
    doc_lengths = np.diff(bounds)
    doc_indices = batches.owners(bounds)
    context_counts = np.maximum(corpus_words - doc_lengths * without_own, 1)[
        doc_indices
    ]
    frequencies = 1 / context_counts
    matched_order = np.zeros(len(doc_indices), np.int64)
    for n, distinct_counts in enumerate(_counts_by_order(joined, order), 1):
        counts = _lookup_ngram_counts(block, distinct_counts, n, without_own)
        is_seen = (counts > 0) & (context_counts > 0)
        np.divide(counts, context_counts, out=frequencies, where=is_seen)
        matched_order[is_seen], context_counts = n, np.roll(counts, 1)
    n_backoffs = (
        np.minimum(np.arange(len(doc_indices)) - bounds[doc_indices] + 1, order)
        - matched_order
    )

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(doc_lengths)).astype(
            np.result_type(values, np.int64)
        )

    return pa.table(
        {
            "doc_id": unpack(block["doc_ids"]),
            "n_words": doc_lengths,
            "n_unseen": sum_by_document(matched_order == 0),
            "n_backoffs": sum_by_document(n_backoffs),
            "log_score": sum_by_document(
                np.log10(frequencies) + n_backoffs * math.log10(backoff)
            ),
        }
    )


def score_by_backoff(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Compute ``n_words``, ``n_unseen``, ``n_backoffs``, ``log_score`` (base 10) and ``perplexity`` per document.

    A word's score is the relative frequency of the longest n-gram that ends at it and occurs in the corpus, multiplied
    by ``backoff`` for each context word dropped. An unseen word backs off once more, to a count of 1. Text is split on
    ASCII whitespace, only A-Z are lowercased, and n-grams never span documents. Scores are not normalized, so these
    perplexities are only comparable with each other.

    Counts come from the full ``corpus``, without pruning. If it is omitted, scoring is leave-one-out, because a
    document's own counts would leave none of its n-grams unseen. Null or empty text has a score of 0 and a null
    perplexity. IDs are handled by ``deduplicate_by_id``. Text is never truncated, other columns are ignored, and
    empty input returns no rows.
    """
    with shuffles_released(docs.sparkSession), temporary_tables() as keep_result:
        blocks = _build_word_blocks(docs)
        corpus_blocks = blocks if corpus is None else _build_word_blocks(corpus)
        corpus_words = n_words = corpus_blocks.agg(F.sum("n_words")).first()[0] or 0
        if corpus is not None:
            n_words += blocks.agg(F.sum("n_words")).first()[0] or 0
        n_partitions = max(
            get_min_task_count(docs), math.ceil(n_words / PARTITION_NGRAMS)
        )
        block_router = ShuffleRouter.to(
            n_partitions, ["blocks", "places"], ["counts"], grouped_by="blocks"
        )

        def compute_joined_counts(n: int) -> DataFrame:
            partitioned_ngrams = _partition_ngrams(blocks, n, n_partitions)
            if corpus is None:
                # Drop singletons: an n-gram that occurs only once has a leave-one-out count of 0.
                counts_df = _build_count_table(partitioned_ngrams, least_count=2)
            else:
                counts_df = _build_count_table(
                    _partition_ngrams(corpus_blocks, n, n_partitions), least_count=1
                )
            return materialize(
                _join_counts(partitioned_ngrams, counts_df, n, block_router)
            )

        joined_df = reduce(
            DataFrame.union, map(compute_joined_counts, range(1, order + 1))
        )
        score_block = partial(
            _sum_scores,
            order=order,
            backoff=backoff,
            corpus_words=corpus_words,
            without_own=corpus is None,
        )
        # Reuse the partition count, since a block has about as many words as a partition has n-grams.
        cogrouped = repartition_and_group(blocks, "block", n_partitions).cogroup(
            block_router.deliver(joined_df)
        )
        schema = "doc_id long, n_words long, n_unseen long, n_backoffs long, log_score double"
        scores_df = keep_result(
            cogrouped.applyInArrow(
                lambda block, counts: score_block(block, counts), schema
            )
        )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log_score", "n_words"))
    )
