"""Compute digests of id lists that may be too large to fit in a single column value."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# Ids that differ only in this many low-order bits fall into the same range bucket.
STRETCH_BITS = 12

_ROWS_PER_BATCH = 10_000


def compute_id_list_digests(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the hex ``sha256`` of each key's distinct integer ids, sorted ascending and joined by commas.

    Ids are bucketed by range, and the buckets are sorted and serialized in parallel. Only the hashing is sequential,
    and it consumes the buckets as a stream.
    """
    ids_csv = F.array_join(
        F.sort_array(F.collect_set(column)).cast("array<string>"), ","
    )
    buckets = rows.groupBy(
        *keys, F.shiftright(column, STRETCH_BITS).alias("stretch")
    ).agg(ids_csv.alias("sha256"))
    sorted_buckets = (
        buckets.repartition(*keys)
        .sortWithinPartitions(*keys, "stretch")
        .drop("stretch")
    )
    schema = to_arrow_schema(sorted_buckets.schema)

    def iter_digests(record_batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (
            record
            for batch in record_batches
            for record in zip(*batch.to_pydict().values())
        )
        for key, group in groupby(records, lambda record: record[:-1]):
            digest = hashlib.sha256(next(group)[-1].encode())
            for record in group:
                digest.update(b"," + record[-1].encode())
            yield *key, digest.hexdigest()

    def hash_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter_digests(record_batches)
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    return sorted_buckets.mapInArrow(hash_partition, sorted_buckets.schema)
