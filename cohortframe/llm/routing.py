"""Shuffle small integer records into buckets, packing hundreds of records per row regardless of the bucket count.

Partitioning directly into a million buckets would make each task write one row per bucket. Instead, each task writes to
at most ``FAN_OUT`` groups, which repack their records and forward them to the next stage. Each shuffle resolves one digit
of the bucket ID. Unresolved digits are taken from the sender, so intermediate groups are about as large as a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from cohortframe.llm import batches
from cohortframe.llm.batches import pack, unpack
from cohortframe.llm.documents import repartition_and_group

FAN_OUT = 512


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records with the given ``fields`` to ``n_buckets``. Each stage's stride is its number of buckets per group."""

    n_buckets: int
    strides: Sequence[int]
    fields: Sequence[str]
    ascending: Sequence[str]
    grouped_by: str | None

    @classmethod
    def to(
        cls,
        n_buckets: int,
        ascending: Sequence[str],
        other_fields: Sequence[str],
        grouped_by: str | None = None,
    ) -> ShuffleRouter:
        """Create a router that uses the minimum number of shuffles.

        The ``ascending`` fields are delta-encoded, and intermediate groups sort by the first of them. If ``grouped_by``
        is set, that field replaces the bucket ID as the final grouping key; its value must determine a record's bucket.
        """
        n_shuffles = next(n for n in count(1) if FAN_OUT**n >= n_buckets)
        base = next(base for base in count(1) if base**n_shuffles >= n_buckets)
        strides = [base**digit for digit in reversed(range(n_shuffles))]
        return cls(
            n_buckets, strides, [*ascending, *other_fields], ascending, grouped_by
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                "bucket long",
                *(f"{name} binary" for name in ("open_digits", *self.fields)),
            ]
        )

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Hash integer keys to evenly distributed bucket IDs."""
        return (batches.combine_hashes([keys]) % np.uint64(self.n_buckets)).view(
            np.int64
        )

    def deal(
        self, records: dict[str, np.ndarray], buckets: np.ndarray, sender_id: int
    ) -> pa.RecordBatch:
        """Pack records into rows for the first shuffle. A retried task must give each record the same ``sender_id``."""
        return self._step(
            records, buckets, self.bucket_of(np.array([sender_id]))[0], self.strides[0]
        )

    def set_aside(self, records: dict[str, np.ndarray], name: int) -> pa.RecordBatch:
        """Pack records into one row for a separate group outside the regular buckets, identified by a negative ID."""
        order = np.arange(len(records[self.fields[0]]))
        return self._rows(records, np.full(len(order), name | -(1 << 63)), order)

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle rows from ``deal`` and ``set_aside`` and group them by ``bucket``. Record order is not guaranteed."""
        for input_stride, output_stride in zip(self.strides, self.strides[1:]):
            packed_df = self._pass_on(packed_df, input_stride, output_stride)
        return repartition_and_group(packed_df, "bucket", self.n_buckets)

    def records(self, rows: pa.Table) -> dict[str, np.ndarray]:
        """Unpack rows into one array per field."""
        return {name: unpack(rows[name]) for name in self.fields}

    def relay(self, rows: pa.Table, input_stride: int, output_stride: int) -> pa.Table:
        """Repartition a group spanning ``input_stride`` buckets into groups spanning ``output_stride`` buckets."""
        group_id = rows["bucket"][0].as_py()
        if group_id < 0:
            return rows
        records, buckets = self.records(
            rows
        ), group_id - group_id % input_stride + unpack(rows["open_digits"])
        order = np.argsort(records[self.fields[0]], kind="stable")
        records = {name: values[order] for name, values in records.items()}
        return pa.table(self._step(records, buckets[order], group_id, output_stride))

    def _pass_on(
        self, packed_df: DataFrame, input_stride: int, output_stride: int
    ) -> DataFrame:
        groups = repartition_and_group(packed_df, "bucket", self.n_buckets)
        return groups.applyInArrow(
            lambda rows: self.relay(rows, input_stride, output_stride), self.schema
        )

    def _step(
        self,
        records: dict[str, np.ndarray],
        buckets: np.ndarray,
        source_group: int,
        stride: int,
    ) -> pa.RecordBatch:
        if stride == 1 and self.grouped_by:
            return self._rows(
                records,
                records[self.grouped_by],
                np.argsort(records[self.grouped_by], kind="stable"),
            )
        # Target groups differ in only one digit, which fits in 16 bits, so NumPy can use a linear-time radix sort.
        resolved_digits = buckets // stride
        order = np.argsort(resolved_digits.astype(np.uint16), kind="stable")
        base_buckets = resolved_digits * stride
        return self._rows(
            records,
            base_buckets + source_group % stride,
            order,
            buckets - base_buckets if stride > 1 else None,
        )

    def _rows(
        self,
        records: dict[str, np.ndarray],
        group_ids: np.ndarray,
        order: np.ndarray,
        unresolved_digits: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        bounds = batches.run_offsets(group_ids[order])
        packed_fields = {
            name: pack(records[name][order], bounds, name in self.ascending)
            for name in self.fields
        }
        packed_digits = (
            pa.nulls(len(bounds) - 1, pa.binary())
            if unresolved_digits is None
            else pack(unresolved_digits[order], bounds)
        )
        return pa.record_batch(
            {
                "bucket": group_ids[order[bounds[:-1]]],
                "open_digits": packed_digits,
                **packed_fields,
            }
        )
