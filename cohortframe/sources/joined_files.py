"""Concatenate the pieces written by tasks into a single file without routing their data through the driver."""

from __future__ import annotations

import io
import logging
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession

from cohortframe.scaling.sizes import MEGABYTE
from cohortframe.sources.location import Location
from cohortframe.sources.storage import HadoopStorage
from cohortframe.sources.uploads import COPY_BUFFER_BYTES, Upload

log = logging.getLogger(__name__)

# The part size is only increased if a file would otherwise exceed the store's maximum part count.
PART_BYTES = 128 * MEGABYTE


class _ConcatPlan(NamedTuple):
    """A file's multipart upload, its source pieces, and the boundary offsets of the pieces and parts, including the end."""

    upload: Upload
    pieces: Sequence[Location]
    piece_bounds: Sequence[int]
    part_bounds: Sequence[int]

    def put_part(self, part_number: int) -> str:
        start, end = self.part_bounds[part_number - 1 : part_number + 1]
        reader = _ByteRangeReader(self.pieces, self.piece_bounds, start, end)
        return self.upload.put_part(
            part_number, start, io.BufferedReader(reader, COPY_BUFFER_BYTES)
        )


def concatenate_files(
    spark: SparkSession, pieces_by_target: Mapping[Location, Sequence[Location]]
) -> None:
    """Atomically create each target file by concatenating its pieces in order. The pieces may be moved or deleted.

    Tasks upload equal-sized byte ranges as parts of a multipart upload, and the driver only commits the part receipts.
    Stores that lack multipart uploads but support native concatenation, such as HDFS, use that instead.
    """
    pending_plans: list[_ConcatPlan] = []
    try:
        for target, pieces in pieces_by_target.items():
            if merged_file := (
                pieces[0] if len(pieces) == 1 else _try_native_concat(pieces)
            ):
                merged_file.move_to(target)
            else:
                pending_plans.append(_start_upload(target, pieces))
        for receipts in reversed(
            _upload_parts(spark, pending_plans) if pending_plans else []
        ):
            pending_plans[-1].upload.complete(receipts)
            pending_plans.pop()
    finally:
        for plan in pending_plans:
            plan.upload.abort()


def _try_native_concat(pieces: Sequence[Location]) -> Location | None:
    storage = pieces[0].storage
    merged_file = pieces[0].with_suffix(".concatenated")
    if pieces[0].direct().storage.takes_parts or not isinstance(storage, HadoopStorage):
        return None
    return (
        merged_file
        if storage.concatenate([piece.path for piece in pieces], merged_file.path)
        else None
    )


def _start_upload(target: Location, pieces: Sequence[Location]) -> _ConcatPlan:
    bounds = list(accumulate((piece.size() for piece in pieces), initial=0))
    pieces = [piece.direct() for piece in pieces]
    upload = target.direct().begin_upload(draft=pieces[0].with_suffix(".joined"))
    if upload.most_parts == 1:
        log.warning(
            "%s is written by a single task, since its store neither takes parts nor joins files",
            target.uri,
        )
    part_bytes = max(PART_BYTES, -(-bounds[-1] // upload.most_parts))
    return _ConcatPlan(
        upload,
        pieces,
        bounds,
        [0, *range(part_bytes, bounds[-1], part_bytes), bounds[-1]],
    )


def _upload_parts(spark: SparkSession, plans: Sequence[_ConcatPlan]) -> list[list[str]]:
    """Upload each part in its own task and return the part receipts for each file."""
    parts = [
        (plan, part_number)
        for plan in plans
        for part_number in range(1, len(plan.part_bounds))
    ]

    def upload_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            receipts = [
                _ConcatPlan.put_part(*parts[index]) for index in batch["id"].to_pylist()
            ]
            yield batch.append_column("receipt", pa.array(receipts, pa.string()))

    receipts_df = spark.range(len(parts), numPartitions=len(parts)).mapInArrow(
        upload_partition, "id long, receipt string"
    )
    receipts = (receipt for _, receipt in sorted(receipts_df.collect()))
    return [[next(receipts) for _ in plan.part_bounds[1:]] for plan in plans]


class _ByteRangeReader(io.RawIOBase):
    """A file-like view of a byte range across the concatenated pieces. Seekable because clients rewind it to retry."""

    def __init__(
        self, pieces: Sequence[Location], bounds: Sequence[int], start: int, end: int
    ) -> None:
        self._pieces = pieces
        self._bounds = bounds
        self._start = start
        self._end = end
        self._position = start

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (self._start, self._position, self._end)[whence] + offset
        return self._position - self._start

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._end:
            return 0
        piece_index = bisect_right(self._bounds, self._position) - 1
        n_bytes = min(
            len(buffer), min(self._end, self._bounds[piece_index + 1]) - self._position
        )
        with self._pieces[piece_index].open() as piece:
            content = piece.read_at(n_bytes, self._position - self._bounds[piece_index])
        if len(content) < n_bytes:
            raise OSError(f"{self._pieces[piece_index].uri} has been cut short")
        buffer[:n_bytes] = content
        self._position += n_bytes
        return n_bytes
