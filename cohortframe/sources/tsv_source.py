"""A Spark data source that streams TSV files as Arrow record batches.

Spark's CSV reader cannot split files with multiline cells, and it silently tolerates malformed quotes. This source
reads each record-aligned block as a partition, and neither Python nor the JVM holds more than one chunk in memory.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cohortframe.errors import UnreadableFileError
from cohortframe.scaling.sizes import create_literal_df
from cohortframe.sources import tsv_blocks
from cohortframe.sources.location import Location
from cohortframe.sources.tsv_records import read_header_names, read_rows

FORMAT = "tsv_records"

_RECORD_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "block": pa.int32(),
        "is_header": pa.bool_(),
        "problem": pa.string(),
        "cells": pa.list_(pa.string()),
    }
)
_registered_formats: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()


class Block(NamedTuple):
    """A record-aligned byte range of a file. The table's columns come from the header of ``first_file``."""

    table_name: str
    path: str
    start: int
    end: int
    first_file: str

    def columns(self, root: Location, leading: str | None) -> list[str]:
        """Return the distinct column names in the table's header, with ``leading`` first."""
        with io.BufferedReader((root / self.first_file).open()) as source:
            return sorted(
                dict.fromkeys(read_header_names(source)[0]),
                key=lambda name: name != leading,
            )

    def rows(self, root: Location, columns: Sequence[str]) -> Iterator[pa.ListArray]:
        """Yield the block's data rows in batches, projected to ``columns``."""
        with io.BufferedReader((root / self.path).open()) as source:
            yield from read_rows(source, self.start, self.end, columns)


class TsvRecordsDataSource(DataSource):
    """Reads the file at ``path`` or, if the JSON ``blocks`` option is set, those blocks of the files under ``path``.

    Each table starts with a row where ``is_header`` is true. The ``leading`` option names a column to put first. A
    block that cannot be parsed ends with a row that holds the error code in ``problem``.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return from_arrow_schema(_RECORD_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        root = Location.in_task(self.options["path"])
        blocks = (
            json.loads(self.options["blocks"])
            if "blocks" in self.options
            else [("", "", 0, root.size(), "")]
        )
        return _RecordReader(
            root, [Block(*block) for block in blocks], self.options.get("leading")
        )


class _RecordReader(DataSourceReader):
    def __init__(
        self, root: Location, blocks: Sequence[Block], leading: str | None
    ) -> None:
        self._root = root
        self._blocks = blocks
        self._leading = leading

    def partitions(self) -> list[InputPartition]:
        return list(map(InputPartition, enumerate(self._blocks)))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        block_index, block = partition.value

        def build_batch(
            cells: Sequence, is_header: bool = False, problem: str | None = None
        ) -> pa.RecordBatch:
            metadata = map(
                pa.scalar,
                (block.table_name, block_index, is_header, problem),
                _RECORD_SCHEMA.types,
            )
            return pa.record_batch(
                [*(pa.repeat(value, len(cells)) for value in metadata), cells],
                schema=_RECORD_SCHEMA,
            )

        try:
            columns = block.columns(self._root, self._leading)
            if (block.path, block.start) == (block.first_file, 0):
                yield build_batch([columns], is_header=True)
            yield from map(build_batch, block.rows(self._root, columns))
        except UnreadableFileError as error:
            yield build_batch([None], problem=str(error))


def plan_blocks(
    spark: SparkSession, root: Location, sizes_by_table: Mapping[str, Mapping[str, int]]
) -> list[Block]:
    """Split tables into blocks based on their file sizes, sorted by table, file and offset.

    Record boundaries in large files are found on executors. Like any scan's splits, the blocks are listed on the driver.
    """
    split_offsets = {
        path: {0, size}
        for sizes in sizes_by_table.values()
        for path, size in sizes.items()
    }
    large_files = [
        {"path": path, "size_bytes": max(offsets)}
        for path, offsets in split_offsets.items()
        if max(offsets) > tsv_blocks.BLOCK_BYTES
    ]
    if large_files:
        files_df = create_literal_df(
            spark, large_files, "path string, size_bytes bigint"
        )
        split_offsets |= dict(
            tsv_blocks.add_split_offsets(files_df, root)
            .select("path", "cuts")
            .collect()
        )
    return sorted(
        Block(name, path, start, end, min(sizes))
        for name, sizes in sizes_by_table.items()
        for path in sizes
        for start, end in zip(
            sorted(split_offsets[path]), sorted(split_offsets[path])[1:] or [0]
        )
    )


def read_records(
    spark: SparkSession,
    root: Location,
    blocks: Sequence[Block],
    leading: str | None = None,
) -> DataFrame:
    """Read the blocks with ``TsvRecordsDataSource``. The ``block`` column is an index into ``blocks``."""
    options = {"blocks": json.dumps(blocks)} | (
        {} if leading is None else {"leading": leading}
    )
    return spark.read.load(
        root.direct().uri, _ensure_format_registered(spark), **options
    )


def _ensure_format_registered(spark: SparkSession) -> str:
    """Register the source under a unique name per session, since Spark rejects a name the active session already has."""
    if spark not in _registered_formats:
        format_name = f"{FORMAT}_{uuid4().hex}"

        class SessionDataSource(TsvRecordsDataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

        spark.dataSource.register(SessionDataSource)
        _registered_formats[spark] = format_name
    return _registered_formats[spark]
