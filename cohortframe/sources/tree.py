"""List, read and write the many small files of a dataset directory on the executors.

Spark's file sources skip empty files, empty directories and names that start with a dot or an underscore, and
they keep the entire listing on the driver. This module represents the listing as a regular DataFrame instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortframe.functions.expressions import matches
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import create_literal_df
from cohortframe.sources.location import Location
from cohortframe.sources.storage import LOCAL_ROOT, DirectoryEntry, NameRange

ENTRIES_PER_TASK = 200_000
ENTRIES_PER_PAGE = 10_000
PATHS_PER_TASK = 10_000
CHECKSUMS_PER_TASK = 100

_FILES_PER_BATCH = 8
_ROWS_PER_BATCH = 10_000
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 4095
_MAX_KEY_BYTES = 1024
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "pending": pa.struct(
            dict.fromkeys(("folder", "name", "after", "until"), pa.string())
        ),
    }
)


class _PendingListing(NamedTuple):
    """The part of a directory still to be listed: a single ``name`` or a ``NameRange`` (default: all entries)."""

    folder: str
    name: str | None = None
    after: str = ""
    until: str | None = None


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List ``root`` recursively, returning ``path`` (with a leading slash), ``is_file``, ``size_bytes`` and ``modified_at``.

    Each task recurses until it has listed ``ENTRIES_PER_TASK`` entries and returns unvisited directories as pending.
    For a large directory, it lists one page and returns the rest as names or name ranges. Pending work is repartitioned
    for the next pass, so task memory does not grow with the number or size of subjects. Range partitioning gives each
    task adjacent names, which tend to be stored together, to avoid random reads on a tree too large for the cache.
    """
    folder = Location.of(spark, root)
    if not folder.is_folder():
        raise FileNotFoundError(f"there is no dataset folder at {folder.uri}")
    seed_df = create_literal_df(
        spark,
        [_PendingListing("")._asdict()],
        ", ".join(f"{name} string" for name in _PendingListing._fields),
    )
    listings = [_list_pending(seed_df, folder.direct(), budget=0)]
    while n_pending := (
        pending := listings[-1].where(F.col("path").isNull()).select("pending.*")
    ).count():
        partitioned_df = pending.repartitionByRange(
            _get_task_count(pending, n_pending, PATHS_PER_TASK), *pending.columns
        )
        listings.append(
            _list_pending(
                partitioned_df.sortWithinPartitions(*pending.columns),
                folder.direct(),
                ENTRIES_PER_TASK,
            )
        )
    return (
        reduce(lambda acc, df: acc.union(df), listings)
        .where(F.col("path").isNotNull())
        .drop("pending")
    )


def repartition_paths(
    paths_df: DataFrame, n_paths: int, paths_per_task: int = PATHS_PER_TASK
) -> DataFrame:
    """Repartition paths by the number of file operations, which the DataFrame's size in bytes does not reflect."""
    return paths_df.repartition(
        _get_task_count(paths_df, n_paths, paths_per_task), "path"
    )


def _get_task_count(paths_df: DataFrame, n_paths: int, paths_per_task: int) -> int:
    return max(
        paths_df.sparkSession.sparkContext.defaultParallelism, n_paths // paths_per_task
    )


def _list_pending(pending: DataFrame, root: Location, budget: int) -> DataFrame:
    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _walk(
            root,
            (row for batch in batches for row in zip(*batch.to_pydict().values())),
            budget,
        )
        while rows := list(islice(entries, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=_LISTING_SCHEMA)

    return materialize(
        pending.mapInArrow(
            list_batches, from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)
        )
    )


def _walk(root: Location, starts: Iterable[tuple], budget: int) -> Iterator[tuple]:
    """Yield listing rows. At least one page is listed for each item in ``starts``, so every pass makes progress.

    This is a hot path that runs for every entry, so ``_PendingListing`` fields are passed as plain tuples.
    """
    for start in starts:
        to_visit = [start]
        while to_visit:
            folder, name, after, until = to_visit.pop()
            if name is None:
                page = root.storage.page(
                    root.path + folder, NameRange(after, until), ENTRIES_PER_PAGE
                )
            else:
                page = [root.storage.entry(f"{root.path}{folder}/{name}")]
            for item in page:
                if isinstance(item, DirectoryEntry):
                    budget -= 1
                    path = f"{folder}/{item.name}"
                    yield path, item.is_file, item.size_bytes, item.modified_micros, None
                    if not item.is_file:
                        to_visit.append((path, None, "", None))
                elif isinstance(item, NameRange):
                    yield None, None, None, None, (folder, None, item.after, item.until)
                else:
                    yield None, None, None, None, (folder, item.name, "", None)
            while budget <= 0 and to_visit:
                yield None, None, None, None, to_visit.pop()


def read_files(files: DataFrame, root: Location, output_column: str) -> DataFrame:
    """Add the text of each ``path`` as ``output_column``. It is empty for an empty file and null for invalid UTF-8."""
    root = root.direct()

    def read_text_or_none(path: str) -> str | None:
        try:
            return (root / path).read_text()
        except UnicodeDecodeError:
            return None

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                yield chunk.append_column(
                    output_column,
                    pa.array(
                        map(read_text_or_none, chunk["path"].to_pylist()), pa.string()
                    ),
                )

    return files.mapInArrow(
        read_batches, files.withColumn(output_column, F.lit(None).cast("string")).schema
    )


def add_checksums(files: DataFrame, root: Location) -> DataFrame:
    """Add the SHA-256 of the file at each ``path`` as ``checksum``. Files are streamed, so they can be any size."""
    root = root.direct()

    def compute_checksum(path: str) -> str:
        with (root / path).open() as source:
            return hashlib.file_digest(source, "sha256").hexdigest()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "checksum",
                pa.array(map(compute_checksum, batch["path"].to_pylist()), pa.string()),
            )

    schema = files.withColumn("checksum", F.lit(None).cast("string")).schema
    return repartition_paths(files, files.count(), CHECKSUMS_PER_TASK).mapInArrow(
        hash_batches, schema
    )


def is_writable_path(path: Column, root: Location) -> Column:
    """Check that a path taken from the data is a valid file path that cannot escape the output directory ``root``."""
    max_bytes = _MAX_PATH_BYTES if root.storage.root == LOCAL_ROOT else _MAX_KEY_BYTES
    segments_fit = F.forall(
        F.split(path, "/"), lambda name: F.octet_length(name) <= _MAX_NAME_BYTES
    )
    is_short = F.octet_length(path) <= _MAX_NAME_BYTES
    is_within_limits = (is_short | segments_fit) & (
        F.octet_length(path) <= max_bytes - len(root.path.encode())
    )
    return matches(path, r"(?:/(?![.][.]?(?:/|\z))[^/\p{Cc}]++)++") & is_within_limits
