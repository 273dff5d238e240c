"""Read TSV files of any size by splitting them into record-aligned blocks that are distributed across tasks.

A newline inside a quoted cell does not end a record, and a task that starts mid-file cannot know whether it is
inside quotes. Each byte range of a large file is therefore first scanned under both assumptions. Folding these scan
summaries from the start of the file determines which assumption holds, and so where each range's first record begins.
"""

from __future__ import annotations

import io
import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortframe.functions.tsv import RECORD_PATTERN, OVERSIZED_RECORD_MARKER
from cohortframe.scaling.sizes import MEGABYTE
from cohortframe.sources.location import Location
from cohortframe.sources.tree import PATHS_PER_TASK
from cohortframe.sources.tsv_records import (
    LONGEST_RECORD_BYTES,
    WHOLE_RECORDS,
    read_header,
    iter_record_chunks,
)

BLOCK_BYTES = 16 * MEGABYTE

_FIRST_RECORD = re.compile(rf"{RECORD_PATTERN}\r?\n".encode())
_SCAN_RESULT_TYPE = pa.struct(
    {"first_record": pa.int64(), "ends_in_quotes": pa.bool_()}
)
_SUMMARY_FIELD = pa.field(
    "summary",
    pa.struct({"if_plain": _SCAN_RESULT_TYPE, "if_quoted": _SCAN_RESULT_TYPE}),
)


def read_blocks(files: DataFrame, root: Location) -> DataFrame:
    """Read ``files``, given by ``path`` and ``size_bytes``, into one row per chunk with its ``start`` and ``body``.

    Each body is a self-contained TSV text: the file's header followed by the records from byte offset ``start``. It
    is null if it is not valid UTF-8. All bodies of a file can be parsed if and only if the whole file can.
    """
    size = F.col("size_bytes")
    n_tasks, max_size = _get_task_count_and_max_size(files)
    splits_df = files.where(size <= BLOCK_BYTES).withColumn(
        "cuts", F.array(F.lit(0).cast("bigint"), size)
    )
    if max_size > BLOCK_BYTES:
        splits_df = splits_df.union(
            add_split_offsets(files.where(size > BLOCK_BYTES), root)
        )
    return _read_ranges(
        splits_df, n_tasks, root, _read_bodies, pa.field("body", pa.string())
    )


def add_split_offsets(files: DataFrame, root: Location) -> DataFrame:
    """Add split offsets (``cuts``) to non-empty files: 0, the first record offset of each later range, and the size."""
    size = F.col("size_bytes")
    uniform_offsets = F.array_append(
        F.sequence(F.lit(0).cast("bigint"), size - 1, F.lit(BLOCK_BYTES)), size
    )
    n_tasks, _ = _get_task_count_and_max_size(files)
    scanned_df = _read_ranges(
        files.withColumn("cuts", uniform_offsets),
        n_tasks,
        root,
        _scan_byte_range,
        _SUMMARY_FIELD,
    )
    summaries = F.sort_array(F.collect_list(F.struct("start", "summary")))["summary"]
    split_offsets = F.array_distinct(
        F.array_append(_resolve_record_starts(summaries), size)
    )
    return scanned_df.groupBy(*files.columns).agg(split_offsets.alias("cuts"))


def _get_task_count_and_max_size(files: DataFrame) -> tuple[int, int]:
    """Return the number of tasks to read the files with, and the size of the largest file."""
    size = F.col("size_bytes")
    n_files, n_bytes, max_size = files.agg(
        F.count("*"), F.zeroifnull(F.sum(size)), F.zeroifnull(F.max(size))
    ).first()
    min_tasks = min(max(n_files, 1), files.sparkSession.sparkContext.defaultParallelism)
    return max(min_tasks, n_files // PATHS_PER_TASK) + n_bytes // BLOCK_BYTES, max_size


def _read_ranges(
    files: DataFrame,
    n_tasks: int,
    root: Location,
    read_range: Callable[[io.BufferedReader, int, int], Iterator[tuple[int, object]]],
    output_field: pa.Field,
) -> DataFrame:
    """Apply ``read_range`` between consecutive ``cuts``, returning a row per ``start`` and ``output_field`` value."""
    root, file_columns = root.direct(), files.drop("cuts").columns
    ranges = F.inline(
        F.arrays_zip(
            *(F.slice("cuts", position, F.size("cuts") - 1) for position in (1, 2))
        )
    )
    ranges_df = files.select(*file_columns, ranges.alias("start", "end")).repartition(
        n_tasks, "path", "start"
    )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, byte_range in enumerate(
                batch.select(["path", "start", "end"]).to_pylist()
            ):
                with io.BufferedReader((root / byte_range["path"]).open()) as source:
                    for start, value in read_range(
                        source, byte_range["start"], byte_range["end"]
                    ):
                        row = (
                            batch.slice(index, 1)
                            .select(file_columns)
                            .append_column("start", pa.array([start]))
                        )
                        yield row.append_column(
                            output_field, pa.array([value], output_field.type)
                        )

    schema = (
        ranges_df.drop("end")
        .withColumn(
            output_field.name, F.lit(None).cast(from_arrow_type(output_field.type))
        )
        .schema
    )
    return ranges_df.mapInArrow(read_batches, schema)


def _scan_byte_range(
    source: io.BufferedReader, start: int, end: int
) -> Iterator[tuple[int, dict]]:
    """Scan the lines that begin in a byte range twice: as if at a record boundary, and as if inside a quoted cell."""
    if start:
        source.seek(start - 1)
        source.readline(end - start + 1)
    line_start = source.tell()
    lines = (
        source.read(end - 1 - line_start) + source.readline(LONGEST_RECORD_BYTES)
        if line_start < end
        else b""
    )
    plain = lines if start else lines.removeprefix(BOM_UTF8)
    quoted = b'"' + lines
    partial_record = _FIRST_RECORD.match(quoted)
    yield start, {
        "if_plain": {
            "first_record": line_start if lines else None,
            "ends_in_quotes": b'"' in plain and not WHOLE_RECORDS.fullmatch(plain),
        },
        "if_quoted": {
            "first_record": (
                line_start + partial_record.end() - 1 if partial_record else None
            ),
            "ends_in_quotes": not WHOLE_RECORDS.fullmatch(quoted),
        },
    }


def _resolve_record_starts(summaries: Column) -> Column:
    """Return the offset of the first record in each byte range, omitting ranges that lie within a single record."""

    def build_state(starts: Column, in_quotes: Column) -> Column:
        return F.struct(starts.alias("starts"), in_quotes.alias("in_quotes"))

    def merge_summary(acc: Column, summary: Column) -> Column:
        scan_result = F.when(acc["in_quotes"], summary["if_quoted"]).otherwise(
            summary["if_plain"]
        )
        return build_state(
            F.array_append(acc["starts"], scan_result["first_record"]),
            scan_result["ends_in_quotes"],
        )

    return F.array_compact(
        F.aggregate(
            summaries,
            build_state(F.array().cast("array<bigint>"), F.lit(False)),
            merge_summary,
        )["starts"]
    )


def _read_bodies(
    source: io.BufferedReader, start: int, end: int
) -> Iterator[tuple[int, str | None]]:
    """Yield each record chunk between two split offsets with the header prepended. The first has offset ``start``."""
    header = read_header(source)
    for index, (offset, chunk) in enumerate(
        iter_record_chunks(source, max(start, len(header)), end)
    ):
        try:
            body = (
                OVERSIZED_RECORD_MARKER
                if chunk == OVERSIZED_RECORD_MARKER.encode()
                else (header + chunk).decode()
            )
        except UnicodeDecodeError:
            body = None
        yield offset if index else start, body
