"""Stream the records of a TSV file within a task, in chunks of about one megabyte."""

from __future__ import annotations

import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortframe.errors import UnreadableFileError
from cohortframe.functions.tsv import (
    CELL_PATTERN,
    QUOTED_CELL_PATTERN,
    RECORD_PATTERN,
    RECORDS_PATTERN,
    OVERSIZED_RECORD_MARKER,
)

CHUNK_BYTES = 1 << 20
CELLS_PER_BATCH = 1 << 20

# Record size is capped because a record must fit in a single value within one task.
LONGEST_RECORD_BYTES = 512 << 20

WHOLE_RECORDS = re.compile(RECORDS_PATTERN.encode())

_HEADER = re.compile(f"(?:\ufeff)?+(?:\r?\n)*+{RECORD_PATTERN}\r?\n".encode())
_TERMINATED_RECORDS = re.compile(rf"(?:{RECORD_PATTERN}\r?\n)*+".encode())
_PARTIAL_RECORD = re.compile(
    rf"(?:{CELL_PATTERN}\t)*+(?:{QUOTED_CELL_PATTERN}?\r?|{CELL_PATTERN})".encode()
)
_NEXT_RECORD = re.compile(rf"({RECORD_PATTERN})(?:\r?\n|\Z)")
_NEXT_CELL = re.compile(rf"({QUOTED_CELL_PATTERN}|[^\t]*+)\t")


def read_header(source: io.BufferedReader) -> bytes:
    """Read through the end of the file's first record. Return empty bytes if that record is not newline-terminated."""
    buffer = b""
    source.seek(0)
    while len(buffer) <= LONGEST_RECORD_BYTES and (
        data := source.read(max(len(buffer), io.DEFAULT_BUFFER_SIZE))
    ):
        if header_match := _HEADER.match(buffer := buffer + data):
            return header_match[0]
    return b""


def iter_record_chunks(
    source: io.BufferedReader, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield one or more ``(offset, chunk)`` pairs of whole records between two record boundaries.

    A chunk grows only to fit a longer record. Malformed chunks are passed through so the parser can report the error.
    """
    buffer = b""
    n_remaining = max(end - source.seek(start), 0)
    while True:
        data = source.read(min(max(CHUNK_BYTES, len(buffer)), n_remaining))
        buffer = buffer + data
        n_remaining = n_remaining - len(data)
        if not (n_remaining and data):
            yield start, buffer
            return
        boundary = (
            _TERMINATED_RECORDS.match(buffer).end()
            if b'"' in buffer
            else buffer.rfind(b"\n") + 1
        )
        if not _PARTIAL_RECORD.fullmatch(buffer, boundary):
            data = source.readline(n_remaining)
            buffer, n_remaining, boundary = (
                buffer + data,
                n_remaining - len(data),
                len(buffer) + len(data),
            )
        elif len(buffer) - boundary > LONGEST_RECORD_BYTES:
            yield start, OVERSIZED_RECORD_MARKER.encode()
            return
        if boundary:
            yield start, buffer[:boundary]
        start = start + boundary
        buffer = buffer[boundary:]


def split_cells(chunk: bytes) -> pa.ListArray:
    """Parse each record in a chunk into unquoted cells. Malformed input raises with the error code as the message."""
    try:
        text = chunk.decode()
    except UnicodeDecodeError:
        raise UnreadableFileError("no_text") from None
    if '"' not in text:
        lines = pc.split_pattern(pa.array([text.replace("\r\n", "\n")]), "\n").flatten()
        return pc.split_pattern(lines.filter(pc.not_equal(lines, "")), "\t")
    if not WHOLE_RECORDS.fullmatch(chunk):
        raise UnreadableFileError(
            "record_too_long" if text == OVERSIZED_RECORD_MARKER else "unclosed_quote"
        )
    return pa.array(
        [_parse_record(record) for record in _NEXT_RECORD.findall(text) if record],
        pa.list_(pa.string()),
    )


def _parse_record(record: str) -> list[str]:
    if '"' not in record:
        return record.split("\t")
    return [
        cell[1:-1].replace('""', '"') if cell[:1] == '"' else cell
        for cell in _NEXT_CELL.findall(record + "\t")
    ]


def read_header_names(source: io.BufferedReader) -> tuple[list[str], int]:
    """Return the column names in the file's first record and the byte offset where the data rows begin."""
    if not (header_bytes := read_header(source)):
        _, header_bytes = next(
            iter_record_chunks(source, 0, source.seek(0, io.SEEK_END))
        )
        if not header_bytes.removeprefix(BOM_UTF8).strip(b"\r\n"):
            source.seek(0)
            header_bytes = source.read(LONGEST_RECORD_BYTES)
    if not len(records := split_cells(header_bytes.removeprefix(BOM_UTF8))):
        raise UnreadableFileError("no_header")
    return records[0].as_py(), len(header_bytes)


def read_rows(
    source: io.BufferedReader, start: int, end: int, names: Sequence[str]
) -> Iterator[pa.ListArray]:
    """Yield batches of data rows between two record boundaries, projected to ``names``. Missing cells are null."""
    header, data_start = read_header_names(source)
    first_index_by_name = {
        name: index for index, name in reversed(list(enumerate(header)))
    }
    column_indices = np.array(
        [first_index_by_name.get(name, len(header)) for name in names]
    )
    rows_per_batch = max(1, CELLS_PER_BATCH // len(names))
    for _, chunk in iter_record_chunks(source, max(start, data_start), end):
        records = split_cells(chunk)
        for batch_start in range(0, len(records), rows_per_batch):
            offsets = records.offsets.to_numpy()[
                batch_start : batch_start + rows_per_batch + 1, None
            ]
            if np.diff(offsets, axis=0).max() > len(header):
                raise UnreadableFileError("record_longer_than_header")
            cell_indices = offsets[:-1] + column_indices
            cells = records.values.take(
                pa.array(
                    cell_indices.ravel(), mask=(cell_indices >= offsets[1:]).ravel()
                )
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(offsets), dtype=np.int32) * len(names), cells
            )
