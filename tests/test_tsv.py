"""Tests for TSV parsing, checked against a character-by-character reference parser."""

import io
import tracemalloc
from itertools import product
from random import Random

import pytest

from cohortframe.errors import UnreadableFileError
from cohortframe.operators.deliveries import (
    explode_cells,
    extract_data_rows,
    parse_files,
)
from cohortframe.sources import tsv_blocks, tsv_records
from cohortframe.sources.location import Location
from cohortframe.sources.study_files import read_tsv
from cohortframe.sources.tsv_source import FORMAT, TsvRecordsDataSource
from tests.tables import write_files


def parse_by_character(text):
    """Parse TSV text into records, returning None if it is malformed or has no header."""
    records, cells, remaining = [], [], text
    while remaining or cells:
        is_empty_line = not cells and remaining.startswith(("\n", "\r\n"))
        cell = ""
        if remaining.startswith('"'):
            remaining = remaining[1:]
            while remaining.startswith('""') or not remaining.startswith('"'):
                if not remaining:
                    return None
                cell = cell + remaining[0]
                remaining = remaining[2 if remaining[0] == '"' else 1 :]
            remaining = remaining[1:]
        else:
            while remaining and not remaining.startswith(("\t", "\n", "\r\n")):
                cell = cell + remaining[0]
                remaining = remaining[1:]
        cells.append(cell)
        if remaining.startswith("\t"):
            remaining = remaining[1:]
        elif not remaining or remaining.startswith(("\n", "\r\n")):
            records = records + [cells] * (not is_empty_line)
            cells = []
            remaining = remaining.partition("\n")[2]
        else:
            return None
    return records if records and max(map(len, records)) == len(records[0]) else None


def parse_bodies(spark, bodies):
    return parse_files(
        spark.createDataFrame(list(enumerate(bodies)), "file_id bigint, body string")
    )


def test_parse_files_matches_reference_for_all_short_inputs(spark):
    bodies = [
        "".join(chars)
        for length in range(7)
        for chars in product('a"\t\r\n', repeat=length)
    ]
    parsed_df = parse_bodies(spark, bodies)
    actual = {
        row["file_id"]: row["header"] and [row["header"]] for row in parsed_df.collect()
    }
    for row in extract_data_rows(parsed_df).orderBy("row_no").collect():
        actual[row["file_id"]].append(row["cells"])
    assert actual == {
        file_id: parse_by_character(body) for file_id, body in enumerate(bodies)
    }


def test_parse_files_reports_error_codes_for_unreadable_files(spark):
    error_codes = {None: "no_text", "\ufeff\n": "no_header", 'a\n"b': "unclosed_quote"}
    error_codes["a\nb\t"] = "record_longer_than_header"
    assert {
        row["unread_body"]: row["problem"]
        for row in parse_bodies(spark, error_codes).collect()
    } == error_codes


def test_parsing_large_file_preserves_row_numbers_and_long_cells(spark):
    long_cell = 'a"\n\t' * 100_000
    last_record = '5001\t"' + long_cell.replace('"', '""') + '"'
    body = "\n".join(["n\tnote", *map(str, range(1, 5001)), last_record])
    cells_df = (
        explode_cells(parse_bodies(spark, [body]))
        .dropna()
        .orderBy("row_no", "column_no")
        .select("row_no", "cell")
    )
    assert cells_df.collect() == [
        *((row_no, str(row_no)) for row_no in range(1, 5002)),
        (5001, long_cell),
    ]


@pytest.mark.parametrize("block_bytes", [3, 17])
def test_read_blocks_preserves_records_across_block_boundaries(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(tsv_blocks, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(tsv_records, "CHUNK_BYTES", 5)
    rng = Random(block_bytes)
    cells = [
        "é",
        "",
        'a"b',
        '"\n"',
        '"\n\n""\n"',
        '"a\tb\r\nc\td\n"',
        '""',
        '""""',
        "a\rb",
    ]

    def generate_tsv():
        records = (
            "\t".join(rng.choices(cells, k=2)) + rng.choice(["\n", "\r\n", "\n\n"])
            for _ in range(6)
        )
        return (
            rng.choice(["", "\ufeff", "\ufeff\n\n\n\n"])
            + "".join(records)
            + rng.choice(["", "end"])
        )

    contents = {f"{i}.tsv": generate_tsv() for i in range(block_bytes)}
    root = Location.of(spark, write_files(tmp_path, contents))
    files_df = spark.createDataFrame(
        [(name, (root / name).size()) for name in contents],
        "path string, size_bytes bigint",
    )
    blocks = sorted(tsv_blocks.read_blocks(files_df, root).drop("size_bytes").collect())
    assert len(blocks) > 3 * len(contents)
    for name, content in contents.items():
        header, *records = parse_by_character(content.removeprefix("\ufeff"))
        parsed_blocks = [
            parse_by_character(body.removeprefix("\ufeff"))
            for path, _, body in blocks
            if path == name
        ]
        assert all(block[0] == header for block in parsed_blocks)
        assert [record for block in parsed_blocks for record in block[1:]] == records


# The malformed files are synthetic test data.
@pytest.mark.parametrize("flaw", [b'"open\n', b'"a"b\n', b"a\tb\n", b"\xff\n"])
@pytest.mark.parametrize("longest_record", [10, 1_000])
def test_read_tsv_rejects_file_with_malformed_block(
    spark, tmp_path, monkeypatch, flaw, longest_record
):
    monkeypatch.setattr(tsv_blocks, "BLOCK_BYTES", 16)
    for module in (tsv_blocks, tsv_records):
        monkeypatch.setattr(module, "LONGEST_RECORD_BYTES", longest_record)
    (tmp_path / "table.tsv").write_bytes(
        b"name\n" + b"fine\n" * 8 + flaw + b"fine\n" * 8
    )
    with pytest.raises(UnreadableFileError, match="table.tsv"):
        read_tsv(spark.newSession(), str(tmp_path / "table.tsv"))


def stream_file(content):
    """Return the distinct column names and the row batches a task would stream from the entire file."""
    source = io.BufferedReader(io.BytesIO(content))
    columns = list(dict.fromkeys(tsv_records.read_header_names(source)[0]))
    return columns, tsv_records.read_rows(source, 0, len(content), columns)


@pytest.mark.parametrize("chunk_bytes", [1, 100])
def test_streaming_reader_matches_reference_for_all_short_inputs(
    monkeypatch, chunk_bytes
):
    monkeypatch.setattr(tsv_records, "CHUNK_BYTES", chunk_bytes)
    short_inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product('é"\t\r\n', repeat=length)
    ]
    for text in [*short_inputs, *(f"\ufeffa\tb\n{rows}\nend" for rows in short_inputs)]:
        if records := parse_by_character(text.removeprefix("\ufeff")):
            columns, batches = stream_file(text.encode())
            padded = ([*record, *[None] * len(records[0])] for record in records)
            expected = [
                [record[records[0].index(name)] for name in dict.fromkeys(records[0])]
                for record in padded
            ]
            assert [
                columns,
                *(row for batch in batches for row in batch.to_pylist()),
            ] == expected, repr(text)
        else:
            with pytest.raises(UnreadableFileError):
                list(stream_file(text.encode())[1])


def test_streaming_reader_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(tsv_records, "CHUNK_BYTES", 10_000)
    content = b"a\tb\n" + (b"x" * 90 + b"\t1\n") * 50_000
    tracemalloc.start()
    n_rows = sum(map(len, stream_file(content)[1]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_rows == 50_000 and peak_bytes < len(content) / 10


def test_oversized_record_reports_record_too_long(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tsv_records, "CHUNK_BYTES", 8)
    monkeypatch.setattr(tsv_records, "LONGEST_RECORD_BYTES", 20)
    root = Location.of(spark, write_files(tmp_path, {"long.tsv": "name\n" + "x" * 95}))
    with pytest.raises(UnreadableFileError, match="record_too_long"):
        read_tsv(spark.newSession(), (root / "long.tsv").uri)
    files_df = spark.sql("SELECT 1 AS file_id, 'long.tsv' AS path, 100L AS size_bytes")
    assert (
        parse_files(tsv_blocks.read_blocks(files_df, root)).first()["problem"]
        == "record_too_long"
    )


def test_part_files_use_own_headers_and_data_source_works_standalone(spark, tmp_path):
    write_files(
        tmp_path,
        {"table.tsv/1.tsv": 'a\tb\n1\t"2\n"\n', "table.tsv/2.tsv": "c\tb\n0\t4\n"},
    )
    assert set(read_tsv(spark, tmp_path / "table.tsv").collect()) == {
        ("1", "2\n"),
        (None, "4"),
    }
    spark.dataSource.register(TsvRecordsDataSource)
    records_df = spark.read.format(FORMAT).load(str(tmp_path / "table.tsv/1.tsv"))
    assert records_df.select("is_header", "cells").collect() == [
        (True, ["a", "b"]),
        (False, ["1", "2\n"]),
    ]
