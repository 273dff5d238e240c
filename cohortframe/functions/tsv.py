"""TSV parsing and serialization: split a file into records and cells, and join cells into a record.

Records are delimited by LF or CRLF and cells by tabs. A cell that starts with a double quote extends to its closing
quote, may contain tabs and line breaks, and escapes quotes by doubling them. The patterns use possessive quantifiers,
so they run in linear time and do not overflow the stack on cells of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortframe.functions.expressions import matches

MISSING_CELL = "n/a"
NEEDS_QUOTES_PATTERN = '["\t\r\n]'

# Sentinel that readers emit in place of an oversized record. It is deliberately not valid TSV.
OVERSIZED_RECORD_MARKER = '"(a record that is too long to be read)'

QUOTED_CELL_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'
CELL_PATTERN = rf'(?:{QUOTED_CELL_PATTERN}|(?!")(?:[^\t\r\n]++|\r(?!\n))*+)'
RECORD_PATTERN = rf"{CELL_PATTERN}(?:\t{CELL_PATTERN})*+"
RECORDS_PATTERN = rf"{RECORD_PATTERN}(?:\r?\n{RECORD_PATTERN})*+"


def strip_bom(text: Column) -> Column:
    """Remove one leading byte order mark, if present."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def has_valid_quoting(text: Column) -> Column:
    """Check whether every quoted cell closes immediately before a tab or the end of a record."""
    return ~text.contains('"') | matches(text, RECORDS_PATTERN)


def split_records(text: Column) -> Column:
    """Split text into records, dropping empty lines. The text must have valid quoting."""
    records = F.regexp_extract_all(text, F.lit(rf"\G({RECORD_PATTERN})(?:\r?\n|\z)"))
    return F.array_remove(
        F.when(text.contains('"'), records).otherwise(F.split(text, r"\r?\n")), ""
    )


def _extract_raw_cells(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit("\t")), F.lit(rf"\G({QUOTED_CELL_PATTERN}|[^\t]*+)\t")
    )


def _unquote(cell: Column) -> Column:
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    return F.when(
        record.contains('"'), F.transform(_extract_raw_cells(record), _unquote)
    ).otherwise(F.split(record, "\t"))


def count_cells(record: Column) -> Column:
    """Count the cells in a record. If it has no quotes, count tabs to avoid materializing the cells."""
    n_tabs = F.octet_length(record) - F.octet_length(F.replace(record, F.lit("\t")))
    return F.when(record.contains('"'), F.size(_extract_raw_cells(record))).otherwise(
        n_tabs + 1
    )


def _quote(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike(NEEDS_QUOTES_PATTERN), quoted).otherwise(cell)


def join_cells(cells: Column) -> Column:
    """Join cells into a record with no line terminator. Null cells are written as ``n/a``."""
    quoted = F.when(
        F.array_join(cells, "").rlike(NEEDS_QUOTES_PATTERN), F.transform(cells, _quote)
    ).otherwise(cells)
    return F.array_join(quoted, "\t", MISSING_CELL)
