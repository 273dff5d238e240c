"""Read and write the roster and phenotype tables as TSV files in a dataset directory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.errors import MissingColumnsError, UnreadableFileError
from cohortframe.functions.cells import null_if_missing
from cohortframe.functions.expressions import to_string_array, named
from cohortframe.functions.tsv import NEEDS_QUOTES_PATTERN, join_cells
from cohortframe.model.dictionary import ID_COLUMN, ROSTER, Table
from cohortframe.operators.study import Study, apply_types, get_table
from cohortframe.scaling.scratch import materialize
from cohortframe.sources.location import Location
from cohortframe.sources.run import Run, is_unfinished
from cohortframe.sources.sorted_lines import SortedLines, TextFile
from cohortframe.sources.storage import DirectoryEntry
from cohortframe.sources.tsv_source import Block, plan_blocks, read_records


class StudyFiles(NamedTuple):
    """The study tables under ``root``. The ``block`` column of ``rows`` is an index into ``blocks``."""

    root: Location
    blocks: Sequence[Block]
    tables: tuple[Table, ...]
    rows: DataFrame

    @property
    def study(self) -> Study:
        """The tables as a ``Study``, without the ``block`` column."""
        return Study(self.tables, self.rows.drop("block"))


def _read_files(
    spark: SparkSession,
    root: Location,
    files: Mapping[str, str],
    leading: str | None = None,
) -> tuple[list[Block], dict[str, list[str]], DataFrame]:
    """Read each table's file or directory of part files once, and return the blocks, headers and data rows."""
    file_sizes = {
        name: {
            path: entry.size_bytes
            for path, entry in list_table_parts(root, file_name).items()
        }
        for name, file_name in files.items()
    }
    blocks = plan_blocks(spark, root, file_sizes)
    records = materialize(read_records(spark, root, blocks, leading))
    problem = F.col("problem")
    meta_rows = sorted(
        records.where(F.col("is_header") | problem.isNotNull()).collect(),
        key=lambda row: row["block"],
    )
    for row in meta_rows:
        if row["problem"]:
            raise UnreadableFileError(
                f"{(root / blocks[row['block']].path).uri}: {row['problem']}"
            )
    headers = {row["table_name"]: row["cells"] for row in meta_rows}
    return (
        blocks,
        headers,
        records.where(~F.col("is_header")).select("table_name", "block", "cells"),
    )


def list_table_parts(root: Location, file_name: str) -> dict[str, DirectoryEntry]:
    """Return the entry for a table's file, or for each part file if it is a directory, keyed by path."""
    file = root / file_name
    if file.is_folder():
        parts = {
            f"{file_name}/{entry.name}": entry for entry in _list_tsv_entries(file)
        }
    else:
        parts = {file_name: file.storage.status(file.path)} if file.exists() else {}
    if not parts:
        raise FileNotFoundError(file.uri)
    return parts


def _list_tsv_entries(folder: Location) -> list[DirectoryEntry]:
    return sorted(
        entry for entry in folder.entries() if re.fullmatch(r"[^.].*[.]tsv", entry.name)
    )


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV table with one string column per distinct header name. Missing-value markers become null."""
    _, headers, records = _read_files(spark, Location.of(spark, path), {"table": ""})
    columns = (
        null_if_missing(F.get("cells", index)).alias(name)
        for index, name in enumerate(headers["table"])
    )
    return records.select(*columns)


def read_participants(spark: SparkSession, path: str) -> DataFrame:
    """``read_tsv`` for a list of people, which must have a ``participant_id`` column."""
    participants_df = read_tsv(spark, path)
    if ID_COLUMN not in participants_df.columns:
        raise MissingColumnsError(f"there is no {ID_COLUMN} column in {path}")
    return participants_df


def _list_phenotype_files(root: Location) -> dict[str, str]:
    folder = root / "phenotype"
    names = (
        [entry.name for entry in _list_tsv_entries(folder)] if folder.exists() else []
    )
    if ROSTER.file_name in names:
        raise UnreadableFileError(
            f"{(folder / ROSTER.file_name).uri} has the name of the roster"
        )
    return {name.removesuffix(".tsv"): f"phenotype/{name}" for name in names}


def list_study_files(root: Location) -> dict[str, str]:
    """``participants.tsv`` and every ``phenotype/*.tsv``, by the name of its table."""
    return {ROSTER.name: ROSTER.file_name} | _list_phenotype_files(root)


def to_study_rows(records: DataFrame) -> DataFrame:
    """Convert records whose first cell is the participant ID to study rows, keeping the ``block`` column."""
    participant_id = null_if_missing(F.get("cells", 0))
    value_cells = F.slice("cells", 2, F.size("cells"))
    return records.select(
        "table_name",
        participant_id.alias(ID_COLUMN),
        value_cells.alias("cells"),
        "block",
    )


def read_study_files(
    spark: SparkSession, root: Location, files: Mapping[str, str] | None = None
) -> StudyFiles:
    """Read the given study tables (default: all) from a dataset directory, taking columns from the file headers."""
    if is_unfinished(root):
        raise UnreadableFileError(
            f"{root.uri} is the output of a run that has not finished"
        )
    files = files or list_study_files(root)
    blocks, headers, records = _read_files(spark, root, files, leading=ID_COLUMN)
    if files_without_id := [
        files[name] for name, header in headers.items() if ID_COLUMN not in header
    ]:
        raise MissingColumnsError(
            f"there is no {ID_COLUMN} column in {', '.join(files_without_id)}"
        )
    tables = tuple(get_table(name).with_header(headers[name]) for name in files)
    return StudyFiles(root, blocks, tables, to_study_rows(records))


def read_study(spark: SparkSession, root: str) -> Study:
    """``participants.tsv`` and every ``phenotype/*.tsv``, with whatever tables and columns the folder has."""
    return read_study_files(spark, Location.of(spark, root)).study


def read_phenotypes(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read each ``phenotype/*.tsv`` into a DataFrame keyed by file stem, casting its declared integer columns."""
    folder = Location.of(spark, root)
    if not (files := _list_phenotype_files(folder)):
        return {}
    study = read_study_files(spark, folder, files).study
    return {name: apply_types(study.frame(name), name) for name in files}


def format_header_line(names: Iterable[str]) -> str:
    """Format column names as a TSV header line, quoting them where needed."""
    return "\t".join(
        (
            '"' + name.replace('"', '""') + '"'
            if re.search(NEEDS_QUOTES_PATTERN, name)
            else name
        )
        for name in names
    )


def write_tsv(run: Run, name: str, df: DataFrame, order: Sequence[str]) -> SortedLines:
    """Write a DataFrame as a sorted TSV file with a header and ``n/a`` for nulls.

    The returned lines keep the ``order`` columns in the ``key`` struct.
    """
    line = join_cells(to_string_array(df.columns))
    rows = df.select(F.lit("table"), F.struct(*map(named, order)), line).toDF(
        "table_name", "key", "line"
    )
    lines = SortedLines(
        rows, [F.col("key")[column].asc_nulls_last() for column in order]
    )
    lines.write(
        {"table": TextFile(name, format_header_line(df.columns))}, run.root, run.staging
    )
    return lines


def line_sort_order() -> list[Column]:
    """Return the sort order of a study table: by ID as a string, nulls last, with the full line as tiebreaker."""
    return [F.asc_nulls_last(ID_COLUMN), F.asc("line")]


def sort_tables(study: Study) -> SortedLines:
    """Sort the study's lines by ``line_sort_order``, materializing first as a sort reads its input up to three times."""
    return SortedLines(materialize(study.lines()), line_sort_order())


def write_study(
    run: Run, study: Study, lines: SortedLines | None = None
) -> SortedLines:
    """Write each study table to its file and return the sorted ``lines``, computing them if not provided."""
    lines = lines or sort_tables(study)
    files = {
        table.name: TextFile(table.file_name, format_header_line(table.header))
        for table in study.tables
    }
    lines.write(files, run.root, run.staging)
    return lines


def write_dictionaries(
    run: Run, tables: Iterable[Table], descriptions: Mapping[str, str] | None = None
) -> None:
    """Write a JSON data dictionary next to each table. ``descriptions`` overrides the defaults by column name."""
    for table in tables:
        entries = table.dictionary
        for name in entries.keys() & (descriptions or {}).keys():
            entries[name]["Description"] = descriptions[name]
        run.json(table.file_name.removesuffix(".tsv") + ".json", entries)
