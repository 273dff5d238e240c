"""Parse the TSV files delivered by labs, each with its own header.

Spark's CSV reader applies one header to all files, so files are loaded as strings and split with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions import tsv
from cohortframe.functions.cells import null_if_missing
from cohortframe.functions.expressions import constant, case_when
from cohortframe.model.dictionary import ID_COLUMN
from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import spread

ROWS_PER_BLOCK = 1_000

# Parse errors in priority order. Only the first match is reported.
_PARSE_ERRORS = (
    "no_text",
    "record_too_long",
    "unclosed_quote",
    "no_header",
    "record_longer_than_header",
)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``body`` into its ``header`` and data ``records``, and materialize the result.

    For an unreadable file both are null, ``problem`` holds the error and ``unread_body`` keeps the raw text. If a
    ``start`` column is present, each row is a block of a file and includes the header. All blocks of a file share its
    ``problem`` and ``n_rows``; ``rows_before`` is a block's row offset and ``is_first`` flags the first block.
    """
    passthrough_columns = [name for name in files.columns if name != "body"]
    text = F.col("text")
    records = F.col("records")
    header = F.col("header")
    problem = F.col("problem")
    has_long_record = F.exists(
        records, lambda record: tsv.count_cells(record) > F.size(header)
    )
    error_conditions = (
        text.isNull(),
        text == tsv.OVERSIZED_RECORD_MARKER,
        records.isNull(),
        header.isNull(),
        has_long_record,
    )
    validated = (
        spread(files)
        .withColumn("text", tsv.strip_bom(F.col("body")))
        .withColumn(
            "records", F.when(tsv.has_valid_quoting(text), tsv.split_records(text))
        )
        .withColumn("header", tsv.split_cells(F.get(records, 0)))
        .withColumn("problem", case_when(*zip(error_conditions, _PARSE_ERRORS)))
    )
    parsed = materialize(
        validated.select(
            *passthrough_columns,
            problem,
            F.when(problem.isNull(), header).alias("header"),
            F.when(problem.isNull(), F.slice(records, 2, F.size(records))).alias(
                "records"
            ),
            F.when(problem.isNotNull(), F.col("body")).alias("unread_body"),
            F.when(problem.isNull(), F.size(records) - 1).alias("n_rows"),
        )
    )
    if "start" in passthrough_columns:
        return _add_file_status_to_blocks(parsed)
    return parsed.withColumns({"rows_before": F.lit(0), "is_first": F.lit(True)})


def _add_file_status_to_blocks(blocks: DataFrame) -> DataFrame:
    """Add the file-level parse error and row counts to each parsed block."""
    parse_errors = constant(_PARSE_ERRORS, "array<string>")
    file_window = Window.partitionBy("file_id")
    file_status = blocks.select(
        "file_id",
        "start",
        F.get(
            parse_errors,
            F.min(F.array_position(parse_errors, F.col("problem")))
            .over(file_window)
            .cast("int")
            - 1,
        ).alias("problem"),
        F.sum("n_rows").over(file_window).cast("int").alias("n_rows"),
        (F.sum("n_rows").over(file_window.orderBy("start")) - F.col("n_rows"))
        .cast("int")
        .alias("rows_before"),
        (F.col("start") == 0).alias("is_first"),
    )
    joined = stored_lookup_join(
        blocks.drop("problem", "n_rows"),
        materialize(file_status),
        ["file_id", "start"],
        "inner",
    )
    is_readable = F.col("problem").isNull()
    readable_columns = {
        name: F.when(is_readable, F.col(name))
        for name in ("header", "records", "n_rows")
    }
    return joined.withColumns(
        {"unread_body": F.when(~is_readable, file_text()), **readable_columns}
    )


def file_text() -> Column:
    """Return the text of a parsed file or block, whether or not it is readable."""
    header = F.when(F.col("is_first"), tsv.join_cells(F.col("header")))
    return F.coalesce(
        "unread_body",
        F.when(F.col("header").isNotNull(), F.concat_ws("\n", header, "records")),
    )


def filter_readable_files(parsed: DataFrame) -> DataFrame:
    """Return the files that parsed without errors."""
    return parsed.where(F.col("problem").isNull())


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with their raw text and the reason."""
    unreadable = parsed.where(F.col("problem").isNotNull()).drop(
        "header", "records", "n_rows", "rows_before"
    )
    return unreadable.drop("is_first").withColumnsRenamed(
        {"problem": "reason", "unread_body": "body"}
    )


def extract_data_rows(parsed: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """The readable files' data rows: ``file_id``, the ``keep`` columns, ``row_no``, ``participant_id`` and ``cells``.

    Records are shuffled in blocks before they are split, so a very long file is shared among many tasks.
    """
    id_position = header_positions([ID_COLUMN])[0].alias("id_place")
    files = filter_readable_files(parsed).select(
        "file_id", *extra_columns, id_position, "rows_before", "records"
    )
    passthrough_columns = files.drop("rows_before", "records").columns

    def build_block(offset: Column) -> Column:
        records = F.slice("records", offset + 1, ROWS_PER_BLOCK)
        return F.struct(
            (F.col("rows_before") + offset).alias("skipped"), records.alias("block")
        )

    blocks = F.transform(
        F.sequence(F.lit(0), F.size("records"), F.lit(ROWS_PER_BLOCK)), build_block
    )
    repartitioned = files.select(*passthrough_columns, F.inline(blocks)).repartition(
        "file_id", "skipped"
    )
    records = repartitioned.select(
        *passthrough_columns, "skipped", F.posexplode("block").alias("place", "record")
    )
    row_no = F.col("skipped") + F.col("place") + 1
    rows = records.select(
        *passthrough_columns,
        row_no.alias("row_no"),
        tsv.split_cells(F.col("record")).alias("cells"),
    )
    return rows.withColumn(ID_COLUMN, null_if_missing(F.get("cells", "id_place"))).drop(
        "id_place"
    )


def header_positions(names: Sequence[str] | Column) -> Column:
    """Return the zero-based index of each name's first occurrence in the header, or -1 if it is absent."""
    names = (
        names if isinstance(names, Column) else constant(list(names), "array<string>")
    )
    return F.transform(
        names, lambda name: (F.array_position("header", name) - 1).cast("int")
    )


def cells_at(positions_column: str) -> Column:
    """Return a row's cells at the given ``header_positions``; null if the column is absent or the row too short."""
    return F.transform(positions_column, lambda position: F.get("cells", position))


def extract_table_rows(
    parsed: DataFrame, names: Sequence[str] | Column, *extra_columns: str
) -> DataFrame:
    """Return the ``extract_data_rows`` output with ``cells`` restricted to the named columns."""
    rows = extract_data_rows(
        parsed, *extra_columns, header_positions(names).alias("places")
    )
    return rows.withColumn("cells", cells_at("places")).drop("places")


def explode_cells(parsed: DataFrame) -> DataFrame:
    """Return one row per data row and header column, with missing cells as null and no type inference."""
    rows = extract_data_rows(parsed, "header")
    cells = rows.select(
        "file_id",
        "row_no",
        F.posexplode(F.arrays_zip("header", "cells")).alias("place", "pair"),
    )
    return cells.select(
        "file_id",
        "row_no",
        (F.col("place") + 1).alias("column_no"),
        F.col("pair.header").alias("column_name"),
        null_if_missing(F.col("pair.cells")).alias("cell"),
    )


def extract_candidate_ids(parsed: DataFrame) -> DataFrame:
    """Return candidate IDs from files without a readable ID column, deduplicated per ``file_id`` and line.

    Candidates are each cell and its tokens split on spaces, commas and semicolons, in case another delimiter was used.
    """
    files_without_ids = parsed.where(
        F.col("problem").isNotNull() | ~F.array_contains("header", ID_COLUMN)
    )
    lines = files_without_ids.select(
        "file_id", F.explode(F.split(file_text(), "\n")).alias("line")
    )
    tokens = F.array_union(
        F.split("line", '[\t\r"\ufeff]'), F.split("line", '[\t\r"\ufeff ,;]')
    )
    return lines.select("file_id", F.explode(tokens).alias(ID_COLUMN))
