"""Validate delivered files, load them into typed phenotype tables and score questionnaires.

All functions operate on the output of ``deliveries.parse_files``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.cells import (
    coerce_numeric,
    is_not_whole,
    is_safe_integer,
    null_if_missing,
    to_integer,
    whole_number,
)
from cohortframe.functions.expressions import constant, case_when, matches
from cohortframe.model.dictionary import (
    ID_COLUMN,
    INTEGER_SCORES,
    NUMERIC_SCORES,
    PHENOTYPE_TABLES,
    STUDY_TABLES,
    Table,
)
from cohortframe.model.instruments import BATTERY, EHI, Instrument
from cohortframe.operators import scoring
from cohortframe.operators.deliveries import (
    cells_at,
    extract_data_rows,
    header_positions,
    filter_readable_files,
    extract_table_rows,
)
from cohortframe.operators.sheets import with_item_orders
from cohortframe.operators.study import Study
from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.scratch import materialize

QUESTIONNAIRE_FILE = "sourcedata/questionnaires.tsv"


def _integer_headers() -> Column:
    """Return the integer column names of the study table matching ``file_name``, or an empty array for other files."""
    headers_by_file = {
        table.file_name: [field.header for field in table.fields if field.is_integer]
        for table in STUDY_TABLES
    }
    headers = F.try_element_at(
        constant(headers_by_file, "map<string,array<string>>"), "file_name"
    )
    return F.coalesce(headers, constant([], "array<string>"))


def find_mistyped_files(parsed_df: DataFrame) -> DataFrame:
    """Find study table files with a non-integer value in an integer column, and the first invalid row of each."""
    integer_files_df = parsed_df.where(F.size(_integer_headers()) > 0)
    invalid_rows_df = extract_table_rows(integer_files_df, _integer_headers()).where(
        F.exists("cells", is_not_whole)
    )
    return invalid_rows_df.groupBy("file_id").agg(
        F.min("row_no").alias("first_bad_row")
    )


def check_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's intake ``status``, row count and column count."""
    headers = {table.file_name: table.header for table in STUDY_TABLES} | {
        QUESTIONNAIRE_FILE: [ID_COLUMN]
    }
    expected_header = F.try_element_at(
        constant(headers, "map<string,array<string>>"), "file_name"
    )
    header_status = case_when(
        (F.col("problem").isNotNull(), "unreadable"),
        (expected_header.isNull(), "unknown_name"),
        (~F.array_contains("header", ID_COLUMN), "no_id_column"),
        (F.size(F.array_except(expected_header, "header")) > 0, "lacks_columns"),
    )
    files_df = parsed_df.where("is_first").select(
        "file_id",
        header_status.alias("status"),
        "n_rows",
        F.array_size("header").alias("n_columns"),
    )
    type_status = F.when(F.col("first_bad_row").isNull(), "ok").otherwise("not_whole")
    checked_df = files_df.join(find_mistyped_files(parsed_df), "file_id", "left")
    return checked_df.withColumn("status", F.coalesce("status", type_status)).drop(
        "first_bad_row"
    )


def is_phenotype_file() -> Column:
    """Check whether ``file_name`` is a TSV file directly under the phenotype folder."""
    return matches(F.col("file_name"), "phenotype/[^/]+[.]tsv")


def load_phenotype_files(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the typed rows of the accepted phenotype files, and the rejected files with their rejection reason.

    Each row has ``file_id``, ``table_name``, ``row_no``, ``participant_id`` and two maps keyed by column name:
    ``integers`` for the declared integer columns and ``texts`` for all others.
    """
    rejection_reason = case_when(
        (~F.array_contains("header", ID_COLUMN), "no_id_column"),
        (F.col("first_bad_row").isNotNull(), "not_whole"),
    )
    mistyped_df = materialize(find_mistyped_files(parsed_df))
    checked_df = (
        filter_readable_files(parsed_df)
        .join(mistyped_df, "file_id", "left")
        .withColumn("reason", rejection_reason)
    )
    integer_names = F.array_intersect("header", _integer_headers())
    text_names = F.array_except("header", F.array_append(_integer_headers(), ID_COLUMN))
    rows_df = extract_data_rows(
        checked_df.where(F.col("reason").isNull()),
        F.regexp_extract("file_name", r"(?s)/(.+)[.]tsv\z", 1).alias("table_name"),
        F.map_from_arrays(integer_names, header_positions(integer_names)).alias(
            "integers"
        ),
        F.map_from_arrays(text_names, header_positions(text_names)).alias("texts"),
    )
    typed_df = rows_df.select(
        "file_id",
        "table_name",
        "row_no",
        ID_COLUMN,
        F.transform_values(
            "integers", lambda _, position: whole_number(F.get("cells", position))
        ).alias("integers"),
        F.transform_values(
            "texts", lambda _, position: null_if_missing(F.get("cells", position))
        ).alias("texts"),
    )
    return typed_df, checked_df.where(F.col("reason").isNotNull()).drop(
        "problem", "unread_body", "is_first"
    )


def build_phenotype_table(rows_df: DataFrame, table: Table) -> DataFrame:
    """Build a known table from ``load_phenotype_files`` rows, with one column per field and an ``other_cells`` map."""
    columns = (
        F.col("integers" if field.is_integer else "texts")[field.header].alias(
            field.name
        )
        for field in table.fields
    )
    other_cells = F.map_filter(
        "texts", lambda name, _: ~name.isin(*table.header)
    ).alias("other_cells")
    return rows_df.where(F.col("table_name") == table.name).select(
        "file_id", "row_no", ID_COLUMN, *columns, other_cells
    )


def explode_phenotype_cells(rows_df: DataFrame) -> DataFrame:
    """Explode ``load_phenotype_files`` rows into one row per cell, holding an ``int_value`` or a ``text_value``."""
    column_names = F.concat(F.map_keys("integers"), F.map_keys("texts"))
    return rows_df.withColumn("column_name", F.explode(column_names)).select(
        "file_id",
        "row_no",
        "column_name",
        "table_name",
        ID_COLUMN,
        F.try_element_at("integers", "column_name").alias("int_value"),
        F.try_element_at("texts", "column_name").alias("text_value"),
    )


def _item_headers(instrument: Instrument) -> list[str]:
    return [item.upper() for item in instrument.items]


def check_item_columns(parsed_df: DataFrame) -> DataFrame:
    """Classify each instrument's item columns as complete, partial or absent in each readable questionnaire file."""
    expected_headers = constant(
        {instrument.name: _item_headers(instrument) for instrument in BATTERY},
        "map<string,array<string>>",
    )
    files_df = filter_readable_files(parsed_df).where("is_first")
    file_instruments_df = files_df.select(
        "file_id", "header", F.explode(expected_headers).alias("instrument", "items")
    )
    n_absent = F.size("absent")
    n_present = F.size("items") - n_absent
    status = case_when(
        (n_absent == 0, "complete"), (n_present == 0, "absent"), otherwise="partial"
    )
    return file_instruments_df.withColumn(
        "absent", F.array_except("items", "header")
    ).select(
        "file_id",
        "instrument",
        n_present.alias("n_present"),
        status.alias("status"),
        F.when(status == "partial", F.array_join("absent", ",")).alias(
            "absent_columns"
        ),
    )


def score_files(
    parsed_df: DataFrame, labs_df: DataFrame, skipna: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Score questionnaire files, treating each file as one batch.

    Returns the scored data rows and the skipped instruments with their reason. Each data row carries all its scores
    and lists its file's ``skipped`` instruments, whose scores must be ignored.
    """
    item_positions = (
        header_positions(_item_headers(instrument)).alias(instrument.name)
        for instrument in BATTERY
    )
    rows_df = extract_data_rows(parsed_df, "lab", "received_at", *item_positions)
    answers = (
        F.transform(cells_at(instrument.name), coerce_numeric).alias(
            instrument.answers_column
        )
        for instrument in BATTERY
    )
    sheets_df = with_item_orders(
        rows_df.select("file_id", "row_no", "lab", "received_at", ID_COLUMN, *answers),
        labs_df,
        BATTERY,
    )
    scored_df = materialize(scoring.score_sheets(sheets_df, BATTERY, skipna))
    incomplete_df = check_item_columns(parsed_df).where(F.col("status") != "complete")
    missing_columns_df = incomplete_df.select(
        "file_id", "instrument", F.lit("lacks_columns").alias("reason")
    )
    reasons_df = missing_columns_df.unionByName(
        scoring.find_rejections(scored_df, BATTERY, "file_id"), allowMissingColumns=True
    )
    # When several reasons apply, the alphabetically first is also the one to fix first.
    skipped_df = materialize(
        reasons_df.groupBy("file_id", "instrument").agg(F.min("reason").alias("reason"))
    )
    skipped_by_file_df = skipped_df.groupBy("file_id").agg(
        F.collect_list("instrument").alias("skipped")
    )
    return stored_lookup_join(scored_df, skipped_by_file_df, ["file_id"]), skipped_df


def _is_accepted(instrument: Instrument) -> Column:
    return F.col("skipped").isNull() | ~F.array_contains("skipped", instrument.name)


def unpivot_row_scores(scored_df: DataFrame) -> DataFrame:
    """Unpivot ``score_files`` rows into one row per numeric score of each accepted instrument."""

    def build_entry(instrument: Instrument, score: str) -> Column:
        handedness = F.col("ehi_handedness") if instrument is EHI else F.lit(None)
        entry = F.struct(
            F.lit(score).alias("score_name"),
            F.col(score).alias("score"),
            handedness.alias("handedness"),
        )
        return F.when(_is_accepted(instrument), entry)

    entries = F.array(
        *(
            build_entry(instrument, score)
            for instrument in BATTERY
            for score in instrument.scores
            if score in NUMERIC_SCORES
        )
    )
    unpivoted_df = scored_df.select(
        "file_id", "row_no", ID_COLUMN, F.inline(entries)
    ).where(F.col("score_name").isNotNull())
    return unpivoted_df.select(
        "file_id", "row_no", "score_name", ID_COLUMN, "score", "handedness"
    )


def get_latest_rows(scored_df: DataFrame) -> DataFrame:
    """Return each participant's latest accepted ``score_files`` row as one struct per instrument, null if none."""

    def get_latest_row(instrument: Instrument) -> Column:
        row = F.struct("received_at", "file_id", "row_no", *instrument.scores)
        return F.max(F.when(_is_accepted(instrument), row)).alias(instrument.name)

    return (
        scored_df.where(F.col(ID_COLUMN).isNotNull())
        .groupBy(ID_COLUMN)
        .agg(*map(get_latest_row, BATTERY))
    )


def unpivot_latest_scores(latest_df: DataFrame) -> DataFrame:
    """Unpivot the output of ``get_latest_rows`` into one row per score.

    An integer score with a fractional part is reported in ``unstorable`` and its value is null.
    """

    def build_entry(instrument: Instrument, name: str) -> Column:
        row = F.col(instrument.name)
        null_value = F.lit(None)
        score = row[name]
        is_storable = is_safe_integer(score) if name in INTEGER_SCORES else F.lit(True)
        return F.struct(
            F.lit(name).alias("score_name"),
            row["file_id"].alias("file_id"),
            row["row_no"].alias("row_no"),
            (
                F.when(is_storable, score) if name in NUMERIC_SCORES else null_value
            ).alias("number_value"),
            (null_value if name in NUMERIC_SCORES else score).alias("text_value"),
            (
                F.when(~is_storable, score) if name in NUMERIC_SCORES else null_value
            ).alias("unstorable"),
        )

    entries = F.array(
        *(
            build_entry(instrument, name)
            for instrument in BATTERY
            for name in instrument.scores
        )
    )
    return latest_df.select(ID_COLUMN, F.inline(entries)).where(
        F.col("file_id").isNotNull()
    )


def build_latest_tables(latest_df: DataFrame) -> Study:
    """Build the phenotype tables from the output of ``get_latest_rows``.

    A participant appears in a table if at least one of that table's instruments was accepted.
    """
    row_by_score = {
        name: F.col(instrument.name)
        for instrument in BATTERY
        for name in instrument.scores
    }
    scores = (
        (to_integer(row[name]) if name in INTEGER_SCORES else row[name]).alias(name)
        for name, row in row_by_score.items()
    )
    table_names = (
        F.when(
            F.coalesce(
                *(row_by_score[name]["file_id"] for name in table.columns)
            ).isNotNull(),
            table.name,
        )
        for table in PHENOTYPE_TABLES
    )
    return Study.from_stacked(
        latest_df.select(
            ID_COLUMN, *scores, F.explode(F.array(*table_names)).alias("table_name")
        )
    )
