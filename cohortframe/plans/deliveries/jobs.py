"""Ingestion jobs for delivered TSV files, read from the ``tsv_files`` table or from a directory."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.model.dictionary import ID_COLUMN, PHENOTYPE_TABLES, ROSTER
from cohortframe.operators import deliveries, intake, roster, sheets
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import create_literal_df
from cohortframe.sources.inputs import Inputs, compute_listing_version
from cohortframe.sources.location import Location
from cohortframe.sources.questionnaire_files import (
    find_questionnaire_files,
    read_questionnaire_files,
)
from cohortframe.sources.run import Run
from cohortframe.sources.study_files import write_dictionaries, write_study
from cohortframe.sources.tables import SCHEMAS

# Item orders used to import these two labs' files. They override the orders in the ``labs`` table.
CONFIRMED_ORDERS = dict.fromkeys(
    ("QBP", "ZLH"), {"bisbas": "general", "bfi": "", "panas": "en-1", "stai": "en-1"}
)


def _parse_or_quarantine_files(run: Run, files: DataFrame) -> DataFrame:
    """Parse the files and quarantine unreadable ones with the failure reason."""
    parsed = deliveries.parse_files(files)
    run.report("unreadable_files", deliveries.unreadable_files(parsed))
    return parsed


def read_tsv_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_root: str | None = None,
) -> DataFrame:
    """Read all files into a single table of untyped cells, using each file's own header."""
    inputs = Inputs(spark, data_dir, dataset_root)
    with inputs.run("read_tsv_cells", output_dir) as run:
        return deliveries.explode_cells(
            _parse_or_quarantine_files(run, inputs.tsv_files())
        )


def check_tsv_files(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Validate that each file is readable, expected, complete and correctly typed, and return its status."""
    return intake.check_files(
        deliveries.parse_files(Inputs(spark, data_dir, dataset_root).tsv_files())
    )


def check_item_columns(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Check that each questionnaire file has all item columns of each instrument, and list any that are missing."""
    files = Inputs(spark, data_dir, dataset_root).tsv_files(
        F.col("file_name") == intake.QUESTIONNAIRE_FILE
    )
    return intake.check_item_columns(deliveries.parse_files(files))


def read_phenotype_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_root: str | None = None,
) -> DataFrame:
    """Load the phenotype files with their declared types and return their cells.

    Each known file stem becomes a typed table under ``phenotype``; other stems become partitions of
    ``other_phenotypes``. A non-integer value in an integer column quarantines the entire file.
    """
    inputs = Inputs(spark, data_dir, dataset_root)
    with inputs.run("read_phenotype_files", output_dir) as run:
        rows, rejected = intake.load_phenotype_files(
            _parse_or_quarantine_files(
                run, inputs.tsv_files(intake.is_phenotype_file())
            )
        )
        run.report("rejected_files", rejected)
        rows = materialize(rows)
        for table in PHENOTYPE_TABLES:
            run.meanwhile(
                partial(
                    run.table,
                    f"phenotype/{table.name}",
                    intake.build_phenotype_table(rows, table),
                )
            )
        other_rows = rows.where(
            ~F.col("table_name").isin([table.name for table in PHENOTYPE_TABLES])
        )
        # Truncate and sanitize the stem, which may be too long or contain characters unsafe for a directory name.
        partition_value = F.regexp_replace(
            F.left("table_name", F.lit(64)), r"[^\w-]", "_"
        )
        run.table(
            "other_phenotypes",
            other_rows.drop("integers").withColumn("stem", partition_value),
            partition_by=["stem"],
        )
    return intake.explode_phenotype_cells(rows)


def merge_roster_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_root: str | None = None,
) -> DataFrame:
    """Upsert the delivered rosters into the study roster, replacing each id's rows with its latest delivered row.

    Deliveries are always read from the ``tsv_files`` table, even if the roster comes from a dataset directory.
    """
    inputs = Inputs(spark, data_dir, dataset_root)
    with inputs.run("merge_roster_files", output_dir) as run:
        parsed = _parse_or_quarantine_files(
            run, inputs.table("tsv_files").where(F.col("file_name") == ROSTER.file_name)
        )
        current_roster = inputs.study([ROSTER])
        incoming = deliveries.extract_table_rows(
            parsed, current_roster.tables[0].header[1:], "received_at"
        )
        run.report("rows_without_id", incoming.where(F.col(ID_COLUMN).isNull()))
        lines = write_study(run, roster.merge_roster(current_roster, incoming).tidied())
    return lines.rows.select(ID_COLUMN, "line", "outcome", "file_id")


@contextmanager
def _open_scoring_run(
    inputs: Inputs,
    job: str,
    output_dir: str | None,
    files: str | None,
    lab: str | None,
    orders: Mapping[str, Mapping[str, str]] | None,
    skipna: bool,
) -> Iterator[tuple[Run, DataFrame]]:
    """Yield a run and the scored questionnaire rows, reporting unreadable files and skipped instruments."""
    labs = (
        inputs.table("labs")
        if inputs.data_dir
        else create_literal_df(inputs.spark, [], SCHEMAS["labs"])
    )
    labs = sheets.override_item_orders(labs, orders) if orders else labs
    if files:
        root = Location.of(inputs.spark, files)
        listing = find_questionnaire_files(inputs.spark, root)
        source = (files, compute_listing_version(listing))
        raw_files = read_questionnaire_files(listing, root, lab)
    else:
        source = None
        raw_files = inputs.tsv_files(F.col("file_name") == intake.QUESTIONNAIRE_FILE)
    with inputs.run(
        job, output_dir, source=source, lab=lab, orders=orders, skipna=skipna
    ) as run:
        scored, skipped = intake.score_files(
            _parse_or_quarantine_files(run, raw_files), labs, skipna
        )
        run.report("skipped_instruments", skipped)
        yield run, scored


def score_questionnaire_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    lab: str | None = None,
    orders: Mapping[str, Mapping[str, str]] | None = None,
    skipna: bool = False,
) -> DataFrame:
    """Score questionnaires directly from the delivered files and write one row per score to ``scores``.

    An instrument is skipped for a file that is missing one of its columns, has an out-of-range answer, or comes from
    a lab without a supported item order. ``files`` is a directory of deliveries, or a single ``lab``'s file, to read
    instead of the table. ``orders`` overrides the labs' declared item orders, e.g. ``{"QBP": {"bfi": "ger-1"}}``.
    With ``skipna``, a missing answer contributes the scale midpoint for BFI and STAI and 0 for other instruments.
    """
    inputs = Inputs(spark, data_dir)
    with _open_scoring_run(
        inputs, "score_questionnaire_files", output_dir, files, lab, orders, skipna
    ) as (run, scored):
        return run.table("scores", intake.unpivot_row_scores(scored))


def import_questionnaire_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    lab: str | None = None,
    orders: Mapping[str, Mapping[str, str]] = CONFIRMED_ORDERS,
    skipna: bool = True,
) -> DataFrame:
    """Import the labs' questionnaire files into the seven phenotype tables and write their data dictionaries.

    Takes the same options as ``score_questionnaire_files``. Keeps the latest accepted row per participant and
    instrument, even if it is blank. Returns each stored score with its source file and row. Rows without an id and
    fractional values of integer scores are reported and never stored.
    """
    inputs = Inputs(spark, data_dir)
    with _open_scoring_run(
        inputs, "import_questionnaire_files", output_dir, files, lab, orders, skipna
    ) as (run, scored):
        run.report(
            "rows_without_id",
            scored.where(F.col(ID_COLUMN).isNull()).select("file_id", "row_no", "lab"),
        )
        latest_rows = materialize(intake.get_latest_rows(scored))
        scores = intake.unpivot_latest_scores(latest_rows)
        run.report(
            "unstorable_scores",
            scores.dropna(subset="unstorable").drop("number_value", "text_value"),
        )
        write_study(run, intake.build_latest_tables(latest_rows))
        write_dictionaries(run, PHENOTYPE_TABLES)
    return scores.drop("unstorable")
