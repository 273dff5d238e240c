"""Data quality audits of the study tables against the data dictionary, each other and the dataset's files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.cells import is_missing
from cohortframe.functions.expressions import case_when
from cohortframe.functions.paths import get_recording_sidecar_path
from cohortframe.functions.statistics import varies
from cohortframe.model.dictionary import ID_COLUMN, INTEGER_SCORES, ROSTER, Table
from cohortframe.operators.deliveries import extract_data_rows, extract_candidate_ids
from cohortframe.operators.layout import is_signal_file, filter_subject_entries
from cohortframe.operators.roster import (
    ADD,
    DROP,
    filter_missing_recordings,
    filter_unlisted_subjects,
)
from cohortframe.operators.settling import validate_cells
from cohortframe.operators.study import Study
from cohortframe.scaling.joins import lookup_join, stored_lookup_join, tiled_join
from cohortframe.scaling.scratch import materialize


def preview_reconciliation(study: Study, subjects: DataFrame) -> DataFrame:
    """Return the ids that reconciliation would drop or add, with their current roster and phenotype row counts."""
    table_name = F.col("table_name")
    id_occurrences = study.rows.select(ID_COLUMN, table_name).unionByName(
        subjects.select(ID_COLUMN), allowMissingColumns=True
    )
    n_roster_rows = F.count_if(table_name == ROSTER.name)
    is_subject = F.bool_or(table_name.isNull())
    counts_by_id = id_occurrences.groupBy(ID_COLUMN).agg(
        case_when(
            ((n_roster_rows > 0) & ~is_subject, DROP),
            ((n_roster_rows == 0) & is_subject, ADD),
        ).alias("change_type"),
        n_roster_rows.alias("n_roster_rows"),
        F.count_if(table_name != ROSTER.name).alias("n_phenotype_rows"),
    )
    return counts_by_id.dropna(subset=[ID_COLUMN, "change_type"])


def normalize_id(participant_id: Column) -> Column:
    """Lowercase an id and strip non-alphanumeric characters and leading ``sub`` prefixes."""
    alphanumeric_id = F.lower(F.regexp_replace(participant_id, "[^A-Za-z0-9]+", ""))
    return F.regexp_replace(alphanumeric_id, "^(?:sub)++", "")


def find_misspelled_ids(mismatches: DataFrame) -> DataFrame:
    """Join roster ids that have no subject to unlisted subjects on the normalized id (see ``normalize_id``)."""
    normalized = materialize(
        mismatches.withColumn("core", normalize_id(F.col(ID_COLUMN)))
    ).where(F.col("core") != "")
    n_ids, n_subjects = (
        F.count_if(F.col("change_type") == change_type) for change_type in (DROP, ADD)
    )
    ambiguity_flags = normalized.groupBy("core").agg(
        ((n_ids == 1) & (n_subjects == 1)).alias("is_unambiguous")
    )
    roster_ids = lookup_join(
        filter_missing_recordings(normalized), ambiguity_flags, ["core"], "inner"
    )
    subjects = filter_unlisted_subjects(normalized).withColumnRenamed(
        ID_COLUMN, "subject"
    )
    return tiled_join(roster_ids, subjects, ["core"]).select(
        ID_COLUMN, "subject", "is_unambiguous"
    )


def find_duplicate_participants(study: Study) -> DataFrame:
    """Return the row count, distinct row count and conflicting columns for each duplicate id in each table."""
    distinct_rows = (
        study.tidied()
        .rows.where(F.col(ID_COLUMN).isNotNull())
        .groupBy("table_name", ID_COLUMN, "cells")
        .count()
    )
    counts_by_id = distinct_rows.groupBy("table_name", ID_COLUMN).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.array(*(varies(F.get("cells", index)) for index in range(study.width))).alias(
            "conflicts"
        ),
    )
    conflicting_columns = F.zip_with(
        study.row_fields(),
        "conflicts",
        lambda field, conflict: F.when(conflict, field["name"]),
    )
    return counts_by_id.where(F.col("n_rows") > 1).select(
        "table_name",
        ID_COLUMN,
        "n_rows",
        "n_distinct",
        F.array_join(conflicting_columns, ",").alias("conflicting_columns"),
    )


def compute_phenotype_coverage(study: Study) -> DataFrame:
    """Count null-id rows, orphan ids, and absent, blank and scored roster participants per phenotype table."""
    tables = [table for table in study.tables if not table.is_roster]
    table_name = F.col("table_name")
    rows = study.rows.select(
        ID_COLUMN, table_name, (~F.forall("cells", is_missing)).alias("is_filled")
    )
    stats_by_id = rows.groupBy(ID_COLUMN).agg(
        F.bool_or(table_name == ROSTER.name).alias("on_roster"),
        F.array(*(F.count_if(table_name == table.name) for table in tables)).alias(
            "n_rows"
        ),
        F.array(
            *(
                F.bool_or(F.when(table_name == table.name, F.col("is_filled")))
                for table in tables
            )
        ).alias("is_filled"),
    )
    has_id = F.col(ID_COLUMN).isNotNull()
    is_listed = has_id & F.col("on_roster")
    is_unlisted = has_id & ~F.col("on_roster")

    def build_coverage_struct(index: int, table: Table) -> Column:
        n_rows = F.get("n_rows", index)
        is_filled = F.get("is_filled", index)
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.zeroifnull(F.sum(n_rows)).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(~has_id, n_rows))).alias("n_rows_without_id"),
            F.count(F.when(is_unlisted, is_filled)).alias("n_orphans"),
            F.count_if(is_listed & is_filled.isNull()).alias("n_absent"),
            F.count_if(is_listed & ~is_filled).alias("n_blank"),
            F.count_if(is_listed & is_filled).alias("n_scored"),
        )

    totals = stats_by_id.agg(
        F.array(
            *(build_coverage_struct(index, table) for index, table in enumerate(tables))
        ).alias("tables")
    )
    return totals.select(F.inline("tables"))


def find_dictionary_violations(study: Study) -> DataFrame:
    """Return each column's distinct invalid, non-missing values with their violation type and row count."""
    cell = F.col("cell")
    field = F.col("field")
    number = F.col("number")
    violation_type = case_when(
        (field["codes"].isNotNull(), "unknown_code"),
        (number.isNull(), "not_a_number"),
        (~number.between(field["low"], field["high"]), "out_of_range"),
        otherwise="not_whole",
    )
    violations = (
        validate_cells(study)
        .where(~F.col("is_valid") & ~is_missing(cell))
        .withColumn("problem", violation_type)
    )
    return violations.groupBy(
        "table_name", field["name"].alias("column_name"), "cell", "problem"
    ).agg(F.count("*").alias("n_rows"), F.min(ID_COLUMN).alias("first_participant_id"))


def compute_cohort_flow(
    participants: DataFrame, manifest: DataFrame, accepted_sidecars: DataFrame
) -> DataFrame:
    """Count, per lab, the resolved ``participants`` that remain after each successive inclusion criterion."""
    path = F.col("path")
    is_nonempty_signal = is_signal_file() & (F.col("size_bytes") > 0)
    entries = filter_subject_entries(manifest).select(
        ID_COLUMN,
        F.when(is_nonempty_signal, get_recording_sidecar_path(path)).alias("sidecar"),
    )
    accepted = filter_subject_entries(accepted_sidecars).select(
        ID_COLUMN, path.alias("sidecar"), F.lit(True).alias("accepted")
    )
    subjects = (
        entries.unionByName(accepted, allowMissingColumns=True)
        .groupBy(ID_COLUMN, "sidecar")
        .agg(
            F.max("accepted").alias("accepted"),
            F.bool_or(F.col("accepted").isNull()).alias("is_in_manifest"),
        )
        .where("is_in_manifest")
        .groupBy(ID_COLUMN)
        .agg(
            F.count("sidecar").alias("n_recordings"),
            F.count("accepted").alias("n_accepted"),
        )
    )
    inclusion_criteria = {
        "n_listed": F.lit(True),
        "n_with_folder": F.col("n_recordings").isNotNull(),
        "n_with_signal": F.col("n_recordings") > 0,
        "n_with_sidecar": F.col("n_accepted") > 0,
        "n_with_demographics": F.col("age").isNotNull() & F.col("sex").isNotNull(),
        "n_with_scores": F.forall(
            F.array(*INTEGER_SCORES), lambda score: score.isNotNull()
        ),
    }
    is_included, counts = F.lit(True), []
    for stage, criterion in inclusion_criteria.items():
        is_included &= criterion
        counts.append(F.count_if(is_included).alias(stage))
    return (
        participants.join(subjects.hint("merge"), ID_COLUMN, "left")
        .groupBy("lab")
        .agg(*counts)
    )


def find_remaining_records(
    withdrawn: DataFrame, study: Study, responses: DataFrame, parsed_files: DataFrame
) -> DataFrame:
    """Count the rows of each ``withdrawn`` participant in every study table, export and delivered file.

    ``source`` is the source type, and ``holder`` is the table name, export id or file id. Files in ``parsed_files``
    that are unreadable or have no id column are searched as ``delivered_text``, counting lines that contain the id.
    """
    rows_by_source = {
        "study_table": study.rows.select(
            ID_COLUMN, F.col("table_name").alias("holder")
        ),
        "export": responses.select(
            ID_COLUMN, F.col("export_id").cast("string").alias("holder")
        ),
        "delivered_file": extract_data_rows(parsed_files).select(
            ID_COLUMN, F.col("file_id").cast("string")
        ),
        "delivered_text": extract_candidate_ids(parsed_files).select(
            ID_COLUMN, F.col("file_id").cast("string")
        ),
    }
    all_records = reduce(
        DataFrame.union,
        (
            rows.withColumn("source", F.lit(source))
            for source, rows in rows_by_source.items()
        ),
    )
    withdrawn_records = stored_lookup_join(
        all_records, materialize(withdrawn), [ID_COLUMN], "inner"
    )
    return withdrawn_records.groupBy(ID_COLUMN, "source", "holder", "dropped_at").agg(
        F.count("*").alias("n_rows")
    )


def compare_studies(old: Study, new: Study) -> DataFrame:
    """Diff two studies by table and id, returning the change type and the number of lines added and removed.

    Lines are compared in their serialized form, so row order and formatting such as ``25.0`` vs. ``25`` are ignored.
    """
    old_lines, new_lines = (
        study.tidied()
        .lines()
        .select("table_name", ID_COLUMN, "line", F.lit(is_new).alias("is_new"))
        for study, is_new in ((old, False), (new, True))
    )
    grouped_lines = old_lines.union(new_lines).groupBy("table_name", ID_COLUMN, "line")
    n_old, n_new = F.col("n_old"), F.col("n_new")
    change_type = case_when(
        (F.sum(n_old) == 0, "added"),
        (F.sum(n_new) == 0, "removed"),
        otherwise="changed",
    )
    return (
        grouped_lines.agg(
            F.count_if(~F.col("is_new")).alias("n_old"),
            F.count_if("is_new").alias("n_new"),
        )
        .groupBy("table_name", ID_COLUMN)
        .agg(
            change_type.alias("change"),
            F.sum(F.greatest(n_old - n_new, F.lit(0))).alias("n_lines_removed"),
            F.sum(F.greatest(n_new - n_old, F.lit(0))).alias("n_lines_added"),
        )
        .where(F.col("n_lines_removed") + F.col("n_lines_added") > 0)
    )
