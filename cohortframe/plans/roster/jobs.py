"""Jobs on the eight study tables: the roster and the seven phenotype tables.

Jobs that update the tables write a complete new set of sorted files to the output directory and return its lines.
The input tables and recordings are never modified. Changes are merged into a dataset directory's files if those are
already sorted, which is true of every job's output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.model.dictionary import ID_COLUMN, PHENOTYPE_TABLES, ROSTER
from cohortframe.operators import deliveries, layout, roster, study_audits
from cohortframe.operators.settling import resolve_participants
from cohortframe.operators.sidecars import accepted
from cohortframe.operators.study import Study
from cohortframe.plans.sidecars.jobs import conformed_sidecars
from cohortframe.sources.inputs import Inputs
from cohortframe.sources.location import Location
from cohortframe.sources.range_merge import merge_changes
from cohortframe.sources.run import Run
from cohortframe.sources.sorted_lines import SortedLines
from cohortframe.sources.study_files import (
    read_participants,
    read_study,
    list_table_parts,
    write_study,
)

# Default roster values for subjects that are added because they have a directory. Callers can override them.
NEW_PARTICIPANT_DEFAULTS = {"replication": "unassigned"}


def _load_change_requests(inputs: Inputs, run: Run) -> DataFrame:
    changes = inputs.table("roster_changes")
    run.report("unknown_requests", roster.unknown_requests(changes))
    return changes


def replay_change_log(inputs: Inputs, run: Run, study: Study) -> Study:
    """Apply the change log to ``study`` and report requests with an unknown change type."""
    return roster.replay_changes(study, _load_change_requests(inputs, run))


def _plan_reconciliation(
    run: Run, study: Study, manifest: DataFrame, constants: Mapping[str, str] | None
) -> roster.Reconciliation:
    subjects = layout.filter_subject_entries(manifest)
    plan = roster.plan_reconciliation(
        study, subjects, {**NEW_PARTICIPANT_DEFAULTS, **(constants or {})}
    )
    run.report("dropped_and_added", plan.mismatches)
    return plan


def apply_reconciliation(
    inputs: Inputs, run: Run, study: Study, constants: Mapping[str, str] | None
) -> Study:
    """Reconcile ``study`` with the subjects in the manifest and report each dropped and added id."""
    return _plan_reconciliation(run, study, inputs.manifest, constants).study


def _version(spark: SparkSession, path: str | None) -> tuple[str, dict] | None:
    return path and (path, list_table_parts(Location.of(spark, path), ""))


def _write_updated_study(
    inputs: Inputs,
    run: Run,
    drops: DataFrame | None = None,
    additions: DataFrame | None = None,
    **columns: Column,
) -> SortedLines:
    """Write the study tables with ``drops`` and ``additions`` applied, using a merge if the inputs are sorted files."""
    study = inputs.study()
    if inputs.dataset_root:
        new_rows = (
            None if additions is None else roster.build_new_rows(study, additions)
        )
        if merged := merge_changes(inputs.study_files, drops, new_rows, columns):
            return write_study(run, study, merged)
    study = study if drops is None else roster.drop_participants(study, drops)
    study = study if additions is None else roster.add_participants(study, additions)
    return write_study(run, study.with_rows(study.rows.withColumns(columns)).tidied())


def add_participants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_root: str | None = None,
    participants_file: str | None = None,
) -> DataFrame:
    """Append each requested participant to every study table, and report non-integer values in integer columns.

    If a TSV ``participants_file`` is given, its rows are used instead of the change requests.
    """
    inputs = Inputs(spark, data_dir, dataset_root)
    if participants_file:
        additions = roster.to_additions(read_participants(spark, participants_file))
    else:
        additions = roster.get_add_requests(inputs.table("roster_changes"))
    with inputs.run(
        "add_participants", output_dir, listed=_version(spark, participants_file)
    ) as run:
        study = inputs.study()
        lines = _write_updated_study(
            inputs,
            run,
            additions=additions,
            misfit=F.when(~study.is_typed(), F.col("cells")),
        ).rows
        invalid_rows = lines.where(F.col("misfit").isNotNull()).withColumnRenamed(
            "misfit", "cells"
        )
        run.report("not_whole_cells", study.with_rows(invalid_rows).not_whole_cells())
        return lines.drop("misfit")


def drop_participants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_root: str | None = None,
    participants_file: str | None = None,
) -> DataFrame:
    """Remove every participant with a drop request anywhere in the change log from all study tables.

    If a TSV ``participants_file`` is given, its ids are used instead of the change requests.
    """
    inputs = Inputs(spark, data_dir, dataset_root)
    if participants_file:
        drops = read_participants(spark, participants_file)
    else:
        drops = roster.filter_requests(inputs.table("roster_changes"), roster.DROP)
    with inputs.run(
        "drop_participants", output_dir, listed=_version(spark, participants_file)
    ) as run:
        return _write_updated_study(inputs, run, drops=drops).rows


def replay_roster_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_root: str | None = None,
) -> DataFrame:
    """Apply all add and drop requests in event-time order, regardless of arrival order.

    The job is idempotent: a restart begins from the unmodified input, so no request is applied twice.
    """
    inputs = Inputs(spark, data_dir, dataset_root)
    with inputs.run("replay_roster_changes", output_dir) as run:
        changes = _load_change_requests(inputs, run)
        drops = roster.filter_requests(changes, roster.DROP)
        additions = roster.get_effective_additions(changes)
        return _write_updated_study(inputs, run, drops, additions).rows


def reconcile_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_root: str | None = None,
    constants: Mapping[str, str] | None = None,
    stored_manifest: bool = False,
) -> DataFrame:
    """Drop roster participants who have no subject directory and add subjects that are missing from the roster.

    ``constants`` are column values for the added rows. With ``stored_manifest``, subjects are read from the
    ``file_manifest`` table instead of by listing the dataset directory.
    """
    inputs = Inputs(spark, data_dir, dataset_root)
    with inputs.run(
        "reconcile_dataset",
        output_dir,
        constants=constants,
        stored_manifest=stored_manifest,
    ) as run:
        manifest = inputs.table("file_manifest") if stored_manifest else inputs.manifest
        study, mismatches, new_rows = _plan_reconciliation(
            run, inputs.study(), manifest, constants
        )
        drops = roster.filter_missing_recordings(mismatches)
        merged = (
            merge_changes(inputs.study_files, drops, new_rows) if dataset_root else None
        )
        return write_study(run, study.tidied(), merged).rows


def sort_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply column types to every study table, sort it and number its lines.

    A non-integer value in an integer column is kept as text or, with ``strict``, fails the job before it writes.
    """
    inputs = Inputs(spark, data_dir, dataset_root)
    study = inputs.study()
    if strict:
        study.require_types()
    with inputs.run("sort_tables", output_dir) as run:
        lines = _write_updated_study(inputs, run, typed_ok=study.is_typed())
    return lines.numbered("line_no").select(
        "table_name", "line_no", ID_COLUMN, "line", "typed_ok"
    )


def compare_study_tables(
    spark: SparkSession, data_dir: str, new_root: str, dataset_root: str | None = None
) -> DataFrame:
    """Diff the study tables against those under ``new_root`` by id, to review a job's output before promoting it."""
    return study_audits.compare_studies(
        Inputs(spark, data_dir, dataset_root).study(), read_study(spark, new_root)
    )


def reconcile_report(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Return a dry run of reconciliation: the ids that would be dropped or added, with their row counts."""
    inputs = Inputs(spark, data_dir, dataset_root)
    return study_audits.preview_reconciliation(
        inputs.study(), layout.filter_subject_entries(inputs.manifest)
    )


def misspelled_id_matches(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Match the ids that reconciliation would drop to unlisted subjects by normalized id, to find likely typos."""
    inputs = Inputs(spark, data_dir, dataset_root)
    mismatches = roster.find_roster_mismatches(
        inputs.study([ROSTER]).rows, layout.filter_subject_entries(inputs.manifest)
    )
    return study_audits.find_misspelled_ids(mismatches)


def duplicate_participants(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Find duplicate ids in each study table, and distinguish exact duplicates from conflicting rows."""
    return study_audits.find_duplicate_participants(
        Inputs(spark, data_dir, dataset_root).study()
    )


def phenotype_coverage(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Audit each phenotype table's coverage of the roster, which reconciliation does not check."""
    return study_audits.compute_phenotype_coverage(
        Inputs(spark, data_dir, dataset_root).study()
    )


def dictionary_violations(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Validate the roster and the stored scores against the codes, types and ranges in the data dictionary."""
    return study_audits.find_dictionary_violations(
        Inputs(spark, data_dir, dataset_root).study()
    )


def dropped_participant_leftovers(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """List the files that still reference a withdrawn participant, since a drop only updates the tables."""
    inputs = Inputs(spark, data_dir, dataset_root)
    withdrawn = roster.find_withdrawn_participants(inputs.table("roster_changes"))
    return layout.find_participant_files(inputs.manifest, withdrawn).select(
        ID_COLUMN, "path", "dropped_at", "size_bytes"
    )


def withdrawn_participant_records(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Count withdrawn participants' remaining rows in tables, exports and delivered files, for data erasure."""
    inputs = Inputs(spark, data_dir, dataset_root)
    withdrawn = roster.find_withdrawn_participants(inputs.table("roster_changes"))
    parsed_files = deliveries.parse_files(inputs.tsv_files())
    return study_audits.find_remaining_records(
        withdrawn, inputs.study(), inputs.table("responses"), parsed_files
    )


def cohort_flow(
    spark: SparkSession, data_dir: str, dataset_root: str | None = None
) -> DataFrame:
    """Count, per lab, the roster participants who also have a directory, signal, sidecar, demographics and scores."""
    inputs = Inputs(spark, data_dir, dataset_root)
    participants = resolve_participants(
        inputs.study([ROSTER]), inputs.study(PHENOTYPE_TABLES)
    )
    return study_audits.compute_cohort_flow(
        participants, inputs.manifest, accepted(conformed_sidecars(inputs))
    )
