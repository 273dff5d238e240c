"""Jobs that prepare the study, or subsets of it, for sharing. They list the files to share but do not copy recordings."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.model.dictionary import ID_COLUMN, Table
from cohortframe.operators import pseudonyms, roster
from cohortframe.operators.task_datasets import FILE_LIST_TABLE, build_task_datasets
from cohortframe.plans.release.front_matter import FrontMatter
from cohortframe.plans.roster.jobs import apply_reconciliation
from cohortframe.scaling.scratch import materialize
from cohortframe.sources.inputs import Inputs
from cohortframe.sources.run import Run
from cohortframe.sources.sorted_lines import SortedLines, TextFile
from cohortframe.sources.study_files import (
    format_header_line,
    line_sort_order,
    write_dictionaries,
    write_study,
    write_tsv,
)

log = logging.getLogger(__name__)

FILE_LIST = "derivatives/files.tsv"

# Anyone can reproduce the pseudonyms derived from this secret, so use it for trial runs only.
TRIAL_SECRET = "release-1"

DATASETS_PER_SORT = 64

_MAX_LABEL_LENGTH = 200


def extract_task_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_root: str | None = None,
    front_matter: Mapping[str, object] | None = None,
    constants: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract one self-contained dataset per recorded task from the reconciled study.

    Each ``task-<label>`` folder contains the rows of the subjects who recorded the task, its file list and the
    ``front_matter``. ``constants`` supplies the roster values for unlisted subjects. Returns the lines and paths of
    every dataset.
    """
    inputs = Inputs(spark, data_dir, dataset_root)
    metadata = FrontMatter(
        **{
            "change": "Cut this task's dataset out of the study.",
            **(front_matter or {}),
        }
    )
    with inputs.run(
        "extract_task_datasets",
        output_dir,
        front_matter=front_matter,
        constants=constants,
    ) as run:
        study = apply_reconciliation(inputs, run, inputs.study(), constants)
        rows_df, files_df = build_task_datasets(study, inputs.manifest)
        entries_df = materialize(
            rows_df.withColumn("is_path", F.lit(False)).union(
                files_df.withColumn("is_path", F.lit(True))
            )
        )
        labels = (
            label
            for (label,) in entries_df.select("task_label").distinct().toLocalIterator()
        )
        while label_batch := list(islice(labels, DATASETS_PER_SORT)):
            _write_datasets(run, entries_df, label_batch, study.tables, metadata)
    return entries_df.drop("is_path").toDF("task_label", "artifact", ID_COLUMN, "entry")


def _dataset_folder_name(label: str) -> str:
    return "task-" + (
        label
        if len(label) <= _MAX_LABEL_LENGTH
        else hashlib.sha256(label.encode()).hexdigest()
    )


def _write_datasets(
    run: Run,
    entries_df: DataFrame,
    labels: Sequence[str],
    tables: Sequence[Table],
    metadata: FrontMatter,
) -> None:
    """Write all tables for a batch of datasets with a single sort. A dataset's file list is keyed by its label alone."""
    file_key = F.concat_ws(
        "/", "task_label", F.when(~F.col("is_path"), F.col("table_name"))
    ).alias("table_name")
    lines = SortedLines(
        entries_df.where(F.col("task_label").isin(labels)).select(
            file_key, ID_COLUMN, "line"
        ),
        line_sort_order(),
    )
    files = {}
    for label, folder in zip(labels, map(_dataset_folder_name, labels)):
        metadata.write(run.at(run.root / folder), date.today(), tables)
        files[label] = TextFile(f"{folder}/{FILE_LIST}", "path")
        for table in tables:
            files[f"{label}/{table.name}"] = TextFile(
                f"{folder}/{table.file_name}", format_header_line(table.header)
            )
    lines.write(files, run.root, run.staging)


def pseudonymize_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset_root: str | None = None,
    secret: str = TRIAL_SECRET,
) -> DataFrame:
    """Exclude withdrawn and unlisted participants, and pseudonymize the rest consistently across tables and file names.

    Other cells and file contents are not masked. The old-to-new ``ids`` and ``paths`` mappings are written next to
    the output in ``<output>.keys-<id>``, which must not be shared. The ``secret`` is never stored, and reusing it
    produces the same pseudonyms in a later release. The ``withheld`` report counts the excluded records.
    """
    if secret == TRIAL_SECRET:
        log.warning("the pseudonyms come from the trial secret, so they protect nobody")
    inputs = Inputs(spark, data_dir, dataset_root)
    study = inputs.study()
    withdrawn_df = roster.find_withdrawn_participants(inputs.table("roster_changes"))
    id_map_df = pseudonyms.assign_pseudonyms(
        roster.get_roster_ids(study).join(withdrawn_df, ID_COLUMN, "left_anti"), secret
    )
    # A run must not resume with a different secret. This checksum detects that and reveals no more than the release does.
    pseudonym_checksum = id_map_df.agg(F.bit_xor(F.xxhash64("pseudonym"))).first()[0]
    with inputs.run(
        "pseudonymize_release", output_dir, pseudonyms=pseudonym_checksum
    ) as run:
        keys_run = run.at(run.beside("keys"))
        keys_run.table("ids", id_map_df)
        paths_df = keys_run.table(
            "paths", pseudonyms.pseudonymize_paths(inputs.manifest, id_map_df)
        )
        run.meanwhile(
            lambda: write_tsv(
                run,
                FILE_LIST,
                paths_df.select(F.col("new_path").alias("path")),
                ["path"],
            )
        )
        lines_df = write_study(
            run, pseudonyms.pseudonymize_study(study, id_map_df).tidied()
        ).rows
        write_dictionaries(run, study.tables)
        new_paths_df = paths_df.select(
            F.lit(FILE_LIST_TABLE).alias("artifact"),
            "pseudonym",
            F.col("new_path").alias("entry"),
        )
        released_df = new_paths_df.union(lines_df)
        source_df = study.rows.select("table_name").union(
            inputs.manifest.where("is_file").select(F.lit(FILE_LIST_TABLE))
        )
        run.report("withheld", _count_withheld(source_df.toDF("artifact"), released_df))
    return released_df


def _count_withheld(source_df: DataFrame, released_df: DataFrame) -> DataFrame:
    released_counts_df = released_df.groupBy("artifact").agg(
        F.count("*").alias("n_released")
    )
    counts_df = (
        source_df.groupBy("artifact")
        .count()
        .join(released_counts_df, "artifact", "left")
        .fillna(0)
    )
    return counts_df.select(
        "artifact",
        "n_released",
        (F.col("count") - F.col("n_released")).alias("n_withheld"),
    )
