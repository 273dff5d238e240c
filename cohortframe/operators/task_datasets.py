"""Split the study into one dataset per recorded task. A subject can belong to multiple datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.functions import paths
from cohortframe.functions.expressions import matches
from cohortframe.model.dictionary import ID_COLUMN
from cohortframe.model.layout import LABEL_PATTERN, LAYOUT_RULES
from cohortframe.operators.layout import is_signal_file
from cohortframe.operators.study import Study
from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.scratch import materialize

# Placeholder ``table_name`` for rows that list files.
FILE_LIST_TABLE = "files"


def build_task_datasets(
    study: Study, manifest: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Each dataset's table rows and its files, both as ``task_label``, ``table_name``, ``participant_id``, ``line``.

    A task's members are the subjects with a signal file of it. Its dataset has their rows, their legal files that name
    that task or none, and the task's legal files at the top. A file's line is its path.
    """
    path, task = F.col("path"), F.col("task_label")
    is_inherited = matches(path, LAYOUT_RULES["inherited"])
    is_subject_file = path.startswith("/sub-") & paths.is_valid_path(path)
    files = materialize(
        manifest.where(F.col("is_file") & (is_inherited | is_subject_file)).select(
            F.regexp_substr(path, F.lit(f"(?<=[/_]task-){LABEL_PATTERN}")).alias(
                "task_label"
            ),
            F.lit(FILE_LIST_TABLE).alias("table_name"),
            paths.extract_subject(path).alias(ID_COLUMN),
            path.alias("line"),
            is_signal_file().alias("is_signal"),
        )
    )
    task_subjects = materialize(
        files.where("is_signal").select(task, ID_COLUMN).distinct()
    )
    files = files.drop("is_signal")
    task_files = stored_lookup_join(
        files, task_subjects, ["task_label", ID_COLUMN], "left_semi"
    )
    task_independent_files = stored_lookup_join(
        files.where(task.isNull()).drop("task_label"),
        task_subjects,
        [ID_COLUMN],
        "inner",
    )
    top_level_files = files.where(F.col(ID_COLUMN).isNull()).join(
        task_subjects.select(task).distinct(), "task_label", "left_semi"
    )
    rows = stored_lookup_join(
        study.tidied().lines(), task_subjects, [ID_COLUMN], "inner"
    )
    return rows.select(files.columns), top_level_files.unionByName(
        task_files
    ).unionByName(task_independent_files)
