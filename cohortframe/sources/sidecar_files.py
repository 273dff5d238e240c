"""Read and write sidecars stored as one JSON file per recording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.functions.json_tokens import MEMBER_SEPARATOR, indented_object
from cohortframe.functions.paths import extract_lab_code
from cohortframe.model.dictionary import ID_COLUMN
from cohortframe.model.template import Template
from cohortframe.operators.layout import filter_subject_entries
from cohortframe.operators.sidecars import (
    accepted,
    conformed_json,
    conformed_members,
    filter_by_task,
)
from cohortframe.sources.location import Location
from cohortframe.sources.run import Run
from cohortframe.sources.tree import (
    is_writable_path,
    list_files,
    read_files,
    repartition_paths,
)
from cohortframe.sources.written_files import write_files


def is_sidecar_file() -> Column:
    """Return a predicate that matches subjects' EEG sidecars in a file listing."""
    return (
        F.col("is_file")
        & F.col("path").startswith("/sub-")
        & F.col("path").endswith("_eeg.json")
    )


def read_sidecars(
    spark: SparkSession,
    root: str,
    task: str | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read the subjects' ``*_eeg.json`` files, including empty ones, as rows of the sidecars table.

    ``task`` keeps only that task's sidecars. Pass an existing ``listing`` to avoid scanning the directory tree again.
    """
    listing = list_files(spark, root) if listing is None else listing
    files_df = filter_by_task(
        filter_subject_entries(listing).where(is_sidecar_file()), task
    )
    files_df = files_df.select(
        "path",
        extract_lab_code(F.col(ID_COLUMN)).alias("lab"),
        F.col("modified_at").alias("uploaded_at"),
    )
    return read_files(
        repartition_paths(files_df, files_df.count()), Location.of(spark, root), "doc"
    )


def write_sidecars(run: Run, conformed_df: DataFrame, template: Template) -> None:
    """Write each accepted sidecar to its path with keys in template order, and report the file checksums.

    A resumed run writes only the missing files. Sidecars whose path is invalid or escapes the output directory are
    reported instead of written.
    """
    is_writable = is_writable_path(F.col("path"), run.root)
    accepted_df = accepted(conformed_df)
    json_members = F.array_join(conformed_members(template, ": "), MEMBER_SEPARATOR)
    run.report(
        "unwritable_sidecars",
        accepted_df.where(~is_writable).select(
            "path", conformed_json(template).alias("text")
        ),
    )
    contents_df = accepted_df.where(is_writable).select(
        "path", json_members.alias("text")
    )
    run.report(
        "written_sidecars",
        write_files(run, "written_sidecars", contents_df, indented_object),
    )
