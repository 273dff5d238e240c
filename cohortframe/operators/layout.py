"""Validate and index a manifest: the table of every ``path`` in the dataset, with an ``is_file`` flag."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.errors import LayoutError
from cohortframe.functions import paths
from cohortframe.functions.expressions import case_when
from cohortframe.model.dictionary import ID_COLUMN
from cohortframe.model.layout import LABEL_PATTERN, LAYOUT_RULES, IGNORED_PATH_SUBSTRING
from cohortframe.scaling.joins import lookup_join


def is_recording_file() -> Column:
    """Check whether a manifest row is a recording file with a valid name."""
    return F.col("is_file") & paths.is_recording_path(F.col("path"))


def is_signal_file() -> Column:
    """Check whether a manifest row is a recording file that contains signal samples."""
    return paths.has_signal_extension(F.col("path")) & is_recording_file()


def filter_manifest(manifest_df: DataFrame) -> DataFrame:
    """Return the rows to validate: all files, including hidden and empty ones, except file-browser metadata files."""
    return manifest_df.where(
        F.col("is_file") & ~F.col("path").contains(IGNORED_PATH_SUBSTRING)
    )


def classify_paths(
    manifest_df: DataFrame, rules: Mapping[str, str] = LAYOUT_RULES
) -> DataFrame:
    """Return each checked file's matching rule and ``verdict``, plus the file name labels for valid subject files."""
    path, rule = F.col("path"), F.col("rule_name")
    verdict = case_when(
        (rule.isNull(), "no_rule"),
        (paths.has_consistent_labels(path), "legal"),
        otherwise="label_mismatch",
    )
    classified_df = (
        filter_manifest(manifest_df)
        .select(path, paths.rule_name(path, rules).alias("rule_name"))
        .withColumns({"verdict": verdict, "subject": paths.extract_subject(path)})
    )
    is_valid_subject_file = (F.col("verdict") == "legal") & F.col("subject").isNotNull()
    name = F.col("name")
    labels = {
        "session_label": paths.extract_entity_label(name, "ses"),
        "task_label": paths.extract_entity_label(name, "task"),
        "run_label": paths.extract_entity_label(name, "run"),
        "file_kind": paths.file_kind(name),
    }
    return (
        classified_df.withColumn(
            "name", F.when(is_valid_subject_file, paths.file_name(path))
        )
        .withColumns(labels)
        .drop("name")
    )


def find_invalid_paths(
    manifest_df: DataFrame, rules: Mapping[str, str] = LAYOUT_RULES
) -> DataFrame:
    """Return the checked files whose names violate the layout rules."""
    return filter_manifest(manifest_df).where(
        ~paths.is_valid_path(F.col("path"), rules)
    )


def raise_if_invalid_paths(n_invalid: int) -> None:
    """Raise a ``LayoutError`` reporting the number of invalid paths, if there are any."""
    if n_invalid:
        raise LayoutError(f"{n_invalid} file name(s) break the layout rules")


def validate_layout(
    manifest_df: DataFrame, rules: Mapping[str, str] = LAYOUT_RULES
) -> None:
    """Raise a ``LayoutError`` if any checked file has an invalid name. Contents and missing files are not checked."""
    raise_if_invalid_paths(find_invalid_paths(manifest_df, rules).count())


def filter_subject_entries(manifest_df: DataFrame) -> DataFrame:
    """The rows whose path is or lies in a top-level ``sub-`` entry, with that name as ``participant_id``."""
    return manifest_df.where(F.col("path").startswith("/sub-")).withColumn(
        ID_COLUMN, paths.extract_subject(F.col("path"))
    )


def list_subjects(manifest_df: DataFrame) -> DataFrame:
    """List each subject, including empty folders and archives, with its lab code and file statistics."""
    is_file = F.col("is_file")
    return (
        filter_subject_entries(manifest_df)
        .groupBy(ID_COLUMN)
        .agg(
            paths.extract_lab_code(F.col(ID_COLUMN)).alias("lab"),
            F.count_if(is_file).alias("n_files"),
            F.count_if(is_signal_file()).alias("n_signal_files"),
            F.zeroifnull(F.sum(F.when(is_file, F.col("size_bytes")))).alias(
                "total_bytes"
            ),
            F.max("uploaded_at").alias("last_upload"),
        )
    )


def find_participant_files(
    manifest_df: DataFrame, participants_df: DataFrame
) -> DataFrame:
    """Join each file to the rows of ``participants_df`` whose ID appears anywhere in its path."""
    ids_in_path = F.array_distinct(
        F.regexp_extract_all("path", F.lit(f"sub-{LABEL_PATTERN}"), 0)
    )
    file_ids_df = manifest_df.where("is_file").select(
        F.explode(ids_in_path).alias(ID_COLUMN), "path", "size_bytes"
    )
    return lookup_join(file_ids_df, participants_df, [ID_COLUMN], "inner")
