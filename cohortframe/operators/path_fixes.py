"""Suggest valid paths for misnamed files. This module does not rename anything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions import paths
from cohortframe.functions.expressions import with_optimizer_barrier, case_when, matches
from cohortframe.model.layout import LABEL_PATTERN
from cohortframe.operators.layout import find_invalid_paths
from cohortframe.scaling.joins import lookup_join, stored_lookup_join
from cohortframe.scaling.scratch import materialize

# Metadata files generated by operating systems.
_JUNK_FILE_PATTERN = "[.]_.*|Thumbs[.]db|desktop[.]ini"

# Regex replacements for naming errors that have an unambiguous fix, applied in order.
_REPAIRS = {
    # Trailing spaces.
    r" +\z": "",
    # An annotation before the extension, as in "eeg (2).json" or "eeg [old].json".
    r" [^/.]*([.][^/.]+)\z": "$1",
    # A recording file next to the eeg folder instead of inside it.
    rf"\A(/sub-{LABEL_PATTERN}/(?:ses-{LABEL_PATTERN}/)?)([^/]*_task-[^/]*)\z": "$1eeg/$2",
    # A file name that omits the session label of its folder.
    rf"\A(/sub-{LABEL_PATTERN}/(ses-{LABEL_PATTERN})/(?:eeg/)?sub-{LABEL_PATTERN})_(?!ses-)": "$1_$2_",
}


def repair_path(path: Column) -> Column:
    """Lowercase the path's extension and fix common naming errors."""
    extension = F.regexp_extract(path, r"[.][A-Za-z ]+\z", 0)
    path = F.concat(
        F.left(path, F.length(path) - F.length(extension)), F.lower(extension)
    )
    for pattern, replacement in _REPAIRS.items():
        path = F.regexp_replace(path, pattern, replacement)
    return path


def suggest_fixes(manifest: DataFrame) -> DataFrame:
    """Return each invalid ``path`` with its ``lab``, a ``suggested_path`` if the repair is valid, and an ``action``.

    The action is ``rename`` only if the suggested path does not exist yet (otherwise ``name_taken``) and is not also
    suggested for another file (otherwise ``name_contested``). Without a suggestion it is ``discard`` for junk files,
    ``check_labels`` if the labels in the file name and folder do not match, and ``ask_lab`` otherwise.
    """
    path = F.col("path")
    suggested_path = F.col("suggested_path")
    invalid_paths = materialize(
        find_invalid_paths(manifest)
        .select(
            path,
            "lab",
            with_optimizer_barrier(repair_path(path)).alias("suggested_path"),
        )
        .withColumn(
            "suggested_path",
            F.when(paths.is_valid_path(suggested_path), suggested_path),
        )
    )
    suggestion_counts = (
        invalid_paths.dropna(subset="suggested_path")
        .groupBy(suggested_path)
        .agg(F.count("*").alias("n_claims"))
    )
    existing_paths = manifest.select(
        path.alias("suggested_path"), F.lit(True).alias("is_taken")
    )
    collisions = stored_lookup_join(
        existing_paths, suggestion_counts, ["suggested_path"], "left_semi"
    )
    action = case_when(
        (F.col("is_taken"), "name_taken"),
        (F.col("n_claims") > 1, "name_contested"),
        (suggested_path.isNotNull(), "rename"),
        (matches(paths.file_name(path), _JUNK_FILE_PATTERN), "discard"),
        (paths.rule_name(path).isNotNull(), "check_labels"),
        otherwise="ask_lab",
    )
    joined_df = lookup_join(
        invalid_paths,
        suggestion_counts.join(collisions, "suggested_path", "left"),
        ["suggested_path"],
    )
    return joined_df.select(path, "lab", suggested_path, action.alias("action"))
