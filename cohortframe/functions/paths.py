"""Parse, validate and build file paths relative to the dataset root."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortframe.functions.expressions import case_when, matches
from cohortframe.model.layout import LABEL_PATTERN, LAYOUT_RULES, SIGNAL_EXTENSIONS

_MATCHING_LABELS_PATTERN = rf"/(sub-{LABEL_PATTERN})/(?:(ses-{LABEL_PATTERN})/(?:[^/]++/)?\1_\2_|(?!ses-)(?:[^/]++/)?\1_(?!ses-)).*"
_SIMPLE_SIDECAR_PATTERN = (
    rf"\A/(sub-{LABEL_PATTERN})/eeg/\1_task-({LABEL_PATTERN})_eeg[.]json\z"
)


def extract_subject(path: Column) -> Column:
    """Extract the top-level ``sub-`` segment of the path, or null if there is none."""
    return F.when(
        path.startswith("/sub-"), F.substr(F.substring_index(path, "/", 2), F.lit(2))
    )


def extract_lab_code(subject: Column) -> Column:
    """Extract the lab code from a subject name: the three characters after ``sub-``."""
    return F.substring(subject, 5, 3)


def file_name(path: Column) -> Column:
    """Return the last segment of the path."""
    return F.substring_index(path, "/", -1)


def file_kind(path: Column) -> Column:
    """Return the suffix after the last underscore, such as ``eeg.vhdr``."""
    return F.substring_index(path, "_", -1)


def stem(path: Column) -> Column:
    """Return the prefix before the last underscore, which is shared by all files of a recording."""
    return F.left(path, F.length(path) - F.length(file_kind(path)) - 1)


def extract_entity_label(name: Column, entity: str) -> Column:
    """Extract the label of an entity such as ``ses`` or ``run`` from a file name, or null if it is absent."""
    return F.regexp_substr(name, F.lit(f"(?<=_{entity}-){LABEL_PATTERN}"))


def rule_name(path: Column, rules: Mapping[str, str] = LAYOUT_RULES) -> Column:
    """Return the name of the first layout rule that fully matches the path, or null if none does."""
    return case_when(
        *((matches(path, pattern), name) for name, pattern in rules.items())
    )


def has_consistent_labels(path: Column) -> Column:
    """Check that a file name's subject and session labels match its directories. True for non-subject paths."""
    return ~path.startswith("/sub-") | matches(path, _MATCHING_LABELS_PATTERN)


def is_valid_path(path: Column, rules: Mapping[str, str] = LAYOUT_RULES) -> Column:
    """Check whether the path matches a layout rule and has consistent labels."""
    return rule_name(path, rules).isNotNull() & has_consistent_labels(path)


def is_recording_path(path: Column) -> Column:
    """Check whether the path is valid for a recording file."""
    return matches(path, LAYOUT_RULES["recording"]) & has_consistent_labels(path)


def has_signal_extension(path: Column) -> Column:
    """Check whether the path has the extension of an EEG signal file."""
    return F.substring_index(path, ".", -1).isin(*SIGNAL_EXTENSIONS)


def build_sidecar_path(participant_id: Column, task: Column) -> Column:
    """Build the sidecar path for a participant and task with no session or run."""
    return F.concat(
        F.lit("/"),
        participant_id,
        F.lit("/eeg/"),
        participant_id,
        F.lit("_task-"),
        task,
        F.lit("_eeg.json"),
    )


def parse_sidecar_path(path: Column) -> tuple[Column, Column]:
    """Extract the participant ID and task from a ``build_sidecar_path`` path. Both are null for other formats."""
    is_simple = path.rlike(_SIMPLE_SIDECAR_PATTERN)
    participant_id, task = (
        F.when(is_simple, F.regexp_extract(path, _SIMPLE_SIDECAR_PATTERN, group))
        for group in (1, 2)
    )
    return participant_id, task


def get_recording_sidecar_path(path: Column) -> Column:
    """Return the sidecar path for a recording file."""
    return F.concat(stem(path), F.lit("_eeg.json"))
