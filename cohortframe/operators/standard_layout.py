"""Validate file names against the full layout standard and report why each invalid path fails."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.expressions import constant, case_when, matches
from cohortframe.model import standard
from cohortframe.model.layout import LABEL_PATTERN, LAYOUT_RULES
from cohortframe.model.standard import NamingRule
from cohortframe.operators.layout import filter_manifest

LEGAL = "legal"

_MISMATCH = "label_mismatch"
_FILENAME_PATTERN = (
    f"((?:{LABEL_PATTERN}-[^_/.]++_)*+)({LABEL_PATTERN})((?:[.]{LABEL_PATTERN})*+)"
)
_PATH_PARTS = (
    "subject",
    "session",
    "datatype",
    "entities",
    "suffix",
    "extension",
    "inside",
)
_FOLDER_LABELS_PATTERN = "^(?:sub-[^_]+_)?(?:ses-[^_]+_)?"


def check_against_standard(
    manifest: DataFrame, rules: Sequence[NamingRule] = standard.NAMING_RULES
) -> DataFrame:
    """Return each checked file with its ``datatype`` and ``suffix``, if present, and a ``verdict``.

    The verdict is ``legal`` or the path's first validation failure.
    """
    is_not_exempt = ~matches(F.col("path"), standard.EXEMPT_PATHS_PATTERN)
    detail_columns = (
        F.when(is_not_exempt & (F.col(name) != ""), F.col(name)).alias(name)
        for name in ("datatype", "suffix")
    )
    return _evaluate_naming_rules(manifest, rules).select(
        "path", *detail_columns, F.col("reason").alias("verdict")
    )


def check_paths(
    manifest: DataFrame, rules: Sequence[NamingRule] = standard.NAMING_RULES
) -> DataFrame:
    """Return each checked file with the result of ``check_against_standard`` as ``reason`` and a coarser ``verdict``.

    The verdict is ``label_mismatch`` if only the subject or session labels are wrong, ``no_rule`` for any other
    failure, or ``legal``. A legal file that matches a naming rule also has its ``folders``, its ``datatype`` if it is
    in a datatype folder, the ``entities`` after subject and session, its ``suffix`` and its ``extension``.
    """
    reason, path = F.col("reason"), F.col("path")
    has_subject = (F.col("subject") != "") & F.col("entities").startswith("sub-")
    is_well_formed = has_subject & (
        F.col("is_suited") | matches(path, LAYOUT_RULES["subject"])
    )
    verdict = case_when(
        (reason == LEGAL, LEGAL),
        ((reason == _MISMATCH) & is_well_formed, _MISMATCH),
        otherwise="no_rule",
    )
    parts = {
        "folders": F.array_remove(F.array("subject", "session", "datatype"), ""),
        "datatype": F.nullif("datatype", F.lit("")),
        "entities": F.col("own"),
        "suffix": F.col("suffix"),
        "extension": F.concat("extension", "inside"),
    }
    detail_columns = (
        F.when((reason == LEGAL) & F.col("is_suited"), part).alias(name)
        for name, part in parts.items()
    )
    return _evaluate_naming_rules(manifest, rules).select(
        path, *detail_columns, verdict.alias("verdict"), reason
    )


def _evaluate_naming_rules(
    manifest: DataFrame, rules: Sequence[NamingRule]
) -> DataFrame:
    path = F.col("path")
    datatype_pattern = "|".join(sorted({re.escape(rule.datatype) for rule in rules}))
    folder_pattern = f"/(?:(sub-{LABEL_PATTERN})/(?:(ses-{LABEL_PATTERN})/)?+(?:({datatype_pattern or '(?!)'})/)?+)?+"
    # Extract all parts in one regex match, joined by slashes. All parts are empty if the path has any other format.
    pattern = rf"(?s)\A(?:{folder_pattern}{_FILENAME_PATTERN}(?:(/).+)?\z|.*)"
    joined_parts = F.regexp_replace(
        path, pattern, "/".join(f"${index + 1}" for index in range(len(_PATH_PARTS)))
    )
    files = filter_manifest(manifest).select(
        path, F.split(joined_parts, "/", len(_PATH_PARTS)).alias("parts")
    )
    return (
        files.select(
            path,
            *(
                F.get("parts", index).alias(name)
                for index, name in enumerate(_PATH_PARTS)
            ),
        )
        .withColumn(
            "own",
            F.regexp_extract_all(
                F.regexp_replace("entities", _FOLDER_LABELS_PATTERN, ""),
                F.lit("([^_]+)_"),
            ),
        )
        .withColumn(
            "keys", F.transform("own", lambda entity: F.substring_index(entity, "-", 1))
        )
        .withColumn("rules", _rules_for_suffix(rules))
        .withColumn(
            "is_suited", F.exists(_filter_matching_rules()[-1], _has_required_entities)
        )
        .withColumn(
            "reason",
            _validation_reason(
                folder_pattern, {key for rule in rules for key in rule.entities}
            ),
        )
    )


def _rules_for_suffix(rules: Sequence[NamingRule]) -> Column:
    """Look up the rules for a file's datatype and suffix. Files above a datatype folder use the empty datatype."""
    rule_lookup: dict[str, dict[str, list]] = {}
    for rule in rules:
        base_constraints = {
            "extensions": rule.extensions,
            "entities": rule.entities,
            "required": rule.required,
        }
        for folder, constraints in {
            rule.datatype: base_constraints,
            "": base_constraints | {"extensions": rule.inherited, "required": []},
        }.items():
            for suffix in rule.suffixes:
                rule_lookup.setdefault(folder, {}).setdefault(suffix, []).append(
                    constraints
                )
    rule_schema = (
        "struct<extensions:array<string>,entities:array<string>,required:array<string>>"
    )
    return constant(rule_lookup, f"map<string,map<string,array<{rule_schema}>>>")[
        F.col("datatype")
    ][F.col("suffix")]


def _is_subset(subset: Column, superset: Column) -> Column:
    return F.size(F.array_except(subset, superset)) == 0


def _has_required_entities(rule: Column) -> Column:
    return _is_subset(rule["required"], F.concat("keys", "own"))


def _filter_matching_rules() -> tuple[Column, Column, Column]:
    """Filter the file's ``rules`` by extension, then allowed entities, then entity order, returning all three arrays."""
    keys = F.col("keys")
    extension_matches = F.filter(
        "rules",
        lambda rule: F.array_contains(
            rule["extensions"], F.concat("extension", "inside")
        ),
    )
    entity_matches = F.filter(
        extension_matches, lambda rule: _is_subset(keys, rule["entities"])
    )
    return (
        extension_matches,
        entity_matches,
        F.filter(
            entity_matches,
            lambda rule: F.array_intersect(rule["entities"], keys) == keys,
        ),
    )


def _validation_reason(folder_pattern: str, known_keys: set[str]) -> Column:
    path = F.col("path")
    entities = F.col("entities")
    keys = F.col("keys")
    folder_labels = F.concat(
        *(F.regexp_replace(name, "(.+)", "$1_") for name in ("subject", "session"))
    )
    labels_match = (
        F.regexp_extract(entities, _FOLDER_LABELS_PATTERN, 0) == folder_labels
    )
    is_unparsed = F.col("suffix") == ""
    is_nested = F.col("inside") != ""
    restricted_pattern = "|".join(
        f"{key}-(?:{labels})" for key, labels in standard.RESTRICTED_LABELS.items()
    )
    valid_labels_pattern = f"(?:(?:{restricted_pattern}|(?!(?:{'|'.join(standard.RESTRICTED_LABELS)})-){LABEL_PATTERN}-{LABEL_PATTERN})_)*+"
    extension_matches, entity_matches, order_matches = _filter_matching_rules()
    return case_when(
        (
            matches(path, standard.EXEMPT_PATHS_PATTERN)
            | (matches(path, LAYOUT_RULES["subject"]) & labels_match),
            LEGAL,
        ),
        (is_unparsed & matches(path, f"{folder_pattern}[^/]+"), "malformed_name"),
        (
            is_unparsed
            | (is_nested & (F.zeroifnull(F.array_size(extension_matches)) == 0)),
            "unknown_folder",
        ),
        (
            ~_is_subset(
                keys, constant(["sub", "ses", *sorted(known_keys)], "array<string>")
            ),
            "unknown_entity",
        ),
        (~matches(entities, valid_labels_pattern), "bad_label"),
        (~labels_match, _MISMATCH),
        (F.col("rules").isNull(), "unknown_suffix"),
        (F.col("is_suited"), LEGAL),
        (F.size(extension_matches) == 0, "wrong_extension"),
        (F.size(entity_matches) == 0, "entity_not_allowed"),
        (F.size(order_matches) == 0, "entities_out_of_order"),
        otherwise="missing_entity",
    )
