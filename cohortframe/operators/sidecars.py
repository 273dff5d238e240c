"""Conform JSON sidecars to the template.

Each key takes the first available value in order of precedence: an override, the key's old name (alias), the sidecar
itself, then the template default. A JSON null counts as a value. Each origin is stored as a map of tagged strings
(see ``functions.json_values``), and keys are only looked up where a result needs them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions import json_values
from cohortframe.functions.expressions import (
    with_optimizer_barrier,
    constant,
    case_when,
)
from cohortframe.functions.paths import (
    extract_entity_label,
    file_name,
    parse_sidecar_path,
    build_sidecar_path,
)
from cohortframe.model.dictionary import ID_COLUMN
from cohortframe.model.template import REQUIRED, Template
from cohortframe.scaling.sizes import spread

ACCEPTED = "accepted"
REJECTED = "rejected"
MALFORMED = "malformed"

# Value origins in order of precedence, with the name of the map column that stores each.
_LAYER_COLUMNS = {"override": "overrides", "alias": "aliased", "sidecar": "members"}
_MEMBERS_TYPE = "map<string,string>"


def filter_by_task(sidecars: DataFrame, task: str | None) -> DataFrame:
    """Filter sidecars by the task label in their file name, in any session or run. Return all if ``task`` is None."""
    return (
        sidecars
        if task is None
        else sidecars.where(
            extract_entity_label(file_name(F.col("path")), "task") == task
        )
    )


def parse_sidecars(sidecars: DataFrame) -> DataFrame:
    """Add ``members``, the top-level keys and values of each ``doc``; null if it is not exactly one JSON object."""
    return json_values.with_parser(sidecars, "doc", _add_members)


def _add_members(sidecars: DataFrame, parser: json_values.Parser) -> DataFrame:
    return spread(sidecars, busy_share=0.75).withColumn(
        "members", with_optimizer_barrier(parser(F.col("doc")))
    )


def describe_sidecars(sidecars: DataFrame) -> DataFrame:
    """Return each sidecar's participant, task, parse ``status`` (ok, empty, not_json, not_object) and key count."""
    return json_values.with_parser(sidecars, "doc", _describe)


def _describe(sidecars: DataFrame, parser: json_values.Parser) -> DataFrame:
    doc, members = F.col("doc"), F.col("members")
    participant_id, task = parse_sidecar_path(F.col("path"))
    status = case_when(
        (members.isNotNull(), "ok"),
        (doc.isNull() | (doc == ""), "empty"),
        (json_values.parse_value(doc, parser).isNull(), "not_json"),
        otherwise="not_object",
    )
    return _add_members(sidecars, parser).select(
        "path",
        participant_id.alias(ID_COLUMN),
        task.alias("task"),
        status.alias("status"),
        F.array_size(F.map_keys(members)).alias("n_keys"),
        F.when(members.isNull(), doc).alias("unread_doc"),
    )


def parse_overrides(overrides: DataFrame) -> DataFrame:
    """Return each override with its target sidecar ``path`` and parsed ``value``, null if the JSON is unusable."""

    def parse(df: DataFrame, parser: json_values.Parser) -> DataFrame:
        return spread(df).select(
            "override_id",
            build_sidecar_path(F.col(ID_COLUMN), F.col("task")).alias("path"),
            "key_name",
            "issued_at",
            with_optimizer_barrier(
                json_values.parse_value(F.col("value_json"), parser)
            ).alias("value"),
        )

    return json_values.with_parser(overrides, "value_json", parse)


def filter_usable_overrides(parsed: DataFrame, template: Template) -> DataFrame:
    """Keep parsed overrides that have a value and a template key. The highest ``rank`` per key takes effect."""
    usable = parsed.where(
        F.col("value").isNotNull() & F.col("key_name").isin(template.keys)
    )
    return usable.select(
        "path", "key_name", F.struct("issued_at", "override_id", "value").alias("rank")
    )


def get_latest_overrides(parsed: DataFrame, template: Template) -> DataFrame:
    """Return the ``override_id`` and ``value`` of the latest usable override per ``path`` and template key."""
    latest = (
        filter_usable_overrides(parsed, template)
        .groupBy("path", "key_name")
        .agg(F.max("rank").alias("winner"))
    )
    return latest.select("path", "key_name", "winner.override_id", "winner.value")


def apply_overrides(
    parsed: DataFrame,
    overrides: DataFrame | None,
    template: Template,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Add the ``overrides`` map with each sidecar's latest overrides, falling back to ``constants`` for other keys.

    Overrides are aggregated to one row per sidecar before the join, so their number cannot cause join skew.
    """
    if overrides is None:
        with_overrides = parsed.withColumn("overrides", constant({}, _MEMBERS_TYPE))
    else:
        override_map = F.map_from_entries(
            F.collect_list(
                F.struct(json_values.tagged_column(F.col("key_name")), "value")
            )
        )
        latest = get_latest_overrides(parse_overrides(overrides), template)
        with_overrides = parsed.join(
            latest.groupBy("path").agg(override_map.alias("overrides")), "path", "left"
        )
    if not constants:
        return with_overrides
    sidecar_overrides = F.coalesce("overrides", constant({}, _MEMBERS_TYPE))
    global_overrides = constant(
        json_values.tagged_members(json.dumps(constants, allow_nan=False)),
        _MEMBERS_TYPE,
    )
    return with_overrides.withColumn(
        "overrides",
        F.map_zip_with(
            sidecar_overrides,
            global_overrides,
            lambda _, value, fallback: F.coalesce(value, fallback),
        ),
    )


def alias_keys(parsed: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Add the ``aliased`` map from each key of ``aliases`` to the sidecar's value under that key's old name."""
    values = F.array(
        *(
            F.col("members")[json_values.tagged_string(old_key)]
            for old_key in aliases.values()
        )
    )
    aliased = F.map_from_arrays(tagged_keys(aliases), values.cast("array<string>"))
    return parsed.withColumn(
        "aliased", F.map_filter(aliased, lambda _, value: value.isNotNull())
    )


def tagged_keys(keys: Iterable[str]) -> Column:
    """Return an array literal of the keys in the tagged encoding used by the map columns."""
    return constant([json_values.tagged_string(key) for key in keys], "array<string>")


def resolve_value(key: Column, template: Template) -> Column:
    """Return a conformed sidecar's highest-precedence value for a tagged template key."""
    defaults = dict(
        map(json_values.tagged_string, entry) for entry in template.defaults.items()
    )
    return F.coalesce(
        *(F.col(layer)[key] for layer in _LAYER_COLUMNS.values()),
        constant(defaults, _MEMBERS_TYPE)[key],
    )


def apply_template(with_overrides: DataFrame, template: Template) -> DataFrame:
    """Validate sidecars that have ``members`` and ``overrides``, adding the ``outcome`` and unset ``required`` keys.

    Only keys that default to REQUIRED need checking, unless the sidecar or an override contains that placeholder.
    """
    placeholder = json_values.tagged_string(REQUIRED)
    has_placeholder = F.array_contains(
        F.map_values("members"), placeholder
    ) | F.array_contains(F.map_values("overrides"), placeholder)
    required_by_default = [
        key for key, default in template.defaults.items() if default == REQUIRED
    ]
    candidate_keys = F.when(
        has_placeholder, tagged_keys(sorted(template.keys))
    ).otherwise(tagged_keys(sorted(required_by_default)))
    missing_keys = F.filter(
        "suspects", lambda key: resolve_value(key, template) == placeholder
    )
    outcome = case_when(
        (F.col("members").isNull(), MALFORMED),
        (F.size("required") > 0, REJECTED),
        otherwise=ACCEPTED,
    )
    return (
        alias_keys(
            with_overrides,
            {
                key: old_key
                for key, old_key in template.aliases.items()
                if key in template.defaults
            },
        )
        .withColumn(
            "suspects",
            with_optimizer_barrier(
                F.when(F.col("members").isNotNull(), candidate_keys)
            ),
        )
        .withColumn("required", missing_keys)
        .withColumn("outcome", outcome)
        .drop("suspects")
    )


def harmonize_sidecars(
    sidecars: DataFrame,
    template: Template,
    overrides: DataFrame | None = None,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Parse sidecars, apply overrides and validate, returning the *conformed* sidecars used by the functions below."""
    return apply_template(
        apply_overrides(parse_sidecars(sidecars), overrides, template, constants),
        template,
    )


def accepted(conformed: DataFrame) -> DataFrame:
    """Return the conformed sidecars that are well-formed and have all required values."""
    return conformed.where(F.col("outcome") == ACCEPTED)


def format_keys(keys: Column | str) -> Column:
    """Format tagged keys as a comma-separated string."""
    return F.array_join(F.transform(keys, json_values.string_value), ",")


def filter_unaccepted(conformed: DataFrame) -> DataFrame:
    """Return the malformed and rejected sidecars, listing the missing required keys of the rejected ones."""
    unaccepted = conformed.where(F.col("outcome") != ACCEPTED)
    return unaccepted.select(
        "path", "lab", "outcome", format_keys("required").alias("required_keys")
    )


def value_origin(key: Column) -> Column:
    """Return the origin of a conformed sidecar's value for a tagged template key."""
    return case_when(
        *(
            (F.col(layer)[key].isNotNull(), origin)
            for origin, layer in _LAYER_COLUMNS.items()
        ),
        otherwise="default",
    )


def count_overridden(template: Template) -> Column:
    """Count a conformed sidecar's values that come from overrides; null if it is malformed."""
    overridden = F.array_intersect(tagged_keys(template.keys), _layer_keys("overrides"))
    return F.when(F.col("members").isNotNull(), F.size(overridden))


def count_defaulted(template: Template) -> Column:
    """Count a conformed sidecar's values that come from template defaults; null if it is malformed."""
    return F.array_size(
        F.array_except(
            tagged_keys(template.keys), F.concat(F.map_keys("members"), replaced_keys())
        )
    )


def replaced_keys() -> Column:
    """Return the tagged keys for which an override or an alias takes precedence over the sidecar's own value."""
    return F.array_union(_layer_keys("overrides"), _layer_keys("aliased"))


def _layer_keys(layer: str) -> Column:
    return F.coalesce(F.map_keys(layer), tagged_keys([]))


def explode_typed_entries(conformed: DataFrame, template: Template) -> DataFrame:
    """Explode to one row per sidecar and template key, with the value's origin, JSON type and typed columns."""
    key = F.col("key")
    value = F.col("value")
    json_type = F.col("json_type")
    entries = conformed.withColumn(
        "key", F.explode(tagged_keys(template.keys))
    ).withColumns({"origin": value_origin(key), "value": resolve_value(key, template)})
    return entries.withColumn("json_type", json_values.json_type(value)).select(
        "path",
        json_values.string_value(key).alias("key_name"),
        "origin",
        json_type,
        F.when(json_type == "boolean", value)
        .otherwise(json_values.string_value(value))
        .alias("text_value"),
        json_values.number_value(value).alias("number_value"),
        json_values.json_text(value).alias("value_json"),
    )


def conformed_members(template: Template, colon: str = ":") -> Column:
    """Serialize a conformed sidecar's members as an array of JSON key-value strings, in template order."""
    key_prefixes = constant(
        [json.dumps(key) + colon for key in template.keys], "array<string>"
    )
    values = F.transform(
        tagged_keys(template.keys), lambda key: resolve_value(key, template)
    )
    return F.zip_with(
        key_prefixes,
        values,
        lambda prefix, value: F.concat(prefix, json_values.json_text(value)),
    )


def conformed_json(template: Template) -> Column:
    """Serialize a conformed sidecar as a JSON object with keys in template order."""
    return F.concat(
        F.lit("{"), F.array_join(conformed_members(template), ","), F.lit("}")
    )


def check_required(conformed: DataFrame) -> DataFrame:
    """Return one row per value still set to REQUIRED, with the sidecar's lab and the placeholder's origin."""
    key = F.col("key")
    missing = conformed.withColumn("key", F.explode_outer("required")).where(
        key.isNotNull()
    )
    key_name = json_values.string_value(key).alias("key_name")
    return missing.select("path", key_name, "lab", value_origin(key).alias("origin"))


def unknown_keys(template: Template) -> Column:
    """Return the tagged keys in ``members`` that are not in the template.

    This includes old key names, even though their values are carried over to the new names.
    """
    known_keys = [json_values.tagged_string(key) for key in template.keys]
    return F.filter(F.map_keys("members"), lambda key: ~key.isin(known_keys))


def find_ignored_keys(parsed: DataFrame, template: Template) -> DataFrame:
    """Return one row per key dropped when conforming to the template, with the JSON type of its value."""
    key = F.col("key")
    return parsed.withColumn("key", F.explode(unknown_keys(template))).select(
        "path",
        json_values.string_value(key).alias("key_name"),
        json_values.json_type(F.col("members")[key]).alias("json_type"),
    )
