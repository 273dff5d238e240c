"""Add, drop and reconcile participants. Each change takes a table of ids and updates all study tables in one plan."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.cells import null_if_missing
from cohortframe.functions.expressions import named
from cohortframe.functions.paths import extract_lab_code
from cohortframe.model.dictionary import FIELDS, ID_COLUMN, ROSTER
from cohortframe.operators.study import Study
from cohortframe.scaling.joins import lookup_join, bloom_filter_join, stored_lookup_join
from cohortframe.scaling.scratch import materialize

ADD = "add"
DROP = "drop"
DEFAULT_SPECIES = "homo sapiens"


def named_cells(values: Mapping[str, Column]) -> Column:
    """Build the ``cells`` array of (name, text) structs used in add requests, mapping headers to column names."""
    column_names = {field.header: field.name for field in FIELDS.values()}
    entries = (
        F.struct(
            F.lit(column_names.get(name, name)).alias("name"),
            value.cast("string").alias("text"),
        )
        for name, value in values.items()
    )
    return (
        F.array(*entries).cast("array<struct<name:string,text:string>>").alias("cells")
    )


def to_additions(df: DataFrame) -> DataFrame:
    """Turn a DataFrame with ``participant_id`` and one column per value into input for ``add_participants``."""
    return df.select(
        ID_COLUMN,
        named_cells({name: named(name) for name in df.columns if name != ID_COLUMN}),
    )


def filter_requests(changes: DataFrame, *change_types: str) -> DataFrame:
    """Return the requests of the given types, with missing ids as null. Resent requests are not deduplicated."""
    return changes.where(F.col("change_type").isin(*change_types)).withColumn(
        ID_COLUMN, null_if_missing(F.col(ID_COLUMN))
    )


def get_add_requests(changes: DataFrame) -> DataFrame:
    """Return the add requests, deduplicated by ``change_id``."""
    return filter_requests(changes, ADD).dropDuplicates(["change_id"])


def unknown_requests(changes: DataFrame) -> DataFrame:
    """Return the distinct requests that are neither an add nor a drop. These are never applied."""
    return changes.where(~F.col("change_type").isin(ADD, DROP)).dropDuplicates(
        ["change_id"]
    )


def request_order() -> Column:
    """Return the sort key for applying requests: request time, then change id."""
    return F.struct("requested_at", "change_id")


def membership(partial_states: DataFrame) -> DataFrame:
    """Aggregate a stream's partial states into each participant's roster row count and latest request."""
    n_rows = F.sum("n_roster_rows")
    last_change_id = F.max("last_request")["change_id"].alias("last_change_id")
    return partial_states.groupBy(ID_COLUMN).agg(
        (n_rows > 0).alias("is_listed"), n_rows.alias("n_roster_rows"), last_change_id
    )


def get_roster_ids(study: Study) -> DataFrame:
    """Return the distinct participant ids on the roster."""
    return study.only(ROSTER.name).rows.select(ID_COLUMN).dropna().distinct()


def build_new_rows(study: Study, additions: DataFrame) -> DataFrame:
    """Build the rows that ``add_participants`` appends."""

    def get_cell_text(field: Column) -> Column:
        entries = F.filter("cells", lambda entry: entry["name"] == field["name"])
        return F.try_element_at(entries, F.lit(-1))["text"]

    additions_per_table = additions.withColumn(
        "table_name", F.explode(F.lit([table.name for table in study.tables]))
    )
    cells = F.transform(study.row_fields(), get_cell_text)
    return additions_per_table.select(
        "table_name",
        null_if_missing(F.col(ID_COLUMN)).alias(ID_COLUMN),
        cells.alias("cells"),
    )


def add_participants(study: Study, additions: DataFrame) -> Study:
    """Append a row to every table for each (``participant_id``, ``cells``), even if the id is already there.

    A value goes to whichever table has its column, the last one if a name is repeated. Unknown names are ignored.
    """
    return study.with_rows(study.rows.unionByName(build_new_rows(study, additions)))


def drop_participants(study: Study, ids: DataFrame) -> Study:
    """Remove all rows of the given participants from every table. Rows with a null id are kept."""
    dropped_ids = materialize(
        ids.select(ID_COLUMN, F.lit(True).alias("_is_dropped")).distinct()
    )
    return study.with_rows(
        bloom_filter_join(study.rows, dropped_ids, [ID_COLUMN])
        .where("_is_dropped IS NULL")
        .drop("_is_dropped")
    )


def get_effective_additions(changes: DataFrame) -> DataFrame:
    """Return the distinct add requests that are not superseded by a later drop."""
    last_drops = (
        filter_requests(changes, DROP)
        .groupBy(ID_COLUMN)
        .agg(F.max(request_order()).alias("last_drop"))
    )
    additions = lookup_join(get_add_requests(changes), last_drops, [ID_COLUMN])
    return additions.where(
        F.col("last_drop").isNull() | (request_order() > F.col("last_drop"))
    ).drop("last_drop")


def replay_changes(study: Study, changes: DataFrame) -> Study:
    """Apply a change log of adds and drops, with the same result as applying them one by one in request order.

    Sequential execution is not needed: any drop removes an id's original rows, and only the adds after its last drop
    are kept.
    """
    return add_participants(
        drop_participants(study, filter_requests(changes, DROP)),
        get_effective_additions(changes),
    )


def find_withdrawn_participants(changes: DataFrame) -> DataFrame:
    """Find the participants whose latest request is a drop, with its timestamp as ``dropped_at``."""
    valid_requests = filter_requests(changes, ADD, DROP).where(
        F.col(ID_COLUMN).isNotNull()
    )
    latest_requests = valid_requests.groupBy(ID_COLUMN).agg(
        F.max(F.struct("requested_at", "change_id", "change_type")).alias("last")
    )
    return latest_requests.where(F.col("last.change_type") == DROP).select(
        ID_COLUMN, F.col("last.requested_at").alias("dropped_at")
    )


def find_roster_mismatches(roster_ids: DataFrame, subjects: DataFrame) -> DataFrame:
    """Find the ids present in only one of the two tables, with the ``change_type`` that would resolve each mismatch.

    A single aggregation replaces two anti joins, and its partial aggregation deduplicates ids before the shuffle.
    """
    tagged_ids = (
        roster_ids.select(ID_COLUMN, F.lit(True).alias("on_roster"))
        .union(subjects.select(ID_COLUMN, F.lit(False)))
        .dropna()
    )
    change_type = F.when(F.bool_and("on_roster"), DROP).when(
        ~F.bool_or("on_roster"), ADD
    )
    return tagged_ids.groupBy(ID_COLUMN).agg(change_type.alias("change_type")).dropna()


def filter_missing_recordings(mismatches: DataFrame) -> DataFrame:
    """Filter the output of ``find_roster_mismatches`` to roster participants who have no subject folder."""
    return mismatches.where(F.col("change_type") == DROP).drop("change_type")


def filter_unlisted_subjects(mismatches: DataFrame) -> DataFrame:
    """Filter the output of ``find_roster_mismatches`` to subjects that have no roster row."""
    return mismatches.where(F.col("change_type") == ADD).drop("change_type")


def derive_subject_fields(subject: Column) -> dict[str, Column]:
    """Return the roster values that can be derived from the subject folder name alone."""
    return {"species": F.lit(DEFAULT_SPECIES), "lab": extract_lab_code(subject)}


class Reconciliation(NamedTuple):
    """A reconciled ``study``, the roster ``mismatches`` that were resolved, and the ``new_rows`` that were added."""

    study: Study
    mismatches: DataFrame
    new_rows: DataFrame


def reconcile(
    study: Study, subjects: DataFrame, constants: Mapping[str, str] | None = None
) -> tuple[Study, DataFrame]:
    """Return the reconciled study from ``plan_reconciliation``, along with the dropped and added ids."""
    plan = plan_reconciliation(study, subjects, constants)
    return plan.study, plan.mismatches


def plan_reconciliation(
    study: Study, subjects: DataFrame, constants: Mapping[str, str] | None
) -> Reconciliation:
    """Reconcile the roster so that it lists exactly the given ``subjects``.

    Roster ids with no matching subject are removed from all tables. An unlisted subject gets a row in each table that
    lacks one, populated from ``derive_subject_fields`` and ``constants``, with ``constants`` taking precedence.
    """
    mismatches = materialize(
        find_roster_mismatches(study.only(ROSTER.name).rows, subjects)
    )
    flagged_rows = bloom_filter_join(study.rows, mismatches, [ID_COLUMN])
    change_type = F.col("change_type")
    retained_rows = flagged_rows.where(~change_type.eqNullSafe(DROP)).drop(
        "change_type"
    )
    unlisted_subjects = filter_unlisted_subjects(mismatches)
    values = derive_subject_fields(F.col(ID_COLUMN)) | {
        name: F.lit(text) for name, text in (constants or {}).items()
    }
    existing_keys = (
        flagged_rows.where(change_type == ADD)
        .select("table_name", ID_COLUMN)
        .distinct()
    )
    new_rows = build_new_rows(
        study, unlisted_subjects.select(ID_COLUMN, named_cells(values))
    ).join(existing_keys, ["table_name", ID_COLUMN], "left_anti")
    return Reconciliation(
        study.with_rows(retained_rows.unionByName(new_rows)), mismatches, new_rows
    )


def merge_roster(roster: Study, incoming: DataFrame) -> Study:
    """Upsert incoming roster rows: the latest row for each id replaces all of its existing rows.

    ``incoming`` has ``participant_id``, ``cells``, ``received_at``, ``file_id`` and ``row_no``. The resulting rows
    also have an ``outcome`` (kept, replaced or inserted) and, if upserted, the source ``file_id``.
    """
    latest = F.max(F.struct("received_at", "file_id", "row_no", "cells")).alias(
        "newest"
    )
    latest_rows = (
        incoming.where(F.col(ID_COLUMN).isNotNull()).groupBy(ID_COLUMN).agg(latest)
    )
    latest_rows = materialize(
        latest_rows.select(ID_COLUMN, "newest.cells", "newest.file_id")
    )
    unchanged_rows = stored_lookup_join(
        roster.rows, latest_rows.select(ID_COLUMN), [ID_COLUMN], "left_anti"
    ).withColumn("outcome", F.lit("kept"))
    upserted_rows = latest_rows.join(
        get_roster_ids(roster).withColumn("outcome", F.lit("replaced")),
        ID_COLUMN,
        "left",
    )
    upserted_rows = upserted_rows.fillna({"outcome": "inserted"}).withColumn(
        "table_name", F.lit(ROSTER.name)
    )
    return roster.with_rows(
        unchanged_rows.unionByName(upserted_rows, allowMissingColumns=True)
    )
