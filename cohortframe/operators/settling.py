"""Resolve study tables with duplicate, conflicting and invalid values into one typed row per participant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.cells import (
    is_missing,
    is_safe_integer,
    null_if_missing,
    parse_number,
)
from cohortframe.functions.expressions import with_optimizer_barrier, constant
from cohortframe.model.dictionary import ID_COLUMN, Field
from cohortframe.operators.study import Study

_MAX_BYTE_VALUE = 0xFF
_LANE_BITS = 16
_LANES_PER_WORD = 64 // _LANE_BITS


def validate_cells(study: Study) -> DataFrame:
    """Return ``Study.cells`` with each cell's parsed ``number``, its ``value`` and an ``is_valid`` flag.

    ``value`` is the number for a valid numeric cell, the 1-based code index for a valid code, and null for free text.
    """
    cell = F.col("cell")
    field = F.col("field")
    number = F.col("number")
    is_valid_number = number.between(field["low"], field["high"]) & (
        ~field["is_integer"] | is_safe_integer(number)
    )
    code_index = F.when(
        F.array_contains(field["codes"], cell), F.array_position(field["codes"], cell)
    )
    is_text = field["low"].isNull() & field["codes"].isNull()
    return (
        study.cells()
        .withColumn(
            "number",
            with_optimizer_barrier(
                F.when(field["low"].isNotNull(), parse_number(cell))
            ),
        )
        .withColumn("value", F.when(is_valid_number, number).otherwise(code_index))
        .withColumn(
            "is_valid", F.col("value").isNotNull() | (is_text & ~is_missing(cell))
        )
    )


def resolve_values(study: Study) -> DataFrame:
    """Return one row per participant ID with each column's unique valid value, or null if there are none or several.

    Values are not collected into sets, so the aggregation state per ID does not grow with its row count.
    """
    fields = [field for table in study.tables for field in table.fields]
    byte_field_nos = [
        field_no for field_no, field in enumerate(fields) if _fits_in_byte(field)
    ]

    def resolve_field(field_no: int, field: Field) -> Column:
        if field_no in byte_field_nos:
            unique_value = _unique_byte_agg(field_no, byte_field_nos)
        else:
            unique_value = _unique_value_agg(
                field_no, "value" if field.bounds else "text"
            )
        if field.codes:
            unique_value = F.element_at(
                constant(list(field.codes), "array<string>"), unique_value.cast("int")
            )
        return (
            unique_value.cast("bigint") if field.is_integer else unique_value
        ).alias(field.name)

    text = F.when(F.col("value").isNull(), null_if_missing(F.col("cell"))).alias("text")
    cells = (
        validate_cells(study)
        .select(ID_COLUMN, F.col("field.number").alias("field_no"), "value", text)
        .dropna(subset=ID_COLUMN)
    )
    return cells.groupBy(ID_COLUMN).agg(
        *(resolve_field(field_no, field) for field_no, field in enumerate(fields))
    )


def _fits_in_byte(field: Field) -> bool:
    return bool(field.codes) or (
        field.is_integer and field.bounds[0] >= 0 and field.bounds[1] <= _MAX_BYTE_VALUE
    )


def _unique_value_agg(field_no: int, column: str) -> Column:
    """Build an aggregate that returns a field's value if its min equals its max, and null otherwise."""
    field_value = f"if(field_no = {field_no}, {column}, NULL)"
    return F.expr(
        f"if(min({field_value}) = max({field_value}), min({field_value}), NULL)"
    )


def _unique_byte_agg(field_no: int, byte_field_nos: Sequence[int]) -> Column:
    """Build a bit-packed equivalent of ``_unique_value_agg`` for fields that fit in a byte.

    It uses an eighth of the space, which keeps the aggregation of millions of IDs per task in memory.

    Four fields share a 64-bit word. Each field's lane ORs its values into one byte and their complements into the
    other. The two bytes remain complements if and only if there was at least one value and all values were equal.
    """
    lane = byte_field_nos.index(field_no) % _LANES_PER_WORD
    word_fields = ", ".join(
        map(
            str,
            byte_field_nos[byte_field_nos.index(field_no) - lane :][:_LANES_PER_WORD],
        )
    )
    shift = f"int(array_position(array({word_fields}), field_no) - 1) * {_LANE_BITS}"
    packed_bits = f"shiftleft(shiftleft(bigint(value), 8) | ({_MAX_BYTE_VALUE} - bigint(value)), {shift})"
    word = f"bit_or(if(field_no IN ({word_fields}), {packed_bits}, NULL))"
    values, complements = (
        f"(shiftright({word}, {lane * _LANE_BITS + offset}) & {_MAX_BYTE_VALUE})"
        for offset in (8, 0)
    )
    return F.expr(f"if({values} + {complements} = {_MAX_BYTE_VALUE}, {values}, NULL)")


def resolve_participants(roster: Study, phenotypes: Study) -> DataFrame:
    """Return the roster's participants with their resolved values from the roster and the phenotype tables.

    Text columns force a sort-based aggregation, so the much larger phenotype tables are aggregated separately. Both
    results are partitioned by ID, so the sort-merge join needs no additional shuffle.
    """
    return resolve_values(roster).join(
        resolve_values(phenotypes).hint("merge"), ID_COLUMN, "left"
    )


def unpivot_scores(
    wide: DataFrame, id_columns: Sequence[str | Column], scores: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null score, with the ``id_columns``, ``score_name`` and ``score``."""
    return wide.unpivot(list(id_columns), list(scores), "score_name", "score").where(
        F.col("score").isNotNull()
    )
