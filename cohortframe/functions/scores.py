"""Questionnaire scoring expressions over an array of one instrument's answers in item order.

The sums for the full battery have about 300 terms. They are built as SQL strings, which Spark parses in one call,
because building each term as a Column takes longer than scoring a small table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortframe.functions.expressions import case_when
from cohortframe.model.instruments import (
    ANY_ORDER,
    MissingItemRule,
    Instrument,
    ScoringKey,
)

HANDEDNESS_CUTOFF = 40


def reverse_code(answer_expr: str, low: int, high: int) -> str:
    """Reverse-code an answer so that the lowest value on the scale becomes the highest."""
    return f"({low + high} - {answer_expr})"


def impute_midpoint(expr: str, low: int, high: int) -> str:
    """Impute a missing value with the scale midpoint."""
    return f"coalesce({expr}, {(low + high) / 2}D)"


def impute_missing(expr: str, instrument: Instrument) -> str:
    """Impute a missing item score according to the instrument's missing-item rule."""
    if instrument.gap_rule is MissingItemRule.MIDPOINT:
        return impute_midpoint(expr, instrument.low, instrument.high)
    return (
        f"coalesce({expr}, 0D)" if instrument.gap_rule is MissingItemRule.ZERO else expr
    )


def apply_scoring_key(
    answers_column: str, instrument: Instrument, key: ScoringKey, score_name: str
) -> list[str]:
    """Return a SQL expression for each item in a score, reverse-coding items as the key requires."""

    def build_item_expr(item_number: int) -> str:
        answer = f"get({answers_column}, {item_number - 1})"
        return (
            reverse_code(answer, instrument.low, instrument.high)
            if item_number in key.reversed_items
            else answer
        )

    return [build_item_expr(item_number) for item_number in key.scores[score_name]]


def row_sum(exprs: Iterable[str]) -> str:
    """Build a row-wise sum of SQL expressions. The sum is null if any term is null."""
    return f"({' + '.join(exprs)})"


def score_sum(
    instrument: Instrument, score_name: str, order: Column, skipna: bool
) -> Column:
    """Sum a parsed response's items, or null if ``order`` is unsupported. ``skipna`` imputes missing items first."""

    def sum_items(key: ScoringKey) -> Column:
        item_exprs = apply_scoring_key(
            instrument.answers_column, instrument, key, score_name
        )
        return F.expr(
            row_sum(
                impute_missing(expr, instrument) if skipna else expr
                for expr in item_exprs
            )
        )

    return case_when(
        *((order == name, sum_items(key)) for name, key in instrument.keys.items())
    )


def laterality_quotient(left: Column, right: Column) -> Column:
    """Compute the laterality quotient, from -100 (left only) to 100 (right only). Null if neither hand is selected."""
    return F.try_divide(right - left, right + left) * 100.0


def handedness(quotient: Column) -> Column:
    """Classify a laterality quotient as right-handed (r), left-handed (l) or ambidextrous (a)."""
    return case_when(
        (quotient >= HANDEDNESS_CUTOFF, "r"),
        (quotient <= -HANDEDNESS_CUTOFF, "l"),
        (quotient.isNotNull(), "a"),
    )


def item_order(instrument: Instrument) -> Column:
    """Return the item order of a response. The row must already include its lab's declarations."""
    return (
        F.col(instrument.order_column) if instrument.order_column else F.lit(ANY_ORDER)
    )


def has_supported_order(instrument: Instrument) -> Column:
    """Check whether a scoring key exists for the response's item order. Never null."""
    return F.coalesce(item_order(instrument).isin(*instrument.keys), F.lit(False))


def has_out_of_range(instrument: Instrument) -> Column:
    """Check whether any answer, scored or not, is outside the instrument's range. Never null."""
    answers = instrument.answers_column
    is_out_of_range = (F.array_min(answers) < instrument.low) | (
        F.array_max(answers) > instrument.high
    )
    return F.coalesce(is_out_of_range, F.lit(False))


def count_missing_answers(instrument: Instrument) -> Column:
    """Count the instrument's unanswered items in a response."""
    indices = range(len(instrument.items))
    return F.expr(
        row_sum(
            f"int(isnull(get({instrument.answers_column}, {index})))"
            for index in indices
        )
    )
