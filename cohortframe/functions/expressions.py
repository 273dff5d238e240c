"""Helpers for composing column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: object, data_type: str) -> Column:
    """Build a typed nested literal. Spark constant-folds it once, whereas ``lit`` builds it element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches the regex. A dot also matches line breaks."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def case_when(*cases: tuple[Column, object], otherwise: object = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    result = F.when(*cases[0])
    for case in cases[1:]:
        result = result.when(*case)
    return result if otherwise is None else result.otherwise(otherwise)


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping the dots and backticks that file headers may contain."""
    return F.col(_quote_identifier(name))


def to_string_array(names: Iterable[str]) -> Column:
    """Cast the named columns to strings and combine them into one array."""
    cast_exprs = ", ".join(f"string({_quote_identifier(name)})" for name in names)
    return F.expr(f"cast(array({cast_exprs}) AS array<string>)")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer cannot inline it into downstream filters and lambdas.

    Predicate pushdown through a projection duplicates the projected expression for every reference in the filter,
    which multiplies the job's cost for a parsing expression. A single-row generator prevents this without a shuffle.
    """
    return F.explode(F.array(value))


def without_whole_stage_codegen(value: Column) -> Column:
    """Return ``value`` unchanged, but exclude its projection from whole-stage code generation.

    Whole-stage codegen fuses hundreds of terms into one method that is too large for the JVM to JIT-compile and runs
    several times slower. A standalone projection is split into methods. Any higher-order function has this effect.
    """
    return let(value, lambda x: x)
