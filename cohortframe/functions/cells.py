"""Parse string cells as missing values, doubles or integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortframe.functions.expressions import constant, let, matches

# Strings that spreadsheets and statistics packages use to represent a missing value.
NULL_MARKERS = (
    "",
    "n/a",
    "N/A",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

NUMBER_PATTERN = (
    "(?i) *+[+-]?(([0-9]++[.]?[0-9]*+|[.][0-9]++)(e[+-]?[0-9]++)?|inf|infinity) *+"
)

# A double has 15 decimal digits of precision, so a fractional part may be lost at or above this magnitude.
MAX_SAFE_INTEGER = 1e15

_SINGLE_DIGIT_LOOKUP = {
    f"{digit}{suffix}": int(digit) for suffix in ("", ".0") for digit in "1234056789"
}


def is_missing(cell: Column) -> Column:
    """Check whether the cell is null or a null marker."""
    return null_if_missing(cell).isNull()


def null_if_missing(cell: Column) -> Column:
    """Replace null markers with null and leave other values unchanged."""
    return F.when(
        ~F.array_contains(constant(NULL_MARKERS, "array<string>"), cell), cell
    )


def parse_number(cell: Column) -> Column:
    """Parse the cell as a double, or null if non-numeric. A plain cast would accept ``3d``, ``0x1p1`` and ``NaN``."""
    return F.when(matches(cell, NUMBER_PATTERN), cell.try_cast("double"))


def coerce_numeric(cell: Column) -> Column:
    """Parse an answer like ``parse_number``. Nearly all are single digits, so a lookup fast path halves the cost."""
    single_digit = F.try_element_at(
        constant(_SINGLE_DIGIT_LOOKUP, "map<string,double>"), cell
    )
    return F.coalesce(single_digit, parse_number(cell))


def is_safe_integer(number: Column) -> Column:
    """Check whether a double can be converted to an integer without loss."""
    return (F.abs(number) < MAX_SAFE_INTEGER) & (number == F.rint(number))


def to_integer(number: Column) -> Column:
    """Cast a double to bigint if it is a safe integer. Other values become null and are never rounded."""
    return F.when(is_safe_integer(number), number.try_cast("bigint"))


def whole_number(cell: Column) -> Column:
    """Parse the cell as a bigint, or return null if it is not an integer."""
    is_digits_only = cell.rlike(r"\A[0-9]{1,15}\z")
    return F.when(is_digits_only, cell.try_cast("bigint")).otherwise(
        let(parse_number(cell), to_integer)
    )


def is_not_whole(cell: Column) -> Column:
    """Check whether the cell is invalid for an integer column: neither missing nor an integer."""
    return whole_number(cell).isNull() & ~is_missing(cell)
