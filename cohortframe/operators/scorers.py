"""Score a single table in a single item order, raising on invalid input instead of adding a status column.

Each scorer returns the ``keep`` columns and the instrument's scores as doubles, one row per input row. The range
check runs as a single aggregation, after which the result is a lazy projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.errors import CurationError, OutOfRangeError, UnsupportedOptionError
from cohortframe.model import instruments
from cohortframe.model.instruments import ANY_ORDER, Instrument
from cohortframe.operators.answer_checks import check_ranges
from cohortframe.operators.scoring import score_columns
from cohortframe.operators.sheets import parse_sheets


def score_instrument(
    responses: DataFrame,
    instrument: Instrument,
    order: str = ANY_ORDER,
    skipna: bool = False,
    keep: Sequence[str] = (),
    validate: bool = True,
) -> DataFrame:
    """Score any instrument. Raises ``OutOfRangeError`` if any answer is out of range, unless ``validate`` is false."""
    if order not in instrument.keys:
        raise UnsupportedOptionError(
            f"{instrument.name} has the orders {list(instrument.keys)}, not {order!r}"
        )
    if conflicting_cols := [name for name in keep if name.lower() in instrument.scores]:
        raise CurationError(
            f"the kept columns {conflicting_cols} would clash with the scores of {instrument.name}"
        )
    sheets = parse_sheets(responses, [instrument], keep)
    if validate and (
        violation := check_ranges(responses, [instrument]).where("NOT ok").first()
    ):
        raise OutOfRangeError(
            f"{instrument.name} allows {instrument.low} to {instrument.high}, "
            f"but the answers run from {violation['min_value']} to {violation['max_value']}"
        )
    score_exprs = score_columns(instrument, F.lit(order), skipna)
    return sheets.select(
        *keep, *(score.alias(name) for name, score in score_exprs.items())
    )


def score_kss(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score sleepiness. The score is the single answer, unchanged."""
    return score_instrument(responses, instruments.KSS, keep=keep)


def score_cesd(
    responses: DataFrame, skipna: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Score depressive symptoms. With ``skipna``, a missing answer adds 0."""
    return score_instrument(responses, instruments.CESD, skipna=skipna, keep=keep)


def score_bisbas(
    responses: DataFrame, order: str, skipna: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Score behavioural inhibition and activation in item order ``general`` or ``en-2``.

    With ``skipna``, a missing answer adds 0.
    """
    return score_instrument(responses, instruments.BISBAS, order, skipna, keep)


def score_ehi(
    responses: DataFrame, skipna: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Score handedness and the laterality quotient.

    A blank means that the hand is not used, so missing answers are always skipped.
    """
    if not skipna:
        raise UnsupportedOptionError(
            "ehi cannot tell a gap from an unticked hand, so skipna must be true"
        )
    return score_instrument(responses, instruments.EHI, keep=keep)


def score_bfi(
    responses: DataFrame, order: str, skipna: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Score the five personality domains in item order ``""``, ``ger-1`` or ``en-1``.

    With ``skipna``, a missing answer adds 4.
    """
    return score_instrument(responses, instruments.BFI, order, skipna, keep)


def score_panas(
    responses: DataFrame, order: str, skipna: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Score negative and positive affect in item order ``en-1`` or ``ger-1``.

    With ``skipna``, a missing answer adds 0.
    """
    return score_instrument(responses, instruments.PANAS, order, skipna, keep)


def score_stai_state(
    responses: DataFrame, order: str, skipna: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Score state anxiety in item order ``en-1`` or ``ger-1``. With ``skipna``, a missing answer adds 2.5."""
    return score_instrument(responses, instruments.STAI_STATE, order, skipna, keep)


def score_stai_trait(
    responses: DataFrame, order: str, skipna: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Score trait anxiety in item order ``en-1`` or ``ger-1``. With ``skipna``, a missing answer adds 2.5."""
    return score_instrument(responses, instruments.STAI_TRAIT, order, skipna, keep)
