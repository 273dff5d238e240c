"""Validate and score questionnaire sheets whose item order varies by lab.

Each sheet is first validated and scored independently. A single out-of-range answer then invalidates the instrument
for the sheet's entire batch, because it suggests that the batch was exported on a different scale.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions import scores
from cohortframe.functions.expressions import without_whole_stage_codegen, case_when
from cohortframe.model.instruments import BATTERY, EHI, Instrument
from cohortframe.operators.sheets import (
    explode_by_score,
    parse_distinct_sheets,
    is_declared,
    parse_sheets,
    with_item_orders,
)
from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.scratch import materialize

OK = "ok"
OUT_OF_RANGE = "out_of_range"
UNSUPPORTED_ORDER = "unsupported_order"

SHEET_COLUMNS = ("response_id", "export_id", "lab", "participant_id", "submitted_at")


def sheet_status(instrument: Instrument) -> Column:
    """Return a parsed sheet's row-level status for the instrument: ``ok`` or the reason it cannot be scored."""
    return case_when(
        (scores.has_out_of_range(instrument), OUT_OF_RANGE),
        (without_whole_stage_codegen(scores.has_supported_order(instrument)), OK),
        otherwise=UNSUPPORTED_ORDER,
    ).alias(instrument.status_column)


def score_columns(
    instrument: Instrument, order: Column, skipna: bool
) -> dict[str, Column]:
    """Return the instrument's score columns by name. Without ``skipna``, a score is null if any of its items is."""
    if instrument is EHI:
        # An unticked hand is left blank, so missing EHI answers always count as 0.
        left, right = (
            scores.score_sum(EHI, side, order, skipna=True) for side in EHI.sums
        )
        quotient = scores.laterality_quotient(left, right)
        return {"ehi_handedness": scores.handedness(quotient), "ehi_lq": quotient}
    return {
        name: scores.score_sum(instrument, name, order, skipna)
        for name in instrument.scores
    }


def score_sheets(
    sheets: DataFrame, instruments: Sequence[Instrument], skipna: bool = False
) -> DataFrame:
    """Replace the answer and item order columns of parsed sheets with each instrument's status and scores."""
    input_columns = {
        name
        for instrument in instruments
        for name in (instrument.answers_column, instrument.order_column)
    }
    score_exprs = [
        score.alias(name)
        for instrument in instruments
        for name, score in score_columns(
            instrument, scores.item_order(instrument), skipna
        ).items()
    ]
    passthrough_columns = [name for name in sheets.columns if name not in input_columns]
    return sheets.select(
        *passthrough_columns, *map(sheet_status, instruments), *score_exprs
    )


def accepted_scores(instruments: Sequence[Instrument]) -> list[Column]:
    """Return the score columns of scored sheets, set to null where the instrument is rejected."""
    masked_scores = []
    for instrument in instruments:
        is_ok = F.col(instrument.status_column) == OK
        masked_scores += (
            F.when(is_ok, F.col(name)).alias(name) for name in instrument.scores
        )
    return masked_scores


def rejected_instruments(instruments: Sequence[Instrument]) -> Column:
    """Return a map from each of a sheet's rejected instruments to its rejection reason."""
    statuses = F.map_from_arrays(
        F.lit([instrument.name for instrument in instruments]),
        F.array(*(instrument.status_column for instrument in instruments)),
    )
    return F.map_filter(statuses, lambda _, status: status != OK)


def find_rejections(
    sheets: DataFrame, instruments: Sequence[Instrument], batch: str = "export_id"
) -> DataFrame:
    """Count the sheets that cannot be scored, grouped by batch, ``instrument`` and ``reason``."""
    reasons = sheets.select(
        batch,
        F.explode(rejected_instruments(instruments)).alias("instrument", "reason"),
    )
    return reasons.groupBy(batch, "instrument", "reason").agg(
        F.count("*").alias("n_sheets")
    )


def reject_batches(
    sheets: DataFrame,
    rejections: DataFrame,
    instruments: Sequence[Instrument],
    batch: str = "export_id",
) -> DataFrame:
    """Propagate each out-of-range status in the materialized ``rejections`` to every sheet in the same batch."""
    out_of_range = rejections.where(F.col("reason") == OUT_OF_RANGE)
    rejected_by_batch = out_of_range.groupBy(batch).agg(
        F.collect_set("instrument").alias("spoiled")
    )

    def resolve_status(instrument: Instrument) -> Column:
        is_batch_rejected = F.array_contains("spoiled", instrument.name)
        return F.when(is_batch_rejected, OUT_OF_RANGE).otherwise(
            F.col(instrument.status_column)
        )

    statuses = {
        instrument.status_column: resolve_status(instrument)
        for instrument in instruments
    }
    return (
        stored_lookup_join(sheets, rejected_by_batch, [batch])
        .withColumns(statuses)
        .drop("spoiled")
    )


def score_exports(
    responses: DataFrame,
    labs: DataFrame | None,
    instruments: Sequence[Instrument] = BATTERY,
    skipna: bool = False,
    store_rejections: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Score every row of ``responses``, returning ``SHEET_COLUMNS``, a status per instrument and the accepted scores.

    The wide input is scanned once; later steps read the narrow, materialized scores. ``store_rejections`` persists
    the result of ``find_rejections`` and returns the persisted table.
    """
    parsed = with_item_orders(
        parse_sheets(responses, instruments, SHEET_COLUMNS), labs, instruments
    )
    scored = materialize(score_sheets(parsed, instruments, skipna))
    rejections = store_rejections(find_rejections(scored, instruments))
    status_columns = [instrument.status_column for instrument in instruments]
    batch_validated = reject_batches(scored, rejections, instruments)
    return batch_validated.select(
        *SHEET_COLUMNS, *status_columns, *accepted_scores(instruments)
    )


def keyed_items(responses: DataFrame, labs: DataFrame) -> DataFrame:
    """Return one row per distinct sheet and scored item of an accepted instrument, with keyed and imputed values."""
    instruments = [instrument for instrument in BATTERY if instrument is not EHI]
    parsed = with_item_orders(
        parse_distinct_sheets(responses, instruments, ["export_id"]), labs, instruments
    )
    row_validated = materialize(parsed.select("*", *map(sheet_status, instruments)))
    batch_validated = reject_batches(
        row_validated,
        materialize(find_rejections(row_validated, instruments)),
        instruments,
    )

    def is_accepted(instrument: Instrument, order: str) -> Column:
        return (F.col(instrument.status_column) == OK) & is_declared(instrument, order)

    keyed = explode_by_score(batch_validated, instruments, ["response_id"], is_accepted)
    imputations = (
        (
            F.col("instrument") == instrument.name,
            F.expr(scores.impute_missing("keyed_value", instrument)),
        )
        for instrument in instruments
    )
    return keyed.select(
        "*", F.posexplode_outer("values").alias("place", "keyed_value")
    ).select(
        "response_id",
        F.get("items", "place").alias("item"),
        "score_name",
        "keyed_value",
        F.coalesce("keyed_value", case_when(*imputations)).alias("filled_value"),
    )
