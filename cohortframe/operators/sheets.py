"""Parse the string item columns of questionnaire sheets into one answer array per instrument."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.errors import MissingColumnsError, UnsupportedOptionError
from cohortframe.functions import scores
from cohortframe.functions.cells import coerce_numeric
from cohortframe.functions.expressions import (
    to_string_array,
    without_whole_stage_codegen,
    constant,
)
from cohortframe.model.instruments import BATTERY, Instrument
from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import create_literal_df, spread

_SCORE_LABEL_TYPES = {
    "instrument": "string",
    "item_order": "string",
    "score_name": "string",
    "low": "double",
    "high": "double",
    "items": "array<string>",
}


def select_items(responses: DataFrame, instrument: Instrument) -> Column:
    """Return the instrument's item columns as a string array, in item order.

    All item columns must be present, with names either all lowercase or all uppercase. They may have any data type.
    """
    available_columns = set(responses.columns)
    case_variants = (instrument.items, [item.upper() for item in instrument.items])
    item_columns = max(
        case_variants, key=lambda variant: len(available_columns.intersection(variant))
    )
    if missing_columns := [
        name for name in item_columns if name not in available_columns
    ]:
        raise MissingColumnsError(
            f"{instrument.name} needs the item columns {', '.join(missing_columns)}"
        )
    return to_string_array(item_columns)


def parse_sheets(
    responses: DataFrame,
    instruments: Sequence[Instrument],
    keep: Sequence[str | Column],
) -> DataFrame:
    """Select the ``keep`` columns and each instrument's parsed answers. Non-numeric cells become null."""
    answers = (
        F.transform(select_items(responses, instrument), coerce_numeric).alias(
            instrument.answers_column
        )
        for instrument in instruments
    )
    is_expensive = len(instruments) > 1
    return (spread(responses) if is_expensive else responses).select(*keep, *answers)


def parse_distinct_sheets(
    responses: DataFrame, instruments: Sequence[Instrument], keep: Sequence[str] = ()
) -> DataFrame:
    """Run ``parse_sheets``, keeping ``response_id`` and ``lab``, and deduplicate resubmissions by ``response_id``."""
    return parse_sheets(
        responses, instruments, ["response_id", "lab", *keep]
    ).dropDuplicates(["response_id"])


def with_item_orders(
    sheets: DataFrame, labs: DataFrame | None, instruments: Sequence[Instrument]
) -> DataFrame:
    """Join the item orders declared by each row's ``lab``. ``labs`` may be None if all instruments have one order."""
    order_columns = sorted(
        {instrument.order_column for instrument in instruments} - {None}
    )
    return (
        stored_lookup_join(sheets, labs.select("lab", *order_columns), ["lab"])
        if order_columns
        else sheets
    )


def override_item_orders(
    labs: DataFrame, orders: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Upsert ``orders``, keyed by lab and then by form, into the labs' declared item orders.

    Valid forms are ``bisbas``, ``bfi``, ``panas`` and ``stai``. A lab need not be listed, and keeps its declared order
    for any form without an override. An unknown form or unsupported order raises ``UnsupportedOptionError``.
    """
    supported_orders = {
        instrument.order_column: instrument.keys
        for instrument in BATTERY
        if instrument.order_column
    }
    override_rows = [
        {"lab": lab} | {f"{form}_order": order for form, order in lab_orders.items()}
        for lab, lab_orders in orders.items()
    ]
    for lab, lab_orders in orders.items():
        for form, order in lab_orders.items():
            if order not in supported_orders.get(f"{form}_order", ()):
                raise UnsupportedOptionError(
                    f"lab {lab} is given the order {order!r}, which {form} does not have"
                )
    overrides = create_literal_df(
        labs.sparkSession,
        override_rows,
        ", ".join(f"{name} string" for name in ("lab", *supported_orders)),
    )
    joined = labs.join(overrides, "lab", "full")
    return materialize(
        joined.select(
            "lab",
            *(
                F.coalesce(overrides[name], labs[name]).alias(name)
                for name in supported_orders
            ),
        )
    )


def explode_by_instrument(
    sheets: DataFrame,
    instruments: Sequence[Instrument],
    keep: Sequence[str],
    ordered: bool = False,
) -> DataFrame:
    """Explode parsed sheets to one row per sheet and instrument.

    Each row has the ``keep`` columns, ``instrument``, ``low``, ``high`` and ``answers``. Setting ``ordered`` adds the
    declared ``item_order`` and requires sheets from ``with_item_orders``.
    """
    metadata_rows = [
        {"instrument": instrument.name, "low": instrument.low, "high": instrument.high}
        for instrument in instruments
    ]
    answers = F.array(*(instrument.answers_column for instrument in instruments))
    exploded = sheets.select("*", F.posexplode(answers).alias("place", "answers"))
    metadata = F.get(
        constant(
            metadata_rows, "array<struct<instrument:string,low:double,high:double>>"
        ),
        "place",
    )
    columns = [
        *keep,
        *(metadata[name].alias(name) for name in ("instrument", "low", "high")),
        "answers",
    ]
    if ordered:
        columns.append(
            F.elt(F.col("place") + 1, *map(scores.item_order, instruments)).alias(
                "item_order"
            )
        )
    return exploded.select(*columns)


def is_declared(instrument: Instrument, order: str) -> Column:
    """Check whether a sheet from ``with_item_orders`` uses the given item order."""
    return scores.item_order(instrument) == order


def explode_by_score(
    sheets: DataFrame,
    instruments: Sequence[Instrument],
    keep: Sequence[str],
    order_predicate: Callable[[Instrument, str], Column] = is_declared,
) -> DataFrame:
    """Explode parsed sheets to one row per sheet and score, for each item order that satisfies ``order_predicate``.

    Each row has the ``keep`` columns, ``instrument``, ``item_order``, ``score_name``, ``low``, ``high``, the names of
    the score's ``items``, their keyed ``values``, and their ``total``, which is null if any value is missing.
    """
    labels, keyed_structs = [], []
    for instrument in instruments:
        for order, scoring_key in instrument.keys.items():
            condition = (
                order_predicate(instrument, order)
                if labels
                else without_whole_stage_codegen(order_predicate(instrument, order))
            )
            for score_name, item_numbers in scoring_key.scores.items():
                item_names = [instrument.items[number - 1] for number in item_numbers]
                labels.append(
                    dict(
                        zip(
                            _SCORE_LABEL_TYPES,
                            (
                                instrument.name,
                                order,
                                score_name,
                                instrument.low,
                                instrument.high,
                                item_names,
                            ),
                        )
                    )
                )
                values = scores.apply_scoring_key(
                    instrument.answers_column, instrument, scoring_key, score_name
                )
                values_and_total = F.expr(
                    f"struct(array({', '.join(values)}) AS values, {scores.row_sum(values)} AS total)"
                )
                keyed_structs.append(F.when(condition, values_and_total))
    label_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in _SCORE_LABEL_TYPES.items()
    )
    label = F.get(constant(labels, f"array<struct<{label_schema}>>"), "place")
    return (
        sheets.select(*keep, F.array(*keyed_structs).alias("keyed"))
        .select(*keep, F.posexplode_outer("keyed").alias("place", "keyed"))
        .where(F.col("keyed").isNotNull())
        .select(
            *keep,
            *(label[name].alias(name) for name in _SCORE_LABEL_TYPES),
            "keyed.values",
            "keyed.total",
        )
    )
