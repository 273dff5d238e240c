"""Data quality checks on raw answers that do not require a scoring key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions.cells import coerce_numeric, is_missing, is_safe_integer
from cohortframe.functions.expressions import (
    with_optimizer_barrier,
    constant,
    case_when,
)
from cohortframe.model.instruments import BATTERY, RATING_SCALES, Instrument
from cohortframe.operators.sheets import (
    explode_by_instrument,
    parse_distinct_sheets,
    parse_sheets,
    select_items,
)
from cohortframe.scaling.sizes import spread

# Minimum fraction of an instrument's items that a run of identical answers must cover. Must be greater than 0.5.
STRAIGHTLINING_THRESHOLD = 0.75


def _get_item_spec(index: Column) -> Column:
    """Return the name and valid range of the battery item at a 0-based index."""
    items = [
        {"item": item, "low": instrument.low, "high": instrument.high}
        for instrument in BATTERY
        for item in instrument.items
    ]
    return F.get(
        constant(items, "array<struct<item:string,low:double,high:double>>"), index
    )


def check_ranges(
    responses: DataFrame,
    instruments: Sequence[Instrument] = BATTERY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the answer count, minimum, maximum and range check result per ``by`` group and instrument."""
    exploded_df = explode_by_instrument(
        parse_sheets(responses, instruments, by), instruments, by
    )
    answer = F.col("answer")
    n_out_of_range = F.count_if(~answer.between(F.col("low"), F.col("high")))
    return (
        exploded_df.withColumn("answer", F.explode_outer("answers"))
        .groupBy(*by, "instrument")
        .agg(
            F.count(answer).alias("n_values"),
            F.min(answer).alias("min_value"),
            F.max(answer).alias("max_value"),
            n_out_of_range.alias("n_out_of_range"),
            (n_out_of_range == 0).alias("ok"),
        )
    )


def find_invalid_answers(responses: DataFrame) -> DataFrame:
    """Return the invalid cells for labs to correct, labelled ``not_a_number``, ``out_of_range`` or ``fraction``."""
    cell = F.col("cell")
    answer = F.col("answer")
    item_spec = _get_item_spec(F.col("place"))
    problem = case_when(
        (answer.isNull(), F.when(~is_missing(cell), "not_a_number")),
        (~answer.between(item_spec["low"], item_spec["high"]), "out_of_range"),
        (~is_safe_integer(answer), "fraction"),
    )
    return (
        spread(responses)
        .withColumn(
            "cells",
            F.concat(*(select_items(responses, instrument) for instrument in BATTERY)),
        )
        .select(
            "response_id",
            "export_id",
            "lab",
            F.posexplode_outer("cells").alias("place", "cell"),
        )
        .withColumn("answer", with_optimizer_barrier(coerce_numeric(cell)))
        .select(
            "response_id",
            item_spec["item"].alias("item"),
            "export_id",
            "lab",
            cell,
            problem.alias("problem"),
        )
        .where(F.col("problem").isNotNull())
        .distinct()
    )


def compute_item_statistics(responses: DataFrame) -> DataFrame:
    """Return missing, out-of-range, valid, floor and ceiling counts, mean and standard deviation per lab and item."""
    all_answers = F.concat(*(instrument.answers_column for instrument in BATTERY))
    answers_df = parse_distinct_sheets(responses, BATTERY).select(
        "lab", F.posexplode(all_answers).alias("place", "answer")
    )
    answer = F.col("answer")
    item_spec = _get_item_spec(F.col("place"))
    in_range = answer.between(item_spec["low"], item_spec["high"])
    valid_answer = F.when(in_range, answer)
    stats_df = answers_df.groupBy("lab", "place").agg(
        F.count_if(answer.isNull()).alias("n_gaps"),
        F.count_if(~in_range).alias("n_out_of_range"),
        F.count(valid_answer).alias("n_answers"),
        F.count_if(answer == item_spec["low"]).alias("n_floor"),
        F.count_if(answer == item_spec["high"]).alias("n_ceiling"),
        F.avg(valid_answer).alias("mean_answer"),
        F.stddev_samp(valid_answer).alias("sd_answer"),
    )
    return stats_df.withColumn("place", item_spec["item"]).withColumnRenamed(
        "place", "item"
    )


def detect_straightlining(responses: DataFrame) -> DataFrame:
    """Find runs of identical answers that cover at least ``STRAIGHTLINING_THRESHOLD`` of an instrument's items.

    Any such run must span the instrument's middle items, wherever it starts. That check rules out most responses
    early, and for the rest only the run through the middle needs to be measured.
    """
    id_columns = ["response_id", "participant_id"]
    exploded_df = explode_by_instrument(
        parse_sheets(responses, RATING_SCALES, id_columns), RATING_SCALES, id_columns
    )
    n_items = F.size("answers")
    min_length = F.ceil(n_items * STRAIGHTLINING_THRESHOLD).cast("int")
    answer = F.element_at("answers", min_length)
    middle = F.slice("answers", n_items - min_length + 1, 2 * min_length - n_items)

    def count_leading_matches(answers: Column) -> Column:
        mismatches = F.transform(answers, lambda x: ~x.eqNullSafe(answer))
        return F.array_position(F.array_append(mismatches, True), True).cast("int") - 1

    backward_length = count_leading_matches(
        F.reverse(F.slice("answers", 1, min_length))
    )
    run_length = backward_length + count_leading_matches(
        F.slice("answers", min_length + 1, n_items)
    )
    runs = exploded_df.where(
        F.when(F.array_min(middle) == F.array_max(middle), run_length >= min_length)
        & answer.isNotNull()
    )
    return runs.select(
        "response_id",
        "instrument",
        "participant_id",
        run_length.alias("run_length"),
        (min_length - backward_length + 1).alias("first_item"),
        answer.alias("answer"),
    ).distinct()
