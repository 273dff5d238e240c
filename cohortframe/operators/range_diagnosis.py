"""Diagnose why an export has out-of-range answers.

An off-by-one scale only pushes answers at one endpoint out of range, so counting violations cannot distinguish it from
data-entry errors. However, it also shifts every other answer, which is detectable against the study-wide distribution.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions.expressions import constant, case_when
from cohortframe.model.instruments import BATTERY
from cohortframe.operators.sheets import explode_by_instrument, parse_sheets
from cohortframe.scaling.scratch import materialize

# Sentinel values that data-entry tools and statistics packages commonly use for missing answers.
MISSING_VALUE_CODES = (-999, -99, -77, -9, -1, 77, 88, 99, 999)

# The assumed rate of out-of-range data-entry errors, and the minimum odds required to accept an explanation.
ENTRY_ERROR_RATE = 0.001
ODDS_THRESHOLD = 20

_EXPORT_KEYS = ["export_id", "instrument"]


def diagnose_ranges(responses: DataFrame) -> DataFrame:
    """Report the affected row count and likely ``cause`` for each export and instrument with out-of-range answers.

    The cause is ``shifted_scale`` if adding ``shift`` to every answer brings some into range, pushes none out and makes
    them far more likely under the study-wide distribution. It is ``undetermined`` if the evidence is inconclusive, as
    it always is for a single answer. Otherwise it is ``missing_code`` if all out-of-range answers are
    ``MISSING_VALUE_CODES``, which can be set to null, or ``typing_slips``, which the lab must check against the forms.
    """
    low = F.col("low")
    high = F.col("high")
    evidence = F.col("evidence")
    sheets = explode_by_instrument(
        materialize(parse_sheets(responses, BATTERY, ["export_id"])),
        BATTERY,
        ["export_id"],
    )
    is_out_of_range = (F.array_min("answers") < low) | (F.array_max("answers") > high)
    has_entry_error = F.exists(
        "answers",
        lambda answer: ~answer.between(low, high) & ~answer.isin(*MISSING_VALUE_CODES),
    )
    export_stats = sheets.groupBy(*_EXPORT_KEYS).agg(
        F.count(F.array_min("answers")).alias("n_rows"),
        F.count_if(is_out_of_range).alias("n_bad_rows"),
        F.count_if(is_out_of_range & has_entry_error).alias("n_slipped"),
    )
    is_shifted = (evidence >= math.log(ODDS_THRESHOLD)) & (F.col("n_inside") > 1)
    cause = case_when(
        (is_shifted, "shifted_scale"),
        (evidence > -math.log(ODDS_THRESHOLD), "undetermined"),
        (F.col("n_slipped") == 0, "missing_code"),
        otherwise="typing_slips",
    )
    invalid_exports = export_stats.where("n_bad_rows > 0").join(
        _find_best_shifts(sheets), _EXPORT_KEYS, "left"
    )
    shift = F.when(is_shifted, F.col("shift")).alias("shift")
    return invalid_exports.select(
        *_EXPORT_KEYS, "n_rows", "n_bad_rows", cause.alias("cause"), shift
    )


def _find_best_shifts(sheets: DataFrame) -> DataFrame:
    """Find the most likely ``shift`` per export and instrument that brings answers into range and pushes none out.

    ``evidence`` is its log-likelihood ratio against no shift.
    """
    answer = F.col("answer")
    shift = F.col("shift")
    category = F.col("category")
    grouped_answers = sheets.withColumn(
        "answer", F.explode(F.array_compact("answers"))
    ).groupBy(*_EXPORT_KEYS, "low", "high", answer)
    shifted_counts = materialize(grouped_answers.count()).withColumn(
        "shift", F.explode(F.lit([-1, 0, 1]))
    )
    is_in_range = (answer + shift).between(F.col("low"), F.col("high"))
    shifted_counts = shifted_counts.withColumn(
        "category",
        F.when(is_in_range, F.floor(answer + shift - F.col("low")).cast("int")),
    )
    n_in_range = F.sum(F.when(is_in_range, F.col("count")).otherwise(0))

    proportion = F.get(
        constant(
            _compute_pooled_proportions(shifted_counts), "map<string,array<double>>"
        )[F.col("instrument")],
        category,
    )
    log_likelihood = F.sum(
        F.col("count") * F.log(F.coalesce(proportion, F.lit(ENTRY_ERROR_RATE)))
    )
    invalidates_answers = F.bool_or(
        answer.between(F.col("low"), F.col("high")) & ~is_in_range
    ).alias("does_harm")
    fits = shifted_counts.groupBy(*_EXPORT_KEYS, shift).agg(
        n_in_range.alias("n_inside"), log_likelihood.alias("fit"), invalidates_answers
    )
    baseline = F.max(F.when(shift == 0, F.struct("n_inside", "fit"))).over(
        Window.partitionBy(*_EXPORT_KEYS)
    )
    candidates = fits.withColumn("plain", baseline).where(
        "n_inside > plain.n_inside AND NOT does_harm"
    )
    best_shift = F.max(
        F.struct(F.expr("fit - plain.fit AS evidence"), shift, "n_inside")
    ).alias("best")
    return (
        candidates.groupBy(*_EXPORT_KEYS)
        .agg(best_shift)
        .select(*_EXPORT_KEYS, "best.*")
    )


def _compute_pooled_proportions(shifted_counts: DataFrame) -> dict[str, list[float]]:
    """Compute each instrument's proportion of answers per category, pooled across exports.

    Each export is counted under the shift that puts the most answers in range, so the estimate holds even if most
    exports are shifted.
    """
    in_range_df = shifted_counts.where(F.col("category").isNotNull())
    n_in_range = F.sum("count").over(Window.partitionBy(*_EXPORT_KEYS, "shift"))
    shift_rank = F.rank().over(
        Window.partitionBy(*_EXPORT_KEYS).orderBy(
            F.desc("n_inside"), F.abs("shift"), "shift"
        )
    )
    best_shift_df = (
        in_range_df.withColumn("n_inside", n_in_range)
        .withColumn("guess", shift_rank)
        .where("guess = 1")
    )
    counts = {
        instrument.name: [1] * (instrument.high - instrument.low + 1)
        for instrument in BATTERY
    }
    for name, category, count in (
        best_shift_df.groupBy("instrument", "category").sum("count").collect()
    ):
        counts[name][category] += count
    return {
        name: [count / sum(category_counts) for count in category_counts]
        for name, category_counts in counts.items()
    }
