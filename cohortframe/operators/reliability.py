"""Questionnaire reliability: internal consistency, item order checks and test-retest reliability."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions import scores
from cohortframe.functions.expressions import case_when
from cohortframe.functions.statistics import pearson
from cohortframe.model.dictionary import ID_COLUMN, NUMERIC_SCORES
from cohortframe.model.instruments import (
    BFI,
    BISBAS,
    PANAS,
    RATING_SCALES,
    STAI_TRAIT,
    Instrument,
)
from cohortframe.operators.phenotypes import identified
from cohortframe.operators.settling import unpivot_scores
from cohortframe.operators.sheets import (
    explode_by_score,
    parse_distinct_sheets,
    with_item_orders,
)
from cohortframe.scaling.joins import lookup_join
from cohortframe.scaling.scratch import materialize

# Instruments whose item orders have different scoring keys, so the order can be inferred from the answers.
ORDER_SENSITIVE_INSTRUMENTS = (BISBAS, BFI, PANAS, STAI_TRAIT)
MIN_SHEETS_FOR_ORDER_CHECK = 5
MIN_RETEST_INTERVAL = timedelta(hours=168)

_MIN_VARIANCE = 1e-9
_FIT_TOLERANCE = 1e-6
_MAX_ITEMS = max(
    len(items)
    for instrument in RATING_SCALES
    for key in instrument.keys.values()
    for items in key.scores.values()
)


def get_complete_ratings(responses: DataFrame, labs: DataFrame) -> DataFrame:
    """Return an ``explode_by_score`` row per distinct sheet and multi-item score with all items answered in range."""
    sheets = with_item_orders(
        parse_distinct_sheets(responses, RATING_SCALES), labs, RATING_SCALES
    )
    in_range = (F.array_min("values") >= F.col("low")) & (
        F.array_max("values") <= F.col("high")
    )
    return explode_by_score(sheets, RATING_SCALES, ["lab"]).where(
        F.col("total").isNotNull() & in_range
    )


def compute_cronbach_alpha(ratings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_responses`` and Cronbach's ``alpha`` per group and score. Alpha is null if the total is constant."""
    variances = [f"var_samp(get(values, {i}))" for i in range(_MAX_ITEMS)]
    n_items = F.max(F.size("values"))
    total_variance = F.var_samp("total")
    item_variance_sum = F.expr(
        scores.row_sum(f"coalesce({variance}, 0)" for variance in variances)
    )
    alpha = F.least(
        n_items / (n_items - 1) * (1 - item_variance_sum / total_variance), F.lit(1)
    )
    return ratings.groupBy(*group_cols, "score_name").agg(
        F.count("*").alias("n_responses"),
        F.when(total_variance >= _MIN_VARIANCE, alpha).alias("alpha"),
    )


def compute_item_rest_correlations(ratings: DataFrame) -> DataFrame:
    """Correlate each keyed item with the sum of the score's other items, per score and item order."""
    items = ratings.select("*", F.posexplode_outer("values").alias("place", "value"))
    return items.groupBy(
        "score_name", "item_order", F.get("items", "place").alias("item")
    ).agg(
        F.count("*").alias("n_responses"),
        pearson("value", F.col("total") - F.col("value")).alias("correlation"),
    )


def check_item_orders(responses: DataFrame, labs: DataFrame) -> DataFrame:
    """Rank the supported item orders by mean alpha over each lab's complete sheets, and flag the declared order."""

    def is_complete(instrument: Instrument, _order: str) -> Column:
        return (
            scores.count_missing_answers(instrument) == 0
        ) & ~scores.has_out_of_range(instrument)

    sheets = parse_distinct_sheets(
        responses.where(F.col("lab").isNotNull()), ORDER_SENSITIVE_INSTRUMENTS
    )
    group_cols = ["lab", "instrument", "item_order"]
    fits = (
        compute_cronbach_alpha(
            explode_by_score(sheets, ORDER_SENSITIVE_INSTRUMENTS, ["lab"], is_complete),
            group_cols,
        )
        .where(F.col("n_responses") >= MIN_SHEETS_FOR_ORDER_CHECK)
        .groupBy(*group_cols, "n_responses")
        .agg(
            F.when(F.count("alpha") == F.count("*"), F.avg("alpha")).alias("mean_alpha")
        )
        .withColumn(
            "rivals",
            F.collect_list("mean_alpha").over(Window.partitionBy("lab", "instrument")),
        )
    )
    mean_alpha = F.col("mean_alpha")
    rank = F.when(
        mean_alpha.isNotNull(),
        1
        + F.size(
            F.filter(
                "rivals", lambda other_alpha: other_alpha - mean_alpha > _FIT_TOLERANCE
            )
        ),
    )
    declared_order = case_when(
        *(
            (F.col("instrument") == instrument.name, F.col(instrument.order_column))
            for instrument in ORDER_SENSITIVE_INSTRUMENTS
        )
    )
    is_declared = declared_order.eqNullSafe(F.col("item_order")).alias("is_declared")
    fits_with_orders = with_item_orders(fits, labs, ORDER_SENSITIVE_INSTRUMENTS)
    return fits_with_orders.select(
        *group_cols, "n_responses", mean_alpha, rank.alias("fit_rank"), is_declared
    )


def compute_retest_reliability(sheets: DataFrame) -> DataFrame:
    """Per score, compare each participant's first value with their earliest one at least ``MIN_RETEST_INTERVAL`` later.

    Nearly all participants have no sheets that far apart, so they are filtered out before the scores are unpivoted.
    """
    submitted_at = F.col("submitted_at")
    min_interval = F.lit(MIN_RETEST_INTERVAL)
    dated_sheets = identified(sheets).where(submitted_at.isNotNull())
    retested_ids = (
        dated_sheets.groupBy(ID_COLUMN)
        .agg(
            (F.max(submitted_at) >= F.min(submitted_at) + min_interval).alias(
                "returned"
            )
        )
        .where("returned")
    )
    eligible_sheets = lookup_join(dated_sheets, retested_ids, [ID_COLUMN], "left_semi")
    values = materialize(
        unpivot_scores(
            eligible_sheets, [ID_COLUMN, "submitted_at", "response_id"], NUMERIC_SCORES
        )
    )
    series_keys = [ID_COLUMN, "score_name"]
    earliest = F.min(F.struct(submitted_at, "response_id", "score"))
    pairs = (
        lookup_join(
            values,
            values.groupBy(*series_keys).agg(earliest.alias("first")),
            series_keys,
            "inner",
        )
        .where(submitted_at >= F.col("first.submitted_at") + min_interval)
        .groupBy(*series_keys)
        .agg(F.min("first.score").alias("test"), earliest["score"].alias("retest"))
    )
    return pairs.groupBy("score_name").agg(
        F.count("*").alias("n_pairs"),
        F.avg(F.col("retest") - F.col("test")).alias("mean_change"),
        pearson("test", "retest").alias("correlation"),
    )
