"""Pearson and Spearman correlations between all scores, using pairwise-complete observations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions.expressions import constant
from cohortframe.functions.statistics import varies
from cohortframe.model.dictionary import NUMERIC_SCORES
from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import create_literal_df

_SCORES = sorted(NUMERIC_SCORES)
_SCORE_PAIRS = [
    {
        "pair": pair,
        "place_a": a,
        "place_b": b,
        "score_a": _SCORES[a],
        "score_b": _SCORES[b],
    }
    for pair, (a, b) in enumerate(combinations(range(len(_SCORES)), 2))
]

# Values are ranked within bins of this width, so no window partition holds all values of a continuous score.
_BIN_WIDTH = 0.01


def score_correlations(participants: DataFrame) -> DataFrame:
    """Return one row per pair of numeric scores. Both correlations are null if either score is constant.

    Ranks are derived from a joint frequency table of value pairs, which avoids sorting the participant rows.
    """
    pairs = F.inline(
        constant(_SCORE_PAIRS, "array<struct<pair:int,place_a:int,place_b:int>>")
    )
    values = participants.select(F.array(*_SCORES).alias("scores")).select(
        "scores", pairs
    )
    value_pairs = values.select(
        "pair",
        F.get("scores", "place_a").alias("a"),
        F.get("scores", "place_b").alias("b"),
    )
    joint_counts = materialize(value_pairs.dropna().groupBy("pair", "a", "b").count())
    marginals = materialize(_compute_centred_marginals(joint_counts))
    for side in "ab":
        side_marginals = (
            marginals.where(F.col("side") == side)
            .drop("side")
            .toDF("pair", side, f"value_{side}", f"rank_{side}")
        )
        joint_counts = stored_lookup_join(
            joint_counts, side_marginals, ["pair", side], "inner"
        )

    def correlation(measure: str) -> Column:
        count = F.col("count")
        a = F.col(f"{measure}_a")
        b = F.col(f"{measure}_b")
        denominator = F.sqrt(F.sum(count * a * a) * F.sum(count * b * b))
        return F.when(
            varies("a") & varies("b"), F.try_divide(F.sum(count * a * b), denominator)
        )

    correlations = joint_counts.groupBy("pair").agg(
        F.sum("count").alias("n_participants"),
        correlation("value").alias("pearson"),
        correlation("rank").alias("spearman"),
    )
    all_pairs = create_literal_df(
        participants.sparkSession,
        _SCORE_PAIRS,
        "pair int, score_a string, score_b string",
    )
    return (
        all_pairs.join(correlations, "pair", "left")
        .fillna(0, ["n_participants"])
        .drop("pair")
    )


def _compute_centred_marginals(joint_counts: DataFrame) -> DataFrame:
    """Return the mean-centred value and mean-centred mid-rank for each pair, side and value."""
    count = F.col("count")
    value = F.col("value")
    marginal_keys = ["pair", "side"]
    values = joint_counts.unpivot(["pair", "count"], ["a", "b"], "side", "value")
    bin_index = F.floor(value / _BIN_WIDTH).alias("band")
    value_counts = values.groupBy(*marginal_keys, value).agg(
        F.sum(count).alias("count"), bin_index
    )
    marginal_window = Window.partitionBy(*marginal_keys)
    n_participants = F.sum("size").over(marginal_window)
    bins = (
        value_counts.groupBy(*marginal_keys, "band")
        .agg(F.sum(count).alias("size"), F.sum(count * value).alias("total"))
        .select(
            *marginal_keys,
            "band",
            (F.sum("total").over(marginal_window) / n_participants).alias("mean"),
            (
                F.sum("size").over(marginal_window.orderBy("band"))
                - F.col("size")
                - n_participants / 2
            ).alias("band_start"),
        )
    )
    cumulative_count = F.sum(count).over(
        Window.partitionBy(*marginal_keys, "band").orderBy(value)
    )
    return value_counts.join(bins, [*marginal_keys, "band"]).select(
        *marginal_keys,
        value,
        (value - F.col("mean")).alias("centred_value"),
        (F.col("band_start") + cumulative_count - count / 2).alias("centred_rank"),
    )
