"""Random-effects meta-analysis of a group difference across labs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortframe.errors import NotConvergedError
from cohortframe.functions.expressions import constant
from cohortframe.functions.statistics import varies
from cohortframe.model.dictionary import NUMERIC_SCORES
from cohortframe.operators.descriptives import unpivot_lab_scores
from cohortframe.scaling.scratch import materialize

# Convergence is quadratic, so after a step of this relative size the error is about its square.
_RELATIVE_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def compute_sex_differences(participants_df: DataFrame) -> DataFrame:
    """Compute the ``effect`` (women minus men) and its sampling ``variance`` per score and lab.

    Only labs with scores from at least two women and two men are included.
    """
    female_scores, male_scores = (
        F.when(F.col("sex") == code, F.col("score")) for code in "fm"
    )
    is_estimable = (
        (F.count(female_scores) >= 2)
        & (F.count(male_scores) >= 2)
        & (varies(female_scores) | varies(male_scores))
    )
    squared_se_f, squared_se_m = (
        F.try_divide(F.var_samp(group), F.count(group))
        for group in (female_scores, male_scores)
    )
    by_score_and_lab = unpivot_lab_scores(participants_df, "sex").groupBy(
        "score_name", "lab"
    )
    variance = F.when(is_estimable, squared_se_f + squared_se_m).alias("variance")
    return by_score_and_lab.agg(
        (F.avg(female_scores) - F.avg(male_scores)).alias("effect"), variance
    ).where(F.col("variance") > 0)


def pool_effects(effects_df: DataFrame) -> DataFrame:
    """Estimate the pooled effect, its standard error and the between-lab variance per score with at least two labs.

    That variance, ``tau2``, solves Q(tau2) = labs - 1 (Paule and Mandel 1982). Newton's method on 1 / Q, which is
    concave and nearly linear, converges from below in a few aggregations over the table of lab effects.
    """
    effects_df = materialize(effects_df)
    tau2, centre = dict.fromkeys(NUMERIC_SCORES, 0.0), dict.fromkeys(
        NUMERIC_SCORES, 0.0
    )
    fits = _compute_weighted_fit(effects_df, tau2, centre).collect()
    q_at_zero = {fit["score_name"]: max(fit["q"], 0.0) for fit in fits}
    for _ in range(_MAX_ITERATIONS):
        steps = {fit["score_name"]: _newton_step(fit) for fit in fits}
        tau2 = {name: tau2[name] + step for name, step in steps.items()}
        centre = {fit["score_name"]: fit["pooled_effect"] for fit in fits}
        if all(
            step <= _RELATIVE_TOLERANCE * tau2[name] for name, step in steps.items()
        ):
            break
        fits = _compute_weighted_fit(effects_df, tau2, centre).collect()
    else:
        raise NotConvergedError(
            f"the variance between labs still moves after {_MAX_ITERATIONS} steps"
        )
    columns = ["score_name", "n_labs", "pooled_effect", "standard_error", "tau2"]
    return _compute_weighted_fit(effects_df, tau2, centre).select(
        *columns, _lookup_by_score(q_at_zero).alias("q_statistic")
    )


def _lookup_by_score(values: Mapping[str, float]) -> Column:
    return constant(values, "map<string,double>")[F.col("score_name")]


def _newton_step(fit: Row) -> float:
    excess = fit["q"] / (fit["n_labs"] - 1) - 1
    return excess * fit["q"] / fit["q_decline"] if excess > 0 else 0.0


def _compute_weighted_fit(
    effects_df: DataFrame, tau2: Mapping[str, float], centre: Mapping[str, float]
) -> DataFrame:
    """Compute the inverse-variance weighted fit at the given ``tau2``, with Q and its negative derivative.

    Effects are centred on ``centre`` for numerical precision.
    """
    between_variance = _lookup_by_score(tau2)
    offset = _lookup_by_score(centre)
    weight = 1 / (F.col("variance") + between_variance)
    deviation = F.col("effect") - offset
    mean_deviation = F.sum(weight * deviation) / F.sum(weight)
    q_decline = (
        F.sum((weight * deviation) ** 2)
        - 2 * mean_deviation * F.sum(weight**2 * deviation)
        + mean_deviation**2 * F.sum(weight**2)
    )
    fits_df = effects_df.groupBy("score_name").agg(
        F.count("*").alias("n_labs"),
        (offset + mean_deviation).alias("pooled_effect"),
        (1 / F.sqrt(F.sum(weight))).alias("standard_error"),
        between_variance.alias("tau2"),
        (F.sum(weight * deviation**2) - mean_deviation**2 * F.sum(weight)).alias("q"),
        q_decline.alias("q_decline"),
    )
    return fits_df.where(F.col("n_labs") >= 2)
