"""Descriptive statistics for the sample and its scores. All functions take one reconciled row per participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortframe.functions.statistics import varies
from cohortframe.model.dictionary import ID_COLUMN, INTEGER_SCORES, NUMERIC_SCORES
from cohortframe.operators.settling import unpivot_scores
from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.scratch import materialize

AGE_BAND_YEARS = 10
MIN_SAFE_GROUP_SIZE = 5

_CODE_COUNTS = {
    "n_female": ("sex", "f"),
    "n_male": ("sex", "m"),
    "n_other": ("sex", "o"),
    "n_left": ("handedness", "l"),
    "n_right": ("handedness", "r"),
    "n_ambidextrous": ("handedness", "a"),
}


def _age_band() -> Column:
    return (F.col("age") - F.col("age") % AGE_BAND_YEARS).cast("int")


def summarize_demographics(participants: DataFrame) -> DataFrame:
    """Return participant counts and age statistics per lab, per sub-study and overall, labelled by ``grain``.

    The exact median is cheap, since its partial aggregate is a count for each of at most 121 ages.
    """
    group_counts = materialize(
        participants.groupBy("replication", "lab", "sex", "handedness", "age").count()
    )
    count, age = F.col("count"), F.col("age")
    n_with_age = F.sum(F.when(age.isNotNull(), count))
    age_sum = F.sum(count * age)
    sum_of_squares = F.sum(count * age * age) - age_sum / n_with_age * age_sum
    aggregations = [
        F.zeroifnull(F.sum(count)).alias("n_participants"),
        *(
            F.zeroifnull(F.sum(F.when(F.col(column) == code, count))).alias(name)
            for name, (column, code) in _CODE_COUNTS.items()
        ),
        (age_sum / n_with_age).alias("age_mean"),
        F.sqrt(F.try_divide(sum_of_squares, n_with_age - 1)).alias("age_sd"),
        F.percentile(age, 0.5, count).alias("age_median"),
    ]
    by_lab, by_study, overall = (
        group_counts.groupBy(*keys)
        .agg(*aggregations)
        .select(F.lit(grain).alias("grain"), "*")
        for grain, keys in (
            ("lab", ["replication", "lab"]),
            ("replication", ["replication"]),
            ("all", []),
        )
    )
    return by_lab.unionByName(by_study, allowMissingColumns=True).unionByName(
        overall, allowMissingColumns=True
    )


def find_rare_groups(participants: DataFrame) -> DataFrame:
    """Return (lab, age, sex, handedness) groups below ``MIN_SAFE_GROUP_SIZE``, and their size with banded ages."""
    groups = participants.groupBy("lab", "age", "sex", "handedness").agg(
        F.count("*").alias("n_participants")
    )
    age_band_window = Window.partitionBy("lab", _age_band(), "sex", "handedness")
    banded = groups.withColumn(
        "n_if_banded", F.sum("n_participants").over(age_band_window)
    )
    return banded.where(F.col("n_participants") < MIN_SAFE_GROUP_SIZE)


def score_norms(participants: DataFrame) -> DataFrame:
    """Compute the percentile rank of each value of each integer score by sex and age band.

    The windows run over value counts, and a score has at most 61 distinct values.
    """
    with_demographics = participants.dropna(subset=["sex", "age"]).withColumn(
        "age_band", _age_band()
    )
    group_keys = ["score_name", "sex", "age_band"]
    count = F.col("n_participants")
    group_window = Window.partitionBy(*group_keys)
    values = unpivot_scores(with_demographics, ["sex", "age_band"], INTEGER_SCORES)
    value_counts = values.groupBy(*group_keys, "score").agg(
        F.count("*").alias("n_participants")
    )
    cumulative_count = F.sum(count).over(group_window.orderBy("score"))
    with_group_size = value_counts.withColumn(
        "n_group", F.sum(count).over(group_window)
    )
    return with_group_size.withColumn(
        "percentile_rank", 100 * (cumulative_count - count / 2) / F.col("n_group")
    )


def unpivot_lab_scores(participants: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per participant and available numeric score, excluding participants without a lab."""
    return unpivot_scores(
        participants.where(F.col("lab").isNotNull()),
        ["lab", *extra_columns],
        NUMERIC_SCORES,
    )


def standardize_within_labs(participants: DataFrame) -> DataFrame:
    """Convert each score to a within-lab z-score, which is null if the score is constant in that lab."""
    values = unpivot_lab_scores(
        materialize(participants.select(ID_COLUMN, "lab", *NUMERIC_SCORES)), ID_COLUMN
    )
    lab_stats = values.groupBy("lab", "score_name").agg(
        F.count("*").alias("n_lab"),
        F.avg("score").alias("mean"),
        F.when(varies("score"), F.stddev_samp("score")).alias("spread"),
    )
    z_score = F.try_divide(F.col("score") - F.col("mean"), "spread").alias("z_score")
    joined = stored_lookup_join(values, materialize(lab_stats), ["lab", "score_name"])
    return joined.select(ID_COLUMN, "score_name", "lab", "score", "n_lab", z_score)


def compute_lab_effects(participants: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of each score by lab, returning eta squared (between-lab variance share) and the F ratio."""
    lab_stats = materialize(
        unpivot_lab_scores(participants)
        .groupBy("score_name", "lab")
        .agg(
            F.count("*").alias("size"),
            F.avg("score").alias("mean"),
            F.var_pop("score").alias("variance"),
            F.min("score").alias("lowest"),
            F.max("score").alias("highest"),
        )
    )
    size, mean = F.col("size"), F.col("mean")
    n_participants, n_labs = F.sum(size), F.count("*")
    grand_mean = F.sum(size * mean) / n_participants
    # Centre on the grand mean in a second pass to avoid catastrophic cancellation in a difference of squares.
    with_grand_mean = stored_lookup_join(
        lab_stats,
        lab_stats.groupBy("score_name").agg(grand_mean.alias("centre")),
        ["score_name"],
    )
    ss_between = F.sum(size * (mean - F.col("centre")) ** 2)
    ss_within = F.sum(size * F.col("variance"))
    has_error_term = (n_labs > 1) & F.bool_or(F.col("lowest") < F.col("highest"))
    return with_grand_mean.groupBy("score_name").agg(
        n_participants.alias("n_participants"),
        n_labs.alias("n_labs"),
        grand_mean.alias("grand_mean"),
        F.when(
            F.min("lowest") < F.max("highest"),
            F.try_divide(ss_between, ss_between + ss_within),
        ).alias("eta_squared"),
        F.when(
            has_error_term,
            F.try_divide(
                ss_between * (n_participants - n_labs), ss_within * (n_labs - 1)
            ),
        ).alias("f_ratio"),
    )
