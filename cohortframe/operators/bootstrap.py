"""Percentile bootstrap confidence intervals for group means.

Sampling n participants with replacement is a multinomial draw over their distinct values, so the cost scales with
the number of distinct values rather than participants. High-cardinality groups are split into chunks: draws are
allocated to the chunks first and then, in parallel, to the values in each, which gives exactly the same distribution.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.scratch import materialize

N_RESAMPLES = 1_000
MIN_PARTICIPANTS = 20
VALUES_PER_CHUNK = 2_000
_CI_QUANTILES = [0.025, 0.975]


def bootstrap_means(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's size, mean ``score`` and 95% confidence interval. Seeds are derived from the group key."""
    by = list(by)
    count, score = F.col("count"), F.col("score")
    frequencies = materialize(scores.groupBy(*by, score).count())
    group_stats = frequencies.groupBy(*by).agg(
        F.sum(count).alias("n_participants"),
        (_exact_sum(count * score) / F.sum(count)).alias("mean_score"),
        F.ceil(F.count("*") / VALUES_PER_CHUNK).alias("n_chunks"),
    )
    groups = materialize(group_stats.where(F.col("n_participants") >= MIN_PARTICIPANTS))
    chunks = (
        stored_lookup_join(frequencies, groups, by, "inner")
        .groupBy(
            *by, F.xxhash64(*by, F.pmod(F.xxhash64(score), "n_chunks")).alias("seed")
        )
        .agg(
            F.sum(count).alias("size"),
            F.sort_array(F.collect_list(F.struct(score, count))).alias("values"),
        )
    )
    group_chunks = chunks.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("seed", "size"))).alias("chunks")
    )
    group_chunks = group_chunks.select(
        *by, F.xxhash64(*by).alias("group_seed"), "chunks.seed", "chunks.size"
    )
    quota_schema = chunks.select(*by, "seed", F.array("size").alias("quotas")).schema
    allocated_chunks = chunks.join(
        group_chunks.mapInPandas(_allocate_draws, quota_schema), [*by, "seed"]
    )
    partial_sums = F.pandas_udf(_compute_resampled_sums, "array<double>")(
        "seed", "quotas", "values.score", "values.count"
    )
    totals = (
        allocated_chunks.select(
            *by, F.posexplode_outer(partial_sums).alias("resample", "part")
        )
        .groupBy(*by, "resample")
        .agg(_exact_sum(F.col("part")).alias("total"))
    )
    percentiles = totals.groupBy(*by).agg(
        F.percentile("total", _CI_QUANTILES).alias("limits")
    )
    low, high = (F.col("limits")[i] / F.col("n_participants") for i in range(2))
    return groups.join(percentiles, by).select(
        *by,
        "n_participants",
        "mean_score",
        F.least(low, "mean_score").alias("ci_low"),
        F.greatest(high, "mean_score").alias("ci_high"),
    )


def _exact_sum(value: Column) -> Column:
    """Sum using decimal arithmetic so that rounding does not depend on row order."""
    return F.sum(value.cast("decimal(28,12)")).cast("double")


def _create_rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(int(seed) % 2**64)


def _allocate_draws(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield one row per chunk of each group, with the number of draws allocated to it in each resample."""
    for batch in batches:
        for group in batch.to_dict("records"):
            rng = _create_rng(group.pop("group_seed"))
            sizes = group.pop("size")
            remaining_size = sizes.sum()
            remaining_draws = np.full(N_RESAMPLES, remaining_size)
            for seed, size in zip(group.pop("seed"), sizes):
                quotas = rng.binomial(remaining_draws, size / remaining_size)
                remaining_draws = remaining_draws - quotas
                remaining_size = remaining_size - size
                yield pd.DataFrame([group | {"seed": seed, "quotas": quotas}])


def _compute_resampled_sums(
    seeds: pd.Series, quotas: pd.Series, scores: pd.Series, counts: pd.Series
) -> pd.Series:
    """Return, for each chunk, the sum of the scores drawn from it in each resample."""
    chunks = zip(seeds, quotas, scores, counts)
    return pd.Series(
        [
            _create_rng(seed).multinomial(draws, n / n.sum()) @ values
            for seed, draws, values, n in chunks
        ]
    )
