"""K-means over score vectors, with results that do not depend on row order or partitioning.

Vectors are deduplicated and weighted by their count. A small weighted sample is used only for initialization. All
initializations are refined with Lloyd's algorithm and compared on the full dataset, in one aggregation per iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.errors import NotConvergedError
from cohortframe.functions.expressions import constant, let
from cohortframe.model.dictionary import ID_COLUMN
from cohortframe.scaling.scratch import materialize

SEED_VECTORS = 2_000

# A fit has converged when at most this fraction of participants would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.005

_N_STARTS = 12
_MAX_ITERATIONS = 200


def cluster_profiles(
    participants: DataFrame, scores: Sequence[str], n_clusters: int
) -> DataFrame:
    """Cluster participants with complete ``scores``, returning a 1-based ``profile`` and ``distance`` to its mean."""
    complete_df = materialize(participants.select(ID_COLUMN, *scores).dropna())
    vectors = materialize(complete_df.groupBy(*scores).count())
    points, weights = _priority_sample(vectors, scores)
    if len(points) == 0:
        return complete_df.select(
            ID_COLUMN, F.lit(1).alias("profile"), F.lit(0.0).alias("distance")
        )
    rng = np.random.default_rng(0)
    starts = [
        _fit_sample(points, weights, min(n_clusters, len(points)), rng)
        for _ in range(_N_STARTS)
    ]
    centres, means, *_ = min(
        _refine_centres(vectors, scores, starts), key=lambda fit: fit.scatter
    )
    assigned_df = complete_df.withColumn("profile", _nearest_cluster(centres, scores))
    distance = F.sqrt(F.element_at(_squared_distances(means, scores), F.col("profile")))
    return assigned_df.select(ID_COLUMN, "profile", distance.alias("distance"))


def _squared_distances(centres: np.ndarray, scores: Sequence[str]) -> Column:
    sql_exprs = (
        " + ".join(
            f"pow({name} - {float(coord)!r}D, 2)" for name, coord in zip(scores, centre)
        )
        for centre in centres
    )
    return F.array(*map(F.expr, sql_exprs))


def _nearest_cluster(centres: np.ndarray, scores: Sequence[str]) -> Column:
    distances = _squared_distances(centres, scores)
    return F.array_position(distances, F.array_min(distances)).cast("int")


class _KMeansFit(NamedTuple):
    """The cluster ``means`` and within-cluster sum of squares (``scatter``) after assigning points to ``centres``."""

    centres: np.ndarray
    means: np.ndarray
    scatter: float
    moved_share: float


def _refine_centres(
    vectors: DataFrame, scores: Sequence[str], starts: Sequence[np.ndarray]
) -> Iterator[_KMeansFit]:
    """Yield the fit for each initialization once it converges or another iteration would leave a cluster empty."""
    active_fits = _lloyd_step(vectors, scores, [(start, start) for start in starts])
    for _ in range(_MAX_ITERATIONS):
        fit_pairs, active_fits = (
            zip(
                active_fits,
                _lloyd_step(
                    vectors, scores, [(fit.means, fit.centres) for fit in active_fits]
                ),
            ),
            [],
        )
        for fit, next_fit in fit_pairs:
            if next_fit.moved_share <= CONVERGENCE_THRESHOLD or len(
                next_fit.means
            ) < len(fit.means):
                yield fit
            else:
                active_fits.append(next_fit)
        if not active_fits:
            return
    raise NotConvergedError(f"the clusters still move after {_MAX_ITERATIONS} steps")


def _lloyd_step(
    vectors: DataFrame,
    scores: Sequence[str],
    centre_pairs: Sequence[tuple[np.ndarray, np.ndarray]],
) -> list[_KMeansFit]:
    """Run one Lloyd iteration per (current, previous) pair of centres, recording the fraction of reassignments."""
    count, vector = F.col("count"), F.array(*scores)

    def assign_cluster(centres: Column) -> Column:
        def squared_distance(centre: Column) -> Column:
            return sum(F.pow(vector[i] - centre[i], 2) for i in range(len(scores)))

        return let(
            F.transform(centres, squared_distance),
            lambda dists: F.array_position(dists, F.array_min(dists)),
        )

    pairs_literal = constant(
        np.array(centre_pairs).tolist(), "array<array<array<array<double>>>>"
    )
    assigned_df = vectors.select(
        "*",
        F.posexplode(
            F.transform(pairs_literal, lambda pair: F.transform(pair, assign_cluster))
        ),
    )
    cluster_stats = assigned_df.groupBy("pos", F.col("col")[0]).agg(
        F.sum(count),
        F.sum(F.when(F.col("col")[0] != F.col("col")[1], count).otherwise(0)),
        F.sum(count * sum(F.col(score) * F.col(score) for score in scores)),
        *(F.sum(count * F.col(score)) for score in scores),
    )
    rows = np.array(sorted(cluster_stats.collect()), dtype=float)
    fits = []
    for pair_index, (centres, _) in enumerate(centre_pairs):
        sizes, n_reassigned, sums_of_squares, *totals = rows[
            rows[:, 0] == pair_index, 2:
        ].T
        inertia = sums_of_squares.sum() - (np.square(totals) / sizes).sum()
        fits.append(
            _KMeansFit(
                centres, (totals / sizes).T, inertia, n_reassigned.sum() / sizes.sum()
            )
        )
    return fits


def _priority_sample(
    vectors: DataFrame, scores: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a weighted priority sample of at most ``SEED_VECTORS`` vectors (Duffield, Lund and Thorup 2007)."""
    uniform = (F.pmod(F.xxhash64(*scores), F.lit(2**32)) + 1) / 2**32
    priority_df = vectors.select(
        *scores, "count", (F.col("count") / uniform).alias("priority")
    )
    top = np.array(
        priority_df.orderBy(F.desc("priority"), *scores).take(SEED_VECTORS + 1)
    ).reshape(-1, len(scores) + 2)
    threshold = top[SEED_VECTORS, -1] if len(top) > SEED_VECTORS else 0.0
    return top[:SEED_VECTORS, :-2], np.maximum(top[:SEED_VECTORS, -2], threshold)


def _sample_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def _fit_sample(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means on the sample with k-means++ initialization, stopping early if a cluster would become empty."""
    centres, sampling_weights = points[:0], weights
    for _ in range(n_clusters):
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _sample_distances(points, centres).min(axis=1)
    labels = _sample_distances(points, centres).argmin(axis=1)
    for _ in range(_MAX_ITERATIONS):
        membership = np.eye(n_clusters)[labels] * weights[:, None]
        means = membership.T @ points / membership.sum(axis=0)[:, None]
        previous_labels = labels
        labels = _sample_distances(points, means).argmin(axis=1)
        if len(np.unique(labels)) < n_clusters:
            break
        centres = means
        if np.array_equal(previous_labels, labels):
            break
    return centres
