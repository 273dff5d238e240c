"""Test each score for measurement invariance across labs and language versions of its instrument.

Four nested one-factor models are fitted to the groups' item means and covariances by maximum likelihood. Each adds
equality constraints across groups: none (configural), loadings (metric), intercepts (scalar), and residual
variances (strict). Group means can be compared if the scalar model holds (Meredith 1993).

Spark aggregates the sheets into one cross-product matrix per score and lab, so fitting needs no row-level data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.operators.common_items import align_item_order
from cohortframe.operators.reliability import get_complete_ratings
from cohortframe.scaling.joins import stored_lookup_join
from cohortframe.scaling.products import (
    compute_cross_products,
    compute_mean_and_covariance,
    to_product_matrix,
)
from cohortframe.scaling.scratch import materialize

MODELS = ("configural", "metric", "scalar", "strict")
GROUPINGS = ("lab", "item_order", "language")

# A model holds if the previous one does and the comparative fit index (CFI) drops by no more than this (Cheung and
# Rensvold 2002). The configural model must itself reach the conventional CFI cutoff (Hu and Bentler 1999).
MAX_CFI_DROP = 0.01
MIN_CFI = 0.95

# Minimum number of complete sheets for a group to be fitted separately.
MIN_SHEETS = 50

_SCALE_KEYS = ["score_name", "item_set"]
_FIT_COLUMNS = {
    **dict.fromkeys((*_SCALE_KEYS, "grouping", "model"), "string"),
    **dict.fromkeys(("n_groups", "n_responses", "n_pooled", "n_untested"), "bigint"),
    "chi_square": "double",
    "df": "bigint",
    "cfi": "double",
    "holds": "boolean",
}
_OUTPUT_COLUMNS = _FIT_COLUMNS | {"pooled_groups": "array<string>"}
_MIN_VARIANCE = 1e-9
# EM slows down near zero variance, so convergence is checked after rounds that each double the total iteration count.
_ITERATIONS_PER_ROUND = [32, *(32 << exponent for exponent in range(9))]
_MIN_IMPROVEMENT = 0.05
# In a small group, the loadings of a scale with at most this many items may have any sign pattern.
_SHORT_SCALE_ITEMS = 4


class InvarianceResult(NamedTuple):
    """The model ``fits``, the groups that were ``pooled``, and the groupings that were left ``untested``."""

    fits: DataFrame
    pooled: DataFrame
    untested: DataFrame


class GroupMoments(NamedTuple):
    """Sample sizes, item means and item covariances, with the group as the first axis."""

    sizes: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


class _FactorModel(NamedTuple):
    """One-factor model parameters, with the initialization and the group as the first two axes."""

    loadings: np.ndarray
    intercepts: np.ndarray
    residuals: np.ndarray
    mean: np.ndarray
    variance: np.ndarray


def measurement_invariance(
    responses: DataFrame,
    labs: DataFrame,
    item_map: DataFrame | None = None,
    languages_df: DataFrame | None = None,
) -> InvarianceResult:
    """Fit each ``model`` per score, ``item_set`` and ``grouping`` that has at least two groups to compare.

    A null group key forms its own group. Groups that are too small or have too little variance to be fitted separately
    are pooled. If the pooled group cannot be fitted either, its sheets are counted in ``n_untested``.
    """
    cells = compute_cross_products(
        align_item_order(get_complete_ratings(responses, labs), item_map),
        [*_SCALE_KEYS, "lab", "item_order"],
    )
    if languages_df is None:
        cells = cells.withColumn("language", F.lit(None).cast("string"))
    else:
        cells = stored_lookup_join(
            cells, languages_df.select("lab", "language"), ["lab"]
        )
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in _OUTPUT_COLUMNS.items()
    )
    by_scale = cells.repartition(
        responses.sparkSession.sparkContext.defaultParallelism, *_SCALE_KEYS
    ).groupBy(*_SCALE_KEYS)
    results_df = materialize(by_scale.applyInPandas(_test_scale_invariance, schema))
    model = F.col("model")
    groupings_df = results_df.where(model.isNull() | (model == MODELS[0]))
    return InvarianceResult(
        results_df.where(model.isNotNull()).select(*_FIT_COLUMNS),
        groupings_df.select(
            *_SCALE_KEYS,
            "grouping",
            F.explode("pooled_groups").alias("group"),
            "n_untested",
        ),
        groupings_df.where(model.isNull()).select(
            *_SCALE_KEYS, "grouping", "n_groups", "n_responses", "n_untested"
        ),
    )


def _test_scale_invariance(cells: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for grouping in GROUPINGS:
        matrices = {
            None if pd.isna(name) else name: to_product_matrix(
                group.groupby("cell", as_index=False)["total"].sum()
            )
            for name, group in cells.groupby(grouping, dropna=False)
        }
        keys = cells[_SCALE_KEYS].iloc[0].to_dict() | {"grouping": grouping}
        rows += (keys | row for row in _test_group_invariance(matrices))
    return pd.DataFrame(
        [[row.get(name) for name in _OUTPUT_COLUMNS] for row in rows],
        columns=list(_OUTPUT_COLUMNS),
    )


def _test_group_invariance(matrices: Mapping[str | None, np.ndarray]) -> list[dict]:
    moments = {name: _compute_moments(matrix) for name, matrix in matrices.items()}
    pooled_names = [name for name in matrices if moments[name] is None]
    pooled_moments = (
        _compute_moments(sum(matrices[name] for name in pooled_names))
        if pooled_names
        else None
    )
    groups = [group for group in (*moments.values(), pooled_moments) if group]
    summary = {
        "n_groups": len(groups),
        "n_responses": int(sum(size for size, _, _ in groups)),
        "n_pooled": len(pooled_names),
        "n_untested": (
            0
            if pooled_moments
            else int(sum(matrices[name][0, 0] for name in pooled_names))
        ),
        "pooled_groups": pooled_names,
    }
    if len(groups) < 2:
        return [summary]
    return [
        summary | fit
        for fit in compare_models(GroupMoments(*map(np.array, zip(*groups))))
    ]


def _compute_moments(cross_products: np.ndarray) -> tuple | None:
    """Return a group's size, item means and item covariances, or None if no model can be fitted to them."""
    mean, covariance = compute_mean_and_covariance(cross_products, ddof=0)
    is_estimable = (
        cross_products[0, 0] >= MIN_SHEETS
        and np.linalg.eigvalsh(covariance)[0] > _MIN_VARIANCE
    )
    return (cross_products[0, 0], mean, covariance) if is_estimable else None


def compare_models(groups: GroupMoments) -> Iterator[dict]:
    """Yield the fit statistics of each model, compared against the previous model.

    If a model does not converge, its ``chi_square`` and ``cfi`` are None, as is ``holds`` for it and all later models.
    """
    n_groups, n_items = groups.means.shape
    baseline_chi_square = _compute_chi_squares(
        groups, groups.means, groups.covariances * np.eye(n_items)
    ).sum()
    baseline_noncentrality = (
        baseline_chi_square - n_groups * n_items * (n_items - 1) / 2
    )
    n_constraints = (n_groups - 1) * np.cumsum([0, n_items - 1, n_items - 1, n_items])
    cfi_threshold, holds = MIN_CFI, True
    for model, dof in zip(
        MODELS, n_groups * n_items * (n_items - 3) // 2 + n_constraints
    ):
        if (chi_square := _least_chi_square(groups, model)) is None:
            cfi = holds = None
        else:
            noncentrality = max(chi_square - dof, 0.0)
            cfi = (
                1 - noncentrality / max(baseline_noncentrality, noncentrality)
                if noncentrality
                else 1.0
            )
            cfi_threshold, holds = cfi - MAX_CFI_DROP, holds and bool(
                cfi >= cfi_threshold
            )
        yield {
            "model": model,
            "chi_square": chi_square,
            "df": dof,
            "cfi": cfi,
            "holds": holds,
        }


def _compute_chi_squares(
    groups: GroupMoments, means: np.ndarray, covariances: np.ndarray
) -> np.ndarray:
    """Compute each group's likelihood ratio statistic against the saturated model."""
    offsets = groups.means - means
    scatter = groups.covariances + offsets[..., None] * offsets[..., None, :]
    log_ratio = (
        np.linalg.slogdet(covariances)[1] - np.linalg.slogdet(groups.covariances)[1]
    )
    discrepancy = (
        log_ratio
        + np.einsum("...ii", np.linalg.solve(covariances, scatter))
        - offsets.shape[-1]
    )
    return groups.sizes * np.maximum(discrepancy, 0)


def _least_chi_square(groups: GroupMoments, model: str) -> float | None:
    """Run EM from several initializations at once and return the lowest chi-square, or None if it does not converge."""
    factors = _initialize_factors(groups)
    best = np.inf
    for n_steps in _ITERATIONS_PER_ROUND:
        for _ in range(n_steps):
            factors = _em_step(groups, model, factors)
        loadings, intercepts, residuals, mean, variance = factors
        implied_cov = (loadings * variance)[..., None] * loadings[..., None, :]
        implied_cov = implied_cov + residuals[..., None] * np.eye(loadings.shape[-1])
        chi_squares = _compute_chi_squares(
            groups, intercepts + loadings * mean, implied_cov
        )
        # The configural model shares no parameters across groups, so each group can use its own best initialization.
        previous = best
        best = float(
            chi_squares.min(axis=0).sum()
            if model == MODELS[0]
            else chi_squares.sum(axis=1).min()
        )
        if previous - best < _MIN_IMPROVEMENT * (1 + best / 100):
            return best
    return None


def _initialize_factors(groups: GroupMoments) -> _FactorModel:
    """Initialize from equal loadings, the top two pooled principal components and, for short scales, all sign patterns."""
    variances = np.einsum("gii->gi", groups.covariances)
    n_items = groups.means.shape[1]
    correlations = groups.covariances / np.sqrt(
        variances[:, :, None] * variances[:, None, :]
    )
    components = np.linalg.eigh(np.average(correlations, axis=0, weights=groups.sizes))[
        1
    ].T[-2:]
    signs = list(
        product(
            [1], *[(1, -1) if n_items <= _SHORT_SCALE_ITEMS else (1,)] * (n_items - 1)
        )
    )
    std_loadings = np.vstack(
        [
            0.7 * np.array(signs),
            0.9 * components / np.abs(components).max(axis=1)[:, None],
        ]
    )[:, None]
    zeros = np.zeros((len(std_loadings), len(variances), 1))
    return _FactorModel(
        std_loadings * np.sqrt(variances),
        groups.means + zeros,
        (1 - std_loadings**2) * variances,
        zeros,
        zeros + 1,
    )


def _em_step(groups: GroupMoments, model: str, factors: _FactorModel) -> _FactorModel:
    """Run one expectation-maximization (EM) iteration."""
    loadings, intercepts, residuals, mean, variance = factors
    sizes, means = groups.sizes[:, None], groups.means

    def pool_if_constrained(
        first_constrained_model: str, values: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        if MODELS.index(model) < MODELS.index(first_constrained_model):
            return values
        return (weights * values).sum(axis=-2, keepdims=True) / weights.sum(
            axis=-2, keepdims=True
        )

    posterior_variance = 1 / (
        1 / variance + (loadings**2 / residuals).sum(axis=-1, keepdims=True)
    )
    score_weights = posterior_variance * loadings / residuals
    mean = mean + (score_weights * (means - intercepts - loadings * mean)).sum(
        axis=-1, keepdims=True
    )
    item_factor_cov = (groups.covariances @ score_weights[..., None])[..., 0]
    variance = np.maximum(
        posterior_variance
        + (score_weights * item_factor_cov).sum(axis=-1, keepdims=True),
        _MIN_VARIANCE,
    )

    weights = sizes / residuals
    item_centre = pool_if_constrained("scalar", means, weights)
    factor_centre = pool_if_constrained("scalar", mean, weights)
    item_shift = means - item_centre
    factor_shift = mean - factor_centre
    loadings = pool_if_constrained(
        "metric", item_factor_cov + item_shift * factor_shift, weights
    )
    loadings = loadings / pool_if_constrained(
        "metric", variance + factor_shift**2, weights
    )
    unexplained_variance = (
        np.einsum("gii->gi", groups.covariances)
        - 2 * loadings * item_factor_cov
        + loadings**2 * variance
    )
    residuals = pool_if_constrained(
        "strict",
        unexplained_variance + (item_shift - loadings * factor_shift) ** 2,
        sizes,
    )
    intercepts = item_centre - loadings * factor_centre
    return _FactorModel(
        loadings, intercepts, np.maximum(residuals, _MIN_VARIANCE), mean, variance
    )
