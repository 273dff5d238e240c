"""Linear models of the integer scores. Each is fitted from cross-products aggregated in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.errors import NotConvergedError
from cohortframe.functions.expressions import without_whole_stage_codegen
from cohortframe.model.dictionary import FIELDS, ID_COLUMN, INTEGER_SCORES
from cohortframe.scaling.products import (
    collect_cross_products,
    compute_mean_and_covariance,
)
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import create_literal_df

N_COMPONENTS = 3
DEPRESSION_PREDICTORS = (
    "stai_t_trait",
    "stai_t_state",
    "bfi_neg",
    "panas_s_na",
    "panas_s_pa",
)

# The 0.999 quantile of the chi-square distribution with 15 degrees of freedom.
OUTLIER_DISTANCE_SQ = 37.697

_EM_TOLERANCE = 1e-12
_MAX_EM_ITERATIONS = 20_000


def _compute_cross_products(df: DataFrame, scores: Sequence[str]) -> np.ndarray:
    """Compute the cross-product matrix over rows with no null ``scores``, with a leading intercept column."""
    complete_df = df.dropna(subset=list(scores)).select(
        F.array(*scores).alias("values")
    )
    return collect_cross_products(complete_df).get((), np.zeros((len(scores) + 1,) * 2))


def _has_full_rank(products: np.ndarray) -> bool:
    """Check for full rank by exact Gaussian elimination. The products are integers, so no tolerance is needed."""
    submatrix = np.vectorize(Fraction, otypes=[object])(products)
    while len(submatrix) and submatrix[0, 0] > 0:
        submatrix = (
            submatrix[1:, 1:]
            - np.outer(submatrix[1:, 0], submatrix[0, 1:]) / submatrix[0, 0]
        )
    return len(submatrix) == 0


def _linear_combination(
    intercept: float, weights: Sequence[float], scores: Sequence[str]
) -> Column:
    terms = (f"{float(weight)!r}D * {score}" for weight, score in zip(weights, scores))
    return F.expr(" + ".join([f"{float(intercept)!r}D", *terms]))


def compute_principal_components(participants: DataFrame) -> DataFrame:
    """Compute the loadings of the integer scores on the leading principal components of their correlation matrix.

    The result is empty if a score is constant or too few participants have all scores.
    """
    products = _compute_cross_products(participants, INTEGER_SCORES)
    rows = []
    count = int(products[0, 0])
    all_scores_vary = all(
        _has_full_rank(products[np.ix_([0, i], [0, i])])
        for i in range(1, len(products))
    )
    if count > N_COMPONENTS and all_scores_vary:
        _, covariance = compute_mean_and_covariance(products)
        stddev = np.sqrt(np.diag(covariance))
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddev, stddev)
        )
        for component in range(1, N_COMPONENTS + 1):
            eigenvalue = max(eigenvalues[-component], 0.0)
            vector = eigenvectors[:, -component]
            loadings = (
                vector * np.sign(vector[np.abs(vector).argmax()]) * np.sqrt(eigenvalue)
            )
            base_row = {
                "component": component,
                "n_participants": count,
                "eigenvalue": eigenvalue,
            }
            rows += (
                base_row | {"score_name": name, "loading": value}
                for name, value in zip(INTEGER_SCORES, loadings)
            )
    schema = "component int, score_name string, n_participants bigint, eigenvalue double, loading double"
    return create_literal_df(participants.sparkSession, rows, schema)


def detect_profile_outliers(participants: DataFrame) -> DataFrame:
    """Flag outliers by squared Mahalanobis distance among participants who have all integer scores.

    The distance is null if the covariance matrix is singular.
    """
    complete_df = materialize(participants.select(ID_COLUMN, *INTEGER_SCORES).dropna())
    products = _compute_cross_products(complete_df, INTEGER_SCORES)
    distance_sq = F.lit(None).cast("double")
    if _has_full_rank(products):
        mean, covariance = compute_mean_and_covariance(products)
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        whitened = (
            _linear_combination(-row @ mean, row[: i + 1], INTEGER_SCORES)
            for i, row in enumerate(whitening)
        )
        distance_sq = sum(coordinate**2 for coordinate in whitened)
    distances = complete_df.select(
        without_whole_stage_codegen(F.col(ID_COLUMN)).alias(ID_COLUMN),
        distance_sq.alias("distance_sq"),
    )
    return distances.withColumn(
        "is_outlier", F.col("distance_sq") > OUTLIER_DISTANCE_SQ
    )


def predict_score(
    participants: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Predict ``target`` by least squares, clipped to its valid range, for participants who have all ``predictors``.

    ``completed`` is the observed score, falling back to the prediction. Predictions are null if the fit has no unique
    solution.
    """
    eligible_df = materialize(
        participants.select(ID_COLUMN, target, *predictors).dropna(
            subset=list(predictors)
        )
    )
    products = _compute_cross_products(eligible_df, [*predictors, target])
    predicted = F.lit(None).cast("double")
    if _has_full_rank(products[:-1, :-1]):
        intercept, *weights = np.linalg.solve(products[:-1, :-1], products[:-1, -1])
        low, high = FIELDS[target].bounds
        predicted = F.least(
            F.greatest(_linear_combination(intercept, weights, predictors), F.lit(low)),
            F.lit(high),
        )
    return eligible_df.select(
        ID_COLUMN,
        target,
        predicted.alias("predicted"),
        F.coalesce(target, predicted).alias("completed"),
    )


def estimate_moments_with_missing(
    participants: DataFrame, scores: Sequence[str]
) -> DataFrame:
    """Estimate maximum-likelihood means and covariances of multivariate normal scores with missing values.

    Every participant with at least one score contributes. The cross-products per missingness pattern are sufficient
    statistics, so the EM iterations never rescan the data. The result is empty unless the complete cases have a
    positive definite covariance matrix.
    """
    pattern = F.concat(
        *(F.col(score).isNotNull().cast("int").cast("string") for score in scores)
    )
    values = F.array(*(F.zeroifnull(score) for score in scores))
    observed_df = participants.dropna("all", subset=list(scores)).select(
        pattern.alias("pattern"), values.alias("values")
    )
    products_by_pattern = {
        pattern: products
        for (pattern,), products in collect_cross_products(
            observed_df, ["pattern"]
        ).items()
    }
    complete_products = products_by_pattern.get("1" * len(scores))
    rows = []
    if complete_products is not None and _has_full_rank(complete_products):
        products = _estimate_expected_products(products_by_pattern, complete_products)
        mean, covariance = compute_mean_and_covariance(products, ddof=0)
        rows = [
            {
                "score_a": scores[a],
                "score_b": scores[b],
                "n_participants": round(products[0, 0]),
            }
            | {"mean_a": mean[a], "mean_b": mean[b], "covariance": covariance[a, b]}
            for a, b in combinations_with_replacement(range(len(scores)), 2)
        ]
    schema = "score_a string, score_b string, n_participants bigint, mean_a double, mean_b double, covariance double"
    return create_literal_df(participants.sparkSession, rows, schema)


def _estimate_expected_products(
    products_by_pattern: Mapping[str, np.ndarray], initial_products: np.ndarray
) -> np.ndarray:
    """Run EM to convergence and return the expected complete-data cross-products, given the observed ones."""
    current = initial_products
    for _ in range(_MAX_EM_ITERATIONS):
        moments = current / current[0, 0]
        expected = np.zeros_like(initial_products)
        for pattern, products in products_by_pattern.items():
            observed_idx = np.flatnonzero([flag == "1" for flag in "1" + pattern])
            coefficients = np.linalg.solve(
                moments[np.ix_(observed_idx, observed_idx)], moments[observed_idx]
            )
            expected += (
                coefficients.T
                @ products[np.ix_(observed_idx, observed_idx)]
                @ coefficients
            )
            expected += products[0, 0] * (
                moments - moments[:, observed_idx] @ coefficients
            )
        current = (expected + expected.T) / 2
        if np.allclose(current / current[0, 0], moments, rtol=_EM_TOLERANCE, atol=0):
            return current
    raise NotConvergedError(
        f"the moments still move after {_MAX_EM_ITERATIONS} steps; too few people have several scores"
    )
