"""Tests for the statistical score models, checked against NumPy reference computations on the full matrix."""

from itertools import product

import numpy as np
import pytest

from cohortframe.model.dictionary import FIELDS, INTEGER_SCORES
from cohortframe.model.instruments import BFI
from cohortframe.operators import clustering
from cohortframe.operators.multivariate import DEPRESSION_PREDICTORS
from cohortframe.plans.analysis import jobs
from tests.tables import study_tables


def generate_correlated_scores(n_participants, names=INTEGER_SCORES):
    rng = np.random.default_rng(0)
    low, high = np.array([FIELDS[name].bounds for name in names]).T
    latent = rng.normal(
        rng.normal(size=(n_participants, 3)) @ rng.normal(size=(3, len(names)))
    )
    return ((low + high) / 2 + latent * (high - low) / 12).round().clip(low, high)


def matrix_to_records(matrix, names=INTEGER_SCORES):
    return [
        {name: None if np.isnan(value) else value for name, value in zip(names, row)}
        for row in matrix
    ]


def collect_column_ordered_by_id(df, column):
    return np.array(
        [row[column] for row in df.orderBy("participant_id").collect()], dtype=float
    )


def test_pca_loadings_and_mahalanobis_outliers_match_numpy(spark, data_dir):
    matrix = generate_correlated_scores(300)
    matrix[0] = [
        FIELDS[name].bounds[index % 2] for index, name in enumerate(INTEGER_SCORES)
    ]
    input_dir = data_dir(**study_tables([*matrix_to_records(matrix), {"kss": 3}]))

    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(matrix.T))
    loadings = jobs.score_components(spark, input_dir).collect()
    assert len(loadings) == 45
    for component, name, n_participants, eigenvalue, loading in loadings:
        expected = eigenvectors[:, -component] * np.sqrt(eigenvalues[-component])
        expected *= np.sign(max(expected, key=abs))
        assert (n_participants, eigenvalue) == (
            300,
            pytest.approx(eigenvalues[-component]),
        )
        assert loading == pytest.approx(expected[INTEGER_SCORES.index(name)])

    centred = matrix - matrix.mean(axis=0)
    squared_distances = (centred @ np.linalg.inv(np.cov(matrix.T)) * centred).sum(
        axis=1
    )
    outliers_df = jobs.score_profile_outliers(spark, input_dir)
    assert collect_column_ordered_by_id(outliers_df, "distance_sq") == pytest.approx(
        squared_distances
    )
    assert collect_column_ordered_by_id(outliers_df, "is_outlier")[0] == 1


def test_depression_score_prediction_matches_least_squares(spark, data_dir):
    names = [*DEPRESSION_PREDICTORS, "ces_d"]
    matrix = generate_correlated_scores(200, names)
    matrix[:, -1] = (3 * matrix[:, 0] - 130 + matrix[:, -1] // 9).clip(0, 60)
    matrix[:40, -1] = np.nan
    design = np.column_stack([np.ones(200), matrix[:, :-1]])
    expected = (design @ np.linalg.lstsq(design[40:], matrix[40:, -1])[0]).clip(0, 60)
    result = jobs.predict_depression_score(
        spark,
        data_dir(**study_tables([*matrix_to_records(matrix, names), {"ces_d": 3}])),
    )
    assert expected.min() == 0
    assert collect_column_ordered_by_id(result, "predicted") == pytest.approx(expected)
    assert collect_column_ordered_by_id(result, "completed") == pytest.approx(
        [*expected[:40], *matrix[40:, -1]]
    )


def test_collinear_or_constant_scores_return_empty_or_null_results(spark, data_dir):
    rows = [
        row | {"stai_t_state": 100 - row["stai_t_trait"], "bfi_ope": 7}
        for row in matrix_to_records(generate_correlated_scores(60))
    ]
    input_dir = data_dir(**study_tables(rows))
    assert jobs.score_components(spark, input_dir).isEmpty()
    assert jobs.score_moments_with_gaps(spark, input_dir).isEmpty()
    assert (
        jobs.score_profile_outliers(spark, input_dir).drop("participant_id").collect()
        == [(None, None)] * 60
    )
    assert (
        jobs.predict_depression_score(spark, input_dir).select("predicted").collect()
        == [(None,)] * 60
    )


def test_moments_with_missing_values_have_zero_log_likelihood_gradient(spark, data_dir):
    names = sorted(BFI.scores)
    matrix = generate_correlated_scores(300, names)
    matrix[np.random.default_rng(1).random(matrix.shape) < 0.3] = np.nan
    matrix[matrix[:, 0] > 13, 1] = np.nan
    mean, covariance = np.zeros(5), np.zeros((5, 5))
    for row in jobs.score_moments_with_gaps(
        spark, data_dir(**study_tables([*matrix_to_records(matrix, names), {}]))
    ).collect():
        a = names.index(row["score_a"])
        b = names.index(row["score_b"])
        mean[[a, b]], covariance[[a, b], [b, a]] = (row["mean_a"], row["mean_b"]), row[
            "covariance"
        ]
        assert row["n_participants"] == (~np.isnan(matrix)).any(axis=1).sum()
    mean_gradient = np.zeros(5)
    covariance_gradient = np.zeros((5, 5))
    for row in matrix:
        observed = np.flatnonzero(~np.isnan(row))
        precision = np.linalg.inv(covariance[np.ix_(observed, observed)])
        weighted_residual = precision @ (row - mean)[observed]
        mean_gradient[observed] += weighted_residual
        covariance_gradient[np.ix_(observed, observed)] += (
            np.outer(weighted_residual, weighted_residual) - precision
        )
    assert (
        np.abs(mean_gradient).max() < 1e-6 and np.abs(covariance_gradient).max() < 1e-6
    )


def test_pooled_effects_solve_the_estimating_equation(spark, data_dir):
    rng = np.random.default_rng(0)
    rows = [
        {
            "lab": lab,
            "sex": sex,
            "ces_d": rng.integers(10) + 3 * lab * (sex == "f"),
            "kss": 1 + participant % 3,
        }
        for lab, sex in product(range(8), "fmo")
        for participant in range(3 + 5 * lab)
    ]
    small_lab_rows = [
        {"lab": "few", "sex": sex, "ces_d": score}
        for sex, score in zip("fmm", (1, 2, 3))
    ]
    constant_rows = [
        {"lab": "flat", "sex": sex, "ces_d": 5, "bis": 10 + index}
        for index, sex in enumerate("ffmm")
    ]
    pooled = jobs.pooled_lab_effect(
        spark, data_dir(**study_tables(rows + small_lab_rows + constant_rows))
    ).collect()
    assert {row["score_name"]: row["tau2"] > 0 for row in pooled} == {
        "ces_d": True,
        "kss": False,
    }
    for name, n_labs, effect, standard_error, tau2, q_statistic in pooled:
        groups = [
            [
                np.array(
                    [
                        row[name]
                        for row in rows
                        if (row["lab"], row["sex"]) == (lab, sex)
                    ]
                )
                for sex in "fm"
            ]
            for lab in range(8)
        ]
        effects = np.array([women.mean() - men.mean() for women, men in groups])
        variances = np.array(
            [sum(group.var(ddof=1) / len(group) for group in lab) for lab in groups]
        )
        weights = 1 / (variances + tau2)
        assert (n_labs, effect) == (
            8,
            pytest.approx(np.average(effects, weights=weights), abs=1e-12),
        )
        assert standard_error == pytest.approx(weights.sum() ** -0.5)
        assert weights @ (effects - effect) ** 2 == pytest.approx(
            min(7, q_statistic), rel=1e-10
        )
        fixed_effect = np.average(effects, weights=1 / variances)
        assert q_statistic == pytest.approx(
            (effects - fixed_effect) ** 2 @ (1 / variances)
        )


@pytest.mark.parametrize("in_chunks", [False, True])
def test_bootstrap_intervals_approximate_reference_with_more_resamples(
    request, spark, data_dir, in_chunks
):
    if in_chunks:
        request.getfixturevalue("large_plans")
    rng = np.random.default_rng(0)
    rows = [
        {
            "replication": study,
            "ces_d": min(rng.geometric(0.1), 60),
            "ehi_lq": 100 - 200 * rng.beta(1, 6),
        }
        for study in ["large"] * 200 + ["small"] * 20 + ["too small"] * 19 + [None] * 30
    ]
    intervals = sorted(
        jobs.bootstrap_score_means(spark, data_dir(**study_tables(rows))).collect()
    )
    assert [row[:2] for row in intervals] == list(
        product(["large", "small"], ["ces_d", "ehi_lq"])
    )
    for study, name, n_participants, mean, low, high in intervals:
        values = np.array([row[name] for row in rows if row["replication"] == study])
        expected_ci = np.percentile(
            rng.choice(values, (40_000, len(values))).mean(axis=1), [2.5, 97.5]
        )
        assert (n_participants, mean) == (len(values), pytest.approx(values.mean()))
        assert [low, high] == pytest.approx(
            expected_ci, abs=0.35 * values.std(ddof=1) / np.sqrt(len(values))
        )
    assert (
        sorted(
            jobs.bootstrap_score_means(
                spark, data_dir(**study_tables(rows[::-1]))
            ).collect()
        )
        == intervals
    )


def compute_kmeans_cost(matrix, centroids):
    for _ in range(60):
        squared_distances = ((matrix[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                matrix[squared_distances.argmin(axis=1) == cluster].mean(axis=0)
                for cluster in range(3)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_profile_clustering_is_near_optimal_and_independent_of_row_order(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(clustering, "SEED_VECTORS", 300)
    matrix = generate_correlated_scores(1500, BFI.scores)
    tables = study_tables(matrix_to_records(matrix, BFI.scores))
    result = jobs.personality_profiles(spark, data_dir(**tables))
    profiles = collect_column_ordered_by_id(result, "profile").astype(int) - 1
    distances = np.linalg.norm(
        matrix[:, None] - [matrix[profiles == p].mean(axis=0) for p in range(3)], axis=2
    )
    assert collect_column_ordered_by_id(result, "distance") == pytest.approx(
        distances[np.arange(1500), profiles]
    )
    assert (distances.argmin(axis=1) == profiles).mean() >= 0.99
    rng = np.random.default_rng(0)
    distinct_vectors = np.unique(matrix, axis=0)
    min_cost = min(
        compute_kmeans_cost(matrix, rng.choice(distinct_vectors, 3, replace=False))
        for _ in range(20)
    )
    assert (
        collect_column_ordered_by_id(result, "distance") ** 2
    ).sum() <= 1.05 * min_cost
    reversed_input_dir = data_dir(**{name: rows[::-1] for name, rows in tables.items()})
    assert sorted(
        jobs.personality_profiles(spark, reversed_input_dir).collect()
    ) == sorted(result.collect())


@pytest.mark.parametrize("levels", [[5], [5, 5, 6], [5] * 50 + [6, 21]])
def test_low_cardinality_input_yields_one_profile_per_distinct_vector(
    spark, data_dir, levels
):
    input_dir = data_dir(
        **study_tables([dict.fromkeys(BFI.scores, level) for level in levels])
    )
    actual = (
        jobs.personality_profiles(spark, input_dir)
        .select("profile", "distance")
        .distinct()
        .collect()
    )
    assert sorted(actual) == [(profile + 1, 0.0) for profile in range(len(set(levels)))]
