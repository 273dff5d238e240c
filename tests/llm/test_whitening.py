"""Test the contour-integration eigensolver against known spectra, and whitening against a NumPy reference."""

import numpy as np
import pyarrow as pa
import pytest

from cohortframe.errors import NotConvergedError
from cohortframe.llm import feast
from cohortframe.llm.queries import whitened_embeddings, build_whitening_report
from cohortframe.llm.whitening import fit_whitening, whiten
from tests.llm.corpora import table, add_colliding_columns

SPECTRA = {
    "crowded": np.linspace(60, 61, 64),
    "steep": np.logspace(6, -3, 24),
    "all equal": np.ones(40),
    "clusters": np.repeat([9, 5, 5 + 1e-11, 5 - 1e-7, 1], 10),
    "low rank": np.append([7, 3, 2], np.zeros(45)),
    "single": np.array([4.0]),
    "wide": np.random.default_rng(0).chisquare(3, 200),
}


def make_matrix_with_spectrum(eigenvalues, rotated=True):
    basis = (
        np.linalg.qr(np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)).Q
        if rotated
        else np.eye(len(eigenvalues))
    )
    return (basis * eigenvalues) @ basis.T


@pytest.mark.parametrize("rotated", [False, True])
@pytest.mark.parametrize("name", SPECTRA)
def test_finds_all_leading_eigenpairs(name, rotated):
    matrix = make_matrix_with_spectrum(SPECTRA[name], rotated)
    expected = np.sort(SPECTRA[name][SPECTRA[name] > 0])[::-1][:16]
    eigenvalues, eigenvectors = feast.leading_eigenpairs(matrix, 16)
    assert eigenvalues == pytest.approx(expected, rel=1e-9)
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(expected)), abs=1e-13
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-13 * expected[0]
    )


def test_inertia_counts_match_known_spectrum():
    shifts = np.linspace(-1, 15, 97)
    counts = feast.InertiaCounter(make_matrix_with_spectrum(SPECTRA["wide"])).n_above(
        shifts
    )
    assert counts.tolist() == (SPECTRA["wide"][:, None] > shifts).sum(axis=0).tolist()


def test_contour_projection_selects_eigenspace_within_interval():
    projector = feast.contour_projection(
        np.diag([1.0, 4.6, 5.0, 5.3, 9.0]), 4, 6, np.eye(5)
    )
    assert projector == pytest.approx(np.diag([0.0, 1, 1, 1, 0]), abs=1e-9)


def test_raises_when_projection_drops_an_eigenvector(monkeypatch):
    original_projection = feast.contour_projection
    monkeypatch.setattr(
        feast, "contour_projection", lambda *args: original_projection(*args)[:, :2]
    )
    with pytest.raises(NotConvergedError):
        feast.leading_eigenpairs(make_matrix_with_spectrum(np.array([3.0, 2, 1])), 3)


def make_vectors_df(spark, vectors, element_type):
    return table(
        spark,
        enumerate(vectors),
        {"vec_id": pa.int64(), "embedding": pa.list_(element_type)},
    )


def test_report_matches_brute_force_with_large_offset_and_duplicates(spark):
    rng = np.random.default_rng(2)
    distinct = (
        np.floor(rng.normal(size=(150, 20)) @ rng.normal(size=(20, 20)) * 9).astype(int)
        - 10**12
    )
    vectors = [*distinct.tolist(), *[distinct[0].tolist()] * 100]
    invalid_vectors = [None, [], [1, 2], [None] * 20]
    report = build_whitening_report(
        add_colliding_columns(
            make_vectors_df(spark, vectors + invalid_vectors, pa.int64())
        )
    ).toPandas()
    report = {
        name: column.to_numpy().reshape(250, 16)
        for name, column in report.sort_values(list(report)[:2]).items()
    }

    scaled_deviations = 150 * np.array(vectors) - distinct.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        scaled_deviations[:150].T @ scaled_deviations[:150] / 150**3
    )
    expected = (scaled_deviations / 150 @ eigenvectors / np.sqrt(eigenvalues))[:, ::-1][
        :, :16
    ]
    assert report["whitened"] * np.sign(
        report["whitened"][0] * expected[0]
    ) == pytest.approx(expected, abs=1e-9)
    assert report["explained"][0] == pytest.approx(
        eigenvalues[::-1][:16] / eigenvalues.sum(), rel=1e-12
    )
    assert (report["deviation"].T == (scaled_deviations**2).sum(axis=1)).all() and (
        report["n"] == 150
    ).all()
    assert (report["component"] == np.arange(1, 17)).all() and 0 < report[
        "identity_error"
    ].max() < 1e-12


def test_invalid_vectors_are_excluded_from_fit_but_preserved_in_output(spark):
    valid_vectors = [[0.0, 0, 5], [2.0, 0, 5], [0.0, 1, 5], [2.0, 1, 5]]
    invalid_vectors = [
        None,
        [],
        [1.0, 2],
        [np.nan, 0, 0],
        [0, np.inf, 0],
        [0, 0, -np.inf],
        [None, 0, 0],
    ]
    df = add_colliding_columns(
        make_vectors_df(spark, valid_vectors + invalid_vectors, pa.float32())
    )
    model = fit_whitening(df, 16)
    assert (model.n, model.variances.tolist()) == (4, pytest.approx([1, 0.25]))
    result = whiten(df, model).orderBy("vec_id")
    expected = [
        pytest.approx(vector) for vector in ([-1, -1], [1, -1], [-1, 1], [1, 1])
    ]
    assert [row["whitened"] for row in result.collect()] == expected + [None] * len(
        invalid_vectors
    )
    assert result.columns == [*df.columns, "whitened"]


@pytest.mark.parametrize("vectors", [[], [None], [[3, 4]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    assert (
        build_whitening_report(make_vectors_df(spark, vectors, pa.int64())).collect()
        == []
    )


def test_whitened_embeddings_have_identity_covariance(spark, study_dir):
    whitened = np.array(
        [row["whitened"] for row in whitened_embeddings(spark, study_dir).collect()]
    )
    assert np.cov(whitened.T, ddof=0) == pytest.approx(np.eye(16), abs=1e-9)
