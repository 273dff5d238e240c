"""Compute the leading eigenpairs of a covariance matrix by contour integration (FEAST; Polizzi 2009).

The integral of the resolvent around an interval of the spectrum projects onto that interval's eigenvectors. Quadrature
reduces the integral to a few complex shifted solves, and Rayleigh-Ritz extracts the eigenpairs from the projected
block. By Sylvester's law of inertia, the pivot signs of a shifted matrix give the number of eigenvalues above the
shift. These counts determine the intervals and block sizes, and verify that no eigenvalue is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cohortframe.errors import NotConvergedError

EIGENVALUES_PER_INTERVAL = 8
QUADRATURE_NODES = 16
MAX_REFINEMENTS = 30

# Relative to the trace: the variance treated as rounding error, and the width below which eigenvalues form one cluster.
NEGLIGIBLE_VARIANCE = 1e-12
_CLUSTER_WIDTH = 1e-9

# A block has one column per eigenvalue within this many radii. The quadrature damps all others by a factor of 400,000.
_GUARD_RADII = 1.5


class SpectralInterval(NamedTuple):
    """An interval of the spectrum containing ``n_values`` eigenvalues, none of them at an endpoint."""

    low: float
    high: float
    n_values: int


class InertiaCounter:
    """Counts the eigenvalues of a symmetric matrix without computing them.

    The matrix is tridiagonalized once with Householder reflections, after which each factorization takes linear time.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        submatrix = matrix.copy()
        self._rows = []
        off_diagonal = 0.0
        while len(submatrix):
            self._rows.append((submatrix[0, 0], off_diagonal**2))
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            if (off_diagonal := np.linalg.norm(reflector)) > np.finfo(
                float
            ).tiny ** 0.25:
                reflector[0] += np.copysign(off_diagonal, reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = 2 * np.outer(
                    reflector, product - (reflector @ product) * reflector
                )
                submatrix -= update + update.T

    def n_above(self, shifts: Sequence[float] | np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues above each shift by counting the shifted matrix's positive pivots."""
        shifts = np.asarray(shifts)
        min_pivot = np.finfo(float).tiny ** 0.5
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        for diagonal, off_diagonal_squared in self._rows:
            pivots = diagonal - shifts - off_diagonal_squared / pivots
            pivots[np.abs(pivots) < min_pivot] = -min_pivot
            counts += pivots > 0
        return counts


def leading_eigenpairs(
    covariance: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues in descending order, and their orthonormal eigenvectors as columns.

    Fewer than ``n_components`` are returned if the rest fall below ``NEGLIGIBLE_VARIANCE``. Each vector's
    largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary but deterministic eigenspace basis.
    """
    trace = np.trace(covariance)
    if not (trace > 0 and n_components > 0):
        return np.zeros(0), np.zeros((len(covariance), 0))
    matrix = (covariance + covariance.T) / (2 * trace)
    inertia = InertiaCounter(matrix)
    n_components = min(n_components, inertia.n_above([NEGLIGIBLE_VARIANCE])[0])
    bases = [
        find_interval_eigenvectors(matrix, inertia, interval)
        for interval in slice_spectrum(inertia, n_components)
    ]
    values, vectors = _rayleigh_ritz(matrix, np.hstack(bases))
    values = values[::-1][:n_components]
    vectors = vectors[:, ::-1][:, :n_components]
    return values * trace, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(n_components)]
    )


def slice_spectrum(
    inertia: InertiaCounter, n_components: int
) -> Iterator[SpectralInterval]:
    """Yield intervals in descending order, each containing a few of the largest eigenvalues of a unit-trace matrix."""
    pending = [(-0.01, 1.01)]
    while pending:
        low, high = pending.pop()
        n_above_high, n_above_low = inertia.n_above([high, low])
        n_values = int(n_above_low - n_above_high)
        width = high - low
        if n_values == 0 or n_above_high >= n_components:
            continue
        if n_values <= EIGENVALUES_PER_INTERVAL or width < _CLUSTER_WIDTH:
            yield SpectralInterval(low, high, n_values)
        else:
            # With more bins than eigenvalues, at least one is empty. Splitting at its midpoint is robust to rounding.
            edges = np.linspace(low + width / 4, high - width / 4, n_values + 2)
            empty_bins = np.flatnonzero(np.diff(inertia.n_above(edges)) == 0)
            split_point = edges[empty_bins[len(empty_bins) // 2] :][:2].mean()
            pending += (low, split_point), (split_point, high)


def contour_projection(
    matrix: np.ndarray, low: float, high: float, block: np.ndarray
) -> np.ndarray:
    """Project the block onto an interval's eigenspaces, using the trapezoid rule on a circular contour.

    By conjugate symmetry, only the nodes on the upper half of the circle need a solve.
    """
    centre = (low + high) / 2
    radius = (high - low) / 2
    offsets = radius * np.exp(
        1j * np.pi * (np.arange(QUADRATURE_NODES) + 0.5) / QUADRATURE_NODES
    )
    terms = (
        offset
        * np.linalg.solve((centre + offset) * np.eye(len(matrix)) - matrix, block)
        for offset in offsets
    )
    return sum(term.real for term in terms) / QUADRATURE_NODES


def find_interval_eigenvectors(
    matrix: np.ndarray, inertia: InertiaCounter, interval: SpectralInterval
) -> np.ndarray:
    """Run subspace iteration until the number of converged eigenpairs in the interval matches its inertia count."""
    low, high, n_values = interval
    centre = (low + high) / 2
    guard_radius = _GUARD_RADII * (high - low) / 2
    n_columns = -np.diff(
        inertia.n_above([centre - guard_radius, centre + guard_radius])
    )[0]
    block = np.random.default_rng(0).standard_normal((len(matrix), n_columns))
    tolerance = 64 * np.finfo(float).eps * np.linalg.norm(matrix, 1)
    for _ in range(MAX_REFINEMENTS):
        values, block = _rayleigh_ritz(
            matrix, contour_projection(matrix, low, high, block)
        )
        is_converged = (
            np.linalg.norm(matrix @ block - block * values, axis=0) <= tolerance
        )
        if (
            is_accepted := is_converged & (low < values) & (values < high)
        ).sum() == n_values:
            return block[:, is_accepted]
    raise NotConvergedError(
        f"not all {n_values} eigenvalues between {low} and {high} of the trace were found"
    )


def _rayleigh_ritz(
    matrix: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(block).Q
    values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ rotation
