"""Whiten embeddings: centre them, project them onto their principal components and scale each to unit variance.

Tasks aggregate the vectors into sums and centred cross-products, so the collected size depends only on the dimension.
``feast`` computes the eigenvectors of that matrix by contour integration. Applying the projection needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortframe.llm.feast import leading_eigenpairs
from cohortframe.scaling.products import (
    collect_cross_products,
    compute_mean_and_covariance,
    with_intercept,
)
from cohortframe.scaling.scratch import materialize, temporary_tables


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted by ``fit_whitening`` on ``n`` distinct vectors. ``sums`` are exact for integer vectors.

    ``components`` has one unit-length column per entry of ``variances``, in descending order. ``identity_error`` is
    the maximum absolute difference between the covariance of the whitened training vectors and the identity matrix.
    """

    n: int
    sums: tuple[float, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return _subtract_mean(vectors, self.sums, self.n) @ (
            self.components / np.sqrt(self.variances)
        )


def _subtract_mean(vectors: np.ndarray, sums: tuple[float, ...], n: int) -> np.ndarray:
    """Centre the vectors, subtracting the mean's integer part first to avoid precision loss with large offsets."""
    int_parts = [int(total / n) for total in sums]
    return (
        vectors
        - np.array(int_parts, float)
        - np.array([(total - part * n) / n for total, part in zip(sums, int_parts)])
    )


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null, non-empty and contains only finite numbers."""
    non_finite = F.array(*map(F.lit, (np.nan, np.inf, -np.inf)))
    # arrays_overlap returns null if there is no overlap and the vector contains a null element.
    return F.coalesce(
        (F.size(vector) > 0)
        & ~F.arrays_overlap(vector.cast("array<double>"), non_finite),
        F.lit(False),
    )


def fit_whitening(
    vectors: DataFrame, n_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit up to ``n_components`` components on the distinct valid vectors, using the population covariance.

    Vectors are deduplicated so that duplicates cannot bias the components. Vectors that fail ``is_valid_vector`` are
    dropped, as are those whose length differs from the most common one (ties go to the greatest length).
    Zero-variance directions are omitted, so fewer than two distinct vectors yield no components.
    """
    is_integral = isinstance(vectors.schema[column].dataType.elementType, IntegralType)
    valid_df = vectors.where(is_valid_vector(F.col(column))).select(
        F.col(column).alias("values")
    )
    with temporary_tables():
        distinct_df = materialize(valid_df.distinct())
        length_counts = distinct_df.groupBy(F.size("values").alias("length")).count()
        n, dimension = length_counts.agg(F.max(F.struct("count", "length"))).first()[
            0
        ] or (0, 0)
        if n == 0:
            return WhiteningModel(0, (), np.zeros((0, 0)), np.zeros(0), 0.0)
        training_df = distinct_df.where(F.size("values") == dimension)
        sums = (
            _compute_exact_sums(training_df)
            if is_integral
            else _compute_float_sums(training_df)
        )
        covariance = _compute_covariance(
            training_df, lambda values: _subtract_mean(values, sums, n)
        )
        if not np.isfinite(covariance).all():
            raise OverflowError(
                "the squares of the vectors' entries are too large for doubles"
            )
        variances, components = leading_eigenpairs(covariance, n_components)
        model = WhiteningModel(
            n, sums, components, variances, float(np.trace(covariance))
        )
        error = np.abs(
            _compute_covariance(training_df, model.project) - np.eye(len(variances))
        ).max(initial=0.0)
        return replace(model, identity_error=float(error))


def _compute_float_sums(df: DataFrame) -> tuple[float, ...]:
    totals = (
        df.select(F.posexplode("values"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("double")))
    )
    return tuple(total for _, total in sorted(totals.collect()))


def _compute_exact_sums(df: DataFrame) -> tuple[int, ...]:
    """Sum each dimension exactly in 22-bit limbs, which avoids overflow and is much faster than using decimals."""
    element = F.col("col").cast("long")
    shifts = (0, 22, 44)
    limbs = [
        *(
            F.shiftright(element, shift).bitwiseAND((1 << 22) - 1)
            for shift in shifts[:-1]
        ),
        F.shiftright(element, 44),
    ]
    totals = df.select(F.posexplode("values")).groupBy("pos").agg(*map(F.sum, limbs))
    return tuple(
        sum(limb << shift for limb, shift in zip(row[1:], shifts))
        for row in sorted(totals.collect())
    )


def _compute_covariance(
    df: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    products = collect_cross_products(
        df, features=lambda values, _: with_intercept(transform(values))
    )
    return compute_mean_and_covariance(products[()], ddof=0)[1]


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with each vector's whitened coordinates on the model's components.

    The result is null if the vector fails ``is_valid_vector`` or does not match the model's dimension. Duplicate rows
    and other columns are preserved, except that an existing ``whitened`` column is replaced. Empty input gives no rows.
    """
    dimension, n_components = model.components.shape

    def project_batch(batch: pa.Array) -> pa.Array:
        is_not_null = batch.is_valid().to_numpy(zero_copy_only=False)
        whitened = model.project(
            batch.flatten().to_numpy().reshape(is_not_null.sum(), dimension)
        )
        offsets = np.append(0, np.cumsum(is_not_null) * n_components).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, whitened.ravel(), mask=pa.array(~is_not_null)
        )

    vector = F.col(column)
    valid_vector = F.when(
        (F.size(vector) == dimension) & is_valid_vector(vector),
        vector.cast("array<double>"),
    )
    return vectors.withColumn(
        "whitened", F.arrow_udf(project_batch, "array<double>")(valid_vector)
    )
