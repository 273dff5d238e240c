"""Cross-product (Gram) matrices, which let the multivariate models be fitted in a single pass over the data."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FeatureFunction = Callable[[np.ndarray, tuple], np.ndarray]


def with_intercept(values: np.ndarray, _key: tuple = ()) -> np.ndarray:
    """Prepend a column of ones, so that the cross-products also include the row count and the column sums."""
    return np.concatenate([np.ones((len(values), 1)), values], axis=1)


def iter_grouped_matrices(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Group a batch by ``keys`` and yield each key, its row indices and its ``values`` matrix, with nulls as NaN."""
    groups = [((), np.arange(len(batch)))]
    if keys:
        indexed = pa.table({"row": groups[0][1]} | {key: batch[key] for key in keys})
        grouped = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
        groups = zip(
            zip(*grouped.select(keys).to_pydict().values()),
            grouped["row_list"].to_numpy(),
        )
    offsets = batch["values"].offsets.to_numpy()
    flat_values = batch["values"].values.to_numpy(zero_copy_only=False)
    for key, indices in groups:
        yield key, indices, flat_values[
            offsets[indices, None]
            + np.arange(offsets[indices[0] + 1] - offsets[indices[0]])
        ]


def compute_cross_products(
    df: DataFrame, keys: Sequence[str] = (), features: FeatureFunction = with_intercept
) -> DataFrame:
    """Compute X'X per key as (keys, ``cell``, ``total``) rows, where X is ``features`` applied to ``values`` and the key.

    Each task pre-aggregates its own partition, so only matrices are shuffled, regardless of the number of rows per key.
    """
    df = df.select(*keys, F.col("values").cast("array<double>"))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, _, values in iter_grouped_matrices(batch, keys):
                design = features(values, key)
                sums[key] = sums.get(key, 0) + design.T @ design
        if sums:
            yield pa.record_batch(
                [*zip(*sums), [matrix.ravel() for matrix in sums.values()]],
                schema=batch.schema,
            )

    cells_df = df.mapInArrow(aggregate_partition, df.schema).select(
        *keys, F.posexplode("values").alias("cell", "total")
    )
    return cells_df.groupBy(*keys, "cell").agg(F.sum("total").alias("total"))


def to_product_matrix(cells_pdf: pd.DataFrame) -> np.ndarray:
    """Reshape one key's rows from ``compute_cross_products`` into a square matrix."""
    return (
        cells_pdf.sort_values("cell")["total"]
        .to_numpy()
        .reshape(math.isqrt(len(cells_pdf)), -1)
    )


def collect_cross_products(
    df: DataFrame, keys: Sequence[str] = (), features: FeatureFunction = with_intercept
) -> dict[tuple, np.ndarray]:
    """Collect ``compute_cross_products`` to the driver as matrices. Use only for a fixed key set, such as the instruments."""
    cells_pdf = compute_cross_products(df, keys, features).toArrow().to_pandas()
    if not keys:
        return {(): to_product_matrix(cells_pdf)} if len(cells_pdf) else {}
    return {
        key: to_product_matrix(group) for key, group in cells_pdf.groupby(list(keys))
    }


def compute_mean_and_covariance(
    products: np.ndarray, ddof: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Derive the mean and covariance from a cross-product matrix built using ``with_intercept``."""
    count = products[0, 0]
    mean = products[0, 1:] / products[0, 0]
    return mean, (products[1:, 1:] - count * np.outer(mean, mean)) / (count - ddof)
