"""Impute a sheet's few missing items from its other answers to the same instrument.

The answers under each item order are modelled as multivariate normal, and missing values get their conditional mean.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.functions import scores
from cohortframe.functions.expressions import without_whole_stage_codegen, constant
from cohortframe.model.instruments import RATING_SCALES, Instrument
from cohortframe.operators.sheets import (
    explode_by_instrument,
    parse_distinct_sheets,
    with_item_orders,
)
from cohortframe.scaling.products import collect_cross_products, iter_grouped_matrices
from cohortframe.scaling.scratch import materialize

# A sheet is eligible if at most one in this many of the instrument's items is missing.
MIN_ITEMS_PER_MISSING = 5
N_FOLDS = 5

_MODEL_KEYS = ["instrument", "item_order", "fold"]
_BOUNDS = {
    instrument.name: (instrument.low, instrument.high) for instrument in RATING_SCALES
}
_PRIOR_VARIANCE = 1.0
_MIN_EIGENVALUE_RATIO = 0.05


class ItemModel(NamedTuple):
    """The mean vector and precision (inverse covariance) matrix of the items."""

    mean: np.ndarray
    precision: np.ndarray


def impute_items(responses: DataFrame, labs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return imputed values for the missing items of eligible sheets, and each instrument's cross-validated error.

    To measure the error, one random answer per sheet is held out and predicted by a model fitted on the other folds.
    """
    sheets = materialize(_select_eligible_sheets(responses, labs))
    cross_products = collect_cross_products(sheets, _MODEL_KEYS, _stack_values_and_mask)
    full_models, out_of_fold_models = {}, {}
    for key, fold_products in cross_products.items():
        pooled = sum(
            matrix
            for other_key, matrix in cross_products.items()
            if other_key[:2] == key[:2]
        )
        midpoint = np.mean(_BOUNDS[key[0]])
        full_models[key], out_of_fold_models[key] = _fit_item_model(
            pooled, midpoint
        ), _fit_item_model(pooled - fold_products, midpoint)
    item_names = constant(
        {instrument.name: instrument.items for instrument in RATING_SCALES},
        "map<string,array<string>>",
    )
    missing_items = sheets.select(
        "*", F.posexplode("values").alias("place", "answer")
    ).where(F.col("answer").isNull())
    predictions = _predict_items(missing_items, full_models).select(
        "response_id",
        F.get(item_names[F.col("instrument")], "place").alias("item"),
        "instrument",
        "imputed",
    )
    return predictions, _compute_holdout_error(sheets, out_of_fold_models)


def _select_eligible_sheets(responses: DataFrame, labs: DataFrame) -> DataFrame:
    sheets = with_item_orders(
        parse_distinct_sheets(responses, RATING_SCALES), labs, RATING_SCALES
    )

    def null_if_ineligible(instrument: Instrument) -> Column:
        within_missing_limit = scores.count_missing_answers(
            instrument
        ) * MIN_ITEMS_PER_MISSING <= len(instrument.items)
        is_eligible = (
            without_whole_stage_codegen(scores.has_supported_order(instrument))
            & ~scores.has_out_of_range(instrument)
            & within_missing_limit
        )
        return F.when(is_eligible, F.col(instrument.answers_column))

    screened = sheets.withColumns(
        {
            instrument.answers_column: null_if_ineligible(instrument)
            for instrument in RATING_SCALES
        }
    )
    eligible = explode_by_instrument(
        screened, RATING_SCALES, ["response_id"], ordered=True
    ).dropna(subset="answers")
    fold = F.pmod(F.xxhash64("response_id"), F.lit(N_FOLDS)).alias("fold")
    return eligible.select(
        "response_id",
        "instrument",
        "item_order",
        fold,
        F.col("answers").alias("values"),
    )


def _compute_holdout_error(
    sheets: DataFrame, models: Mapping[tuple, ItemModel]
) -> DataFrame:
    holdout = sheets.withColumn(
        "place",
        F.pmod(F.xxhash64("response_id", "instrument"), F.size("values")).cast("int"),
    )
    predictions = _predict_items(
        holdout.withColumn("answer", F.get("values", "place")).dropna(subset="answer"),
        models,
    )
    model_rmse, baseline_rmse = (
        F.sqrt(F.avg((F.col(name) - F.col("answer")) ** 2))
        for name in ("imputed", "item_mean")
    )
    return predictions.groupBy("instrument").agg(
        F.count("*").alias("n_held_out"),
        model_rmse.alias("model_rmse"),
        baseline_rmse.alias("item_mean_rmse"),
    )


def _stack_values_and_mask(values: np.ndarray, _key: tuple) -> np.ndarray:
    return np.hstack([np.nan_to_num(values), ~np.isnan(values)])


def _fit_item_model(cross_products: np.ndarray, midpoint: float) -> ItemModel:
    """Estimate moments from pairwise-complete observations, shrinking towards independence where counts are low."""
    n_items = len(cross_products) // 2
    product_sums = cross_products[:n_items, :n_items]
    sums = cross_products[:n_items, n_items:]
    counts = cross_products[n_items:, n_items:]
    mean = np.divide(
        np.diag(sums),
        np.diag(counts),
        out=np.full(n_items, midpoint),
        where=np.diag(counts) > 0,
    )
    scatter = (
        product_sums - sums * mean - (sums * mean).T + counts * np.outer(mean, mean)
    )
    covariance = (scatter + n_items * _PRIOR_VARIANCE * np.eye(n_items)) / (
        counts + n_items
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    eigenvalues = np.maximum(eigenvalues, _MIN_EIGENVALUE_RATIO * eigenvalues.mean())
    return ItemModel(mean, eigenvectors / eigenvalues @ eigenvectors.T)


def _impute_missing(values: np.ndarray, model: ItemModel) -> None:
    """Replace each NaN in place with its conditional mean, batching sheets with the same number of missing items."""
    missing_mask = np.isnan(values)
    weighted_residuals = np.nan_to_num(values - model.mean) @ model.precision
    missing_counts = missing_mask.sum(axis=1)
    for n_missing in np.unique(missing_counts):
        rows = np.flatnonzero(missing_counts == n_missing)[:, None]
        items = np.nonzero(missing_mask[rows[:, 0]])[1].reshape(-1, n_missing)
        missing_precision = model.precision[items[:, :, None], items[:, None, :]]
        values[rows, items] = (
            model.mean[items]
            - np.linalg.solve(
                missing_precision, weighted_residuals[rows, items][..., None]
            )[..., 0]
        )


def _predict_items(targets: DataFrame, models: Mapping[tuple, ItemModel]) -> DataFrame:
    """Predict the item at ``place`` from the other items, replacing ``values`` with ``imputed`` and ``item_mean``."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, row_indices, values in iter_grouped_matrices(batch, _MODEL_KEYS):
                rows = batch.drop_columns("values").take(row_indices)
                target_index = (np.arange(len(rows)), rows["place"].to_numpy())
                values[target_index] = np.nan
                _impute_missing(values, models[key])
                # Round off floating-point noise, which depends on how the sheets were batched.
                imputed = pa.array(values[target_index].clip(*_BOUNDS[key[0]]).round(6))
                item_mean = pa.array(models[key].mean[target_index[1]])
                yield rows.append_column("imputed", imputed).append_column(
                    "item_mean", item_mean
                )

    schema = (
        targets.drop("values")
        .withColumns({"imputed": F.lit(0.0), "item_mean": F.lit(0.0)})
        .schema
    )
    return targets.mapInArrow(predict_batches, schema.toNullable())
