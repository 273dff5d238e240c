"""Fit a logistic graded response model (Samejima 1969) to every multi-item score by marginal maximum likelihood.

Sheets are aggregated into distinct response patterns. Each pass over the patterns computes the likelihood and the
expected answer counts at each trait level, which are the optimizer's only inputs. A scale with few patterns is
calibrated within a single task; the others are optimized together, with one Spark job per iteration. A final pass
estimates the posterior trait of every sheet.

Item orders share a calibration and a scale to the extent that an item map identifies their common items.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.model.dictionary import ID_COLUMN
from cohortframe.model.instruments import RATING_SCALES
from cohortframe.operators.common_items import align_item_order
from cohortframe.operators.sheets import (
    explode_by_score,
    parse_distinct_sheets,
    with_item_orders,
)
from cohortframe.scaling.products import iter_grouped_matrices
from cohortframe.scaling.scratch import materialize
from cohortframe.scaling.sizes import create_literal_df, get_min_task_count

PATTERNS_PER_TASK = 50_000
MAX_PASSES = 300

_SCALE_KEYS = ["score_name", "item_set"]
_CATEGORIES = {
    score: np.arange(instrument.low, instrument.high + 1.0)
    for instrument in RATING_SCALES
    for score in instrument.scores
}
_TRAIT_GRID = np.linspace(-6, 6, 81)
_PRIOR = np.exp(-(_TRAIT_GRID**2) / 2) / np.exp(-(_TRAIT_GRID**2) / 2).sum()

# Precision of a weak normal prior on every parameter. It only keeps estimates finite when there are very few sheets.
_RIDGE = 0.01
# Convergence tolerance on a step's predicted log-likelihood gain, plus a small per-sheet allowance for rounding error.
_LEAST_GAIN, _LEAST_GAIN_PER_SHEET = 1e-4, 1e-10


class GradedItems(NamedTuple):
    """Model parameters with one row per item: slope, lowest intercept, and log gaps between successive intercepts."""

    parameters: np.ndarray
    n_passes: int = 0
    converged: bool = False

    @property
    def intercepts(self) -> np.ndarray:
        return np.cumsum(
            np.hstack([self.parameters[:, 1:2], np.exp(self.parameters[:, 2:])]), axis=1
        )

    def tails(self) -> np.ndarray:
        """Return the probability of answering above each category boundary, by item, boundary and trait level."""
        return (
            1
            + np.tanh(
                (
                    self.parameters[:, :1, None] * _TRAIT_GRID
                    - self.intercepts[:, :, None]
                )
                / 2
            )
        ) / 2

    def probabilities(self) -> np.ndarray:
        """Return the probability of each answer, by item, category and trait level."""
        return np.maximum(-np.diff(self.tails(), axis=1, prepend=1, append=0), 1e-15)

    def posterior(self, one_hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior over trait levels and the marginal likelihood of each ``_one_hot_encode`` row."""
        joint = (
            np.exp(one_hot @ np.log(self.probabilities()).reshape(-1, len(_TRAIT_GRID)))
            * _PRIOR
        )
        return joint / joint.sum(axis=1, keepdims=True), joint.sum(axis=1)

    def expectations(self, one_hot: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the patterns' log-likelihood followed by the expected counts by item, category and trait level.

        All values are additive, so they can be summed across batches.
        """
        posteriors, likelihoods = self.posterior(one_hot)
        return np.append(
            counts @ np.log(likelihoods), (one_hot.T * counts) @ posteriors
        )


def fit_graded_responses(
    responses: DataFrame, labs: DataFrame, item_map: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return each sheet's ``trait`` and ``standard_error`` per score, and the item parameters.

    Missing, fractional and out-of-range answers are ignored; a sheet needs at least one valid answer for the score.
    An item's ``item_no`` is its common item number or, for an unmapped item order, its position in the scoring key. The
    log-odds of answering above its k-th category are ``slope`` times (trait minus the k-th of its ``thresholds``).
    """
    sheets_df = materialize(
        with_item_orders(
            parse_distinct_sheets(responses, RATING_SCALES, [ID_COLUMN]),
            labs,
            RATING_SCALES,
        )
    )
    aligned_df = align_item_order(
        explode_by_score(sheets_df, RATING_SCALES, ["response_id", ID_COLUMN]), item_map
    )
    ratings_df = materialize(
        aligned_df.select(
            "response_id", "score_name", ID_COLUMN, "item_order", "item_set", "values"
        )
    )
    patterns_df = materialize(ratings_df.groupBy(*_SCALE_KEYS, "values").count())
    large_scales_df = (
        patterns_df.groupBy(*_SCALE_KEYS, F.size("values"))
        .count()
        .where(F.col("count") > PATTERNS_PER_TASK)
    )
    large_scales = {
        (score, item_set): n_items
        for score, item_set, n_items, _ in large_scales_df.collect()
    }
    is_large = F.concat_ws("/", *_SCALE_KEYS).isin(list(map("/".join, large_scales)))
    models = _calibrate_in_tasks(patterns_df.where(~is_large)) | _calibrate_in_passes(
        patterns_df.where(is_large), large_scales
    )
    return _estimate_traits(ratings_df, models), _build_parameter_table(
        ratings_df, models
    )


def _one_hot_encode(values: np.ndarray, score: str) -> np.ndarray:
    """Encode answers with one column per item and category. An answer that matches no category is all zeros."""
    return (
        (values[:, :, None] == _CATEGORIES[score])
        .reshape(len(values), -1)
        .astype(float)
    )


def _compute_gradient_and_information(
    items: GradedItems, expected_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient of the log posterior and each item's complete-data information matrix."""
    tails = items.tails()
    probabilities = items.probabilities()
    n_boundaries = tails.shape[1]
    widths = np.hstack([np.ones((len(tails), 1)), np.exp(items.parameters[:, 2:])])
    intercept_grads = -(np.tri(n_boundaries) * widths[:, None, :])[
        :, :, None, :
    ] * np.ones((len(_TRAIT_GRID), 1))
    slope_grads = np.broadcast_to(_TRAIT_GRID[:, None], (*tails.shape, 1))
    tail_grads = (tails * (1 - tails))[..., None] * np.concatenate(
        [slope_grads, intercept_grads], axis=3
    )
    log_prob_grads = (
        -np.diff(tail_grads, axis=1, prepend=0, append=0) / probabilities[..., None]
    )
    expected_counts = expected_counts.reshape(probabilities.shape)
    information = np.einsum(
        "icq,icqa,icqb->iab",
        expected_counts.sum(axis=1, keepdims=True) * probabilities,
        log_prob_grads,
        log_prob_grads,
    )
    gradient = (
        np.einsum("icq,icqa->ia", expected_counts, log_prob_grads)
        - _RIDGE * items.parameters
    )
    return gradient, information + _RIDGE * np.eye(n_boundaries + 1)


def _compute_lbfgs_direction(
    gradient: np.ndarray, information: np.ndarray, history: list[tuple]
) -> np.ndarray:
    """Compute the L-BFGS direction: an EM step corrected with curvature from previous steps and gradient changes."""
    if not history:
        return np.linalg.solve(information, gradient[..., None])[..., 0]
    step, gradient_change = history[-1]
    alpha = np.vdot(step, gradient) / np.vdot(step, gradient_change)
    direction = _compute_lbfgs_direction(
        gradient - alpha * gradient_change, information, history[:-1]
    )
    return (
        direction
        + (alpha - np.vdot(gradient_change, direction) / np.vdot(step, gradient_change))
        * step
    )


def calibrate_items(
    n_items: int, n_categories: int
) -> Generator[GradedItems, np.ndarray, None]:
    """Yield candidate models and receive their ``expectations`` via ``send``. The final model has ``n_passes`` set."""

    def log_posterior(items: GradedItems, expectations: np.ndarray) -> float:
        return expectations[0] - _RIDGE * (items.parameters**2).sum() / 2

    best = GradedItems(
        np.tile([1.0, 1 - n_categories / 2, *[0.0] * (n_categories - 2)], (n_items, 1))
    )
    expectations, history, step_size = (yield best), [], 1.0
    best_objective, (gradient, information) = log_posterior(
        best, expectations
    ), _compute_gradient_and_information(best, expectations[1:])
    tolerance = _LEAST_GAIN + _LEAST_GAIN_PER_SHEET * expectations[1:].sum() / n_items
    for n_passes in range(1, MAX_PASSES + 1):
        direction = _compute_lbfgs_direction(gradient, information, history[-20:])
        if converged := bool(np.vdot(gradient, direction) < tolerance):
            break
        step = step_size * direction / max(1, np.abs(direction).max())
        expectations = yield (candidate := GradedItems(best.parameters + step))
        if log_posterior(candidate, expectations) < best_objective:
            step_size /= 3
            continue
        previous_gradient, (gradient, information) = (
            gradient,
            _compute_gradient_and_information(candidate, expectations[1:]),
        )
        if np.vdot(step, previous_gradient - gradient) > 0:
            history.append((step, previous_gradient - gradient))
        best = candidate
        best_objective = log_posterior(candidate, expectations)
        step_size = 1.0
    # The likelihood does not identify the sign of the trait, so orient it to increase with the score.
    best.parameters[:, 0] *= -1 if best.parameters[:, 0].sum() < 0 else 1
    yield GradedItems(best.parameters, n_passes, converged)


def _calibrate_in_tasks(patterns_df: DataFrame) -> dict[tuple, GradedItems]:
    def calibrate_scale(table: pa.Table) -> pa.Table:
        ((scale, _, values),) = iter_grouped_matrices(
            table.combine_chunks().to_batches()[0], _SCALE_KEYS
        )
        one_hot = _one_hot_encode(values, scale[0])
        optimizer = calibrate_items(values.shape[1], len(_CATEGORIES[scale[0]]))
        items = next(optimizer)
        while not items.n_passes:
            items = optimizer.send(
                items.expectations(one_hot, table["count"].to_numpy())
            )
        model = items._asdict() | {"parameters": list(items.parameters)}
        return pa.Table.from_pylist([dict(zip(_SCALE_KEYS, scale)) | model])

    schema = "score_name string, item_set string, parameters array<array<double>>, n_passes long, converged boolean"
    fitted_df = (
        patterns_df.repartition(get_min_task_count(patterns_df), *_SCALE_KEYS)
        .groupBy(*_SCALE_KEYS)
        .applyInArrow(calibrate_scale, schema)
    )
    return {
        row[:2]: GradedItems(np.array(row["parameters"]), *row[3:])
        for row in fitted_df.collect()
    }


def _calibrate_in_passes(
    patterns_df: DataFrame, item_counts: Mapping[tuple, int]
) -> dict[tuple, GradedItems]:
    optimizers = {
        scale: calibrate_items(item_counts[scale], len(_CATEGORIES[scale[0]]))
        for scale in item_counts
    }
    models = {scale: next(optimizers[scale]) for scale in optimizers}
    while pending := {
        scale: items for scale, items in models.items() if not items.n_passes
    }:
        models |= {
            scale: optimizers[scale].send(sums)
            for scale, sums in _compute_expectations(patterns_df, pending).items()
        }
    return models


def _compute_expectations(
    patterns_df: DataFrame, models: Mapping[tuple, GradedItems]
) -> dict[tuple, np.ndarray]:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for scale, row_indices, values in iter_grouped_matrices(batch, _SCALE_KEYS):
                if scale in models:
                    batch_sums = models[scale].expectations(
                        _one_hot_encode(values, scale[0]),
                        batch["count"].to_numpy()[row_indices],
                    )
                    sums[scale] = sums.get(scale, 0) + batch_sums
        if sums:
            yield pa.record_batch(
                [*zip(*sums), list(sums.values())], names=[*_SCALE_KEYS, "sums"]
            )

    partial_sums_df = patterns_df.mapInArrow(
        aggregate_partition, "score_name string, item_set string, sums array<double>"
    )
    totals_df = (
        partial_sums_df.select(*_SCALE_KEYS, F.posexplode("sums"))
        .groupBy(*_SCALE_KEYS, "pos")
        .agg(F.sum("col").alias("total"))
    )
    by_scale = totals_df.toArrow().to_pandas().sort_values("pos").groupby(_SCALE_KEYS)
    return {scale: group["total"].to_numpy() for scale, group in by_scale}


def _estimate_traits(
    ratings_df: DataFrame, models: Mapping[tuple, GradedItems]
) -> DataFrame:
    def estimate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scale, row_indices, values in iter_grouped_matrices(batch, _SCALE_KEYS):
                one_hot = _one_hot_encode(values, scale[0])
                posteriors, _ = models[scale].posterior(one_hot)
                trait = posteriors @ _TRAIT_GRID
                second_moment = posteriors @ _TRAIT_GRID**2
                results = [
                    one_hot.sum(axis=1).astype("int32"),
                    trait.round(6),
                    np.sqrt(abs(second_moment - trait**2)).round(6),
                ]
                keys = batch.drop_columns("values").take(row_indices)
                yield pa.record_batch([*keys.columns, *results], names=schema.names)

    result_columns = {
        "n_answers": F.lit(0),
        "trait": F.lit(0.0),
        "standard_error": F.lit(0.0),
    }
    schema = ratings_df.drop("values").withColumns(result_columns).schema.toNullable()
    return ratings_df.mapInArrow(estimate_batches, schema).where(F.col("n_answers") > 0)


def _build_parameter_table(
    ratings_df: DataFrame, models: Mapping[tuple, GradedItems]
) -> DataFrame:
    rows = [
        dict(
            zip(_SCALE_KEYS, scale),
            item_no=item_no,
            slope=slope,
            thresholds=list(intercepts / slope) if slope else None,
        )
        | {"n_passes": items.n_passes, "converged": items.converged}
        for scale, items in models.items()
        for item_no, (slope, intercepts) in enumerate(
            zip(items.parameters[:, 0], items.intercepts), start=1
        )
    ]
    parameter_schema = "item_no int, slope double, thresholds array<double>, n_passes int, converged boolean"
    return create_literal_df(
        ratings_df.sparkSession,
        rows,
        f"score_name string, item_set string, {parameter_schema}",
    )
