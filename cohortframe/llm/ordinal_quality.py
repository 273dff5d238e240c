"""Grade documents by ordinal regression with a cumulative logit link (McCullagh 1980).

All grades share one weight per hashed text feature, and ordered thresholds map the resulting score to grades:
P(grade >= k) = sigmoid(score - threshold k). The model is trained on a bounded sample, and inference needs no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.llm import batches
from cohortframe.llm.batches import TokenizedTexts
from cohortframe.llm.documents import labelled_sample

log = logging.getLogger(__name__)

FEATURE_BITS = 24
MAX_PASSES = 12

_WORD_BYTES = batches.build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")
_PUNCTUATION_BYTES = batches.build_byte_mask(rb"[!-/:-@\[-`{-~]")
_UPPERCASE_BYTES = np.frombuffer(batches.build_byte_mask(rb"[A-Z]"), np.uint8)
_STEM_LENGTHS = (4, 6, 7)
_FREQUENCY_THRESHOLDS = (0.03, 0.1, 0.3)
_MIN_DOC_FREQUENCY = 2
_STEPS_PER_PASS = 100
_NEW_FEATURES_PER_PASS = 200
# The fit has converged when no parameter's subgradient exceeds this fraction of its column norm.
_GRADIENT_TOLERANCE = 0.01


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, the ``thresholds`` between them, and ``weights`` for selected ``features``.

    ``converged`` indicates whether the fit met the optimality conditions within the pass limit.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    converged: bool = True

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Return P(grade >= k) for each score and grade k, with a trailing column of zeros."""
        return _sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectorize texts into a sparse COO matrix of (ascending row indices, feature IDs, values).

    Features cover words, punctuation, word prefixes, capitalization and token repetition. Each value is the square root
    of the feature's relative frequency in the text, so that texts of different lengths are comparable.
    """
    tokens = TokenizedTexts.of(
        batches.encode_utf8(texts), _WORD_BYTES, _PUNCTUATION_BYTES
    )
    (vocabulary, codes), bounds = tokens.lowered().encoded(), tokens.bounds
    data, rows = np.frombuffer(tokens.data, np.uint8), batches.owners(bounds).astype(
        np.int64
    )
    case_flags = (
        _UPPERCASE_BYTES[data[tokens.starts]]
        | _UPPERCASE_BYTES[data[tokens.ends - 1]] << 1
    )
    token_keys, counts = np.unique(
        rows << 34 | codes.astype(np.int64) << 2 | case_flags, return_counts=True
    )
    rows, codes = token_keys >> 34, token_keys >> 2 & 0xFFFFFFFF

    def hash_features(salt: int, values: np.ndarray) -> np.ndarray:
        return (
            batches.combine_hashes([np.array([salt]), values])
            >> np.uint64(64 - FEATURE_BITS)
        ).view(np.int64)

    prefixes = batches.prefix_as_uint64(vocabulary)
    lengths = np.diff(batches.flatten_bytes(vocabulary)[1])[codes]
    # Common words are short, so a long word with a high relative frequency indicates repetitive text.
    frequency_buckets = np.searchsorted(
        _FREQUENCY_THRESHOLDS, (counts - 1) / np.diff(bounds)[rows]
    ) * 2 + (lengths > 4)
    all_tokens = slice(None)
    groups = [
        (all_tokens, hash_features(0, batches.hash_values(vocabulary))[codes]),
        (all_tokens, hash_features(1, frequency_buckets << 2 | token_keys & 3)),
        *(
            (
                lengths >= n,
                hash_features(n, prefixes << np.uint64(64 - 8 * n))[
                    codes[lengths >= n]
                ],
            )
            for n in _STEM_LENGTHS
        ),
    ]
    flat_indices = np.concatenate(
        [rows[selector] << FEATURE_BITS | features for selector, features in groups]
    )
    order = np.argsort(flat_indices)
    run_starts = batches.run_offsets(flat_indices[order])[:-1]
    totals = np.add.reduceat(
        np.concatenate([counts[selector] for selector, _ in groups])[order], run_starts
    )
    rows, features = np.divmod(flat_indices[order[run_starts]], 1 << FEATURE_BITS)
    return (
        rows,
        features.astype(np.int32),
        np.sqrt(totals / np.diff(bounds)[rows]).astype(np.float32),
    )


def cumulative_link_loss(
    scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of the grade ranks and its gradients with respect to scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_margin = scores - cutpoints[ranks]
    upper_margin = cutpoints[ranks + 1] - scores
    gaps = np.diff(cutpoints)[ranks]
    # Factor sigmoid(a) - sigmoid(a - gap) into three terms and sum their logs to avoid catastrophic cancellation.
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(-np.expm1(-gaps))
    )
    p_lower = _sigmoid(-lower_margin)
    p_higher = _sigmoid(-upper_margin)
    gap_term = np.exp(-gaps) / -np.expm1(-gaps)
    cutpoint_grad = np.bincount(
        ranks, p_lower + gap_term, len(cutpoints)
    ) - np.bincount(ranks + 1, p_higher + gap_term, len(cutpoints))
    return loss.sum(), p_higher - p_lower, cutpoint_grad[1:-1]


class _CooMatrix:
    """A sparse document-feature matrix in coordinate (COO) format."""

    def __init__(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> None:
        self.rows = rows
        self.columns = columns
        self.values = values
        self.shape = shape

    @cached_property
    def norms(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.columns, self.values**2, self.shape[1]))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows,
            self.values * weights.astype(np.float32)[self.columns],
            self.shape[0],
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns,
            self.values * vector.astype(np.float32)[self.rows],
            self.shape[1],
        )

    def only(self, column_mask: np.ndarray) -> _CooMatrix:
        entry_mask = column_mask[self.columns]
        new_indices = np.cumsum(column_mask, dtype=np.int32) - 1
        return _CooMatrix(
            self.rows[entry_mask],
            new_indices[self.columns[entry_mask]],
            self.values[entry_mask],
            (self.shape[0], column_mask.sum()),
        )


def _run_proximal_gradient(
    matrix: _CooMatrix, ranks: np.ndarray, start: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize the loss plus ``penalty`` times the L1 norm of the weights, using accelerated proximal gradient descent.

    The parameters are the weights, the lowest threshold and the log gaps between consecutive thresholds, which keeps
    the thresholds ordered. Scores are mean-centered to decouple the weights from the thresholds.
    """
    n_documents, n_weights = matrix.shape
    means = matrix.transposed_times(np.ones(n_documents)) / n_documents
    centered_sum_sq = (
        np.bincount(matrix.columns, matrix.values**2, n_weights)
        - n_documents * means**2
    )
    curvatures = np.append(
        np.maximum(centered_sum_sq, 1e-3), np.full(len(start) - n_weights, n_documents)
    )
    penalties = penalty * (np.arange(len(start)) < n_weights)

    def compute_loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, threshold_params = np.split(parameters, [n_weights])
        loss, score_grad, threshold_grad = cumulative_link_loss(
            matrix.times(weights) - means @ weights,
            _decode_thresholds(threshold_params),
            ranks,
        )
        threshold_param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        return loss, np.append(
            matrix.transposed_times(score_grad) - means * score_grad.sum(),
            threshold_param_grad,
        )

    current = start.copy()
    current[n_weights] -= means @ start[:n_weights]
    lookahead = current
    step_size = 1.0
    momentum_steps = 0
    for _ in range(_STEPS_PER_PASS):
        loss, grad = compute_loss_and_grad(lookahead)
        while True:
            candidate = lookahead - step_size * grad / curvatures
            candidate = np.sign(candidate) * np.maximum(
                np.abs(candidate) - step_size * penalties / curvatures, 0
            )
            delta = candidate - lookahead
            if (
                compute_loss_and_grad(candidate)[0]
                <= loss + grad @ delta + curvatures @ delta**2 / (2 * step_size) + 1e-4
            ):
                break
            step_size /= 2
        momentum_steps = (
            0 if curvatures * delta @ (candidate - current) < 0 else momentum_steps + 1
        )
        lookahead = candidate + momentum_steps / (momentum_steps + 3) * (
            candidate - current
        )
        current = candidate
        step_size = 1.1 * step_size
    current[n_weights] += means @ current[:n_weights]
    return current


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[:1], np.exp(threshold_params[1:])))


def _max_kkt_violation(
    matrix: _CooMatrix,
    ranks: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    penalty: float,
) -> float:
    """Return the largest KKT violation of any parameter, normalized by its column norm. This is 0 at the optimum."""
    _, score_grad, threshold_grad = cumulative_link_loss(
        matrix.times(weights), thresholds, ranks
    )
    grad = matrix.transposed_times(score_grad)
    violations = np.where(
        weights == 0, np.abs(grad) - penalty, np.abs(grad + penalty * np.sign(weights))
    )
    return np.append(
        violations / matrix.norms, np.abs(threshold_grad) / np.sqrt(len(ranks))
    ).max(initial=0.0)


def _fit_active_set(
    matrix: _CooMatrix, ranks: np.ndarray, penalty: float, most_passes: int = MAX_PASSES
) -> tuple[np.ndarray, np.ndarray]:
    """Fit sparse weights and thresholds. Each pass activates the features whose gradients most exceed the penalty."""
    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    thresholds = np.log(cdf / (1 - cdf))
    weights = np.zeros(matrix.shape[1])
    for _ in range(most_passes if len(thresholds) else 0):
        grad = matrix.transposed_times(
            cumulative_link_loss(matrix.times(weights), thresholds, ranks)[1]
        )
        gains = (np.abs(grad) - penalty) / matrix.norms
        is_active = weights != 0
        candidates = np.argsort(-gains, kind="stable")[
            : max(_NEW_FEATURES_PER_PASS, is_active.sum())
        ]
        is_active[candidates[gains[candidates] > 0]] = True
        start = np.concatenate(
            [weights[is_active], thresholds[:1], np.log(np.diff(thresholds))]
        )
        weights[is_active], threshold_params = np.split(
            _run_proximal_gradient(matrix.only(is_active), ranks, start, penalty),
            [is_active.sum()],
        )
        thresholds = _decode_thresholds(threshold_params)
        if (
            _max_kkt_violation(matrix, ranks, weights, thresholds, penalty)
            <= _GRADIENT_TOLERANCE
        ):
            break
    return weights, thresholds


def fit_ordinal_model(
    texts: pa.ChunkedArray,
    grades: np.ndarray,
    penalty: float,
    most_passes: int = MAX_PASSES,
) -> OrdinalModel:
    """Fit the model to in-memory texts. The lasso ``penalty`` shrinks most feature weights to zero."""
    feature_chunks, n_documents = [], 0
    for chunk in batches.chunks(
        pa.table({"text": texts}).to_batches(), batches.CHUNK_BYTES // 4
    ):
        rows, features, values = extract_hashed_features(chunk["text"])
        feature_chunks.append(((rows + n_documents).astype(np.int32), features, values))
        n_documents += len(chunk)
    rows, features, values = map(np.concatenate, zip(*feature_chunks))
    encoded = pa.array(features).dictionary_encode()
    matrix = _CooMatrix(
        rows, encoded.indices.to_numpy(), values, (n_documents, len(encoded.dictionary))
    )
    doc_frequency = np.bincount(matrix.columns, minlength=matrix.shape[1])
    # Scale each feature by its mean nonzero value so that rare words are not penalized more than common ones.
    scales = np.bincount(matrix.columns, values, matrix.shape[1]) / doc_frequency
    matrix.values /= scales.astype(np.float32)[matrix.columns]
    unique_grades, ranks = np.unique(grades, return_inverse=True)
    is_frequent = doc_frequency >= _MIN_DOC_FREQUENCY
    matrix = matrix.only(is_frequent)
    weights, thresholds = _fit_active_set(matrix, ranks, penalty, most_passes)
    converged = bool(
        _max_kkt_violation(matrix, ranks, weights, thresholds, penalty)
        <= _GRADIENT_TOLERANCE
    )
    if not converged:
        log.warning("the quality model had not converged after %d passes", most_passes)
    selected = np.flatnonzero(is_frequent)[weights != 0]
    features = encoded.dictionary.to_numpy()[selected]
    return OrdinalModel(
        unique_grades,
        thresholds,
        features,
        weights[weights != 0] / scales[selected],
        converged,
    )


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    most_documents: int = 6000,
    most_bytes: int = 12 << 20,
    penalty: float = 0.5,
    max_grades: int = 100,
    most_passes: int = MAX_PASSES,
) -> OrdinalModel:
    """Train the model on a sample of rated documents, capped at ``most_documents`` rows and ``most_bytes`` of text.

    ``ratings`` must have ``doc_id`` and a numeric ``grade``. Ratings with a null in either column or with no matching
    document are ignored, and a document with multiple ratings uses its lowest grade. If the sample has only one grade,
    the model predicts it for every text. If the sample is empty, a warning is logged and the model predicts no grades.
    Each grade needs a threshold, so more than ``max_grades`` distinct grades in the sample raises ``ValueError``; round
    such ratings first. Training stops on convergence, or with a warning after ``most_passes`` passes.
    """
    valid_ratings = ratings.where(
        F.col("doc_id").isNotNull() & F.col("grade").isNotNull()
    )
    min_grades = valid_ratings.groupBy("doc_id").agg(
        F.min("grade").cast("double").alias("grade")
    )
    sample = (
        labelled_sample(docs, min_grades, most_documents, most_bytes)
        .toArrow()
        .sort_by("draw")
    )
    if len(sample["grade"].unique()) > max_grades:
        raise ValueError(f"the ratings have more than {max_grades} different grades")
    if len(sample) == 0:
        log.warning(
            "no document has both a text and a rating, so the quality model keeps every text"
        )
        return OrdinalModel(
            np.array([np.nan]), np.zeros(0), np.zeros(0, np.int32), np.zeros(0)
        )
    return fit_ordinal_model(
        sample["text"], sample["grade"].to_numpy(), penalty, most_passes
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    least_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is P(grade >= ``least_grade``), and ``kept`` is true if it is at least ``min_probability``.
    Texts that are null or have no tokens get null predictions and are not kept. A model with no grades also returns
    null predictions, but keeps every text that has tokens. Duplicate rows and rows with a null ID are scored
    independently. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """

    def grade_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.chunks(record_batches, batches.CHUNK_BYTES // 2):
            rows, features, values = extract_hashed_features(chunk["text"])
            weight_indices = (
                pc.index_in(features, pa.array(model.features))
                .fill_null(len(model.features))
                .to_numpy()
            )
            scores = np.bincount(
                rows, values * np.append(model.weights, 0)[weight_indices], len(chunk)
            ).astype(np.float64)
            tails, is_blank = (
                model.tails(scores),
                np.bincount(rows, minlength=len(chunk)) == 0,
            )
            expected, tail = (
                -np.diff(tails) @ model.grades,
                tails[:, np.searchsorted(model.grades, least_grade)],
            )
            predictions = {
                "score": scores,
                "expected_grade": expected,
                "tail_probability": tail,
            }
            masked = {
                name: pa.array(values, mask=is_blank | np.isnan(expected))
                for name, values in predictions.items()
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **masked,
                    "kept": ~is_blank & (tail >= min_probability),
                }
            )

    schema = "doc_id long, score double, expected_grade double, tail_probability double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        grade_batches, schema
    )
