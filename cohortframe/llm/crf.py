"""A batched linear-chain conditional random field (Lafferty et al. 2001) over hashed features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from cohortframe.llm import batches

FEATURE_BITS = 18
PIECE_TOKENS = 2048

Indexer = slice | np.ndarray


@dataclass(frozen=True)
class SharedFeatures:
    """Features shared by all tokens of one type (e.g. the same word), so each feature is looked up only once.

    Token ``t`` has type ``kinds[t]``, and feature ``hashes[i]`` belongs to type ``owners[i]``.
    """

    kinds: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of_columns(
        cls, type_ids: np.ndarray, salt: int, columns: Sequence[np.ndarray]
    ) -> SharedFeatures:
        """Build one feature per token type from each column. ``salt`` separates equal values across feature groups."""
        hashes = [
            batches.combine_hashes([np.array([salt << 8 | col_idx]), column])
            for col_idx, column in enumerate(columns)
        ]
        return cls(
            type_ids,
            np.tile(np.arange(len(columns[0])), len(columns)),
            np.concatenate(hashes),
        )

    @property
    def slots(self) -> np.ndarray:
        return (self.hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


class SequenceBatch:
    """Token sequences packed in time-major order, so one array operation advances all of them by a step.

    Long sequences are split into segments to bound the number of steps. ``seams`` holds the packed indices of the
    tokens before and after each split.
    """

    def __init__(self, bounds: np.ndarray, features: Sequence[SharedFeatures]) -> None:
        seq_positions = np.arange(bounds[-1]) - bounds[batches.owners(bounds)]
        positions = seq_positions % PIECE_TOKENS
        self.followers = np.flatnonzero(seq_positions)
        segments = np.append(np.flatnonzero(positions == 0), len(positions))
        lengths = np.diff(segments)
        rows = batches.owners(segments)
        splits = segments[:-1][seq_positions[segments[:-1]] > 0]
        step_sizes = np.bincount(positions)
        step_offsets = batches.offsets(step_sizes)
        # Order each step by descending length, so the sequences that continue to the next step form a prefix.
        self.places = (
            step_offsets[positions]
            + np.argsort(np.argsort(-lengths, kind="stable"))[rows]
        )
        self.links = list(
            zip(
                step_offsets[:-2].tolist(),
                step_offsets[1:-1].tolist(),
                step_sizes[1:].tolist(),
            )
        )
        self.seams = self.places[splits - 1], self.places[splits]
        self.features = features

    def sweep(
        self,
        values: np.ndarray,
        step_fn: Callable[[Indexer, Indexer], np.ndarray],
        forwards: bool,
    ) -> None:
        """Scan each sequence in one direction, setting each token's ``values`` to ``step_fn(neighbour, token)``.

        Segments start from an initial guess and are rescanned until the values at their boundaries converge. Each
        pass makes at least one more segment exact. The effect of the guess decays quickly, so two passes usually
        suffice.
        """
        links = [
            (slice(start, start + size), slice(next_start, next_start + size))
            for start, next_start, size in self.links
        ]
        links = links if forwards else [link[::-1] for link in reversed(links)]
        boundary_sources, boundary_targets = (
            self.seams if forwards else self.seams[::-1]
        )
        while True:
            for source, target in links:
                values[target] = step_fn(source, target)
            boundary_values = step_fn(boundary_sources, boundary_targets)
            if np.allclose(
                values[boundary_targets],
                boundary_values,
                rtol=1e-9,
                atol=1e-10,
                equal_nan=True,
            ):
                return
            values[boundary_targets] = boundary_values


@dataclass
class LinearChainCRF:
    """A CRF with emission ``weights`` per label and feature slot, and label-to-label ``transitions`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def _emissions(self, batch: SequenceBatch) -> np.ndarray:
        """Return the emission score for each token and label, in packed order."""
        token_scores = np.zeros((len(batch.places), len(self.weights)), np.float32)
        for group in batch.features:
            slots = group.slots
            type_scores = np.column_stack(
                [np.bincount(group.owners, weights[slots]) for weights in self.weights]
            )
            token_scores += type_scores.astype(np.float32).take(group.kinds, axis=0)
        scores = np.empty(token_scores.shape)
        scores[batch.places] = token_scores
        return scores

    def _forward_backward(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rescaled forward messages, emission potentials and backward messages for each token."""
        scores = self._emissions(batch)
        trans = np.exp(self.transitions)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        alpha = np.ones_like(emissions)
        beta = np.ones_like(emissions)
        ones = np.ones_like(trans)
        trans_t = trans.T.copy()

        def normalize(messages: np.ndarray) -> np.ndarray:
            return messages / messages.dot(ones)

        batch.sweep(
            alpha,
            lambda src, _: normalize((alpha[src] * emissions[src]).dot(trans)),
            forwards=True,
        )
        batch.sweep(
            beta,
            lambda src, _: normalize((beta[src] * emissions[src]).dot(trans_t)),
            forwards=False,
        )
        return alpha, emissions, beta

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's marginal label probabilities, conditioned on its whole sequence."""
        alpha, emissions, beta = self._forward_backward(batch)
        return _normalize_rows(alpha * emissions * beta).take(batch.places, axis=0)

    def viterbi(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's label on the highest-scoring path. Ties go to the lower label."""
        emissions = self._emissions(batch).T.copy()
        trans_t = self.transitions.T.copy()
        messages = np.zeros_like(emissions)

        def forward_step(src: Indexer, _: Indexer) -> np.ndarray:
            scores = np.maximum.reduce(
                (messages[:, src] + emissions[:, src])[:, None]
                + self.transitions[:, :, None]
            )
            return (scores - scores[0]).T

        batch.sweep(messages.T, forward_step, forwards=True)
        best = (messages + emissions).T.copy()
        labels = best.argmax(axis=1)
        batch.sweep(
            labels,
            lambda src, dst: (best[dst] + trans_t.take(labels[src], 0)).argmax(axis=1),
            forwards=False,
        )
        return labels[batch.places]

    def gradient(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the negative log-likelihood with respect to the weights and the transitions."""
        alpha, emissions, beta = (
            values[batch.places] for values in self._forward_backward(batch)
        )
        observed = np.eye(len(self.weights))[labels]
        trans = np.exp(self.transitions)
        next_idx = batch.followers
        residuals = _normalize_rows(alpha * emissions * beta) - observed
        slots = np.concatenate([group.slots for group in batch.features])

        def sum_by_slot(token_grads: np.ndarray) -> np.ndarray:
            grads = [
                np.bincount(group.kinds, token_grads, len(group.owners))[group.owners]
                for group in batch.features
            ]
            return np.bincount(slots, np.concatenate(grads), 1 << FEATURE_BITS).astype(
                np.float32
            )

        left = (alpha * emissions)[next_idx - 1]
        right = (emissions * beta)[next_idx]
        expected = trans * (
            left / (left.dot(trans) * right).sum(axis=1, keepdims=True)
        ).T.dot(right)
        return np.stack(list(map(sum_by_slot, residuals.T))), expected - observed[
            next_idx - 1
        ].T.dot(observed[next_idx])


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.dot(np.ones((weights.shape[1], 1)))


def fit_crf(
    examples: Sequence[tuple[SequenceBatch, np.ndarray]],
    n_labels: int,
    n_epochs: int,
    rate: float,
) -> LinearChainCRF:
    """Maximize the conditional likelihood with AdaGrad, taking one step per batch of labelled sequences."""
    model = LinearChainCRF(
        np.zeros((n_labels, 1 << FEATURE_BITS), np.float32),
        np.zeros((n_labels, n_labels)),
    )
    parameters = (model.weights, model.transitions)
    # Initialize the squared-gradient accumulators to 1 to keep updates small for rare features.
    accumulators = [np.ones_like(param) for param in parameters]
    for batch, labels in list(examples) * n_epochs:
        # Transitions get a higher learning rate: an emission score sums dozens of weights, a transition score only one.
        for param, acc, grad, lr in zip(
            parameters, accumulators, model.gradient(batch, labels), (rate, 5 * rate)
        ):
            acc += grad**2
            param -= lr * grad / np.sqrt(acc)
    return model
