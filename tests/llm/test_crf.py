from itertools import product

import numpy as np
import pytest

from cohortframe.llm.crf import (
    FEATURE_BITS,
    LinearChainCRF,
    SequenceBatch,
    SharedFeatures,
)

BOUNDS = np.array([0, 3, 3, 8, 9, 12])
N_LABELS = 3


@pytest.fixture(params=list(product(range(3), [2048, 2, 1])))
def field(request, monkeypatch):
    seed, piece_tokens = request.param
    monkeypatch.setattr("cohortframe.llm.crf.PIECE_TOKENS", piece_tokens)
    rng = np.random.default_rng(seed)
    feature_groups = [
        SharedFeatures.of_columns(
            rng.integers(0, 5, BOUNDS[-1]), salt, [np.arange(5), np.arange(5) // 2]
        )
        for salt in (1, 2)
    ]
    return LinearChainCRF(
        rng.normal(size=(N_LABELS, 1 << FEATURE_BITS)),
        2 * rng.normal(size=(N_LABELS, N_LABELS)),
    ), SequenceBatch(BOUNDS, feature_groups)


def enumerate_labellings(model, batch):
    """Yield all label paths and their probabilities for each sequence."""
    for start, end in zip(BOUNDS, BOUNDS[1:]):
        emissions = [
            sum(
                model.weights[:, group.slots[group.owners == group.kinds[token]]].sum(
                    axis=1
                )
                for group in batch.features
            )
            for token in range(start, end)
        ]
        paths = list(product(range(N_LABELS), repeat=end - start))
        path_weights = np.exp(
            [
                sum(scores[label] for scores, label in zip(emissions, path))
                + sum(
                    model.transitions[transition] for transition in zip(path, path[1:])
                )
                for path in paths
            ]
        )
        yield paths, path_weights / path_weights.sum()


def test_forward_backward_and_viterbi_match_brute_force(field):
    model, batch = field
    enumerated = [
        (np.array(paths, int), probs)
        for paths, probs in enumerate_labellings(model, batch)
    ]
    marginals = np.concatenate(
        [np.tensordot(probs, np.eye(N_LABELS)[paths], 1) for paths, probs in enumerated]
    )
    assert model.marginals(batch) == pytest.approx(marginals, abs=1e-5)
    assert model.viterbi(batch).tolist() == [
        label for paths, probs in enumerated for label in paths[probs.argmax()]
    ]


def test_gradient_matches_finite_differences(field):
    model, batch = field
    labels = np.arange(BOUNDS[-1]) ** 2 // 3 % N_LABELS

    def numerical_gradient(params, index):
        losses = []
        for step in (1e-5, -2e-5):
            params[index] += step
            pairs = zip(
                enumerate_labellings(model, batch), np.split(labels, BOUNDS[1:-1])
            )
            losses.append(
                -sum(
                    np.log(probs[paths.index(tuple(true_path))])
                    for (paths, probs), true_path in pairs
                )
            )
        params[index] += 1e-5
        return (losses[0] - losses[1]) / 2e-5

    weight_grad, transition_grad = model.gradient(batch, labels)
    for transition in product(range(N_LABELS), repeat=2):
        assert transition_grad[transition] == pytest.approx(
            numerical_gradient(model.transitions, transition), abs=1e-4
        )
    for index in product(range(N_LABELS), batch.features[0].slots[3:7]):
        assert weight_grad[index] == pytest.approx(
            numerical_gradient(model.weights, index), abs=1e-4
        )
