"""A linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of the feature weights at each position labelled 1, plus a transition weight
for each pair of adjacent labels, which depends on the relation between the two positions. The start state is label 0.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

# (relation to the previous position, features of this position)
Observation = tuple[str, list[str]]

ZERO_TRANSITION_WEIGHTS = [[0.0, 0.0], [0.0, 0.0]]


@dataclass(frozen=True)
class ChainModel:
    """Feature weights and per-relation transition weights ``[from label][to label]``. Both are JSON-serialisable."""

    weights: dict[str, float]
    transitions: dict[str, list[list[float]]]

    def decode(self, sequence: Sequence[Observation]) -> list[int]:
        """Return the highest-scoring label sequence using the Viterbi algorithm."""
        best_0, best_1, backpointers = 0.0, -np.inf, []
        for relation, features in sequence:
            (trans_00, trans_01), (trans_10, trans_11) = self.transitions.get(
                relation, ZERO_TRANSITION_WEIGHTS
            )
            scores_0 = (best_0 + trans_00, best_1 + trans_10)
            scores_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((scores_0[1] > scores_0[0], scores_1[1] > scores_1[0]))
            best_0 = max(scores_0)
            best_1 = max(scores_1) + sum(map(self.weights.get, features, repeat(0.0)))
        label, labels = best_1 > best_0, []
        for backpointer in reversed(backpointers):
            labels.append(int(label))
            label = backpointer[label]
        return labels[::-1]


def fit_chain_model(
    examples: Sequence[tuple[Sequence[Observation], Sequence[int]]],
    l2: float = 0.5,
    max_iter: int = 80,
) -> ChainModel:
    """Fit a CRF to labelled sequences by maximum likelihood with L2 regularisation."""
    objective = NegativeLogLikelihood(
        [example for example in examples if example[0]], l2
    )
    parameters = _minimize_lbfgs(objective, np.zeros(objective.n_parameters), max_iter)
    weights, transitions = (part.tolist() for part in objective.split(parameters))
    return ChainModel(
        dict(zip(objective.features, weights)),
        dict(zip(objective.relations, transitions)),
    )


class NegativeLogLikelihood:
    """L2-regularised negative log-likelihood and its gradient, using forward-backward vectorised over all sequences."""

    def __init__(
        self, examples: Sequence[tuple[Sequence[Observation], Sequence[int]]], l2: float
    ):
        if not examples:
            raise ValueError("there is nothing to learn from")
        observations = [
            observation for sequence, _ in examples for observation in sequence
        ]
        self.relations, self.relation = _factorize(
            [relation for relation, _ in observations]
        )
        self.features, self.feature = _factorize(
            [feature for _, features in observations for feature in sorted(features)]
        )
        self.position = np.repeat(
            np.arange(len(observations)),
            [len(features) for _, features in observations],
        )
        self.l2, self.n_parameters = l2, len(self.features) + 4 * len(self.relations)

        lengths = np.array([len(sequence) for sequence, _ in examples])
        starts = np.cumsum(lengths) - lengths
        self.steps = [starts[lengths > step] + step for step in range(lengths.max())]
        labels = np.concatenate([labels for _, labels in examples])
        prev_labels = np.roll(labels, 1)
        prev_labels[starts] = 0
        self.taken = np.eye(4)[2 * prev_labels + labels].reshape(-1, 2, 2)

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[: len(self.features)], parameters[
            len(self.features) :
        ].reshape(-1, 2, 2)

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = self.split(parameters)
        scores = transitions[self.relation]
        scores[:, :, 1] += np.bincount(
            self.position, weights[self.feature], len(scores)
        )[:, None]
        scores -= scores.max(axis=(1, 2), keepdims=True)
        potentials = np.exp(scores)

        prev_alpha = np.empty((len(scores), 2))
        beta = np.ones((len(scores), 2))
        scale = np.empty(len(scores))
        alpha = np.empty_like(beta)
        for step, idx in enumerate(self.steps):
            prev_alpha[idx] = alpha[idx - 1] if step else [1, 0]
            unscaled_alpha = np.einsum("ni,nij->nj", prev_alpha[idx], potentials[idx])
            scale[idx] = unscaled_alpha.sum(axis=1)
            alpha[idx] = unscaled_alpha / scale[idx, None]
        for idx in self.steps[:0:-1]:
            beta[idx - 1] = (
                np.einsum("nij,nj->ni", potentials[idx], beta[idx]) / scale[idx, None]
            )

        residuals = (
            prev_alpha[:, :, None] * potentials * (beta / scale[:, None])[:, None, :]
            - self.taken
        )
        feature_grad = np.bincount(
            self.feature, residuals[:, :, 1].sum(axis=1)[self.position], len(weights)
        )
        transition_grad = np.stack(
            [
                np.bincount(self.relation, column)
                for column in residuals.reshape(-1, 4).T
            ],
            axis=1,
        )
        loss = (
            np.log(scale).sum()
            - (scores * self.taken).sum()
            + self.l2 / 2 * parameters @ parameters
        )
        return (
            loss,
            np.concatenate([feature_grad, transition_grad.ravel()])
            + self.l2 * parameters,
        )


def _factorize(names: list[str]) -> tuple[list[str], np.ndarray]:
    codes = {name: code for code, name in enumerate(sorted(set(names)))}
    return list(codes), np.fromiter(map(codes.get, names), np.int64, len(names))


def _minimize_lbfgs(objective: Callable, x: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search.

    ``objective`` must be strictly convex and return its value and gradient.
    """
    (value, gradient), history = objective(x), deque(maxlen=20)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        else:
            direction /= np.linalg.norm(direction)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x
        while not (trial := objective(x + direction))[0] <= value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) <= 0:
            break
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
