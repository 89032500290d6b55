"""L1-regularised logistic regression, which produces sparse weights."""

import numpy as np

MAX_NEWTON_STEPS = 50
MAX_INNER_STEPS = 1000
MAX_HALVINGS = 30
TOLERANCE = 1e-9


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed by 0.5 per class to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def fit_lasso(
    fired: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus ``penalties @ abs(weights)``.

    ``fired`` is a boolean matrix of shape (rows, rules), and both classes must be present. Rows that fire the same
    rules are aggregated first. Uses proximal Newton steps with a backtracking line search.
    """
    _, first_idx, pattern_ids = np.unique(
        np.packbits(fired, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = np.column_stack([np.ones(len(first_idx)), fired[first_idx]])
    freqs = np.bincount(pattern_ids) / len(labels)
    positive_freqs = np.bincount(pattern_ids, labels) / len(labels)
    penalties = np.concatenate([[0], penalties])

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            freqs @ np.logaddexp(0, margins)
            - positive_freqs @ margins
            + penalties @ np.abs(weights)
        )

    weights = np.concatenate([[log_odds(labels)], np.zeros(fired.shape[1])])
    for _ in range(MAX_NEWTON_STEPS):
        probs, current_loss = sigmoid(design @ weights), loss(weights)
        hessian = (design.T * (freqs * probs * (1 - probs))) @ design
        target = _minimise_quadratic(
            hessian, design.T @ (freqs * probs - positive_freqs), weights, penalties
        )
        candidates = (
            target + (weights - target) * (1 - 0.5**halvings)
            for halvings in range(MAX_HALVINGS)
        )
        if (
            new_weights := next(
                (w for w in candidates if loss(w) < current_loss - TOLERANCE), None
            )
        ) is None:
            break
        weights = new_weights
    return float(weights[0]), weights[1:]


def _minimise_quadratic(
    hessian: np.ndarray, gradient: np.ndarray, x0: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the L1-penalised quadratic approximation at ``x0`` by accelerated soft thresholding (FISTA).

    The Hessian's row sums bound the curvature, which gives a safe step size for each weight.
    """
    step_sizes = 1 / (hessian.sum(axis=1) + TOLERANCE)
    x = lookahead = x0
    for iteration in range(MAX_INNER_STEPS):
        updated = lookahead - step_sizes * (gradient + hessian @ (lookahead - x0))
        x_prev = x
        x = np.sign(updated) * np.maximum(np.abs(updated) - step_sizes * penalties, 0)
        lookahead = x + iteration / (iteration + 3) * (x - x_prev)
        if np.abs(x - x_prev).max() < TOLERANCE:
            break
    return x
