"""Generate candidate rules from the root-to-node paths of shallow gradient-boosted trees.

See Friedman and Popescu 2008, "Predictive learning via rule ensembles".
"""

from typing import NamedTuple

import numpy as np

from shoplake.llm.classifier.lasso import log_odds, sigmoid

MAX_BINS = 128
LEARNING_RATE = 0.3
# Subsample rows and features for each tree to diversify the rules.
ROW_SHARE, FEATURE_SHARE = 0.7, 0.6
MIN_LEAF_ROWS = 3
# Added to each leaf's Hessian to shrink the update for leaves with few rows.
L2_REGULARISATION = 1.0


class Condition(NamedTuple):
    """A split condition: the feature is ``> threshold`` if ``is_above``, otherwise ``<= threshold``."""

    feature: int
    is_above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        return (features[:, self.feature] > self.threshold) == self.is_above


Path = tuple[Condition, ...]


def fit_tree_paths(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    seed: int = 0,
) -> list[Path]:
    """Fit gradient-boosted trees and return their distinct root-to-node paths, shortest first."""
    rng, (n_rows, n_features) = np.random.default_rng(seed), features.shape
    bins = np.column_stack([_assign_bins(column) for column in features.T])
    margins = np.full(n_rows, log_odds(labels))
    paths = []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        is_sampled = rng.random(n_rows) < ROW_SHARE
        stats = (
            np.stack([labels - probs, probs * (1 - probs), np.ones(n_rows)])
            * is_sampled
        )
        col_sample = rng.permutation(n_features)[
            : max(1, round(FEATURE_SHARE * n_features))
        ]
        nodes: list[tuple[Path, np.ndarray]] = [((), np.arange(n_rows))]
        while nodes:
            path, rows = nodes.pop()
            split = (
                _find_best_split(bins[np.ix_(rows, col_sample)], stats[:, rows])
                if len(path) < max_depth
                else None
            )
            if split is None:
                neg_gradient, hessian, _ = stats[:, rows].sum(axis=1)
                margins[rows] += (
                    LEARNING_RATE * neg_gradient / (hessian + L2_REGULARISATION)
                )
                continue
            feature = int(col_sample[split[0]])
            values = features[rows, feature]
            is_above = bins[rows, feature] > split[1]
            threshold = float(values[~is_above].max() + values[is_above].min()) / 2
            for side in (False, True):
                nodes.append(
                    (
                        (*path, Condition(feature, side, threshold)),
                        rows[is_above == side],
                    )
                )
                paths.append(_simplify_path(nodes[-1][0]))
    return sorted(dict.fromkeys(paths), key=len)


def _assign_bins(values: np.ndarray) -> np.ndarray:
    """Return bin indices using quantile edges plus equal-width edges, which separate rare outliers from the rest."""
    steps = np.linspace(0, 1, MAX_BINS // 2, endpoint=False)[1:]
    edges = np.concatenate(
        [np.quantile(values, steps), values.min() + steps * np.ptp(values)]
    )
    return np.searchsorted(np.unique(edges), values)


def _find_best_split(bins: np.ndarray, stats: np.ndarray) -> tuple[int, int] | None:
    """Return the highest-gain split as (column, last bin of the left child), or None if no split has enough gain.

    ``stats`` holds each row's negative gradient, Hessian and count.
    """
    histograms = np.array(
        [[np.bincount(column, stat, MAX_BINS) for column in bins.T] for stat in stats]
    )
    left = histograms.cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left

    def score(node_stats: np.ndarray) -> np.ndarray:
        return node_stats[0] ** 2 / (node_stats[1] + L2_REGULARISATION)

    gains = np.where(
        np.minimum(left[2], right[2]) >= MIN_LEAF_ROWS,
        score(left) + score(right) - score(parent),
        0,
    )
    return divmod(int(gains.argmax()), MAX_BINS) if gains.max() > 1e-6 else None


def _simplify_path(path: Path) -> Path:
    """Return ``path`` in canonical order, keeping only the last (tightest) condition per feature and direction."""
    return tuple(sorted({condition[:2]: condition for condition in path}.values()))
