"""A learned index that maps boundary ranks to offsets using a piecewise linear model plus residuals."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RankIndex:
    """Piecewise linear index. Segment ``i`` runs from rank ``knots[i]`` at offset ``heights[i]`` to the next knot."""

    knots: np.ndarray
    heights: np.ndarray
    residuals: np.ndarray

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Estimate offsets by linear interpolation, accurate to within the fitted error bound."""
        segment = np.searchsorted(self.knots, ranks, "right") - 1
        next_knot = np.minimum(segment + 1, len(self.knots) - 1)
        run = self.knots[next_knot] - self.knots[segment]
        rise = self.heights[next_knot] - self.heights[segment]
        # Integer arithmetic keeps predictions identical across machines, which the stored residuals depend on.
        return self.heights[segment] + (
            ranks - self.knots[segment]
        ) * rise // np.maximum(run, 1)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact offsets by adding the residuals to the predictions."""
        return self.predict(ranks) + self.residuals[ranks]


def fit_rank_index(offsets: np.ndarray, max_error: int) -> RankIndex:
    """Fit linear segments to non-empty, ascending ``offsets``, with an error of at most ``max_error`` at each.

    Each pass bisects every segment that exceeds the bound, so there are at most log n passes.
    Residuals use the smallest dtype that fits the bound: one byte each for a bound of up to 127.
    """
    ranks = np.arange(len(offsets))
    knots = np.unique(ranks[[0, -1]])
    while True:
        residuals = offsets - RankIndex(knots, offsets[knots], ranks[:0]).predict(ranks)
        segments_to_split = np.flatnonzero(
            np.maximum.reduceat(np.abs(residuals), knots) > max_error
        )
        if not len(segments_to_split):
            return RankIndex(
                knots,
                offsets[knots],
                residuals.astype(np.min_scalar_type(-max_error - 1)),
            )
        knots = np.insert(
            knots,
            segments_to_split + 1,
            (knots[segments_to_split] + knots[segments_to_split + 1]) // 2,
        )
