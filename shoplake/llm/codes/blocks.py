"""Flat blocks of nearby integer points, with bounding boxes that prune most candidates in nearest-centroid search."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from shoplake.llm.arrays import binary_array, sizes_to_offsets

# Each block is serialised as one row. Each binary column holds a little-endian array of the dtype given here.
COLUMN_TYPES = {"low": "<i4", "high": "<i4", "sums": "<i8", "points": "<i4"}
BLOCK_SCHEMA = ", ".join(["size int", *(f"{name} binary" for name in COLUMN_TYPES)])

OVERFLOW_MESSAGE = "the components are too large for exact squared distances in 64 bits; choose a smaller scale"


@dataclass(frozen=True)
class PointBlocks:
    """``points`` grouped into blocks of ``sizes``, each with a bounding box (``low``, ``high``) and ``sums``."""

    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, block_size: int) -> Self:
        """Group consecutive ``points`` into blocks. Better spatial locality gives tighter bounding boxes."""
        starts = np.arange(0, len(points), block_size)
        aggregates = (
            reduction.reduceat(points, starts)
            for reduction in (np.minimum, np.maximum, np.add)
        )
        return cls(np.diff(starts, append=len(points)), *aggregates, points)

    @classmethod
    def from_rows(cls, rows: pa.RecordBatch, n_dims: int) -> Self:
        values = (
            np.frombuffer(b"".join(rows[name].to_pylist()), dtype)
            for name, dtype in COLUMN_TYPES.items()
        )
        return cls(
            rows["size"].to_numpy(),
            *(flat.astype(np.int64).reshape(-1, n_dims) for flat in values),
        )

    def to_rows(self) -> dict[str, pa.Array]:
        columns = {"size": pa.array(self.sizes, pa.int32())}
        for name, dtype in COLUMN_TYPES.items():
            values = np.ascontiguousarray(getattr(self, name), dtype)
            n_rows = self.sizes if name == "points" else np.ones_like(self.sizes)
            columns[name] = binary_array(
                values, sizes_to_offsets(n_rows * values[0].nbytes)
            ).cast(pa.binary())
        return columns

    def shortlists(self, centroids: np.ndarray) -> np.ndarray:
        """Return a (blocks, centroids) mask of the centroids that could be nearest to a point in each bounding box.

        The pivot is the centroid with the smallest maximum distance to the box. Another centroid is pruned if its
        minimum distance exceeds that bound, or if the pivot beats it even at the corner most favourable to it.
        """
        low, high = self.low[:, None], self.high[:, None]
        max_offsets = np.maximum(centroids - low, high - centroids)
        if _squared_norms(max_offsets.astype(float)).max() >= 2**63:
            raise ValueError(OVERFLOW_MESSAGE)
        min_dist = _squared_norms(centroids - np.clip(centroids, low, high))
        max_dist = _squared_norms(max_offsets)
        pivot = max_dist.argmin(axis=1)[:, None]
        corner = np.where(centroids > centroids[pivot], high, low)
        margin = _squared_norms(corner - centroids[pivot]) - _squared_norms(
            corner - centroids
        )
        is_candidate = (margin > 0) | (
            (margin == 0) & (np.arange(len(centroids)) <= pivot)
        )
        return (min_dist <= max_dist.min(axis=1, keepdims=True)) & is_candidate

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance. Ties go to the lowest index."""
        return self._best_listed(centroids, self.shortlists(centroids))

    def totals(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points assigned to each centroid.

        Blocks with a single candidate centroid use their precomputed sums and skip per-point distance calculations.
        """
        candidates = self.shortlists(centroids)
        is_resolved = candidates.sum(axis=1) == 1
        block_assignments = candidates[is_resolved].argmax(axis=1)
        needs_search = np.repeat(~is_resolved, self.sizes)
        point_assignments = self._best_listed(
            centroids, candidates & ~is_resolved[:, None]
        )[0][needs_search]
        counts = np.bincount(point_assignments, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, point_assignments, self.points[needs_search])
        np.add.at(counts, block_assignments, self.sizes[is_resolved])
        np.add.at(sums, block_assignments, self.sums[is_resolved])
        return counts, sums

    def _best_listed(
        self, centroids: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        best_idx = np.zeros(len(self.points), np.intp)
        best_dist = np.full(len(self.points), np.iinfo(np.int64).max)
        for centroid_idx, centroid in enumerate(centroids):
            point_idx = np.flatnonzero(
                np.repeat(candidates[:, centroid_idx], self.sizes)
            )
            dist = _squared_norms(self.points.take(point_idx, axis=0) - centroid)
            is_closer = dist < best_dist[point_idx]
            best_idx[point_idx[is_closer]], best_dist[point_idx[is_closer]] = (
                centroid_idx,
                dist[is_closer],
            )
        return best_idx, best_dist


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
