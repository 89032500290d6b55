"""Multikey quicksort (Bentley and Sedgewick 1997), vectorized across all unsorted partitions."""

import numpy as np

from shoplake.llm.arrays import sizes_to_offsets, expand_ranges


def multikey_order(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each partition is split three ways on one column. Only rows equal to the pivot advance to the next column,
    so common prefixes are not rescanned.
    """
    n_rows, n_columns = keys.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < n_columns)).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        partition_ids, positions = expand_ranges(starts, sizes)
        row_indices = order[positions]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        values = keys[row_indices, depths[partition_ids]]
        subpartition_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        order[positions] = row_indices[np.argsort(subpartition_ids, kind="stable")]
        sizes = np.bincount(subpartition_ids, minlength=3 * len(starts))
        starts = positions.take(sizes_to_offsets(sizes)[:-1], mode="clip")
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
