"""Sort points along a Hilbert curve (Skilling 2004, "Programming the Hilbert curve")."""

import math

import numpy as np

# The curve covers about 2^KEY_BITS cells, far more than the number of points in a task.
KEY_BITS = 32


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Return the indices that sort integer ``points`` along a Hilbert curve through their bounding box."""
    bits = min(math.ceil(KEY_BITS / points.shape[1]), 16)
    low, high = points.min(axis=0), points.max(axis=0)
    return np.lexsort(
        hilbert_keys(((points - low) << bits) // (high - low + 1), bits)[::-1]
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each cell's Hilbert index as a column of big-endian bytes. Coordinates must be below ``2**bits``."""
    axes = np.array(cells.T, np.uint16, order="C")
    levels = range(bits - 1, -1, -1)
    # The bits at each level determine how the next subcube is reflected and rotated.
    for level in levels[:-1]:
        low_bits_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ reflect_mask)
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in levels]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0)
