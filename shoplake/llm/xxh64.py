"""Vectorized XXH64 over many spans of one buffer. Per-span call overhead would be several times the hashing cost."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
PRIME_1 = np.uint64(0x9E3779B185EBCA87)
PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME_3 = np.uint64(0x165667B19E3779F9)
PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME_5 = np.uint64(0x27D4EB2F165667C5)
STRIPE_BYTES = 32


def xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Hash each span. Spans shorter than a stripe use the vectorized path; the rest are hashed individually."""
    lane_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) + PRIME_5 + np.uint64(seed)
    for offset in range(0, STRIPE_BYTES - 8, 8):
        indices = np.flatnonzero(lengths >= offset + 8)
        lanes = (
            _rotate_left(lane_view[starts[indices] + offset] * PRIME_2, 31) * PRIME_1
        )
        hashes[indices] = _rotate_left(hashes[indices] ^ lanes, 27) * PRIME_1 + PRIME_4
    indices = np.flatnonzero(lengths & 4 > 0)
    lanes = lane_view[ends[indices] - (lengths[indices] & 7)] & np.uint64(0xFFFFFFFF)
    hashes[indices] = (
        _rotate_left(hashes[indices] ^ lanes * PRIME_1, 23) * PRIME_2 + PRIME_3
    )
    for n_remaining in (3, 2, 1):
        indices = np.flatnonzero(lengths & 3 >= n_remaining)
        lanes = lane_view[ends[indices] - n_remaining] & np.uint64(0xFF)
        hashes[indices] = _rotate_left(hashes[indices] ^ lanes * PRIME_5, 11) * PRIME_1
    for shift, factor in ((33, PRIME_2), (29, PRIME_3), (32, np.uint64(1))):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * factor

    indices = np.flatnonzero(lengths >= STRIPE_BYTES)
    spans = zip(starts[indices].tolist(), ends[indices].tolist())
    hashes[indices] = np.fromiter(
        (xxhash.xxh64_intdigest(data[a:b], seed) for a, b in spans),
        np.uint64,
        len(indices),
    )
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)
