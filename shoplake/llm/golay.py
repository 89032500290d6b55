"""Locality-sensitive hashing (LSH) of 64-bit fingerprints using the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword and decodes to that codeword's
12-bit index. A word and its one-bit neighbours decode to at most six distinct indices. Two words at
distance 2 have a common neighbour, and therefore a common index.

Each fingerprint is split into three segments, and an LSH key concatenates one index from each of two or
three segments. By the pigeonhole principle, at distance <= 4 some pair of segments differs in at most two
bits in total; at distance <= 2, the same holds for all three. Each fingerprint flips one of those two
bits, so only one segment per key needs to use a neighbour's index.
"""

from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np

# Golay generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# (bit offset, width) of each fingerprint segment.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
MAX_DISTANCE = 4


def bit_flip_masks(n_bits: int, radius: int) -> np.ndarray:
    """Return all masks of width ``n_bits`` with at most ``radius`` bits set, starting with the zero mask."""
    bit_combinations = (
        bits
        for weight in range(radius + 1)
        for bits in combinations(range(n_bits), weight)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 only for codewords."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each word."""
    error_patterns = bit_flip_masks(WORD_BITS, 3)
    syndrome_table = error_patterns[np.argsort(compute_syndromes(error_patterns))]
    return (words ^ syndrome_table[compute_syndromes(words)]) >> CHECK_BITS


def compute_lsh_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and LSH keys. Fingerprints within ``max_distance`` bits share a key.

    Each fingerprint gets at most 16 keys of 36 bits if ``max_distance <= 2``, otherwise at most 33 keys of 24 bits.
    """
    probe_indices = [
        decode(
            (fingerprints[:, None] >> offset & (1 << width) - 1)
            ^ bit_flip_masks(width, 1)
        )
        for offset, width in SEGMENTS
    ]
    keys = []
    for combination_id, segments in enumerate(
        combinations(probe_indices, 3 if max_distance <= 2 else 2)
    ):
        shifted_indices = [
            indices << INDEX_BITS * position
            for position, indices in enumerate(segments)
        ]
        base_keys = reduce(
            or_,
            (indices[:, :1] for indices in shifted_indices),
            combination_id << INDEX_BITS * len(SEGMENTS),
        )
        keys += [base_keys ^ indices[:, :1] ^ indices for indices in shifted_indices]
    keys = np.sort(np.hstack(keys), axis=1)
    is_first_occurrence = np.diff(keys, axis=1, prepend=-1) != 0
    return np.nonzero(is_first_occurrence)[0], keys[is_first_occurrence]
