"""Flat NumPy representations of text batches, so that kernels can be vectorized over words or bytes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 64-bit golden ratio constant: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
MAX_SHORT_SPAN = 32


class TextBuffer:
    """Texts concatenated in ``data``, each followed by a newline. Text ``i`` is ``data[begin[i]:end[i]]``."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        self.raw = terminated.buffers()[2][: offsets[-1]].to_pybytes() + bytes(8)
        self.data = np.frombuffer(self.raw, np.uint8, offsets[-1])
        self.begin = offsets[:-1]
        self.end = offsets[1:] - 1
        self.eight_bytes_at = np.ndarray(len(self.data) + 1, "<u8", self.raw, strides=1)

    def __len__(self) -> int:
        return len(self.begin)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span."""
        lengths = ends - starts
        hashes = lengths.astype(np.uint64) * HASH_MULTIPLIER
        active_idx = np.flatnonzero(lengths <= MAX_SHORT_SPAN)
        for offset in range(0, MAX_SHORT_SPAN, 8):
            remaining = lengths[active_idx] - offset
            chunk = (
                self.eight_bytes_at[starts[active_idx] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active_idx] = mix64(hashes[active_idx] ^ chunk)
            active_idx = active_idx[remaining > 8]
        long_idx = np.flatnonzero(lengths > MAX_SHORT_SPAN)
        raw = self.raw
        spans = zip(memoryview(starts[long_idx]), memoryview(ends[long_idx]))
        hashes[long_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in spans),
            np.uint64,
            len(long_idx),
        )
        return hashes

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each span."""
        return pa.array(
            [self.raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given spans removed. Spans must be sorted and non-overlapping."""
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        keep_mask[self.end] = False
        n_removed = sums(
            find_segment_indices(self.begin, starts), ends - starts, len(self)
        )
        return binary_array(
            self.data[keep_mask], sizes_to_offsets(self.end - self.begin - n_removed)
        )


class WordTokens:
    """Word tokens split on ASCII whitespace. Text ``i`` contains the tokens in ``[begin[i], end[i])``."""

    def __init__(self, texts: pa.Array):
        self.texts = TextBuffer(texts)
        boundaries = np.flatnonzero(np.diff(is_space(self.texts.data), prepend=True))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.begin, self.end = np.searchsorted(
            self.starts, [self.texts.begin, self.texts.end]
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def codes(self, n: int) -> np.ndarray:
        """Return a code for each position that depends only on the n-gram starting there."""
        return rolling_hashes(self.hashes, n)

    def fingerprints(self, positions: np.ndarray, n: int) -> np.ndarray:
        """Return the hashes of the n-grams starting at ``positions``."""
        return self.codes(n)[positions]

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token spans to byte spans in the text buffer."""
        return self.starts[starts], self.ends[ends - 1]


class ByteTokens:
    """Byte-level tokens with the same methods as ``WordTokens``."""

    def __init__(self, texts: pa.Array):
        self.texts = TextBuffer(texts)
        self.begin, self.end = self.texts.begin, self.texts.end

    def codes(self, n: int) -> np.ndarray:
        return (
            self.texts.eight_bytes_at
            if n >= 8
            else self.texts.eight_bytes_at & LOW_BYTE_MASKS[n]
        )

    def fingerprints(self, positions: np.ndarray, n: int) -> np.ndarray:
        return self.texts.hashes(positions, positions + n)

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    for _ in range(2):
        values = values * HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def rolling_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Compute the polynomial rolling hash of each window of ``n`` values."""
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), HASH_MULTIPLIER)), out=prefix[1:]
    )
    windows = prefix[n:] - prefix[:-n]
    return windows * np.cumprod(np.full(len(windows), HASH_MULTIPLIER_INVERSE))


def within(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt ``hashes`` with their group ids so that they only match within a group."""
    return hashes + mix64(groups.astype(np.uint64))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten several ranges, returning the range index and value of each element."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - sizes_to_offsets(sizes)[:-1])[range_idx],
    )


def find_segment_indices(
    segment_starts: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the index of the segment containing each position, given sorted ``segment_starts``."""
    return np.searchsorted(segment_starts, positions, "right") - 1


def sums(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(np.int64)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``data`` at ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def list_array(
    groups: np.ndarray, values: np.ndarray | pa.Array, n_groups: int
) -> pa.Array:
    """Build an Arrow list array with one list per group. ``values`` must be sorted by group."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(groups, minlength=n_groups)).astype(np.int32),
        values,
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
