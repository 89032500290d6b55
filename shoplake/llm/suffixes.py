"""Exact deduplication of long byte strings using a distributed suffix array.

Suffixes are range-partitioned by their leading bytes using sampled bounds, and each bucket is sorted
with multikey quicksort. Suffixes with a common prefix are then adjacent, and an adjacent pair is a
duplicate if the combined match before and after their start positions is long enough.

The first pass sorts only the suffixes that start at a shared anchor, each representing the windows of
its piece. This resolves nearly all windows. The following are re-sorted with a decreasing stride
between suffixes, until each window is sorted from its own first byte:

- windows that match two other suffixes from the anchor onward, but not the adjacent suffix before it;
- the first and last suffix of every bucket, so that they are compared across partition boundaries.

Equal suffixes are ordered by document, so a widely shared passage can be split across partitions.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.anchors import (
    SPANS_TYPE,
    WinnowingConfig,
    group_matches_by_document,
    find_maximal_spans,
    find_duplicate_candidates,
    build_span_lists,
)
from shoplake.llm.arrays import ByteTokens, TextBuffer, struct_array, sums
from shoplake.llm.corpus import (
    DOC_KEY,
    materialize,
    text_bytes,
    make_text_udf,
    join_annotations,
)
from shoplake.llm.multikey import multikey_order
from shoplake.runtime import release_checkpoints, setting, compute_partition_count

# Tuning parameters that do not affect results: the anchor length as a fraction of the window, and
# the factor by which the suffix stride shrinks on each further sort pass.
ANCHOR_LENGTH_RATIO = 0.3
REFINEMENT_FACTOR = 12
SUFFIXES_PER_BUCKET = 48_000
# Suffixes are long keys, and this many samples per bucket are enough to estimate the range bounds.
SAMPLES_PER_BUCKET = "15"

COMPARISON_SCHEMA = "doc long, version long, places array<int>, start int, end int, lead int, n_unsettled int, piece binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, bucket_size: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Remove from ``text`` any substring of at least ``min_bytes`` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, including the first, overlapping ones and those within one text. Matching
    uses the original input and never crosses document boundaries. Adds ``n_bytes`` (before removal),
    ``n_removed``, ``spans`` (the maximal removed ranges as zero-based, end-exclusive byte positions) and
    ``kept_bytes`` (the exact remaining bytes); ``text`` also drops any character split by a removal.
    Existing columns with these names are overwritten. Each task sorts about ``bucket_size`` suffixes.

    All rows are returned, and long texts are searched in full. A null text becomes empty. Ids are
    ignored, so a repeated row is treated like any other duplicate.
    """
    if bucket_size < 16:
        raise ValueError(
            "a bucket must hold many more suffixes than the two at its boundaries"
        )
    winnowing = WinnowingConfig(
        ByteTokens, min_bytes, math.ceil(ANCHOR_LENGTH_RATIO * min_bytes)
    )
    suffixes, copies = find_duplicate_candidates(docs, winnowing, every_occurrence=True)
    stride, pass_results = winnowing.choices, []
    while (n_suffixes := suffixes.count()) or not pass_results:
        n_buckets = compute_partition_count(docs.sparkSession, n_suffixes, bucket_size)
        with setting(
            docs.sparkSession,
            "spark.sql.execution.rangeExchange.sampleSizePerPartition",
            SAMPLES_PER_BUCKET,
        ):
            pass_results.append(
                materialize(_sort_and_compare_suffixes(suffixes, n_buckets, min_bytes))
            )
        release_checkpoints(suffixes)
        stride = math.ceil(stride / REFINEMENT_FACTOR)
        suffixes = _resample_unresolved_windows(pass_results[-1], stride, min_bytes)

    matches = materialize(
        group_matches_by_document(
            copies,
            *(
                comparisons.filter(F.col("end") > F.col("start"))
                for comparisons in pass_results
            ),
        )
    )
    release_checkpoints(copies, *pass_results)
    remove_spans_udf = make_text_udf(
        _remove_matched_spans,
        f"text string, kept_bytes binary, n_bytes long, n_removed long, spans {SPANS_TYPE}",
    )
    cleaned = join_annotations(
        docs,
        matches,
        lambda annotation: remove_spans_udf(text_bytes(), annotation["matches"]),
        sparse=True,
    )
    return cleaned.withColumn("kept_bytes", F.coalesce("kept_bytes", text_bytes()))


def _sort_and_compare_suffixes(
    suffixes: DataFrame, n_buckets: int, min_bytes: int
) -> DataFrame:
    """Sort the suffixes and compare adjacent pairs. Each suffix starts at byte offset ``lead`` in its piece."""
    suffixes = suffixes.select(*DOC_KEY, "places", "lead", "piece")
    if n_buckets > 1:
        prefix = F.substring("piece", F.col("lead") + 1, F.lit(min_bytes))
        buckets = suffixes.repartitionByRange(
            n_buckets, prefix, F.xxhash64("piece"), *DOC_KEY
        )
    else:
        buckets = suffixes.coalesce(1)
    return buckets.mapInArrow(
        partial(_sort_bucket, min_bytes=min_bytes, has_boundaries=n_buckets > 1),
        COMPARISON_SCHEMA,
    )


def _resample_unresolved_windows(
    comparisons: DataFrame, stride: int, min_bytes: int
) -> DataFrame:
    """Cover each piece's first ``n_unsettled`` windows with new suffixes every ``stride`` bytes back from ``lead``."""
    suffix_offset = F.col("lead")
    n_unresolved = F.col("n_unsettled")
    starts = F.sequence(
        suffix_offset % stride,
        F.least(suffix_offset, n_unresolved + stride - 2),
        F.lit(stride),
    )
    exploded = comparisons.filter(n_unresolved > 0).withColumn(
        "suffix", F.explode(starts)
    )
    exploded = exploded.withColumn(
        "first", F.greatest(F.col("suffix") - stride + 1, F.lit(0))
    )
    first_window = F.col("first")
    last_window = F.least("suffix", n_unresolved - 1)
    return exploded.select(
        *DOC_KEY,
        F.transform("places", lambda position: position + first_window).alias("places"),
        (F.col("suffix") - first_window).alias("lead"),
        F.substring(
            "piece", first_window + 1, last_window - first_window + min_bytes
        ).alias("piece"),
    )


def _sort_bucket(
    batches: Iterator[pa.RecordBatch], min_bytes: int, has_boundaries: bool
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    bucket = pa.concat_batches(batches)
    pieces = TextBuffer(bucket["piece"])
    suffix_offset = bucket["lead"].to_numpy()
    order, backward_lcp, forward_lcp = _compare_adjacent_suffixes(pieces, suffix_offset)
    suffix_offset = suffix_offset[order]
    size = (pieces.end - pieces.begin)[order]

    is_duplicate = backward_lcp + forward_lcp >= min_bytes
    start = suffix_offset - _max_of_adjacent_pairs(backward_lcp * is_duplicate)
    end = suffix_offset + _max_of_adjacent_pairs(forward_lcp * is_duplicate)
    repeats_within_doc = bucket["places"].value_lengths().to_numpy()[order] > 1
    start[repeats_within_doc], end[repeats_within_doc] = 0, size[repeats_within_doc]

    # An adjacent pair can miss a match only for windows whose end is shared by a third suffix, possibly in another bucket.
    padded_lcp = np.pad(forward_lcp, 1, constant_values=min_bytes * has_boundaries)
    three_way_lcp = np.minimum(forward_lcp, np.maximum(padded_lcp[:-2], padded_lcp[2:]))
    unresolved_length = _max_of_adjacent_pairs(
        np.minimum(three_way_lcp, min_bytes - backward_lcp - 1)
    )
    n_unresolved = np.maximum(suffix_offset + unresolved_length - min_bytes + 1, 0)
    if has_boundaries:
        n_unresolved[[0, -1]] = size[[0, -1]] - min_bytes + 1

    row_idx = np.flatnonzero((start < end) | (n_unresolved > 0))
    result = bucket.select([*DOC_KEY, "places"]).take(order[row_idx])
    for name, values in {
        "start": start,
        "end": end,
        "lead": suffix_offset,
        "n_unsettled": n_unresolved,
    }.items():
        result = result.append_column(name, pa.array(values[row_idx], pa.int32()))
    yield result.append_column(
        "piece",
        bucket["piece"].take(pa.array(order[row_idx], mask=n_unresolved[row_idx] == 0)),
    )


def _compare_adjacent_suffixes(
    pieces: TextBuffer, suffix_offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order and the backward and forward longest common prefix (LCP) lengths of adjacent suffixes."""
    start = pieces.begin + suffix_offset
    size = pieces.end - pieces.begin - suffix_offset
    forward = _to_padded_matrix(pieces.data, start, size)
    backward = _to_padded_matrix(
        pieces.data[::-1], len(pieces.data) - start, suffix_offset
    )
    # Pack eight bytes per sort key. The size distinguishes padding from zero bytes; the hash keeps equal pieces adjacent.
    sort_keys = np.column_stack(
        [
            forward.view(">u8"),
            size.astype(np.uint64),
            pieces.hashes(pieces.begin, start),
        ]
    )
    order = multikey_order(sort_keys)
    return (
        order,
        _common_prefix_lengths(backward[order], suffix_offset[order]),
        _common_prefix_lengths(forward[order], size[order]),
    )


def _to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return byte spans as matrix rows, zero-padded to a multiple of eight bytes."""
    width = (int(sizes.max()) // 8 + 1) * 8
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.arange(width) < sizes[:, None]
    return rows


def _common_prefix_lengths(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    is_mismatch = rows[:-1] != rows[1:]
    is_mismatch[:, -1] = True
    return np.minimum(is_mismatch.argmax(axis=1), np.minimum(sizes[:-1], sizes[1:]))


def _max_of_adjacent_pairs(values: np.ndarray) -> np.ndarray:
    """Return, for each suffix, the maximum value over the two adjacent pairs it belongs to."""
    values = np.pad(values, 1)
    return np.maximum(values[:-1], values[1:])


def _remove_matched_spans(texts: pa.Array, matches: pa.ListArray) -> pa.StructArray:
    tokens = ByteTokens(texts)
    text_idx, starts, ends = find_maximal_spans(tokens, matches)
    remaining_bytes = tokens.texts.without(starts, ends).to_pylist()
    valid_utf8 = [raw.decode(errors="ignore").encode() for raw in remaining_bytes]
    return struct_array(
        text=pa.array(valid_utf8, pa.binary()),
        # Use null when the bytes equal the text, to avoid serializing them twice.
        kept_bytes=pa.array(
            [
                None if raw == valid else raw
                for raw, valid in zip(remaining_bytes, valid_utf8)
            ],
            pa.binary(),
        ),
        n_bytes=tokens.end - tokens.begin,
        n_removed=sums(text_idx, ends - starts, len(texts)),
        spans=build_span_lists(tokens, text_idx, starts, ends),
    )
