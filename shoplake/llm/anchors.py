"""Winnowing-based candidate generation for finding long duplicate substrings in a corpus.

A window is a token sequence of the minimum match length. Its anchor (minimizer) is the lowest-ranked
n-gram inside it. The anchor depends only on the window's contents, so identical windows have the same
anchor at the same offset, and a window whose anchor occurs only once cannot be a duplicate. A piece is
the span of text covered by consecutive windows that select the same anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import (
    HASH_MULTIPLIER,
    ByteTokens,
    WordTokens,
    list_array,
    merge_spans,
    find_segment_indices,
    struct_array,
    within,
)
from shoplake.llm.corpus import (
    DOC_KEY,
    select_with_key,
    map_texts,
    materialize,
    split_by_bloom_filter,
    text_bytes,
    make_text_udf,
)
from shoplake.operators.joins import lookup
from shoplake.runtime import release_checkpoints

PIECE_SCHEMA = (
    "doc long, version long, anchor long, piece binary, lead int, places array<int>"
)
# A match covers tokens [start, end) of a piece, at each text offset listed in places.
MATCH_COLUMNS = [*DOC_KEY, "places", "start", "end"]
SPANS_TYPE = "array<struct<start:int,end:int>>"

WINDOWS_PER_STEP = 1 << 15
PIECES_PER_BATCH = 1 << 14
POSITION_MASK = np.uint64((1 << 24) - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor: text index, token span, anchor position and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    at: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: the token type, and the window and anchor lengths in tokens."""

    tokens: type[WordTokens] | type[ByteTokens]
    window: int
    anchor: int

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "an anchor has at least one token, and no more than a window"
            )

    @property
    def choices(self) -> int:
        """The number of candidate anchors per window."""
        return self.window - self.anchor + 1

    def runs(self, tokens: WordTokens | ByteTokens) -> AnchorRuns:
        change_points, minimizer_positions = _find_minimizers(
            tokens.codes(self.anchor), self.choices
        )
        start_limit = tokens.end - self.window + 1
        has_window = start_limit > tokens.begin
        boundaries = np.sort(
            np.concatenate(
                [change_points, tokens.begin[has_window], start_limit[has_window]]
            )
        )
        text_idx = find_segment_indices(tokens.begin, boundaries[:-1])
        is_valid = (boundaries[:-1] < boundaries[1:]) & (
            boundaries[:-1] < start_limit[text_idx]
        )
        start = boundaries[:-1][is_valid]
        end = boundaries[1:][is_valid] + self.window - 1
        anchor_pos = minimizer_positions[find_segment_indices(change_points, start)]
        return AnchorRuns(
            text_idx[is_valid],
            start,
            end,
            anchor_pos,
            tokens.fingerprints(anchor_pos, self.anchor),
        )


def find_duplicate_candidates(
    docs: DataFrame, winnowing: WinnowingConfig, every_occurrence: bool
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized DataFrames: pieces with a shared anchor, and ``MATCH_COLUMNS`` for exact duplicate texts.

    Content counts as a duplicate if it also occurs under a smaller id or, with ``every_occurrence``, anywhere else.
    Only the first of a set of identical texts is searched. ``lead`` is the token offset of the anchor within
    ``piece``. A piece repeated within a text is listed once, with all its start offsets in ``places``, so that
    periodic texts produce few rows.
    """
    is_shared = F.count("*") > 1 if every_occurrence else F.min("doc") < F.max("doc")
    sketch_udf = make_text_udf(
        partial(_compute_sketches, winnowing=winnowing),
        "digest long, n_tokens int, anchors array<long>",
    )
    sketches = select_with_key(docs, sketch=sketch_udf(text_bytes())).select(
        *DOC_KEY, "sketch.*"
    )
    sketches = materialize(sketches.filter(F.col("n_tokens") >= winnowing.window))
    duplicates, distinct_sketches = _split_exact_duplicates(sketches, is_shared)

    anchors = distinct_sketches.select(*DOC_KEY, F.explode("anchors").alias("anchor"))
    shared_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(is_shared.alias("shared"))
        .filter("shared")
        .select("anchor")
    )
    occurrences = lookup(anchors, shared_anchors, "anchor", "left_semi")
    anchors_by_doc = materialize(
        occurrences.groupBy(*DOC_KEY).agg(F.collect_set("anchor").alias("anchors"))
    )
    duplicates = materialize(
        (
            duplicates
            if every_occurrence
            else duplicates.filter(F.col("doc") > F.col("first_doc"))
        ).select(*MATCH_COLUMNS)
    )
    release_checkpoints(sketches, distinct_sketches, shared_anchors)

    candidate_docs, _ = split_by_bloom_filter(docs, anchors_by_doc)
    texts = (
        select_with_key(candidate_docs, text=text_bytes())
        .dropDuplicates(DOC_KEY)
        .join(anchors_by_doc, DOC_KEY)
    )
    pieces = materialize(
        map_texts(
            texts, "text", partial(_extract_pieces, winnowing=winnowing), PIECE_SCHEMA
        )
    )
    release_checkpoints(anchors_by_doc)
    return pieces, duplicates


def _split_exact_duplicates(
    sketches: DataFrame, is_shared: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the exact duplicate rows with their ``first_doc``, and one materialized sketch per distinct text."""
    text_key = ["version", "digest"]
    aggregations = (
        F.min("doc").alias("doc"),
        is_shared.alias("shared"),
        F.first("anchors").alias("anchors"),
    )
    distinct_sketches = materialize(sketches.groupBy(*text_key).agg(*aggregations))
    duplicate_keys = distinct_sketches.filter("shared").select(
        *text_key, F.col("doc").alias("first_doc")
    )
    full_span = {
        "places": F.array(F.lit(0)),
        "start": F.lit(0),
        "end": F.col("n_tokens"),
    }
    return (
        lookup(sketches.drop("anchors"), duplicate_keys, text_key).withColumns(
            full_span
        ),
        distinct_sketches,
    )


def group_matches_by_document(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames that have ``MATCH_COLUMNS`` and collect one ``matches`` array per document."""
    matches = reduce(DataFrame.union, [df.select(*MATCH_COLUMNS) for df in dfs])
    return matches.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("places", "start", "end")).alias("matches")
    )


def find_maximal_spans(
    tokens: WordTokens | ByteTokens, matches: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the grouped ``matches`` into maximal token spans, and return their text indices, starts and ends."""
    flat = matches.flatten()
    offsets = flat.field("places")
    match_idx = offsets.value_parent_indices().to_numpy()
    text_idx = matches.value_parent_indices().to_numpy()[match_idx]
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_starts = tokens.begin + np.arange(len(tokens.begin))
    piece_starts = padded_starts[text_idx] + offsets.flatten().to_numpy()
    starts, ends = merge_spans(
        piece_starts + flat.field("start").to_numpy()[match_idx],
        piece_starts + flat.field("end").to_numpy()[match_idx],
    )
    text_idx = find_segment_indices(padded_starts, starts)
    return text_idx, starts - text_idx, ends - text_idx


def build_span_lists(
    tokens: WordTokens | ByteTokens,
    text_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Build one list of spans per text, with offsets relative to that text's first token."""
    spans = struct_array(
        start=starts - tokens.begin[text_idx], end=ends - tokens.begin[text_idx]
    )
    return list_array(text_idx, spans, len(tokens.begin))


def _find_minimizers(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``width``-code sliding windows where the minimizer changes, and its new positions."""
    change_points = [np.empty(0, np.int64)]
    minimizer_positions = [np.empty(0, np.int64)]
    previous = -1
    for offset in range(0, len(codes) - width + 1, WINDOWS_PER_STEP):
        ranks = ~codes[offset : offset + WINDOWS_PER_STEP + width - 1] * HASH_MULTIPLIER
        ranks = ranks & ~POSITION_MASK | np.arange(len(ranks), dtype=np.uint64)
        covered = 1
        while step := min(covered, width - covered):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            covered += step
        window_argmin = (ranks & POSITION_MASK).view(np.int64) + offset
        change_idx = np.flatnonzero(np.diff(window_argmin, prepend=previous))
        change_points.append(change_idx + offset)
        minimizer_positions.append(window_argmin[change_idx])
        previous = window_argmin[-1]
    return np.concatenate(change_points), np.concatenate(minimizer_positions)


def _compute_sketches(texts: pa.Array, winnowing: WinnowingConfig) -> pa.StructArray:
    """Compute each text's secondary hash, token count and anchors. An anchor is listed at most twice per text."""
    tokens = winnowing.tokens(texts)
    runs = winnowing.runs(tokens)
    _, first_idx, counts = np.unique(
        within(runs.text, runs.anchor), return_index=True, return_counts=True
    )
    run_idx = np.sort(np.repeat(first_idx, np.minimum(counts, 2)))
    return struct_array(
        digest=tokens.texts.hashes(tokens.texts.begin, tokens.texts.end).view(np.int64),
        n_tokens=tokens.end - tokens.begin,
        anchors=list_array(
            runs.text[run_idx], runs.anchor[run_idx].view(np.int64), len(texts)
        ),
    )


def _extract_pieces(
    batch: pa.RecordBatch, winnowing: WinnowingConfig
) -> Iterator[dict]:
    tokens = winnowing.tokens(batch["text"])
    runs = winnowing.runs(tokens)
    is_candidate = np.isin(
        runs.anchor.view(np.int64), batch["anchors"].flatten().to_numpy()
    )
    runs = AnchorRuns(*(column[is_candidate] for column in runs))
    starts, ends = tokens.byte_spans(runs.start, runs.end)
    content_hashes = within(runs.text, tokens.texts.hashes(starts, ends))
    _, first_idx, piece_idx = np.unique(
        content_hashes, return_index=True, return_inverse=True
    )
    # Restore text order so that overlapping pieces are adjacent and compress well.
    unique_idx, piece_idx = np.unique(first_idx[piece_idx], return_inverse=True)
    order = np.argsort(piece_idx, kind="stable")
    piece_offsets = list_array(
        piece_idx[order], (runs.start - tokens.begin[runs.text])[order], len(unique_idx)
    )
    for offset in range(0, len(unique_idx), PIECES_PER_BATCH):
        rows = unique_idx[offset : offset + PIECES_PER_BATCH]
        yield {
            **{name: batch[name].take(runs.text[rows]) for name in DOC_KEY},
            "anchor": runs.anchor[rows].view(np.int64),
            "piece": tokens.texts.cut(starts[rows], ends[rows]),
            "lead": runs.at[rows] - runs.start[rows],
            "places": piece_offsets[offset : offset + PIECES_PER_BATCH],
        }
