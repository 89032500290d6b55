"""Substring deduplication using seed-and-extend.

Documents are joined on their winnowed anchors. Each occurrence of an anchor is joined only to the
earliest one, so a passage shared by a million documents produces a million matches. Each match is
extended in both directions, and a document's matches are merged into maximal repeats.

Two later documents may still match beyond the point where both diverge from the earliest. Windows not
covered by an extension therefore become full-length seeds themselves, for which any hit is a duplicate.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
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
from shoplake.llm.arrays import (
    WordTokens,
    list_array,
    expand_ranges,
    struct_array,
    sums,
)
from shoplake.llm.corpus import (
    DOC_KEY,
    map_texts,
    materialize,
    text_bytes,
    make_text_udf,
    join_annotations,
)
from shoplake.operators.joins import lookup
from shoplake.runtime import release_checkpoints

# Longer anchors give fewer chance matches; shorter ones give fewer anchors. This only affects performance.
ANCHOR_LENGTH_RATIO = 0.3

EXTENDED_SEED_SCHEMA = """
    doc long, version long, anchor long, places array<int>, first_doc long, start int, end int,
    uncovered array<struct<start:int,hash:long>>
"""


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` any passage of at least ``min_words`` words that occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim using 64-bit hashes; the whitespace itself
    is ignored. Matching uses the original input, and the earliest document keeps its copy. Adds
    ``n_words`` (before removal), ``n_removed`` and ``spans``, the maximal removed ranges as zero-based,
    end-exclusive word positions. Existing columns with these names are overwritten.

    All rows are returned, and long texts are searched in full. A null text becomes empty. Matches within
    a text or between rows with the same id are ignored, and null ids sort last.
    """
    winnowing = WinnowingConfig(
        WordTokens, min_words, math.ceil(ANCHOR_LENGTH_RATIO * min_words)
    )
    candidates, copies = find_duplicate_candidates(
        docs, winnowing, every_occurrence=False
    )
    extended_seeds = materialize(
        map_texts(
            _build_seed_pairs(candidates),
            "piece",
            partial(_extend_seeds, min_words=min_words),
            EXTENDED_SEED_SCHEMA,
        )
    )
    release_checkpoints(candidates)

    is_later_doc = F.col("doc") > F.col("first_doc")
    seed_matches = extended_seeds.filter(
        is_later_doc & (F.col("end") - F.col("start") >= min_words)
    )
    window_matches = (
        _find_duplicate_windows(extended_seeds)
        .filter(is_later_doc)
        .withColumn("end", F.col("start") + min_words)
    )
    matches = materialize(
        group_matches_by_document(copies, seed_matches, window_matches)
    )
    release_checkpoints(copies, extended_seeds)

    remove_spans_udf = make_text_udf(
        _remove_matched_spans,
        f"text binary, n_words long, n_removed long, spans {SPANS_TYPE}",
    )
    cleaned = join_annotations(
        docs,
        matches,
        lambda annotation: remove_spans_udf(text_bytes(), annotation["matches"]),
        sparse=True,
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _build_seed_pairs(candidates: DataFrame) -> DataFrame:
    """Join each candidate piece to the ``earliest`` piece with the same anchor."""
    earliest = candidates.groupBy("anchor").agg(
        F.min(F.struct("doc", "lead", "piece")).alias("earliest"),
        F.count("*").alias("n_pieces"),
    )
    return lookup(candidates, earliest, "anchor", spread_by=[*DOC_KEY, "piece"])


def _find_duplicate_windows(extended_seeds: DataFrame) -> DataFrame:
    """Return the uncovered windows shared by multiple document ids, with the smallest id as ``first_doc``."""
    windows = extended_seeds.select(*DOC_KEY, "anchor", "places", F.inline("uncovered"))
    doc_id_bounds = windows.groupBy("anchor", "hash").agg(
        F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")
    )
    return lookup(
        windows,
        doc_id_bounds.filter(F.col("first_doc") < F.col("last_doc")),
        ["anchor", "hash"],
        spread_by=DOC_KEY,
    )


def _extend_seeds(seeds: pa.RecordBatch, min_words: int) -> Iterator[dict]:
    """Align each piece with the earliest one at their anchor, and extend to the first mismatch on each side."""
    earliest = seeds["earliest"]
    words = WordTokens(seeds["piece"])
    ref_words = WordTokens(earliest.field("piece"))
    anchor_offset = seeds["lead"].to_numpy()
    n_words = words.end - words.begin
    seed_idx, position = expand_ranges(np.zeros_like(n_words), n_words)
    ref_position = (
        position
        + (ref_words.begin + earliest.field("lead").to_numpy() - anchor_offset)[
            seed_idx
        ]
    )
    out_of_bounds = (ref_position < ref_words.begin[seed_idx]) | (
        ref_position >= ref_words.end[seed_idx]
    )
    is_mismatch = out_of_bounds | (
        words.hashes != ref_words.hashes.take(ref_position, mode="clip")
    )
    seed_idx = seed_idx[is_mismatch]
    position = position[is_mismatch]

    start = np.zeros_like(n_words)
    end = n_words.copy()
    is_before_anchor = position < anchor_offset[seed_idx]
    np.maximum.at(start, seed_idx[is_before_anchor], position[is_before_anchor] + 1)
    np.minimum.at(end, seed_idx[~is_before_anchor], position[~is_before_anchor])

    has_third_piece = seeds["n_pieces"].to_numpy() > 2
    seed_idx, window_start = expand_ranges(
        np.zeros_like(n_words), np.where(has_third_piece, n_words - min_words + 1, 0)
    )
    is_uncovered = (window_start < start[seed_idx]) | (
        window_start + min_words > end[seed_idx]
    )
    seed_idx = seed_idx[is_uncovered]
    window_start = window_start[is_uncovered]
    hashes = words.fingerprints(words.begin[seed_idx] + window_start, min_words).view(
        np.int64
    )
    yield {
        **{name: seeds[name] for name in [*DOC_KEY, "anchor", "places"]},
        "first_doc": earliest.field("doc"),
        "start": start,
        "end": end,
        "uncovered": list_array(
            seed_idx, struct_array(start=window_start, hash=hashes), len(n_words)
        ),
    }


def _remove_matched_spans(texts: pa.Array, matches: pa.ListArray) -> pa.StructArray:
    words = WordTokens(texts)
    text_idx, starts, ends = find_maximal_spans(words, matches)
    # Remove each passage together with its trailing whitespace.
    byte_ends = np.where(
        ends < words.end[text_idx],
        words.starts.take(ends, mode="clip"),
        words.texts.end[text_idx],
    )
    return struct_array(
        text=words.texts.without(words.starts[starts], byte_ends),
        n_words=words.end - words.begin,
        n_removed=sums(text_idx, ends - starts, len(texts)),
        spans=build_span_lists(words, text_idx, starts, ends),
    )
