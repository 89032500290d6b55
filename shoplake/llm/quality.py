"""Repetition-based quality rules that measure how much of a text is covered by duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import (
    HASH_MULTIPLIER,
    WordTokens,
    sizes_to_offsets,
    find_segment_indices,
    struct_array,
    sums,
    within,
)
from shoplake.llm.corpus import text_bytes, make_text_udf, with_struct_fields

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 3
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
]

# Maximum fraction of characters in duplicate n-grams, keyed by n (Rae et al. 2021, "Scaling Language Models").
MAX_NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet. A value exactly at a threshold passes.

    Repetition of up to ``harmless_chars`` characters, such as a header repeated as a footer, passes the line and
    n-gram rules regardless of text length.
    """

    min_words: int = 50
    max_repeat_word_share: float = 0.5
    max_symbols_per_word: float = 0.25
    harmless_chars: int = 100
    max_line_share: float = 0.2
    max_ngram_shares: Mapping[int, float] = field(default_factory=MAX_NGRAM_SHARES.copy)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and rule results to every row, in one pass without a shuffle.

    Words are delimited by ASCII whitespace, and character counts include only code points within words.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, characters and symbols (``#*$%&|<>``).
    - ``n_dup_lines``, ``dup_line_chars``: line and character counts for non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a repeated 3-gram, including its first occurrence.
    - ``dup_ngram_chars``: map from n to the number of characters covered by duplicate n-grams, excluding first
      occurrences. Each character is counted once.
    - ``reasons``: names of the failed rules.
    - ``base_failed``: true if the text is too short or has too many repeated words.
    - ``kept``: true if the text passes every rule.

    Null and empty texts score 0 on every metric and fail as too short. Each row is evaluated independently on its
    full text, regardless of its id. Existing columns with these names are overwritten.
    """
    lengths = sorted(rules.max_ngram_shares)
    if lengths and lengths[0] < 2:
        raise ValueError("an n-gram has at least two words")
    metrics_schema = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "dup_ngram_chars map<int,long>"]
    )
    metrics_df = with_struct_fields(
        docs,
        make_text_udf(
            partial(_compute_quality_metrics, lengths=lengths), metrics_schema
        )(text_bytes()),
    )

    def exceeds_char_share(max_share: float, dup_chars: Column) -> Column:
        return (dup_chars > rules.harmless_chars) & (
            F.try_divide(dup_chars, "word_chars") > max_share
        )

    violations = {
        "too_short": F.col("n_words") < rules.min_words,
        "repeated_words": F.try_divide("n_repeat_words", "n_words")
        > rules.max_repeat_word_share,
        "repeated_lines": exceeds_char_share(
            rules.max_line_share, F.col("dup_line_chars")
        ),
        **{
            f"repeated_{n}grams": exceeds_char_share(
                rules.max_ngram_shares[n], F.col("dup_ngram_chars")[n]
            )
            for n in lengths
        },
        "symbols": F.try_divide("n_symbols", "n_words") > rules.max_symbols_per_word,
    }
    reasons = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    base_failed = F.coalesce(
        violations["too_short"] | violations["repeated_words"], F.lit(False)
    )
    return metrics_df.withColumns(
        {"reasons": reasons, "base_failed": base_failed, "kept": F.size(reasons) == 0}
    )


def _compute_quality_metrics(batch: pa.Array, lengths: list[int]) -> pa.StructArray:
    words = WordTokens(batch)
    texts, n_texts = words.texts, len(batch)
    word_to_text = np.repeat(np.arange(n_texts), words.end - words.begin)
    continuation_byte_words = find_segment_indices(
        words.starts, np.flatnonzero(texts.data & 0xC0 == 0x80)
    )
    char_offsets = sizes_to_offsets(
        words.ends
        - words.starts
        - np.bincount(continuation_byte_words, minlength=len(word_to_text))
    )

    def count_span_chars(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return sums(
            word_to_text[ends - 1], char_offsets[ends] - char_offsets[starts], n_texts
        )

    ngram_chars = np.zeros((n_texts, len(lengths)), np.int64)
    for n, positions, is_first_occurrence in _find_repeated_ngrams(
        words, word_to_text, max([REPEAT_WINDOW, *lengths])
    ):
        if n == REPEAT_WINDOW:
            starts, ends = _non_overlapping_spans(positions, n)
            n_repeat_words = sums(word_to_text[positions], ends - starts, n_texts)
        if n in lengths:
            ngram_chars[:, lengths.index(n)] = count_span_chars(
                *_non_overlapping_spans(positions[~is_first_occurrence], n)
            )

    line_starts, line_ends = _find_duplicate_lines(words, word_to_text)
    map_offsets = np.arange(n_texts + 1, dtype=np.int32) * len(lengths)
    return struct_array(
        n_words=words.end - words.begin,
        word_chars=char_offsets[words.end] - char_offsets[words.begin],
        n_symbols=np.bincount(
            find_segment_indices(texts.begin, np.flatnonzero(IS_SYMBOL[texts.data])),
            minlength=n_texts,
        ),
        n_dup_lines=np.bincount(word_to_text[line_starts], minlength=n_texts),
        n_repeat_words=n_repeat_words,
        dup_line_chars=count_span_chars(line_starts, line_ends),
        dup_ngram_chars=pa.MapArray.from_arrays(
            map_offsets, np.tile(np.int32(lengths), n_texts), ngram_chars.ravel()
        ),
    )


def _find_repeated_ngrams(
    words: WordTokens, word_to_text: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, start positions, first-occurrence mask)`` for n-grams repeated within a text, for n from 2 to ``max_n``.

    Uses a rolling hash that extends only repeated (n - 1)-grams, since an n-gram can repeat only if its prefix does.
    """
    positions = np.arange(len(word_to_text))
    hashes = within(word_to_text, words.hashes)
    for n in range(2, max_n + 1):
        in_bounds = positions + n <= words.end[word_to_text[positions]]
        positions = positions[in_bounds]
        hashes = hashes[in_bounds] * HASH_MULTIPLIER + words.hashes[positions + n - 1]
        _, first_indices, ngram_ids, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        repeated_indices = np.flatnonzero(counts[ngram_ids] > 1)
        positions = positions[repeated_indices]
        hashes = hashes[repeated_indices]
        yield n, positions, first_indices[
            ngram_ids[repeated_indices]
        ] == repeated_indices


def _non_overlapping_spans(
    positions: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``n``-word spans starting at the sorted ``positions``, trimming any overlap with the previous span."""
    starts, ends = positions.copy(), positions + n
    starts[1:] = np.maximum(positions[1:], ends[:-1])
    return starts, ends


def _find_duplicate_lines(
    words: WordTokens, word_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of lines that duplicate an earlier line in the same text."""
    newline_offsets = np.flatnonzero(words.texts.data == 0x0A)
    line_offsets = np.concatenate([[0], newline_offsets[:-1] + 1])
    starts, ends = np.searchsorted(words.starts, [line_offsets, newline_offsets])
    nonblank_indices = np.flatnonzero(starts < ends)
    hashes = within(
        word_to_text[starts[nonblank_indices]],
        words.texts.hashes(
            line_offsets[nonblank_indices], newline_offsets[nonblank_indices]
        ),
    )
    duplicate_indices = np.delete(
        nonblank_indices, np.unique(hashes, return_index=True)[1]
    )
    return starts[duplicate_indices], ends[duplicate_indices]
