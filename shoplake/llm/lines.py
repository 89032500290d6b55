"""Line-level deduplication by pairwise alignment.

A seed is a single line or, if the line is too short to be distinctive, the shortest sufficiently large block that
starts or ends with it. Each shared seed pairs a document with the earliest document containing that seed (its partner),
giving at most two candidate pairs per line. Pairs are aligned with patience diff in ascending order of seed frequency,
and matching blocks are removed from the later document. More frequent seeds are processed only if earlier alignments
have not covered them. Every line of a shared block belongs to a shared seed, so no duplicate is missed, regardless of
its frequency.

Documents are split into overlapping sections. Each section is aligned in its own row along with its partners, and only
the matching blocks are aggregated per document. This bounds row size without affecting the output text.

At 10^12 lines, a 64-bit hash produces thousands of collisions, so pairing and alignment use independent hashes.
A collision in the pairing hash can cause a missed duplicate, but never an incorrect removal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.corpus import (
    DOC_KEY,
    select_with_key,
    materialize,
    text_bytes,
    make_text_udf,
    join_annotations,
)
from shoplake.llm.patience import find_common_blocks
from shoplake.operators.joins import lookup
from shoplake.runtime import release_checkpoints

SECTION_LINES = 256
# Distinct xxHash seeds keep the pairing and alignment hashes independent.
PAIRING, ALIGNING = 0, 1

SECTION_KEY = [*DOC_KEY, "first_line"]
SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
SECTION_FIELDS = {
    "first_line": pa.int32(),
    "lines": pa.list_(pa.int64()),
    "sizes": pa.list_(pa.int32()),
}
SECTIONS_TYPE = pa.list_(
    pa.struct(
        SECTION_FIELDS
        | {"seeds": pa.list_(pa.struct(SPAN_FIELDS | {"seed": pa.int64()}))}
    )
)
BLOCKS_TYPE = pa.list_(pa.struct(SPAN_FIELDS | {"source_id": pa.int64()}))
CLEANED_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_lines": pa.int64(),
        "n_removed_lines": pa.int64(),
        "blocks": BLOCKS_TYPE,
    }
)
ALIGNED_SCHEMA = (
    "doc long, version long, blocks array<struct<start int, end int, source_id long>>"
)


def remove_repeated_lines(
    docs: DataFrame, min_block_bytes: int = 20, section_lines: int = SECTION_LINES
) -> DataFrame:
    """Remove blocks of lines from each ``text`` that also appear in a document with a smaller id.

    Lines are split on ``\\n``, stripped of surrounding ASCII whitespace and compared using two hashes. Blank lines
    are not compared, and are removed only between two removed lines. Blocks smaller than ``min_block_bytes`` are
    kept because they may match by chance. Adds or overwrites these columns:

    - ``n_lines``, ``n_removed_lines``: input and removed line counts, excluding blank lines.
    - ``blocks``: the zero-based, end-exclusive line range of each removed block, and the ``source_id`` of the
      document it matched. Blocks may overlap, and ``section_lines`` only affects where long blocks are split.

    Every row is returned, and texts of any length are compared against the original input. Null texts become empty
    strings. A text is not deduplicated against itself or other rows with the same id, and null ids sort last.
    Other columns pass through, and empty input gives empty output.
    """
    if min(min_block_bytes, section_lines) < 1:
        raise ValueError("a block has at least one byte, and a section one line")
    sections_udf = make_text_udf(
        partial(
            _split_into_sections,
            min_block_bytes=min_block_bytes,
            section_lines=section_lines,
        ),
        SECTIONS_TYPE,
    )
    sections_df = materialize(
        select_with_key(docs, sections=sections_udf(text_bytes())).select(
            *DOC_KEY, F.inline("sections")
        )
    )
    section_key = F.struct(*SECTION_KEY)

    seeds_df = sections_df.select(*SECTION_KEY, F.inline("seeds"))
    seed_stats_df = seeds_df.groupBy("seed").agg(
        F.min(section_key).alias("partner"), F.count("*").alias("frequency")
    )
    seed_stats_df = materialize(seed_stats_df.filter(F.col("frequency") > 1))
    pairs_df = (
        lookup(seeds_df, seed_stats_df, "seed")
        .filter(F.col("doc") > F.col("partner.doc"))
        .groupBy(*SECTION_KEY, "partner")
    )
    pairs_df = materialize(
        pairs_df.agg(
            F.min("frequency").alias("frequency"),
            F.collect_set(F.struct(*SPAN_FIELDS)).alias("shared"),
        )
    )

    pairs_with_lines_df = lookup(
        pairs_df,
        sections_df.select(section_key.alias("partner"), "lines").distinct(),
        "partner",
    )
    pairs_by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "partner", "shared", "lines"))
    ).alias("pairs")
    candidates_df = pairs_with_lines_df.groupBy(*SECTION_KEY).agg(pairs_by_frequency)
    candidates_df = candidates_df.join(
        sections_df.drop("seeds").distinct(), SECTION_KEY
    )
    aligned_df = candidates_df.mapInArrow(
        partial(_align_sections, min_block_bytes=min_block_bytes), ALIGNED_SCHEMA
    )
    blocks_df = materialize(
        aligned_df.groupBy(*DOC_KEY).agg(
            F.flatten(F.collect_list("blocks")).alias("blocks")
        )
    )
    release_checkpoints(sections_df, seed_stats_df, pairs_df)

    cleaned_df = join_annotations(
        docs,
        blocks_df,
        lambda annotation: make_text_udf(_remove_blocks, CLEANED_TYPE)(
            text_bytes(), annotation["blocks"]
        ),
    )
    return cleaned_df.withColumn("text", F.col("text").cast("string"))


def _hash(content: bytes, hash_seed: int) -> int:
    return xxhash.xxh3_64_intdigest(content, hash_seed) - 2**63


def _split_into_sections(
    texts: pa.Array, min_block_bytes: int, section_lines: int
) -> pa.Array:
    def iter_sections(text: bytes) -> Iterator[tuple]:
        nonblank_lines = [
            stripped for line in text.split(b"\n") if (stripped := line.strip())
        ]
        for first_line in range(0, len(nonblank_lines), section_lines):
            # Overlap the next section enough to fully contain every seed that starts in this one.
            lines = nonblank_lines[
                first_line : first_line + section_lines + min_block_bytes
            ]
            line_sizes = list(map(len, lines))
            spans = [
                span
                for span in _find_shortest_blocks(line_sizes, min_block_bytes)
                if span[0] < section_lines
            ]
            seeds = [
                (start, end, _hash(b"\n".join(lines[start:end]), PAIRING))
                for start, end in spans
            ]
            yield first_line, [
                _hash(line, ALIGNING) for line in lines
            ], line_sizes, seeds

    return pa.array(
        [list(iter_sections(text)) for text in texts.to_pylist()], SECTIONS_TYPE
    )


def _find_shortest_blocks(
    line_sizes: list[int], min_block_bytes: int
) -> list[tuple[int, int]]:
    """Return the shortest spans of at least ``min_block_bytes`` that start or end at each line."""
    offsets = [0, *accumulate(line_sizes)]
    forward_spans = {
        (i, bisect_left(offsets, offset + min_block_bytes))
        for i, offset in enumerate(offsets)
    }
    backward_spans = {
        (bisect_right(offsets, offset - min_block_bytes) - 1, i)
        for i, offset in enumerate(offsets)
    }
    return sorted(
        (start, end)
        for start, end in forward_spans | backward_spans
        if start >= 0 and end <= len(line_sizes)
    )


def _align_sections(
    batches: Iterator[pa.RecordBatch], min_block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sections = (row.as_py() for row in batch.to_struct_array())
        blocks = [
            list(_iter_aligned_blocks(section, min_block_bytes)) for section in sections
        ]
        yield batch.select(DOC_KEY).append_column(
            "blocks", pa.array(blocks, BLOCKS_TYPE)
        )


def _iter_aligned_blocks(
    section: dict, min_block_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, source_id)`` blocks covering a section's shared seeds, indexed by the text's non-blank lines."""
    first_line = section["first_line"]
    offsets = [0, *accumulate(section["sizes"])]
    removed_indices = set()

    def has_remaining_lines(start: int, end: int) -> bool:
        return not removed_indices.issuperset(range(start, end))

    for pair in section["pairs"]:
        unmatched_lines = list(section["lines"])
        for seed_span in sorted(
            (span["start"], span["end"]) for span in pair["shared"]
        ):
            # Realign the unmatched lines to detect reordered blocks.
            while has_remaining_lines(*seed_span):
                blocks = [
                    (start, start + length)
                    for start, _, length in find_common_blocks(
                        unmatched_lines, pair["lines"]
                    )
                ]
                blocks = [
                    (start, end)
                    for start, end in blocks
                    if offsets[end] - offsets[start] >= min_block_bytes
                ]
                # If no alignment covers the seed, emit it as its own block, unless the match was a hash collision.
                if not blocks and not _contains_block(
                    section["lines"][slice(*seed_span)], pair["lines"]
                ):
                    break
                for start, end in blocks or [seed_span]:
                    unmatched_lines[start:end] = [None] * (end - start)
                    if has_remaining_lines(start, end):
                        removed_indices.update(range(start, end))
                        yield first_line + start, first_line + end, pair["partner"][
                            "doc"
                        ]


def _contains_block(block: list[int], lines: list[int]) -> bool:
    return any(
        lines[i : i + len(block)] == block
        for i, line in enumerate(lines)
        if line == block[0]
    )


def _remove_blocks(texts: pa.Array, blocks_of_texts: pa.Array) -> pa.Array:
    rows = []
    for text, matched_blocks in zip(texts.to_pylist(), blocks_of_texts.to_pylist()):
        lines, blocks = text.split(b"\n"), sorted(
            {tuple(block.values()) for block in matched_blocks or ()}
        )
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        duplicate_indices = {
            i for start, end, _ in blocks for i in nonblank_indices[start:end]
        }
        removed_indices = duplicate_indices.union(
            *(
                range(*pair)
                for pair in pairwise(nonblank_indices)
                if duplicate_indices.issuperset(pair)
            )
        )
        cleaned_text = b"\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        removed_blocks = [
            (nonblank_indices[start], nonblank_indices[end - 1] + 1, source_id)
            for start, end, source_id in blocks
        ]
        rows.append(
            (
                cleaned_text,
                len(nonblank_indices),
                len(duplicate_indices),
                removed_blocks,
            )
        )
    return pa.array(rows, CLEANED_TYPE)
