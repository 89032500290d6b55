"""Fill-in-the-middle (FIM): move a span of each text to the end to train a model on infilling.

The PSM and SPM formats follow Bavarian et al. 2022, "Efficient Training of Language Models to Fill in the Middle".
Each task fits a learned rank index to all unit boundaries in its texts and queries it for the two split points.
The Python UDF returns offsets rather than text; Spark slices and concatenates the bytes.
"""

from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import TextBuffer, is_space, struct_array
from shoplake.llm.corpus import text_bytes, make_text_udf, unique_column_name
from shoplake.llm.rank_index import fit_rank_index

# For each unit type, a predicate that checks whether a unit starts at the current byte, given the previous byte.
UNIT_BOUNDARY_PREDICATES = {
    "lines": lambda prev_byte, curr_byte: prev_byte == 0x0A,
    "words": lambda prev_byte, curr_byte: is_space(prev_byte) & ~is_space(curr_byte),
    "characters": lambda prev_byte, curr_byte: curr_byte & 0xC0 != 0x80,
}


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        has_substring = any(left in right for left, right in permutations(tokens, 2))
        has_overlap = any(
            left.endswith(right[:n])
            for left, right in product(tokens, tokens)
            for n in range(1, len(right))
        )
        if has_substring or has_overlap:
            raise ValueError("no sentinel may hold another, or end as one begins")


def fill_in_middle(
    docs: DataFrame,
    unit: str = "lines",
    seed: int = 7,
    percent: int = 100,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
    max_error: int = 127,
) -> DataFrame:
    """Split each row's ``text`` at two ``unit`` boundaries and reorder it for FIM, in one pass without a shuffle.

    A line includes its line break, a word includes its trailing whitespace, and a character is a code point.
    Split points and format are sampled from the SHA-256 of ``<seed>:<doc_id>``, so retries are deterministic; change
    the seed for each epoch. ``max_error`` bounds the rank index's error in bytes and does not affect the output.
    Adds or overwrites these columns:

    - ``form``: "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle) or "plain" (unchanged). ``percent`` is
      the percentage of texts to transform, and ``spm_percent`` is the percentage of those that use "spm".
    - ``n_units``: the number of units in the text.
    - ``prefix_chars``, ``middle_chars``: lengths in code points, or null for plain texts.

    Null texts become empty strings. Empty texts stay plain, as do texts that contain a sentinel, since those could
    not be restored. Long texts are not chunked before splitting, and equal split points give an empty middle.
    A null id is hashed as an empty string, and rows with the same id get the same random values. Other columns
    pass through, and empty input gives empty output.
    """
    if unit not in UNIT_BOUNDARY_PREDICATES or max_error < 0:
        raise ValueError(
            f"the unit is one of {', '.join(UNIT_BOUNDARY_PREDICATES)}, and the error is not negative"
        )
    draws_col_name = unique_column_name(docs, "draws")
    splits_col_name = unique_column_name(docs, "cuts")
    text = text_bytes()
    draws = F.col(draws_col_name)
    splits = F.col(splits_col_name)
    splits_udf = make_text_udf(
        partial(_cuts, unit=unit, max_error=max_error),
        "n_units long, first int, second int",
    )
    split_df = docs.withColumn(draws_col_name, _seeded_random_values(seed)).withColumn(
        splits_col_name, splits_udf(text, draws[0], draws[1])
    )

    bounds = [F.lit(0), splits["first"], splits["second"], F.length(text)]
    prefix, middle, suffix = (
        F.substring(text, start + 1, end - start).cast("string")
        for start, end in zip(bounds, bounds[1:])
    )
    full_text = text.cast("string")
    use_fim = (
        (full_text != "")
        & (draws[2] % 100 < percent)
        & ~reduce(or_, map(full_text.contains, astuple(sentinels)))
    )
    split_df = split_df.withColumn(
        "form",
        F.when(~use_fim, "plain")
        .when(draws[3] % 100 < spm_percent, "spm")
        .otherwise("psm"),
    )

    form, (pre_tok, suf_tok, mid_tok) = F.col("form"), map(F.lit, astuple(sentinels))
    psm = F.concat(pre_tok, prefix, suf_tok, suffix, mid_tok, middle)
    spm = F.concat(suf_tok, suffix, pre_tok, prefix, mid_tok, middle)
    output_columns = {
        "text": F.when(form == "psm", psm)
        .when(form == "spm", spm)
        .otherwise(full_text),
        "n_units": splits["n_units"],
        "prefix_chars": F.when(form != "plain", F.length(prefix).cast("long")),
        "middle_chars": F.when(form != "plain", F.length(middle).cast("long")),
    }
    return split_df.withColumns(output_columns).drop(draws_col_name, splits_col_name)


def restore_original_text(
    text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` columns produced by ``fill_in_middle``."""
    context, middle = (
        F.substring_index(text, sentinels.middle, side) for side in (1, -1)
    )

    def split_context(leading_sentinel: str, delimiter: str) -> tuple[Column, Column]:
        first, second = (
            F.substring_index(context, delimiter, side) for side in (1, -1)
        )
        return F.substr(first, F.lit(len(leading_sentinel) + 1)), second

    psm_parts = split_context(sentinels.prefix, sentinels.suffix)
    spm_parts = split_context(sentinels.suffix, sentinels.prefix)
    restored = F.when(form == "psm", F.concat(psm_parts[0], middle, psm_parts[1]))
    return restored.when(
        form == "spm", F.concat(spm_parts[1], middle, spm_parts[0])
    ).otherwise(text)


def _seeded_random_values(seed: int) -> Column:
    """Return four deterministic unsigned 32-bit values per row: two for the split points and two for the format."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return F.array(
        *(
            F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long")
            for i in range(4)
        )
    )


def _cuts(
    batch: pa.Array, *draws: pa.Array, unit: str, max_error: int
) -> pa.StructArray:
    """Return each text's unit count and the byte offsets of its two sampled split points."""
    texts = TextBuffer(batch)
    is_boundary = np.concatenate(
        [[True], UNIT_BOUNDARY_PREDICATES[unit](texts.data[:-1], texts.data[1:])]
    )
    is_boundary[texts.begin] = is_boundary[texts.end] = True
    boundaries = np.flatnonzero(is_boundary)
    first_rank, last_rank = np.searchsorted(boundaries, [texts.begin, texts.end])
    rank_index = fit_rank_index(boundaries, max_error)
    n_units = last_rank - first_rank

    sampled_ranks = np.sort([draw.to_numpy() % (n_units + 1) for draw in draws], axis=0)
    first_split, second_split = (
        rank_index.offsets(first_rank + sampled_ranks) - texts.begin
    )
    return struct_array(n_units=n_units, first=first_split, second=second_split)
