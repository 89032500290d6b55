"""SimHash near-duplicate detection: join fingerprints on Golay-code LSH keys, then verify their Hamming distance."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.constants import typed_literal
from shoplake.llm import golay
from shoplake.llm.arrays import WordTokens, sizes_to_offsets, is_space, expand_ranges
from shoplake.llm.corpus import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    select_with_key,
    row_key,
    materialize,
    text_bytes,
    make_text_udf,
    unique_column_name,
    join_annotations,
)
from shoplake.llm.xxh64 import xxh64
from shoplake.operators.graphs.components import connected_components
from shoplake.operators.joins import lookup
from shoplake.runtime import release_checkpoints

SEED = 42
MAX_BUCKET_SIZE = 64
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add each row's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected when they differ in at most ``max_distance`` bits (maximum 4). Null texts
    and texts without words have fingerprint 0, so they form one group. Rows with a null or duplicate id
    are grouped by their own text; a group with only null ids has a null ``component_id``. Existing
    columns with these two names are overwritten. All shingles are used, regardless of text length.
    """
    return join_annotations(
        docs,
        find_near_duplicate_groups(docs, shingle_words, max_distance),
        lambda annotation: annotation,
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``fingerprint`` and ``component_id`` per row key, for joins that do not need the text column."""
    component_id = F.nullif(F.col("keeper.doc"), F.lit(NULL_ID_SENTINEL)).alias(
        "component_id"
    )
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        *DOC_KEY, "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``mark_near_duplicates`` group.

    Ties on id are broken by text hash. Rows with the same id and text are deduplicated to one.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance).withColumn(
        "stays", F.struct(*DOC_KEY) == F.col("keeper")
    )
    duplicate_keys = materialize(
        groups.filter(~F.col("stays") | (F.col("count") > 1)).select(*DOC_KEY, "stays")
    )
    key_cols = [unique_column_name(docs, name) for name in DOC_KEY]
    docs = docs.withColumns(dict(zip(key_cols, row_key())))
    unaffected_docs = docs.join(
        duplicate_keys.select(*DOC_KEY).toDF(*key_cols), key_cols, "left_anti"
    )
    exact_duplicates = docs.join(
        materialize(duplicate_keys.filter("stays").select(*DOC_KEY).toDF(*key_cols)),
        key_cols,
        "left_semi",
    )
    return unaffected_docs.union(exact_duplicates.dropDuplicates(key_cols)).drop(
        *key_cols
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text`` as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words
    joined by spaces, or all the words of a shorter text. Repeated shingles count every time.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text_bytes())


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Materialize all pairs ``src < dst`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    Golay keys with more than ``max_bucket_size`` fingerprints, as produced by large near-duplicate clusters,
    are not used as join keys. Their members are joined on the 64-bit values halfway between them instead.
    Each such value has a limited Hamming neighbourhood (65 fingerprints for a distance of 2), so every
    bucket is bounded and no pair is missed.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {golay.MAX_DISTANCE} bits")
    generate_keys = partial(_generate_golay_keys, max_distance=max_distance)
    keys = materialize(
        fingerprints.select("fingerprint").mapInArrow(
            generate_keys, "key long, fingerprint long"
        )
    )
    buckets = keys.groupBy("key").count().filter(F.col("count") > 1)
    members = materialize(lookup(keys, buckets, "key"))

    is_hot_key = F.col("count") > max_bucket_size
    flip_masks = typed_literal(
        golay.bit_flip_masks(64, math.ceil(max_distance / 2)).tolist(), "array<bigint>"
    )
    hot_members = (
        members.filter(is_hot_key)
        .select("fingerprint")
        .distinct()
        .withColumn("flip", F.explode(flip_masks))
    )
    rekeyed = hot_members.select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")), "fingerprint"
    )
    bounded_buckets = (
        members.filter(~is_hot_key).select("key", "fingerprint").union(rekeyed)
    )

    src, dst = F.col("src"), F.col("dst")
    candidates = bounded_buckets.toDF("key", "src").join(
        bounded_buckets.toDF("key", "dst"), "key"
    )
    verified = candidates.filter(
        (src < dst) & (F.bit_count(src.bitwiseXOR(dst)) <= max_distance)
    )
    pairs = materialize(verified.select(src, dst).distinct())
    release_checkpoints(keys, members)
    return pairs


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the row ``count``, ``fingerprint`` and ``keeper`` (smallest key in the group) for each ``DOC_KEY``."""
    doc_fingerprints = materialize(
        select_with_key(docs, fingerprint=fingerprint(shingle_words))
        .groupBy(*DOC_KEY, "fingerprint")
        .count()
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY)).alias("first")
        )
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    members = materialize(distinct_fingerprints.join(components, "fingerprint"))
    canonical_keys = lookup(
        members, members.groupBy("root").agg(F.min("first").alias("keeper")), "root"
    )
    groups = distinct_fingerprints.join(
        canonical_keys.select("fingerprint", "keeper"), "fingerprint", "left"
    )
    return lookup(
        doc_fingerprints,
        groups.select("fingerprint", F.coalesce("keeper", "first").alias("keeper")),
        "fingerprint",
    )


def _generate_golay_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_idx, keys = golay.compute_lsh_keys(fingerprints, max_distance)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_idx]})


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordTokens(texts)
    data = words.texts.data.copy()
    keep_mask = ~is_space(words.texts.data)
    data[words.ends], keep_mask[words.ends] = 0x20, True
    normalized = data[keep_mask].tobytes().lower()
    starts = sizes_to_offsets(words.ends - words.starts + 1)

    n_words = words.end - words.begin
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx, first_word = expand_ranges(words.begin, n_shingles)
    hashes = xxh64(
        normalized,
        starts[first_word],
        starts[np.minimum(first_word + shingle_words, words.end[text_idx])] - 1,
        SEED,
    )

    # A histogram of each hash byte counts all eight of its bits at once.
    bin_offsets = text_idx * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ BYTE_TO_BITS for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view("<i8")
    )
