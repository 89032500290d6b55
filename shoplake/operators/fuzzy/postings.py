"""Trigram posting lists for finding similar texts without reading the texts themselves.

A posting list holds the ``ids`` of the texts that contain a ``gram``, grouped by trigram set ``size`` and ``shard``.
Sharding bounds the list length even for very frequent trigrams. A search counts the occurrences of each id in the
lists of the query's trigrams, which gives the exact overlap, and skips sizes that cannot reach the threshold.

Each list has a ``weight``. To delete a text, add it to the same shard again with weight -1, which cancels its counts.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import trigrams
from shoplake.operators.fuzzy.matching import MAX_BROADCAST_GRAMS
from shoplake.operators.joins import prefilter_by_keys, many_to_many_join
from shoplake.runtime import (
    checkpoint_with_count,
    get_parallelism,
    repartition_if_small,
)

TEXTS_PER_SHARD = 100_000
CODE_POINT_BITS = 21

OVERLAP_COLUMNS = ["left_id", "right_id", "left_size", "size", "count"]


def posting_lists(
    texts: DataFrame, texts_per_shard: int = TEXTS_PER_SHARD
) -> DataFrame:
    """Index ``texts`` (a unique integer ``id`` and a ``text``). The result can be appended to existing lists."""
    return build_posting_lists(assign_shards(texts, texts_per_shard), 1)


def assign_shards(
    texts: DataFrame, texts_per_shard: int = TEXTS_PER_SHARD
) -> DataFrame:
    """Return ``id``, ``text`` and a ``shard`` assigned by hashing the id."""
    n_shards = max(1, math.ceil(texts.count() / texts_per_shard))
    return texts.select(
        "id", "text", F.pmod(F.xxhash64("id"), F.lit(n_shards)).alias("shard")
    )


def build_posting_lists(texts: DataFrame, weight: int) -> DataFrame:
    """Build posting lists from the output of ``assign_shards``. Use ``weight`` 1 to insert texts, -1 to delete them."""
    grouped = _explode_trigrams(repartition_if_small(texts, "id"), "shard").groupBy(
        "gram", "size", "shard"
    )
    return grouped.agg(
        F.sort_array(F.collect_list("id")).alias("ids"), F.lit(weight).alias("weight")
    )


def search_posting_lists(
    terms: DataFrame, lists: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``left_id, right_id`` pairs of terms and indexed texts with ``similarity`` >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    probes, n_probes = checkpoint_with_count(
        _explode_trigrams(terms).toDF("left_id", "left_size", "gram")
    )
    count_overlaps = (
        _overlaps_by_shard if n_probes <= MAX_BROADCAST_GRAMS else _overlaps_by_join
    )
    overlaps = count_overlaps(
        probes, prefilter_by_keys(lists, probes, "gram"), threshold
    )
    similarity = (
        F.col("count") / (F.col("left_size") + F.col("size") - F.col("count"))
    ).alias("similarity")
    return overlaps.select("left_id", "right_id", similarity).filter(
        F.col("similarity") >= threshold
    )


def _overlaps_by_shard(
    probes: DataFrame, lists: DataFrame, threshold: float
) -> DataFrame:
    """Count overlaps by broadcasting a bounded batch of probes.

    All posting lists of a text fall in the same group, so ids are never shuffled individually.
    """
    terms = (
        probes.toArrow()
        .group_by(["left_id", "left_size"])
        .aggregate([("gram", "list")])
    )
    broadcast_terms = lists.sparkSession.sparkContext.broadcast(terms.to_pylist())

    def count_overlaps(group: pa.Table) -> pa.Table:
        ids, id_indices = np.unique(
            pc.list_flatten(group["ids"]).to_numpy(), return_inverse=True
        )
        end_offsets = pc.list_value_length(group["ids"]).to_numpy().cumsum()
        postings_by_gram = defaultdict(list)
        entries = np.stack(
            [
                id_indices,
                np.repeat(group["weight"].to_numpy(), np.diff(end_offsets, prepend=0)),
            ]
        )
        for gram, postings in zip(
            group["gram"].to_pylist(), np.hsplit(entries, end_offsets[:-1])
        ):
            postings_by_gram[gram].append(postings)
        size = group["size"][0].as_py()
        results = [np.empty((len(OVERLAP_COLUMNS), 0), np.int64)]
        for term in broadcast_terms.value:
            hits = [
                part for gram in term["gram_list"] for part in postings_by_gram[gram]
            ]
            sizes = (term["left_size"], size)
            if hits and min(sizes) / max(sizes) >= threshold:
                counts = np.bincount(*np.hstack(hits)).astype(np.int64)
                matches = np.flatnonzero(counts / (sum(sizes) - counts) >= threshold)
                results.append(
                    np.broadcast_arrays(
                        term["left_id"], ids[matches], *sizes, counts[matches]
                    )
                )
        return pa.table(list(np.concatenate(results, axis=1)), OVERLAP_COLUMNS)

    groups = lists.repartition(
        get_parallelism(lists.sparkSession), "shard", "size"
    ).groupBy("shard", "size")
    return groups.applyInArrow(
        count_overlaps, ", ".join(f"{name} long" for name in OVERLAP_COLUMNS)
    )


def _overlaps_by_join(
    probes: DataFrame, lists: DataFrame, threshold: float
) -> DataFrame:
    sizes = F.col("left_size"), F.col("size")
    candidates = many_to_many_join(probes, lists, "gram").filter(
        F.least(*sizes) / F.greatest(*sizes) >= threshold
    )
    pairs = candidates.withColumn("right_id", F.explode("ids")).groupBy(
        "left_id", "right_id", *sizes
    )
    return pairs.agg(F.sum("weight").alias("count"))


def _explode_trigrams(texts: DataFrame, *kept: str) -> DataFrame:
    """Return ``id, size, gram`` and the ``kept`` columns per trigram, packing its three code points into a bigint."""
    gram_sets = texts.select("id", *kept, trigrams("text").alias("grams"))
    exploded = gram_sets.select(
        "id",
        *kept,
        F.size("grams").alias("size"),
        F.explode_outer("grams").alias("piece"),
    ).dropna()
    code_points = (
        F.ascii(F.substring("piece", i + 1, 1)).cast("bigint") for i in range(3)
    )
    gram = sum(
        F.shiftleft(code_point, CODE_POINT_BITS * i)
        for i, code_point in enumerate(code_points)
    )
    return exploded.select("id", "size", gram.alias("gram"), *kept)
