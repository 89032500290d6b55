"""Fuzzy joins based on the Jaccard similarity of trigram sets.

For large tables, signatures act as blocking keys: only texts that share one are compared. Inputs have
a unique ``id`` column of any orderable type and a ``text`` column. Texts that are null or have no
trigrams never match.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import WORD_PATTERN, jaccard, trigrams
from shoplake.operators.fuzzy import signatures
from shoplake.operators.fuzzy.scan import broadcast_similarity_join
from shoplake.operators.graphs.components import (
    connected_components,
    with_component_sizes,
)
from shoplake.operators.joins import lookup, many_to_many_join
from shoplake.runtime import (
    checkpoint,
    checkpoint_with_count,
    run_in_parallel,
    checkpoint_with_metrics,
    repartition_if_small,
)

# Broadcast the left side if it has at most this many trigrams in total.
MAX_BROADCAST_GRAMS = 100_000
# Paired signatures are worth their overhead once both sides have at least this many sets.
MIN_SETS_TO_PAIR = 50_000
# A signature shared by more sets than this is a hot key and may indicate a large cluster of near-duplicates.
CROWD = 1000


@dataclass(frozen=True)
class _TrigramSets:
    """A checkpointed ``id, grams`` table with its set and trigram counts."""

    rows: DataFrame
    n_sets: int
    n_grams: int


def trigram_match(
    left: DataFrame, right: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Return all ``left_id, right_id`` pairs with ``similarity >= threshold``. ``left`` should be the smaller side."""
    return _similarity_join(
        _extract_trigrams(left), _extract_trigrams(right), threshold
    )


def best_match(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return the most similar ``right_id`` for each matched ``left_id``, breaking ties by lowest ``right_id``."""
    best = F.min(F.struct(-F.col("similarity"), "right_id", "similarity")).alias("best")
    matches = (
        _similarity_join(
            _extract_trigrams(left),
            _deduplicate_sets(_extract_trigrams(right)),
            threshold,
        )
        .groupBy("left_id")
        .agg(best)
    )
    return matches.select("left_id", "best.right_id", "best.similarity")


def approx_similar_pairs(
    texts: DataFrame, threshold: float, miss_rate: float = 0.01
) -> DataFrame:
    """Use MinHash to find nearly all pairs ``id_a < id_b`` with ``similarity >= threshold``, with no false positives.

    Texts with identical trigram sets are deduplicated before comparison and are always returned as pairs.
    """
    members, sets = _deduplicate_texts(texts)
    blocking_keys = signatures.minhash_signatures(
        sets.rows, threshold, sets.n_sets, miss_rate
    )
    candidates = _join_on_signature(blocking_keys, blocking_keys, threshold).filter(
        F.col("left_id") < F.col("right_id")
    )
    duplicate_sets = (
        members.filter(F.col("id") != F.col("set_id")).select("set_id").distinct()
    )
    pairs = checkpoint(
        _verify_candidates(candidates, sets, sets, threshold).union(
            duplicate_sets.select("set_id", "set_id", F.lit(1.0))
        )
    )

    pairs = checkpoint(
        many_to_many_join(members.toDF("a", "left_id"), pairs, "left_id")
    )
    pairs = many_to_many_join(pairs, members.toDF("b", "right_id"), "right_id")
    return pairs.filter(
        (F.col("left_id") != F.col("right_id")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("id_a"),
        F.greatest("a", "b").alias("id_b"),
        "similarity",
    )


def group_similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Cluster texts into the connected components of their similarity graph.

    Returns each text's integer id with the lowest id and the size of its component.
    """
    members, sets = _deduplicate_texts(texts)
    edges = _find_spanning_edges(sets, threshold).union(members)
    return with_component_sizes(texts.select("id"), connected_components(edges))


def _find_spanning_edges(sets: _TrigramSets, threshold: float) -> DataFrame:
    """Find enough ``src, dst`` edges to connect each component, avoiding all-pairs comparison in large clusters.

    Sets that share a hot signature are first compared with one representative. The matches form
    clusters, and comparisons within each signature's largest cluster are skipped.
    """
    prefixes = signatures.prefixes(
        sets.rows, threshold, signatures.estimate_gram_frequencies(sets.rows)
    )
    build_signatures = partial(
        signatures.prefix_signatures,
        threshold=threshold,
        paired=sets.n_sets >= MIN_SETS_TO_PAIR,
    )
    left_is_smaller = F.struct("left_size", "left_id") < F.struct(
        "right_size", "right_id"
    )

    def build_edges(candidates: DataFrame) -> DataFrame:
        return (
            _verify_candidates(candidates, sets, sets, threshold)
            .drop("similarity")
            .toDF("src", "dst")
        )

    left = build_signatures(prefixes, probing=True, smaller=True)
    buckets = left.groupBy("signature").agg(
        F.count("*").alias("n"), F.min_by("id", "size").alias("right_id")
    )
    hot_buckets, n_hot_buckets = checkpoint_with_count(
        buckets.filter(F.col("n") > CROWD).drop("n")
    )
    members = left.select("signature", F.col("id").alias("left_id"))
    star_edges, n_star_edges = (
        checkpoint_with_count(build_edges(lookup(members, hot_buckets, "signature")))
        if n_hot_buckets
        else (None, 0)
    )
    if n_star_edges < CROWD:
        return build_edges(
            _join_on_signature(left, build_signatures(prefixes), threshold).filter(
                left_is_smaller
            )
        )

    prefixes = checkpoint(
        prefixes.join(
            connected_components(star_edges).toDF("id", "family"), "id", "left"
        )
    )
    cluster_sizes = (
        build_signatures(prefixes.dropna(subset="family"))
        .groupBy("signature", "family")
        .count()
    )
    largest_clusters = checkpoint(
        cluster_sizes.groupBy("signature").agg(
            F.max_by("family", "count").alias("largest")
        )
    )
    in_largest = F.coalesce(F.col("family") == F.col("largest"), F.lit(False))
    left, right = (
        checkpoint(
            lookup(
                build_signatures(prefixes, probing=is_left, smaller=is_left),
                largest_clusters,
                "signature",
                "left",
                ["id"],
            )
        )
        for is_left in (True, False)
    )
    remaining_pairs = _join_on_signature(left.filter(~in_largest), right, threshold)
    remaining_pairs = remaining_pairs.union(
        _join_on_signature(
            left.filter(in_largest),
            right.filter(~in_largest).dropna(subset="largest"),
            threshold,
        )
    )
    is_cross_cluster = F.coalesce(
        F.col("left_family") != F.col("right_family"), F.lit(True)
    )
    return star_edges.union(
        build_edges(remaining_pairs.filter(left_is_smaller & is_cross_cluster))
    )


def _extract_trigrams(texts: DataFrame) -> DataFrame:
    return repartition_if_small(
        texts.filter(F.col("text").rlike(WORD_PATTERN)), "id"
    ).select("id", trigrams("text").alias("grams"))


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate trigram sets, keeping the lowest id for each."""
    return repartition_if_small(
        sets.groupBy("grams").agg(F.min("id").alias("id")), "id"
    )


def _checkpoint_sets(sets: DataFrame) -> _TrigramSets:
    rows, metrics = checkpoint_with_metrics(
        sets.select("id", "grams"), n_sets=F.count("*"), n_grams=F.sum(F.size("grams"))
    )
    return _TrigramSets(rows, metrics["n_sets"], metrics["n_grams"] or 0)


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, _TrigramSets]:
    """Return an ``id, set_id`` mapping and the distinct trigram sets, each keyed by its lowest text id."""
    grams = checkpoint(_extract_trigrams(texts))
    sets = _checkpoint_sets(_deduplicate_sets(grams))
    members = lookup(
        grams, sets.rows.toDF("set_id", "grams"), "grams", spread_by=["id"]
    )
    return checkpoint(members.select("id", "set_id")), sets


def _similarity_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    left_sets = _checkpoint_sets(left)
    if left_sets.n_grams <= MAX_BROADCAST_GRAMS:
        return broadcast_similarity_join(left_sets.rows, right, threshold)
    right_sets = _checkpoint_sets(right)
    build_prefixes = partial(
        signatures.prefixes,
        threshold=threshold,
        commonness=signatures.estimate_gram_frequencies(right_sets.rows),
    )
    prefixes = run_in_parallel(
        left.sparkSession,
        partial(build_prefixes, left_sets.rows),
        partial(build_prefixes, right_sets.rows),
    )
    paired = min(left_sets.n_sets, right_sets.n_sets) >= MIN_SETS_TO_PAIR
    build_signatures = partial(
        signatures.prefix_signatures, threshold=threshold, paired=paired
    )
    return _verify_candidates(
        _join_on_signature(
            build_signatures(prefixes[0], probing=True),
            build_signatures(prefixes[1]),
            threshold,
        ),
        left_sets,
        right_sets,
        threshold,
    )


def _join_on_signature(
    left_keys: DataFrame, right_keys: DataFrame, threshold: float
) -> DataFrame:
    candidates = many_to_many_join(
        _prefix_columns(left_keys, "left"),
        _prefix_columns(right_keys, "right"),
        "signature",
    )
    return candidates.filter(signatures.may_be_similar(threshold))


def _prefix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(
        *(name if name == "signature" else f"{side}_{name}" for name in df.columns)
    )


def _verify_candidates(
    candidates: DataFrame, left: _TrigramSets, right: _TrigramSets, threshold: float
) -> DataFrame:
    """Deduplicate candidate pairs, compute their exact similarity and keep those that meet ``threshold``."""
    pair_columns = ["left_id", "right_id"]
    pairs = checkpoint(candidates.select(*pair_columns).distinct())
    pairs = lookup(
        pairs, _prefix_columns(left.rows, "left"), "left_id", spread_by=pair_columns
    )
    return _filter_by_similarity(
        lookup(
            pairs,
            _prefix_columns(right.rows, "right"),
            "right_id",
            spread_by=pair_columns,
        ),
        threshold,
    )


def _filter_by_similarity(pairs: DataFrame, threshold: float) -> DataFrame:
    similarity = jaccard(F.col("left_grams"), F.col("right_grams")).alias("similarity")
    return pairs.select("left_id", "right_id", similarity).filter(
        F.col("similarity") >= threshold
    )
