"""Signatures for set similarity joins: join keys that similar sets share and most dissimilar sets do not.

Each scheme turns ``id, grams`` into one row per set and ``signature``. The row also has the set's
``size`` and a 256-bit fingerprint, which let the join condition discard nearly all false positives
(Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.constants import typed_literal
from shoplake.runtime import checkpoint

FINGERPRINT_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")
FREQUENCY_SLOTS = 1 << 13

# Paired signatures combine two elements of the same class; more classes mean fewer pairs but longer prefixes.
N_CLASSES = 3
MAX_PAIRED_SIZE = 200
# Number of size bands between a set and its largest possible match.
BANDS = 3

# Tolerance so that rounding cannot drop a match when the threshold falls exactly on a whole number of elements.
EPSILON = 1e-9


def estimate_gram_frequencies(sets: DataFrame) -> Column:
    """Return a fixed-size array of log-scaled element frequencies in ``sets``, indexed by hash slot."""
    slot_counts = (
        sets.select(F.explode("grams").alias("gram"))
        .groupBy(_hash_slot(F.col("gram")))
        .count()
        .toArrow()
    )
    log_frequencies = [0] * FREQUENCY_SLOTS
    for slot, count in zip(*slot_counts.to_pydict().values()):
        log_frequencies[slot] = round(4 * math.log2(count))
    return typed_literal(log_frequencies, "array<bigint>")


def prefixes(sets: DataFrame, threshold: float, commonness: Column) -> DataFrame:
    """Compute each set's ``prefix``: its first elements, encoded as integers, in a global rarest-first order."""

    def sort_key(gram: Column) -> Column:
        return F.shiftleft(commonness[_hash_slot(gram)], 32) + F.shiftrightunsigned(
            F.xxhash64(gram), 32
        )

    prefix = F.slice(
        F.sort_array(F.transform("grams", sort_key)),
        1,
        _max_missing_elements(threshold) + 1 + N_CLASSES,
    )
    return checkpoint(
        _with_fingerprint(sets).withColumn("prefix", prefix).drop("grams")
    )


def prefix_signatures(
    prefixed: DataFrame,
    threshold: float,
    paired: bool = False,
    probing: bool = False,
    smaller: bool = False,
) -> DataFrame:
    """Generate signatures that find every pair with similarity >= ``threshold``, provided one side is ``probing``.

    Two such sets share an element of their prefixes (Chaudhuri, Ganti and Kaushik, 2006). In a
    large table no trigram is rare, so ``paired`` builds each signature from two elements: slightly longer
    prefixes share ``N_CLASSES + 1`` elements, two of which must be in the same class. Sets too small to
    share that many, or large enough to generate too many pairs, fall back to single elements.

    With ``paired``, a signature also includes a size band: the set's own or, when probing, each band a match can be in.
    The later the signature's elements occur in a set, the lower the maximum overlap, and the smaller the largest
    possible match (Xiao et al., 2008). A probing set that is the ``smaller`` of its pairs thus needs a shorter prefix.
    """
    size, position = F.col("size"), F.col("place")
    max_missing = _max_missing_elements(
        2 * threshold / (1 + threshold) if smaller else threshold
    )

    def build_banded_signatures(
        df: DataFrame, element_columns: list[str], max_overlap: Column
    ) -> DataFrame:
        band = _size_band(size, threshold)
        if probing:
            min_size = size if smaller else F.ceil(size * threshold - EPSILON)
            max_size = F.floor(
                F.least(max_overlap, size) * (1 + 1 / threshold) - size + EPSILON
            )
            band = F.explode(
                F.sequence(
                    _size_band(min_size, threshold),
                    _size_band(F.greatest(min_size, max_size), threshold),
                )
            )
        signatures = df.withColumn("band", band).withColumn(
            "signature", F.xxhash64(*element_columns, "band")
        )
        return signatures.select(*prefixed.drop("prefix").columns, "signature")

    elements = prefixed.select(
        "*", F.posexplode(F.slice("prefix", 1, max_missing + 1)).alias("place", "first")
    )
    if not paired:
        return elements.select(
            *prefixed.drop("prefix").columns, F.col("first").alias("signature")
        )

    pairs = (
        prefixed.filter(size <= MAX_PAIRED_SIZE)
        .withColumn("prefix", F.slice("prefix", 1, max_missing + 1 + N_CLASSES))
        .select("*", F.posexplode("prefix").alias("place", "first"))
        .select(
            "*",
            F.posexplode(F.slice("prefix", position + 2, size)).alias("gap", "second"),
        )
        .filter(F.col("first") % N_CLASSES == F.col("second") % N_CLASSES)
    )
    # Before the second element of their first common pair, two sets share at most one element per class.
    pairs = build_banded_signatures(
        pairs, ["first", "second"], N_CLASSES + size - (position + 1 + F.col("gap"))
    )
    needs_fallback = (size * threshold <= N_CLASSES + EPSILON) | (
        size >= MAX_PAIRED_SIZE * threshold
    )
    return pairs.union(
        build_banded_signatures(
            elements.filter(needs_fallback), ["first"], size - position
        )
    )


def minhash_signatures(
    sets: DataFrame, threshold: float, n_sets: int, miss_rate: float
) -> DataFrame:
    """Generate MinHash LSH bands with a false negative rate of ``miss_rate`` at ``threshold``, and lower above it.

    Band length grows with the table size, so that random collisions grow more slowly than the number of pairs.
    """
    band_length = min(7, max(3, int(math.log10(max(n_sets, 1))) - 1))
    n_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-min(threshold**band_length, 1 - EPSILON))
    )
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 64, size=(n_bands, band_length), dtype=np.uint64
        )
        | 1
    )

    @F.arrow_udf("array<bigint>")
    def hash_bands(hashes: pa.Array) -> pa.Array:
        values = hashes.flatten().to_numpy().view(np.uint64)
        offsets = hashes.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        band_hashes = [
            sum(np.minimum.reduceat(values * factor, starts) for factor in band)
            for band in multipliers
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(offsets)) * n_bands,
            np.column_stack(band_hashes).view(np.int64).ravel(),
        )

    hashes = F.transform("grams", lambda gram: F.xxhash64(gram))
    signatures = checkpoint(
        _with_fingerprint(sets).withColumn("bands", hash_bands(hashes)).drop("grams")
    )
    return signatures.withColumn("signature", F.explode("bands")).drop("bands")


def may_be_similar(threshold: float) -> Column:
    """Return a predicate on ``left_`` and ``right_`` columns that is false only if the sets cannot reach ``threshold``.

    Each bit that differs between the fingerprints implies at least one element that is not shared.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    left_size = F.col("left_size")
    right_size = F.col("right_size")
    hamming_distance = sum(
        F.bit_count(F.col(f"left_{word}").bitwiseXOR(F.col(f"right_{word}")))
        for word in FINGERPRINT_COLUMNS
    )
    max_distance = (left_size + right_size) * (
        (1 - threshold) / (1 + threshold)
    ) + EPSILON
    return (hamming_distance <= max_distance) & (
        F.abs(left_size - right_size) <= max_distance
    )


def _size_band(size: Column, threshold: float) -> Column:
    """Bucket ``size`` into logarithmic bands, so that the possible matches of any set span only a few bands."""
    return F.floor(F.log1p(size) * (BANDS / -math.log(min(threshold, 0.9))))


def _max_missing_elements(min_fraction: float) -> Column:
    """Return how many of a set's elements another set can lack while containing at least ``min_fraction`` of them."""
    return (F.col("size") - F.ceil(F.col("size") * min_fraction - EPSILON)).cast("int")


def _hash_slot(gram: Column) -> Column:
    return F.pmod(F.hash(gram), F.lit(FREQUENCY_SLOTS))


def _with_fingerprint(sets: DataFrame) -> DataFrame:
    def build_word(word_index: int) -> Column:
        def set_bit(acc: Column, position: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            return F.when(
                F.shiftright(position, 6) == word_index, acc.bitwiseOR(bit)
            ).otherwise(acc)

        return F.aggregate("places", F.lit(0).cast("bigint"), set_bit)

    bit_positions = F.transform(
        "grams", lambda gram: F.shiftrightunsigned(F.hash(gram), 24)
    )
    words = {
        name: build_word(word_index)
        for word_index, name in enumerate(FINGERPRINT_COLUMNS)
    }
    return (
        sets.withColumn("places", bit_positions)
        .withColumns({"size": F.size("grams"), **words})
        .drop("places")
    )
