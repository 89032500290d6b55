"""A Bloom filter stored as a table, so it scales to any size and supports append-only updates.

Each key hashes to one ``block``, a row holding a Spark bitmap, and sets all its bits there (Putze, Sanders and
Singler 2007, "Cache-, hash- and space-efficient Bloom filters"). Rows for the same block are merged with bitwise OR.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import prefilter_by_keys

POSITION_BITS = 15
BITS_SET_PER_KEY = 8
# A full block has 16 bits per key, giving a false positive rate of about 1 in 1,700.
KEYS_PER_BLOCK = 2**POSITION_BITS // 16


def required_block_count(n_keys: int) -> int:
    return max(1, math.ceil(n_keys / KEYS_PER_BLOCK))


def block_for_key(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def assign_blocks(keys: DataFrame, n_blocks: int) -> DataFrame:
    """Add a ``block`` column derived from the hash of ``key``."""
    return keys.withColumn("block", block_for_key(F.col("key"), n_blocks))


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter with columns ``block, bits`` from the output of ``assign_blocks``."""
    positions = keys.select(
        "block", F.explode(F.array(*_bit_positions(F.col("key")))).alias("position")
    )
    return positions.groupBy("block").agg(
        F.bitmap_construct_agg("position").alias("bits")
    )


def probe_bloom_filter(keys: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the keys that may be in the filter, with no false negatives and few false positives.

    ``keys`` must be distinct and have a ``block`` from ``assign_blocks``. Only those blocks are read.
    """
    blocks = (
        prefilter_by_keys(bloom_filter, keys, "block")
        .groupBy("block")
        .agg(F.bitmap_or_agg("bits").alias("bits"))
    )
    return (
        keys.join(blocks, "block")
        .filter(admits(F.col("bits"), F.col("key")))
        .select(*keys.columns)
    )


def admits(bits: Column, key: Column) -> Column:
    """Check whether ``key`` may be in ``bits``, which must be the fully merged bitmap of its block."""
    return reduce(
        and_, (_is_bit_set(bits, position) for position in _bit_positions(key))
    )


def _bit_positions(key: Column) -> list[Column]:
    return [
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(2**POSITION_BITS))
        for seed in range(BITS_SET_PER_KEY)
    ]


def _is_bit_set(bits: Column, position: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bits, F.shiftright(position, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    return F.bit_get(byte, (position % 8).cast("int")) == 1
