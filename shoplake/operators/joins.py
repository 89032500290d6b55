"""Equi-joins that handle skewed join keys.

Rows with a hot key are salted across many tasks, and matching rows on the other side are replicated
for each salt. Hot keys are detected by sampling, which affects only partitioning, never the result.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.constants import typed_literal
from shoplake.runtime import estimated_bytes, fits_broadcast, get_parallelism

SAMPLE_FRACTION = 0.01
# A key outside the 1,000 most frequent has under 0.1% of the rows, and is left to adaptive query execution.
MAX_HOT_KEYS = 1000
MIN_ROWS_PER_SALT = 500
# Maximum lookup table size per shuffle partition for a shuffle hash join, which avoids sorting the probe side.
MAX_HASHED_BYTES = 10 << 20
# Maximum number of keys to collect into an IN filter.
MAX_LISTED_KEYS = 20_000

SALT_COLUMN = "__salt"

# Maps the ``xxhash64`` of a join key to its number of salts.
HotKeys = Mapping[int, int]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one or a few rows per key.

    ``how`` is inner, left, left_semi or left_anti. If either side is within the broadcast
    threshold this is a plain join. Otherwise ``df`` is sampled eagerly for hot keys, unless ``hot``
    is provided. Rows with a hot key are salted by a hash of the ``spread_by`` columns (default: all).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df) or (hot is None and fits_broadcast(df)):
        return df.join(lookup_df, keys, how)
    if hot := detect_hot_keys(df, keys) if hot is None else hot:
        salts = _salts_per_key(hot, keys)
        df = _add_salt(df, salts, spread_by)
        lookup_df = _replicate_per_salt(lookup_df, salts)
        keys = [*keys, SALT_COLUMN]
    if estimated_bytes(lookup_df) <= MAX_HASHED_BYTES * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        lookup_df = lookup_df.hint("shuffle_hash")
    return df.join(lookup_df, keys, how).drop(SALT_COLUMN)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner join two tables that may both have many rows per join key.

    The cost is quadratic in the rows per key rather than proportional to input bytes, so both sides
    are always repartitioned to full parallelism, however small they are.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if hot := detect_hot_keys(left, keys, cost_exponent=2):
        salts = _salts_per_key(hot, keys)
        left = _add_salt(left, salts)
        right = _replicate_per_salt(right, salts)
        keys = [*keys, SALT_COLUMN]
    n_partitions = get_parallelism(left.sparkSession)
    return (
        left.repartition(n_partitions, *keys)
        .join(right.repartition(n_partitions, *keys).hint("merge"), keys)
        .drop(SALT_COLUMN)
    )


def prefilter_by_keys(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table`` to rows whose integer ``key`` is in ``wanted``, ahead of an exact join.

    A small key set is pushed down as an IN filter, so the scan can skip row groups with no matches.
    With more than ``MAX_LISTED_KEYS`` keys, ``table`` is returned unfiltered.
    """
    keys = [
        f"{value}L"
        for (value,) in wanted.select(key)
        .dropna()
        .distinct()
        .limit(MAX_LISTED_KEYS + 1)
        .collect()
    ]
    return (
        table
        if len(keys) > MAX_LISTED_KEYS
        else table.filter(f"{key} IN ({', '.join(keys) or 'NULL'})")
    )


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], cost_exponent: int = 1
) -> HotKeys:
    """Return the keys that need salting, with salt counts proportional to their cost. Runs a Spark job on a sample."""
    top_keys = (
        df.select(F.xxhash64(*keys).alias("digest"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("digest")
        .agg((F.count("*") / SAMPLE_FRACTION).alias("n_rows"))
        .orderBy(F.desc("n_rows"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    cost_per_salt = sum(n_rows**cost_exponent for _, n_rows in top_keys) / (
        8 * get_parallelism(df.sparkSession)
    )
    salts = {
        key: math.ceil(min(n**cost_exponent / cost_per_salt, n / MIN_ROWS_PER_SALT))
        for key, n in top_keys
    }
    return {key: count for key, count in salts.items() if count > 1}


def _salts_per_key(hot: HotKeys, keys: Sequence[str]) -> Column:
    key_hash = F.xxhash64(*keys)
    salt_counts = F.map_from_arrays(
        typed_literal(list(hot), "array<bigint>"),
        typed_literal(list(hot.values()), "array<bigint>"),
    )
    return F.when(key_hash.isin(*hot), salt_counts[key_hash]).otherwise(1)


def _add_salt(df: DataFrame, salts: Column, spread_by: Sequence[str] = ()) -> DataFrame:
    # Use a row hash rather than a random salt, so partitioning is deterministic across task retries.
    return df.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(*(spread_by or df.columns)), salts)
    )


def _replicate_per_salt(df: DataFrame, salts: Column) -> DataFrame:
    return df.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), salts - 1)))
