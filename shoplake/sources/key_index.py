"""An index on a table's unique column, used to check a small batch for duplicates without scanning all stored keys.

A Bloom filter rules out nearly all new keys. The remaining candidates are looked up in a copy of the stored keys
sorted by Bloom filter block, so only the row groups for their blocks are read. The result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators import bloom
from shoplake.operators.joins import prefilter_by_keys
from shoplake.runtime import checkpoint, checkpoint_with_count
from shoplake.schemas import TableSpec
from shoplake.sources.output import Layout, OutputFolder, Transaction

KEYS_LAYOUT = Layout(
    sort_by=["block"], ranged=True, options={"parquet.block.row.count.limit": "4096"}
)
FILTER_LAYOUT = Layout(
    sort_by=["block"],
    ranged=True,
    options={
        "parquet.block.row.count.limit": "64",
        "parquet.bloom.filter.enabled#block": "true",
        "parquet.bloom.filter.expected.ndv#block": "1024",
    },
)
# The Bloom filter is sized for this multiple of the key count, and rebuilt once that capacity is exceeded.
CAPACITY_FACTOR = 2


class KeyIndex:
    """An index on ``spec.unique`` in an output folder, updated in the same transactions as its table."""

    def __init__(self, output: OutputFolder, spec: TableSpec):
        self._output, self._column = output, spec.unique
        self._keys = f"keys_of_{spec.name}"
        self._filter = f"key_filter_of_{spec.name}"

    @property
    def exists(self) -> bool:
        return self._keys in self._output

    def build(self, txn: Transaction, df: DataFrame) -> None:
        """Build the index from the keys in ``df``, replacing any existing index."""
        self._replace(txn, *checkpoint_with_count(self._keys_of(df)))

    def add(self, txn: Transaction, df: DataFrame) -> None:
        """Add the keys in ``df`` to the index."""
        keys, n_new = checkpoint_with_count(self._keys_of(df))
        n_keys = self._output.count(self._keys) + n_new
        if bloom.required_block_count(n_keys) > self._n_blocks:
            self._replace(
                txn,
                self._output.read(self._keys).drop("block").unionByName(keys),
                n_keys,
            )
        elif n_new:
            keys = bloom.assign_blocks(keys, self._n_blocks)
            txn.append(self._keys, keys)
            txn.append(self._filter, bloom.build_bloom_filter(keys))

    def stored_among(self, df: DataFrame) -> DataFrame:
        """Return the keys in ``df`` that already exist: the unique column and its stored row count, ``n_stored``."""
        incoming_keys = checkpoint(
            bloom.assign_blocks(self._keys_of(df).select("key"), self._n_blocks)
        )
        candidate_keys = checkpoint(
            bloom.probe_bloom_filter(incoming_keys, self._output.read(self._filter))
        )
        stored_keys = prefilter_by_keys(
            self._output.read(self._keys), candidate_keys, "block"
        )
        matches_by_key = stored_keys.join(candidate_keys, "key", "left_semi").groupBy(
            F.col("key").alias(self._column)
        )
        return matches_by_key.agg(F.sum("count").alias("n_stored"))

    @property
    def _n_blocks(self) -> int:
        return self._output.notes[self._filter]

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return df.groupBy(F.col(self._column).alias("key")).count().dropna()

    def _replace(self, txn: Transaction, keys: DataFrame, n_keys: int) -> None:
        txn.notes[self._filter] = bloom.required_block_count(CAPACITY_FACTOR * n_keys)
        keys = bloom.assign_blocks(keys, txn.notes[self._filter])
        txn.replace(self._keys, keys, layout=KEYS_LAYOUT)
        txn.replace(self._filter, bloom.build_bloom_filter(keys), layout=FILTER_LAYOUT)
