"""Best-fit bin packing of documents into training sequences, with conflict constraints.

A sequence never contains two pieces from the same source or duplicate cluster. Pieces are hash-partitioned into
shards of bounded size, so each shard reflects the corpus distribution and no source or cluster causes data skew.
Each shard is packed best-fit decreasing: longest piece first, into the fullest bin that fits it without a conflict.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.corpus import DOC_KEY, select_with_key, materialize

DEFAULT_SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 8192

PACKING_PLAN_SCHEMA = """
    doc long, version long, doc_id long, source string, cluster string, token_start long, n_tokens int,
    sequence_id long, offset int
"""


def pack_documents(
    docs: DataFrame,
    n_tokens: Column,
    source: Column,
    cluster: Column,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build a packing plan with one row per piece, giving its ``sequence_id`` and ``offset`` within that sequence.

    ``n_tokens``, ``source`` and ``cluster`` are expressions over ``docs``. Only documents longer than ``capacity``
    are split, into full-length pieces and a remainder. Each piece has its document key, ``doc_id``, ``source`` and
    ``cluster`` (the latter two cast to string), zero-based ``token_start`` and ``n_tokens``. Every token is
    assigned exactly once, and the plan does not depend on how ``docs`` is partitioned.

    A null source or cluster never conflicts, so pass ``lit(None)`` to disable that constraint. Rows with a zero or
    null token count produce no pieces. Duplicate rows and rows with null ids are packed like any other row.
    """
    lengths_df = select_with_key(
        docs, doc_id=F.col("doc_id"), source=source, cluster=cluster, length=n_tokens
    )
    return pack_lengths(lengths_df, capacity, pieces_per_shard)


def pack_lengths(
    lengths_df: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build the ``pack_documents`` plan from only the document key, ``doc_id``, ``source``, ``cluster`` and ``length``."""
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    length = F.col("length").cast("long")
    token_start = F.col("token_start")
    count = F.col("count")
    salt = F.col("turn")
    piece_starts = F.when(length > 0, F.sequence(F.lit(0), length - 1, F.lit(capacity)))
    metadata_columns = (
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("cluster").cast("string"),
    )
    n_tokens = (
        F.least(length - token_start, F.lit(capacity)).cast("int").alias("n_tokens")
    )
    pieces_df = materialize(
        lengths_df.withColumn("token_start", F.explode(piece_starts)).select(
            *DOC_KEY, *metadata_columns, token_start, n_tokens
        )
    )
    n_shards = max(1, math.ceil(pieces_df.count() / pieces_per_shard))

    # Identical pieces would hash to the same shard, so count them and add a salt to distribute them round-robin.
    piece_counts_df = pieces_df.groupBy(*pieces_df.columns).count()
    salted_df = piece_counts_df.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.least(count, F.lit(n_shards)) - 1))
    )
    shard_id = (
        F.pmod(F.xxhash64(*DOC_KEY, token_start), F.lit(n_shards)) + salt
    ) % n_shards
    sharded_df = salted_df.withColumns(
        {"shard": shard_id, "count": F.ceil((count - salt) / n_shards)}
    ).drop("turn")
    return sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity), PACKING_PLAN_SCHEMA
    )


def assemble_sequences(
    docs: DataFrame, plan_df: DataFrame, tokens: Column
) -> DataFrame:
    """Apply a packing plan, returning each ``sequence_id`` with its ``tokens`` and its pieces' ``doc_ids`` and ``offsets``."""
    doc_pieces_df = plan_df.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct(*plan_df.drop(*DOC_KEY).columns)).alias("pieces")
    )
    tokenized_df = (
        select_with_key(docs, tokens=tokens)
        .repartition(*DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .join(doc_pieces_df, DOC_KEY)
    )
    pieces_df = tokenized_df.select("tokens", F.inline("pieces"))
    pieces_df = pieces_df.withColumn(
        "tokens",
        F.slice("tokens", (F.col("token_start") + 1).cast("int"), F.col("n_tokens")),
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return pieces_df.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["tokens"]).alias("tokens"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


@dataclass
class Bin:
    """A sequence being packed, with its remaining capacity (``room``) and bitmasks of its sources and clusters."""

    number: int
    room: int
    sources: int = 0
    clusters: int = 0

    def admits(self, source: int, cluster: int) -> bool:
        return not (self.sources & source or self.clusters & cluster)


class BinIndex:
    """Bins indexed by remaining capacity, with a bitmap of those capacities to find the smallest that fits a piece."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_bins = 0
        self.rooms = 0
        self.by_room: dict[int, list[Bin]] = defaultdict(list)
        # Conflict cache: ``barred`` maps (source, cluster) to a bitmap of remaining capacities to skip because
        # all their bins conflict. ``barred_at`` is the reverse index, keyed by remaining capacity.
        self.barred: dict[tuple[int, int], int] = defaultdict(int)
        self.barred_at: dict[int, set[tuple[int, int]]] = defaultdict(set)

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting conflict-free bin, or a new one, and return the bin number and offset."""
        target_bin = self._take_tightest(size, (source, cluster))
        if target_bin is None:
            target_bin = Bin(self.n_bins, self.capacity)
            self.n_bins += 1
        self._add(
            Bin(
                target_bin.number,
                target_bin.room - size,
                target_bin.sources | source,
                target_bin.clusters | cluster,
            )
        )
        return target_bin.number, self.capacity - target_bin.room

    def _take_tightest(self, size: int, conflict_key: tuple[int, int]) -> Bin | None:
        candidate_mask = (self.rooms & ~self.barred[conflict_key]) >> size << size
        while lowest_bit := candidate_mask & -candidate_mask:
            remaining_capacity = lowest_bit.bit_length() - 1
            bins = self.by_room[remaining_capacity]
            for index in reversed(range(len(bins))):
                if bins[index].admits(*conflict_key):
                    if len(bins) == 1:
                        self.rooms ^= lowest_bit
                    return bins.pop(index)
            self.barred[conflict_key] |= lowest_bit
            self.barred_at[remaining_capacity].add(conflict_key)
            candidate_mask ^= lowest_bit
        return None

    def _add(self, updated_bin: Bin) -> None:
        self.by_room[updated_bin.room].append(updated_bin)
        self.rooms |= 1 << updated_bin.room
        for conflict_key in [
            key for key in self.barred_at[updated_bin.room] if updated_bin.admits(*key)
        ]:
            self.barred[conflict_key] ^= 1 << updated_bin.room
            self.barred_at[updated_bin.room].remove(conflict_key)


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in [*DOC_KEY, "token_start", "source", "cluster"]
    ]
    pieces = shard.drop_columns(["count", "shard"]).take(
        np.repeat(np.arange(len(shard)), shard["count"])
    )
    pieces = pieces.sort_by([("n_tokens", "descending"), *tiebreakers])
    sizes, sources, clusters = (
        pieces[name].to_pylist() for name in ("n_tokens", "source", "cluster")
    )
    bin_numbers, offsets = zip(
        *map(
            BinIndex(capacity).place,
            sizes,
            _build_label_bitmasks(sources),
            _build_label_bitmasks(clusters),
        )
    )
    base_sequence_id = shard["shard"][0].as_py() << 32
    pieces = pieces.append_column(
        "sequence_id",
        pa.array(
            [base_sequence_id + bin_number for bin_number in bin_numbers], pa.int64()
        ),
    )
    return pieces.append_column("offset", pa.array(offsets, pa.int32()))


def _build_label_bitmasks(labels: list[str | None]) -> list[int]:
    """Assign a bit to each label shared by multiple pieces in the shard. Unique and null labels cannot conflict and get 0."""
    shared_labels = (
        label
        for label, count in Counter(labels).items()
        if count > 1 and label is not None
    )
    mask_by_label = {
        label: 1 << position for position, label in enumerate(shared_labels)
    }
    return [mask_by_label.get(label, 0) for label in labels]
