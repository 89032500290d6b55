"""Graph partitioning into blocks of neighbouring edges, each small enough for one task."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup
from shoplake.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    pin,
    scratch_table,
    compute_partition_count,
)

EDGES_PER_BLOCK = 200_000


@dataclass(frozen=True)
class BlockGraph:
    """A partitioned directed graph. ``blocks`` has one row per ``block``, with its ``edges`` as an array.

    A node's outgoing edges are stored in its home blocks, ``first_block`` to ``last_block``. Nearly
    every node has a single home block, while a high-degree node can span many. ``homes`` holds this
    range per ``node``, and every edge carries the range of its ``dst``.
    """

    blocks: DataFrame
    homes: DataFrame
    n_edges: int
    n_blocks: int


def partition_graph(
    nodes: DataFrame, edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> BlockGraph:
    """Range-partition ``edges`` by node ``place``, keeping those whose ``src`` and ``dst`` are both in ``nodes``.

    ``place`` is any locality-preserving sort key; it only affects performance. Each block is stored as one
    row because it is passed to Python many times, and the overhead per row is far higher than per value.
    """
    n_blocks = compute_partition_count(
        edges.sparkSession, edges.count(), edges_per_block
    )
    sort_keys = nodes.select(F.col("id").alias("src"), "place")
    # Add a row per node, so that nodes without outgoing edges are also assigned to a block.
    rows = lookup(edges, sort_keys, "src").unionByName(
        sort_keys, allowMissingColumns=True
    )
    partitioned = rows.repartitionByRange(
        n_blocks, "place", "src", F.xxhash64(*edges.columns)
    )
    rows = checkpoint(
        partitioned.withColumn("block", F.spark_partition_id()).drop("place")
    )

    block_range = F.min("block").alias("first_block"), F.max("block").alias(
        "last_block"
    )
    node_blocks = checkpoint(rows.groupBy(F.col("src").alias("node")).agg(*block_range))
    edges_with_dst_blocks = lookup(
        rows.dropna(subset="dst"), node_blocks.withColumnRenamed("node", "dst"), "dst"
    )
    edge = F.struct(*edges.columns, "first_block", "last_block")
    blocks = edges_with_dst_blocks.groupBy("block").agg(
        F.collect_list(edge).alias("edges")
    )
    blocks, metrics = checkpoint_with_metrics(
        blocks,
        make_block_checkpointer(edges.sparkSession, n_blocks),
        n_edges=F.sum(F.size("edges")),
    )
    return BlockGraph(blocks, node_blocks, metrics["n_edges"] or 0, n_blocks)


def make_block_checkpointer(
    spark: SparkSession, n_blocks: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a checkpoint function that enables partition pruning on ``block``.

    If a single wave of tasks can read all blocks, partitioning is not worth the overhead and is skipped.
    """
    return (
        pin
        if n_blocks <= spark.sparkContext.defaultParallelism
        else partial(scratch_table, partition_by="block")
    )


def explode_structs(table: pa.Table, column: str) -> pa.Table:
    """Explode an array of structs into one row per element and one column per field, keeping the other columns."""
    elements = pa.Table.from_struct_array(
        pc.list_flatten(table[column]).combine_chunks()
    )
    parents = table.drop_columns(column).take(pc.list_parent_indices(table[column]))
    return pa.table(
        parents.columns + elements.columns, parents.column_names + elements.column_names
    )
