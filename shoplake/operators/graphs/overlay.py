"""Shortest-path costs from a precomputed multilevel overlay, in a nearly constant number of Spark steps.

Each level partitions the graph into blocks and replaces each block's interior with shortcuts between its boundary
nodes. The next level repartitions the much smaller result, until at most a small core remains. A search sweeps up the
levels, searches the core and sweeps back down: two steps per level, regardless of how many blocks its paths cross.

Each shortcut stores the last hop of the path it replaces, so a search returns predecessors in the original graph.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shoplake.functions.amounts import sum_or_zero
from shoplake.operators.graphs.blocks import (
    EDGES_PER_BLOCK,
    BlockGraph,
    partition_graph,
)
from shoplake.operators.graphs.contraction import (
    CONTRACTED_SCHEMA,
    LABELS_SCHEMA,
    contract_block,
    sweep_block,
)
from shoplake.operators.graphs.paths import find_shortest_paths
from shoplake.operators.joins import lookup
from shoplake.operators.merging import filter_new_rows
from shoplake.runtime import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    get_parallelism,
    scratch_table,
    compute_partition_count,
)

# Stop once a level retains more than this fraction of its edges: the graph has no hierarchy, so its core stays large.
MAX_RETAINED_FRACTION = 0.8
# Edge costs are quantized to positive multiples of this. Sums below ``EXACT_COST_LIMIT`` are then order-independent and
# strictly decrease along predecessors. Otherwise rounding could create a predecessor cycle across a zero-cost edge.
COST_RESOLUTION = 2.0**-36
EXACT_COST_LIMIT = 2**53 * COST_RESOLUTION
DECIMALS = 9


@dataclass(frozen=True)
class Overlay:
    """A multilevel overlay: ``levels``, finest first, with one ``contract_block`` row per block, and the ``core``."""

    levels: list[DataFrame]
    core: BlockGraph


def build_overlay(
    nodes: DataFrame, edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> Overlay:
    """Build an overlay from the ``edges`` whose ``src`` and ``dst`` are both in ``nodes``.

    Edge ``cost`` must be finite and non-negative. Nodes have an ``id`` and a ``place``, as for ``partition_graph``.
    """
    sort_keys = checkpoint(nodes.select("id", "place"))
    levels = []
    edges = lookup(
        get_min_cost_edges(edges),
        sort_keys.select(F.col("id").alias("dst")),
        "dst",
        "left_semi",
    )
    while True:
        keyed_edges, n_edges = checkpoint_with_count(
            lookup(edges, sort_keys.toDF("src", "place"), "src")
        )
        # Above the first level, use as few blocks as possible so that earlier boundary nodes become interior nodes.
        min_blocks = math.ceil(n_edges / edges_per_block)
        n_blocks = (
            min_blocks
            if levels
            else compute_partition_count(nodes.sparkSession, n_edges, edges_per_block)
        )
        level, metrics = checkpoint_with_metrics(
            _partition_and_contract(keyed_edges, n_blocks),
            scratch_table,
            n_kept=sum_or_zero(F.size("kept")),
        )
        levels.append(level)
        edges = level.select(F.inline("kept")).drop("wave")
        if (
            n_blocks == 1
            or not 0 < metrics["n_kept"] <= MAX_RETAINED_FRACTION * n_edges
        ):
            return Overlay(levels, build_core_graph(level, sort_keys, edges_per_block))


def get_min_cost_edges(edges: DataFrame) -> DataFrame:
    """Return the cheapest edge per ``src, dst``, with its cost quantized, in the format of the finest level."""
    return edges.groupBy("src", "dst").agg(
        _quantize_cost(F.min("cost")).alias("cost"), F.col("src").alias("before")
    )


def build_core_graph(
    level: DataFrame, nodes: DataFrame, edges_per_block: int
) -> BlockGraph:
    """Build the core graph from the edges retained by the last ``level``."""
    retained_edges = level.select(F.inline("kept")).drop("wave")
    core_edges = scratch_table(
        retained_edges.withColumn("edge_id", F.monotonically_increasing_id())
    )
    return partition_graph(
        _endpoint_nodes(core_edges, nodes), core_edges, edges_per_block
    )


def contract_blocks(
    edges: DataFrame, external_nodes: DataFrame | None = None
) -> DataFrame:
    """Contract each ``block`` of ``edges``, keeping any ``node`` that is in several blocks or in ``external_nodes``."""
    endpoints = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), "block"
    ).groupBy("node")
    interior = (
        endpoints.agg(F.min("block").alias("block"), F.max("block").alias("last"))
        .filter("block = last")
        .drop("last")
    )
    if external_nodes is not None:
        interior = filter_new_rows(external_nodes, checkpoint(interior), "node")
    return (
        _group_by_block(edges)
        .cogroup(_group_by_block(interior))
        .applyInArrow(contract_block, CONTRACTED_SCHEMA)
    )


def shortest_path_costs(overlay: Overlay, sources: DataFrame) -> DataFrame:
    """Return the minimum ``cost``, ``predecessor`` and ``origin`` per ``node`` reachable from a column of ``sources``.

    Sources have no predecessor. From any other node with a cost below ``EXACT_COST_LIMIT``, following predecessors
    traces a shortest path back to ``origin``, or to another source at exactly the same distance.
    """
    initial_label = {
        "cost": F.lit(0.0),
        "origin": F.col("node"),
        "predecessor": F.lit(None).cast("long"),
    }
    labels = sources.toDF("node").distinct().withColumns(initial_label)
    for level in overlay.levels:
        labels = _merge_best_labels(labels, _sweep_level(labels, level, "up"))
    if overlay.core.n_edges:
        labels = _merge_best_labels(labels, _search_core(labels, overlay.core))
    for level in reversed(overlay.levels):
        labels = _merge_best_labels(labels, _sweep_level(labels, level, "down"))
    return labels.select(
        "node", F.round("cost", DECIMALS).alias("cost"), "predecessor", "origin"
    )


def _quantize_cost(cost: Column) -> Column:
    return F.when(
        cost < EXACT_COST_LIMIT,
        F.greatest(F.rint(cost / COST_RESOLUTION), F.lit(1.0)) * COST_RESOLUTION,
    ).otherwise(cost)


def _partition_and_contract(edges: DataFrame, n_blocks: int) -> DataFrame:
    # The ``dst`` key spreads a high-degree node's edges over several blocks, making it a boundary node in each.
    partitioned = edges.repartitionByRange(n_blocks, "place", "src", "dst")
    return contract_blocks(
        checkpoint(
            partitioned.withColumn("block", F.spark_partition_id()).drop("place")
        )
    )


def _endpoint_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return checkpoint(
        nodes.join(
            edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), "id"
        )
    )


def _sweep_level(labels: DataFrame, level: DataFrame, direction: str) -> DataFrame:
    block_labels = level.select("block", F.explode("members").alias("node")).join(
        labels, "node"
    )
    blocks = level.select("block", direction).toDF("block", "arcs")
    return (
        _group_by_block(block_labels)
        .cogroup(_group_by_block(blocks))
        .applyInArrow(sweep_block, LABELS_SCHEMA)
    )


def _search_core(labels: DataFrame, core: BlockGraph) -> DataFrame:
    reached = find_shortest_paths(
        core, labels.select(F.lit(0).cast("bigint").alias("search"), "node", "cost")
    )
    reached = reached.withColumnsRenamed({"origin": "entry", "predecessor": "src"})
    shortcuts = core.blocks.select(F.inline("edges")).groupBy(
        "src", F.col("dst").alias("node")
    )
    last_hops = shortcuts.agg(
        F.min(F.struct("cost", "before"))["before"].alias("predecessor")
    )
    entry_origins = labels.select(F.col("node").alias("entry"), "origin")
    return lookup(reached, entry_origins, "entry", spread_by=["node"]).join(
        last_hops, ["src", "node"]
    )


def _group_by_block(df: DataFrame) -> GroupedData:
    # Blocks are compute-heavy for their size, so repartition explicitly to stop Spark coalescing small partitions.
    return df.repartition(get_parallelism(df.sparkSession), "block").groupBy("block")


def _merge_best_labels(labels: DataFrame, updates: DataFrame) -> DataFrame:
    candidates = labels.union(updates.select(*labels.columns)).groupBy("node")
    best = F.min(F.struct("cost", "origin", "predecessor")).alias("best")
    return scratch_table(candidates.agg(best).select("node", "best.*"))
