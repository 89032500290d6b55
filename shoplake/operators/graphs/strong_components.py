"""Strongly connected components by repeated contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.graphs.blocks import (
    EDGES_PER_BLOCK,
    partition_graph,
    explode_structs,
)
from shoplake.operators.graphs.components import ROOTS_SCHEMA, replace_with_roots
from shoplake.operators.graphs.paths import find_shortest_paths
from shoplake.operators.joins import lookup
from shoplake.runtime import (
    checkpoint,
    checkpoint_with_count,
    run_in_parallel,
    compute_partition_count,
)


def strong_components(
    nodes: DataFrame, edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` to ``root``, the lowest node id in its strongly connected component. Roots have no row.

    Cycles within each block are contracted to single nodes, and the remaining graph is repartitioned
    until it fits in one block. If long cycles prevent an iteration from halving the edge count, a
    global pass splits the graph by reachability.
    """
    levels = []
    edges, n_edges = checkpoint_with_count(edges.select("src", "dst"))
    needs_partitioning = (
        compute_partition_count(edges.sparkSession, n_edges, edges_per_block) > 1
    )
    while needs_partitioning:
        graph = partition_graph(nodes, edges, edges_per_block)
        levels.append(
            checkpoint(graph.blocks.mapInArrow(_roots_within_blocks, ROOTS_SCHEMA))
        )
        edges, n_edges = _contract_components(edges, levels[-1])
        if n_edges > max(graph.n_edges / 2, edges_per_block):
            roots, edges = _split_by_reachability(
                nodes, edges, edges_per_block, seed=len(levels)
            )
            levels.append(roots)
            edges, n_edges = _contract_components(edges, roots)
        needs_partitioning = n_edges > edges_per_block

    roots = checkpoint(
        edges.withColumn("block", F.lit(0))
        .groupBy("block")
        .applyInArrow(_find_local_roots, ROOTS_SCHEMA)
    )
    for level in reversed(levels):
        roots = checkpoint(replace_with_roots(level, "root", roots).union(roots))
    return roots


def _contract_components(edges: DataFrame, roots: DataFrame) -> tuple[DataFrame, int]:
    contracted = replace_with_roots(
        replace_with_roots(edges, "src", roots), "dst", roots
    )
    return checkpoint_with_count(
        contracted.filter(F.col("src") != F.col("dst")).distinct()
    )


def _split_by_reachability(
    nodes: DataFrame, edges: DataFrame, edges_per_block: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return roots for the resolved components, and the edges that may still be on a cycle (Orzan's colouring, 2004).

    Nodes are ranked randomly, and each is coloured by its lowest-ranked ancestor and descendant. If these are
    the same pivot, the node is in that pivot's component. The endpoints of an edge on a cycle share both colours.
    """
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    rank = F.shiftrightunsigned(F.xxhash64("node", F.lit(seed)), 11).cast("double")
    sources = endpoints.withColumns({"search": F.lit(0).cast("bigint"), "cost": rank})
    zero_cost_edges = checkpoint(
        edges.select("src", "dst", F.monotonically_increasing_id(), F.lit(0.0))
    )

    def propagate_min_rank(*direction: str) -> DataFrame:
        graph = partition_graph(
            nodes, zero_cost_edges.toDF(*direction, "edge_id", "cost"), edges_per_block
        )
        return find_shortest_paths(graph, sources).select("node", "cost", "origin")

    searches = (
        lambda: propagate_min_rank("src", "dst"),
        lambda: propagate_min_rank("dst", "src"),
    )
    forward, backward = run_in_parallel(edges.sparkSession, *searches)
    colours = checkpoint(
        forward.toDF("node", "up", "pivot").join(
            backward.toDF("node", "down", "other_pivot"), "node"
        )
    )

    members = colours.filter(F.col("pivot") == F.col("other_pivot")).select(
        "node", "pivot"
    )
    roots = lookup(
        members, members.groupBy("pivot").agg(F.min("node").alias("root")), "pivot"
    ).select("node", "root")
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            colours.select("node", F.struct("up", "down")).toDF(
                endpoint, f"{endpoint}_colour"
            ),
            endpoint,
        )
    same_colour_edges = edges.filter(F.col("src_colour") == F.col("dst_colour")).select(
        "src", "dst"
    )
    return checkpoint(roots.filter(F.col("node") != F.col("root"))), checkpoint(
        same_colour_edges
    )


def _roots_within_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            edges = explode_structs(pa.table(batch.slice(row, 1)), "edges")
            is_internal = pc.and_(
                *(
                    pc.equal(edges[bound], edges["block"])
                    for bound in ("first_block", "last_block")
                )
            )
            yield from _find_local_roots(edges.filter(is_internal)).to_batches()


def _find_local_roots(edges: pa.Table) -> pa.Table:
    """Find the components within one block, using a vectorised version of the ``_split_by_reachability`` colouring."""
    nodes, endpoints = np.unique(
        [edges["src"].to_numpy(), edges["dst"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    rng = np.random.default_rng(0)
    while endpoints.size:
        remaining, dense_idx = np.unique(endpoints, return_inverse=True)
        rank = rng.permutation(len(remaining))
        src, dst = rank[dense_idx.reshape(2, -1)]
        forward = _min_reaching_node(src, dst, len(remaining))
        backward = _min_reaching_node(dst, src, len(remaining))
        is_resolved = (forward == backward)[rank]
        _, first_idx, component = np.unique(
            forward[rank[is_resolved]], return_index=True, return_inverse=True
        )
        root[remaining[is_resolved]] = remaining[is_resolved][first_idx[component]]
        endpoints = endpoints[
            :,
            (forward[src] == forward[dst])
            & (backward[src] == backward[dst])
            & (forward[src] != backward[src]),
        ]
    return pa.table({"node": nodes, "root": nodes[root]}).filter(nodes != nodes[root])


def _min_reaching_node(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node that reaches each node. Reachability is transitive, so pointer jumping halves long paths."""
    min_ancestor = np.arange(n_nodes)
    while (improves := min_ancestor[src] < min_ancestor[dst]).any():
        np.minimum.at(min_ancestor, dst[improves], min_ancestor[src[improves]])
        min_ancestor = min_ancestor[min_ancestor]
    return min_ancestor
