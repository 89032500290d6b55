"""Connected components by repeated contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup
from shoplake.runtime import checkpoint, checkpoint_with_count, compute_partition_count

EDGES_PER_TASK = 1_000_000

ROOTS_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the ``src, dst`` edges with its ``root``, the lowest node id in its component.

    Each task merges the components within one bounded partition of the edges. Nodes that appear in several
    partitions link their local roots, which gives a much smaller graph for the next pass. An optional
    ``place`` column, a sort key that keeps neighbouring edges together, makes the first pass more effective.
    """
    levels = []
    edges, n_edges = checkpoint_with_count(edges.filter(F.col("src") != F.col("dst")))
    while (
        n_partitions := compute_partition_count(
            edges.sparkSession, n_edges, edges_per_task
        )
    ) > 1:
        if "place" in edges.columns:
            partitioned = edges.repartitionByRange(
                n_partitions, "place", "src", "dst"
            ).select("src", "dst")
        else:
            # Co-locate a node's edges so it merges with every neighbour; high-degree nodes span several partitions.
            partitioned = edges.union(edges.select("dst", "src")).repartitionByRange(
                n_partitions, "src", "dst"
            )
        local_roots = checkpoint(
            partitioned.mapInArrow(_find_local_roots, ROOTS_SCHEMA)
        )
        levels.append(
            checkpoint(local_roots.groupBy("node").agg(F.min("root").alias("root")))
        )
        root_edges = (
            local_roots.toDF("node", "src")
            .join(levels[-1].toDF("node", "dst"), "node")
            .drop("node")
        )
        edges, n_edges = checkpoint_with_count(
            root_edges.filter(F.col("src") != F.col("dst")).distinct()
        )

    # coalesce(1) is safe: the remaining edges have been counted and fit in one partition.
    roots = checkpoint(
        edges.select("src", "dst")
        .coalesce(1)
        .mapInArrow(_find_local_roots, ROOTS_SCHEMA)
    )
    for level in reversed(levels):
        roots = checkpoint(replace_with_roots(level, "root", roots))
    return roots


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving nodes missing from ``roots`` unchanged."""
    joined = lookup(
        df,
        roots.select(F.col("node").alias(column), F.col("root").alias("__root")),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("__root", column)).select(*df.columns)


def with_component_sizes(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node_id, component_id, component_size`` for a column of nodes. Nodes without a root are singletons."""
    labelled = nodes.toDF("node").join(roots, "node", "left")
    labelled = checkpoint(
        labelled.select("node", F.coalesce("root", "node")).toDF(
            "node_id", "component_id"
        )
    )
    sizes = labelled.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return lookup(labelled, sizes, "component_id").select(
        "node_id", "component_id", "component_size"
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the components of one partition by hooking each root to its lowest neighbour and compressing paths."""
    endpoints = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, endpoints = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
