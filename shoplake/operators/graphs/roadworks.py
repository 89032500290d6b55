"""Exact incremental overlay updates: re-contract only the affected blocks when streets open, close or change cost.

A change holds the new ``cost`` and ``before`` of the minimum-cost edge from ``src`` to ``dst``, or nulls if no such
edge remains. Changes to one level's retained shortcuts become the input changes of the next level, so propagation
stops at the first level whose retained shortcuts are unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.graphs.blocks import BlockGraph
from shoplake.operators.graphs.overlay import (
    Overlay,
    get_min_cost_edges,
    contract_blocks,
    build_core_graph,
)
from shoplake.operators.joins import lookup, prefilter_by_keys
from shoplake.operators.merging import upsert_rows
from shoplake.runtime import checkpoint, checkpoint_with_count, scratch_table

EDGE_KEY = ["src", "dst"]
# Maximum block size, as a multiple of the target size, before the graph must be repartitioned.
MAX_BLOCK_GROWTH = 2


@dataclass(frozen=True)
class OverlayRepair:
    """Replacement ``blocks`` rows for the first levels of an overlay, and the rebuilt ``core`` if it is affected."""

    blocks: list[DataFrame]
    core: BlockGraph | None = None


def detect_street_changes(
    overlay: Overlay, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the changes from the overlay's base graph to ``nodes`` and ``edges`` (same format as ``build_overlay``)."""
    current = get_min_cost_edges(edges)
    for endpoint in EDGE_KEY:
        current = lookup(
            current, nodes.select(F.col("id").alias(endpoint)), endpoint, "left_semi"
        )
    return _diff_edges(_explode_arcs(overlay.levels[0], "edges"), current)


def repair_overlay(
    overlay: Overlay, nodes: DataFrame, changes: DataFrame, edges_per_block: int
) -> OverlayRepair | None:
    """Compute the repair for ``changes`` (one row per edge key), or None if a block would be too large for one task."""
    repaired = []
    for level in overlay.levels:
        changes, n_changes = checkpoint_with_count(changes)
        if not n_changes:
            return OverlayRepair(repaired)
        blocks, edges = _changed_blocks(level, changes)
        if (
            not edges.groupBy("block")
            .count()
            .filter(F.col("count") > MAX_BLOCK_GROWTH * edges_per_block)
            .isEmpty()
        ):
            return None
        other_block_nodes = level.join(blocks, "block", "left_anti").select(
            F.explode("ends").alias("node")
        )
        # A block with no remaining edges becomes a row of nulls.
        new_blocks = scratch_table(
            blocks.join(contract_blocks(edges, other_block_nodes), "block", "left")
        )
        repaired.append(new_blocks)

        old_blocks, level = prefilter_by_keys(level, blocks, "block").join(
            blocks, "block"
        ), upsert_rows(level, new_blocks, ["block"])
        changed_pairs = _diff_edges(
            *(
                _min_cost_edges(_explode_arcs(df, "kept"))
                for df in (old_blocks, new_blocks)
            )
        )
        changed_pairs = checkpoint(changed_pairs.select(*EDGE_KEY))
        changes = changed_pairs.join(
            _min_cost_edges(_explode_arcs(level, "kept").join(changed_pairs, EDGE_KEY)),
            EDGE_KEY,
            "left",
        )
    return OverlayRepair(
        repaired,
        (
            None
            if changed_pairs.isEmpty()
            else build_core_graph(level, nodes, edges_per_block)
        ),
    )


def _changed_blocks(
    level: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks to re-contract and all of their edges after applying ``changes``.

    An existing edge stays in its block, and a new edge is assigned to a block of one of its endpoints. The other
    endpoint may become a boundary node. If so it was in only one block, so re-contracting the first block of each
    endpoint is sufficient.
    """
    endpoints = changes.select(F.explode(F.array(*EDGE_KEY)).alias("node")).distinct()
    endpoint_blocks = checkpoint(
        level.select("block", F.explode("ends").alias("node")).join(endpoints, "node")
    )
    existing = _explode_arcs(
        prefilter_by_keys(level, endpoint_blocks, "block"), "edges"
    ).select(*EDGE_KEY, "block")
    existing = checkpoint(existing.join(changes, EDGE_KEY, "left_semi"))

    first_blocks = endpoint_blocks.groupBy("node").agg(F.min("block"))
    upserts = changes.dropna(subset="cost").join(
        existing.groupBy(*EDGE_KEY).agg(F.min("block").alias("held")), EDGE_KEY, "left"
    )
    for endpoint in EDGE_KEY:
        upserts = lookup(
            upserts, first_blocks.toDF(endpoint, f"{endpoint}_block"), endpoint, "left"
        )
    # An edge between two new nodes can go in any block; reusing an affected one adds no boundary nodes in a local change.
    fallback_block = F.lit(endpoint_blocks.agg(F.min("block")).first()[0] or 0)
    upserts = checkpoint(
        upserts.withColumn(
            "block", F.coalesce("held", "src_block", "dst_block", fallback_block)
        )
    )

    adjacent_blocks = (
        upserts.filter(F.col("held").isNull()).select("dst_block").dropna()
    )
    blocks = checkpoint(
        existing.select("block")
        .union(upserts.select("block"))
        .union(adjacent_blocks)
        .distinct()
    )
    edges = _explode_arcs(
        prefilter_by_keys(level, blocks, "block").join(blocks, "block"), "edges"
    ).join(changes, EDGE_KEY, "left_anti")
    return blocks, checkpoint(edges.union(upserts.select(*edges.columns)))


def _explode_arcs(level: DataFrame, arcs_col: str) -> DataFrame:
    return level.select("block", F.inline(arcs_col)).drop("wave")


def _min_cost_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.groupBy(*EDGE_KEY)
        .agg(F.min(F.struct("cost", "before")).alias("best"))
        .select(*EDGE_KEY, "best.*")
    )


def _diff_edges(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the changes from ``previous`` to ``current``. Both must have one row per edge key."""
    joined = current.join(
        previous.select(*EDGE_KEY, F.struct("cost", "before").alias("was")),
        EDGE_KEY,
        "full",
    )
    return joined.filter(~F.struct("cost", "before").eqNullSafe(F.col("was"))).drop(
        "was"
    )
