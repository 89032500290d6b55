"""Read, write and refresh a road network's overlay graph in an output folder."""

from pyspark.sql import DataFrame

from shoplake.operators.graphs.blocks import EDGES_PER_BLOCK, BlockGraph
from shoplake.operators.graphs.overlay import Overlay, build_overlay
from shoplake.operators.graphs.roadworks import detect_street_changes, repair_overlay
from shoplake.sources.output import OutputFolder, Transaction


def write_overlay(output: OutputFolder, overlay: Overlay) -> None:
    """Atomically replace all levels of the overlay in ``output``."""
    with output.transaction() as txn:
        for level, blocks in enumerate(overlay.levels):
            txn.replace(f"level_{level}", blocks)
        txn.notes["n_levels"] = len(overlay.levels)
        _write_core(txn, overlay.core)


def refresh_overlay(
    output: OutputFolder,
    nodes: DataFrame,
    edges: DataFrame,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> list[int]:
    """Sync the stored overlay with the given graph in one commit. Return the number of blocks contracted per level.

    A full build runs only if no overlay exists yet, or if new streets push a block over its size limit.
    """
    overlay = read_overlay(output) if "n_levels" in output.notes else None
    repair = overlay and repair_overlay(
        overlay, nodes, detect_street_changes(overlay, nodes, edges), edges_per_block
    )
    if repair is None:
        write_overlay(output, build_overlay(nodes, edges, edges_per_block))
        return [
            output.count(f"level_{level}") for level in range(output.notes["n_levels"])
        ]
    if repair.blocks:
        with output.transaction() as txn:
            for level, blocks in enumerate(repair.blocks):
                txn.upsert(f"level_{level}", blocks, ["block"])
            if repair.core:
                _write_core(txn, repair.core)
    return [blocks.count() for blocks in repair.blocks] + [0] * (
        len(overlay.levels) - len(repair.blocks)
    )


def read_overlay(output: OutputFolder) -> Overlay:
    core = BlockGraph(
        output.read("core_blocks"), output.read("core_homes"), **output.notes["core"]
    )
    return Overlay(
        [output.read(f"level_{level}") for level in range(output.notes["n_levels"])],
        core,
    )


def _write_core(txn: Transaction, core: BlockGraph) -> None:
    txn.replace("core_blocks", core.blocks)
    txn.replace("core_homes", core.homes)
    txn.notes["core"] = {"n_edges": core.n_edges, "n_blocks": core.n_blocks}
