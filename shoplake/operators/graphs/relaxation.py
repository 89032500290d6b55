"""Per-task logic for one step of ``paths``: edge relaxation and route backtracking within a single block."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import ArrayType, StructType

from shoplake.operators.graphs.blocks import explode_structs

# The shortest known path to a node. Its last edge is in ``edge_block``; a source node has no last edge.
LABEL_SCHEMA = (
    StructType()
    .add("node", "long")
    .add("cost", "double")
    .add("origin", "long")
    .add("predecessor", "long")
    .add("edge_id", "long")
    .add("edge_block", "integer")
)

# The labels a block produced in one step of one search. Rows with a block range (first_block, last_block) are for
# external nodes. They are sent to those blocks as candidates in the next step, in rows with a null step.
BLOCK_LABELS_SCHEMA = (
    StructType()
    .add("block", "integer")
    .add("step", "integer")
    .add("search", "long")
    .add("first_block", "integer")
    .add("last_block", "integer")
    .add("labels", ArrayType(LABEL_SCHEMA))
)

# A route traced back from ``target`` to ``node``. ``block`` is that node's block, or null once the route is complete.
ROUTE_TRACE_SCHEMA = (
    StructType()
    .add("search", "long")
    .add("target", "long")
    .add("cost", "double")
    .add("block", "integer")
    .add("node", "long")
    .add("route", ArrayType(LABEL_SCHEMA["edge_id"].dataType))
)

NO_EDGE = np.iinfo(np.int64).min


def relax_block(labels: pa.Table, block: pa.Table, step: int, limit: float) -> pa.Table:
    """Relax the edges of ``block``, starting from the candidates in ``labels``, and return the updated labels."""
    active_searches = labels["search"].filter(pc.is_null(labels["step"]))
    labels = labels.drop_columns("task").filter(
        pc.is_in(labels["search"], active_searches)
    )
    if not labels.num_rows:
        return labels
    state = _SearchState(
        explode_structs(labels, "labels"),
        explode_structs(block.select(["edges"]), "edges").sort_by("src"),
    )
    return state.labels_of(state.follow_offers(limit), step)


def walk_back(walkers: pa.Table, labels: pa.Table) -> pa.Table:
    """Backtrack routes through the ``labels`` of one block and search until they exit the block or are complete."""
    walkers = walkers.drop_columns("task")
    if not walkers.num_rows:
        return walkers
    labels = explode_structs(labels, "labels").sort_by(
        [("node", "ascending"), ("step", "descending")]
    )
    nodes = labels["node"].to_numpy()
    is_local_edge = (
        pc.equal(labels["edge_block"], walkers["block"][0]).fill_null(False).to_numpy()
    )
    predecessors = np.where(
        is_local_edge,
        nodes.searchsorted(labels["predecessor"].fill_null(0).to_numpy()),
        np.arange(len(nodes)),
    )
    route_idx, rows = _trace_predecessors(
        predecessors, nodes.searchsorted(walkers["node"].to_numpy())
    )
    earliest_labels = labels.take(rows[np.diff(route_idx, prepend=-1) > 0])

    partial_routes = walkers["route"].combine_chunks()
    edge_ids = pa.chunked_array(
        [*labels["edge_id"].take(rows).chunks, partial_routes.flatten()]
    ).combine_chunks()
    edge_route_idx = np.concatenate([route_idx, partial_routes.value_parent_indices()])[
        edge_ids.is_valid().to_numpy(zero_copy_only=False)
    ]
    offsets = np.append(
        0, np.bincount(edge_route_idx, minlength=walkers.num_rows).cumsum()
    )
    routes = pa.ListArray.from_arrays(
        offsets, edge_ids.drop_null().take(np.argsort(edge_route_idx, kind="stable"))
    )
    updated_columns = [
        *walkers.columns[:3],
        earliest_labels["edge_block"],
        earliest_labels["predecessor"],
        routes,
    ]
    return pa.table(updated_columns, walkers.column_names).cast(walkers.schema)


def _trace_predecessors(
    predecessors: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of chain index and row index for each start's predecessor chain, root first.

    A root is a row that points to itself. Pointer jumping takes O(log n) passes for a longest chain of length n.
    """
    jumps = [predecessors]
    depth = (predecessors != np.arange(len(predecessors))).astype(np.int64)
    while (ancestor_depth := depth[jumps[-1]]).any():
        depth += ancestor_depth
        jumps.append(jumps[-1][jumps[-1]])
    chain_idx = np.repeat(np.arange(len(starts)), depth[starts] + 1)
    rows = starts[chain_idx]
    distance = (depth[starts] + 1).cumsum()[chain_idx] - 1 - np.arange(len(chain_idx))
    for bit, jump in enumerate(jumps):
        rows = np.where(distance >> bit & 1, jump[rows], rows)
    return chain_idx, rows


class _SearchState:
    """State for a batch of searches in one block, stored in flat arrays with one slot per (search, node).

    The block's own nodes are indexed first, followed by the external nodes that its edges point to.
    """

    def __init__(self, labels: pa.Table, edges: pa.Table):
        self.edges = edges
        self.offers = labels.filter(pc.is_null(labels["step"]))
        block_id = labels["block"][0].as_py()
        src, dst, first_block, last_block = (
            edges[name].to_numpy()
            for name in ("src", "dst", "first_block", "last_block")
        )
        is_external = (first_block != block_id) | (last_block != block_id)
        labelled_nodes = (
            labels["node"].filter(pc.is_null(labels["first_block"])).to_numpy()
        )
        self.own = _sorted_unique(
            np.concatenate([src, dst[~is_external], labelled_nodes])
        )
        self.beyond = _sorted_unique(dst[is_external])
        self.searches, self.width = _sorted_unique(labels["search"].to_numpy()), len(
            self.own
        ) + len(self.beyond)
        self.tail, self.head = self.own.searchsorted(src), self._index(dst, is_external)
        self.edge_id = edges["edge_id"].to_numpy()
        self.cost = edges["cost"].to_numpy()

        # Per slot: the best cost, the last edge's id and its row in ``edges``, and the row of the originating candidate.
        self.best = np.full(len(self.searches) * self.width, np.inf)
        self.via, self.arc, self.offer = (
            np.zeros(len(self.best), dtype) for dtype in (np.int64, np.int32, np.int32)
        )
        slot, cost, edge_id = self._read(
            labels.filter(pc.is_valid(labels["step"])).sort_by("step")
        )
        self.best[slot], self.via[slot] = cost, edge_id

    def follow_offers(self, limit: float) -> np.ndarray:
        """Relax edges until convergence and return the updated slots."""
        edge_offsets = self.tail.searchsorted(np.arange(self.width + 1))
        slot, cost, edge_id = self._read(self.offers)
        edge_idx = np.full(len(slot), -1)
        candidate_idx = np.arange(len(slot))
        changed = []
        while len(slot):
            # A slightly cheaper predecessor can round to the same total. Accept ties over the same edge, so origins and
            # routes stay consistent with the predecessors. Any other edge must be strictly cheaper, which prevents cycles.
            should_update = (cost < self.best[slot]) | (
                (cost == self.best[slot]) & (edge_id == self.via[slot])
            )
            accepted = np.flatnonzero(should_update & (cost <= limit))
            accepted = accepted[
                np.lexsort((edge_id[accepted], cost[accepted], slot[accepted]))
            ]
            accepted = accepted[np.diff(slot[accepted], prepend=-1) > 0]
            frontier = slot[accepted]
            self.best[frontier], self.via[frontier] = cost[accepted], edge_id[accepted]
            self.arc[frontier], self.offer[frontier] = (
                edge_idx[accepted],
                candidate_idx[accepted],
            )
            changed.append(frontier)

            first_edge_idx = edge_offsets[frontier % self.width]
            out_degree = edge_offsets[frontier % self.width + 1] - first_edge_idx
            src_slot = np.repeat(frontier, out_degree)
            edge_idx = np.arange(len(src_slot)) + np.repeat(
                first_edge_idx - out_degree.cumsum() + out_degree, out_degree
            )
            slot = src_slot - src_slot % self.width + self.head[edge_idx]
            cost = self.best[src_slot] + self.cost[edge_idx]
            edge_id = self.edge_id[edge_idx]
            candidate_idx = self.offer[src_slot]
        return _sorted_unique(np.concatenate(changed))

    def labels_of(self, slots: np.ndarray, step: int) -> pa.Table:
        """Return the labels in ``slots``, grouped into one row per search and destination block range."""
        edge_idx = self.arc[slots]
        is_external = slots % self.width >= len(self.own)
        candidates = self.offers.take(self.offer[slots])
        last_edge = self.edges.take(pa.array(edge_idx, mask=edge_idx < 0))
        label_columns = {
            "node": np.concatenate([self.own, self.beyond])[slots % self.width],
            "cost": self.best[slots],
            "origin": candidates["origin"],
            "predecessor": pc.coalesce(last_edge["src"], candidates["predecessor"]),
            "edge_id": pc.coalesce(last_edge["edge_id"], candidates["edge_id"]),
            "edge_block": pc.if_else(
                edge_idx < 0, candidates["edge_block"], candidates["block"]
            ),
        }
        block_range = {
            name: pc.if_else(is_external, last_edge[name], None)
            for name in ("first_block", "last_block")
        }
        key = {
            "block": candidates["block"],
            "step": np.full(len(slots), step, np.int32),
            "search": candidates["search"],
        }
        groups = pa.table(
            {**key, **block_range, "row": np.arange(len(slots))}
        ).group_by([*key, *block_range], use_threads=False)
        groups = groups.aggregate([("row", "list")])
        rows = groups["row_list"].combine_chunks()
        labels = (
            pa.table(label_columns).to_struct_array().combine_chunks().take(rows.values)
        )
        return groups.drop_columns("row_list").append_column(
            "labels", pa.ListArray.from_arrays(rows.offsets, labels)
        )

    def _index(self, nodes: np.ndarray, is_external: np.ndarray) -> np.ndarray:
        return np.where(
            is_external,
            len(self.own) + self.beyond.searchsorted(nodes),
            self.own.searchsorted(nodes),
        )

    def _read(self, labels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        node_idx = self._index(
            labels["node"].to_numpy(), pc.is_valid(labels["first_block"]).to_numpy()
        )
        slot = (
            self.searches.searchsorted(labels["search"].to_numpy()) * self.width
            + node_idx
        )
        return (
            slot,
            labels["cost"].to_numpy(),
            labels["edge_id"].fill_null(NO_EDGE).to_numpy(),
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    return np.sort(pc.unique(values).to_numpy())
