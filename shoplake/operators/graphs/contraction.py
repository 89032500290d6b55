"""Per-task routines for ``overlay``: contracting a block's interior nodes and propagating costs through them.

As in contraction hierarchies (Geisberger et al. 2008), a node is replaced by shortcuts between its neighbours. Nodes
are contracted in waves, one independent set at a time, so both operations can be vectorized.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from shoplake.operators.graphs.blocks import explode_structs

# Skip nodes whose in-degree times out-degree exceeds this, to avoid a shortcut for every pair of a hub's edges.
MAX_PATHS = 1024
# Stop contracting once the edge count grows by this factor. Road networks soon shrink, but other graphs may not.
MAX_GROWTH = 2

ARCS_TYPE = "array<struct<wave int, src long, dst long, cost double, before long>>"
CONTRACTED_SCHEMA = f"block int, kept {ARCS_TYPE}, up {ARCS_TYPE}, down {ARCS_TYPE}, members array<long>, edges {ARCS_TYPE}, ends array<long>"
LABELS_SCHEMA = "node long, cost double, origin long, predecessor long"


class Edges(NamedTuple):
    """Edges and shortcuts between node indices. ``before`` is the id of ``dst``'s predecessor in the original graph."""

    src: np.ndarray
    dst: np.ndarray
    cost: np.ndarray
    before: np.ndarray

    def at(self, rows: np.ndarray) -> Self:
        return Edges(*(column[rows] for column in self))

    def followed_by(self, next_edges: Self, n_nodes: int) -> Self:
        """Return all two-hop paths over one of these edges and one of ``next_edges``, which must be sorted by ``src``."""
        offsets = np.append(0, np.bincount(next_edges.src, minlength=n_nodes).cumsum())
        starts = offsets[self.dst]
        degree = np.diff(offsets)[self.dst]
        first = np.repeat(np.arange(len(degree)), degree)
        second = np.arange(len(first)) + np.repeat(
            starts - degree.cumsum() + degree, degree
        )
        return Edges(
            self.src[first],
            next_edges.dst[second],
            self.cost[first] + next_edges.cost[second],
            next_edges.before[second],
        )


def contract_block(block: pa.Table, inner: pa.Table) -> pa.Table:
    """Contract ``inner`` nodes of ``block``, preserving the shortest-path costs between the remaining nodes.

    Returns one row with the remaining edges (``kept``), each contracted node's outgoing (``up``) and incoming
    (``down``) edges in propagation order, and the endpoints of those two lists (``members``). The row also holds
    the input ``edges`` and their endpoints (``ends``), so that the block can be contracted again.
    """
    nodes, endpoints = np.unique(
        [block["src"].to_numpy(), block["dst"].to_numpy()], return_inverse=True
    )
    edges = input_edges = Edges(
        *endpoints.reshape(2, -1), block["cost"].to_numpy(), block["before"].to_numpy()
    )
    is_interior = np.isin(nodes, inner["node"].to_numpy())
    tiebreaker = np.random.default_rng(0).permutation(len(nodes))
    up = []
    down = []
    best_edges = edges
    n_waves = 0
    while True:
        edges = _prune_dominated_edges(edges, len(nodes))
        # Contracting the last junctions adds many boundary shortcuts, so waves after the smallest graph are rolled back.
        if len(edges.src) <= len(best_edges.src):
            best_edges, n_waves = edges, len(up)
        selected = _select_independent_set(edges, is_interior, tiebreaker)
        if not selected.any() or len(edges.src) > MAX_GROWTH * block.num_rows:
            break
        up.append(edges.at(selected[edges.src]))
        down.append(edges.at(selected[edges.dst]))
        remaining = edges.at(~selected[edges.src] & ~selected[edges.dst])
        shortcuts = down[-1].followed_by(up[-1], len(nodes))
        edges = Edges(*map(np.concatenate, zip(remaining, shortcuts)))
    del up[n_waves:], down[n_waves:]

    def pack_waves(waves: list[Edges]) -> pa.Array:
        src, dst, cost, before = map(np.concatenate, zip(edges.at(slice(0)), *waves))
        wave = np.repeat(
            np.arange(len(waves), dtype=np.int32), [len(arcs.src) for arcs in waves]
        )
        arcs = pa.StructArray.from_arrays(
            [wave, nodes[src], nodes[dst], cost, before], ["wave", *Edges._fields]
        )
        return pa.ListArray.from_arrays([0, len(arcs)], arcs)

    is_member = np.zeros(len(nodes), bool)
    for arcs in up + down:
        is_member[arcs.src] = is_member[arcs.dst] = True
    members = pa.ListArray.from_arrays([0, is_member.sum()], nodes[is_member])
    arrays = {
        "kept": pack_waves([best_edges]),
        "up": pack_waves(up),
        "down": pack_waves(down[::-1]),
        "members": members,
    }
    arrays |= {
        "edges": pack_waves([input_edges]),
        "ends": pa.ListArray.from_arrays([0, len(nodes)], nodes),
    }
    return pa.table({"block": block["block"][:1], **arrays})


def sweep_block(labels: pa.Table, block: pa.Table) -> pa.Table:
    """Propagate ``labels`` along a block's ``arcs``, one wave at a time, and return the labels that improved."""
    if not labels.num_rows:
        return labels.select(["node", "cost", "origin", "predecessor"])
    arcs = explode_structs(block.select(["arcs"]), "arcs")
    labelled_nodes = labels["node"].to_numpy()
    nodes, node_indices = np.unique(
        np.concatenate([arcs["src"], arcs["dst"], labelled_nodes]), return_inverse=True
    )
    src, dst, labelled_nodes = np.split(
        node_indices, [arcs.num_rows, 2 * arcs.num_rows]
    )
    cost = np.full(len(nodes), np.inf)
    changed = np.zeros(len(nodes), bool)
    origin, predecessor = np.zeros((2, len(nodes)), np.int64)
    cost[labelled_nodes], origin[labelled_nodes] = labels["cost"], labels["origin"]

    edges = Edges(src, dst, arcs["cost"].to_numpy(), arcs["before"].to_numpy())
    for rows in np.split(
        np.arange(arcs.num_rows), np.flatnonzero(np.diff(arcs["wave"].to_numpy())) + 1
    ):
        tail, head, edge_cost, before = edges.at(rows)
        new_cost = cost[tail] + edge_cost
        best = np.flatnonzero(new_cost < cost[head])
        best = best[np.lexsort((origin[tail[best]], new_cost[best], head[best]))]
        best = best[np.diff(head[best], prepend=-1) > 0]
        improved = head[best]
        cost[improved], origin[improved], predecessor[improved], changed[improved] = (
            new_cost[best],
            origin[tail[best]],
            before[best],
            True,
        )
    return pa.table(
        {"node": nodes, "cost": cost, "origin": origin, "predecessor": predecessor}
    ).filter(changed)


def _prune_dominated_edges(edges: Edges, n_nodes: int) -> Edges:
    """Return the cheapest edge per ``src, dst``, sorted, dropping self-loops and edges with a cheaper two-hop path."""
    edges = edges.at((edges.src != edges.dst) & np.isfinite(edges.cost))
    pair_keys, pair_idx = np.unique(
        edges.src * n_nodes + edges.dst, return_inverse=True
    )
    min_cost = np.full(len(pair_keys), np.inf)
    np.minimum.at(min_cost, pair_idx, edges.cost)
    before = np.full(len(pair_keys), np.iinfo(np.int64).max)
    is_cheapest = edges.cost == min_cost[pair_idx]
    np.minimum.at(before, pair_idx[is_cheapest], edges.before[is_cheapest])
    edges = Edges(*np.divmod(pair_keys, n_nodes), min_cost, before)

    in_degree, out_degree = _degrees(edges, n_nodes)
    detours = edges.at((in_degree * out_degree <= MAX_PATHS)[edges.dst]).followed_by(
        edges, n_nodes
    )
    direct_idx = pair_keys.searchsorted(
        detour_keys := detours.src * n_nodes + detours.dst
    ).clip(max=len(pair_keys) - 1)
    keep_mask = np.ones(len(pair_keys), bool)
    keep_mask[
        direct_idx[
            (pair_keys[direct_idx] == detour_keys)
            & (detours.cost < min_cost[direct_idx])
        ]
    ] = False
    return edges.at(keep_mask)


def _select_independent_set(
    edges: Edges, is_interior: np.ndarray, tiebreaker: np.ndarray
) -> np.ndarray:
    """Return a mask of the interior nodes whose contraction adds fewer edges than that of any eligible neighbour.

    Ties are broken by ``tiebreaker``.
    """
    in_degree, out_degree = _degrees(edges, len(is_interior))
    selected = (
        is_interior
        & (in_degree + out_degree > 0)
        & (in_degree * out_degree <= MAX_PATHS)
    )
    rank = (in_degree * out_degree - in_degree - out_degree) * len(
        tiebreaker
    ) + tiebreaker
    src, dst, *_ = edges.at(selected[edges.src] & selected[edges.dst])
    selected[np.where(rank[src] > rank[dst], src, dst)] = False
    return selected


def _degrees(edges: Edges, n_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    return np.bincount(edges.dst, minlength=n_nodes), np.bincount(
        edges.src, minlength=n_nodes
    )
