import math
import random
from collections import defaultdict
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.operators.graphs.contraction import contract_block, sweep_block
from shoplake.operators.graphs.overlay import build_overlay, shortest_path_costs
from shoplake.plans.streets import routing
from tests.brute_force import dijkstra, build_adjacency_list
from tests.support import assert_same_rows, jobs_started
from tests.test_streets import get_node_ids, get_weighted_edges


def assert_shortest_paths(rows, sources, edges):
    """Assert that ``node, cost, predecessor, origin`` rows have minimal costs and valid origins and predecessors."""
    adjacency = build_adjacency_list(edges)
    assert_same_rows([row[:2] for row in rows], dijkstra(sources, adjacency).items())
    costs_by_source = {source: dijkstra([source], adjacency) for source in sources}
    assert all(
        math.isclose(costs_by_source[origin][node], cost, abs_tol=1e-9)
        for node, cost, _, origin in rows
    )
    assert_predecessors_lead_to_sources(rows, sources, adjacency)


def assert_predecessors_lead_to_sources(rows, sources, adjacency):
    costs = {row[0]: row[1] for row in rows}
    children = defaultdict(list)
    for node, _, predecessor, _ in rows:
        children[predecessor].append(node)
    visited = children.pop(None, [])
    assert set(visited) == set(sources)
    for node in visited:
        for child in children[node]:
            edge_cost = min(cost for dst, cost in adjacency[node] if dst == child)
            assert math.isclose(costs[node] + edge_cost, costs[child], abs_tol=2e-9)
            visited.append(child)
    assert len(visited) == len(rows)


def make_grid_graph(length, width):
    """Return grid nodes, with x as their ``place``, and edges between neighbours, some of them one-way."""
    rng = random.Random(length)
    cells = list(product(range(length), range(width)))
    neighbour_pairs = [
        (x, y, x + dx, y + dy)
        for x, y in cells
        for dx, dy in ((0, 1), (1, 0), (0, -1), (-1, 0))
    ]
    edges = [
        (x * width + y, to_x * width + to_y, rng.random())
        for x, y, to_x, to_y in neighbour_pairs
        if 0 <= to_x < length and 0 <= to_y < width and (rng.random() < 0.9 or to_x > x)
    ]
    return [(x * width + y, x) for x, y in cells], edges


def make_overlay(spark, nodes, edges, edges_per_block):
    edges_df = spark.createDataFrame(edges, "src long, dst long, cost double")
    return build_overlay(
        spark.createDataFrame(nodes, "id long, place long"), edges_df, edges_per_block
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 12),
            st.integers(0, 12),
            st.sampled_from([0.0, 1.0, 2.0, 3.5]),
        ),
        min_size=1,
    )
)
def test_sweep_of_fully_contracted_block_matches_dijkstra(edges):
    block = pa.table(
        [[0] * len(edges), *map(list, zip(*edges))], ["block", "src", "dst", "cost"]
    )
    block = block.append_column("before", block["src"])
    contracted = contract_block(block, pa.table({"node": range(13)}))
    costs = {0: 0.0}
    assert contracted["kept"].to_pylist() == [[]]
    for direction in ("up", "down"):
        labels = pa.table(
            {
                "node": list(costs),
                "cost": list(costs.values()),
                "origin": [0] * len(costs),
            }
        )
        improved_labels = sweep_block(labels, pa.table({"arcs": contracted[direction]}))
        costs |= zip(
            improved_labels["node"].to_pylist(), improved_labels["cost"].to_pylist()
        )
    assert costs == dijkstra([0], build_adjacency_list(edges))


def test_stored_overlay_is_reusable_without_edge_table(
    spark, shop, make_shop, tmp_path
):
    edges = get_weighted_edges(shop).values()
    depot_paths_df = routing.overlay_travel_times(spark, shop.path, tmp_path)
    assert_shortest_paths(depot_paths_df.collect(), get_node_ids(shop, "depot"), edges)
    nodes_only_shop = make_shop(street_nodes=shop.rows("street_nodes"))
    hub_paths_df = routing.search_street_overlay(
        spark, nodes_only_shop.path, tmp_path, "hub"
    )
    assert_shortest_paths(hub_paths_df.collect(), get_node_ids(shop, "hub"), edges)


def test_search_job_count_stays_nearly_constant_as_graph_grows(spark):
    n_jobs = []
    for length in (200, 800):
        nodes, edges = make_grid_graph(length, 4)
        overlay = make_overlay(spark, nodes, edges, edges_per_block=1000)
        with jobs_started(spark) as jobs:
            rows = shortest_path_costs(overlay, spark.range(1)).collect()
        assert len(rows) > 0.9 * len(nodes)
        assert_shortest_paths(rows, [0], edges)
        n_jobs.append(len(jobs))
    assert n_jobs[1] <= n_jobs[0] + 2


def test_multilevel_overlay_matches_dijkstra(spark):
    nodes, edges = make_grid_graph(600, 3)
    overlay = make_overlay(spark, nodes, edges, edges_per_block=200)
    assert len(overlay.levels) > 1
    assert_shortest_paths(
        shortest_path_costs(overlay, spark.range(1, 1800, 1000)).collect(),
        [1, 1001],
        edges,
    )


@pytest.mark.parametrize("edges_per_block", [300, 10_000])
def test_zero_cost_edges_and_ties_create_no_predecessor_cycles(spark, edges_per_block):
    nodes, edges = make_grid_graph(40, 12)
    edges = [
        (src, dst, random.Random(src * dst).choice([0.0, 0.0, 0.1, 0.2, 0.3, 0.7]))
        for src, dst, _ in edges
    ]
    overlay = make_overlay(spark, nodes, edges, edges_per_block)
    assert_shortest_paths(
        shortest_path_costs(overlay, spark.range(0, 480, 200)).collect(),
        [0, 200, 400],
        edges,
    )


def test_handles_hub_duplicate_edges_unknown_nodes_and_multi_block_core(
    spark, no_broadcast
):
    nodes, edges = make_grid_graph(40, 12)
    edges += [
        edge for node, _ in nodes[::2] for edge in ((7, node, 9.0), (node, 7, 2.0))
    ]
    edges += [(3, 4, 0.0), (4, 3, 0.0)] * 300
    overlay = make_overlay(
        spark, nodes, [*edges, (1, -1, 0.0), (-1, 400, 0.0)], edges_per_block=400
    )
    assert overlay.core.n_blocks > 1
    assert_shortest_paths(
        shortest_path_costs(overlay, spark.range(1, 480, 300)).collect(),
        [1, 301],
        edges,
    )
