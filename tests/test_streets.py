import math
import random

import numpy as np
import pytest

from shoplake.operators.graphs import paths
from shoplake.operators.graphs.blocks import partition_graph
from shoplake.operators.graphs.components import (
    connected_components,
    with_component_sizes,
)
from shoplake.operators.graphs.paths import (
    ConvergenceError,
    find_shortest_paths,
    find_shortest_routes,
)
from shoplake.operators.graphs.proximity import nearest_within
from shoplake.operators.graphs.strong_components import strong_components
from shoplake.plans.duckdb_sql import duckdb_sql
from shoplake.plans.streets import routing, upkeep
from shoplake.sources.output import OutputFolder
from tests.brute_force import components, dijkstra, nearest_point, build_adjacency_list
from tests.support import assert_same_rows

VALID_ENDPOINTS_FILTER = (
    "src IN (SELECT id FROM street_nodes) AND dst IN (SELECT id FROM street_nodes)"
)


def links(shop):
    return shop.sql(
        f"SELECT src, dst FROM street_edges WHERE {VALID_ENDPOINTS_FILTER}"
    ).fetchall()


def get_weighted_edges(shop, table="street_edges"):
    query = f"SELECT id, src, dst, minutes FROM {table} WHERE {VALID_ENDPOINTS_FILTER} AND isfinite(minutes) AND minutes >= 0"
    return {id: edge for id, *edge in shop.sql(query).fetchall()}


def get_node_ids(shop, kind=None):
    return [node.id for node in shop.rows("street_nodes") if kind in (None, node.kind)]


def assert_shortest_path_forest(rows, sources, edges):
    """Assert that ``(node, cost, predecessor, origin)`` rows have minimal costs and trace back to their origin."""
    adjacency = build_adjacency_list(edges.values())
    tree = {row[0]: row for row in rows}
    assert_same_rows([row[:2] for row in rows], dijkstra(sources, adjacency).items())
    assert {
        node
        for node, _, predecessor, origin in rows
        if predecessor is None and origin == node
    } == set(sources)
    for node, cost, predecessor, origin in rows:
        if node != origin:
            assert any(
                dst == node and tree[predecessor][1] + weight == cost
                for dst, weight in adjacency[predecessor]
            )
        for _ in tree:
            if tree[node][2] is None:
                break
            node = tree[node][2]
        assert node == origin


def assert_route(route, start, end, cost, edges):
    visited = [start, *(edges[id][1] for id in route)]
    assert [edges[id][0] for id in route] + [end] == visited and len(
        set(visited)
    ) == len(visited)
    assert math.isclose(sum(edges[id][2] for id in route), cost)


def test_shortest_paths_from_nearest_depot(spark, shop, tmp_path):
    edges = get_weighted_edges(shop)
    rows = routing.shortest_paths(spark, shop.path, tmp_path).collect()
    assert_shortest_path_forest(rows, get_node_ids(shop, "depot"), edges)
    report_df = OutputFolder(spark, tmp_path).read("edge_report")
    assert_same_rows(
        report_df, [(len(edges), len(shop.rows("street_edges")) - len(edges))]
    )


def test_depot_reach_matches_bounded_dijkstra(spark, shop):
    adjacency = build_adjacency_list(get_weighted_edges(shop).values())
    costs_by_depot = {
        depot: dijkstra([depot], adjacency, 10.000001)
        for depot in get_node_ids(shop, "depot")
    }
    expected = [
        (depot, *node_cost)
        for depot in costs_by_depot
        for node_cost in costs_by_depot[depot].items()
    ]
    assert_same_rows(routing.depot_reach(spark, shop.path), expected)


def test_routes_from_every_hub_to_every_depot(spark, shop):
    edges = get_weighted_edges(shop, f"({duckdb_sql('edge_weights')})")
    times = {
        hub: dijkstra([hub], build_adjacency_list(edges.values()))
        for hub in get_node_ids(shop, "hub")
    }
    rows = routing.plan_hub_routes(spark, shop.path).collect()

    expected = [
        (hub, depot, times[hub].get(depot))
        for hub in times
        for depot in get_node_ids(shop, "depot")
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for hub, depot, minutes, route in rows:
        assert (route is None) == (minutes is None)
        if route:
            assert_route(route, hub, depot, minutes, edges)


def test_connected_components_match_brute_force(spark, shop):
    assert_same_rows(
        upkeep.street_components(spark, shop.path),
        components(get_node_ids(shop), links(shop)),
    )


def test_strong_components_flag_largest_component(spark, shop):
    expected = components(get_node_ids(shop), links(shop), directed=True)
    _, largest_root = min(
        ((-size, root) for _, root, size in expected), default=(0, None)
    )
    assert_same_rows(
        upkeep.street_strong_components(spark, shop.path),
        [(*row, row[1] == largest_root) for row in expected],
    )


def test_places_are_snapped_to_the_nearest_street(spark, shop):
    street_ids = {
        endpoint for src, dst in links(shop) if src != dst for endpoint in (src, dst)
    }
    coords = {
        id: (lat, lon)
        for id, lat, lon, *_ in shop.rows("street_nodes")
        if abs(lat) <= 90 and abs(lon) <= 180
    }
    points = np.array(
        [(id, *coords[id]) for id in sorted(street_ids & coords.keys())]
    ).reshape(-1, 3)
    expected = [
        (
            id,
            *(
                nearest_point(coords[id], points, 1000)
                if id in coords
                else (None, None)
            ),
        )
        for id in set(get_node_ids(shop)) - street_ids
    ]
    assert_same_rows(upkeep.snap_places_to_streets(spark, shop.path), expected)


def test_subdividing_dense_cells_preserves_nearest_point(spark):
    rng = np.random.default_rng(0)
    clusters = [
        (0, 180) + rng.normal(size=(200, 2)) * stddev
        for stddev in (0.00005, 0.001, 0.02)
    ]
    rows = [
        (id, lat, (lon + 180) % 360 - 180)
        for id, (lat, lon) in enumerate(np.vstack(clusters).tolist())
    ]
    places_df, points_df = (
        spark.createDataFrame(rows[start::2], "id bigint, lat double, lon double")
        for start in (0, 1)
    )

    expected = [
        (id, *nearest_point(coords, np.array(rows[1::2]), 1000))
        for id, *coords in rows[::2]
    ]
    result_df = nearest_within(places_df, points_df, 1000, points_per_cell=20)
    assert_same_rows(result_df, [row for row in expected if row[1] is not None])


@pytest.fixture(scope="module", params=[1, 2])
def tangle(request, spark):
    """Build a partitioned graph with a multi-block hub, zero-cost cycles and path costs differing only by rounding."""
    rng = random.Random(request.param)
    endpoints = [
        (node, (node + rng.randrange(-9, 10)) % 150)
        for node in range(150)
        for _ in range(3)
    ]
    edges = [(*pair, rng.choice([0.0, 0.1, 0.2, 0.3, 0.7])) for pair in endpoints]
    edges += [
        (*rng.sample([75, rng.randrange(150)], 2), rng.choice([0.9, 1.1, 4.0]))
        for _ in range(300)
    ]
    rows = [(id, *edge) for id, edge in enumerate(edges)]
    edges_df = spark.createDataFrame(
        rows, "edge_id long, src long, dst long, cost double"
    )
    return dict(enumerate(edges)), partition_graph(
        spark.range(150).selectExpr("id", "id AS place"), edges_df, 60
    )


def make_sources_df(spark, sources):
    return spark.createDataFrame(
        [(*source, 0.0) for source in sources], "search long, node long, cost double"
    )


def test_hub_is_split_across_blocks_of_bounded_size(tangle):
    _, graph = tangle
    hub = graph.homes.filter("node = 75").first()
    assert hub.last_block > hub.first_block
    assert max(len(block.edges) for block in graph.blocks.collect()) < 90


def test_multi_source_shortest_paths_across_blocks(spark, tangle):
    edges, graph = tangle
    result_df = find_shortest_paths(
        graph, make_sources_df(spark, [(0, node) for node in range(0, 150, 16)])
    )
    assert_shortest_path_forest(
        result_df.select("node", "cost", "predecessor", "origin").collect(),
        range(0, 150, 16),
        edges,
    )


def test_batched_searches_with_cost_limit_across_blocks(spark, tangle):
    edges, graph = tangle
    adjacency = build_adjacency_list(edges.values())
    sources_df = make_sources_df(spark, [(node, node) for node in range(150)])
    expected = [
        (source, *node_cost)
        for source in range(150)
        for node_cost in dijkstra([source], adjacency, 1.05).items()
    ]
    assert_same_rows(
        find_shortest_paths(graph, sources_df, limit=1.05).select(
            "search", "node", "cost"
        ),
        expected,
    )


def test_shortest_routes_across_blocks_shared_by_tasks(spark, monkeypatch, tangle):
    for name in ("SEARCHES_PER_TASK", "ROUTES_PER_TASK", "STEPS_PER_COMPACTION"):
        monkeypatch.setattr(paths, name, 4)
    edges, graph = tangle
    sources = range(0, 150, 25)
    rows = find_shortest_routes(
        graph, make_sources_df(spark, zip(sources, sources)), spark.range(0, 150, 5)
    ).collect()

    reachable = [
        (src, *node_cost)
        for src in sources
        for node_cost in dijkstra([src], build_adjacency_list(edges.values())).items()
    ]
    assert_same_rows(
        [row[:3] for row in rows], [row for row in reachable if row[1] % 5 == 0]
    )
    for row in rows:
        assert_route(row.route, row.search, row.target, row.cost, edges)


def test_shortest_paths_raises_when_not_converged(spark, tangle):
    with pytest.raises(ConvergenceError):
        find_shortest_paths(tangle[1], make_sources_df(spark, [(0, 75)]), max_steps=1)


def test_connected_components_merge_long_chains_and_hub_across_tasks(spark):
    nodes = random.Random(0).sample(range(-3000, 3000), 3000)
    edges = [
        *zip(nodes[:1200], nodes[1:]),
        *((nodes[1500], node) for node in nodes[2000:]),
    ]
    edges += [(node, node + 1) for node in range(5000, 5800)]
    nodes += range(5000, 5801)
    roots_df = connected_components(
        spark.createDataFrame(edges, "src long, dst long"), edges_per_task=200
    )
    result_df = with_component_sizes(
        spark.createDataFrame(zip(nodes), "id long"), roots_df
    )
    assert_same_rows(result_df, components(nodes, edges))


def test_strong_components_detect_cycles_larger_than_block_size(spark):
    cycle_edges = [(node, (node + 1) % 120) for node in range(120)]
    forward_edges = [(node, node + step) for node in range(119, 260) for step in (1, 2)]
    edges = cycle_edges + forward_edges + [(131, 130), (250, 170)]
    nodes_df = spark.range(270).selectExpr("id", "id AS place")
    roots_df = strong_components(
        nodes_df,
        spark.createDataFrame(edges, "src long, dst long"),
        edges_per_block=100,
    )
    assert_same_rows(
        with_component_sizes(nodes_df.select("id"), roots_df),
        components(range(270), edges, directed=True),
    )
