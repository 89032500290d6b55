import random

import pytest

from shoplake.operators.graphs.overlay import shortest_path_costs
from shoplake.plans.streets import routing
from shoplake.sources.output import OutputFolder
from shoplake.sources.overlays import read_overlay, refresh_overlay
from tests.support import stopped_at_commit
from tests.test_overlay import assert_shortest_paths, make_grid_graph
from tests.test_streets import get_node_ids, get_weighted_edges

SOURCES = [0, 301]


@pytest.fixture
def refresh(spark, tmp_path):
    def run_refresh(nodes, edges, edges_per_block=200):
        nodes_df = spark.createDataFrame(nodes, "id long, place long")
        edges_df = spark.createDataFrame(edges, "src long, dst long, cost double")
        return refresh_overlay(
            OutputFolder(spark, tmp_path), nodes_df, edges_df, edges_per_block
        )

    return run_refresh


def assert_overlay_matches_edges(spark, overlay_dir, edges):
    sources = spark.createDataFrame(SOURCES, "long")
    assert_shortest_paths(
        shortest_path_costs(
            read_overlay(OutputFolder(spark, overlay_dir)), sources
        ).collect(),
        SOURCES,
        edges,
    )


def test_search_uses_loaded_edges(spark, shop, make_shop, tmp_path):
    rows = routing.load_street_overlay(spark, shop.path, tmp_path).collect()
    loaded_edges = (
        OutputFolder(spark, tmp_path / "loaded")
        .read("street_edges")
        .toArrow()
        .to_pylist()
    )
    updated_shop = make_shop(
        street_nodes=shop.rows("street_nodes"), street_edges=loaded_edges
    )
    assert_shortest_paths(
        rows,
        get_node_ids(updated_shop, "depot"),
        get_weighted_edges(updated_shop).values(),
    )
    refresh_stats_df = routing.refresh_street_overlay(
        spark, updated_shop.path, tmp_path / "overlay"
    )
    assert {level.n_contracted for level in refresh_stats_df.collect()} == {0}


def test_single_edge_update_recontracts_at_most_one_block_per_level(
    spark, refresh, tmp_path
):
    nodes, edges = make_grid_graph(150, 3)
    assert refresh(nodes, edges)[0] > 5
    initial_folders = OutputFolder(spark, tmp_path).tables["level_0"].folders
    edges = [
        (src, dst, 50.0 if (src, dst) == (301, 304) else cost)
        for src, dst, cost in edges
    ]
    with stopped_at_commit(1):
        refresh(nodes, edges)
    assert max(refresh(nodes, edges)) == 1
    assert OutputFolder(spark, tmp_path).tables["level_0"].folders == initial_folders
    assert_overlay_matches_edges(spark, tmp_path, edges)


def test_refresh_matches_dijkstra_after_edge_inserts_deletes_and_new_nodes(
    spark, refresh, tmp_path
):
    (nodes, edges), rng = make_grid_graph(150, 3), random.Random(0)
    n_blocks = refresh(nodes, edges)
    edges = [edge for edge in edges if not 100 <= edge[0] < 240 and rng.random() < 0.98]
    edges += [
        (rng.randrange(450), rng.randrange(450), rng.choice([0.0, 0.5]))
        for _ in range(20)
    ]
    edges += [
        (30, 1000, 1.0),
        (1000, 1001, 0.0),
        (1001, 1002, 2.0),
        (1002, 1002, 1.0),
        (1002, 420, 0.1),
    ]
    nodes += [(id, 0) for id in range(1000, 1003)]
    assert refresh(nodes, [*edges, (0, -5, 0.0), (-5, 449, 0.0)])[0] == n_blocks[0]
    assert_overlay_matches_edges(spark, tmp_path, edges)


def test_hub_edge_changes_propagate_to_core(spark, refresh, tmp_path):
    nodes, edges = make_grid_graph(40, 12)
    hub_edges = [
        edge for node, _ in nodes[::2] for edge in ((7, node, 9.0), (node, 7, 2.0))
    ]
    refresh(nodes, edges + hub_edges, 400)
    initial_core = OutputFolder(spark, tmp_path).tables["core_blocks"]
    edges += [(src, dst, cost / 10) for src, dst, cost in hub_edges[::3]]
    refresh(nodes, edges, 400)
    assert OutputFolder(spark, tmp_path).tables["core_blocks"] != initial_core
    assert_overlay_matches_edges(spark, tmp_path, edges)


def test_block_overflow_repartitions_graph(spark, refresh, tmp_path):
    refresh(*make_grid_graph(10, 3))
    nodes, edges = make_grid_graph(150, 3)
    assert refresh(nodes, edges)[0] > 5
    assert_overlay_matches_edges(spark, tmp_path, edges)
