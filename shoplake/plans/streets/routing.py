"""Travel time and routing jobs. Each runs to convergence and fails rather than returning partial results."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.graphs import street_map
from shoplake.operators.graphs.blocks import partition_graph
from shoplake.operators.graphs.overlay import build_overlay, shortest_path_costs
from shoplake.operators.graphs.paths import find_shortest_paths, find_shortest_routes
from shoplake.plans.loading.feeds import load_street_edges
from shoplake.runtime import checkpoint, create_small_df
from shoplake.schemas import STREET_EDGES, STREET_NODES
from shoplake.sources.output import OutputFolder
from shoplake.sources.overlays import read_overlay, refresh_overlay, write_overlay
from shoplake.sources.tables import read_table

log = logging.getLogger(__name__)

# Treats a travel time that exceeds a limit only by floating-point error as within the limit.
ROUNDING_TOLERANCE = 0.000001
MAX_BROADCAST_HUBS = 100_000


def shortest_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each reachable node's shortest travel time from any depot, with its predecessor and origin depot.

    The number of edges dropped for an unknown endpoint or travel time is logged and written to ``edge_report``.
    """
    nodes = read_table(spark, data_dir, STREET_NODES)
    edges = read_table(spark, data_dir, STREET_EDGES)
    graph = partition_graph(
        street_map.with_spatial_sort_key(nodes), _weighted_edges(edges)
    )
    edge_counts = {"n_used": graph.n_edges, "n_left_out": edges.count() - graph.n_edges}
    log.info(
        "routing over %(n_used)d street edges; %(n_left_out)d were left out",
        edge_counts,
    )
    report = create_small_df(spark, [edge_counts], "n_used bigint, n_left_out bigint")
    OutputFolder(spark, output_dir).publish("edge_report", report, "json")

    paths = find_shortest_paths(
        graph, _build_source_nodes(nodes, "depot", search=F.lit(0))
    )
    return paths.select("node", "cost", "predecessor", "origin").toDF(
        "node_id", "minutes", "predecessor", "depot_id"
    )


def overlay_travel_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an overlay graph and use it to compute each reachable node's shortest travel time from any depot."""
    nodes = read_table(spark, data_dir, STREET_NODES)
    edges = read_table(spark, data_dir, STREET_EDGES)
    output = OutputFolder(spark, output_dir)
    write_overlay(
        output,
        build_overlay(street_map.with_spatial_sort_key(nodes), _weighted_edges(edges)),
    )
    return search_street_overlay(spark, data_dir, output.root)


def search_street_overlay(
    spark: SparkSession, data_dir: str, overlay_dir: str, kind: str = "depot"
) -> DataFrame:
    """Query a stored overlay for each reachable node's shortest travel time from any node of the given ``kind``.

    Times match ``shortest_paths`` up to rounding error and take only a few steps regardless of graph diameter. Each
    row includes the node's predecessor and a nearest source node. The edges table is not read.
    """
    sources = _filter_nodes_by_kind(read_table(spark, data_dir, STREET_NODES), kind)
    paths = shortest_path_costs(read_overlay(OutputFolder(spark, overlay_dir)), sources)
    return paths.toDF("node_id", "minutes", "predecessor", "origin_id")


def refresh_street_overlay(
    spark: SparkSession, data_dir: str, overlay_dir: str
) -> DataFrame:
    """Incrementally refresh a stored overlay after edges are added, removed or reweighted.

    Only the affected blocks are recontracted. Returns the number of recontracted blocks per level.
    """
    nodes = read_table(spark, data_dir, STREET_NODES)
    edges = read_table(spark, data_dir, STREET_EDGES)
    counts = refresh_overlay(
        OutputFolder(spark, overlay_dir),
        street_map.with_spatial_sort_key(nodes),
        _weighted_edges(edges),
    )
    rows = [
        {"level": level, "n_contracted": count} for level, count in enumerate(counts)
    ]
    return create_small_df(spark, rows, "level int, n_contracted bigint")


def load_street_overlay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming street segments, refresh the overlay, and compute shortest travel times from the depots.

    Within the output folder, loaded edges are written to ``loaded`` and the overlay, built if missing, to ``overlay``.
    """
    root = OutputFolder(spark, output_dir).root
    nodes = street_map.with_spatial_sort_key(read_table(spark, data_dir, STREET_NODES))
    overlay = OutputFolder(spark, f"{root}/overlay")
    loaded_dir = f"{root}/loaded"
    if not overlay.version:
        write_overlay(
            overlay,
            build_overlay(
                nodes, _weighted_edges(read_table(spark, data_dir, STREET_EDGES))
            ),
        )
    load_street_edges(spark, data_dir, loaded_dir)
    refresh_overlay(
        overlay, nodes, _weighted_edges(read_table(spark, loaded_dir, STREET_EDGES))
    )
    return search_street_overlay(spark, data_dir, overlay.root)


def depot_reach(spark: SparkSession, data_dir: str, minutes: float = 10.0) -> DataFrame:
    """Return the nodes reachable from each depot within ``minutes``."""
    nodes = read_table(spark, data_dir, STREET_NODES)
    edges = read_table(spark, data_dir, STREET_EDGES)
    graph = partition_graph(
        street_map.with_spatial_sort_key(nodes), _weighted_edges(edges)
    )
    paths = find_shortest_paths(
        graph,
        _build_source_nodes(nodes, "depot", F.col("id")),
        minutes + ROUNDING_TOLERANCE,
    )
    return paths.select("search", "node", "cost").toDF("depot_id", "node_id", "minutes")


def plan_hub_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest route from every hub to every depot using imputed edge weights, or nulls if unreachable."""
    nodes = read_table(spark, data_dir, STREET_NODES)
    edges = read_table(spark, data_dir, STREET_EDGES)
    hubs = _filter_nodes_by_kind(nodes, "hub")
    depots = _filter_nodes_by_kind(nodes, "depot")
    imputed_edges = checkpoint(
        street_map.edge_weights(edges, nodes).select("id", "src", "dst", "minutes")
    )
    graph = partition_graph(
        street_map.with_spatial_sort_key(nodes), _weighted_edges(imputed_edges)
    )
    routes = find_shortest_routes(
        graph, _build_source_nodes(nodes, "hub", F.col("id")), depots
    )

    # Every depot has one row per hub, reachable or not.
    hub_ids = hubs.toDF("hub_id")
    pairs = depots.toDF("depot_id").crossJoin(
        F.broadcast(hub_ids) if hubs.count() <= MAX_BROADCAST_HUBS else hub_ids
    )
    return pairs.join(
        routes.toDF("hub_id", "depot_id", "minutes", "edge_ids"),
        ["hub_id", "depot_id"],
        "left",
    )


def _weighted_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("id", "src", "dst", street_map.valid_weight_or_null("minutes"))
        .toDF("edge_id", "src", "dst", "cost")
        .dropna()
    )


def _filter_nodes_by_kind(nodes: DataFrame, kind: str) -> DataFrame:
    return nodes.filter(F.col("kind") == kind).select("id")


def _build_source_nodes(nodes: DataFrame, kind: str, search: Column) -> DataFrame:
    return (
        _filter_nodes_by_kind(nodes, kind)
        .select(search.cast("bigint"), "id", F.lit(0.0))
        .toDF("search", "node", "cost")
    )
