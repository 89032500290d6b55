"""Street graph maintenance: imputing missing values and finding connectivity gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.graphs import street_map
from shoplake.operators.graphs.components import (
    connected_components,
    with_component_sizes,
)
from shoplake.operators.graphs.proximity import nearest_within
from shoplake.operators.graphs.strong_components import strong_components
from shoplake.runtime import checkpoint
from shoplake.schemas import STREET_EDGES, STREET_NODES
from shoplake.sources.tables import read_table


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lengths and travel times for street segments."""
    nodes, edges = _read_street_graph(spark, data_dir)
    return street_map.edge_weights(edges, nodes)


def street_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weakly connected components to find disconnected parts of the street graph."""
    nodes, edges = _read_street_graph(spark, data_dir)
    return with_component_sizes(
        nodes.select("id"), connected_components(street_map.links(nodes, edges))
    )


def street_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strongly connected components. The largest is the core; other nodes have no round trip to it."""
    nodes, edges = _read_street_graph(spark, data_dir)
    roots = strong_components(
        street_map.with_spatial_sort_key(nodes), street_map.links(nodes, edges)
    )
    components = checkpoint(with_component_sizes(nodes.select("id"), roots))
    largest_component = (
        components.orderBy(F.desc("component_size"), "component_id")
        .limit(1)
        .select("component_id")
    )
    return components.withColumn(
        "in_core", F.col("component_id") == largest_component.scalar()
    )


def snap_places_to_streets(
    spark: SparkSession, data_dir: str, radius_m: float = 1000.0
) -> DataFrame:
    """Snap each off-street node to the nearest on-street node within ``radius_m``, if there is one."""
    nodes, edges = _read_street_graph(spark, data_dir)
    streets = street_map.links(nodes, edges).filter(F.col("src") != F.col("dst"))
    endpoints = (
        streets.select(F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
        .withColumn("on_street", F.lit(True))
    )
    nodes = checkpoint(nodes.select("id", "lat", "lon").join(endpoints, "id", "left"))
    off_street_nodes = nodes.filter(F.col("on_street").isNull())
    nearest = nearest_within(off_street_nodes, nodes.filter("on_street"), radius_m)
    return (
        off_street_nodes.select("id")
        .join(nearest, "id", "left")
        .withColumnRenamed("id", "node_id")
    )


def _read_street_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, STREET_NODES), read_table(
        spark, data_dir, STREET_EDGES
    )
