"""Build a weighted graph from the stored street tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.amounts import is_finite
from shoplake.functions.geo import haversine_m, is_valid_coordinate, z_order
from shoplake.operators.joins import lookup

DEFAULT_SPEED_KMH = 50
# Travel time in minutes for one metre at 1 km/h.
MINUTES_PER_METRE = 0.06


def valid_weight_or_null(weight_col: str) -> Column:
    """Return the stored distance or time, or null if it is negative (the sentinel for unknown) or not finite."""
    return F.when(
        is_finite(F.col(weight_col)) & (F.col(weight_col) >= 0), F.col(weight_col)
    )


def with_spatial_sort_key(nodes: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``place``, a Z-order sort key that preserves spatial locality."""
    return nodes.select("id", z_order(F.col("lat"), F.col("lon")).alias("place"))


def links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and the ``place`` of ``src`` for edges with both endpoints in ``nodes``."""
    valid_dst_edges = lookup(
        edges.select("id", "src", "dst"),
        nodes.select(F.col("id").alias("dst")),
        "dst",
        "left_semi",
    )
    return lookup(
        valid_dst_edges, with_spatial_sort_key(nodes).toDF("src", "place"), "src"
    ).select("src", "dst", "place")


def edge_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return every edge with ``distance_m``, ``minutes`` and a ``filled`` flag that is true if either was imputed.

    A missing distance is imputed as the great-circle distance between the endpoints, and a missing time
    from the distance and the speed limit. Only edges with a missing distance are joined to the nodes.
    """
    missing_distance = edges.filter(valid_weight_or_null("distance_m").isNull())
    node_coords = nodes.filter(is_valid_coordinate(F.col("lat"), F.col("lon"))).select(
        "id", "lat", "lon"
    )
    for endpoint in ("src", "dst"):
        missing_distance = lookup(
            missing_distance,
            node_coords.toDF(endpoint, f"{endpoint}_lat", f"{endpoint}_lon"),
            endpoint,
            "left",
            ["id"],
        )
    great_circle_m = haversine_m(
        *map(F.col, ("src_lat", "src_lon", "dst_lat", "dst_lon"))
    ).alias("straight")
    with_distance = edges.filter(valid_weight_or_null("distance_m").isNotNull())
    edges = with_distance.unionByName(
        missing_distance.select(*edges.columns, great_circle_m),
        allowMissingColumns=True,
    )

    distance = F.coalesce(valid_weight_or_null("distance_m"), "straight")
    speed = F.when(F.col("max_speed") > 0, F.col("max_speed")).otherwise(
        DEFAULT_SPEED_KMH
    )
    return edges.select(
        "id",
        "src",
        "dst",
        distance.alias("distance_m"),
        F.coalesce(
            valid_weight_or_null("minutes"), distance * MINUTES_PER_METRE / speed
        ).alias("minutes"),
        (
            F.col("straight").isNotNull()
            | (valid_weight_or_null("minutes").isNull() & distance.isNotNull())
        ).alias("filled"),
    )
