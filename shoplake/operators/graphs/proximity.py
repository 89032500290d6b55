"""Nearest-neighbour search within a radius, using a grid that is adaptively refined in dense areas."""

from collections.abc import Iterable
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.geo import cartesian_m, haversine_m, is_valid_coordinate
from shoplake.operators.joins import lookup
from shoplake.runtime import checkpoint, checkpoint_with_count

AXES = ("x", "y", "z")
POINTS_PER_CELL = 128
REFINEMENT_FACTOR = 4
MIN_CELL_SIZE_M = 0.001

# Tolerance for floating-point error when pruning candidates by Euclidean distance.
MARGIN_M = 1e-6


def nearest_within(
    places: DataFrame,
    points: DataFrame,
    radius_m: float,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return ``id, nearest_id, distance_m`` for each place that has a point within ``radius_m``.

    Both inputs have ``id, lat, lon``. Each place is joined to the points in nearby grid cells. Cells
    with more than ``points_per_cell`` points are subdivided, and only the subcells that could contain
    the nearest point are searched. Ties are broken by the lowest id.
    """
    unique_points = points.groupBy("lat", "lon").agg(F.min("id").alias("id"))
    places = _with_cartesian_coords(places).toDF(
        "id", "place_lat", "place_lon", *(f"place_{axis}" for axis in AXES)
    )
    # Cells are wider than the search diameter, so a search spans at most two cells per axis.
    cell_size = 2.01 * radius_m
    corners = product(
        *(
            [F.col(f"place_{axis}") + sign * (radius_m + MARGIN_M) for sign in (-1, 1)]
            for axis in AXES
        )
    )
    place_cells = places.withColumn(
        "cell",
        F.explode(
            F.array_distinct(
                F.array(*(_grid_cell(cell_size, corner) for corner in corners))
            )
        ),
    )
    unique_points = checkpoint(
        _with_cartesian_coords(unique_points)
        .withColumnRenamed("id", "nearest_id")
        .withColumn("cell", _grid_cell(cell_size))
    )

    candidates = []
    while cell_size > MIN_CELL_SIZE_M:
        counts = unique_points.groupBy("cell").count()
        dense_cells, n_dense_cells = checkpoint_with_count(
            counts.filter(F.col("count") > points_per_cell).select("cell")
        )
        if not n_dense_cells:
            break
        candidates.append(
            lookup(
                place_cells,
                lookup(unique_points, dense_cells, "cell", "left_anti"),
                "cell",
            )
        )
        cell_size /= REFINEMENT_FACTOR
        unique_points = checkpoint(
            lookup(unique_points, dense_cells, "cell", "left_semi").withColumn(
                "part", _grid_cell(cell_size)
            )
        )
        subcells = _prune_by_bounding_box(place_cells, unique_points, radius_m)
        place_cells = checkpoint(
            subcells.select(*places.columns, F.col("part").alias("cell"))
        )
        unique_points = unique_points.withColumn("cell", F.col("part")).drop("part")
    candidates.append(lookup(place_cells, unique_points, "cell"))

    chord_length = _euclidean_norm(
        F.col(axis) - F.col(f"place_{axis}") for axis in AXES
    )
    return (
        reduce(DataFrame.unionByName, candidates)
        .filter(chord_length <= radius_m + MARGIN_M)
        .withColumn(
            "distance_m",
            haversine_m(*map(F.col, ("place_lat", "place_lon", "lat", "lon"))),
        )
        .groupBy("id")
        .agg(F.min(F.struct("distance_m", "nearest_id")).alias("nearest"))
        .select("id", "nearest.nearest_id", "nearest.distance_m")
        .filter(F.col("distance_m") <= radius_m)
    )


def _prune_by_bounding_box(
    place_cells: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Pair each place with the subcells that could contain its nearest point.

    A subcell is pruned if the minimum distance to its bounding box exceeds ``radius_m`` or the
    maximum distance to another subcell's box.
    """
    bounds = [F.min(axis).alias(f"min_{axis}") for axis in AXES] + [
        F.max(axis).alias(f"max_{axis}") for axis in AXES
    ]
    gaps = [
        (
            F.col(f"min_{a}") - F.col(f"place_{a}"),
            F.col(f"place_{a}") - F.col(f"max_{a}"),
        )
        for a in AXES
    ]
    min_distance = _euclidean_norm(
        F.greatest(below, above, F.lit(0.0)) for below, above in gaps
    )
    max_distance = _euclidean_norm(F.least(below, above) for below, above in gaps)
    return (
        lookup(place_cells, points.groupBy("cell", "part").agg(*bounds), "cell")
        .withColumn(
            "enough",
            F.least(
                F.min(max_distance).over(Window.partitionBy("id")), F.lit(radius_m)
            ),
        )
        .filter(min_distance <= F.col("enough") + MARGIN_M)
    )


def _with_cartesian_coords(df: DataFrame) -> DataFrame:
    lat, lon = F.col("lat"), F.col("lon")
    return (
        df.select("id", "lat", "lon")
        .filter(is_valid_coordinate(lat, lon))
        .withColumns(cartesian_m(lat, lon))
    )


def _grid_cell(cell_size: float, position: Iterable[Column] = ()) -> Column:
    """Return the hashed id of the cubic cell containing ``position``, which defaults to the row's coordinates."""
    return F.xxhash64(
        *(
            F.floor(coordinate / cell_size)
            for coordinate in position or map(F.col, AXES)
        )
    )


def _euclidean_norm(differences: Iterable[Column]) -> Column:
    return F.sqrt(sum(difference * difference for difference in differences))
