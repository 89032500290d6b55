"""Incremental upserts and deletes for a vector index, without retraining its centres.

Each vector is assigned to the cell of its nearest centre. When a cell becomes empty, the delete cascades to the
parent level, so searches never waste a probe on it.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import prefilter_by_keys
from shoplake.operators.vectors.embeddings import filter_valid_vectors
from shoplake.operators.vectors.index import (
    TopCentres,
    VectorIndex,
    assign_cells,
    search_index,
)
from shoplake.runtime import checkpoint, checkpoint_with_count


@dataclass(frozen=True)
class IndexUpdate:
    """The index changes produced by one batch of updates.

    ``levels`` holds the members to upsert by ``id`` at each level, leaf level first; a null ``cell`` marks a delete.
    ``cells`` lists each leaf ``cell`` that gains or loses members. ``top`` holds the updated top-level sizes, if any.
    """

    levels: list[DataFrame]
    cells: DataFrame
    top: TopCentres | None


def deduplicate_vector_updates(updates: DataFrame) -> DataFrame:
    """Return one row per non-null ``id`` with its maximum valid vector, or a null ``embedding`` if it has none."""
    updates = updates.select("id", "embedding").dropna(subset="id")
    candidates = filter_valid_vectors(updates).unionByName(
        updates.select("id"), allowMissingColumns=True
    )
    return candidates.groupBy("id").agg(F.max("embedding").alias("embedding"))


def compute_index_update(index: VectorIndex, updates: DataFrame) -> IndexUpdate:
    """Compute index changes from the output of ``deduplicate_vector_updates``. A null vector deletes its id."""
    upserts = checkpoint(_assign_index_cells(index, updates.dropna(subset="embedding")))
    existing = checkpoint(
        index.members.select("id", "cell").join(updates.select("id"), "id", "left_semi")
    )
    changes = upserts.unionByName(
        existing.select("id").join(upserts, "id", "left_anti"), allowMissingColumns=True
    )
    row_deltas = upserts.select("cell", F.lit(1).alias("growth")).union(
        existing.select("cell", F.lit(-1))
    )
    cell_deltas = checkpoint(
        row_deltas.groupBy("cell").agg(F.sum("growth").alias("growth"))
    )
    index_update = IndexUpdate([changes], cell_deltas.select("cell"), None)

    if isinstance(index.centres, TopCentres):
        local_deltas = cell_deltas.toArrow()
        sizes = index.centres.sizes.copy()
        sizes[local_deltas["cell"].to_numpy()] += local_deltas["growth"].to_numpy()
        return replace(index_update, top=replace(index.centres, sizes=sizes))
    shrinking = cell_deltas.filter(F.col("growth") < 0)
    sizes = (
        prefilter_by_keys(index.members, shrinking, "cell")
        .groupBy("cell")
        .count()
        .join(shrinking, "cell")
    )
    empty_cells = sizes.filter(F.col("count") + F.col("growth") == 0).select(
        "cell", F.lit(None).cast("array<float>")
    )
    deletes, n_deletes = checkpoint_with_count(empty_cells.toDF("id", "embedding"))
    if not n_deletes:
        return index_update
    parent_update = compute_index_update(index.centres, deletes)
    return replace(
        index_update, levels=[changes, *parent_update.levels], top=parent_update.top
    )


def _assign_index_cells(index: VectorIndex, vectors: DataFrame) -> DataFrame:
    if isinstance(index.centres, TopCentres):
        return assign_cells(index.centres.vectors, vectors)
    nearest = search_index(index.centres, vectors.toDF("query_id", "embedding"), 1)
    return vectors.join(nearest.select("query_id", "id").toDF("id", "cell"), "id")
