"""A hierarchical inverted file (IVF) index for approximate nearest neighbour search (Jégou, Douze and Schmid, 2011).

Vectors are assigned to cells of bounded average size, and a query probes only the cells of its
nearest centroids. When there are too many centroids for a brute-force search, they are indexed
recursively, so per-task memory and compute stay bounded as the dataset grows. The number of probes
needed depends on how well the vectors cluster, and is calibrated when the index is built.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.ranking import top_k_per_group
from shoplake.operators.vectors.embeddings import as_matrix, pieces, normalize_rows
from shoplake.operators.vectors.kmeans import lloyd_pass, nearest_centre, sample_vectors
from shoplake.operators.vectors.nearest import top_k_in_cells, vector_top_k
from shoplake.runtime import (
    checkpoint,
    checkpoint_with_count,
    run_in_parallel,
    checkpoint_with_metrics,
    repartition_if_small,
)
from shoplake.schemas import VECTOR_SIZE

VECTORS_PER_CELL = 256
MAX_TOP_CENTRES = 4096
TRAINING_VECTORS_PER_CELL = 64
TRAINING_PASSES = 2
CALIBRATION_QUERIES = 256
MIN_PROBES = 4
PROBE_MULTIPLIER = 3


@dataclass(frozen=True)
class TopCentres:
    """Top-level centroids and their cell sizes, small enough for every task to hold in memory."""

    vectors: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index whose ``members`` have columns ``id, embedding, cell``.

    If ``centres`` is a nested index, its member ids are the cell ids of this index.
    """

    members: DataFrame
    centres: "TopCentres | VectorIndex"
    n_probes: int


def build_index(vectors: DataFrame, k: int, recall: float = 0.98) -> VectorIndex:
    """Build an index over valid vectors, calibrated to find about ``recall`` of the true ``k`` nearest neighbours."""
    vectors, n_vectors = checkpoint_with_count(
        repartition_if_small(vectors.select("id", "embedding"), "id")
    )
    if not n_vectors:
        placeholder_centres = TopCentres(
            np.ones((1, VECTOR_SIZE)), np.zeros(1, np.int64)
        )
        return VectorIndex(vectors.withColumn("cell", F.lit(0)), placeholder_centres, 1)
    n_cells = max(
        min(math.isqrt(n_vectors), MAX_TOP_CENTRES), n_vectors // VECTORS_PER_CELL
    )
    build_fn = (
        _build_flat_index if n_cells <= MAX_TOP_CENTRES else _build_hierarchical_index
    )
    return build_fn(vectors, n_vectors, n_cells, k, recall)


def search_index(
    index: VectorIndex, queries: DataFrame, k: int, effort: int = PROBE_MULTIPLIER
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query, with exact cosine similarity and ``position``.

    ``queries`` has columns ``query_id, embedding``. The probe count was calibrated using indexed vectors
    as queries. Other queries tend to fall between cells, so the count is multiplied by ``effort``.
    """
    probes = probed_cells(index, queries, k, effort)
    members = index.members
    if isinstance(index.centres, VectorIndex):
        return top_k_in_cells(members, checkpoint(probes), k)
    probes, metrics = checkpoint_with_metrics(probes, cells=F.collect_set("cell"))
    if 2 * len(metrics["cells"]) < np.count_nonzero(index.centres.sizes):
        # A stored index is sorted by cell, so this filter skips the files and row groups of unprobed cells.
        members = members.filter(F.col("cell").isin(metrics["cells"]))
    return top_k_in_cells(members, probes, k)


def probed_cells(
    index: VectorIndex, queries: DataFrame, k: int, effort: int = PROBE_MULTIPLIER
) -> DataFrame:
    """Return one row per query and ``cell`` to probe in a search for ``k`` neighbours."""
    queries = queries.select("query_id", "embedding")
    n_probes = effort * index.n_probes
    if isinstance(index.centres, TopCentres):
        return _select_probe_cells(index.centres, queries, n_probes, k)
    # No cell is empty, so probing k cells yields at least k candidates.
    cells = search_index(index.centres, queries, max(n_probes, k), effort).select(
        "query_id", "id"
    )
    return queries.join(cells.toDF("query_id", "cell"), "query_id")


def approx_neighbours(vectors: DataFrame, k: int, recall: float = 0.96) -> DataFrame:
    """Return ``k`` approximate nearest neighbours for each valid vector (``query_id``), excluding self-matches."""
    index = build_index(vectors, k, recall)
    queries = index.members.withColumnRenamed("id", "query_id")
    # Ties are broken by id, so among duplicate vectors only the k + 1 lowest ids can be neighbours.
    candidates = top_k_per_group(
        index.members, ["cell", "embedding"], ["id"], k + 1
    ).drop("position")
    matches = search_index(
        replace(index, members=checkpoint(candidates)), queries, k + 1, effort=1
    )
    neighbours = matches.filter(F.col("id") != F.col("query_id"))
    return top_k_per_group(neighbours, ["query_id"], [F.desc("similarity"), "id"], k)


def assign_cells(centres: np.ndarray, vectors: DataFrame) -> DataFrame:
    """Assign each ``id, embedding`` row to the ``cell`` of its nearest centroid."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "cell",
                pa.array(nearest_centre(normalize_rows(as_matrix(batch)), centres)),
            )

    return vectors.mapInArrow(
        assign_batches, "id bigint, embedding array<float>, cell int"
    )


def _build_flat_index(
    vectors: DataFrame, n_vectors: int, n_cells: int, k: int, recall: float
) -> VectorIndex:
    sample = _sample_queries(vectors, n_vectors, n_cells + CALIBRATION_QUERIES)
    centres = normalize_rows(as_matrix(sample.slice(0, n_cells)))
    query_sample = sample[-CALIBRATION_QUERIES:]
    training_df = sample_vectors(
        vectors, TRAINING_VECTORS_PER_CELL * n_cells / n_vectors, seed=1
    )
    for _ in range(TRAINING_PASSES):
        centres = normalize_rows(lloyd_pass(training_df, centres).means)

    members = checkpoint(assign_cells(centres, vectors))
    cell_counts, ground_truth = run_in_parallel(
        vectors.sparkSession,
        members.groupBy("cell").count().toArrow,
        lambda: _ground_truth_cells(members, query_sample, k),
    )
    sizes = np.zeros(len(centres), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    scores = dict(
        zip(query_sample["query_id"].to_pylist(), as_matrix(query_sample) @ centres.T)
    )
    ranks = [
        (scores[query_id] >= scores[query_id][cell]).sum()
        for query_id, cell in ground_truth
    ]
    n_probes = max(MIN_PROBES, math.ceil(np.quantile(ranks or [0], recall)))
    return VectorIndex(members, TopCentres(centres, sizes), n_probes)


def _build_hierarchical_index(
    vectors: DataFrame, n_vectors: int, n_cells: int, k: int, recall: float
) -> VectorIndex:
    """Build a multi-level index with k-means, keeping the centroids in a DataFrame and indexing them on each pass."""
    initial_centres = sample_vectors(vectors, n_cells / n_vectors, seed=n_vectors)
    means = initial_centres.groupBy("embedding").agg(F.min("id").alias("id"))
    training_df = sample_vectors(
        vectors, TRAINING_VECTORS_PER_CELL * n_cells / n_vectors, seed=n_vectors + 1
    )
    for df in [*[training_df] * TRAINING_PASSES, vectors]:
        assignments = search_index(
            build_index(means, 1, recall), df.toDF("query_id", "embedding"), 1, effort=1
        )
        members = checkpoint(
            df.join(assignments.select("query_id", "id").toDF("id", "cell"), "id")
        )
        means = cell_means(members)
    centres = build_index(means, 2 * MIN_PROBES, recall)

    query_sample, probe_limit = (
        _sample_queries(vectors, n_vectors, CALIBRATION_QUERIES),
        16 * MIN_PROBES,
    )
    queries = vectors.sparkSession.createDataFrame(query_sample)
    ground_truth = _ground_truth_cells(members, query_sample, k)
    while True:
        nearest_cells = (
            search_index(centres, queries, probe_limit, effort=1)
            .select("query_id", "id", "position")
            .collect()
        )
        ranks = {
            (query_id, cell): position for query_id, cell, position in nearest_cells
        }
        required_probes = math.ceil(
            np.quantile(
                [ranks.get(pair, 2 * probe_limit) for pair in ground_truth], recall
            )
        )
        if required_probes <= probe_limit:
            return VectorIndex(members, centres, max(MIN_PROBES, required_probes))
        centres, probe_limit = (
            replace(centres, n_probes=2 * centres.n_probes),
            2 * probe_limit,
        )


def cell_means(members: DataFrame) -> DataFrame:
    """Return the mean of each cell's normalized vectors as ``id, embedding``, using all ones if the mean is zero."""
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") ** 2)
    )
    mean_exprs = ", ".join(
        f"float(avg(embedding[{dim}] / length))" for dim in range(VECTOR_SIZE)
    )
    means = (
        members.withColumn("length", norm)
        .groupBy("cell")
        .agg(F.expr(f"array({mean_exprs})").alias("mean"))
    )
    fallback_centre = F.array_repeat(F.lit(1).cast("float"), VECTOR_SIZE)
    centre = F.when(F.exists("mean", lambda x: x != 0), F.col("mean")).otherwise(
        fallback_centre
    )
    return means.select("cell", centre).toDF("id", "embedding")


def _select_probe_cells(
    top: TopCentres, queries: DataFrame, n_probes: int, k: int
) -> DataFrame:
    non_empty_cells = np.flatnonzero(top.sizes).astype(np.int32)
    centres = top.vectors[non_empty_cells]
    sizes = top.sizes[non_empty_cells]

    def select_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch.num_rows, len(centres)):
                nearest = _top_n_indices(
                    as_matrix(batch[chunk]) @ centres.T, max(n_probes, k)
                )
                # Probe additional cells if the first n_probes contain fewer than k vectors in total.
                needs_more_candidates = (
                    sizes[nearest].cumsum(axis=1) - sizes[nearest] < k
                )
                probe_mask = (
                    np.arange(nearest.shape[1]) < n_probes
                ) | needs_more_candidates
                cells = pa.ListArray.from_arrays(
                    np.append(0, probe_mask.sum(axis=1).cumsum()),
                    non_empty_cells[nearest[probe_mask]],
                )
                yield batch[chunk].append_column("cells", cells)

    searchable_queries = queries.filter(F.lit(len(non_empty_cells) > 0))
    probes = searchable_queries.mapInArrow(
        select_cells, "query_id bigint, embedding array<float>, cells array<int>"
    )
    return probes.select("query_id", "embedding", F.explode("cells").alias("cell"))


def _sample_queries(vectors: DataFrame, n_vectors: int, n: int) -> pa.Table:
    """Sample ``n`` vectors as queries (all of them if there are fewer), in a deterministic pseudorandom order."""
    sample = (
        sample_vectors(vectors, 2 * n / n_vectors).orderBy(F.xxhash64("id")).limit(n)
    )
    return sample.toDF("query_id", "embedding").toArrow()


def _ground_truth_cells(
    members: DataFrame, query_sample: pa.Table, k: int
) -> list[tuple[int, int]]:
    """Return a (query id, neighbour's cell) pair for each of a sampled query's exact ``k`` nearest neighbours."""
    exact_neighbours = vector_top_k(
        members, members.sparkSession.createDataFrame(query_sample), k + 1
    )
    return [
        (row.query_id, row.cell)
        for row in exact_neighbours.collect()
        if row.id != row.query_id
    ]


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of the ``n`` highest scores in each row, highest first."""
    n = min(n, scores.shape[1])
    indices = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    return np.take_along_axis(
        indices,
        np.argsort(-np.take_along_axis(scores, indices, axis=1), axis=1),
        axis=1,
    )
