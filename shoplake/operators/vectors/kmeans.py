"""Distributed k-means on L2-normalized embeddings. Only per-cluster results are collected to the driver."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.vectors.embeddings import (
    as_list_array,
    as_matrix,
    pieces,
    normalize_rows,
)

RESTARTS = 8
SEEDING_VECTORS_PER_CLUSTER = 200
SEEDING_PASSES = 25


class Clusters(NamedTuple):
    """Non-empty clusters after one iteration, with the centres used for assignment and the resulting means."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    n_moved: int


def fit_clusters(
    vectors: DataFrame, k: int, tolerance: float = 0.005, max_iter: int = 200
) -> Clusters | None:
    """Fit up to ``k`` clusters, iterating until at most a ``tolerance`` fraction of vectors is reassigned.

    Runs several initializations on a fixed-size sample, then refines the best one on the full dataset.
    Returns ``None`` if the input is empty.
    """
    n_vectors = vectors.count()
    if not n_vectors:
        return None
    sample = sample_vectors(vectors, SEEDING_VECTORS_PER_CLUSTER * k / n_vectors)
    clusters = lloyd_pass(vectors, _best_initial_centres(sample, k))
    for _ in range(max_iter):
        next_clusters = lloyd_pass(vectors, clusters.means, previous=clusters.centres)
        if next_clusters.n_moved <= tolerance * n_vectors:
            return clusters
        clusters = next_clusters
    raise RuntimeError(f"the clusters have not settled after {max_iter} passes")


def assign_clusters(vectors: DataFrame, clusters: Clusters | None) -> DataFrame:
    """Return each vector's ``id``, assigned ``cluster`` and ``distance`` to the cluster mean."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = normalize_rows(as_matrix(batch))
            labels = nearest_centre(points, clusters.centres)
            distances = np.linalg.norm(points - clusters.means[labels], axis=1)
            yield pa.record_batch(
                {"id": batch["id"], "cluster": labels, "distance": distances}
            )

    return vectors.mapInArrow(
        assign_partition, "id bigint, cluster int, distance double"
    )


def lloyd_pass(
    vectors: DataFrame, centres: np.ndarray, previous: np.ndarray | None = None
) -> Clusters:
    """Run one Lloyd iteration from ``centres``, counting reassignments relative to the ``previous`` centres."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), centres.shape[1] + 2))
        for batch in batches:
            points = normalize_rows(as_matrix(batch))
            labels = nearest_centre(points, centres)
            reassigned = labels != (
                labels if previous is None else nearest_centre(points, previous)
            )
            sums += _sum_by_cluster(
                np.column_stack([points, np.ones(len(points)), reassigned]),
                labels,
                len(centres),
            )
        non_empty = np.flatnonzero(sums[:, -2])
        yield pa.record_batch(
            {"cluster": non_empty, "sums": as_list_array(sums[non_empty])}
        )

    sum_sql = ", ".join(f"sum(sums[{i}])" for i in range(centres.shape[1] + 2))
    partials = vectors.select("embedding").mapInArrow(
        compute_partial_sums, "cluster bigint, sums array<double>"
    )
    totals = (
        partials.groupBy("cluster")
        .agg(F.expr(f"array({sum_sql})").alias("embedding"))
        .toArrow()
        .sort_by("cluster")
    )
    sums = as_matrix(totals)
    sizes = sums[:, -2].astype(np.int64)
    return Clusters(
        centres[totals["cluster"].to_numpy()],
        sums[:, :-2] / sizes[:, None],
        sizes,
        int(sums[:, -1].sum()),
    )


def sample_vectors(vectors: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample by id hash, so the result is deterministic regardless of row order or partitioning."""
    return vectors.filter(
        F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) < fraction * 2.0**53
    )


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    offsets = (centres * centres).sum(axis=1) / 2
    nearest = [
        (points[chunk] @ centres.T - offsets).argmax(axis=1)
        for chunk in pieces(len(points), len(centres))
    ]
    return np.concatenate(nearest).astype(np.int32)


def local_kmeans(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Fit up to ``k`` centres on an in-memory sample within a single task."""
    centres = _kmeans_plus_plus(points, k, np.random.default_rng(seed))
    for _ in range(SEEDING_PASSES):
        labels = nearest_centre(points, centres)
        sizes = np.bincount(labels, minlength=len(centres))
        centres = (
            _sum_by_cluster(points, labels, len(centres))[sizes > 0]
            / sizes[sizes > 0, None]
        )
    return centres


def _sum_by_cluster(values: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    return np.column_stack([np.bincount(labels, column, k) for column in values.T])


def _best_initial_centres(sample: DataFrame, k: int) -> np.ndarray:
    def run_restart(rows: pa.Table) -> pa.Table:
        points = normalize_rows(as_matrix(rows.sort_by("id")))
        centres = local_kmeans(points, k, seed=rows["start"][0].as_py())
        inertia = ((points - centres[nearest_centre(points, centres)]) ** 2).sum()
        return pa.table({"error": [inertia], "centres": [centres.tolist()]})

    replicas = sample.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.lit(RESTARTS)))
    ).repartition(RESTARTS, "start")
    results = replicas.groupBy("start").applyInArrow(
        run_restart, "error double, centres array<array<double>>"
    )
    return np.array(min(results.collect()).centres)


def _kmeans_plus_plus(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates weighted by squared distance and keeps the one that minimizes inertia.
    """
    centres = [points[rng.integers(len(points))]]
    min_sq_dists = ((points - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k and min_sq_dists.max() > 1e-12:
        candidates = points[
            rng.choice(len(points), 4, p=min_sq_dists / min_sq_dists.sum())
        ]
        centres.append(
            candidates[
                np.minimum(min_sq_dists, 2 - 2 * candidates @ points.T)
                .sum(axis=1)
                .argmin()
            ]
        )
        min_sq_dists = np.minimum(
            min_sq_dists, ((points - centres[-1]) ** 2).sum(axis=1)
        )
    return np.array(centres)
