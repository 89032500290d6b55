"""Exact nearest-neighbour search by cosine similarity.

Queries have columns ``query_id, embedding`` and the corpus has ``id, embedding``; all vectors must be
valid. If both have a ``label`` column, a query with a non-null label matches only rows with that label.
Results contain ``query_id``, ``position``, ``similarity`` and the remaining corpus columns. Ties are
broken by lowest ``id``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.operators.joins import lookup
from shoplake.operators.ranking import top_k_per_group
from shoplake.operators.vectors.embeddings import as_matrix, pieces, normalize_rows
from shoplake.runtime import checkpoint_with_count

VECTORS_PER_TASK = 8192
MAX_BROADCAST_CELLS = 1 << 16

# Larger than the rounding error of a matrix product, so candidate selection never drops a tie.
SHORTLIST_MARGIN = 1e-12

TILE_KEY = ["cell", "across", "down"]


def vector_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    vectors_per_task: int = VECTORS_PER_TASK,
) -> DataFrame:
    """Return the ``k`` nearest corpus rows for each query.

    Batches of up to ``vectors_per_task`` queries are broadcast, so the corpus is scanned without a
    shuffle. Larger batches use a tiled cross join with the corpus.
    """
    query_batch = queries.limit(vectors_per_task + 1).toArrow()
    if query_batch.num_rows > vectors_per_task:
        corpus, queries = (df.withColumn("cell", F.lit(0)) for df in (corpus, queries))
        return top_k_in_cells(corpus, queries, k, vectors_per_task)
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(query_batch)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from best_matches(
                broadcast_queries.value, pa.table(batch), k
            ).to_batches()

    return rank_matches(corpus.mapInArrow(search_partition, _match_schema(corpus)), k)


def top_k_in_cells(
    corpus: DataFrame,
    probes: DataFrame,
    k: int,
    vectors_per_task: int = VECTORS_PER_TASK,
) -> DataFrame:
    """Return the ``k`` nearest rows for each query within the cells it probes.

    Both inputs must have a ``cell`` column. Cells with many corpus rows or queries are split into
    tiles of at most roughly ``vectors_per_task`` vectors from each input.
    """

    def count_buckets(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / vectors_per_task).alias(axis)
        )

    grid, n_cells = checkpoint_with_count(
        count_buckets(corpus, "across").join(count_buckets(probes, "down"), "cell")
    )

    def group_by_tile(
        df: DataFrame, key: str, axis: str, other_axis: str
    ) -> GroupedData:
        with_grid = (
            df.join(F.broadcast(grid), "cell")
            if n_cells <= MAX_BROADCAST_CELLS
            else lookup(df, grid, "cell")
        )
        bucketed = with_grid.withColumn(axis, F.pmod(F.xxhash64(key), F.col(axis)))
        return bucketed.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.col(other_axis) - 1))
        ).groupBy(*TILE_KEY)

    tiles = group_by_tile(probes, "query_id", "down", "across").cogroup(
        group_by_tile(corpus, "id", "across", "down")
    )
    matches = tiles.applyInArrow(
        lambda queries, tile: best_matches(queries, tile.drop_columns(TILE_KEY), k),
        _match_schema(corpus.drop("cell")),
    )
    return rank_matches(matches, k)


def _match_schema(corpus: DataFrame) -> StructType:
    passthrough_fields = [
        field for field in corpus.schema if field.name not in ("embedding", "label")
    ]
    return (
        StructType(passthrough_fields)
        .add("query_id", "long")
        .add("similarity", "double")
    )


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar ``matches`` per query, with their rank in ``position``."""
    return top_k_per_group(matches, ["query_id"], [F.desc("similarity"), "id"], k)


def best_matches(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches per query within one batch of the corpus."""
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if queries.num_rows and corpus.num_rows:
        query_matrix = as_matrix(queries)
        corpus_matrix = as_matrix(corpus)
        ids = corpus["id"].to_numpy()
        normalized_corpus = normalize_rows(corpus_matrix).T
        for chunk in pieces(len(query_matrix), len(corpus_matrix)):
            scores = normalize_rows(query_matrix[chunk]) @ normalized_corpus
            if "label" in queries.column_names:
                scores[
                    _label_mismatch_mask(queries["label"][chunk], corpus["label"])
                ] = -np.inf
            kth_score = np.partition(scores, -min(k, len(corpus_matrix)), axis=1)[
                :, [-min(k, len(corpus_matrix))]
            ]
            query_idx, corpus_idx = np.nonzero(scores > kth_score - SHORTLIST_MARGIN)
            similarity = cosine_similarities(
                query_matrix[chunk], query_idx, corpus_matrix, corpus_idx
            )
            order = np.lexsort((ids[corpus_idx], -similarity, query_idx))
            top_k = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            results.append(
                (query_idx[top_k] + chunk.start, corpus_idx[top_k], similarity[top_k])
            )
    query_idx, corpus_idx, similarity = map(np.concatenate, zip(*results))
    matches = corpus.select(
        [name for name in corpus.column_names if name not in ("embedding", "label")]
    ).take(corpus_idx)
    return matches.append_column(
        "query_id", queries["query_id"].take(query_idx)
    ).append_column("similarity", [similarity])


def cosine_similarities(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each given pair of rows.

    Unlike a matrix product, this sums in a fixed order, so identical vectors tie exactly regardless of position.
    """
    dot_products = sum(a[left_idx] * b[right_idx] for a, b in zip(left.T, right.T))
    left_norms, right_norms = (
        np.sqrt(sum(column * column for column in matrix.T)) for matrix in (left, right)
    )
    return dot_products / (left_norms[left_idx] * right_norms[right_idx])


def _label_mismatch_mask(
    wanted: pa.ChunkedArray, labels: pa.ChunkedArray
) -> np.ndarray:
    unique_labels = pc.unique(wanted.drop_null())
    query_codes, corpus_codes = (
        pc.index_in(col, unique_labels).fill_null(-1).to_numpy()
        for col in (wanted, labels)
    )
    return (query_codes[:, None] >= 0) & (query_codes[:, None] != corpus_codes)
