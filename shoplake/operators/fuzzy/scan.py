"""Broadcast similarity join of a small batch of sets against a large table, in one pass without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Approximate number of pairs for which a task counts overlaps at a time.
PAIRS_PER_CHUNK = 1 << 18


def broadcast_similarity_join(
    small_df: DataFrame, large_df: DataFrame, threshold: float
) -> DataFrame:
    """Join two ``id, grams`` tables, returning the ``left_id, right_id`` pairs with ``similarity`` >= ``threshold``.

    ``small_df`` is broadcast, so the caller must check its size first.
    """
    broadcast_sets = small_df.sparkSession.sparkContext.broadcast(small_df.toArrow())

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _InvertedIndex(broadcast_sets.value)
        chunk_size = PAIRS_PER_CHUNK // (broadcast_sets.value.num_rows + 1) + 1
        for batch in batches:
            matches = [
                index.matches(batch.slice(start, chunk_size), threshold)
                for start in range(0, batch.num_rows, chunk_size)
            ]
            yield from pa.concat_tables(matches).combine_chunks().to_batches()

    id_schema = (
        StructType()
        .add("left_id", small_df.schema["id"].dataType)
        .add("right_id", large_df.schema["id"].dataType)
    )
    return large_df.mapInArrow(match_batches, id_schema.add("similarity", "double"))


class _InvertedIndex:
    """An index from each element to the sets that contain it."""

    def __init__(self, sets: pa.Table):
        self.ids = sets["id"]
        self.sizes = pc.list_value_length(sets["grams"]).to_numpy()
        encoded = pc.list_flatten(sets["grams"]).combine_chunks().dictionary_encode()
        self.elements = encoded.dictionary
        codes = encoded.indices.to_numpy()
        self.holders = pc.list_parent_indices(sets["grams"]).to_numpy()[codes.argsort()]
        self.n_holders = np.bincount(codes)
        self.ends = self.n_holders.cumsum()

    def matches(self, sets: pa.RecordBatch, threshold: float) -> pa.Table:
        codes = pc.index_in(pc.list_flatten(sets["grams"]), self.elements)
        matched_codes = codes.drop_null().to_numpy()
        n_postings = self.n_holders[matched_codes]
        right_idx = (
            pc.list_parent_indices(sets["grams"])
            .filter(codes.is_valid())
            .to_numpy()
            .repeat(n_postings)
        )
        left_idx = self.holders[
            np.arange(len(right_idx))
            + (self.ends[matched_codes] - n_postings.cumsum()).repeat(n_postings)
        ]

        shape = sets.num_rows, len(self.sizes)
        overlaps = np.bincount(
            right_idx * shape[1] + left_idx, minlength=shape[0] * shape[1]
        ).reshape(shape)
        similarity = overlaps / (
            pc.list_value_length(sets["grams"]).to_numpy()[:, None]
            + self.sizes
            - overlaps
        )
        right_idx, left_idx = np.nonzero(similarity >= threshold)
        id_columns = {
            "left_id": self.ids.take(left_idx),
            "right_id": sets["id"].take(right_idx),
        }
        return pa.table({**id_columns, "similarity": similarity[right_idx, left_idx]})
