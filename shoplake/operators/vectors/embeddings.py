"""Helpers for working with embeddings as Spark columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.schemas import VECTOR_SIZE

# Tasks compute matrix products in chunks of about this many elements.
MAX_MATMUL_ELEMENTS = 1 << 20


def filter_valid_vectors(df: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Keep rows whose ``embedding`` is a non-zero vector of exactly ``size`` finite values."""
    infinity = F.lit(float("inf")).cast("float")
    max_abs = F.greatest(
        F.abs(F.array_min("embedding")), F.abs(F.array_max("embedding"))
    )
    # array_contains returns null instead of false if the array contains a null. NaN compares greater than infinity.
    has_no_nulls = ~F.array_contains("embedding", infinity)
    return df.filter(
        (F.size("embedding") == size)
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < infinity)
    )


def as_matrix(rows: pa.Table | pa.RecordBatch, column: str = "embedding") -> np.ndarray:
    """Convert a vector column to a float64 matrix. Requires at least one row."""
    return (
        pc.list_flatten(rows[column])
        .to_numpy()
        .astype(np.float64)
        .reshape(rows.num_rows, -1)
    )


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def pieces(n_rows: int, n_columns: int) -> list[slice]:
    """Split rows into chunks whose product with ``n_columns`` vectors has about ``MAX_MATMUL_ELEMENTS`` elements."""
    chunk_size = max(1, MAX_MATMUL_ELEMENTS // n_columns)
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]
