"""Shared helpers for operators on a corpus: a DataFrame with an integer ``doc_id`` and a ``text`` column.

All operators follow these conventions:

- Null text is treated as empty, and empty input gives an empty result.
- Each text, however long, is processed in full by one task, which needs enough memory for several copies of it.
- Rows are keyed by id and text hash, so different texts that share an id remain distinct.
  Rows with the same id tie in the ordering, and null ids sort last.
- Other columns pass through, unless a result column with the same name overwrites them.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from shoplake.operators import bloom
from shoplake.runtime import fits_broadcast, scratch_table, setting

DOC_KEY = ["doc", "version"]
NULL_ID_SENTINEL = 2**63 - 1

# Approximate bytes of text per kernel call, small enough to keep the working arrays in the CPU cache.
SLICE_BYTES = 1 << 18
# Maximum size of a broadcast Bloom filter: 32 MB, enough for 16 million rows.
MAX_SIEVE_BLOCKS = 8192


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def row_key() -> list[Column]:
    """Return the expressions that compute the ``DOC_KEY`` columns for a corpus row."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)),
        F.xxhash64(text_bytes()),
    ]


def select_with_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select only the ``DOC_KEY`` columns and the given ``columns``."""
    return docs.select(
        *(
            value.alias(name)
            for name, value in [*zip(DOC_KEY, row_key()), *columns.items()]
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    name = unique_column_name(df, "result")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def split_by_bloom_filter(
    docs: DataFrame, notes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that may match ``notes``, a materialized table keyed by ``DOC_KEY``, and the rest.

    The Bloom filter is applied map-side, so the rest need not be shuffled. All rows are treated as possible matches
    if ``notes`` is small enough for a broadcast join, or so large that its Bloom filter cannot be broadcast.
    """
    if (
        fits_broadcast(notes)
        or (n_blocks := bloom.required_block_count(notes.count())) > MAX_SIEVE_BLOCKS
    ):
        return docs, docs.limit(0)
    block = unique_column_name(docs, "block")
    bits = unique_column_name(docs, "bits")
    key = F.xxhash64(*row_key())
    bloom_df = materialize(
        bloom.build_bloom_filter(
            bloom.assign_blocks(
                notes.select(F.xxhash64(*DOC_KEY).alias("key")), n_blocks
            )
        )
    )
    probes = docs.withColumn(block, bloom.block_for_key(key, n_blocks))
    probes = probes.join(F.broadcast(bloom_df.toDF(block, bits)), block, "left")
    might_match = F.coalesce(bloom.admits(F.col(bits), key), F.lit(False))
    return probes.filter(might_match).drop(block, bits), probes.filter(
        ~might_match
    ).drop(block, bits)


def join_annotations(
    docs: DataFrame,
    notes: DataFrame,
    result_fn: Callable[[Column], Column],
    sparse: bool = False,
) -> DataFrame:
    """Left-join ``notes`` to ``docs`` and add the fields of ``result_fn(annotation)`` as columns.

    ``notes`` must have at most one row per ``DOC_KEY``. Its other columns form the annotation struct, which is null
    for unmatched documents. Set ``sparse`` when ``notes`` is a materialized table that omits most documents, so that
    those can bypass the join.
    """
    join_keys = [unique_column_name(docs, name) for name in DOC_KEY]
    note_col = unique_column_name(docs, "note")
    candidates, unmatched = (
        split_by_bloom_filter(docs, notes) if sparse else (docs, None)
    )
    notes = notes.select(
        *DOC_KEY, F.struct(*(c for c in notes.columns if c not in DOC_KEY))
    ).toDF(*join_keys, note_col)
    annotated = (
        candidates.withColumns(dict(zip(join_keys, row_key())))
        .join(notes, join_keys, "left")
        .drop(*join_keys)
    )
    if sparse:
        annotated = annotated.union(unmatched.withColumn(note_col, F.lit(None)))
    return with_struct_fields(annotated, result_fn(F.col(note_col))).drop(note_col)


def apply_preserving_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` to filter rows or rewrite ``text``, preserving all other columns even if their names collide."""
    packed = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    columns = (
        F.col(name) if name == "text" else F.col("others")[name].alias(name)
        for name in docs.columns
    )
    return step(packed).select(*columns)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which a completed write deletes its shuffle files, since no retry can need them."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back."""
    with shuffle_cleanup(df.sparkSession):
        return scratch_table(df, compression="zstd")


def make_text_udf(
    kernel: Callable[..., pa.Array],
    return_type: str | pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF. The kernel takes Arrow arrays, the first of which holds the texts."""
    spark_type = (
        DataType.fromDDL(return_type)
        if isinstance(return_type, str)
        else from_arrow_type(return_type)
    )
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        chunks = (
            kernel(*(column[rows] for column in columns))
            for rows in _iter_slices(columns[0], slice_bytes)
        )
        return pa.chunked_array(
            [chunk.cast(arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply_kernel, spark_type).asNondeterministic()


def map_texts(
    df: DataFrame,
    column: str,
    kernel: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Map ``kernel`` over slices of ``df`` bounded by the byte size of ``column``. It must yield dicts of columns."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _iter_slices(batch[column]):
                for columns in kernel(batch[rows]):
                    yield pa.record_batch(
                        {name: columns[name] for name in arrow_schema.names}
                    ).cast(arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def _iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = [
        *np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])
