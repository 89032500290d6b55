"""Row numbering and top-k without shuffling a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.constants import typed_literal
from shoplake.runtime import pin

SortOrder = Sequence[Column | str]

RUN_COLUMN = "__run"


def number_rows(
    df: DataFrame, order: SortOrder, name: str = "position", start: int = 1
) -> DataFrame:
    """Sort ``df`` and assign consecutive row numbers from ``start``. ``order`` should have no ties.

    If ``order`` is empty, rows are numbered in their current order. Each partition is numbered independently
    and offset by the number of preceding rows, so only one count per partition is collected. The checkpoint
    keeps the numbers stable across retries.
    """
    id_columns = {
        name: F.monotonically_increasing_id(),
        RUN_COLUMN: F.spark_partition_id(),
    }
    indexed_df = pin((df.orderBy(*order) if order else df).withColumns(id_columns))
    offsets = [start] * max(indexed_df.rdd.getNumPartitions(), 1)
    if len(offsets) > 1:
        for partition_id, min_id, n_rows in sorted(
            indexed_df.groupBy(RUN_COLUMN).agg(F.min(name), F.count("*")).collect()
        ):
            offsets[partition_id] = start - min_id
            start += n_rows
    return indexed_df.withColumn(
        name, F.col(name) + typed_literal(offsets, "array<bigint>")[F.col(RUN_COLUMN)]
    ).drop(RUN_COLUMN)


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading ``position`` column. Each task keeps only its local top ``k``."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    k: int,
    name: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the column ``name``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(name, position).filter(F.col(name) <= k)
