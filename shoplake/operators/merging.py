"""Table merge operations: inserts with conflict handling and serial ids, updates, upserts and running totals."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.uuids import uuid5
from shoplake.operators.conflicts import UniqueKey, admitted_rows
from shoplake.operators.ranking import number_rows, top_k_per_group
from shoplake.runtime import fits_broadcast


def last_id(table: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if the table is empty."""
    return table.agg(F.max("id")).first()[0] or 0


def assign_ids(batch: DataFrame, after_id: int, order_by: Sequence[str]) -> DataFrame:
    """Assign consecutive ids to ``batch``, sorted by ``order_by`` and starting at ``after_id + 1``."""
    return number_rows(batch, order_by, "id", start=after_id + 1)


def assign_uuids(
    df: DataFrame,
    name_col: str | None = None,
    namespace: uuid.UUID = uuid.NAMESPACE_DNS,
) -> DataFrame:
    """Add a ``uuid`` column: the UUIDv5 of ``name_col`` if given and non-null, otherwise a random UUIDv4.

    Random UUIDs are not stable until the result is written.
    """
    return df.withColumn(
        "uuid",
        (
            F.coalesce(uuid5(F.col(name_col), namespace), F.uuid())
            if name_col
            else F.uuid()
        ),
    )


def filter_new_rows(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is not in ``table``. Keys in ``rows`` must be unique."""
    existing_keys = table.select(key)
    if not fits_broadcast(existing_keys) and fits_broadcast(rows.select(key)):
        # Semi-join first, because an anti-join alone would shuffle the whole table for a small batch.
        existing_keys = existing_keys.join(rows.select(key), key, "left_semi")
    return rows.join(existing_keys.distinct(), key, "left_anti").select(*rows.columns)


def absent_rows(
    target: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` that can be inserted without violating a unique constraint on ``key``.

    Existing rows take precedence, then the first batch row by ``order_by``. Null keys never conflict.
    """
    deduplicated = top_k_per_group(
        batch.filter(F.col(key).isNotNull()), [key], order_by, 1, name="__offer"
    )
    return filter_new_rows(target, deduplicated.drop("__offer"), key).unionByName(
        batch.filter(F.col(key).isNull())
    )


def insert_if_absent(
    target: DataFrame,
    batch: DataFrame,
    keys: str | Sequence[UniqueKey],
    order_by: Sequence[str],
) -> DataFrame:
    """Return ``target`` with ``batch`` inserted, using ON CONFLICT DO NOTHING semantics on one or more unique keys."""
    select_insertable = absent_rows if isinstance(keys, str) else admitted_rows
    return target.unionByName(
        select_insertable(target, batch, keys, order_by).select(*target.columns)
    )


def filter_by_keys(
    target: DataFrame, rows: DataFrame, key: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the ``target`` rows whose ``key`` is in ``rows`` (or is not, with ``left_anti``). The join is null-safe."""
    keys = rows.select(*key).toDF(*(f"__{name}" for name in key))
    return target.join(
        keys, [F.col(name).eqNullSafe(F.col(f"__{name}")) for name in key], how
    )


def upsert_rows(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``rows`` upserted by ``key``."""
    return filter_by_keys(target, rows, key, "left_anti").unionByName(rows)


def add_totals(
    totals: DataFrame, increments: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to ``totals``, summing every non-key column per ``key``."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in totals.dtypes
        if name not in key
    ]
    return totals.unionByName(increments).groupBy(*key).agg(*sums)


def compact_change_log(
    change_log: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compact a change log to one row per ``key``, tolerating out-of-order and duplicate rows.

    The log has ``update_id``, ``changed_at``, ``set_columns`` and the values. The result has the
    latest ``changed_at`` and, per column, the latest change that set it as a struct with a ``value``.
    This is a plain aggregation, so hot keys are reduced before the shuffle and ``change_log`` may be a stream.
    """

    def get_latest_change(name: str) -> Column:
        change = F.struct("changed_at", "update_id", F.col(name).alias("value"))
        return F.max(F.when(F.array_contains("set_columns", name), change)).alias(name)

    return change_log.groupBy(key).agg(
        F.max("changed_at").alias("changed_at"), *map(get_latest_change, columns)
    )


def update_rows(
    target: DataFrame,
    changes: DataFrame,
    key: str = "id",
    timestamp_col: str = "updated_at",
) -> DataFrame:
    """Apply the output of ``compact_change_log`` to ``target``.

    ``timestamp_col`` is updated on every matched row, even if no value changes.
    """
    columns = [name for name in changes.columns if name not in (key, "changed_at")]
    change = F.col("__change")
    values = {
        name: F.when(change[name].isNotNull(), change[name]["value"]).otherwise(
            F.col(name)
        )
        for name in columns
    }
    return (
        target.join(
            changes.select(key, F.struct("changed_at", *columns).alias("__change")),
            key,
            "left",
        )
        .withColumns(
            {**values, timestamp_col: F.coalesce(change["changed_at"], timestamp_col)}
        )
        .select(*target.columns)
    )
