"""Conflict resolution for bulk inserts with multiple unique keys, equivalent to inserting row by row.

A candidate row (an offer) rejected on one key does not reserve its other keys, so decisions can form dependency
chains of any length. Pending candidates are therefore range-partitioned by insertion order into blocks of bounded
size. Each task scans its block sequentially and defers only rows that depend on an earlier block. The first block has
no such dependency, so each round resolves at least one whole block of even the longest chain, and usually nearly all
rows.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup
from shoplake.operators.ranking import number_rows, top_k_per_group
from shoplake.runtime import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    scratch_table,
    compute_partition_count,
)

# A single column or a composite unique key.
UniqueKey = str | Sequence[str]

OFFERS_PER_BLOCK = 500_000
ROUNDS_PER_COMPACTION = 16
PRIORITY_COLUMN = "__turn"


class UnresolvedConflictsError(RuntimeError):
    """Raised when candidate rows are still pending after the maximum number of rounds."""


def admitted_rows(
    target: DataFrame,
    offers: DataFrame,
    keys: Sequence[UniqueKey],
    order_by: Sequence[str],
    offers_per_block: int = OFFERS_PER_BLOCK,
    max_rounds: int | None = None,
) -> DataFrame:
    """Return the ``offers`` that do not conflict with ``target`` or an earlier accepted row on any of ``keys``.

    ``order_by`` should have no ties. A key containing a null never conflicts, and ``target`` may already contain
    duplicate keys. Resolution is eager and raises ``UnresolvedConflictsError`` if it needs more than ``max_rounds``.
    """
    key_exprs = {f"__key{i}": _key_expression(key) for i, key in enumerate(keys)}
    if not key_exprs:
        return offers
    has_any_key = reduce(or_, (key_expr.isNotNull() for key_expr in key_exprs.values()))
    # Deduplicate on all keys: later duplicates are rejected whether or not the first row is accepted.
    candidates = top_k_per_group(
        offers.filter(has_any_key).withColumns(key_exprs),
        list(key_exprs),
        order_by,
        1,
        PRIORITY_COLUMN,
    )
    candidates = checkpoint(candidates.drop(PRIORITY_COLUMN))
    for name, key_expr in key_exprs.items():
        candidates = lookup(
            candidates,
            target.select(key_expr.alias(name)).distinct(),
            name,
            "left_anti",
            order_by,
        )
    candidates = number_rows(candidates, order_by, PRIORITY_COLUMN)
    # Salt null keys with the row's unique priority so they neither conflict nor cause skew.
    salted_keys = (
        F.struct(
            name, F.when(F.isnull(name), F.col(PRIORITY_COLUMN)).alias(PRIORITY_COLUMN)
        ).alias(name)
        for name in key_exprs
    )
    accepted = _resolve_accepted_priorities(
        candidates.select(PRIORITY_COLUMN, *salted_keys), offers_per_block, max_rounds
    )
    return (
        candidates.join(accepted, PRIORITY_COLUMN, "left_semi")
        .select(*offers.columns)
        .unionByName(offers.filter(~has_any_key))
    )


def find_first_conflicts(
    target: DataFrame, offers: DataFrame, keys: Sequence[UniqueKey], id_column: str
) -> DataFrame:
    """Find the lowest-``id`` row of ``target`` that conflicts with each row of ``offers`` on any of ``keys``.

    Returns each conflicting candidate's ``id_column``, the target row's id as ``holder_id``, the ``shared_keys`` in
    alphabetical order, and ``is_repeat``, which is true if that row matches all of the candidate's null-free keys.
    The target is aggregated to one row per key value before the join.
    """
    if not keys:
        raise ValueError("name at least one unique key")
    n_keys = sum(_key_expression(key).isNotNull().cast("int") for key in keys).alias(
        "n_keys"
    )

    def find_key_conflicts(key: UniqueKey) -> DataFrame:
        key_expr = _key_expression(key).alias("value")
        conflict = F.struct(
            "holder", F.lit("+".join(_key_column_names(key))).alias("key")
        )
        existing_keys = target.groupBy(key_expr).agg(F.min("id").alias("holder"))
        candidate_keys = offers.select(
            F.col(id_column).alias(PRIORITY_COLUMN), key_expr, n_keys
        ).dropna(subset="value")
        return lookup(
            candidate_keys, existing_keys, "value", spread_by=[PRIORITY_COLUMN]
        ).select(PRIORITY_COLUMN, "n_keys", conflict.alias("clash"))

    by_candidate = reduce(DataFrame.union, map(find_key_conflicts, keys)).groupBy(
        PRIORITY_COLUMN, "n_keys"
    )
    first_conflict_id = F.col("clashes")[0]["holder"]
    shared_keys = F.filter(
        "clashes", lambda conflict: conflict["holder"] == first_conflict_id
    )["key"]
    return by_candidate.agg(
        F.sort_array(F.collect_list("clash")).alias("clashes")
    ).select(
        F.col(PRIORITY_COLUMN).alias(id_column),
        first_conflict_id.alias("holder_id"),
        F.array_join(shared_keys, ",").alias("shared_keys"),
        (F.size(shared_keys) == F.col("n_keys")).alias("is_repeat"),
    )


def _key_column_names(key: UniqueKey) -> Sequence[str]:
    return [key] if isinstance(key, str) else key


def _key_expression(key: UniqueKey) -> Column:
    columns = [F.col(name) for name in _key_column_names(key)]
    return (
        columns[0]
        if len(columns) == 1
        else F.when(reduce(and_, map(F.isnotnull, columns)), F.struct(*columns))
    )


def _resolve_accepted_priorities(
    offers: DataFrame, offers_per_block: int, max_rounds: int | None
) -> DataFrame:
    keys = offers.columns[1:]
    accepted = offers.select(PRIORITY_COLUMN).limit(0)
    n_rounds = 0
    offers, n_pending = checkpoint_with_count(offers)
    n_blocks = compute_partition_count(offers.sparkSession, n_pending, offers_per_block)
    while n_pending:
        if n_rounds == max_rounds:
            raise UnresolvedConflictsError(
                f"{n_pending} offers are still open after {n_rounds} rounds"
            )
        round_results, metrics = checkpoint_with_metrics(
            _resolve_round(offers, keys, n_blocks),
            scratch_table,
            n_open=F.count_if("is_open"),
        )
        newly_accepted = round_results.filter("NOT is_open")
        n_rounds = n_rounds + 1
        accepted = accepted.union(newly_accepted.select(PRIORITY_COLUMN))
        if not metrics["n_open"]:
            break
        if n_rounds % ROUNDS_PER_COMPACTION == 0:
            accepted = checkpoint(accepted)
        offers = round_results.filter("is_open")
        for key in keys:
            offers = lookup(
                offers, newly_accepted.select(key), key, "left_anti", [PRIORITY_COLUMN]
            )
        offers, n_pending = checkpoint_with_count(offers.select(PRIORITY_COLUMN, *keys))
        n_blocks = math.ceil(n_pending / offers_per_block)
    return accepted


def _resolve_round(offers: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    """Run one resolution round, dropping rejected rows and marking the rest as pending (``is_open``) or accepted.

    Each key value is replaced by the priority of its first occurrence, so a task can tell whether it also appears
    in an earlier block.
    """
    blocks = offers
    for key in keys:
        first_occurrences = offers.groupBy(key).agg(
            F.min(PRIORITY_COLUMN).alias("first")
        )
        blocks = (
            lookup(blocks, first_occurrences, key, spread_by=[PRIORITY_COLUMN])
            .withColumn(key, F.col("first"))
            .drop("first")
        )
    blocks = (
        blocks.select(PRIORITY_COLUMN, *keys)
        .repartitionByRange(n_blocks, PRIORITY_COLUMN)
        .sortWithinPartitions(PRIORITY_COLUMN)
    )
    return blocks.mapInArrow(
        _resolve_block,
        "".join(f"{name} long, " for name in blocks.columns) + "is_open boolean",
    )


def _resolve_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    accepted_keys = set()
    pending_keys = set()
    block_start = math.inf
    for batch in batches:
        is_pending = []
        for priority, *key_values in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            block_start = min(block_start, priority)
            row_keys = list(enumerate(key_values))
            if not accepted_keys.isdisjoint(row_keys):
                is_pending.append(None)
                continue
            is_pending.append(
                not pending_keys.isdisjoint(row_keys) or min(key_values) < block_start
            )
            (pending_keys if is_pending[-1] else accepted_keys).update(row_keys)
        statuses = pa.array(is_pending, pa.bool_())
        yield batch.append_column("is_open", statuses).filter(statuses.is_valid())
