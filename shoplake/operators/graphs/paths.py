"""Shortest paths over a block-partitioned graph.

In each step, a task relaxes the edges within its block and sends messages for outside nodes to
their home blocks (Tian et al., "From 'think like a vertex' to 'think like a graph'", 2013). The
number of Spark steps is thus the number of blocks a path crosses, not its number of edges, and only
blocks that received a message are active in a step.

Edges must have a unique ``edge_id`` and a finite, non-negative ``cost``. Sources have
``search, node, cost``; within a search, each node gets the minimum cost over all sources.
"""

import math
import sys
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from shoplake.functions.constants import typed_literal
from shoplake.operators.graphs.blocks import BlockGraph, make_block_checkpointer
from shoplake.operators.graphs.relaxation import (
    LABEL_SCHEMA,
    BLOCK_LABELS_SCHEMA,
    ROUTE_TRACE_SCHEMA,
    relax_block,
    walk_back,
)
from shoplake.runtime import checkpoint, checkpoint_with_metrics, pin, scratch_table

SEARCHES_PER_TASK = 128
ROUTES_PER_TASK = 10_000
# Compaction rewrites the state as a table, which drops superseded labels and resets size estimates.
STEPS_PER_COMPACTION = 8
MAX_STEPS = 10_000
NO_LIMIT = sys.float_info.max


class ConvergenceError(RuntimeError):
    """Raised when path costs do not converge within the maximum number of steps."""


def find_shortest_paths(
    graph: BlockGraph,
    sources: DataFrame,
    limit: float = NO_LIMIT,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return the minimum ``cost``, ``predecessor`` and ``origin`` per ``search`` and ``node`` within cost ``limit``."""
    labels = _best_labels(
        _relax_until_converged(graph, sources, limit, max_steps), "search"
    )
    return labels.select("search", "node", "cost", "predecessor", "origin")


def find_shortest_routes(
    graph: BlockGraph,
    sources: DataFrame,
    targets: DataFrame,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return the minimum ``cost`` and its ``route`` of edge ids per ``search`` and reachable ``target``.

    ``targets`` is a column of nodes. Once costs converge, each route is traced back from its target, block by block.
    """
    labels = _relax_until_converged(graph, sources, NO_LIMIT, max_steps)
    target_labels = _best_labels(labels, "search").join(
        targets.toDF("node"), "node", "left_semi"
    )
    traces = target_labels.select(
        "search", "node", "cost", "block", "node", F.array().cast("array<bigint>")
    )
    traces = traces.toDF(*ROUTE_TRACE_SCHEMA.names)
    completed = []
    while True:
        traces, task_counts = _checkpoint_and_plan_tasks(
            traces, F.array("block"), graph.n_blocks, "target", ROUTES_PER_TASK
        )
        completed.append(traces.filter(F.col("block").isNull()))
        if not any(task_counts):
            return reduce(DataFrame.union, completed).drop("block", "node")
        if len(completed) % STEPS_PER_COMPACTION == 0:
            traces = checkpoint(traces)
        traces = _cogroup_by_block(
            traces, labels, task_counts, "target", "search"
        ).applyInArrow(walk_back, ROUTE_TRACE_SCHEMA)


def _relax_until_converged(
    graph: BlockGraph, sources: DataFrame, limit: float, max_steps: int
) -> DataFrame:
    """Run relaxation steps until no messages remain, and return the labels of each block's own nodes."""
    initial_label = F.struct("node", "cost", "node", *[F.lit(None)] * 3).cast(
        LABEL_SCHEMA
    )
    source_groups = sources.join(graph.homes, "node").groupBy(
        "search", "first_block", "last_block"
    )
    home_blocks = F.sequence("first_block", "last_block")
    updates = source_groups.agg(F.collect_list(initial_label).alias("labels"))
    updates, task_counts = _checkpoint_and_plan_tasks(
        updates, home_blocks, graph.n_blocks, "search", SEARCHES_PER_TASK
    )

    state = sources.sparkSession.createDataFrame([], BLOCK_LABELS_SCHEMA).limit(0)
    checkpoint_by_block = make_block_checkpointer(sources.sparkSession, graph.n_blocks)
    for step in range(1, max_steps + 1):
        if not any(task_counts):
            break
        if step % STEPS_PER_COMPACTION == 0:
            state = _compacted(state)
        messages = updates.select(
            F.explode(home_blocks).alias("block"), "search", "labels"
        )
        cogrouped = _cogroup_by_block(
            state.unionByName(messages, allowMissingColumns=True),
            graph.blocks,
            task_counts,
            "search",
        )
        updates = cogrouped.applyInArrow(
            lambda labels, block: relax_block(labels, block, step, limit),
            BLOCK_LABELS_SCHEMA,
        )
        updates, task_counts = _checkpoint_and_plan_tasks(
            updates,
            home_blocks,
            graph.n_blocks,
            "search",
            SEARCHES_PER_TASK,
            checkpoint_by_block,
        )
        state = state.union(updates)
    if any(task_counts):
        raise ConvergenceError(f"least paths are not final after {max_steps} steps")
    return state.filter(F.col("first_block").isNull())


def _checkpoint_and_plan_tasks(
    df: DataFrame,
    dst_blocks: Column,
    n_blocks: int,
    item_column: str,
    items_per_task: int,
    checkpoint_fn: Callable = pin,
) -> tuple[DataFrame, list[int]]:
    """Checkpoint ``df`` and estimate how many tasks each block needs for the rows that ``dst_blocks`` routes to it."""
    n_items = F.approx_count_distinct(item_column, 0.2)
    df, metrics = checkpoint_with_metrics(
        df, checkpoint_fn, destinations=F.collect_set(dst_blocks), n_items=n_items
    )
    if metrics["n_items"] < items_per_task:
        item_counts = {
            block: 1 for blocks in metrics["destinations"] for block in blocks
        }
    else:
        item_counts = dict(
            df.select(F.explode(dst_blocks).alias("block"), item_column)
            .groupBy("block")
            .agg(n_items)
            .collect()
        )
    return df, [
        math.ceil(item_counts.get(block, 0) / items_per_task)
        for block in range(n_blocks)
    ]


def _cogroup_by_block(
    work_items: DataFrame,
    block_data: DataFrame,
    task_counts: list[int],
    item_column: str,
    *extra_keys: str,
) -> PandasCogroupedOps:
    """Cogroup by block, salting ``work_items`` by ``item_column`` and replicating ``block_data`` to the block's tasks."""
    n_tasks = typed_literal(task_counts, "array<int>")[F.col("block")]
    work_items = work_items.filter(n_tasks > 0).withColumn(
        "task", F.pmod(F.hash(item_column), n_tasks)
    )
    block_data = block_data.filter(n_tasks > 0).withColumn(
        "task", F.explode(F.sequence(F.lit(0), n_tasks - 1))
    )
    return work_items.groupBy("block", "task", *extra_keys).cogroup(
        block_data.groupBy("block", "task", *extra_keys)
    )


def _best_labels(state: DataFrame, *key: str) -> DataFrame:
    """Return the latest label per ``key`` and node. Labels only ever improve, so the latest is the best."""
    labels = state.select("*", F.inline("labels")).drop("labels")
    latest_values = [
        F.max_by(name, "step").alias(name)
        for name in labels.columns
        if name not in (*key, "node")
    ]
    return labels.groupBy(*key, "node").agg(*latest_values)


def _compacted(state: DataFrame) -> DataFrame:
    key = ["block", "search", "first_block", "last_block"]
    labels = F.collect_list(F.struct(*LABEL_SCHEMA.names)).alias("labels")
    best = (
        _best_labels(state, *key).groupBy(*key).agg(F.max("step").alias("step"), labels)
    )
    return scratch_table(best.select(*BLOCK_LABELS_SCHEMA.names), partition_by="block")
