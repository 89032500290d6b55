"""Spark runtime utilities: checkpointing, shared scratch space, size estimation and concurrency."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.constants import typed_literal
from shoplake.sources import files

# An input below this size per core is read by too few tasks to keep every core busy.
BYTES_PER_CORE = 64 << 20
# Below these thresholds, a separate task (rows) or a Parquet table (bytes) is not worth the overhead.
MIN_ROWS_PER_PARTITION = 15_000
MAX_PINNED_BYTES = 1 << 20

# The folder of each checkpoint created by this module, and the checkpoints in the innermost ``scratch_scope``.
_checkpoint_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch_scope", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shoplake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with Spark's native reliable checkpoint, preserving its partitions and their order."""
    get_checkpoint_root(df.sparkSession)
    checkpoint_df = df.checkpoint()
    return _track_checkpoint(
        checkpoint_df,
        checkpoint_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )


def scratch_table(
    df: DataFrame, compression: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``df`` as a Parquet table under the checkpoint root, deleted on process exit at the latest."""
    spark = df.sparkSession
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    df.write.parquet(checkpoint_dir, partitionBy=partition_by, compression=compression)
    fs, path = files.get_fs_and_path(spark, checkpoint_dir)
    if _scratch_scope.get() is None:
        fs.deleteOnExit(path)
    checkpoint_df = spark.read.schema(df.schema).parquet(checkpoint_dir)
    return _track_checkpoint(
        checkpoint_df.select(*df.columns) if partition_by else checkpoint_df,
        checkpoint_dir,
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` under the checkpoint root and truncate its lineage.

    Potentially large results are written as Parquet, which is compact and gives the optimizer the
    actual size. ``pin`` instead propagates a size estimate that multiplies with every join.
    """
    return pin(df) if estimated_bytes(df) <= MAX_PINNED_BYTES else scratch_table(df)


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the files of checkpoints that will not be read again. Untracked DataFrames are ignored."""
    for checkpoint_df in checkpoints:
        if checkpoint_dir := _checkpoint_dirs.pop(checkpoint_df, None):
            fs, path = files.get_fs_and_path(checkpoint_df.sparkSession, checkpoint_dir)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all checkpoints created inside the ``with`` block on exit."""
    checkpoints: list[DataFrame] = []
    token = _scratch_scope.set(checkpoints)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        release_checkpoints(*checkpoints)


def _track_checkpoint(checkpoint_df: DataFrame, checkpoint_dir: str) -> DataFrame:
    _checkpoint_dirs[checkpoint_df] = checkpoint_dir
    if (checkpoints := _scratch_scope.get()) is not None:
        checkpoints.append(checkpoint_df)
    return checkpoint_df


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set the session config ``name`` to ``value``, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def checkpoint_with_metrics(
    df: DataFrame,
    checkpoint_fn: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    checkpoint_df = checkpoint_fn(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpoint_df, observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    checkpoint_df, metrics = checkpoint_with_metrics(df, n_rows=F.count("*"))
    return checkpoint_df, metrics["n_rows"]


def create_small_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a single-partition DataFrame from a small list of driver-side rows."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It tends to overestimate after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a stage that processes a full table."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def compute_partition_count(spark: SparkSession, n_rows: int, max_rows: int) -> int:
    """Return a partition count for at most ``max_rows`` rows each, using all cores unless partitions would be tiny."""
    useful_parallelism = math.ceil(n_rows / MIN_ROWS_PER_PARTITION)
    return max(
        1,
        math.ceil(n_rows / max_rows),
        min(spark.sparkContext.defaultParallelism, useful_parallelism),
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; return a large input unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if estimated_bytes(df) < cores * BYTES_PER_CORE
        else df
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
