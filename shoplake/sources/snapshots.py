"""Checksum-verified backups, each stored as an output folder ``backup_YYYYMMDD_HHMMSS`` under a backup root."""

import re
from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.amounts import sum_or_zero
from shoplake.runtime import run_in_parallel
from shoplake.sources import files
from shoplake.sources.output import OutputFolder

# Naming convention for snapshot folders.
NAME_FORMAT = "backup_%Y%m%d_%H%M%S"
NAME_PATTERN = r"backup_\d{8}_\d{6}"

# The contents table is committed last and marks the snapshot as complete.
CONTENTS = "contents"


def write_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str, timestamp: datetime
) -> DataFrame:
    """Back up ``tables``, verify the copies and return per-table statistics.

    If a snapshot already exists for ``timestamp``, it is left unchanged when complete and resumed otherwise.
    """
    snapshot_name = timestamp.strftime(NAME_FORMAT)
    snapshot = OutputFolder(spark, f"{root}/{snapshot_name}")
    if CONTENTS not in snapshot:
        pending_tables = [table for table in tables if not snapshot.notes.get(table)]
        run_in_parallel(
            spark,
            *(
                partial(_copy, snapshot, table, tables[table])
                for table in pending_tables
            ),
        )
        table_stats = [
            _compute_table_stats(snapshot.read(table), table, snapshot_name)
            for table in tables
        ]
        with snapshot.transaction() as txn:
            txn.replace(CONTENTS, reduce(DataFrame.unionByName, table_stats))
            _verify_snapshot(snapshot, txn.read(CONTENTS))
    return snapshot.read(CONTENTS).drop("checksum")


def find_latest_snapshot(spark: SparkSession, root: str, table: str) -> OutputFolder:
    """Return the latest complete snapshot that contains ``table``."""
    for name in reversed(files.list_names(spark, root)):
        if re.fullmatch(NAME_PATTERN, name):
            snapshot = OutputFolder(spark, f"{root}/{name}")
            if CONTENTS in snapshot and table in snapshot:
                return snapshot
    raise FileNotFoundError(f"{root} holds no complete snapshot of {table}")


def _copy(snapshot: OutputFolder, table: str, df: DataFrame) -> None:
    """Copy one table and record the checksum of its source rows in the manifest."""
    observation = Observation()
    with snapshot.transaction() as txn:
        txn.replace(table, df.observe(observation, checksum(df)))
        txn.entry(table)
        txn.notes[table] = observation.get["checksum"]


def _verify_snapshot(snapshot: OutputFolder, table_stats: DataFrame) -> None:
    corrupt_tables = [
        row.table_name
        for row in table_stats.collect()
        if row.checksum != snapshot.notes[row.table_name]
    ]
    if corrupt_tables:
        # Clear the recorded checksums so that the next run copies these tables again.
        with snapshot.transaction() as txn:
            txn.notes.update(dict.fromkeys(corrupt_tables))
        raise RuntimeError(
            f"the copies of {', '.join(corrupt_tables)} in {snapshot.root} differ from their sources"
        )


def checksum(df: DataFrame) -> Column:
    """Build an order-independent checksum from the row count and the sum of row hashes.

    ``xxhash64`` skips nulls, so each column's null indicator is hashed too.
    """
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return F.concat_ws(
        ":", F.count("*"), sum_or_zero(row_hash.cast("decimal(20,0)"))
    ).alias("checksum")


def _compute_table_stats(df: DataFrame, table: str, snapshot: str) -> DataFrame:
    id_col = F.col("id") if "id" in df.columns else F.lit(None).cast("bigint")
    return df.agg(
        F.lit(table).alias("table_name"),
        F.lit(snapshot).alias("snapshot"),
        F.count("*").alias("n_rows"),
        F.min(id_col).alias("min_id"),
        F.max(id_col).alias("max_id"),
        (F.count("*") * len(df.columns) - sum(map(F.count, df.columns))).alias(
            "n_nulls"
        ),
        checksum(df),
    )
