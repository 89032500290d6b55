"""Backup and restore jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.clock import RUN_TIME
from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.operators.merging import compact_change_log, update_rows
from shoplake.plans.loading.database import describe_database
from shoplake.runtime import new_scratch_path
from shoplake.schemas import PRODUCT_UPDATES, PRODUCTS, STORED_TABLES, UPDATABLE_COLUMNS
from shoplake.sources import database_backups
from shoplake.sources.output import OutputFolder
from shoplake.sources.snapshots import find_latest_snapshot, write_snapshot
from shoplake.sources.tables import read_table


def snapshot_tables(
    spark: SparkSession,
    data_dir: str,
    backup_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Back up the six stored tables to a folder named for the run time; return the verified contents."""
    tables = {
        name: read_table(spark, data_dir, spec) for name, spec in STORED_TABLES.items()
    }
    return write_snapshot(
        spark, tables, backup_root or new_scratch_path(spark, "backups"), run_time
    )


def back_up_database(
    spark: SparkSession, database: str, backup_root: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Back up a consistent database snapshot to a folder named for the run time; return the verified contents.

    The backup includes the six tables with their comments and layouts, all load state, and user-defined views. It
    excludes user-created tables and data from in-progress loads. A rerun resumes an interrupted backup from the same
    snapshot and leaves a completed backup unchanged.
    """
    return database_backups.write_backup(spark, database, backup_root, run_time)


def restore_backup(
    spark: SparkSession, backup_dir: str, database: str, location: str | None = None
) -> DataFrame:
    """Restore a database using only its backup folder, ready for further loads; return its control totals.

    Rejects an incomplete or corrupt backup, and a name or location used by another database. A rerun resumes an
    interrupted restore and never rolls back data loaded after a completed one. A user-defined view with a missing
    dependency raises an error after everything else is restored; create the dependency and rerun to restore the view.
    """
    database_backups.restore(spark, backup_dir, database, location)
    return describe_database(spark, database)


def restore_products_as_of(
    spark: SparkSession,
    data_dir: str,
    backup_root: str,
    cutoff: datetime,
    output_dir: str | None = None,
) -> DataFrame:
    """Restore products from the latest complete snapshot and replay the change log up to ``cutoff``.

    Products created after the cutoff are excluded. ``n_replayed`` counts the updates applied to each product.
    """
    products = find_latest_snapshot(spark, backup_root, PRODUCTS.name).read(
        PRODUCTS.name
    )
    existing = products.filter(
        F.col("created_at").isNull()
        | (F.col("created_at") <= timestamp_ntz_literal(cutoff))
    )

    change_log = read_table(spark, data_dir, PRODUCT_UPDATES).withColumnRenamed(
        "product_id", "id"
    )
    change_log = change_log.filter(F.col("changed_at") <= timestamp_ntz_literal(cutoff))
    update_counts = change_log.groupBy("id").agg(
        F.count_distinct("update_id").alias("n_replayed")
    )
    restored = update_rows(
        existing, compact_change_log(change_log, "id", UPDATABLE_COLUMNS)
    ).join(update_counts, "id", "left")
    return OutputFolder(spark, output_dir).publish(
        PRODUCTS.name, restored.fillna(0, "n_replayed")
    )
