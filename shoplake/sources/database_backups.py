"""Full database backups: a snapshot of every table in the database's folder, along with its notes and comments.

The three built-in views and any user-defined views are recreated over the restored tables.
"""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplake.runtime import run_in_parallel
from shoplake.schemas import STORED_TABLES
from shoplake.sources import catalog
from shoplake.sources.output import Layout, OutputFolder
from shoplake.sources.saved_views import restore_views, save_views
from shoplake.sources.snapshots import CONTENTS, NAME_FORMAT, checksum, write_snapshot

# Keys in ``notes`` for a backup's database metadata and for a restored database's source backup id.
DESCRIPTION = "database"
RESTORED_FROM = "restored_from"


def write_backup(
    spark: SparkSession, database: str, root: str, backup_time: datetime
) -> DataFrame:
    """Back up the latest database version with no load in progress, and return the backup's table of contents.

    The version is recorded before any data is copied, so a rerun resumes from the same version.
    """
    folder = catalog.get_published_folder(spark, database)
    backup = OutputFolder(spark, f"{root}/{backup_time.strftime(NAME_FORMAT)}")
    if not backup.version:
        with backup.transaction() as txn:
            txn.notes[DESCRIPTION] = _build_backup_metadata(database, folder)
    metadata = backup.notes.get(DESCRIPTION, {})
    if metadata.get("folder") != folder.root:
        raise FileExistsError(f"{backup.root} is the backup of something else")
    source = OutputFolder(spark, folder.root, metadata["version"])
    return write_snapshot(
        spark, {name: source.read(name) for name in source.tables}, root, backup_time
    )


def restore(
    spark: SparkSession, backup_dir: str, database: str, location: str | None = None
) -> None:
    """Restore a complete backup into a new database, or resume a partial restore of the same backup."""
    backup = OutputFolder(spark, backup_dir)
    if CONTENTS not in backup or DESCRIPTION not in backup.notes:
        raise ValueError(f"{backup.root} is no complete backup of a database")
    metadata = backup.notes[DESCRIPTION]
    output = _claim_restore_target(spark, database, location, metadata)
    missing = [name for name in metadata["layouts"] if name not in output]
    # Restore the six main tables last: loads require them, so no load can start from partially restored state.
    for names in (
        set(missing) - STORED_TABLES.keys(),
        set(missing) & STORED_TABLES.keys(),
    ):
        run_in_parallel(
            spark, *(partial(_copy, backup, output, name) for name in names)
        )
    catalog.register_tables_and_views(output, database, metadata["comments"])
    restore_views(spark, database, metadata.get("views", {}))


def _build_backup_metadata(database: str, folder: OutputFolder) -> dict:
    source = OutputFolder(folder.spark, folder.root, catalog.get_stable_version(folder))
    return {
        "id": uuid.uuid4().hex,
        "folder": source.root,
        "version": source.version,
        "notes": source.notes,
        "layouts": {name: entry.layout for name, entry in source.tables.items()},
        "comments": {
            name: catalog.get_comments(folder.spark, f"{database}.{name}")
            for name in STORED_TABLES
        },
        "views": save_views(folder.spark, database),
    }


def _claim_restore_target(
    spark: SparkSession, database: str, location: str | None, metadata: dict
) -> OutputFolder:
    """Mark and return the database's folder as this backup's target. Fail if the folder or name is otherwise in use."""

    def check_restore_started(folder: OutputFolder) -> bool:
        if folder.version and folder.notes.get(RESTORED_FROM) != metadata["id"]:
            raise FileExistsError(f"{folder.root} holds another database")
        return bool(folder.version)

    if location:
        check_restore_started(OutputFolder(spark, location))
    output = catalog.create_database(spark, database, location)
    if not check_restore_started(output):
        if (
            not spark.sql(f"SHOW TABLES IN {database}")
            .filter("NOT isTemporary")
            .isEmpty()
        ):
            raise FileExistsError(f"{database} is another database")
        with output.transaction() as txn:
            txn.notes.update(metadata["notes"] | {RESTORED_FROM: metadata["id"]})
    return output


def _copy(backup: OutputFolder, output: OutputFolder, name: str) -> None:
    """Restore one table with its original layout, committing only if its checksum matches the one in the backup."""
    with output.transaction() as txn:
        txn.replace(
            name,
            df := backup.read(name),
            layout=Layout(**backup.notes[DESCRIPTION]["layouts"][name]),
        )
        if txn.read(name).agg(checksum(df)).first()[0] != backup.notes[name]:
            raise RuntimeError(f"{name} in {backup.root} is damaged")
