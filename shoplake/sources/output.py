"""A job's output folder, with atomic commits across multiple tables.

Spark writes each table to its own immutable folder. A versioned JSON manifest, written last,
lists the folders that make up each table::

    <root>/products/<id>/part-*.parquet
    <root>/_manifests/00000002.json

If a job fails midway, the previous manifest stays current, and its metadata (``notes``) tells the
restarted job which steps are complete. Data is never overwritten, and only streaming jobs delete data:
folders that they wrote and have since superseded. An output folder supports a single writer process at
a time; a concurrent writer fails on commit.
"""

import dataclasses
import json
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.operators.merging import add_totals, filter_by_keys, upsert_rows
from shoplake.runtime import checkpoint_with_count, new_scratch_path, setting
from shoplake.sources import files

FORMAT_OPTIONS = {
    # A table can span multiple folders, each with its own partition directories.
    "parquet": {"ignoreInvalidPartitionPaths": "true"},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "mode": "FAILFAST",
    },
}

# Rewrite the full table once upserted rows exceed this fraction of its row count.
MAX_CHANGED_FRACTION = 0.25
# Compact a table's smaller folders once it has more than this many.
MAX_FOLDERS = 8


@dataclass(frozen=True)
class ManifestEntry:
    """Manifest metadata for one table. Rows in ``changes`` override those in ``folders`` with the same ``key``.

    ``appended_rows`` holds the row count of each appended folder, and ``layout`` holds the serialized ``Layout``.
    """

    format: str
    schema: dict
    folders: list[str]
    n_rows: int
    key: list[str] | None = None
    changes: str | None = None
    n_changes: int = 0
    appended_rows: list[int] = field(default_factory=list)
    layout: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, bucketing and sort order. Later appends use the same layout.

    Rows are sorted within each partition. ``ranged`` range-partitions them first, while ``n_buckets`` buckets them
    by the first sort column. ``options`` holds file writer options, and ``settings`` holds Spark session configs.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    ranged: bool = False
    n_buckets: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    settings: Mapping[str, str] = field(default_factory=dict)

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by bucket or range if the layout requires it."""
        if self.n_buckets:
            return df.repartition(self.n_buckets, self.sort_by[0])
        return (
            df.repartitionByRange(*self.partition_by, *self.sort_by)
            if self.ranged
            else df
        )

    def save(self, repartitioned_df: DataFrame, path: str, format: str) -> None:
        df = (
            repartitioned_df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else repartitioned_df
        )
        writer = df.write.partitionBy(*self.partition_by).options(
            **FORMAT_OPTIONS[format], **self.options
        )
        with ExitStack() as stack:
            for name, value in self.settings.items():
                stack.enter_context(setting(df.sparkSession, name, value))
            if self.n_buckets:
                self._save_buckets(df.sparkSession, writer.format(format), path)
            else:
                writer.save(path, format)

    def _save_buckets(
        self, spark: SparkSession, writer: DataFrameWriter, path: str
    ) -> None:
        # Spark only supports bucketing for catalog tables. This one is external, so dropping it keeps the files.
        temp_table = f"buckets_{uuid.uuid4().hex}"
        writer.bucketBy(self.n_buckets, self.sort_by[0]).sortBy(
            *self.sort_by
        ).saveAsTable(temp_table, path=path)
        spark.sql(f"DROP TABLE {temp_table}")


DEFAULT_LAYOUT = Layout()


class OutputFolder:
    """The tables and notes under ``root``, as of the latest commit or an earlier ``version``.

    If ``root`` is omitted, a new folder in the shared scratch space is used.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.root = files.qualify_path(
            spark, str(root or new_scratch_path(spark, "output"))
        )
        self.tables: dict[str, ManifestEntry] = {}
        self.notes: dict[str, Any] = {}
        self.version = self._latest_version() if version is None else version
        self._lock = threading.Lock()
        # Maps each folder written by this instance to the last version that referenced it.
        self._written: dict[str, int] = {}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
            self.tables = {
                name: ManifestEntry(**entry)
                for name, entry in manifest["tables"].items()
            }
            self.notes = manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table's current version. The result stays valid after later commits, until its folders are deleted."""
        if name not in self:
            raise LookupError(f"{self.root} holds no table {name!r}")
        return self.scan(self.tables[name])

    def count(self, name: str) -> int:
        """Return the manifest's count of rows written or appended to a table, or 0 if the table does not exist."""
        return self.tables[name].n_rows if name in self else 0

    def layout(self, name: str) -> Layout:
        """Return a table's layout, or the default layout if the table does not exist."""
        return Layout(**self.tables[name].layout) if name in self else DEFAULT_LAYOUT

    def scan(self, entry: ManifestEntry) -> DataFrame:
        def read_folders(folders: Sequence[str]) -> DataFrame:
            paths = [f"{self.root}/{folder}" for folder in folders]
            schema = StructType.fromJson(entry.schema)
            return self.spark.read.load(
                paths, entry.format, schema, **FORMAT_OPTIONS[entry.format]
            )

        base_df = read_folders(entry.folders)
        return (
            upsert_rows(base_df, read_folders([entry.changes]), entry.key)
            if entry.changes
            else base_df
        )

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage writes and notes, then commit them atomically unless the block or a write fails."""
        with ThreadPoolExecutor() as pool:
            txn = Transaction(self, pool)
            yield txn
            self._commit(txn.entries(), txn.notes)

    def publish(
        self, name: str, df: DataFrame, format: str = "parquet", **notes: Any
    ) -> DataFrame:
        """Replace a single table and return the committed data."""
        with self.transaction() as txn:
            txn.replace(name, df, format)
            txn.notes.update(notes)
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data folders, which a retention job can delete while no writer is active."""
        used_folders = self._used_folders()
        return [
            f"{self.root}/{table}/{name}"
            for table in self.tables
            for name in files.list_names(self.spark, f"{self.root}/{table}")
            if f"{table}/{name}" not in used_folders
        ]

    def remove_superseded(self, keep_versions: int) -> None:
        """Delete folders this instance wrote that no retained version references. Call only between transactions."""
        for folder in [
            folder
            for folder, version in self._written.items()
            if version <= self.version - keep_versions
        ]:
            fs, folder_path = files.get_fs_and_path(self.spark, f"{self.root}/{folder}")
            fs.delete(folder_path, True)
            del self._written[folder]

    def new_folder(self, table: str) -> str:
        """Allocate a unique data folder path, relative to ``root``, for the next version to reference."""
        folder = f"{table}/{uuid.uuid4().hex}"
        with self._lock:
            self._written[folder] = self.version
        return folder

    def _used_folders(self) -> set[str]:
        referenced_paths = (
            path
            for entry in self.tables.values()
            for path in (*entry.folders, entry.changes)
            if path
        )
        return {"/".join(path.split("/")[:2]) for path in referenced_paths}

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:08d}.json"

    def _latest_version(self) -> int:
        names = files.list_names(self.spark, f"{self.root}/_manifests")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _commit(
        self, entries: Mapping[str, ManifestEntry], notes: Mapping[str, Any]
    ) -> None:
        with self._lock:
            version, tables, notes = (
                self.version + 1,
                {**self.tables, **entries},
                {**self.notes, **notes},
            )
            serialized_tables = {
                name: dataclasses.asdict(entry) for name, entry in tables.items()
            }
            manifest = json.dumps(
                {"version": version, "notes": notes, "tables": serialized_tables}
            )
            files.create_text(self.spark, self._manifest_path(version), manifest)
            self.version, self.tables, self.notes = version, tables, notes
            self._written.update(
                dict.fromkeys(self._used_folders() & self._written.keys(), version)
            )


class Transaction:
    """Uncommitted writes, at most one per table. They run concurrently in background threads."""

    def __init__(self, output: OutputFolder, pool: ThreadPoolExecutor):
        self.output = output
        self.notes: dict[str, Any] = {}
        self._pool = pool
        self._writes: dict[str, Future[ManifestEntry]] = {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        format: str = "parquet",
        layout: Layout = DEFAULT_LAYOUT,
    ) -> None:
        """Replace the table's contents with ``df``."""
        self._start(name, lambda: self._write(name, df, format, layout))

    def divide(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Replace several tables in one pass, routing each row to its ``target_table`` with that table's columns."""
        folder = self.output.new_folder(next(iter(columns_by_table)))
        observation = Observation()
        routed_df = df.withColumn("table", target_table)
        routed_df = routed_df.observe(
            observation,
            *(
                F.count_if(F.col("table") == name).alias(name)
                for name in columns_by_table
            ),
        )
        routed_df.write.partitionBy("table").parquet(f"{self.output.root}/{folder}")
        for name, columns in columns_by_table.items():
            partition_folder = f"{folder}/table={name}"
            fs, partition_path = files.get_fs_and_path(
                self.output.spark, f"{self.output.root}/{partition_folder}"
            )
            fs.mkdirs(
                partition_path
            )  # The folder must exist even if the partition is empty.
            schema = df.select(*columns).schema.toNullable().jsonValue()
            self._start(
                name,
                partial(
                    ManifestEntry,
                    "parquet",
                    schema,
                    [partition_folder],
                    observation.get[name],
                ),
            )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed. New columns are null in existing rows."""
        current_entry = self.output.tables.get(name)
        if current_entry is None:
            return self.replace(name, df)
        schema = StructType.fromJson(current_entry.schema)
        schema = StructType(
            [
                *schema,
                *(column for column in df.schema if column.name not in schema.names),
            ]
        )

        def write() -> ManifestEntry:
            appended_entry = self._write(
                name,
                df.to(schema),
                current_entry.format,
                Layout(**current_entry.layout),
            )
            new_entry = dataclasses.replace(
                current_entry, schema=schema.toNullable().jsonValue()
            )
            if not appended_entry.n_rows:
                return new_entry
            new_entry = _replace_last_folders(new_entry, 0, appended_entry)
            return (
                self._compacted(name, new_entry)
                if len(new_entry.appended_rows) >= MAX_FOLDERS
                else new_entry
            )

        self._start(name, write)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Update rows that match on ``key`` and insert the rest. ``df`` is evaluated only once."""
        self._merge(name, df, key, upsert_rows)

    def accumulate(self, name: str, increments: DataFrame, key: Sequence[str]) -> None:
        """Add ``increments`` to a table of running totals, summing every non-key column by ``key``."""
        self._merge(name, increments, key, add_totals)

    def entry(self, name: str) -> ManifestEntry:
        """Return a table's manifest entry, blocking until any pending write to it finishes."""
        return (
            self._writes[name].result()
            if name in self._writes
            else self.output.tables[name]
        )

    def entries(self) -> dict[str, ManifestEntry]:
        return {name: self.entry(name) for name in self._writes}

    def read(self, name: str) -> DataFrame:
        """Read a table from storage, including this transaction's uncommitted write."""
        return self.output.scan(self.entry(name))

    def _merge(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[..., DataFrame],
    ) -> None:
        """Write ``merge_fn(table, df, key)``, using merge-on-read for small updates to avoid a full rewrite."""
        current_entry = self.output.tables.get(name)
        if current_entry is None:
            return self.replace(name, df)

        def write() -> ManifestEntry:
            (updates, n_updates), layout = checkpoint_with_count(df), Layout(
                **current_entry.layout
            )
            if (
                current_entry.n_changes + n_updates
                > MAX_CHANGED_FRACTION * current_entry.n_rows
            ):
                return self._write(
                    name,
                    merge_fn(self.output.scan(current_entry), updates, key),
                    current_entry.format,
                    layout,
                )
            changes = merge_fn(
                filter_by_keys(self.output.scan(current_entry), updates, key),
                updates,
                key,
            )
            if current_entry.changes:
                prior_changes = self.output.scan(
                    dataclasses.replace(
                        current_entry, folders=[current_entry.changes], changes=None
                    )
                )
                changes = changes.unionByName(
                    filter_by_keys(prior_changes, updates, key, "left_anti")
                )
            changes_entry = self._write(name, changes, current_entry.format, layout)
            return dataclasses.replace(
                current_entry,
                key=list(key),
                changes=changes_entry.folders[0],
                n_changes=changes_entry.n_rows,
            )

        self._start(name, write)

    def _compacted(self, name: str, entry: ManifestEntry) -> ManifestEntry:
        """Compact appended folders, starting at the first that is no larger than all later ones combined.

        This limits write amplification to O(log n) rewrites per row.
        """
        sizes = entry.appended_rows
        n_to_compact = next(
            (
                len(sizes) - i
                for i, size in enumerate(sizes)
                if size <= sum(sizes[i + 1 :])
            ),
            2,
        )
        df = self.output.scan(
            dataclasses.replace(
                entry, folders=entry.folders[-n_to_compact:], changes=None
            )
        )
        return _replace_last_folders(
            entry,
            n_to_compact,
            self._write(name, df, entry.format, Layout(**entry.layout)),
        )

    def _start(self, name: str, write_fn: Callable[[], ManifestEntry]) -> None:
        if name in self._writes:
            raise ValueError(f"{name!r} is written twice in one transaction")
        self._writes[name] = self._pool.submit(
            copy_context().run, inheritable_thread_target(self.output.spark)(write_fn)
        )

    def _write(
        self, name: str, df: DataFrame, format: str, layout: Layout = DEFAULT_LAYOUT
    ) -> ManifestEntry:
        folder = self.output.new_folder(name)
        observation = Observation()
        observed_df = layout.dealt(df).observe(
            observation, F.count("*").alias("n_rows")
        )
        layout.save(observed_df, f"{self.output.root}/{folder}", format)
        layout_fields = {
            name: value for name, value in dataclasses.asdict(layout).items() if value
        }
        return ManifestEntry(
            format,
            df.schema.toNullable().jsonValue(),
            [folder],
            observation.get["n_rows"],
            layout=layout_fields,
        )


def _replace_last_folders(
    entry: ManifestEntry, n_replaced: int, replacement: ManifestEntry
) -> ManifestEntry:
    """Return a copy of ``entry`` with its last ``n_replaced`` folders replaced by those of ``replacement``."""
    sizes = [
        *entry.appended_rows[: len(entry.appended_rows) - n_replaced],
        replacement.n_rows,
    ]
    folders = entry.folders[: len(entry.folders) - n_replaced] + replacement.folders
    n_rows = entry.n_rows - sum(entry.appended_rows) + sum(sizes)
    return dataclasses.replace(
        entry, folders=folders, n_rows=n_rows, appended_rows=sizes
    )
