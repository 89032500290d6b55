"""Incremental loading of feeds into an output folder's copies of the stored tables."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.conflicts import UniqueKey, admitted_rows
from shoplake.operators.constraints import apply_defaults
from shoplake.operators.feeds import (
    ValidationResult,
    targets_table,
    validate_batches,
    validate_sales,
)
from shoplake.operators.joins import lookup
from shoplake.operators.merging import (
    absent_rows,
    assign_ids,
    last_id,
    compact_change_log,
    filter_new_rows,
    filter_by_keys,
    update_rows,
)
from shoplake.runtime import (
    checkpoint,
    fits_broadcast,
    run_in_parallel,
    checkpoint_with_metrics,
)
from shoplake.schemas import (
    BIGINT,
    INT,
    PRODUCTS,
    SALES,
    STORED_TABLES,
    UPDATABLE_COLUMNS,
    TableSpec,
)
from shoplake.sources import clustered
from shoplake.sources.key_index import KeyIndex
from shoplake.sources.output import OutputFolder, Transaction
from shoplake.sources.tables import read_table

APPLIED = "applied_updates"
UNMATCHED = "unmatched_updates"


@dataclass(frozen=True)
class LoadStats:
    """Statement and row counts for a single load."""

    n_statements: int
    n_rejected: int
    n_written: int


class Loader:
    """Loads statements into ``output``, initializing each table from ``data_dir`` on first use.

    Loaded rows record their statement id in lineage columns, and rejected statements are written to
    ``rejected_<name>``. Both are committed atomically, so the folder tracks which statements have been
    processed and loads are idempotent. Each table's layout and ``KeyIndex``, if any, are maintained.

    Foreign keys are validated against the tables as of ``baseline``, which defaults to the folder's
    version when the loader is created.
    """

    def __init__(
        self, data_dir: str, output: OutputFolder, baseline: int | None = None
    ):
        self.output = output
        self._spark = output.spark
        self._data_dir = data_dir
        self._baseline = OutputFolder(
            output.spark, output.root, output.version if baseline is None else baseline
        )

    def insert(
        self, spec: TableSpec, statements: DataFrame, stats_key: str | None = None
    ) -> LoadStats:
        """Validate the new ``statements`` and append their rows, committing the load stats under ``stats_key``."""
        rejected_table = rejected_table_name(spec.name)
        last_id_key = f"last_id/{spec.name}"
        target_df = self._table(self.output, spec)
        order_by = list(lineage_columns(spec))
        validated, max_id, _ = run_in_parallel(
            self._spark,
            lambda: self._validate(spec, statements),
            lambda: self.output.notes.get(last_id_key) or last_id(target_df),
            lambda: self._copy(spec),
        )
        df = validated.accepted
        index = KeyIndex(self.output, spec)
        if spec.unique:
            df = absent_rows(
                index.stored_among(df) if index.exists else target_df,
                df,
                spec.unique,
                order_by,
            )

        with self.output.transaction() as txn:
            txn.append(rejected_table, validated.rejected)
            self._append(
                txn, spec, assign_ids(df, max_id, order_by) if spec.serial else df
            )
            added_counts = (
                txn.entry(table).n_rows - self.output.count(table)
                for table in (rejected_table, spec.name)
            )
            stats = LoadStats(validated.n_statements, *added_counts)
            txn.notes[stats_key or f"last_insert/{spec.name}"] = asdict(stats)
            if spec.serial:
                txn.notes[last_id_key] = max_id + stats.n_written
        return stats

    def offer(
        self,
        spec: TableSpec,
        source_df: DataFrame,
        keys: Sequence[UniqueKey],
        source_id_col: str,
        load_time: Column,
    ) -> DataFrame:
        """Append typed rows to a serial-id table in ``source_id_col`` order, skipping conflicts on any of ``keys``.

        Returns all source rows accepted so far, with their assigned ``id``. These are recorded in the same commit as
        the inserted rows and are never inserted again, even if their keys are null.
        """
        admitted_table = f"admitted_{spec.name}"
        last_id_key = f"last_id/{spec.name}"
        target_df = self._table(self.output, spec)
        if admitted_table in self.output:
            source_df = filter_new_rows(
                self.output.read(admitted_table), source_df, source_id_col
            )
        df, max_id = run_in_parallel(
            self._spark,
            lambda: admitted_rows(target_df, source_df, keys, [source_id_col]),
            lambda: self.output.notes.get(last_id_key) or last_id(target_df),
        )
        df, _ = run_in_parallel(
            self._spark,
            lambda: assign_ids(df, max_id, [source_id_col]),
            lambda: self._copy(spec),
        )
        with self.output.transaction() as txn:
            txn.append(admitted_table, df)
            self._append(
                txn, spec, apply_defaults(df, spec, load_time).select(*spec.columns)
            )
            txn.notes[last_id_key] = (
                max_id
                + txn.entry(admitted_table).n_rows
                - self.output.count(admitted_table)
            )
        return self.output.read(admitted_table)

    def update_products(
        self, updates: DataFrame, stats_key: str | None = None
    ) -> LoadStats:
        """Merge new change log entries into the products table, permanently quarantining those that match no product.

        Applied updates are retained too, so that a late-arriving update never overwrites a newer one.
        """
        if APPLIED in self.output:
            updates = self._unseen(updates, "update_id", APPLIED, UNMATCHED)
        products, updates = self._table(self.output, PRODUCTS), updates.dropDuplicates(
            ["update_id"]
        )
        product_ids = products.select(
            F.col("id").alias("product_id"), F.lit(True).alias("is_known")
        )
        updates = lookup(
            updates, product_ids, "product_id", "left", ["update_id"]
        ).select(*updates.columns, "is_known")
        updates, metrics = checkpoint_with_metrics(
            updates, n_statements=F.count("*"), n_matched=F.count("is_known")
        )
        matched, unmatched = (
            updates.filter(cond).drop("is_known")
            for cond in ("is_known", "is_known IS NULL")
        )
        history = matched
        updated_ids = matched.select("product_id").distinct()
        if APPLIED in self.output:
            history = history.unionByName(
                lookup(
                    self.output.read(APPLIED), updated_ids, "product_id", "left_semi"
                )
            )

        changes = compact_change_log(
            history.withColumnRenamed("product_id", "id"), "id", UPDATABLE_COLUMNS
        )
        reason = F.when(F.col("product_id").isNull(), "no product").otherwise(
            "unknown product"
        )
        with self.output.transaction() as txn:
            if metrics["n_matched"] or PRODUCTS.name not in self.output:
                layout = self.output.layout(PRODUCTS.name)
                txn.replace(
                    PRODUCTS.name,
                    clustered.to_storage_schema(update_rows(products, changes), layout),
                    layout=layout,
                )
            txn.append(APPLIED, matched)
            txn.append(UNMATCHED, unmatched.withColumn("reason", reason))
            stats = LoadStats(
                metrics["n_statements"],
                metrics["n_statements"] - metrics["n_matched"],
                updated_ids.count(),
            )
            txn.notes[stats_key or "last_update"] = asdict(stats)
        return stats

    def added(self, spec: TableSpec) -> DataFrame:
        """Return the rows loaded from statements, with the lineage columns first."""
        lineage_cols = list(lineage_columns(spec))
        return (
            self._table(self.output, spec)
            .dropna(subset=lineage_cols[0])
            .select(*lineage_cols, *spec.columns)
        )

    def _append(self, txn: Transaction, spec: TableSpec, df: DataFrame) -> None:
        txn.append(
            spec.name, clustered.to_storage_schema(df, self.output.layout(spec.name))
        )
        if (index := KeyIndex(self.output, spec)).exists:
            index.add(txn, df)

    def _copy(self, spec: TableSpec) -> None:
        """Copy a source table into the output folder if it is not already there."""
        if spec.name not in self.output:
            self.output.publish(spec.name, self._table(self.output, spec))

    def _table(self, folder: OutputFolder, spec: TableSpec) -> DataFrame:
        if spec.name in folder:
            return clustered.read_logical_table(folder, spec.name)
        null_lineage_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in lineage_columns(spec).items()
        }
        return read_table(self._spark, self._data_dir, spec).withColumns(
            null_lineage_cols
        )

    def _parent(self, name: str) -> DataFrame:
        return self._table(self._baseline, STORED_TABLES[name])

    def _unseen(
        self, statements: DataFrame, key: str, loaded_table: str, rejected_table: str
    ) -> DataFrame:
        # Filter on the id range so that the scan can skip files from earlier loads using min/max statistics.
        min_id, max_id = statements.agg(F.min(key), F.max(key)).first()
        processed_ids = (
            self.output.read(loaded_table)
            .select(key)
            .union(self.output.read(rejected_table).select(key))
        )
        processed_ids = processed_ids.filter(F.col(key).between(min_id, max_id))
        # A replayed feed has few new statements. Find their ids first to avoid shuffling the already processed ones.
        new_ids = checkpoint(
            filter_new_rows(processed_ids, statements.select(key).distinct(), key)
        )
        if fits_broadcast(new_ids):
            return filter_by_keys(statements, new_ids, [key]).dropDuplicates([key])
        return filter_new_rows(processed_ids, statements.dropDuplicates([key]), key)

    def _validate(self, spec: TableSpec, statements: DataFrame) -> ValidationResult:
        if spec is not SALES:
            statements = statements.filter(targets_table(spec))
        if (rejected_table := rejected_table_name(spec.name)) in self.output:
            statements = self._unseen(
                statements, next(iter(lineage_columns(spec))), spec.name, rejected_table
            )
        if spec is SALES:
            return validate_sales(statements, self._parent)
        return validate_batches(statements, spec, self._parent)


def lineage_columns(spec: TableSpec) -> dict:
    """Return the names and types of the columns that trace a row back to its position in the feed."""
    return (
        {"insert_id": BIGINT}
        if spec is SALES
        else {"batch_id": BIGINT, "position": INT}
    )


def rejected_table_name(name: str) -> str:
    return f"rejected_{name}"
