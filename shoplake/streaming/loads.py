"""Streaming ingestion of the sales, customer and product update feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.merging import compact_change_log, update_rows
from shoplake.runtime import checkpoint
from shoplake.schemas import (
    CUSTOMERS,
    INSERT_BATCHES,
    PRODUCT_UPDATES,
    PRODUCTS,
    SALE_INSERTS,
    SALES,
    UPDATABLE_COLUMNS,
    TableSpec,
)
from shoplake.sources.loader import Loader
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_stream, read_table
from shoplake.streaming.runner import CATCH_UP, Pace, for_each_arrival


def stream_load_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Validate and append each sale exactly once, even with late or duplicate inserts. Return the inserted rows."""
    return _run_streaming_load(spark, data_dir, output_dir, pace, SALE_INSERTS, SALES)


def stream_load_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Insert customers from incoming batches, deduplicating by email. Return the inserted rows."""
    inserted_df = _run_streaming_load(
        spark, data_dir, output_dir, pace, INSERT_BATCHES, CUSTOMERS
    )
    return inserted_df.select(
        "email",
        "batch_id",
        "position",
        "name",
        "phone",
        "address",
        "registered_at",
        "active",
    )


def stream_product_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain a copy of the products table from a change log with late, duplicate and out-of-order updates.

    The state store holds the latest change per product and column, so a late-arriving change never
    overwrites a newer value. After the first micro-batch, only the affected products are written.
    """
    output = OutputFolder(spark, output_dir)
    products = read_table(spark, data_dir, PRODUCTS)
    change_log = read_stream(
        spark, data_dir, PRODUCT_UPDATES, pace.max_files
    ).withColumnRenamed("product_id", "id")

    def upsert_batch(changes: DataFrame, _: int) -> None:
        changes = checkpoint(changes)
        affected_products = (
            products.join(changes, "id", "left_semi")
            if PRODUCTS.name in output
            else products
        )
        with output.transaction() as txn:
            txn.upsert(PRODUCTS.name, update_rows(affected_products, changes), ["id"])

    for_each_arrival(
        compact_change_log(change_log, "id", UPDATABLE_COLUMNS),
        output,
        PRODUCTS.name,
        pace,
        upsert_batch,
    )
    return output.read(PRODUCTS.name)


def _run_streaming_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    pace: Pace,
    source: TableSpec,
    target: TableSpec,
) -> DataFrame:
    """Run each micro-batch through the batch loader, which skips statements it has already processed."""
    loader = Loader(data_dir, OutputFolder(spark, output_dir))
    statements = read_stream(spark, data_dir, source, pace.max_files)
    for_each_arrival(
        statements,
        loader.output,
        target.name,
        pace,
        lambda batch_df, _: loader.insert(target, batch_df),
    )
    return loader.added(target)
