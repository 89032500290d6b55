"""Load jobs: each validates a feed and applies it to the target table in the output folder.

Loads are incremental: rerunning one against the same output folder processes only the feed's new
statements. See ``sources.loader``.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.clock import RUN_TIME
from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.operators.conflicts import find_first_conflicts
from shoplake.runtime import run_in_parallel, create_small_df
from shoplake.schemas import (
    CATEGORIES,
    CUSTOMERS,
    INSERT_BATCHES,
    PRODUCT_UPDATES,
    PRODUCTS,
    SALE_INSERTS,
    SALES,
    STREET_EDGES,
    STREET_NODES,
    TableSpec,
)
from shoplake.sources.loader import Loader
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table

# Maps each job of a full load to its (feed, target table). Jobs that share a target run in this order,
# so that updates apply only to products that existed before the run.
JOBS = {
    "update_products": (PRODUCT_UPDATES, PRODUCTS),
    "load_products": (INSERT_BATCHES, PRODUCTS),
    "load_categories": (INSERT_BATCHES, CATEGORIES),
    "load_customers": (INSERT_BATCHES, CUSTOMERS),
    "load_street_nodes": (INSERT_BATCHES, STREET_NODES),
    "load_street_edges": (INSERT_BATCHES, STREET_EDGES),
    "load_sales": (SALE_INSERTS, SALES),
}

LEDGER_SCHEMA = "job string, n_statements bigint, n_rejected bigint, n_written bigint, n_rows bigint"


def load_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert categories with a new name; return the full table with the inserted rows flagged."""
    categories = _load_feed(
        spark, data_dir, output_dir, INSERT_BATCHES, CATEGORIES
    ).output.read(CATEGORIES.name)
    return categories.select(
        *CATEGORIES.columns, F.col("batch_id").isNotNull().alias("added")
    )


def load_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append products from valid batches, assigning sequential ids; return the inserted rows."""
    return _load_feed(spark, data_dir, output_dir, INSERT_BATCHES, PRODUCTS).added(
        PRODUCTS
    )


def load_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert customers with a new or null email, assigning sequential ids; return the inserted rows."""
    return _load_feed(spark, data_dir, output_dir, INSERT_BATCHES, CUSTOMERS).added(
        CUSTOMERS
    )


def load_street_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert street nodes whose source-provided id is new; return the inserted rows."""
    inserted = _load_feed(
        spark, data_dir, output_dir, INSERT_BATCHES, STREET_NODES
    ).added(STREET_NODES)
    return inserted.select(*STREET_NODES.columns, "batch_id", "position")


def load_street_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append edges from batches in which every endpoint is an existing node; return the inserted rows."""
    return _load_feed(spark, data_dir, output_dir, INSERT_BATCHES, STREET_EDGES).added(
        STREET_EDGES
    )


def load_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast and append valid sale inserts for existing products, assigning sequential ids; return the inserted rows."""
    return _load_feed(spark, data_dir, output_dir, SALE_INSERTS, SALES).added(SALES)


def update_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the products table, timestamping each affected row; return the updated table."""
    loader = Loader(data_dir, OutputFolder(spark, output_dir))
    loader.update_products(read_table(spark, data_dir, PRODUCT_UPDATES))
    return loader.output.read(PRODUCTS.name).select(*PRODUCTS.columns)


def insert_on_all_unique_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unique_keys: str = "name,email",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Insert named buyers from sales as customers, skipping unique key conflicts; return all rows inserted so far.

    The result matches row-by-row insertion in sale order: a skipped row never blocks a later one. In ``unique_keys``,
    commas separate keys and ``+`` joins the columns of a composite key. String lengths are not validated.
    """
    buyers = _read_named_buyers(spark, data_dir)
    keys = _parse_unique_keys(unique_keys)
    loader = Loader(data_dir, OutputFolder(spark, output_dir))
    return loader.offer(
        CUSTOMERS, buyers, keys, "sale_id", timestamp_ntz_literal(run_time)
    ).select("sale_id", "id", "name", "email")


def explain_skipped_buyers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unique_keys: str = "name,email",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run ``insert_on_all_unique_keys`` and return the conflicting customer for each skipped sale.

    ``holder_id`` is the first customer matching any of the buyer's keys, and ``shared_keys`` lists the matches. If
    ``is_repeat`` is false, the sale also has a name or email this customer lacks, so the buyer may be someone else.
    """
    root = OutputFolder(spark, output_dir).root
    inserted = insert_on_all_unique_keys(spark, data_dir, root, unique_keys, run_time)
    customers = read_table(spark, root, CUSTOMERS)
    buyers = _read_named_buyers(spark, data_dir)
    return find_first_conflicts(
        customers, buyers, _parse_unique_keys(unique_keys), "sale_id"
    ).join(inserted, "sale_id", "left_anti")


def load_all_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, run_id: str = "1"
) -> DataFrame:
    """Run every load and the product update, and return the run's ledger.

    Foreign keys are validated against the table snapshot from the start of the run. Each job commits
    independently, so restarting an interrupted run with the same ``run_id`` runs only the unfinished jobs.
    A new ``run_id`` loads the statements added to the feeds since the previous run.
    """
    output = OutputFolder(spark, output_dir)
    if f"{run_id}/baseline" not in output.notes:
        with output.transaction() as baseline_txn:
            baseline_txn.notes[f"{run_id}/baseline"] = output.version
    loader = Loader(data_dir, output, output.notes[f"{run_id}/baseline"])
    feeds = {
        feed: read_table(spark, data_dir, feed)
        for feed in (INSERT_BATCHES, SALE_INSERTS, PRODUCT_UPDATES)
    }

    def run_table_jobs(table: TableSpec) -> None:
        for job, (feed, target) in JOBS.items():
            job_key = f"{run_id}/{job}"
            if target is not table or job_key in output.notes:
                continue
            if feed is PRODUCT_UPDATES:
                loader.update_products(feeds[feed], job_key)
            else:
                loader.insert(target, feeds[feed], job_key)

    run_in_parallel(
        spark,
        *(
            partial(run_table_jobs, table)
            for table in {target for _, target in JOBS.values()}
        ),
    )

    ledger = [
        {
            "job": job,
            **output.notes[f"{run_id}/{job}"],
            "n_rows": output.count(target.name),
        }
        for job, (_, target) in JOBS.items()
    ]
    with output.transaction() as ledger_txn:
        ledger_txn.replace(
            "misdirected_batches", _unroutable_batches(feeds[INSERT_BATCHES])
        )
        ledger_txn.replace("ledger", create_small_df(spark, ledger, LEDGER_SCHEMA))
    return output.read("ledger")


def _load_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed: TableSpec,
    target: TableSpec,
) -> Loader:
    loader = Loader(data_dir, OutputFolder(spark, output_dir))
    loader.insert(target, read_table(spark, data_dir, feed))
    return loader


def _read_named_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_table(
        spark, data_dir, SALES, ["id", "customer_name", "customer_email"]
    )
    return sales.toDF("sale_id", "name", "email").dropna(subset="name")


def _parse_unique_keys(unique_keys: str) -> list[list[str]]:
    return [key.split("+") for key in unique_keys.split(",") if key]


def _unroutable_batches(batches: DataFrame) -> DataFrame:
    """Return the batches whose target is null or not handled by any batch load."""
    targets = [target.name for feed, target in JOBS.values() if feed is INSERT_BATCHES]
    unroutable = batches.filter(
        F.col("target").isNull() | ~F.col("target").isin(targets)
    )
    return unroutable.dropDuplicates(["batch_id"]).withColumn(
        "reason", F.lit("unknown target")
    )
