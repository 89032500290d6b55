"""Indexes on the live tables, maintained by every subsequent load."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.operators.feeds import extract_unique_keys
from shoplake.plans.loading.database import (
    describe_database,
    init_database,
    load_feeds_into,
)
from shoplake.runtime import checkpoint, run_in_parallel
from shoplake.schemas import INSERT_BATCHES, PRODUCTS, SALES, STORED_TABLES, TableSpec
from shoplake.sources import catalog, clustered
from shoplake.sources.key_index import KeyIndex
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table

KEYED_TABLES = [spec for spec in STORED_TABLES.values() if spec.unique]


def index_database(spark: SparkSession, database: str) -> DataFrame:
    """Optimise a database for lookups by sale time, product, email and category; return its control totals.

    Sales and products are rewritten once into the clustered layout, preserving their names, columns and comments.
    Subsequent loads add partitions only for the sales they insert. This operation is idempotent.
    """
    output = catalog.get_published_folder(spark, database)
    if not output.layout(SALES.name).partition_by:
        clustered.write_clustered(
            output, output.read(SALES.name), output.read(PRODUCTS.name)
        )
    # During a load, the catalog stays on the pre-load snapshot; the load registers the tables when it completes.
    if catalog.get_stable_version(output) == output.version:
        catalog.register_tables_and_views(output, database)
    return describe_database(spark, database)


def index_live_database(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    location: str | None = None,
    since: datetime = datetime(2024, 6, 15),
    product_id: int = 1,
    email: str = "compras@durvelo.example",
    category: str = "Electrónicos",
) -> DataFrame:
    """Publish and index a database, then run four lookups on its catalog tables before and after loading all feeds.

    Three lookups return the timestamp and total of sales: from ``since`` onward, by product and by buyer email.
    The fourth returns the last update time and price of the products in a category.
    """
    database, location = catalog.resolve_database(spark, database, location)
    sale_columns = ["id", "sold_at", "total"]
    product_columns = ["id", "updated_at", "price"]
    lookups = {
        "recent": (
            SALES,
            F.col("sold_at") >= timestamp_ntz_literal(since),
            sale_columns,
        ),
        "product": (SALES, F.col("product_id") == product_id, sale_columns),
        "buyer": (SALES, F.col("customer_email") == email, sale_columns),
        "category": (PRODUCTS, F.col("category") == category, product_columns),
    }

    def run_lookups(stage: str) -> DataFrame:
        results = [
            spark.table(f"{database}.{spec.name}")
            .filter(predicate)
            .select(F.lit(stage), F.lit(name), *columns)
            for name, (spec, predicate, columns) in lookups.items()
        ]
        return reduce(DataFrame.union, results).toDF(
            "stage", "lookup", "id", "row_time", "amount"
        )

    init_database(spark, data_dir, database, location)
    index_database(spark, database)
    before_load = checkpoint(run_lookups("before"))
    load_feeds_into(spark, data_dir, database)
    return before_load.union(run_lookups("after"))


def index_unique_keys(spark: SparkSession, database: str) -> DataFrame:
    """Index a database's category names, emails and node ids; return its control totals.

    Subsequent loads check uniqueness without a full scan of the stored keys. This operation is idempotent.
    """
    output = catalog.get_published_folder(spark, database)
    run_in_parallel(
        spark,
        *(
            partial(_prepare_key_index, output, output.root, spec)
            for spec in KEYED_TABLES
        ),
    )
    return describe_database(spark, database)


def check_offered_keys(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """List incoming unique keys that already exist or are duplicated in the feed, using an index of the stored keys.

    Returns the rows of ``check_unique`` with ``n_offered > 0``. ``index_dir`` may be the folder of a database indexed
    by ``index_unique_keys``; any missing index is first built there from the tables in ``data_dir``.
    """
    output = OutputFolder(spark, index_dir)
    batches = read_table(spark, data_dir, INSERT_BATCHES)

    def find_key_conflicts(spec: TableSpec) -> DataFrame:
        index = _prepare_key_index(
            output, output.root if spec.name in output else data_dir, spec
        )
        incoming_keys = checkpoint(
            extract_unique_keys(batches, spec).groupBy(spec.unique).count().dropna()
        )
        key_counts = incoming_keys.join(
            index.stored_among(incoming_keys), spec.unique, "left"
        ).fillna(0, "n_stored")
        key_counts = key_counts.select(
            F.lit(spec.name), F.col(spec.unique).cast("string"), "n_stored", "count"
        )
        return key_counts.toDF("target", "key_value", "n_stored", "n_offered").filter(
            "n_stored + n_offered > 1"
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, *(partial(find_key_conflicts, spec) for spec in KEYED_TABLES)
        ),
    )


def _prepare_key_index(
    output: OutputFolder, data_dir: str, spec: TableSpec
) -> KeyIndex:
    index = KeyIndex(output, spec)
    if not index.exists:
        with output.transaction() as txn:
            index.build(txn, read_table(output.spark, data_dir, spec))
    return index
