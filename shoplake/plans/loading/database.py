"""Database initialization and loading."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.amounts import sum_or_zero
from shoplake.operators.constraints import (
    conform_types,
    flag_orphans,
    flag_duplicates,
    has_no_errors,
)
from shoplake.operators.ranking import number_rows
from shoplake.plans.loading.feeds import load_all_feeds
from shoplake.runtime import checkpoint, run_in_parallel
from shoplake.schemas import (
    CATEGORIES,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    STORED_TABLES,
    STREET_EDGES,
    STREET_NODES,
    TableSpec,
)
from shoplake.sources import catalog
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table

# Tables in a chain are published in order, because each one's foreign keys are validated against the previous table.
DEPENDENCY_CHAINS = (
    (CATEGORIES,),
    (CUSTOMERS,),
    (PRODUCTS, SALES),
    (STREET_NODES, STREET_EDGES),
)

# Monetary column summed as a control total to detect changes in each table or view.
AMOUNT_COLUMNS = {
    "products": "price",
    "shop_sales": "total",
    "sales_detail": "total",
    "category_sales_summary": "revenue",
    "product_sales": "revenue",
}


def init_database(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Validate and publish the six tables, create the three views, and return their row counts.

    Rows with over-length strings, a duplicate email or an orphaned foreign key are quarantined in the
    ``left_out_`` tables in the database directory. Ids and category names are assumed to be unique. A
    rerun publishes only the missing tables. If no name is given, one is generated and the database is
    created in the shared scratch space.
    """
    database, location = catalog.resolve_database(spark, database, location)
    output = catalog.create_database(spark, database, location)

    def publish_chain(chain: tuple[TableSpec, ...]) -> None:
        for spec in chain:
            if spec.name not in output:
                _validate_and_write(output, spec, read_table(spark, data_dir, spec))
            catalog.create_table(output, database, spec)

    run_in_parallel(
        spark, *(partial(publish_chain, chain) for chain in DEPENDENCY_CHAINS)
    )
    catalog.create_views(spark, database)

    kinds = dict.fromkeys(STORED_TABLES, "table") | dict.fromkeys(catalog.VIEWS, "view")
    counts = [
        spark.table(f"{database}.{name}").agg(F.lit(name), F.lit(kind), F.count("*"))
        for name, kind in kinds.items()
    ]
    return reduce(DataFrame.union, counts).toDF("name", "kind", "n_rows")


def load_feeds_into(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    """Load the feeds in ``data_dir`` into an existing database and refresh its tables and views.

    Runs ``load_all_feeds`` on the database directory and returns its ledger. An interrupted run is resumed;
    otherwise a new run loads the unprocessed statements and continues the id sequences.
    """
    output = catalog.get_published_folder(spark, database)
    ledger = load_all_feeds(
        spark, data_dir, output.root, run_id=catalog.get_load_run_id(output)
    )

    output = catalog.get_database_folder(spark, database)
    catalog.register_tables_and_views(output, database)
    catalog.finish_load(output)
    return ledger


def load_into_database(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Initialize a database, load all feeds, and summarize its tables and views before and after the load.

    The feeds are loaded twice, and the load must be idempotent. Each stage has one row per table and view with
    its row count and control total, plus all categories and the top ten products, ranked from ``position`` 1.
    """
    database, location = catalog.resolve_database(spark, database, location)
    init_database(spark, data_dir, database, location)
    before = _summarize_database(spark, database, "before")
    for _ in range(2):
        load_feeds_into(spark, data_dir, database)
    return before.union(_summarize_database(spark, database, "after"))


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, maximum id, null count and control total of each table and view, read via the catalog.

    ``max_id`` and ``n_nulls`` are null for views, and ``amount`` is null for tables without a monetary column.
    """
    summaries = []
    for name in (*STORED_TABLES, *catalog.VIEWS):
        df = spark.table(f"{database}.{name}")
        n_nulls = F.count("*") * len(df.columns) - sum(map(F.count, df.columns))
        table_metrics = (
            (F.max("id"), n_nulls)
            if name in STORED_TABLES
            else [F.lit(None).cast("bigint")] * 2
        )
        summaries.append(
            df.agg(F.lit(name), F.count("*"), *table_metrics, _control_total(name))
        )
    return reduce(DataFrame.union, summaries).toDF(
        "name", "n_rows", "max_id", "n_nulls", "amount"
    )


def _control_total(name: str) -> Column:
    return (
        sum_or_zero(AMOUNT_COLUMNS[name]) if name in AMOUNT_COLUMNS else F.lit(None)
    ).cast("decimal(30,2)")


def _validate_and_write(output: OutputFolder, spec: TableSpec, df: DataFrame) -> None:
    validated = flag_orphans(conform_types(df, spec), spec, output.read, [spec.key])
    if spec is CUSTOMERS:
        validated = flag_duplicates(validated, spec.unique, spec.key)
    quarantine_table = f"left_out_{spec.name}"
    target_table = F.when(has_no_errors(), spec.name).otherwise(quarantine_table)
    with output.transaction() as txn:
        txn.divide(
            validated,
            target_table,
            {spec.name: spec.columns, quarantine_table: validated.columns},
        )


def _summarize_database(spark: SparkSession, database: str, stage: str) -> DataFrame:
    """Snapshot each catalog table's and view's row count and control total, plus the top rows of the summary views."""
    summaries = []
    for name in (*STORED_TABLES, *catalog.VIEWS):
        metrics = (
            F.lit(0),
            F.lit(None).cast("string"),
            F.count("*"),
            _control_total(name),
        )
        summaries.append(spark.table(f"{database}.{name}").agg(F.lit(name), *metrics))
    for name, label, limit in (
        ("category_sales_summary", "category", "ALL"),
        ("product_sales", "name", 10),
    ):
        top_rows = spark.sql(
            f"SELECT {label}, units_sold, revenue FROM {database}.{name} LIMIT {limit}"
        )
        numbered = number_rows(top_rows, order=[])
        summaries.append(
            numbered.select(
                F.lit(name),
                F.col("position").cast("int"),
                label,
                "units_sold",
                "revenue",
            )
        )
    combined = reduce(DataFrame.union, summaries).toDF(
        "name", "position", "label", "n", "amount"
    )
    return checkpoint(combined.select(F.lit(stage).alias("stage"), "*"))
