"""Tables and views in Spark's catalog."""

import dataclasses
import re
import uuid
from collections.abc import Mapping
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.operators.reports import detect_hot_products
from shoplake.runtime import new_scratch_path, setting
from shoplake.schemas import SALES, STORED_TABLES, TableSpec
from shoplake.sources import clustered, files
from shoplake.sources.output import OutputFolder

# SQL equivalents of the views in ``operators.reports``, since the catalog can only persist views as SQL.
VIEWS = {
    "sales_detail": """
        SELECT s.id AS sale_id, s.sold_at, s.customer_name, s.customer_email, p.name AS product_name, p.category,
               s.quantity, s.unit_price, s.total, s.unit_price * s.quantity AS computed_subtotal
        FROM {sales} s JOIN {products_by_id}
    """,
    # Pre-aggregate sales by product before the join. Only ``buyers`` needs row-level sales, and Spark prunes it from
    # queries that omit ``n_customers``. That requires a plain equi-join, so the key is an array to make it null-safe.
    "category_sales_summary": """
        WITH sold AS (
            SELECT product_id AS id, count(*) AS n_sales, sum(quantity) AS units_sold, sum(total) AS revenue,
                   count(total) AS n_totals
            FROM {database}.shop_sales
            GROUP BY product_id
        ), sums AS (
            SELECT category, sum(n_sales) AS n_sales, sum(units_sold) AS units_sold,
                   CAST(sum(revenue) AS DECIMAL(20, 2)) AS revenue, sum(n_totals) AS n_totals
            FROM sold JOIN {database}.products USING (id)
            GROUP BY category
        ), buyers AS (
            SELECT array(category) AS category_key, count(customer_email) AS n_customers
            FROM (SELECT DISTINCT category, customer_email FROM {database}.sales_detail)
            GROUP BY array(category)
        )
        SELECT category, coalesce(n_sales, 0) AS n_sales, units_sold, revenue,
               try_divide(double(revenue), n_totals) AS avg_ticket, coalesce(n_customers, 0) AS n_customers
        FROM sums LEFT JOIN buyers ON category_key = array(category)
        ORDER BY revenue DESC NULLS FIRST, category NULLS LAST
    """,
    "product_sales": """
        WITH sold AS (
            SELECT product_id AS id, sum(quantity) AS units_sold, sum(total) AS revenue, count(*) AS n_sales
            FROM {database}.shop_sales
            GROUP BY product_id
        )
        SELECT id, name, category, price, stock, coalesce(units_sold, 0) AS units_sold,
               coalesce(revenue, 0) AS revenue, coalesce(n_sales, 0) AS n_sales
        FROM {database}.products LEFT JOIN sold USING (id)
        ORDER BY coalesce(sold.units_sold, 0) DESC, id
    """,
}

PLAIN_JOIN = "{database}.products p ON p.id = s.product_id"
# Salted as in ``operators.joins``: each hot product is replicated per salt, and its sales are spread across the salts.
SALTED_JOIN = """
    (SELECT *, explode(sequence(0, coalesce({salts}[xxhash64(id)], 1) - 1)) AS salt FROM {database}.products) p
    ON p.id = s.product_id AND p.salt = pmod(xxhash64(s.id), coalesce({salts}[xxhash64(s.product_id)], 1))
"""

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Comments by column name. The table comment is keyed by the empty string.
Comments = Mapping[str, str | None]


def resolve_database(
    spark: SparkSession, database: str | None, location: str | None = None
) -> tuple[str, str | None]:
    """Return the database name and location. Without a name, generate one and default to a shared scratch path."""
    if database is None:
        return f"shop_{uuid.uuid4().hex}", location or new_scratch_path(
            spark, "database"
        )
    return database, location


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> OutputFolder:
    """Create a database if it does not exist and return its data folder. The location defaults to the warehouse."""
    location_clause = f"LOCATION {literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_validate_database_name(database)} {location_clause}"
    )
    return get_database_folder(spark, database)


def get_database_folder(spark: SparkSession, database: str) -> OutputFolder:
    """Return the data folder of an existing database."""
    return OutputFolder(
        spark,
        unquote(
            spark.catalog.getDatabase(_validate_database_name(database)).locationUri
        ),
    )


def get_published_folder(spark: SparkSession, database: str) -> OutputFolder:
    """Return a database's data folder, raising ``LookupError`` if any of the six tables is missing."""
    output = get_database_folder(spark, database)
    if missing := [name for name in STORED_TABLES if name not in output]:
        raise LookupError(
            f"{database} has not been published in full: it lacks {', '.join(missing)}"
        )
    return output


def get_load_run_id(output: OutputFolder) -> str:
    """Return the run id of the load in progress, or of the next load if there is none."""
    return f"load-{output.notes.get('finished_loads', 0) + 1}"


def finish_load(output: OutputFolder) -> None:
    with output.transaction() as txn:
        txn.notes["finished_loads"] = output.notes.get("finished_loads", 0) + 1


def get_stable_version(output: OutputFolder) -> int:
    """Return the latest version of a database's folder with no load in progress."""
    return output.notes.get(f"{get_load_run_id(output)}/baseline", output.version)


def register_tables_and_views(
    output: OutputFolder, database: str, comments: Mapping[str, Comments] | None = None
) -> None:
    """Register the six tables and three views over the folder's current data. ``comments`` apply to new tables only."""
    for name, spec in STORED_TABLES.items():
        create_table(
            output, database, _with_comments(spec, comments[name]) if comments else spec
        )
    create_views(output.spark, database)


def get_comments(spark: SparkSession, table: str) -> Comments:
    """Return the current table and column comments from the catalog."""
    column_comments = {
        column.name: column.metadata.get("comment")
        for column in spark.table(table).schema
    }
    return {"": spark.catalog.getTable(table).description, **column_comments}


def create_table(output: OutputFolder, database: str, spec: TableSpec) -> None:
    """Register a written table with its schema and comments, or update the location of an existing one.

    The data is written first and the catalog entry is switched atomically, so catalog readers never see a partial load.
    """
    if output.layout(spec.name).partition_by:
        return _create_partitioned_table(output, database, spec)
    spark = output.spark
    name = f"{database}.{spec.name}"
    location = get_table_location(output, spec.name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")
    else:
        spark.catalog.createTable(name, location, "parquet", spec.schema, spec.comment)


def get_table_location(output: OutputFolder, name: str) -> str:
    """Return a single path or glob that covers all of a table's current folders."""
    folders = output.tables[name].folders
    return (
        f"{output.root}/{folders[0]}"
        if len(folders) == 1
        else f"{output.root}/{{{','.join(folders)}}}"
    )


def create_views(spark: SparkSession, database: str) -> None:
    """Create or replace the three views, salting the join for the current hot products."""
    hot_products = detect_hot_products(
        spark.table(f"{database}.shop_sales"), spark.table(f"{database}.products")
    )
    salt_map = f"map({', '.join(f'{key_hash}L, {n_salts}' for key_hash, n_salts in hot_products.items())})"
    join_clause = (SALTED_JOIN if hot_products else PLAIN_JOIN).format(
        database=database, salts=salt_map
    )
    for name, template in VIEWS.items():
        query = template.format(
            database=database,
            sales=f"{database}.shop_sales",
            products_by_id=join_clause,
        )
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def read_sales_between(
    spark: SparkSession, database: str, since: datetime | None, before: datetime | None
) -> DataFrame:
    """Read the sales in ``[since, before)``. None means unbounded; setting either bound excludes null timestamps.

    Spark cannot infer a month partition filter from a timestamp filter, which alone would still read every file's
    footer in an indexed database. Filtering on both prunes the other months before their files are even listed.
    """
    name = f"{_validate_database_name(database)}.{SALES.name}"
    is_indexed = spark.catalog.tableExists(f"{name}_current")
    sales = spark.table(f"{name}_current" if is_indexed else name)
    time = F.col("sold_at")
    month = F.col("sale_month")
    bounds = []
    if since:
        bounds.append(
            (time >= timestamp_ntz_literal(since), month >= since.date().replace(day=1))
        )
    if before:
        bounds.append(
            (
                time < timestamp_ntz_literal(before),
                month <= (before - timedelta.resolution).date(),
            )
        )
    for time_filter, partition_filter in bounds:
        sales = sales.filter(
            time_filter & partition_filter if is_indexed else time_filter
        )
    return sales.select(*SALES.columns)


def _validate_database_name(database: str) -> str:
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"not a plain database name: {database!r}")
    return database


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", str(text)) + "'"


def _create_partitioned_table(
    output: OutputFolder, database: str, spec: TableSpec
) -> None:
    """Register a clustered table as the partitioned table ``<name>_parts``, exposed through the view ``<name>``.

    The intermediate view ``<name>_current`` retains the partition column. Partitions added by a load stay hidden
    until that view is replaced with one that includes their folder.
    """
    spark = output.spark
    name = f"{database}.{spec.name}"
    folders = _add_partitions(output, f"{name}_parts", spec)
    (key,) = output.layout(spec.name).partition_by
    columns = ", ".join(
        f"CAST({field.name} AS {field.dtype.simpleString()}) AS {field.name}"
        for field in spec.fields
    )
    filters = f"folder IN ({', '.join(map(literal, folders))}) AND {clustered.PRUNING_HINTS.get(spec.name, 'true')}"
    # A view captures the session time zone at creation, so the reader's time zone never shifts the timestamps.
    with setting(spark, "spark.sql.session.timeZone", "UTC"):
        spark.sql(
            f"CREATE OR REPLACE VIEW {name}_current AS SELECT {columns}, {key} FROM {name}_parts WHERE {filters}"
        )

    if spark.catalog.tableExists(name):
        spec = _with_comments(spec, get_comments(spark, name))
        # Dropping an external table preserves its files. Any other table is left in place, so CREATE VIEW fails.
        if spark.catalog.getTable(name).tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {name}")
    column_defs = ", ".join(
        f"{field.name} {_comment_clause(field.comment)}" for field in spec.fields
    )
    query = f"SELECT {', '.join(spec.columns)} FROM {name}_current"
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({column_defs}) {_comment_clause(spec.comment)} AS {query}"
    )


def _add_partitions(output: OutputFolder, table: str, spec: TableSpec) -> list[str]:
    """Register the partitions of a table's current folders, and return the names of those folders.

    Superseded folders stay registered and keep their files so that in-flight queries can finish.
    """
    spark = output.spark
    entry = output.tables[spec.name]
    root = f"{output.root}/{spec.name}"
    (key,), storage_schema = output.layout(spec.name).partition_by, StructType.fromJson(
        entry.schema
    )
    column_defs = "".join(
        f"{column} {storage_schema[column].dataType.simpleString()}, "
        for column in spec.columns
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({column_defs} folder string, {key} string) "
        f"USING parquet PARTITIONED BY (folder, {key}) LOCATION {literal(root)}"
    )
    existing_partitions = {
        partition for (partition,) in spark.sql(f"SHOW PARTITIONS {table}").collect()
    }
    folders = [folder.removeprefix(f"{spec.name}/") for folder in entry.folders]
    partition_clauses = []
    for folder in folders:
        for partition in files.list_names(spark, f"{root}/{folder}"):
            value = partition.removeprefix(f"{key}=")
            if (
                value != partition
                and f"folder={folder}/{partition}" not in existing_partitions
            ):
                values = f"folder = {literal(folder)}, {key} = {'NULL' if value == NULL_PARTITION else literal(value)}"
                partition_clauses.append(
                    f"PARTITION ({values}) LOCATION {literal(f'{root}/{folder}/{partition}')}"
                )
    if partition_clauses:
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )
    return folders


def _with_comments(spec: TableSpec, comments: Comments) -> TableSpec:
    fields = tuple(
        dataclasses.replace(field, comment=comments[field.name])
        for field in spec.fields
    )
    return dataclasses.replace(spec, comment=comments[""], fields=fields)


def _comment_clause(text: str | None) -> str:
    return "" if text is None else f"COMMENT {literal(text)}"
