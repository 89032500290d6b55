"""Table layout jobs: clustering for lookups, bucketing for joins, and UUID key assignment."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.uuids import uuid_version
from shoplake.operators import merging
from shoplake.plans.loading.feeds import load_all_feeds
from shoplake.plans.reporting.views import run_sql
from shoplake.schemas import CUSTOMERS, PRODUCTS, SALES
from shoplake.sources import bucketed, catalog, clustered
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table

MONTHLY_REPORT = """
    SELECT '{name}' AS report, date_format(date(sold_at), 'yyyy-MM') AS month,
           count(*) AS n_sales, sum(quantity) AS units_sold, sum(total) AS revenue
    FROM {sales}
    GROUP BY month
"""
LOOKUPS = {
    "recent": "shop_sales WHERE sold_at >= :since",
    "category": "sales_detail WHERE sold_at >= :since AND category = :category",
    "product": "shop_sales WHERE product_id = :product_id",
    "buyer": "shop_sales WHERE customer_email = :email",
}

CATEGORY_OVERVIEW = """
    WITH listed AS (
        SELECT category, count(*) AS n_products, count_if(n_sales = 0) AS n_unsold, sum(units_sold) AS units_sold
        FROM {database}.product_sales
        GROUP BY category
    ), detail AS (
        SELECT category, count(*) AS n_sales, sum(computed_subtotal) AS subtotal
        FROM {database}.sales_detail
        GROUP BY category
    )
    SELECT listed.*, coalesce(detail.n_sales, 0) AS n_sales, subtotal, revenue, coalesce(n_customers, 0) AS n_customers
    FROM listed
    LEFT JOIN detail ON detail.category <=> listed.category
    LEFT JOIN {database}.category_sales_summary summary ON summary.category <=> listed.category
"""


def write_clustered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales and products clustered for lookups by month, product, email and category.

    Returns the row count and total amount for each value of each access path, computed from the written tables.
    """
    output = OutputFolder(spark, output_dir)
    clustered.write_clustered(
        output,
        read_table(spark, data_dir, SALES),
        read_table(spark, data_dir, PRODUCTS),
    )
    sales = output.read(SALES.name)
    products = output.read(PRODUCTS.name)

    def aggregate_by_key(
        access_path: str, df: DataFrame, key_col: str, amount_col: str, label: Column
    ) -> DataFrame:
        totals = df.groupBy(key_col).agg(
            F.count("*").alias("n_rows"), F.sum(amount_col).alias("amount")
        )
        return totals.select(
            F.lit(access_path).alias("access"), label.alias("value"), "n_rows", "amount"
        )

    summaries = [
        aggregate_by_key(
            "month",
            sales,
            "sale_month",
            "total",
            F.date_format("sale_month", "yyyy-MM"),
        ),
        aggregate_by_key(
            "product", sales, "product_id", "total", F.col("product_id").cast("string")
        ),
        aggregate_by_key(
            "email", sales, "customer_email", "total", F.col("customer_email")
        ),
        aggregate_by_key("category", products, "category", "price", F.col("category")),
    ]
    return reduce(DataFrame.unionByName, summaries)


def report_from_clustered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = datetime(2024, 6, 15),
    category: str = "Electrónicos",
    product_id: int = 1,
    email: str = "compras@durvelo.example",
) -> DataFrame:
    """Write the clustered tables and run four monthly reports against that copy only.

    The reports cover sales from ``since`` onward, the subset of those in ``category``, all sales of one product, and
    all sales to one customer. Each is plain SQL for ``run_sql``, which accepts an existing copy as its data folder.
    """
    output = OutputFolder(spark, output_dir)
    clustered.write_clustered(
        output,
        read_table(spark, data_dir, SALES),
        read_table(spark, data_dir, PRODUCTS),
    )
    query = " UNION ALL ".join(
        MONTHLY_REPORT.format(name=name, sales=sales) for name, sales in LOOKUPS.items()
    )
    params = {
        "since": since,
        "category": category,
        "product_id": product_id,
        "email": email,
    }
    return run_sql(spark, output.root, query, params)


def join_stored_by_product(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Write sales and products bucketed by product, and summarize each category from the three views over that copy.

    A rerun overwrites the copy. By default the bucket count is derived from the table sizes.
    """
    output = OutputFolder(spark, output_dir)
    sales = read_table(spark, data_dir, SALES)
    products = read_table(spark, data_dir, PRODUCTS)
    bucketed.write_bucketed(output, sales, products, n_buckets)
    return open_stored_by_product(spark, output.root)


def refresh_stored_by_product(
    spark: SparkSession, data_dir: str, copy_dir: str, database: str | None = None
) -> DataFrame:
    """Append new sales to a bucketed copy, replace its products, and register it via ``open_stored_by_product``.

    Existing sales are not reshuffled, and a rerun creates no duplicates. A database where the copy is already
    registered keeps serving the previous version until it is passed here as ``database``.
    """
    output = OutputFolder(spark, copy_dir)
    bucketed.refresh_bucketed(
        output,
        read_table(spark, data_dir, SALES),
        read_table(spark, data_dir, PRODUCTS),
    )
    return open_stored_by_product(spark, output.root, database)


def load_stored_by_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, run_id: str = "1"
) -> DataFrame:
    """Load all feeds, apply new sales and product changes to the bucketed copy, and summarize each category.

    Within the output folder, loaded tables are written to ``loaded`` and the copy, created if missing, to
    ``by_product``. A new ``run_id`` loads the records added to the feeds since the previous run.
    """
    root = OutputFolder(spark, output_dir).root
    output = OutputFolder(spark, f"{root}/by_product")
    loaded_dir = f"{root}/loaded"
    if bucketed.BUCKETED_SALES not in output:
        bucketed.write_bucketed(
            output,
            read_table(spark, data_dir, SALES),
            read_table(spark, data_dir, PRODUCTS),
        )
    load_all_feeds(spark, data_dir, loaded_dir, run_id)
    return refresh_stored_by_product(spark, loaded_dir, output.root)


def open_stored_by_product(
    spark: SparkSession, copy_dir: str, database: str | None = None
) -> DataFrame:
    """Register an existing bucketed copy and its three views in a database without rewriting the data.

    Returns one row per category with units sold, subtotal, revenue, and counts of products, unsold products, sales
    and customers.
    """
    database, location = catalog.resolve_database(spark, database)
    catalog.create_database(spark, database, location)
    bucketed.register_bucketed_tables(OutputFolder(spark, copy_dir), database)
    return spark.sql(CATEGORY_OVERVIEW.format(database=database))


def assign_uuids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customers with a UUID key, derived deterministically from the email or random if the email is null.

    A rerun preserves previously assigned random keys. Returns each customer's email-based UUID and UUID version.
    """
    output = OutputFolder(spark, output_dir)
    customers = merging.assign_uuids(read_table(spark, data_dir, CUSTOMERS), "email")
    email_is_null = F.col("email").isNull()
    if "keyed_customers" in output:
        existing_uuids = (
            output.read("keyed_customers")
            .filter(email_is_null)
            .select("id", F.col("uuid").alias("given"))
        )
        resolved_uuid = F.coalesce(F.when(email_is_null, F.col("given")), "uuid")
        customers = (
            customers.join(existing_uuids, "id", "left")
            .withColumn("uuid", resolved_uuid)
            .drop("given")
        )
    uuid_col = F.col("uuid")
    return output.publish("keyed_customers", customers).select(
        "id",
        "email",
        F.when(~email_is_null, uuid_col).alias("email_uuid"),
        uuid_version(uuid_col).alias("version"),
    )
