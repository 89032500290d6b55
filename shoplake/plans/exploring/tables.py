"""Overviews, column profiles and previews of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import exploration, profiling
from shoplake.operators.reports import sales_detail
from shoplake.schemas import CUSTOMERS, PRODUCTS, SALES, STORED_TABLES
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and column list of each stored table."""
    return exploration.table_overview(
        {
            name: read_table(spark, data_dir, spec)
            for name, spec in STORED_TABLES.items()
        }
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and maximum string length for each product, customer and sales column."""
    tables = {
        spec.name: read_table(spark, data_dir, spec)
        for spec in (PRODUCTS, CUSTOMERS, SALES)
    }
    return profiling.profile_columns(tables)


def preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Write the latest products and sales details with all columns, and return their union in a common schema."""
    products = read_table(spark, data_dir, PRODUCTS)
    enriched_sales = sales_detail(read_table(spark, data_dir, SALES), products)
    output = OutputFolder(spark, output_dir)
    with output.transaction() as txn:
        txn.replace(
            "newest_products", exploration.preview(products, "created_at", "id", n)
        )
        txn.replace(
            "newest_sales", exploration.preview(enriched_sales, "sold_at", "sale_id", n)
        )
    latest_products = output.read("newest_products").select(
        F.lit("products"), "position", "id", "name", "category", "created_at", "price"
    )
    latest_sales = output.read("newest_sales").select(
        F.lit("sales_detail"),
        "position",
        "sale_id",
        "product_name",
        "category",
        "sold_at",
        "total",
    )
    columns = "source", "position", "id", "name", "category", "row_time", "amount"
    return latest_products.union(latest_sales).toDF(*columns)
