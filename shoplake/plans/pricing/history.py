"""List price history."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import price_history
from shoplake.schemas import PRODUCT_UPDATES, PRODUCTS, SALES
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's list prices with their validity intervals (SCD Type 2)."""
    products = read_table(spark, data_dir, PRODUCTS)
    updates = read_table(spark, data_dir, PRODUCT_UPDATES)
    history = price_history.product_price_history(products, updates)
    return OutputFolder(spark, output_dir).publish("product_price_history", history)


def sales_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale with the list price in effect at the time of sale."""
    tables = (
        read_table(spark, data_dir, spec) for spec in (SALES, PRODUCTS, PRODUCT_UPDATES)
    )
    return price_history.sales_against_list_price(*tables)
