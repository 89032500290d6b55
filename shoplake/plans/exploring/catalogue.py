"""Exploratory analysis of the product catalogue."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import exploration
from shoplake.schemas import PRODUCTS
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table


def explore_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full catalogue analysis and chart data, and return the per-category statistics."""
    products = read_table(spark, data_dir, PRODUCTS)
    output = OutputFolder(spark, output_dir)
    with output.transaction() as txn:
        txn.replace("overview", exploration.table_overview({PRODUCTS.name: products}))
        txn.replace(
            "newest_products", exploration.preview(products, "created_at", "id")
        )
        txn.replace("category_figures", exploration.category_figures(products))
        txn.replace("stock_price_points", exploration.stock_price_points(products))
        txn.replace("price_box_stats", exploration.price_box_stats(products))
        txn.replace("price_outliers", exploration.price_outliers(products))
        txn.replace("price_histogram", exploration.price_histogram(products))
    return output.read("category_figures")


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, rounded mean and range of non-null prices per category."""
    return exploration.category_price_stats(read_table(spark, data_dir, PRODUCTS))


def category_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total units in stock per category."""
    return exploration.category_stock(read_table(spark, data_dir, PRODUCTS))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles and box-plot whiskers per category."""
    return exploration.price_box_stats(read_table(spark, data_dir, PRODUCTS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced outside the box-plot fences of their category."""
    return exploration.price_outliers(read_table(spark, data_dir, PRODUCTS))


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 15) -> DataFrame:
    """Compute a price histogram with equal-width bins."""
    return exploration.price_histogram(read_table(spark, data_dir, PRODUCTS), bins=bins)


def stock_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for stock versus price, with the product count at each point."""
    return exploration.stock_price_points(read_table(spark, data_dir, PRODUCTS))
