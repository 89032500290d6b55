"""Product and category sales analytics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.clock import REPORT_DATE
from shoplake.operators import baskets, trends
from shoplake.schemas import PRODUCTS, SALES
from shoplake.sources.tables import read_dated_sales, read_table


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per category, with share of the monthly total and prior-month and prior-year revenue."""
    return trends.monthly_category_sales(
        read_table(spark, data_dir, SALES), read_table(spark, data_dir, PRODUCTS)
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top-selling products in each category, ranked by units sold."""
    products = read_table(spark, data_dir, PRODUCTS)
    sales = read_table(spark, data_dir, SALES)
    return trends.top_products_per_category(products, sales, n)


def stock_cover(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute days of stock cover per product, based on its sales rate over the trailing year."""
    return trends.stock_cover(
        read_table(spark, data_dir, PRODUCTS),
        read_dated_sales(spark, data_dir),
        report_date,
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that repeatedly occur in the same purchase, with their lift."""
    return baskets.products_bought_together(read_table(spark, data_dir, SALES))
