"""Audits of the stored sales."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import audits
from shoplake.schemas import PRODUCTS, SALES
from shoplake.sources.tables import read_table


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the revenue reports by month, and report where totals differ from price times quantity."""
    return audits.reconcile_revenue(
        read_table(spark, data_dir, SALES), read_table(spark, data_dir, PRODUCTS)
    )


def find_repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales recorded under different ids, and the amount by which they overstate revenue."""
    return audits.find_duplicate_sales(read_table(spark, data_dir, SALES))


def sale_total_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales whose total is an outlier for their product."""
    return audits.sale_total_outliers(read_table(spark, data_dir, SALES))
