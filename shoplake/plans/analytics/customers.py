"""Customer purchase analytics."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import customers
from shoplake.schemas import CUSTOMERS, PRODUCTS, SALES
from shoplake.sources.tables import read_table


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchases, spend and favourite category for each registered customer."""
    tables = (
        read_table(spark, data_dir, spec) for spec in (CUSTOMERS, SALES, PRODUCTS)
    )
    return customers.customer_purchase_summary(*tables)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers and revenue by registration month and months since registration."""
    return customers.customer_cohorts(
        read_table(spark, data_dir, CUSTOMERS), read_table(spark, data_dir, SALES)
    )
