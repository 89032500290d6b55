"""Exploratory analysis of sales."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import exploration
from shoplake.operators.reports import sales_detail, aggregate_sales_by_category
from shoplake.schemas import PRODUCTS, SALES
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table


def explore_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five latest sales and the overall and per-category metrics, and return the metrics."""
    tables = _read_tables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    with output.transaction() as txn:
        txn.replace(
            "newest_sales",
            exploration.preview(sales_detail(*tables), "sold_at", "sale_id"),
        )
        txn.replace(
            "sales_figures",
            exploration.sales_figures(aggregate_sales_by_category(*tables)),
        )
    return output.read("sales_figures")


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, units, revenue and average ticket of all sales with a matching product."""
    return exploration.sales_totals(
        aggregate_sales_by_category(*_read_tables(spark, data_dir))
    )


def category_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales count, units, revenue and average ticket per non-null category."""
    return exploration.category_sales_totals(
        aggregate_sales_by_category(*_read_tables(spark, data_dir))
    )


def _read_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, SALES), read_table(spark, data_dir, PRODUCTS)
