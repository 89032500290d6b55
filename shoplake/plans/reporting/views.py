"""Views over sales and products, and ad hoc SQL queries against them."""

from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shoplake.clock import REPORT_DATE
from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.operators import reports
from shoplake.schemas import PRODUCTS, SALES, STORED_TABLES
from shoplake.sources.tables import has_table, read_dated_sales, read_table

LARGE_SALES_BY_PRODUCT = """
SELECT product_name, count(*) AS n_sales, sum(total) AS revenue, max(sold_at) AS last_sold_at
FROM sales_detail
WHERE category = :category
  AND sold_at >= :since
  AND total >= :min_total
  AND customer_name IS DISTINCT FROM :skip_name
GROUP BY product_name
"""

# Default query parameters: large electronics sales since 2024, excluding the wholesale customer.
RETAIL_ELECTRONICS = {
    "category": "Electrónicos",
    "since": datetime(2024, 1, 1),
    "min_total": Decimal("100.00"),
    "skip_name": "Mayorista D'Urvelo",
}


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its product name and category, and register the ``sales_detail`` temp view."""
    detail = reports.sales_detail(
        read_table(spark, data_dir, SALES), read_table(spark, data_dir, PRODUCTS)
    )
    detail.createOrReplaceTempView("sales_detail")
    return detail


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and sales per product, best sellers first, and register the ``product_sales`` temp view."""
    totals = reports.product_sales(
        read_table(spark, data_dir, PRODUCTS), read_table(spark, data_dir, SALES)
    )
    ranked = totals.orderBy(*reports.best_selling_first())
    ranked.createOrReplaceTempView("product_sales")
    return ranked


def latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales detail rows with a global row number, newest first."""
    detail = reports.sales_detail(
        read_table(spark, data_dir, SALES), read_table(spark, data_dir, PRODUCTS)
    )
    return reports.latest_sales(detail)


def recent_sales(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    months: int = 12,
) -> DataFrame:
    """Return all sales starting ``months`` months before the report date."""
    return reports.recent_sales(read_dated_sales(spark, data_dir), report_date, months)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement against the stored tables in ``data_dir`` and the three views.

    ``params`` are bound to the statement's ``:name`` markers as typed values, never interpolated into
    the SQL text. If no statement is given, the default query reports large retail sales of electronics.
    """
    if statement is None:
        statement, params = LARGE_SALES_BY_PRODUCT, {
            **RETAIL_ELECTRONICS,
            **(params or {}),
        }
    for name, spec in STORED_TABLES.items():
        if has_table(spark, data_dir, spec):
            read_table(spark, data_dir, spec).createOrReplaceTempView(name)
    sales = read_table(spark, data_dir, SALES)
    products = read_table(spark, data_dir, PRODUCTS)
    # Hot key detection triggers a Spark job, which only pays off for views that join unaggregated sales.
    joins_sales = any(
        view in f"{statement} {params}".lower()
        for view in ("sales_detail", "category_sales_summary")
    )
    reports.register_views(
        products,
        sales,
        reports.detect_hot_products(sales, products) if joins_sales else {},
    )
    sql_args = {
        name: timestamp_ntz_literal(value) if isinstance(value, datetime) else value
        for name, value in (params or {}).items()
    }
    return spark.sql(statement, args=sql_args)
