"""Standard reports, published as JSON individually or as a bundle."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.clock import REPORT_DATE, RUN_TIME
from shoplake.functions.amounts import sum_or_zero
from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.operators import reports
from shoplake.runtime import run_in_parallel
from shoplake.schemas import PRODUCTS, SALES
from shoplake.sources.exports import export_json
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_dated_sales, read_table

# The column summed for each report's control total, which lets consumers verify that they received every record.
CONTROL_COLUMNS = {
    "product_list": "price",
    "category_product_stats": "max_price",
    "category_sales_summary": "revenue",
    "top_products": "revenue",
    "dashboard": "revenue",
}


def category_sales_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the main report: sales, units, revenue, average sale value and buyers per category."""
    report = reports.category_sales_report(
        read_table(spark, data_dir, SALES), read_table(spark, data_dir, PRODUCTS)
    )
    return export_json(report, "category_sales_summary", output_dir, run_time)


def product_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the full product catalogue, newest first."""
    report = reports.product_list(read_table(spark, data_dir, PRODUCTS))
    return export_json(report, "product_list", output_dir, run_time)


def category_product_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish product count, price range, mean price and total stock per category."""
    report = reports.category_product_stats(read_table(spark, data_dir, PRODUCTS))
    return export_json(report, "category_product_stats", output_dir, run_time)


def top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    n: int = 10,
) -> DataFrame:
    """Publish the best-selling products, ranked by units sold."""
    report = reports.top_products(
        read_table(spark, data_dir, PRODUCTS), read_table(spark, data_dir, SALES), n
    )
    return export_json(report, "top_products", output_dir, run_time)


def top_products_brief(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the name, units sold and revenue of the top ``n`` products."""
    return reports.top_products_brief(
        read_table(spark, data_dir, PRODUCTS), read_table(spark, data_dir, SALES), n
    )


def monthly_sales(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    months: int = 12,
) -> DataFrame:
    """Return the sale count and revenue per month, starting ``months`` months before the report date."""
    return reports.monthly_sales(
        read_dated_sales(spark, data_dir), report_date, months
    ).orderBy("month")


def dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish monthly sales for the last twelve months and the top five products."""
    report = reports.dashboard(
        read_dated_sales(spark, data_dir),
        read_table(spark, data_dir, PRODUCTS),
        report_date,
    )
    return export_json(report, "dashboard", output_dir, run_time)


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish all five reports as one bundle, and return its row counts and control totals.

    The input files are listed once, so all reports read the same snapshot of the tables. The bundle
    replaces the previous one only after every report has been written and read back.
    """
    sales = read_dated_sales(spark, data_dir)
    products = read_table(spark, data_dir, PRODUCTS)
    output = OutputFolder(spark, output_dir)
    with output.transaction() as txn:
        export = partial(txn.replace, format="json")
        export("top_products", reports.top_products(products, sales))
        run_in_parallel(
            spark,
            lambda: export("product_list", reports.product_list(products)),
            lambda: export(
                "category_product_stats", reports.category_product_stats(products)
            ),
            lambda: export(
                "category_sales_summary", reports.category_sales_report(sales, products)
            ),
            lambda: export(
                "dashboard",
                _build_dashboard(sales, txn.read("top_products"), report_date),
            ),
        )
        control_totals = [
            _control_total(name, txn.read(name), run_time) for name in CONTROL_COLUMNS
        ]
        export("manifest", reduce(DataFrame.unionByName, control_totals))
        txn.notes.update(
            generated_at=run_time.isoformat(), report_date=report_date.isoformat()
        )
    return output.read("manifest")


def _build_dashboard(
    sales: DataFrame, ranked_products: DataFrame, report_date: date
) -> DataFrame:
    best_sellers = ranked_products.filter(
        F.col("position") <= reports.DASHBOARD_PRODUCTS
    )
    return reports.dashboard_sections(
        reports.monthly_sales(sales, report_date), best_sellers
    )


def _control_total(name: str, report: DataFrame, run_time: datetime) -> DataFrame:
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("n_rows"),
        sum_or_zero(CONTROL_COLUMNS[name]).cast("decimal(30,2)").alias("control_total"),
        timestamp_ntz_literal(run_time).alias("generated_at"),
    )
