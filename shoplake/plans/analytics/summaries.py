"""Sales reports for any period, with exact distinct buyer counts, built from stored partial aggregates.

Each job first refreshes the partial aggregates in its output directory, reading only unprocessed sales.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import buyer_sets
from shoplake.operators.reports import rank_categories
from shoplake.schemas import PRODUCTS, SALES
from shoplake.sources.output import OutputFolder
from shoplake.sources.sales_summary import PARTIALS, refresh_summary
from shoplake.sources.tables import read_table


def refresh_category_sales_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The rows of ``category_sales_summary``, merged from partial results that are brought up to date first."""
    return rank_categories(
        buyer_sets.summarize_partials(
            _refresh_stored_summary(spark, data_dir, output_dir)
        ),
        "revenue",
    )


def stored_sales_summary(
    spark: SparkSession,
    summary_dir: str,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Build the sales report for an inclusive range of months using only the stored partial aggregates.

    Each bound can be any date within its month. Sales with no timestamp are included only if neither bound is set.
    """
    partials = OutputFolder(spark, summary_dir).read(PARTIALS)
    if first_month or last_month:
        first, last = (
            day.year * 12 + day.month - 1
            for day in (first_month or date.min, last_month or date.max)
        )
        partials = partials.filter(F.col("month").between(first, last))
    return rank_categories(buyer_sets.summarize_partials(partials), "revenue")


def quarterly_category_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales, units, revenue, average ticket and distinct buyers by category, year and quarter.

    Groups with null keys are included.
    """
    year, quarter = (
        F.floor(value).cast("int")
        for value in (F.col("month") / 12, F.col("month") % 12 / 3 + 1)
    )
    partials = _refresh_stored_summary(spark, data_dir, output_dir).withColumns(
        {"year": year, "quarter": quarter}
    )
    return buyer_sets.summarize_partials(partials, ["category", "year", "quarter"])


def category_buyer_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each category's distinct, first-time and cumulative buyers by month."""
    return buyer_sets.compute_buyer_growth(
        _refresh_stored_summary(spark, data_dir, output_dir)
    )


def _refresh_stored_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    sales = read_table(spark, data_dir, SALES)
    products = read_table(spark, data_dir, PRODUCTS)
    return refresh_summary(OutputFolder(spark, output_dir), sales, products)
