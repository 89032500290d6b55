"""Mergeable partial aggregates for the sales report, including exact distinct buyer counts.

Each email maps to a dense integer id. A partial aggregate covers one ``category``, ``month`` and ``bucket`` of 32,768
ids, and holds the sales measures and a ``buyers`` bitmap. Measures are summed and bitmaps are ORed, so any set of
partials can be rolled up without rereading sales or collecting all of a category's buyers into one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.amounts import MONEY_SUM_TYPE
from shoplake.functions.dates import month_label, month_number
from shoplake.operators.joins import lookup
from shoplake.operators.reports import with_product

EMAIL_COLUMN = "customer_email"
MEASURE_TYPES = {
    "n_sales": "bigint",
    "units_sold": "bigint",
    "revenue": MONEY_SUM_TYPE,
    "n_totals": "bigint",
}


def aggregate_sales_by_buyer(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales that match a product by category, month number and email.

    Returns the measures in ``MEASURE_TYPES``. Any grouping key may be null.
    """
    grouped = with_product(sales, products, "category").groupBy(
        "category", month_number("sold_at"), EMAIL_COLUMN
    )
    buyer_totals = grouped.agg(
        F.count("*"), F.sum("quantity"), F.sum("total"), F.count("total")
    )
    return buyer_totals.toDF("category", "month", EMAIL_COLUMN, *MEASURE_TYPES)


def build_partial_aggregates(
    buyer_totals: DataFrame, buyer_ids: DataFrame
) -> DataFrame:
    """Build partial aggregates from the output of ``aggregate_sales_by_buyer``.

    ``buyer_ids`` maps each email to its ``buyer`` id. A null email gets a null bucket.
    """
    with_ids = lookup(
        buyer_totals, buyer_ids, EMAIL_COLUMN, "left", ["category", "month"]
    )
    grouped = with_ids.groupBy(
        "category", "month", F.bitmap_bucket_number("buyer").alias("bucket")
    )
    return grouped.agg(
        *_sum_measures(),
        F.bitmap_construct_agg(F.bitmap_bit_position("buyer")).alias("buyers")
    )


def merge_partials(partials: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into one row per ``group_by`` key and bucket."""
    return partials.groupBy(*group_by, "bucket").agg(
        *_sum_measures(), F.bitmap_or_agg("buyers").alias("buyers")
    )


def summarize_partials(
    partials: DataFrame, group_by: Sequence[str] = ("category",)
) -> DataFrame:
    """The columns of ``reports.category_sales_summary`` for each value of the columns ``by``."""
    bucket_counts = merge_partials(partials, group_by).withColumn(
        "buyers", F.bitmap_count("buyers")
    )
    totals = bucket_counts.groupBy(*group_by).agg(
        *_sum_measures(), F.sum("buyers").alias("n_customers")
    )
    avg_ticket = F.try_divide(F.col("revenue").cast("double"), "n_totals").alias(
        "avg_ticket"
    )
    return totals.select(
        *group_by, "n_sales", "units_sold", "revenue", avg_ticket, "n_customers"
    )


def compute_buyer_growth(partials: DataFrame) -> DataFrame:
    """Count each category's active, new and cumulative distinct buyers for every month with sales."""
    monthly = merge_partials(partials.dropna(subset="month"), ["category", "month"])
    # Each window partition has at most one row per calendar month.
    bucket_window = Window.partitionBy("category", "bucket").orderBy("month")
    to_date = F.bitmap_count(F.bitmap_or_agg("buyers").over(bucket_window)).alias(
        "to_date"
    )
    counts = monthly.select(
        "category",
        "month",
        "bucket",
        F.bitmap_count("buyers").alias("n_buyers"),
        to_date,
    )
    counts = counts.withColumn(
        "n_new", F.col("to_date") - F.lag("to_date", default=0).over(bucket_window)
    )
    totals = counts.groupBy("category", "month").agg(
        *(F.sum(name).alias(name) for name in ("n_buyers", "n_new"))
    )
    running_total = (
        F.sum("n_new")
        .over(Window.partitionBy("category").orderBy("month"))
        .alias("n_to_date")
    )
    return totals.select(
        "category",
        month_label(F.col("month")).alias("month"),
        "n_buyers",
        "n_new",
        running_total,
    )


def _sum_measures() -> list[Column]:
    return [
        F.sum(name).cast(dtype).alias(name) for name, dtype in MEASURE_TYPES.items()
    ]
