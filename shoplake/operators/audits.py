"""Data quality audits for stored sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.amounts import MONEY_SUM_TYPE, sum_or_zero
from shoplake.functions.dates import month_label, month_number
from shoplake.operators.quantiles import outliers
from shoplake.operators.reports import with_product


def reconcile_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by month and reporting scope, and reconcile totals against unit price times quantity.

    The monthly dashboard includes every scope, the category report excludes ``no_product``, and
    the exploratory per-category statistics also exclude ``no_category``.
    """
    scope = F.when(F.col("category").isNull(), "no_category").otherwise("categorised")
    scoped_sales = with_product(
        sales, products.withColumn("scope", scope), "scope", how="left"
    )
    discrepancy = F.col("total") - F.col("unit_price") * F.col("quantity")
    return (
        scoped_sales.fillna("no_product", "scope")
        .groupBy(month_number("sold_at").alias("month"), "scope")
        .agg(
            F.count("*").alias("n_sales"),
            F.count_if(F.col("total").isNull()).alias("n_no_total"),
            sum_or_zero("total").alias("revenue"),
            F.count_if(discrepancy != 0).alias("n_mismatched"),
            sum_or_zero(discrepancy).alias("gap"),
        )
        .withColumn("month", month_label(F.col("month")))
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return groups of sales that are identical except for ``id``, with the excess revenue from the duplicates."""
    return (
        sales.groupBy(*(name for name in sales.columns if name != "id"))
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("n_copies"),
        )
        .filter(F.col("n_copies") > 1)
        .withColumn(
            "excess_revenue",
            (F.col("total") * (F.col("n_copies") - 1)).cast(MONEY_SUM_TYPE),
        )
        .select(
            "first_id",
            "last_id",
            "product_id",
            "sold_at",
            "customer_email",
            "n_copies",
            "excess_revenue",
        )
    )


def sale_total_outliers(sales: DataFrame) -> DataFrame:
    """Return sales whose total is outside the Tukey (IQR) fences for their product."""
    return outliers(
        sales.select(F.col("id").alias("sale_id"), "product_id", "total"),
        "total",
        "product_id",
    )
