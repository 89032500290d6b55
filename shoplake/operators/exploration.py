"""Exploratory statistics and chart data.

Unlike the reports, these exclude the null category and return 0 instead of null for an empty sum.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.amounts import sum_or_zero
from shoplake.operators.quantiles import box_stats, outliers
from shoplake.operators.ranking import top_k
from shoplake.operators.reports import newest_first
from shoplake.runtime import checkpoint
from shoplake.schemas import MONEY


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and column list of each table."""
    overviews = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(len(table.columns)).alias("n_columns"),
            F.lit(",".join(table.columns)).alias("column_names"),
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, overviews)


def preview(df: DataFrame, time_column: str, key_column: str, n: int = 5) -> DataFrame:
    """Return the latest ``n`` rows, with their rank followed by all original columns."""
    return top_k(df, newest_first(time_column, key_column), n)


def category_figures(products: DataFrame) -> DataFrame:
    """Compute price and stock statistics per category. The mean is rounded half to even from the exact quotient."""
    mean = F.try_divide(F.sum("price"), F.count("price"))
    return (
        products.dropna(subset="category")
        .groupBy("category")
        .agg(
            F.count("price").alias("n_prices"),
            F.bround(mean, 2).cast(MONEY).alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            sum_or_zero("stock").alias("total_stock"),
        )
    )


def category_price_stats(products: DataFrame) -> DataFrame:
    """Return the count, mean, minimum and maximum of non-null prices per category."""
    return category_figures(products).drop("total_stock")


def category_stock(products: DataFrame) -> DataFrame:
    """Return total stock per category for the bar chart."""
    return category_figures(products).select("category", "total_stock")


def price_box_stats(products: DataFrame) -> DataFrame:
    """Compute box plot statistics for prices per category."""
    return box_stats(products, "price", "category")


def price_outliers(products: DataFrame) -> DataFrame:
    """Return products whose price is a box plot outlier within their category."""
    return outliers(
        products.select("id", "name", "category", "price"), "price", "category"
    )


def price_histogram(
    df: DataFrame, value_column: str = "price", bins: int = 15
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Bins are half-open except for the last. For a constant column, the range extends 0.5 to either side.
    """
    values = df.select(F.col(value_column).cast("double").alias("value"))
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return df.sparkSession.createDataFrame(
            [], "bin int, lower double, upper double, n bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [i * ((high - low) / bins) + low for i in range(bins)] + [high]

    def aggregate_bin(i: int) -> Column:
        # Compare directly against the edges so boundary values are binned consistently with the reported bounds.
        in_bin = (F.col("value") >= edges[i]) & (
            (F.col("value") < edges[i + 1]) | F.lit(i == bins - 1)
        )
        bounds = F.lit(edges[i]).alias("lower"), F.lit(edges[i + 1]).alias("upper")
        return F.struct(F.lit(i).alias("bin"), *bounds, F.count_if(in_bin).alias("n"))

    return values.agg(F.array(*map(aggregate_bin, range(bins))).alias("bars")).select(
        F.inline("bars")
    )


def stock_price_points(products: DataFrame) -> DataFrame:
    """Count products per ``(stock, price)`` pair for the scatter plot."""
    return (
        products.select("stock", "price")
        .dropna()
        .groupBy("stock", "price")
        .agg(F.count("*").alias("n_products"))
    )


def sales_totals(category_totals: DataFrame) -> DataFrame:
    """Roll up ``reports.aggregate_sales_by_category`` into overall count, units, revenue and average ticket.

    Returns one row even if there are no sales.
    """
    measure_types = category_totals.drop("category").dtypes
    return _with_avg_ticket(
        category_totals.agg(
            *(
                sum_or_zero(name).cast(dtype).alias(name)
                for name, dtype in measure_types
            )
        )
    )


def category_sales_totals(category_totals: DataFrame) -> DataFrame:
    """Return the sale count, units, revenue and average ticket per category."""
    return _with_avg_ticket(category_totals.dropna(subset="category"))


def sales_figures(category_totals: DataFrame) -> DataFrame:
    """Compute ``sales_totals`` (level ``all``) and ``category_sales_totals`` (level ``category``) in one pass."""
    category_totals = checkpoint(category_totals)
    per_category = category_sales_totals(category_totals).select(
        F.lit("category").alias("level"), "*"
    )
    return per_category.unionByName(
        sales_totals(category_totals).withColumn("level", F.lit("all")),
        allowMissingColumns=True,
    )


def _with_avg_ticket(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "avg_ticket", F.try_divide(F.col("revenue").cast("double"), "n_totals")
    ).drop("n_totals")
