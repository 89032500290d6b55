"""Sales trends over time and by category."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.amounts import sum_or_zero
from shoplake.functions.dates import timestamp_ntz_literal, month_label, month_number
from shoplake.operators.joins import lookup
from shoplake.operators.ranking import top_k_per_group
from shoplake.operators.reports import (
    best_selling_first,
    product_sales,
    sales_since,
    aggregate_sales_by_category,
)
from shoplake.runtime import checkpoint


def monthly_product_sales(sales: DataFrame) -> DataFrame:
    """Return sale count, units and revenue per product and month. Nulls in either key form their own group."""
    monthly = sales.groupBy("product_id", month_number("sold_at").alias("month")).agg(
        F.count("*").alias("n_sales"),
        F.sum("quantity").alias("units_sold"),
        sum_or_zero("total").alias("revenue"),
    )
    return monthly.withColumn("month", month_label(F.col("month")))


def monthly_category_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales per category and month, with share of monthly revenue and revenue one month and one year earlier."""
    monthly = aggregate_sales_by_category(
        sales.dropna(subset="sold_at"), products, month=month_number("sold_at")
    )
    monthly = checkpoint(monthly.drop("n_totals"))
    shop_totals = monthly.groupBy("month").agg(
        F.sum("revenue").cast("double").alias("shop_revenue")
    )

    def lag_revenue(n_months: int) -> Column:
        lag_window = (
            Window.partitionBy("category")
            .orderBy("month")
            .rangeBetween(-n_months, -n_months)
        )
        return F.max("revenue").over(lag_window)

    comparisons = {
        "revenue_share": F.try_divide(F.col("revenue").cast("double"), "shop_revenue"),
        "revenue_prev_month": lag_revenue(1),
        "revenue_prev_year": lag_revenue(12),
    }
    enriched = lookup(monthly, shop_totals, "month").withColumns(comparisons)
    return enriched.select(*monthly.columns, *comparisons).withColumn(
        "month", month_label(F.col("month"))
    )


def top_products_per_category(
    products: DataFrame, sales: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products per category by units sold, including unsold products."""
    ranked = top_k_per_group(
        product_sales(products, sales), ["category"], best_selling_first(), n
    )
    return ranked.select("category", "position", "id", "name", "units_sold", "revenue")


def stock_cover(
    products: DataFrame, sales: DataFrame, as_of: date, days: int = 365
) -> DataFrame:
    """Compute each product's days of stock cover from its sales rate over the ``days`` days before ``as_of``."""
    end = datetime.combine(as_of, time.min)
    period_sales = sales_since(
        sales, timestamp_ntz_literal(end - timedelta(days))
    ).filter(F.col("sold_at") < timestamp_ntz_literal(end))
    stock, units = F.col("stock"), F.col("units_sold")
    status = (
        F.when(stock.isNull(), "unknown")
        .when(stock <= 0, "out_of_stock")
        .when(units <= 0, "idle")
    )
    return product_sales(products, period_sales).select(
        "id",
        "category",
        "stock",
        "units_sold",
        status.otherwise("selling").alias("status"),
        F.when(stock <= 0, 0.0)
        .when(units > 0, stock.cast("double") * days / units)
        .alias("days_of_cover"),
    )
