"""The shop's three views and standard reports.

Returns are included as negative values, and revenue is always the sum of the stored ``total``. Categories
and emails are compared without normalization, and null categories form their own group.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.amounts import exact_mean, sum_or_zero
from shoplake.functions.dates import month_label, month_number, months_before
from shoplake.operators.joins import HotKeys, detect_hot_keys, lookup
from shoplake.operators.ranking import SortOrder, number_rows, top_k
from shoplake.runtime import fits_broadcast

DASHBOARD_PRODUCTS = 5


def with_product(
    sales: DataFrame,
    products: DataFrame,
    *columns: str,
    how: str = "inner",
    hot: HotKeys | None = None
) -> DataFrame:
    """Join the given product ``columns`` onto each sale."""
    return lookup(
        sales,
        products.select(F.col("id").alias("product_id"), *columns),
        "product_id",
        how,
        ["id"],
        hot,
    )


def detect_hot_products(sales: DataFrame, products: DataFrame) -> HotKeys:
    """Return the product ids that would skew a join, or no keys if ``products`` can be broadcast."""
    return {} if fits_broadcast(products) else detect_hot_keys(sales, ["product_id"])


def aggregate_sales_by_category(
    sales: DataFrame, products: DataFrame, **keys: Column
) -> DataFrame:
    """Compute ``n_sales, units_sold, revenue`` and ``n_totals`` by category and ``keys``, excluding unmatched sales.

    Sales are pre-aggregated by product to avoid sampling or shuffling individual rows. All-null sums are 0.
    """
    metrics = {
        "n_sales": F.count("*"),
        "units_sold": sum_or_zero("quantity"),
        "revenue": sum_or_zero("total"),
        "n_totals": F.count("total"),
    }
    grouped = sales.groupBy(
        F.col("product_id").alias("id"),
        *(key.alias(name) for name, key in keys.items())
    )
    product_totals = grouped.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    sums = (
        F.sum(name).cast(product_totals.schema[name].dataType).alias(name)
        for name in metrics
    )
    return (
        product_totals.join(products.select("id", "category"), "id")
        .groupBy("category", *keys)
        .agg(*sums)
    )


def sales_detail(
    sales: DataFrame, products: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return sales with a matching product, including both the stored total and a computed subtotal."""
    return with_product(sales, products, "name", "category", hot=hot).select(
        F.col("id").alias("sale_id"),
        "sold_at",
        "customer_name",
        "customer_email",
        F.col("name").alias("product_name"),
        "category",
        "quantity",
        "unit_price",
        "total",
        (F.col("unit_price") * F.col("quantity")).alias("computed_subtotal"),
    )


def product_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return units sold, revenue and sale count per product, with zeros for unsold products.

    Sales are aggregated before the join, so best sellers do not cause skew.
    """
    return with_sales_totals(products, aggregate_sales_by_product(sales))


def aggregate_sales_by_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.col("product_id").alias("id")).agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("total").alias("revenue"),
        F.count("*").alias("n_sales"),
    )


def with_sales_totals(products: DataFrame, product_totals: DataFrame) -> DataFrame:
    catalogue = products.select("id", "name", "category", "price", "stock")
    return catalogue.join(product_totals, "id", "left").fillna(
        0, ["units_sold", "revenue", "n_sales"]
    )


def category_sales_summary(detail: DataFrame) -> DataFrame:
    """Aggregate sales detail into sale count, units, revenue, average ticket and distinct buyers per category."""
    return detail.groupBy("category").agg(
        F.count("*").alias("n_sales"),
        F.sum("quantity").alias("units_sold"),
        F.sum("total").alias("revenue"),
        exact_mean("total").alias("avg_ticket"),
        F.count_distinct("customer_email").alias("n_customers"),
    )


def register_views(
    products: DataFrame, sales: DataFrame, hot: HotKeys | None = None
) -> None:
    """Register the three temporary views. The two summary views are sorted in descending order."""
    detail = sales_detail(sales, products, hot)
    detail.createOrReplaceTempView("sales_detail")
    category_sales_summary(detail).orderBy(
        *_highest_first("revenue")
    ).createOrReplaceTempView("category_sales_summary")
    product_sales(products, sales).orderBy(
        *best_selling_first()
    ).createOrReplaceTempView("product_sales")


def best_selling_first() -> SortOrder:
    return [F.desc("units_sold"), "id"]


def newest_first(time_col: str, key: str) -> SortOrder:
    """Return a sort order of ``time_col`` descending, nulls first, with ties broken by ascending ``key``."""
    return [F.desc_nulls_first(time_col), key]


def category_sales_report(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``category_sales_summary`` with each category's position by revenue."""
    return rank_categories(
        category_sales_summary(with_product(sales, products, "category")), "revenue"
    )


def category_product_stats(products: DataFrame) -> DataFrame:
    """Return product count, price range, mean price and stock per category, ranked by product count."""
    stats = products.groupBy("category").agg(
        F.count("*").alias("n_products"),
        exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("stock").alias("total_stock"),
    )
    return rank_categories(stats, "n_products")


def product_list(products: DataFrame) -> DataFrame:
    """Return all products with row numbers, newest first."""
    catalogue = products.select(
        "id", "name", "category", "price", "stock", "created_at"
    )
    return number_rows(catalogue, newest_first("created_at", "id"))


def latest_sales(detail: DataFrame) -> DataFrame:
    """Return all of ``sales_detail`` with row numbers, newest first."""
    return number_rows(detail, newest_first("sold_at", "sale_id"))


def top_products(products: DataFrame, sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by units sold, not by revenue."""
    return top_k(product_sales(products, sales), best_selling_first(), n)


def top_products_brief(
    products: DataFrame, sales: DataFrame, n: int = DASHBOARD_PRODUCTS
) -> DataFrame:
    """Return only the position, name, units sold and revenue of the top ``n`` products."""
    return top_products(products, sales, n).select(
        "position", "name", "units_sold", "revenue"
    )


def sales_since(sales: DataFrame, start_time: Column) -> DataFrame:
    """Filter to sales at or after ``start_time``, pruning the clustered layout's ``sale_month`` partitions if present."""
    if "sale_month" in sales.columns:
        sales = sales.filter(
            F.col("sale_month") >= F.trunc(start_time.cast("date"), "month")
        ).drop("sale_month")
    return sales.filter(F.col("sold_at") >= start_time)


def recent_sales(sales: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Return sales since midnight ``months`` months before ``as_of``, including future-dated sales."""
    return sales_since(sales, months_before(as_of, months))


def monthly_sales(sales: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Return the count and revenue of ``recent_sales`` per non-empty month, including sales with no matching product."""
    return (
        recent_sales(sales, as_of, months)
        .groupBy(month_number("sold_at").alias("month"))
        .agg(F.count("*").alias("n_sales"), F.sum("total").alias("revenue"))
        .withColumn("month", month_label(F.col("month")))
    )


def dashboard(sales: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Return ``monthly_sales`` and the five best sellers as two sections of one DataFrame."""
    return dashboard_sections(
        monthly_sales(sales, as_of), top_products_brief(products, sales)
    )


def dashboard_sections(months: DataFrame, best_sellers: DataFrame) -> DataFrame:
    """Union the two dashboard sections as ``section, position, label, n, revenue``."""
    # An unpartitioned window is safe here: there is only one row per calendar month.
    position = F.row_number().over(Window.orderBy("month"))
    return (
        months.select(
            F.lit("month").alias("section"),
            position.alias("position"),
            "month",
            "n_sales",
            "revenue",
        )
        .union(
            best_sellers.select(
                F.lit("top_product"), "position", "name", "units_sold", "revenue"
            )
        )
        .toDF("section", "position", "label", "n", "revenue")
    )


def _highest_first(measure: str) -> SortOrder:
    return [F.desc_nulls_first(measure), F.asc_nulls_last("category")]


def rank_categories(report: DataFrame, measure: str) -> DataFrame:
    """Add a ``position`` column that ranks categories by ``measure`` descending."""
    # Categories are free text, so their cardinality may be too high for a single-partition window.
    ranked = number_rows(report, _highest_first(measure))
    return ranked.withColumn("position", F.col("position").cast("int"))
