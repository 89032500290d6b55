"""Purchase analytics for registered customers. Sales are joined to customers by exact email match.

Sales are pre-aggregated per buyer, so high-volume buyers such as wholesalers do not skew
the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.amounts import MONEY_SUM_TYPE, sum_or_zero
from shoplake.functions.dates import month_label, month_number
from shoplake.operators.joins import lookup
from shoplake.operators.reports import with_product


def customer_purchase_summary(
    customers: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each customer's sale and distinct product counts, revenue, first and last purchase, and top category."""
    purchases = with_product(
        sales.dropna(subset="customer_email"), products, "category", how="left"
    )
    per_category = purchases.groupBy(
        F.col("customer_email").alias("email"), "category"
    ).agg(
        F.count("*").alias("n_sales"),
        F.count_distinct("product_id").alias("n_products"),
        F.sum("total").alias("revenue"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
    )
    category_sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("n_sales"), "category")
    )
    per_buyer = per_category.groupBy("email").agg(
        F.sum("n_sales").alias("n_sales"),
        # Each product has one category, so the distinct counts are additive.
        F.sum("n_products").alias("n_products"),
        F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
        F.min("first_sold_at").alias("first_sold_at"),
        F.max("last_sold_at").alias("last_sold_at"),
        F.min(category_sort_key)["category"].alias("top_category"),
    )
    summary = lookup(customers.select("id", "email"), per_buyer, "email", "left")
    return summary.select("id", *per_buyer.columns).fillna(
        0, ["n_sales", "n_products", "revenue"]
    )


def customer_cohorts(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate buyers, sales and revenue by registration month and calendar months since registration.

    If customers share an email, its sales are attributed to the lowest id. Sales before the
    registration month are excluded.
    """
    cohort_members = customers.dropna(subset="registered_at").withColumn(
        "cohort", month_number("registered_at")
    )
    cohort_sizes = cohort_members.groupBy("cohort").agg(
        F.count("*").alias("cohort_size")
    )
    email_cohorts = cohort_members.groupBy("email").agg(
        F.min_by("cohort", "id").alias("cohort")
    )
    buyer_months = sales.groupBy(
        F.col("customer_email").alias("email"), month_number("sold_at").alias("month")
    ).agg(F.count("*").alias("n_sales"), F.sum("total").alias("revenue"))
    return (
        buyer_months.join(email_cohorts, "email")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("month_offset"))
        .agg(
            F.count("*").alias("n_buyers"),
            F.sum("n_sales").alias("n_sales"),
            sum_or_zero("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
        )
        .join(cohort_sizes, "cohort")
        .withColumn("cohort", month_label(F.col("cohort")))
        .select(
            "cohort", "month_offset", "cohort_size", "n_buyers", "n_sales", "revenue"
        )
    )
