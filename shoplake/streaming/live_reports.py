"""Streaming reports that update incrementally as sales arrive.

Each micro-batch is aggregated and added to stored running totals, so earlier sales are never reread.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.clock import REPORT_DATE
from shoplake.operators import reports
from shoplake.operators.merging import add_totals
from shoplake.operators.ranking import top_k
from shoplake.runtime import checkpoint_with_metrics, pin
from shoplake.schemas import PRODUCTS, SALES
from shoplake.sources.output import OutputFolder, Transaction
from shoplake.sources.tables import read_stream, read_table
from shoplake.streaming.runner import CATCH_UP, Pace, merge_once


def stream_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Atomically publish monthly sales and the five best-selling products after each micro-batch."""
    products = read_table(spark, data_dir, PRODUCTS)
    output = OutputFolder(spark, output_dir)

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_totals = reports.aggregate_sales_by_product(batch_df).withColumn(
            "listed", F.lit(0)
        )
        if "product_totals" not in output:
            # Seed a row for every product so that ranking needs only the totals table and includes unsold products.
            initial_totals = {
                "units_sold": F.lit(0),
                "revenue": F.lit(0),
                "n_sales": F.lit(0),
                "listed": F.lit(1),
            }
            batch_totals = add_totals(
                batch_totals, products.select("id").withColumns(initial_totals), ["id"]
            )
        txn.accumulate(
            "month_totals", reports.monthly_sales(batch_df, report_date), ["month"]
        )
        txn.accumulate("product_totals", batch_totals, ["id"])
        listed_products = txn.read("product_totals").filter(F.col("listed") > 0)
        top_products = top_k(
            listed_products, reports.best_selling_first(), reports.DASHBOARD_PRODUCTS
        )
        top_products, metrics = checkpoint_with_metrics(
            top_products, pin, ids=F.collect_list("id")
        )
        best_sellers = top_products.join(
            F.broadcast(products.filter(F.col("id").isin(metrics["ids"]))), "id"
        )
        txn.replace(
            "dashboard",
            reports.dashboard_sections(txn.read("month_totals"), best_sellers),
            "json",
        )

    sales_stream = read_stream(spark, data_dir, SALES, pace.max_files)
    return merge_once(sales_stream, output, "dashboard", pace, merge_batch)


def stream_category_sales_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Publish the category sales summary after each micro-batch.

    The state store holds a running sale count per category and buyer, and each micro-batch updates only its own keys.
    A buyer is new if their running count equals their count in the current batch, which gives exact distinct counts.
    Hot product keys are detected from the sales available at startup.
    """
    products = read_table(spark, data_dir, PRODUCTS)
    sales_stream = read_stream(spark, data_dir, SALES, pace.max_files)
    hot_products = reports.detect_hot_products(
        read_table(spark, data_dir, SALES), products
    )
    sales = reports.with_product(sales_stream, products, "category", hot=hot_products)
    buyer_key = ["category", "customer_email"]
    running_counts = (
        sales.dropna(subset="customer_email")
        .groupBy(*buyer_key)
        .agg(F.count("*").alias("n_so_far"))
    )
    events = sales.select(*buyer_key, "quantity", "total").unionByName(
        running_counts, allowMissingColumns=True
    )

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        n_sales = F.count_if(F.col("n_so_far").isNull())
        buyer_totals = batch_df.groupBy(*buyer_key).agg(
            n_sales.alias("n_sales"),
            F.sum("quantity").alias("units_sold"),
            F.sum("total").alias("revenue"),
            F.count("total").alias("n_totals"),
            F.max("n_so_far").eqNullSafe(n_sales).cast("long").alias("n_customers"),
        )
        sum_exprs = [
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in buyer_totals.drop(*buyer_key).dtypes
        ]
        txn.accumulate(
            "category_totals",
            buyer_totals.groupBy("category").agg(*sum_exprs),
            ["category"],
        )

        avg_ticket = F.try_divide(F.col("revenue").cast("double"), "n_totals").alias(
            "avg_ticket"
        )
        columns = (
            "category",
            "n_sales",
            "units_sold",
            "revenue",
            avg_ticket,
            "n_customers",
        )
        txn.replace(
            "category_sales_summary",
            txn.read("category_totals").select(*columns),
            "json",
        )

    return merge_once(
        events,
        OutputFolder(spark, output_dir),
        "category_sales_summary",
        pace,
        merge_batch,
    )
