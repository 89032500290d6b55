"""Approximate aggregations over all sales, computed in bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import sketches
from shoplake.operators.reports import with_product
from shoplake.schemas import PRODUCTS, SALES
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table


def approx_category_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches per category and month, then estimate distinct buyers per month and overall (``all``)."""
    enriched = with_product(
        read_table(spark, data_dir, SALES),
        read_table(spark, data_dir, PRODUCTS),
        "category",
    )
    monthly_sketches = OutputFolder(spark, output_dir).publish(
        "buyer_sketches", sketches.buyer_sketches(enriched)
    )
    return sketches.estimate_buyers(
        monthly_sketches.unionByName(
            sketches.merge_periods(monthly_sketches, F.lit("all"))
        )
    )


def approx_sale_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of sale totals per category."""
    enriched = with_product(
        read_table(spark, data_dir, SALES),
        read_table(spark, data_dir, PRODUCTS),
        "category",
    )
    return sketches.approx_sale_quartiles(enriched)


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the products and buyers that account for more than ``share`` of all sales."""
    heavy_hitters = sketches.heavy_hitters(
        read_table(spark, data_dir, SALES), ["product_id", "customer_email"], share
    )
    return heavy_hitters.withColumnRenamed("count", "n_sales")
