"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import month_label, month_number

# A theta sketch of 2^14 entries is exact up to that many values, and has a standard error of 0.8% beyond.
LOG_SKETCH_ENTRIES = 14

QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}


def buyer_sketches(detail: DataFrame) -> DataFrame:
    """Return the sale count and a mergeable sketch of distinct buyers per category and month.

    Theta sketches are insensitive to input order and duplicates.
    """
    # Sketches ignore empty strings, which count as a buyer here, so hash the email first.
    buyer_hash = F.when(
        F.col("customer_email").isNotNull(), F.xxhash64("customer_email")
    )
    return (
        detail.groupBy("category", month_number("sold_at").alias("period"))
        .agg(
            F.count("*").alias("n_sales"),
            F.theta_sketch_agg(buyer_hash, LOG_SKETCH_ENTRIES).alias("buyers"),
        )
        .withColumn(
            "period", F.coalesce(month_label(F.col("period")), F.lit("unknown"))
        )
    )


def merge_periods(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge ``buyer_sketches`` into longer periods, such as ``substring("period", 1, 4)`` for years."""
    return sketches.groupBy("category", period.alias("period")).agg(
        F.sum("n_sales").alias("n_sales"),
        F.theta_union_agg("buyers", LOG_SKETCH_ENTRIES).alias("buyers"),
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    return sketches.withColumn("n_customers", F.theta_sketch_estimate("buyers")).drop(
        "buyers"
    )


def approx_sale_quartiles(detail: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return the exact count, min and max of sale totals per category, plus quantiles accurate to ``rank_error``."""
    estimates = F.percentile_approx(
        "total", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        detail.dropna(subset=["category", "total"])
        .groupBy("category")
        .agg(
            F.count("*").alias("n"),
            F.min("total").alias("min_total"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max("total").alias("max_total"),
        )
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Find the values that make up more than ``min_support`` of each column's non-null rows.

    Values below half that threshold are never returned. Each column's frequent-items sketch is built
    in one pass and sized to keep the frequency error under a fifth of ``min_support``.
    """
    n_reported = math.ceil(2 / min_support)
    n_tracked = math.ceil(20 / min_support)

    def find_frequent_values(name: str) -> DataFrame:
        values = df.select(F.col(name).alias("value")).filter(
            F.col("value").isNotNull()
        )
        top_items = F.call_function(
            "approx_top_k", F.col("value"), F.lit(n_reported), F.lit(n_tracked)
        )
        return (
            values.agg(top_items.alias("top"), F.count("*").alias("n_total"))
            .select(F.inline("top"), "n_total")
            .filter(F.col("count") > 0.75 * min_support * F.col("n_total"))
            .select(
                F.lit(name).alias("column_name"),
                F.col("item").cast("string").alias("value"),
                "count",
                "n_total",
            )
        )

    return reduce(DataFrame.unionByName, map(find_frequent_values, columns))
