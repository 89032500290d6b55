"""Rule-based price estimates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoplake.clock import RUN_TIME
from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.operators import pricing
from shoplake.runtime import repartition_if_small
from shoplake.schemas import PRICE_REQUESTS, PRODUCTS, SALES
from shoplake.sources.exports import export_responses
from shoplake.sources.tables import read_table


def score_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price of every product from its category and stock."""
    return pricing.score_prices(
        read_table(spark, data_dir, PRODUCTS, ["id", "category", "stock"])
    )


def validate_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each price request, with category and stock for valid requests."""
    requests = repartition_if_small(
        read_table(spark, data_dir, PRICE_REQUESTS), "request_id"
    )
    return pricing.validate_price_requests(requests).select(
        "request_id", "status", "category", "stock"
    )


def score_price_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write a JSON response for each valid price request, and write rejected requests separately with their status."""
    requests = repartition_if_small(
        read_table(spark, data_dir, PRICE_REQUESTS), "request_id"
    )
    responses = pricing.score_price_requests(requests, timestamp_ntz_literal(run_time))
    return pricing.flatten_responses(export_responses(responses, output_dir))


def price_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the price estimates against actual sale prices, per category."""
    return pricing.price_rule_backtest(
        read_table(spark, data_dir, SALES), read_table(spark, data_dir, PRODUCTS)
    )
