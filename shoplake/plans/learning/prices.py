"""Training and scoring for the price model, an alternative to rule-based pricing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.clock import RUN_TIME, YEAR_START
from shoplake.models.holdout import split_by_creation_time
from shoplake.models.price import DEFAULT_LIMITS, PriceLimits, PriceModel
from shoplake.operators.pricing import is_valid, validate_price_requests
from shoplake.runtime import repartition_if_small
from shoplake.schemas import PRICE_REQUESTS, PRODUCTS
from shoplake.sources.exports import export_responses
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table


def train_price_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    test_from: datetime = YEAR_START,
    run_time: datetime = RUN_TIME,
    limits: PriceLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Train the model on older products, save it, evaluate it on newer ones, and return predictions for all."""
    products = _read_products(spark, data_dir).withColumn(
        "split", split_by_creation_time(F.col("price") > 0, test_from)
    )
    output = OutputFolder(spark, model_dir)
    PriceModel.train(
        products.filter(F.col("split") == "train"), _model_version(run_time), limits
    ).save(output)

    predictions = PriceModel.load(output).predict(products)
    test_metrics = predictions.filter(F.col("split") == "test").agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs(F.col("predicted_price") - F.col("price"))).alias("model_mae"),
        F.avg(F.abs(F.col("baseline_price") - F.col("price"))).alias("baseline_mae"),
    )
    output.publish("test_errors", test_metrics, "json")
    return predictions.select("id", "split", "price", "predicted_price")


def score_requests_with_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    limits: PriceLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Train the model on all products with a positive price, save it, and score the price requests."""
    output = OutputFolder(spark, output_dir)
    PriceModel.train(
        _read_products(spark, data_dir).filter(F.col("price") > 0),
        _model_version(run_time),
        limits,
    ).save(output)
    return score_with_saved_model(spark, data_dir, output.root, output.root)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score price requests with a saved model, write rejected requests separately, and return the predictions."""
    model = PriceModel.load(OutputFolder(spark, model_dir))
    requests = validate_price_requests(
        repartition_if_small(read_table(spark, data_dir, PRICE_REQUESTS), "request_id")
    )
    scored = model.predict(
        requests.withColumn("season", F.quarter("received_at"))
    ).drop("baseline_price")
    response_columns = {
        "predicted_price": F.col("predicted_price"),
        "model_version": F.lit(model.version),
    }
    responses = scored.withColumns(
        {name: F.when(is_valid(), value) for name, value in response_columns.items()}
    )
    answered = export_responses(responses, output_dir).filter(
        F.col("outcome") == "answered"
    )
    return answered.select(
        "request_id", "category", "stock", "season", "predicted_price"
    )


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(
        spark, data_dir, PRODUCTS, ["id", "category", "stock", "price", "created_at"]
    )
    return products.withColumn("season", F.quarter("created_at"))


def _model_version(trained_at: datetime) -> str:
    return f"price-{trained_at:%Y%m%d-%H%M%S}"
