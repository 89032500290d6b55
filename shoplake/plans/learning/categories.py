"""Product category classification and category sales forecasting."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.clock import REPORT_DATE, YEAR_START
from shoplake.models import forecast
from shoplake.models.categories import CategoryModel, first_word_baseline
from shoplake.models.holdout import split_by_creation_time
from shoplake.operators.joins import lookup
from shoplake.runtime import checkpoint, run_in_parallel, repartition_if_small
from shoplake.schemas import CATEGORIES, PRODUCTS, SALES
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table


def predict_product_categories(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    test_from: datetime = YEAR_START,
) -> DataFrame:
    """Train a text classifier on older products with a known category, and predict a category for every product.

    The model is saved along with its test accuracy on newer products and that of a first-word baseline.
    """
    known_categories = (
        read_table(spark, data_dir, CATEGORIES, ["name"]).toDF("category").distinct()
    )
    products = repartition_if_small(read_table(spark, data_dir, PRODUCTS), "id")
    products = lookup(
        products,
        known_categories.withColumn("listed", F.lit(True)),
        "category",
        "left",
        ["id"],
    )
    products = products.withColumn(
        "split", split_by_creation_time(F.col("listed"), test_from)
    )
    model = CategoryModel.train(products.filter(F.col("split") == "train"))
    predictions = checkpoint(
        model.predict(products).select(
            "id", "name", "split", "category", "predicted_category"
        )
    )

    train, test = (
        predictions.filter(F.col("split") == split) for split in ("train", "test")
    )
    accuracy = first_word_baseline(train, test).agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("predicted_category") == F.col("category")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("baseline_category") == F.col("category")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    output = OutputFolder(spark, model_dir)
    run_in_parallel(
        spark,
        lambda: model.save(output),
        lambda: output.publish("test_accuracy", accuracy, "json"),
    )
    return predictions.drop("name")


def forecast_category_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    horizon: int = 3,
) -> DataFrame:
    """Write a sales forecast for each category in the categories table, with a backtest and its error metrics."""
    tables = (
        read_table(spark, data_dir, spec) for spec in (SALES, PRODUCTS, CATEGORIES)
    )
    output = OutputFolder(spark, output_dir)
    with output.transaction() as txn:
        txn.replace(
            "forecasts", forecast.forecast_category_sales(*tables, report_date, horizon)
        )
        txn.replace(
            "backtest_errors", forecast.backtest_errors(txn.read("forecasts")), "json"
        )
    return output.read("forecasts").drop("baseline_sales")
