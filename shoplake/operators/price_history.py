"""List price history, built from the catalogue and its change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup
from shoplake.operators.timelines import as_of_join, value_periods
from shoplake.schemas import BIGINT, TIME


def price_changes(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each product's initial catalogue price (with a null ``changed_at``) and its price updates."""
    initial_prices = products.select(
        F.col("id").alias("product_id"),
        F.lit(None).cast(TIME).alias("changed_at"),
        F.lit(0).cast(BIGINT).alias("update_id"),
        "price",
    )
    price_updates = (
        updates.filter(F.array_contains("set_columns", "price"))
        .select(*initial_prices.columns)
        .distinct()
    )
    return initial_prices.unionByName(
        lookup(
            price_updates,
            initial_prices.select("product_id"),
            "product_id",
            "left_semi",
        )
    )


def product_price_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each product's list prices and their validity periods, without gaps or overlaps."""
    return value_periods(
        price_changes(products, updates),
        "product_id",
        "changed_at",
        "update_id",
        "price",
    )


def sales_against_list_price(
    sales: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each timestamped sale of a known product, with the list price as of the sale and the discount."""
    events = sales.select(
        "id", "product_id", "sold_at", "unit_price", "quantity"
    ).dropna(subset="sold_at")
    changes = price_changes(products, updates).toDF(
        "product_id", "sold_at", "id", "list_price"
    )
    return as_of_join(events, changes, "product_id", "sold_at", "id").select(
        F.col("id").alias("sale_id"),
        "product_id",
        "sold_at",
        "unit_price",
        "list_price",
        ((F.col("list_price") - F.col("unit_price")) * F.col("quantity")).alias(
            "discount"
        ),
    )
