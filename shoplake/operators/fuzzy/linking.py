"""Record linkage from free-text values to reference records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.fuzzy.matching import best_match
from shoplake.operators.joins import lookup
from shoplake.runtime import checkpoint


def repair_product_categories(
    products: DataFrame, categories: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Map each product's category to a reference category. ``method`` is ``exact``, ``fuzzy`` or ``none``.

    Each distinct spelling is matched once, regardless of how many products use it.
    """
    reference = categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name")
    )
    exact_matches = reference.groupBy(F.col("category_name").alias("category")).agg(
        F.lit("exact").alias("method"),
        F.min("category_id").alias("category_id"),
        F.lit(1.0).alias("similarity"),
    )
    unmatched = (
        products.select("category")
        .distinct()
        .join(exact_matches, "category", "left_anti")
    )
    fuzzy_matches = best_match(
        _to_text_table(unmatched), reference.toDF("id", "text"), threshold
    )
    category_mapping = exact_matches.union(
        fuzzy_matches.select("left_id", F.lit("fuzzy"), "right_id", "similarity")
    ).join(reference, "category_id")
    return (
        lookup(products.select("id", "category"), category_mapping, "category", "left")
        .fillna("none", "method")
        .select(
            "id", "category", "method", "category_id", "category_name", "similarity"
        )
    )


def link_buyers_to_customers(
    sales: DataFrame, customers: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Link each distinct name and email pair in ``sales`` to a registered customer.

    ``method`` is the first strategy that matches: ``email``, ``folded_email`` (lowercased and trimmed),
    ``name`` (best fuzzy match), otherwise ``none``. Only buyers without an email match are fuzzy-matched.
    """
    buyers = sales.groupBy("customer_name", "customer_email").agg(
        F.count("*").alias("n_sales")
    )
    linked = checkpoint(buyers)
    for method, normalize in (
        ("email", _blank_to_null),
        ("folded_email", _normalize_email),
    ):
        customers_by_email = customers.groupBy(
            normalize(F.col("email")).alias("address")
        ).agg(F.min("id").alias(method))
        linked = lookup(
            linked.withColumn("address", normalize(F.col("customer_email"))),
            customers_by_email,
            "address",
            "left",
        )
    linked = checkpoint(linked.drop("address"))

    unmatched_names = (
        linked.filter(F.col("folded_email").isNull()).select("customer_name").distinct()
    )
    name_matches = best_match(
        _to_text_table(unmatched_names),
        customers.select("id", F.col("name").alias("text")),
        threshold,
    )
    linked = lookup(
        linked,
        name_matches.drop("similarity").toDF("customer_name", "name"),
        "customer_name",
        "left",
    )

    methods = ["email", "folded_email", "name"]
    method = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in methods), F.lit("none")
    )
    return linked.select(
        *buyers.columns,
        method.alias("method"),
        F.coalesce(*methods).alias("customer_id")
    )


def _to_text_table(distinct_values: DataFrame) -> DataFrame:
    """Convert a column of distinct strings to an ``id, text`` table, using each string as its own id."""
    return distinct_values.toDF("id").withColumn("text", F.col("id"))


def _blank_to_null(email: Column) -> Column:
    return F.when(F.trim(email) != "", email)


def _normalize_email(email: Column) -> Column:
    return F.lower(F.trim(_blank_to_null(email)))
