"""Matching by trigram similarity, which ignores case, word order and punctuation."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.fuzzy import linking, matching, postings
from shoplake.schemas import (
    CATEGORIES,
    CUSTOMERS,
    PRODUCT_SEARCHES,
    PRODUCTS,
    SALES,
    TableSpec,
)
from shoplake.sources import trigram_index
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table


def trigram_match(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return every (search, product) pair where the search term is similar to the product name."""
    terms = _read_texts(spark, data_dir, PRODUCT_SEARCHES, "term")
    names = _read_texts(spark, data_dir, PRODUCTS, "name")
    return matching.trigram_match(terms, names, threshold).toDF(
        "search_id", "product_id", "similarity"
    )


def indexed_trigram_match(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    threshold: float = 0.3,
) -> DataFrame:
    """Compute ``trigram_match`` from a stored index, after syncing it with new, renamed and deleted products."""
    index = OutputFolder(spark, index_dir)
    trigram_index.index_texts(index, _read_texts(spark, data_dir, PRODUCTS, "name"))
    return search_trigram_index(spark, data_dir, index.root, threshold)


def search_trigram_index(
    spark: SparkSession, data_dir: str, index_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Match a batch of searches against an existing index, reading their trigrams' posting lists instead of products."""
    terms = _read_texts(spark, data_dir, PRODUCT_SEARCHES, "term")
    index = OutputFolder(spark, index_dir)
    matches = postings.search_posting_lists(
        terms, index.read(trigram_index.LISTS), threshold
    )
    return matches.toDF("search_id", "product_id", "similarity")


def repair_product_categories(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Map each product's free-text category to the categories table by exact or fuzzy match."""
    products = read_table(spark, data_dir, PRODUCTS)
    categories = read_table(spark, data_dir, CATEGORIES)
    return linking.repair_product_categories(products, categories, threshold)


def link_buyers_to_customers(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Link the buyer names and emails recorded on sales to registered customers."""
    sales = read_table(spark, data_dir, SALES)
    customers = read_table(spark, data_dir, CUSTOMERS)
    return linking.link_buyers_to_customers(sales, customers, threshold)


def group_duplicate_products(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Group duplicate products into connected components by name similarity."""
    groups = matching.group_similar_texts(
        _read_texts(spark, data_dir, PRODUCTS, "name"), threshold
    )
    return groups.toDF("id", "group_id", "group_size")


def approx_customer_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Find candidate duplicate customer pairs by name similarity. Approximate: a few pairs may be missed."""
    return matching.approx_similar_pairs(
        _read_texts(spark, data_dir, CUSTOMERS, "name"), threshold
    )


def _read_texts(
    spark: SparkSession, data_dir: str, spec: TableSpec, column: str
) -> DataFrame:
    return read_table(spark, data_dir, spec, [spec.key, column]).toDF("id", "text")
