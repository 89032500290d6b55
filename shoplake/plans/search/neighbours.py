"""Nearest-neighbour product search by cosine similarity. Rows without a valid vector are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import WORD_PATTERN
from shoplake.models.text_embedding import TextModel, embed_texts
from shoplake.operators.merging import compact_change_log
from shoplake.operators.vectors import nearest
from shoplake.operators.vectors.codes import encode_members, search_codes
from shoplake.operators.vectors.embeddings import filter_valid_vectors
from shoplake.operators.vectors.index import (
    approx_neighbours,
    build_index,
    search_index,
)
from shoplake.plans.search.collection import embed_product_text
from shoplake.runtime import checkpoint, create_small_df
from shoplake.schemas import (
    PRODUCT_SEARCHES,
    PRODUCT_UPDATES,
    PRODUCT_VECTORS,
    PRODUCTS,
)
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table
from shoplake.sources.vectors import (
    load_codes,
    load_index,
    read_vectors,
    save_index,
    upsert_vectors,
)


def vector_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the exact ``k`` nearest products for each query in the batch."""
    return _format_search_results(
        nearest.vector_top_k(
            read_vectors(spark, data_dir),
            _read_queries(spark, data_dir).drop("label"),
            k,
        )
    )


def filtered_vector_search(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the exact ``k`` nearest in-stock products for each query, filtered by its category if it has one."""
    in_stock = read_table(spark, data_dir, PRODUCTS).filter(F.col("stock") > 0)
    candidates = in_stock.select(
        "id", F.col("category").alias("label"), "name", "price"
    )
    corpus = read_vectors(spark, data_dir).join(candidates, "id")
    return _format_search_results(
        nearest.vector_top_k(corpus, _read_queries(spark, data_dir), k), "name", "price"
    )


def approx_vector_top_k(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Build and save an approximate nearest-neighbour (ANN) index of the collection, then run the queries on it."""
    output = OutputFolder(spark, index_dir)
    save_index(output, build_index(read_vectors(spark, data_dir), k))
    return search_vector_index(spark, data_dir, output.root, k)


def coded_vector_top_k(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Like ``approx_vector_top_k``, but also store quantised codes so that queries fetch only shortlisted vectors."""
    output = OutputFolder(spark, index_dir)
    index = build_index(read_vectors(spark, data_dir), k)
    save_index(output, index, encode_members(index))
    return search_vector_index(spark, data_dir, output.root, k)


def search_vector_index(
    spark: SparkSession, data_dir: str, index_dir: str, k: int = 10
) -> DataFrame:
    """Run a batch of ANN queries against an existing index, using its quantised codes if available."""
    output = OutputFolder(spark, index_dir)
    queries = _read_queries(spark, data_dir)
    index = load_index(output)
    codes = load_codes(output)
    return _format_search_results(
        search_codes(index, codes, queries, k)
        if codes
        else search_index(index, queries, k)
    )


def update_vector_index(
    spark: SparkSession, data_dir: str, index_dir: str, k: int = 10
) -> DataFrame:
    """Upsert a batch of ``product_vectors`` into a stored index and return the number of products changed.

    A valid vector replaces the product's previous one, and an invalid one deletes its entry. Other products are unchanged.
    """
    batch = read_table(spark, data_dir, PRODUCT_VECTORS).toDF("id", "embedding")
    n_changed = upsert_vectors(OutputFolder(spark, index_dir), batch, k)
    return create_small_df(spark, [{"n_changed": n_changed}], "n_changed bigint")


def stocked_vector_top_k(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Run ANN queries over the products that are in stock after applying the change log.

    Builds an index of in-stock products if none exists, then updates it from the change log: sold-out products
    are removed and restocked products are added.
    """
    output = OutputFolder(spark, index_dir)
    vectors = read_vectors(spark, data_dir)
    products = read_table(spark, data_dir, PRODUCTS, ["id", "stock"])
    if not output.version:
        index = build_index(
            vectors.join(products.filter(F.col("stock") > 0), "id", "left_semi"), k
        )
        save_index(output, index, encode_members(index))
    change_log = read_table(spark, data_dir, PRODUCT_UPDATES).withColumnRenamed(
        "product_id", "id"
    )
    stock_updates = (
        compact_change_log(change_log, "id", ["stock"])
        .dropna(subset="stock")
        .join(products, "id", "left_semi")
    )
    vector_updates = stock_updates.join(vectors, "id", "left").select(
        "id", F.when(F.col("stock.value") > 0, F.col("embedding"))
    )
    upsert_vectors(output, vector_updates.toDF("id", "embedding"), k)
    return search_vector_index(spark, data_dir, output.root, k)


def approx_similar_products(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the approximate nearest neighbours of every product in the vector collection."""
    neighbours = approx_neighbours(read_vectors(spark, data_dir), k).select(
        "query_id", "position", "id", "similarity"
    )
    return neighbours.toDF("product_id", "position", "neighbour_id", "similarity")


def search_products_by_text(
    spark: SparkSession, data_dir: str, collection_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Embed all products, then query the resulting collection with the search terms."""
    collection_dir = OutputFolder(spark, collection_dir).root
    embed_product_text(spark, data_dir, collection_dir)
    return search_saved_collection(spark, data_dir, collection_dir, k)


def search_saved_collection(
    spark: SparkSession, data_dir: str, collection_dir: str, k: int = 10
) -> DataFrame:
    """Return the exact ``k`` nearest products for each search term from a collection written by ``embed_product_text``.

    Terms are embedded with the collection's own model; terms containing no words return no results. Each row includes
    the product's ``name`` and ``embedding`` and the ``term_embedding``.
    """
    model = TextModel.load(OutputFolder(spark, collection_dir))
    terms = read_table(spark, data_dir, PRODUCT_SEARCHES, ["search_id", "term"]).filter(
        F.col("term").rlike(WORD_PATTERN)
    )
    queries = checkpoint(
        embed_texts(terms, "search_id", "term", model=model).toDF(
            "query_id", "embedding"
        )
    )
    corpus = read_vectors(spark, collection_dir).withColumn(
        "vector", F.col("embedding")
    )
    matches = checkpoint(
        nearest.vector_top_k(corpus, queries, k).withColumnRenamed(
            "vector", "embedding"
        )
    )
    enriched = matches.join(read_table(spark, data_dir, PRODUCTS, ["id", "name"]), "id")
    enriched = enriched.join(queries.toDF("query_id", "term_embedding"), "query_id")
    hits = _format_search_results(enriched, "name", "term_embedding", "embedding")
    return hits.select(
        "search_id",
        "position",
        "product_id",
        "name",
        "similarity",
        "term_embedding",
        "embedding",
    )


def _read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    searches = read_table(
        spark, data_dir, PRODUCT_SEARCHES, ["search_id", "embedding", "category"]
    )
    return filter_valid_vectors(searches).toDF("query_id", "embedding", "label")


def _format_search_results(matches: DataFrame, *extra_columns: str) -> DataFrame:
    search_id = F.col("query_id").alias("search_id")
    product_id = F.col("id").alias("product_id")
    return matches.select(
        search_id, "position", product_id, *extra_columns, "similarity"
    )
