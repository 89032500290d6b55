"""Embedding generation and clustering for the vector collection."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.models.text_embedding import TextModel, embed_texts
from shoplake.operators.vectors.kmeans import assign_clusters, fit_clusters
from shoplake.runtime import create_small_df, repartition_if_small
from shoplake.schemas import PRODUCT_VECTORS, PRODUCTS
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table
from shoplake.sources.vectors import read_vectors


def embed_product_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed each product's name and full description, and write the result as a vector collection."""
    products = repartition_if_small(
        read_table(spark, data_dir, PRODUCTS, ["id", "name", "description"]), "id"
    )
    model = TextModel()
    vectors = embed_texts(products, "id", "name", "description", model).toDF(
        *PRODUCT_VECTORS.columns
    )
    return model.save(OutputFolder(spark, output_dir), PRODUCT_VECTORS.name, vectors)


def cluster_product_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 20
) -> DataFrame:
    """Assign product vectors to at most ``k`` k-means clusters, and write the centroids and cluster sizes."""
    vectors = read_vectors(spark, data_dir)
    clusters = fit_clusters(vectors, k)
    cluster_stats = (
        zip(clusters.sizes.tolist(), clusters.means.tolist()) if clusters else ()
    )
    centroid_rows = [
        {"cluster": cluster_id, "size": size, "centre": mean}
        for cluster_id, (size, mean) in enumerate(cluster_stats)
    ]
    centroids = create_small_df(
        spark, centroid_rows, "cluster int, size bigint, centre array<double>"
    )
    OutputFolder(spark, output_dir).publish("cluster_centres", centroids)
    return assign_clusters(vectors, clusters).withColumnRenamed("id", "product_id")
