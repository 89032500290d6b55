"""Readers for the tables in a corpus data directory. No schema is enforced."""

from pyspark.sql import DataFrame, SparkSession

from shoplake.runtime import repartition_if_small
from shoplake.sources import files


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, partition_key: str | None = None
) -> DataFrame:
    """Read ``<name>.parquet``. A single small file is repartitioned by ``partition_key`` to avoid running as one task."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    df, (fs, hadoop_path) = spark.read.parquet(path), files.get_fs_and_path(spark, path)
    return (
        repartition_if_small(df, partition_key)
        if partition_key and fs.isFile(hadoop_path)
        else df
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", "doc_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "pages", "page_id")
