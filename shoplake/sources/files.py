"""Helpers for reading and writing small files on any file system Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that every process resolves it the same way."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, raising ``FileExistsError`` if ``path`` already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
