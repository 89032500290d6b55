"""Batch and streaming readers for input tables.

A data folder stores each table as a Parquet file or folder named ``<name>.parquet``. The output folder of
a load, a snapshot or the clustered layout can also be used as a data folder, so batch jobs can be chained.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import SALES, TableSpec
from shoplake.sources import clustered, files
from shoplake.sources.output import OutputFolder


def table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    return files.exists(spark, table_path(data_dir, spec)) or spec.name in OutputFolder(
        spark, data_dir
    )


def read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, columns: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema, optionally selecting only ``columns``."""
    return _scan_table(spark, data_dir, spec).select(*(columns or spec.columns))


def read_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales, keeping the clustered layout's ``sale_month``, if present, for pruning in ``reports.sales_since``."""
    sales = _scan_table(spark, data_dir, SALES)
    return sales.select(*SALES.columns, *{"sale_month"}.intersection(sales.columns))


def _scan_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    path = table_path(data_dir, spec)
    if files.exists(spark, path):
        return spark.read.schema(spec.schema).parquet(path)
    return clustered.to_declared_schema(OutputFolder(spark, data_dir).read(spec.name))


def read_stream(
    spark: SparkSession, data_dir: str, spec: TableSpec, max_files: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with at most ``max_files`` files per micro-batch."""
    path = table_path(data_dir, spec)
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(spec.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # By default Spark ignores files over a week older than the newest one, which would drop late-arriving files.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or a glob; using a glob also supports single-file tables.
    folder, name = path.rsplit("/", 1)
    return reader.parquet(f"{folder}/{{{name}}}")
