"""Column-level data profiling."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from shoplake.functions.amounts import sum_or_zero


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, top value frequency and max string length.

    Each column is scanned separately, so a columnar table is read only once in total. Value counts
    are partially aggregated before the shuffle.
    """
    profiles = [
        _profile_column(name, table, field)
        for name, table in tables.items()
        for field in table.schema
    ]
    return reduce(DataFrame.unionByName, profiles)


def _profile_column(table_name: str, table: DataFrame, field: StructField) -> DataFrame:
    value, frequency = F.col("value"), F.col("count")
    length = (
        F.char_length(value)
        if isinstance(field.dataType, StringType)
        else F.lit(None).cast("int")
    )
    value_counts = table.groupBy(table[field.name].alias("value")).count()
    return value_counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(field.name).alias("column_name"),
        sum_or_zero(frequency).alias("n_rows"),
        sum_or_zero(F.when(value.isNull(), frequency)).alias("n_nulls"),
        F.count(value).alias("n_distinct"),
        F.coalesce(F.max(F.when(value.isNotNull(), frequency)), F.lit(0)).alias(
            "max_repeats"
        ),
        F.max(length).alias("max_length"),
    )
