"""Incremental refresh of monthly sales per product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.trends import monthly_product_sales
from shoplake.schemas import SALES
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table

TABLE_NAME = "monthly_product_sales"


def refresh_product_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge sales added since the last refresh into the monthly product sales table."""
    return merge_sales_increment(
        OutputFolder(spark, output_dir), read_table(spark, data_dir, SALES)
    )


def merge_sales_increment(output: OutputFolder, sales: DataFrame) -> DataFrame:
    """Merge an incremental batch of sales into the stored table and return the updated table.

    A batch must contain every sale in its id range. Processed ranges are committed together with the
    aggregates and used to skip sales that are already merged, so batches can arrive in any order. A
    late-arriving sale has a new id and updates the month in which it occurred.
    """
    merged_ranges = output.notes.get("instalments", [])
    gap_filters = [
        F.col("id").between(first, last)
        for first, last in _missing_id_ranges(merged_ranges)
    ]
    sales = sales.filter(_any_of(gap_filters))
    gap_index = F.array_position(F.array(F.lit(False), *gap_filters), True)
    new_ranges = sales.groupBy(gap_index).agg(F.min("id"), F.max("id")).collect()
    if new_ranges or TABLE_NAME not in output:
        with output.transaction() as txn:
            txn.accumulate(
                TABLE_NAME, monthly_product_sales(sales), ["product_id", "month"]
            )
            txn.notes["instalments"] = merged_ranges + [
                {"first_id": first, "last_id": last} for _, first, last in new_ranges
            ]
    return output.read(TABLE_NAME)


def _missing_id_ranges(merged_ranges: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Return the inclusive id ranges not covered by ``merged_ranges``."""
    starts = [-(2**63), *sorted(id_range["last_id"] + 1 for id_range in merged_ranges)]
    ends = [*sorted(id_range["first_id"] - 1 for id_range in merged_ranges), 2**63 - 1]
    return [(start, end) for start, end in zip(starts, ends) if start <= end]


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions into a balanced OR tree, which limits expression depth and preserves predicate pushdown."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
