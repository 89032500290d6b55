"""Date range reports that use partition pruning to read only the relevant months of an indexed database."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.clock import RUN_TIME, YEAR_START
from shoplake.plans.loading.database import init_database
from shoplake.plans.loading.indexes import index_database
from shoplake.schemas import PRODUCTS
from shoplake.sources import catalog


def compare_with_year_before(
    spark: SparkSession,
    database: str,
    since: datetime = YEAR_START,
    before: datetime = RUN_TIME,
) -> DataFrame:
    """Compare each category's sales in a period with the same period a year earlier.

    The period is ``[since, before)``. Categories with a sale in either period are included, and null is its own
    category. Revenue is null with no totals to sum; ``growth`` is null if either revenue is null or prior revenue is 0.
    """

    def aggregate_by_product(
        start: datetime, end: datetime, *metric_names: str
    ) -> DataFrame:
        # Pre-aggregate to one row per product so that best sellers do not skew the join.
        grouped_sales = catalog.read_sales_between(spark, database, start, end).groupBy(
            "product_id"
        )
        return grouped_sales.agg(F.count("*"), F.sum("total")).toDF("id", *metric_names)

    current = aggregate_by_product(since, before, "n_sales", "revenue")
    prior = aggregate_by_product(
        _year_before(since), _year_before(before), "n_sales_before", "revenue_before"
    )
    totals = current.unionByName(prior, allowMissingColumns=True).fillna(
        0, ["n_sales", "n_sales_before"]
    )
    by_category = totals.join(spark.table(f"{database}.{PRODUCTS.name}"), "id").groupBy(
        "category"
    )
    growth = (
        F.try_divide(
            F.col("revenue").cast("double"), F.col("revenue_before").cast("double")
        )
        - 1
    )
    return by_category.agg(
        *(F.sum(name).alias(name) for name in totals.columns[1:])
    ).withColumn("growth", growth)


def year_on_year_sales(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    location: str | None = None,
    since: datetime = YEAR_START,
    before: datetime = RUN_TIME,
) -> DataFrame:
    """Publish and index a database if needed, then run ``compare_with_year_before`` on it."""
    database, location = catalog.resolve_database(spark, database, location)
    init_database(spark, data_dir, database, location)
    index_database(spark, database)
    return compare_with_year_before(spark, database, since, before)


def _year_before(time: datetime) -> datetime:
    """Shift a timestamp back one year. February 29 has no counterpart, so any time on it maps to March 1 at 00:00."""
    return (
        datetime(time.year - 1, 3, 1)
        if (time.month, time.day) == (2, 29)
        else time.replace(year=time.year - 1)
    )
