"""Clustered layouts for sales and products that minimize the data scanned by common lookups.

Sales are partitioned by month and sorted by product within each partition, so a product lookup skips
files, row groups and pages using min/max statistics; a Bloom filter does the same for email lookups.
Products are partitioned by category. Range partitioning spreads a hot month, product or category
across tasks in proportion to its size.

Spark does not push TIMESTAMP_NTZ filters down to Parquet, so ``sold_at`` is stored as a UTC timestamp and
cast back on read. The optimizer unwraps the cast, so range filters on it skip the other months.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.runtime import setting
from shoplake.schemas import PRODUCTS, SALES
from shoplake.sources.output import Layout, OutputFolder

SALES_LAYOUT = Layout(
    partition_by=["sale_month"],
    sort_by=["product_id", "id"],
    ranged=True,
    options={
        "parquet.bloom.filter.enabled#customer_email": "true",
        "parquet.bloom.filter.expected.ndv#customer_email": "100000",
        "parquet.block.row.count.limit": "100000",
        "parquet.page.row.count.limit": "1000",
    },
    settings={"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"},
)
PRODUCTS_LAYOUT = Layout(partition_by=["category_key"], sort_by=["id"], ranged=True)
LAYOUTS = {SALES.name: SALES_LAYOUT, PRODUCTS.name: PRODUCTS_LAYOUT}

# Hash free text into a safe partition value. Unhashed, empty strings collide with null, and case variants may collide.
CATEGORY_KEY = "coalesce(sha1(category), 'none')"
# True for every row. Combined with a category equality filter, it lets the optimizer infer a partition filter.
PRUNING_HINTS = {PRODUCTS.name: f"category_key = {CATEGORY_KEY}"}


def write_clustered(
    output: OutputFolder, sales: DataFrame, products: DataFrame
) -> None:
    """Overwrite the sales and products tables in ``output`` using the clustered layouts."""
    with output.transaction() as txn:
        for df, (name, layout) in zip((sales, products), LAYOUTS.items()):
            txn.replace(name, to_storage_schema(df, layout), layout=layout)


def to_storage_schema(df: DataFrame, layout: Layout) -> DataFrame:
    """Convert ``df`` from its declared schema by adding any partition column and casts that ``layout`` requires."""
    if "sale_month" in layout.partition_by:
        month = F.trunc(F.col("sold_at").cast("date"), "month")
        return _cast_sale_time(df.withColumn("sale_month", month), "timestamp_ltz")
    if "category_key" in layout.partition_by:
        return df.withColumn("category_key", F.expr(CATEGORY_KEY))
    return df


def to_declared_schema(df: DataFrame) -> DataFrame:
    """Restore a stored table's declared types. If it is clustered, plain filters on the result enable data skipping."""
    if "sale_month" in df.columns:
        return _cast_sale_time(df, "timestamp_ntz")
    if "category_key" in df.columns:
        return df.filter(PRUNING_HINTS[PRODUCTS.name])
    return df


def read_logical_table(output: OutputFolder, name: str) -> DataFrame:
    """Read a table with its declared types and without the derived partition columns."""
    df = output.read(name)
    return (to_declared_schema(df) if name == SALES.name else df).drop(
        "sale_month", "category_key"
    )


def read_sales_by_month(output: OutputFolder, month: date) -> DataFrame:
    return _read_filtered_sales(output, F.col("sale_month") == month.replace(day=1))


def sales_of_product(output: OutputFolder, product_id: int) -> DataFrame:
    return _read_filtered_sales(output, F.col("product_id") == product_id)


def sales_of_buyer(output: OutputFolder, email: str) -> DataFrame:
    return _read_filtered_sales(output, F.col("customer_email") == email)


def read_products_by_category(output: OutputFolder, category: str | None) -> DataFrame:
    predicate = (
        F.col("category_key") == "none"
        if category is None
        else F.col("category") == category
    )
    return (
        to_declared_schema(output.read(PRODUCTS.name))
        .filter(predicate)
        .select(*PRODUCTS.columns)
    )


def _read_filtered_sales(output: OutputFolder, predicate: Column) -> DataFrame:
    return (
        to_declared_schema(output.read(SALES.name))
        .filter(predicate)
        .select(*SALES.columns)
    )


def _cast_sale_time(sales: DataFrame, dtype: str) -> DataFrame:
    """Cast ``sold_at`` in UTC. A cast binds its time zone when resolved, so the session zone never shifts values."""
    with setting(sales.sparkSession, "spark.sql.session.timeZone", "UTC"):
        return sales.withColumn("sold_at", F.col("sold_at").cast(dtype))
