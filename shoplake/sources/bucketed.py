"""A bucketed layout for joining sales and products without a shuffle.

Both tables are bucketed identically and sorted by product id, so each task sort-merge joins one pair of buckets without
holding either in memory. Hot (best-selling) products would skew their buckets, so their sales and those with a null
product id are distributed evenly across separate files and broadcast-joined to the few hot product rows.

New sales are appended to the same buckets. A running count per product detects when it becomes hot, after which its
sales go to the separate files. Its earlier sales, which were too few to cause skew, stay in their bucket.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.operators.joins import MAX_HOT_KEYS
from shoplake.operators.merging import add_totals
from shoplake.runtime import checkpoint, estimated_bytes, checkpoint_with_metrics
from shoplake.schemas import PRODUCTS, SALES
from shoplake.sources.catalog import (
    VIEWS,
    get_database_folder,
    literal,
    get_table_location,
)
from shoplake.sources.output import Layout, OutputFolder

BUCKETED_SALES = "bucketed_sales"
SPREAD_SALES = "spread_sales"
SALE_COUNTS = "sale_counts"

BYTES_PER_BUCKET = 256 << 20
# The upper bound matches Spark's default bucket limit.
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000
# A product is hot when its sales count exceeds this fraction of the average rows per bucket.
HOT_KEY_FRACTION = 0.25
# Full rewrite thresholds: growth in the recommended bucket count, and the cumulative number of hot products.
MAX_GROWTH_FACTOR = 4
MAX_HOT_PRODUCTS = 4 * MAX_HOT_KEYS

# The join needs no shuffle here, so compute the sums and the distinct customer count in a single pass.
CATEGORY_SALES = """
    SELECT category, count(*) AS n_sales, sum(quantity) AS units_sold, sum(total) AS revenue,
           try_divide(double(sum(total)), count(total)) AS avg_ticket,
           count(DISTINCT customer_email) AS n_customers
    FROM {database}.sales_detail
    GROUP BY category
    ORDER BY revenue DESC NULLS FIRST, category NULLS LAST
"""
PRODUCT_SALES = """
    SELECT /*+ BROADCAST(hot) */ id, name, category, price, stock,
           zeroifnull(sold.units) + zeroifnull(hot.units) AS units_sold,
           CAST(zeroifnull(sold.amount) + zeroifnull(hot.amount) AS DECIMAL(20, 2)) AS revenue,
           zeroifnull(sold.n) + zeroifnull(hot.n) AS n_sales
    FROM {products} LEFT JOIN ({sold}) sold USING (id) LEFT JOIN ({hot}) hot USING (id)
    ORDER BY units_sold DESC, id
"""
SALES_BY_PRODUCT = """
    SELECT product_id AS id, sum(quantity) AS units, sum(total) AS amount, count(*) AS n
    FROM {} GROUP BY product_id
"""


class SalesStats(NamedTuple):
    """Per-product ``counts`` (``product_id, n_sales``), the total count, and the maximum sale id (None if empty)."""

    counts: DataFrame
    n_sales: int
    last_id: int | None


def write_bucketed(
    output: OutputFolder,
    sales: DataFrame,
    products: DataFrame,
    n_buckets: int | None = None,
) -> None:
    """Overwrite the bucketed copy in ``output``. Every row is stored exactly once, unchanged."""
    recommended_buckets = _bucket_count(sales, products)
    stats = _compute_sales_stats(sales)
    n_buckets = n_buckets or recommended_buckets
    hot_ids = _find_hot_products(stats.counts, stats.n_sales / n_buckets)
    is_skewed = _is_skewed_key(hot_ids)
    sales_layout = Layout(sort_by=["product_id"], n_buckets=n_buckets)
    with output.transaction() as txn:
        txn.replace(
            PRODUCTS.name, products, layout=Layout(sort_by=["id"], n_buckets=n_buckets)
        )
        txn.replace(BUCKETED_SALES, sales.filter(~is_skewed), layout=sales_layout)
        txn.replace(SPREAD_SALES, sales.filter(is_skewed).repartition(n_buckets, "id"))
        txn.replace(SALE_COUNTS, stats.counts)
        txn.notes.update(
            best_sellers=hot_ids,
            last_sale=stats.last_id,
            buckets_called_for=recommended_buckets,
        )


def refresh_bucketed(
    output: OutputFolder, sales: DataFrame, products: DataFrame
) -> None:
    """Refresh the bucketed copy in ``output`` from the full source tables in one commit, creating it if missing.

    Assumes sales are append-only with increasing ids. Only new sales are shuffled and written; products are replaced.
    Falls back to a full rewrite if the sales row counts no longer reconcile or the copy exceeds its growth limits.
    """
    last_sale_id = output.notes.get("last_sale")
    n_buckets = output.layout(BUCKETED_SALES).n_buckets
    if (
        last_sale_id is None
        or _bucket_count(sales, products)
        >= MAX_GROWTH_FACTOR * output.notes["buckets_called_for"]
    ):
        return write_bucketed(output, sales, products)
    new_sales = sales.filter(F.col("id") > last_sale_id)
    new_stats = _compute_sales_stats(new_sales)
    n_sales = (
        output.count(BUCKETED_SALES) + output.count(SPREAD_SALES) + new_stats.n_sales
    )
    counts = checkpoint(
        add_totals(output.read(SALE_COUNTS), new_stats.counts, ["product_id"])
    )
    current_hot_ids = _find_hot_products(counts, n_sales / n_buckets)
    all_hot_ids = sorted({*output.notes["best_sellers"], *current_hot_ids})
    if n_sales != sales.count() or len(all_hot_ids) > MAX_HOT_PRODUCTS:
        return write_bucketed(output, sales, products, n_buckets)

    with output.transaction() as txn:
        txn.replace(PRODUCTS.name, products, layout=output.layout(PRODUCTS.name))
        if new_stats.n_sales:
            is_skewed = _is_skewed_key(current_hot_ids)
            n_files = math.ceil(n_buckets * new_stats.n_sales / n_sales)
            txn.append(BUCKETED_SALES, new_sales.filter(~is_skewed))
            txn.append(
                SPREAD_SALES, new_sales.filter(is_skewed).repartition(n_files, "id")
            )
            txn.replace(SALE_COUNTS, counts)
            txn.notes.update(best_sellers=all_hot_ids, last_sale=new_stats.last_id)


def register_bucketed_tables(output: OutputFolder, database: str) -> None:
    """Register ``shop_sales``, ``products`` and the three views over the bucketed copy in a dedicated database."""
    if BUCKETED_SALES not in output:
        raise LookupError(f"{output.root} holds no bucketed copy")
    if SALES.name in get_database_folder(output.spark, database):
        raise FileExistsError(f"{database} is a published database")
    table_names = PRODUCTS.name, BUCKETED_SALES, SPREAD_SALES
    products, bucketed, skewed = (
        _table(output, database, name) for name in table_names
    )
    hot_ids_sql = (
        ", ".join(f"{product_id}L" for product_id in output.notes["best_sellers"])
        or "NULL"
    )
    join_targets = {
        bucketed: products,
        skewed: f"(SELECT /*+ BROADCAST(few) */ * FROM {products} few WHERE id IN ({hot_ids_sql}))",
    }
    join_queries = (
        VIEWS["sales_detail"].format(
            sales=sales, products_by_id=f"{join_target} p ON p.id = s.product_id"
        )
        for sales, join_target in join_targets.items()
    )
    views = {
        PRODUCTS.name: f"SELECT * FROM {products}",
        SALES.name: f"SELECT * FROM {bucketed} UNION ALL SELECT * FROM {skewed}",
        "sales_detail": "UNION ALL".join(join_queries),
        "category_sales_summary": CATEGORY_SALES.format(database=database),
        "product_sales": PRODUCT_SALES.format(
            products=products,
            sold=SALES_BY_PRODUCT.format(bucketed),
            hot=SALES_BY_PRODUCT.format(skewed),
        ),
    }
    for name, query in views.items():
        output.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def _table(output: OutputFolder, database: str, name: str) -> str:
    """Register one table of the copy, naming it after its latest folder so existing readers are unaffected."""
    entry = output.tables[name]
    layout = output.layout(name)
    folder, bucket_clause = entry.folders[-1], ""
    if layout.n_buckets:
        bucket_clause = "CLUSTERED BY ({0}) SORTED BY ({0}) INTO {1} BUCKETS".format(
            layout.sort_by[0], layout.n_buckets
        )
    table = f"{database}.{folder.replace('/', '_')}"
    columns = StructType.fromJson(entry.schema).toDDL()
    location = literal(get_table_location(output, name))
    output.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {bucket_clause} LOCATION {location}"
    )
    return table


def _bucket_count(*tables: DataFrame) -> int:
    n_buckets = math.ceil(max(map(estimated_bytes, tables)) / BYTES_PER_BUCKET)
    return min(
        max(
            n_buckets,
            tables[0].sparkSession.sparkContext.defaultParallelism,
            MIN_BUCKETS,
        ),
        MAX_BUCKETS,
    )


def _compute_sales_stats(sales: DataFrame) -> SalesStats:
    product_stats = sales.groupBy("product_id").agg(
        F.count("*").alias("n_sales"), F.max("id").alias("last_id")
    )
    counts, metrics = checkpoint_with_metrics(
        product_stats, n_sales=F.sum("n_sales"), last_id=F.max("last_id")
    )
    return SalesStats(
        counts.drop("last_id"), metrics["n_sales"] or 0, metrics["last_id"]
    )


def _find_hot_products(counts: DataFrame, sales_per_bucket: float) -> list[int]:
    """Return hot product ids, capped at ``MAX_HOT_KEYS`` to bound the broadcast size.

    Any product excluded by the cap accounts for under 0.1% of sales.
    """
    hot_products = counts.dropna().filter(
        F.col("n_sales") > HOT_KEY_FRACTION * sales_per_bucket
    )
    return sorted(
        row.product_id
        for row in hot_products.orderBy(F.desc("n_sales"), "product_id").take(
            MAX_HOT_KEYS
        )
    )


def _is_skewed_key(hot_ids: list[int]) -> Column:
    return F.col("product_id").isNull() | F.col("product_id").isin(hot_ids)
