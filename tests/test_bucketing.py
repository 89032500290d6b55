import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.plans.duckdb_sql import duckdb_sql
from shoplake.plans.loading.database import init_database
from shoplake.plans.storage.layout import (
    join_stored_by_product,
    load_stored_by_product,
    open_stored_by_product,
    refresh_stored_by_product,
)
from shoplake.sources import bucketed, output
from shoplake.sources.output import OutputFolder
from tests.support import (
    assert_same_rows,
    executed_plan,
    jobs_started,
    rows_read,
    stopped_at_commit,
)


@pytest.fixture(scope="module")
def copy_dir(spark, sample, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("bucketed") / "the shop's copy"
    join_stored_by_product(spark, sample.path, output_dir)
    return output_dir


@pytest.fixture
def database(spark, copy_dir, new_name):
    with jobs_started(spark) as job_ids:
        open_stored_by_product(spark, copy_dir, db_name := new_name())
    assert not job_ids and OutputFolder(spark, copy_dir).version == 1
    return db_name


def test_views_avoid_shuffle_by_product_with_auto_broadcast_disabled(
    spark, database, no_broadcast
):
    detail_plan = executed_plan(spark.table(f"{database}.sales_detail"))
    assert "SortMergeJoin" in detail_plan and not re.search(r"\bExchange", detail_plan)
    for view in ("product_sales", "category_sales_summary"):
        plan = executed_plan(spark.table(f"{database}.{view}"))
        # Only the partial aggregates of hot keys (one row per key per task) are shuffled by product.
        assert len(re.findall(r"Exchange hashpartitioning\((product_)?id", plan)) == (
            view == "product_sales"
        )
        assert plan.count("Bucketed: true") >= 2


def test_hot_product_sales_are_spread_across_partitions(
    spark, sample, database, no_broadcast
):
    (hot_product_id,) = sample.sql(
        "SELECT mode(product_id) FROM shop_sales"
    ).fetchall()[0]
    hot_sale_ids = {
        sale.id
        for sale in sample.rows("shop_sales")
        if sale.product_id == hot_product_id
    }
    sale_partitions = (
        spark.table(f"{database}.sales_detail")
        .select("sale_id", F.spark_partition_id())
        .collect()
    )
    partition_ids = [
        partition_id
        for sale_id, partition_id in sale_partitions
        if sale_id in hot_sale_ids
    ]
    assert (
        len(partition_ids) == len(hot_sale_ids)
        and max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2
    )


def test_product_filter_uses_bucket_pruning(spark, sample, database):
    (product_id,) = sample.sql("SELECT max(product_id) FROM shop_sales").fetchall()[0]
    product_sales = spark.table(f"{database}.shop_sales").filter(
        F.col("product_id") == product_id
    )
    assert (
        0 < rows_read(spark, lambda: product_sales) < len(sample.rows("shop_sales")) / 4
    )


def test_bucketed_copy_is_overwritten_atomically(
    spark, odd, make_shop, new_name, tmp_path
):
    db_name = new_name()
    other_shop = make_shop(
        products=[(1, "a")], shop_sales=[(1, 1, 2), (2, None, 3), (3, 9, 4)]
    )
    join_stored_by_product(spark, odd.path, tmp_path)
    with stopped_at_commit(1):
        join_stored_by_product(spark, other_shop.path, tmp_path)
    open_stored_by_product(spark, tmp_path, db_name)
    assert_same_rows(spark.table(f"{db_name}.shop_sales"), odd.rows("shop_sales"))

    join_stored_by_product(spark, other_shop.path, tmp_path, n_buckets=3)
    overview = open_stored_by_product(spark, tmp_path, db_name)
    assert_same_rows(
        overview, other_shop.sql(duckdb_sql("category_overview")).fetchall()
    )
    assert_same_rows(
        spark.table(f"{db_name}.shop_sales"), other_shop.rows("shop_sales")
    )


def test_published_database_is_not_overwritten(
    spark, empty, copy_dir, new_name, tmp_path
):
    init_database(spark, empty.path, db_name := new_name(), tmp_path)
    with pytest.raises(FileExistsError):
        open_stored_by_product(spark, copy_dir, db_name)
    with pytest.raises(LookupError):
        open_stored_by_product(spark, tmp_path)


def make_sales(product_ids, first_id):
    numbered = enumerate(product_ids, first_id)
    return [
        (id, product_id, id % 5 - 1, None, Decimal(id % 7) or None)
        for id, product_id in numbered
    ]


def assert_database_matches(spark, database, shop):
    assert_same_rows(spark.table(f"{database}.shop_sales"), shop.rows("shop_sales"))
    assert_same_rows(
        spark.table(f"{database}.sales_detail"),
        shop.sql(duckdb_sql("sales_detail")).fetchall(),
    )
    assert (
        spark.table(f"{database}.product_sales").collect()
        == shop.sql(duckdb_sql("product_sales")).fetchall()
    )


@pytest.fixture
def growing(spark, make_shop, tmp_path):
    """Create a shop with sales spread evenly over 200 products and write its bucketed copy to ``tmp_path``."""
    shop = make_shop(
        products=[(id, f"p{id}", "a") for id in range(200)],
        shop_sales=make_sales([*range(200)] * 2, 1),
    )
    refresh_stored_by_product(spark, shop.path, tmp_path)
    return shop


def test_bucketed_copy_includes_loaded_feeds(spark, shop, make_shop, tmp_path):
    overview = load_stored_by_product(spark, shop.path, tmp_path)
    loaded = OutputFolder(spark, tmp_path / "loaded")
    updated_shop = make_shop(
        **{
            name: loaded.read(name).toArrow().to_pylist()
            for name in ("shop_sales", "products")
        }
    )
    assert len(updated_shop.rows("shop_sales")) > len(
        shop.rows("shop_sales")
    ) or not shop.rows("sale_inserts")
    assert_same_rows(
        overview, updated_shop.sql(duckdb_sql("category_overview")).fetchall()
    )
