"""Data skew tests: check results and partition balance with one key on a third of the rows and broadcast disabled."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.operators import baskets
from shoplake.operators.joins import lookup, many_to_many_join
from shoplake.operators.merging import filter_new_rows
from shoplake.operators.ranking import number_rows, top_k_per_group
from shoplake.plans.duckdb_sql import duckdb_sql
from shoplake.plans.pricing import history
from shoplake.plans.reporting import views
from shoplake.schemas import SALES
from shoplake.sources.tables import read_table
from tests.support import Shop, assert_same_rows, executed_plan, jobs_started


@pytest.fixture(autouse=True)
def many_tasks(settings, no_broadcast):
    settings("spark.sql.shuffle.partitions", "12")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    return spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    )


@pytest.fixture(scope="module")
def skewed_shop(tmp_path_factory):
    rng = random.Random(1)

    def skewed_key(n):
        return rng.choice([1, rng.randrange(n), rng.randrange(n)])

    def random_time():
        return datetime(2024, 1, 1) + timedelta(
            hours=skewed_key(9000), microseconds=rng.randrange(2)
        )

    def random_amount(max_cents):
        return rng.choice(
            [None, *[Decimal(rng.randrange(-max_cents, max_cents)) / 100] * 5]
        )

    return Shop.create(
        tmp_path_factory.mktemp("skewed"),
        products=[
            (id, "p", f"c{skewed_key(9)}", random_amount(2)) for id in range(190)
        ],
        shop_customers=[
            (id, "c", f"e{skewed_key(300)}", None, None, random_time())
            for id in range(300)
        ],
        shop_sales=[
            (
                id,
                skewed_key(200),
                1,
                random_amount(9),
                random_amount(10 ** (skewed_key(9) + 1)),
                random_time(),
                None,
                f"e{skewed_key(300)}",
            )
            for id in range(15_000)
        ],
        product_updates=[
            (id, skewed_key(200), random_time(), ["price"], None, random_amount(1))
            for id in range(15_000)
        ],
    )


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_join_and_spreads_hot_and_null_keys(spark, skewed, how):
    lookup_table = spark.range(4000).selectExpr("id AS key", "-id AS value")
    joined = lookup(skewed, lookup_table, "key", how)
    assert_same_rows(joined, skewed.join(lookup_table, "key", how))
    assert largest_partition_fraction(joined) < 0.2


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    left = spark.range(12_000).selectExpr("id AS a", "if(id % 3 = 0, -1, id) AS key")
    pairs = many_to_many_join(left, left.toDF("b", "key"), "key")
    assert pairs.count() == 4000**2 + 8000
    assert largest_partition_fraction(pairs) < 0.5


def test_filter_new_rows_avoids_table_shuffle_for_small_batch(spark, settings, skewed):
    settings("spark.sql.autoBroadcastJoinThreshold", "1000")
    new_rows = filter_new_rows(skewed, spark.range(4998, 5002).toDF("key"), "key")
    assert_same_rows(new_rows, [(5000,), (5001,)])
    assert "LeftSemi, BuildRight" in executed_plan(new_rows)


def test_row_numbering_is_distributed_across_partitions(skewed):
    numbered = number_rows(skewed, [F.desc_nulls_first("key"), "id"], start=5)
    rows = sorted(
        numbered.collect(),
        key=lambda row: (row.key is not None, -(row.key or 0), row.id),
    )
    assert [row.position for row in rows] == list(range(5, 60_005))
    assert largest_partition_fraction(numbered) < 0.2


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert (
        "Partial"
        in executed_plan(top_k_per_group(skewed, ["key"], ["id"], 3)).split("Exchange")[
            -1
        ]
    )


@pytest.mark.parametrize("job", [views.sales_detail, history.sales_against_list_price])
def test_hot_product_sales_are_spread_across_partitions(spark, skewed_shop, job):
    assert largest_partition_fraction(job(spark, skewed_shop.path)) < 0.3


@pytest.mark.parametrize("max_expanded", [1, 4])
def test_large_baskets_are_counted_without_pair_expansion(spark, odd, max_expanded):
    pairs = baskets.products_bought_together(
        read_table(spark, odd.path, SALES), max_expanded
    )
    assert_same_rows(pairs, odd.sql(duckdb_sql("products_bought_together")).fetchall())


def test_finds_pairs_that_occur_only_in_large_baskets(spark, make_shop):
    rng = random.Random(2)
    sold_at = datetime(2025, 1, 1, 12)
    items = [
        (f"e{buyer}", rng.randrange(90))
        for buyer, size in enumerate([40] * 4 + [3] * 60)
        for _ in range(size)
    ]
    sales = [
        (id, product_id, 1, None, None, sold_at, None, email)
        for id, (email, product_id) in enumerate(items)
    ]
    shop = make_shop(shop_sales=sales)
    pairs = baskets.products_bought_together(
        read_table(spark, shop.path, SALES), max_expanded=5
    )
    assert_same_rows(pairs, shop.sql(duckdb_sql("products_bought_together")).fetchall())


def test_very_large_basket_avoids_quadratic_expansion(spark):
    large_basket = spark.range(200_000).selectExpr(
        "id AS product_id", "'wholesaler' AS customer_email"
    )
    sales = large_basket.union(spark.range(3).selectExpr("id", "'ana'")).selectExpr(
        "*", "1 AS quantity", "0 AS sold_at"
    )
    pairs = baskets.products_bought_together(sales).select(
        "product_a", "product_b", "n_both"
    )
    assert_same_rows(pairs, [(0, 1, 2), (0, 2, 2), (1, 2, 2)])


@pytest.mark.parametrize("n_products", [201, 1000])
def test_repeated_large_baskets_generate_each_pair_once(spark, n_products):
    items = spark.range(150 * n_products).selectExpr(
        "id DIV 150 AS product_id", "id % 150 AS sold_at"
    )
    pairs = baskets.products_bought_together(
        items.selectExpr("*", "1 AS quantity", "'wholesaler' AS customer_email")
    )
    assert_same_rows(
        pairs.groupBy("n_both", "lift").count(),
        [(150, 1.0, n_products * (n_products - 1) // 2)],
    )


def test_run_sql_triggers_no_jobs_for_unreferenced_views(spark, skewed_shop):
    with jobs_started(spark) as job_ids:
        views.run_sql(spark, skewed_shop.path, "SELECT * FROM product_sales")
    assert job_ids == []
