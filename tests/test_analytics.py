from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.operators import sketches
from shoplake.plans.analytics import approximations, refresh
from shoplake.plans.duckdb_sql import duckdb_sql
from shoplake.sources.output import OutputFolder
from tests.support import assert_same_rows, stopped_at_commit

SALES_PRODUCTS_JOIN = "shop_sales s JOIN products p ON p.id = s.product_id"


def test_incremental_refresh_matches_full_recompute(spark, odd, make_shop, tmp_path):
    shop = make_shop()
    sales = sorted(odd.rows("shop_sales"))
    assert refresh.refresh_product_sales(spark, shop.path, tmp_path).count() == 0
    for batch in (sales[:400], sales[400:410], sales[410:]):
        shop.deliver("shop_sales", batch)
        with stopped_at_commit(1):
            refresh.refresh_product_sales(spark, shop.path, tmp_path)
        for _ in range(2):
            refreshed = refresh.refresh_product_sales(spark, shop.path, tmp_path)
            assert_same_rows(
                refreshed, shop.sql(duckdb_sql("monthly_product_sales")).fetchall()
            )
    assert len(OutputFolder(spark, tmp_path).notes["instalments"]) == 3


def test_distinct_customer_estimates_are_within_tolerance(spark, shop):
    period_expr = (
        "unnest(['all', coalesce(strftime(sold_at, '%Y-%m'), 'unknown')]) AS period"
    )
    exact = shop.sql(f"""
        SELECT category, period, count(*), count(DISTINCT customer_email)
        FROM (SELECT category, customer_email, {period_expr} FROM {SALES_PRODUCTS_JOIN}) GROUP BY ALL
    """).fetchall()
    rows = approximations.approx_category_customers(spark, shop.path).collect()
    estimates = {row[:3]: row.n_customers for row in rows}

    assert estimates.keys() == {row[:3] for row in exact}
    for *key, exact_count in exact:
        assert abs(estimates[tuple(key)] - exact_count) <= 0.05 * exact_count


def test_sketches_stay_small_and_ignore_duplicates_and_order(spark):
    sales_detail = spark.range(300_000).selectExpr(
        "'c' AS category",
        "string(id) AS customer_email",
        "make_date(2024, id % 2 + 1, 1) AS sold_at",
    )

    def estimate_yearly_buyers(sales):
        merged = sketches.merge_periods(
            sketches.buyer_sketches(sales), F.substring("period", 1, 4)
        )
        return sketches.estimate_buyers(
            merged.withColumn("n_bytes", F.length("buyers"))
        ).first()

    baseline = estimate_yearly_buyers(sales_detail)
    with_duplicates = estimate_yearly_buyers(
        sales_detail.union(sales_detail).repartition(3)
    )
    assert (
        baseline.n_customers
        == with_duplicates.n_customers
        == pytest.approx(300_000, rel=0.03)
    )
    assert baseline.n_bytes < 140_000


def test_quantile_estimates_are_within_rank_tolerance(spark, shop):
    not_null_filter = "total IS NOT NULL AND category IS NOT NULL"
    query = f"SELECT category, list(total ORDER BY total) FROM {SALES_PRODUCTS_JOIN} WHERE {not_null_filter} GROUP BY category"
    exact = dict(shop.sql(query).fetchall())
    rows = approximations.approx_sale_quartiles(spark, shop.path).collect()

    assert {row.category for row in rows} == exact.keys()
    for row in rows:
        totals = exact[row.category]
        assert (row.n, row.min_total, row.max_total) == (
            len(totals),
            totals[0],
            totals[-1],
        )
        for name, quantile in {
            "q1": 0.25,
            "median": 0.5,
            "q3": 0.75,
            "p99": 0.99,
        }.items():
            assert bisect_left(totals, row[name]) <= (quantile + 0.001) * row.n + 1
            assert bisect_right(totals, row[name]) >= (quantile - 0.001) * row.n - 1


def test_heavy_hitters_are_all_found(spark, shop):
    rows = approximations.approx_heavy_hitters(spark, shop.path).collect()
    sales = shop.rows("shop_sales")
    for column in ("product_id", "customer_email"):
        counts = Counter(
            str(getattr(sale, column))
            for sale in sales
            if getattr(sale, column) is not None
        )
        hitters, total = {
            row.value: row for row in rows if row.column_name == column
        }, counts.total()
        assert hitters.keys() >= {
            value for value, count in counts.items() if count > 0.002 * total
        }
        for value, row in hitters.items():
            assert (
                row.n_total == total
                and abs(row.n_sales - counts[value]) <= 0.001 * total <= counts[value]
            )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    values = spark.range(1_000_000).selectExpr(
        "if(id % 490 = 0, -1, if(id % 1010 = 1, -2, id)) AS v"
    )
    (hitter,) = sketches.heavy_hitters(values, ["v"]).collect()
    assert hitter.value == "-1" and abs(hitter["count"] - 2041) < 400


def test_incremental_refresh_handles_out_of_order_batches(
    spark, odd, make_shop, tmp_path
):
    sales = sorted(odd.rows("shop_sales"))
    for batch in (sales[400:410], sales[:100] + sales[500:], sales[100:400], sales):
        refreshed = refresh.refresh_product_sales(
            spark, make_shop(shop_sales=batch).path, tmp_path
        )
    assert_same_rows(refreshed, odd.sql(duckdb_sql("monthly_product_sales")).fetchall())
