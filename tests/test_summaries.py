from datetime import date, datetime

from shoplake.plans.analytics import summaries
from shoplake.plans.duckdb_sql import duckdb_sql
from tests.support import assert_same_rows, rows_read, stopped_at_commit


def expected_report(shop):
    return shop.sql(duckdb_sql("category_sales_summary")).fetchall()


def test_incremental_refresh_merges_new_sales_without_rereading_history(
    spark, sample, make_shop, tmp_path
):
    sales = sorted(sample.rows("shop_sales"), key=lambda sale: sale.id)
    shop = make_shop(products=sample.rows("products"), shop_sales=sales[:-300])
    summaries.refresh_category_sales_summary(spark, shop.path, tmp_path)
    shop.deliver("shop_sales", sales[-300:])
    with stopped_at_commit(1):
        summaries.refresh_category_sales_summary(spark, shop.path, tmp_path)

    # This input contains only the new sales, so the refresh cannot reread earlier ones.
    incremental_shop = make_shop(
        products=sample.rows("products"), shop_sales=sales[-300:]
    )
    for source in (incremental_shop, shop):
        assert_same_rows(
            summaries.refresh_category_sales_summary(spark, source.path, tmp_path),
            expected_report(sample),
        )
    assert (
        rows_read(spark, lambda: summaries.stored_sales_summary(spark, tmp_path))
        < len(sales) / 4
    )


def test_month_range_summary_uses_only_partial_aggregates(
    spark, sample, make_shop, tmp_path
):
    summaries.refresh_category_sales_summary(spark, sample.path, tmp_path)
    start = datetime(2023, 11, 1)
    end = datetime(2024, 4, 1)
    sales = [
        sale
        for sale in sample.rows("shop_sales")
        if sale.sold_at and start <= sale.sold_at < end
    ]
    expected = expected_report(
        make_shop(products=sample.rows("products"), shop_sales=sales)
    )
    assert_same_rows(
        summaries.stored_sales_summary(
            spark, tmp_path, date(2023, 11, 30), date(2024, 3, 1)
        ),
        expected,
    )


def test_refresh_handles_product_inserts_deletes_and_category_changes(
    spark, make_shop, no_broadcast, tmp_path
):
    sales = [
        (id, id % 6, 1, None, id, None, None, f"buyer{id % 12}") for id in range(60)
    ]
    product_snapshots = [
        [(0, "p", "a"), (1, "p", "a"), (2, "p", None), (3, "p", "b"), (4, "p", "c")],
        [(0, "p", "a"), (1, "p", "b"), (2, "p", "d"), (3, "p", "b"), (4, "p", "c")],
        [
            (0, "p", "a"),
            (1, "p", "b"),
            (2, "p", "d"),
            (3, "p", "b"),
            (4, "p", "c"),
            (5, "p", "c"),
        ],
        [(0, "p", None), (1, "p", "b"), (2, "p", "d"), (5, "p", "c")],
    ]
    for day, products in enumerate(product_snapshots):
        shop = make_shop(products=products, shop_sales=sales[: 30 + 10 * day])
        assert_same_rows(
            summaries.refresh_category_sales_summary(spark, shop.path, tmp_path),
            expected_report(shop),
        )


def test_distinct_buyer_count_is_exact_across_multiple_bitmaps(
    spark, make_shop, tmp_path
):
    sales = [
        (id, 1, 1, None, None, datetime(2024, 1 + id % 7, 1), None, f"{id % 70_001}")
        for id in range(100_000)
    ]
    shop = make_shop(products=[(1, "p", "a")], shop_sales=sales)
    assert (
        summaries.refresh_category_sales_summary(spark, shop.path, tmp_path)
        .first()
        .n_customers
        == 70_001
    )
    growth_df = summaries.category_buyer_growth(spark, shop.path, tmp_path)
    assert_same_rows(
        growth_df, shop.sql(duckdb_sql("category_buyer_growth")).fetchall()
    )
