import uuid
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from shoplake.operators.reports import recent_sales
from shoplake.plans.analytics.products import stock_cover
from shoplake.plans.duckdb_sql import duckdb_sql
from shoplake.plans.reporting import reports, views
from shoplake.plans.storage import backups, layout
from shoplake.schemas import STORED_TABLES
from shoplake.sources import clustered
from shoplake.sources.output import OutputFolder
from shoplake.sources.snapshots import find_latest_snapshot
from shoplake.sources.tables import read_table
from tests.support import assert_same_rows, rows_read, rows_scanned, stopped_at_commit

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2025, month, 1) for month in (1, 2, 3, 4))


def test_snapshot_copies_every_table_unchanged(spark, shop, tmp_path):
    summary_df = backups.snapshot_tables(spark, shop.path, tmp_path)

    expected = []
    for name, spec in STORED_TABLES.items():
        rows = shop.rows(name)
        ids = [row.id for row in rows] or [None]
        n_nulls = sum(row.count(None) for row in rows)
        expected.append(
            (name, "backup_20250616_000000", len(rows), min(ids), max(ids), n_nulls)
        )
        assert_same_rows(
            read_table(spark, tmp_path / "backup_20250616_000000", spec), rows
        )
    assert_same_rows(summary_df, expected)


def test_interrupted_snapshot_is_verified_and_resumed_but_never_overwritten(
    spark, odd, empty, tmp_path
):
    with stopped_at_commit(7):
        backups.snapshot_tables(spark, odd.path, tmp_path)
    with pytest.raises(FileNotFoundError):
        find_latest_snapshot(spark, tmp_path, "products")

    part = next(tmp_path.glob("*/categories/*/*.parquet"))
    pq.write_table(pq.read_table(part)[:1], part.with_name("stray.parquet"))
    with pytest.raises(RuntimeError, match="copies of categories"):
        backups.snapshot_tables(spark, odd.path, tmp_path)

    summary_df = backups.snapshot_tables(spark, odd.path, tmp_path)
    assert_same_rows(
        summary_df.select("table_name", "n_rows"),
        [(name, len(odd.rows(name))) for name in STORED_TABLES],
    )
    assert_same_rows(backups.snapshot_tables(spark, empty.path, tmp_path), summary_df)


def test_restore_replays_log_on_latest_complete_snapshot(spark, make_shop, tmp_path):
    updates = [
        (1, 1, FEBRUARY, ["category"], "y"),
        (2, 1, MARCH, []),
        (2, 1, MARCH, []),
        (3, 1, APRIL, ["category"]),
    ]
    shop = make_shop(
        products=[(1, "a", "x"), {"id": 2, "name": "later", "created_at": APRIL}],
        product_updates=updates,
    )
    other_shop = make_shop(products=[(1, "other")])
    backups.snapshot_tables(spark, other_shop.path, tmp_path, JANUARY)
    backups.snapshot_tables(spark, shop.path, tmp_path, FEBRUARY)
    with stopped_at_commit(7):
        backups.snapshot_tables(spark, other_shop.path, tmp_path, MARCH)

    restored_df = backups.restore_products_as_of(spark, shop.path, tmp_path, MARCH)

    assert_same_rows(
        restored_df.select("name", "category", "updated_at", "n_replayed"),
        [("a", "y", MARCH, 2)],
    )
    assert_same_rows(
        find_latest_snapshot(spark, tmp_path, "products").read("products"),
        shop.rows("products"),
    )


def test_clustered_lookups_avoid_full_scans(spark, sample, tmp_path):
    layout.write_clustered(spark, sample.path, tmp_path)
    output = OutputFolder(spark, tmp_path)
    sales = sample.rows("shop_sales")

    def get_median_frequency_value(column):
        counts_sql = (
            f"SELECT {column} AS value, count(*) AS n FROM shop_sales GROUP BY ALL"
        )
        return sample.sql(
            f"FROM ({counts_sql}) QUALIFY n >= median(n) OVER () ORDER BY n, value"
        ).fetchall()[0][0]

    for partition_df in (
        clustered.read_sales_by_month(output, date(2024, 3, 9)),
        clustered.read_products_by_category(output, "Gaming"),
    ):
        assert 0 < partition_df.count() == rows_scanned(partition_df)
    for lookup, column in (
        (clustered.sales_of_product, "product_id"),
        (clustered.sales_of_buyer, "customer_email"),
    ):
        value = get_median_frequency_value(column)
        assert_same_rows(
            lookup(output, value),
            [sale for sale in sales if getattr(sale, column) == value],
        )
        assert rows_scanned(lookup(output, value)) < len(sales) / 2
    assert (
        rows_scanned(
            recent_sales(output.read("shop_sales"), date(2025, 6, 15), months=1)
        )
        < len(sales) / 5
    )


def test_reclustering_overwrites_previous_output(spark, odd, tmp_path):
    for _ in range(2):
        layout.write_clustered(spark, odd.path, tmp_path)
    output = OutputFolder(spark, tmp_path)
    assert_same_rows(
        output.read("shop_sales").drop("sale_month"), odd.rows("shop_sales")
    )
    for category in (None, "", "gaming", "Baño/Spa 50%"):
        expected = [
            product for product in odd.rows("products") if product.category == category
        ]
        assert_same_rows(
            clustered.read_products_by_category(output, category), expected
        )


def test_uuids_derive_from_email_and_random_fallbacks_persist_across_runs(
    spark, shop, tmp_path
):
    expected = [
        (
            (id, email, None, 4)
            if email is None
            else (id, email, str(uuid.uuid5(uuid.NAMESPACE_DNS, email)), 5)
        )
        for id, _, email, *_ in shop.rows("shop_customers")
    ]
    uuids_by_run = []
    for _ in range(2):
        assert_same_rows(layout.assign_uuids(spark, shop.path, tmp_path), expected)
        null_email_df = (
            OutputFolder(spark, tmp_path)
            .read("keyed_customers")
            .filter("email IS NULL")
        )
        uuids_by_run.append(dict(null_email_df.select("id", "uuid").collect()))
    assert uuids_by_run[0] == uuids_by_run[1] and len(
        set(uuids_by_run[0].values())
    ) == len(uuids_by_run[0])


def test_reports_push_down_filters_to_clustered_layout(spark, sample, tmp_path):
    layout.write_clustered(spark, sample.path, tmp_path)
    n_sales = len(sample.rows("shop_sales"))
    n_products = len(sample.rows("products"))
    (n_recent,) = sample.sql(
        "SELECT count(*) FROM shop_sales WHERE sold_at >= '2024-06-01'"
    ).fetchall()[0]
    n_gaming = sum(product.category == "Gaming" for product in sample.rows("products"))

    def count_rows_read(job, *args):
        return rows_read(spark, lambda: job(spark, tmp_path, *args))

    assert (
        0
        < count_rows_read(views.recent_sales)
        == count_rows_read(reports.monthly_sales)
        <= n_recent
    )
    assert count_rows_read(stock_cover) <= n_recent + n_products
    assert count_rows_read(reports.dashboard) <= n_recent + n_sales + n_products + 100
    params = {"since": datetime(2024, 6, 15), "category": "Gaming"}
    for sql_fragment, max_rows in {
        "shop_sales WHERE sold_at >= :since": n_recent,
        "sales_detail WHERE sold_at >= :since AND category = :category": n_recent
        + n_gaming,
        "product_sales WHERE category = :category": n_sales + n_gaming,
        "category_sales_summary WHERE category = :category": n_sales + n_gaming,
    }.items():
        assert (
            count_rows_read(
                views.run_sql, f"SELECT count(*) FROM {sql_fragment}", params
            )
            <= max_rows
        )


def test_views_preserve_sort_order(spark, sample):
    ranking = sample.sql(duckdb_sql("product_sales")).fetchall()
    assert (
        views.run_sql(
            spark, sample.path, "SELECT * FROM product_sales LIMIT 10"
        ).collect()
        == ranking[:10]
    )
    categories = sample.sql(
        f"SELECT category FROM ({duckdb_sql('category_sales_summary')}) ORDER BY position"
    )
    statement = "SELECT category FROM category_sales_summary"
    assert (
        views.run_sql(spark, sample.path, statement).collect() == categories.fetchall()
    )
