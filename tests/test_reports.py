"""Tests for report contents and publishing, using a dataset small enough to verify by hand."""

import json
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from shoplake.operators import exploration
from shoplake.plans.exploring import catalogue, sales
from shoplake.plans.reporting import reports, views
from shoplake.sources.output import OutputFolder
from tests.support import Shop, assert_same_rows, executed_plan

TODAY = datetime(2025, 6, 15, 9)

# Category, price and stock of products 1 to 10.
SAMPLE_PRODUCTS = [
    ("Electrónicos", "1299.99", 15),
    ("Accesorios", "29.99", 50),
    ("Accesorios", "89.99", 30),
    ("Electrónicos", "399.99", 12),
    ("Accesorios", "59.99", 25),
    ("Gaming", "149.99", 20),
    ("Electrónicos", "129.99", 35),
    ("Accesorios", "39.99", 40),
    ("Electrónicos", "199.99", 8),
    ("Gaming", "24.99", 60),
]
# Product ID and quantity of sales 1 to 10, sold at list price and assigned round-robin to five customers.
SAMPLE_SALES = [
    (1, 1),
    (2, 2),
    (3, 1),
    (4, 1),
    (5, 3),
    (6, 1),
    (7, 2),
    (8, 1),
    (2, 5),
    (10, 2),
]


@pytest.fixture(scope="module")
def corner_shop(tmp_path_factory):
    products = {
        id: (id, f"product {id}", category, Decimal(price), stock, None, TODAY, TODAY)
        for id, (category, price, stock) in enumerate(SAMPLE_PRODUCTS, 1)
    }
    sale_rows = [
        (
            id,
            product,
            quantity,
            products[product][3],
            products[product][3] * quantity,
            TODAY,
            None,
            f"{id % 5}@x.test",
        )
        for id, (product, quantity) in enumerate(SAMPLE_SALES, 1)
    ]
    return Shop.create(
        tmp_path_factory.mktemp("corner"),
        products=products.values(),
        shop_sales=sale_rows,
    ).path


def test_category_report(spark, corner_shop):
    expected = [
        ("Electrónicos", 3, 4, Decimal("1959.96"), 653.32, 3, 1),
        ("Accesorios", 5, 12, Decimal("519.88"), 103.976, 4, 2),
        ("Gaming", 2, 3, Decimal("199.97"), 99.985, 2, 3),
    ]
    assert_same_rows(reports.category_sales_summary(spark, corner_shop), expected)


def test_catalogue_report_breaks_ties_by_category(spark, corner_shop):
    stats = reports.category_product_stats(spark, corner_shop)
    stats = stats.select("position", "category", "avg_price", "total_stock")
    assert_same_rows(
        stats,
        [
            (1, "Accesorios", 54.99, 145),
            (2, "Electrónicos", 507.49, 70),
            (3, "Gaming", 87.49, 80),
        ],
    )


def test_product_sales_lists_best_sellers_first(spark, corner_shop):
    rows = views.product_sales(spark, corner_shop).collect()
    assert [row.id for row in rows] == [2, 5, 7, 10, 1, 3, 4, 6, 8, 9]
    assert (rows[0][-3:], rows[-1][-3:]) == ((7, Decimal("209.93"), 2), (0, 0, 0))
    assert spark.table("product_sales").count() == 10


def test_catalogue_analysis_writes_all_output_tables(spark, corner_shop, tmp_path):
    catalogue.explore_products(spark, corner_shop, tmp_path)
    output = OutputFolder(spark, tmp_path)

    expected_box_stats = [
        ("Accesorios", 4, 37.49, 49.99, 67.49, 29.99, 89.99),
        ("Electrónicos", 4, 182.49, 299.99, 624.99, 129.99, 624.99),
        ("Gaming", 2, 56.24, 87.49, 118.74, 24.99, 149.99),
    ]
    assert_same_rows(output.read("price_box_stats"), expected_box_stats)
    assert_same_rows(output.read("price_outliers").select("id", "side"), [(1, "high")])
    assert_same_rows(
        output.read("price_histogram").select("bin", "n"),
        enumerate([5, 2, 1, 0, 1, *[0] * 9, 1]),
    )
    assert_same_rows(output.read("overview").select("n_rows", "n_columns"), [(10, 8)])
    assert (output.count("newest_products"), output.count("stock_price_points")) == (
        5,
        10,
    )


def test_sales_analysis_writes_all_output_tables(spark, corner_shop, tmp_path):
    metrics_df = sales.explore_sales(spark, corner_shop, tmp_path)
    assert_same_rows(
        metrics_df.filter("level = 'all'"),
        [("all", None, 10, 19, Decimal("2679.81"), 267.981)],
    )
    assert OutputFolder(spark, tmp_path).count("newest_sales") == 5


def test_histogram_assigns_constant_column_to_middle_bin(spark):
    bins = exploration.price_histogram(
        spark.range(3).selectExpr("1 AS price")
    ).collect()
    assert (bins[0].lower, bins[-1].upper, bins[7].n) == (0.5, 1.5, 3)


def test_twelve_month_lookback_handles_leap_day(spark, make_shop):
    times = [
        datetime(2023, 2, 27, 23, 59, 59),
        datetime(2023, 2, 28),
        datetime(2025, 1, 1),
        None,
    ]
    shop = make_shop(
        shop_sales=[
            {"id": id, "quantity": 1, "sold_at": time} for id, time in enumerate(times)
        ]
    )
    assert_same_rows(
        views.recent_sales(spark, shop.path, date(2024, 2, 29)).select("id"),
        [(1,), (2,)],
    )


def test_json_export_is_ordered_and_keeps_null_fields(spark, make_shop, tmp_path):
    created_at = datetime(2025, 1, 2, 3, 4, 5, 6)
    shop = make_shop(
        products=[(1, "a", "x", Decimal("1.50"), 2, None, created_at), (2, "b")]
    )
    reports.product_list(spark, shop.path, tmp_path)

    (manifest,) = (
        json.loads(path.read_text()) for path in tmp_path.glob("_manifests/*.json")
    )
    table = manifest["tables"]["product_list"]
    lines = "".join(
        part.read_text()
        for part in sorted((tmp_path / table["folders"][0]).glob("*.json"))
    ).splitlines()
    assert (table["n_rows"], manifest["notes"]["generated_at"]) == (
        2,
        "2025-06-16T00:00:00",
    )
    assert lines == [
        '{"id":2,"name":"b","category":null,"price":null,"stock":null,"created_at":null,"position":1}',
        '{"id":1,"name":"a","category":"x","price":1.50,"stock":2,"created_at":"2025-01-02T03:04:05.000006",'
        '"position":2}',
    ]


def test_failed_publish_preserves_previous_bundle(spark, corner_shop, odd, tmp_path):
    previous_manifest = reports.publish_reports(spark, corner_shop, tmp_path).collect()
    with mock.patch(
        "shoplake.operators.reports.dashboard_sections", side_effect=OSError
    ), pytest.raises(OSError):
        reports.publish_reports(spark, odd.path, tmp_path)

    bundle = OutputFolder(spark, tmp_path)
    assert_same_rows(bundle.read("manifest"), previous_manifest)
    assert bundle.read("product_list").count() == 10
    assert_same_rows(
        reports.publish_reports(spark, corner_shop, tmp_path), previous_manifest
    )


def test_bound_parameters_prevent_sql_injection(spark, corner_shop):
    statement = "SELECT count(*) FROM category_sales_summary JOIN products USING (category) WHERE category = :wanted"
    assert (
        views.run_sql(spark, corner_shop, statement, {"wanted": "Gaming"}).first()[0]
        == 2
    )
    assert (
        views.run_sql(
            spark, corner_shop, statement, {"wanted": "x' OR '1' = '1"}
        ).first()[0]
        == 0
    )


@pytest.mark.parametrize(
    "statement", ["SELEC 1", "SELECT nothing FROM products", "SELECT :unbound"]
)
def test_invalid_sql_raises_analysis_exception(spark, corner_shop, statement):
    with pytest.raises(AnalysisException):
        views.run_sql(spark, corner_shop, statement)


def test_top_products_avoids_global_sort_and_prunes_columns(spark, corner_shop):
    plan = executed_plan(reports.top_products_brief(spark, corner_shop))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "customer_email" not in plan and "description" not in plan
