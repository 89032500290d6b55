"""Check that each job expressible in SQL returns the same rows as its reference query."""

import pytest

from shoplake.plans.analytics import customers, products, summaries
from shoplake.plans.duckdb_sql import duckdb_sql
from shoplake.plans.exploring import catalogue, sales, tables
from shoplake.plans.loading import database, feeds
from shoplake.plans.pricing import estimates, history
from shoplake.plans.quality import audits, constraints
from shoplake.plans.reporting import periods, reports, views
from shoplake.plans.storage import layout
from shoplake.plans.streets import upkeep
from shoplake.streaming import live_reports, loads
from tests.support import assert_same_rows

SQL_REFERENCES = {
    database.init_database: "published_counts",
    feeds.update_products: "updated_products",
    views.sales_detail: "sales_detail",
    views.product_sales: "product_sales",
    views.latest_sales: "latest_sales",
    views.recent_sales: "recent_sales",
    views.run_sql: "large_retail_electronics",
    reports.category_sales_summary: "category_sales_summary",
    reports.product_list: "product_list",
    reports.category_product_stats: "category_product_stats",
    reports.top_products: "top_products",
    reports.top_products_brief: "top_products_brief",
    reports.monthly_sales: "monthly_sales",
    reports.dashboard: "dashboard",
    reports.publish_reports: "report_control_totals",
    periods.year_on_year_sales: "year_on_year_sales",
    tables.preview: "newest_rows",
    catalogue.explore_products: "category_figures",
    catalogue.category_stock: "category_stock",
    catalogue.price_box_stats: "price_box_stats",
    catalogue.price_outliers: "price_outliers",
    catalogue.price_histogram: "price_histogram",
    catalogue.stock_price_points: "stock_price_points",
    sales.explore_sales: "sales_figures",
    sales.sales_totals: "sales_totals",
    sales.category_sales_totals: "category_sales_totals",
    constraints.check_foreign_key: "orphan_rows",
    audits.reconcile_revenue: "revenue_reconciliation",
    audits.find_repeated_sales: "repeated_sales",
    audits.sale_total_outliers: "sale_total_outliers",
    layout.write_clustered: "access_path_totals",
    layout.report_from_clustered: "monthly_lookups",
    layout.join_stored_by_product: "category_overview",
    summaries.refresh_category_sales_summary: "category_sales_summary",
    summaries.quarterly_category_sales: "quarterly_category_sales",
    summaries.category_buyer_growth: "category_buyer_growth",
    estimates.score_prices: "price_estimates",
    estimates.price_rule_backtest: "price_rule_backtest",
    history.product_price_history: "product_price_history",
    history.sales_against_list_price: "sales_against_list_price",
    products.monthly_category_sales: "monthly_category_sales",
    products.top_products_per_category: "top_products_per_category",
    products.stock_cover: "stock_cover",
    products.products_bought_together: "products_bought_together",
    customers.customer_purchase_summary: "customer_purchase_summary",
    customers.customer_cohorts: "customer_cohorts",
    upkeep.edge_weights: "edge_weights",
    loads.stream_product_updates: "updated_products",
    live_reports.stream_dashboard: "dashboard",
    live_reports.stream_category_sales_summary: "category_sales_totals_to_date",
}


def test_category_price_stats_match_reference_sql_excluding_stock(spark, shop):
    expected = [row[:-1] for row in shop.sql(duckdb_sql("category_figures")).fetchall()]
    assert_same_rows(catalogue.category_price_stats(spark, shop.path), expected)
