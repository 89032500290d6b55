"""Tests that results are unaffected by session configuration or by recomputation of lost shuffle output."""

from datetime import datetime

import pytest

from shoplake.plans.analytics import customers, products
from shoplake.plans.duckdb_sql import duckdb_sql
from shoplake.plans.loading import feeds
from shoplake.plans.pricing import history
from shoplake.plans.reporting import reports, views
from shoplake.plans.storage import layout
from tests import brute_force
from tests.support import assert_same_rows


@pytest.fixture
def other_settings(settings):
    settings("spark.sql.session.timeZone", "America/Santiago")
    settings("spark.sql.ansi.enabled", "false")
    settings("spark.sql.adaptive.enabled", "false")


@pytest.mark.parametrize(
    "job",
    [
        reports.product_list,
        reports.dashboard,
        customers.customer_cohorts,
        products.stock_cover,
    ],
)
def test_report_timestamps_ignore_session_time_zone(spark, odd, other_settings, job):
    assert_same_rows(job(spark, odd.path), odd.sql(duckdb_sql(job.__name__)).fetchall())


def test_clustered_timestamps_ignore_session_time_zone(
    spark, make_shop, tmp_path, other_settings, settings
):
    # In Santiago, the first timestamp falls in a DST gap and the second in a DST overlap.
    times = [
        datetime(2024, 9, 8, 0, 30),
        datetime(2024, 4, 6, 23, 30),
        datetime(1500, 1, 1),
        datetime(2024, 5, 1),
    ]
    layout.write_clustered(
        spark,
        make_shop(shop_sales=[(1, 1, 1, None, None, time) for time in times]).path,
        tmp_path,
    )
    for time_zone, since in zip(["America/Santiago", "Asia/Tokyo"] * 2, times):
        settings("spark.sql.session.timeZone", time_zone)
        result_df = views.run_sql(
            spark,
            tmp_path,
            "SELECT sold_at FROM shop_sales WHERE sold_at >= :t",
            {"t": since},
        )
        assert_same_rows(result_df, [(time,) for time in times if time >= since])


def test_loaded_timestamps_ignore_session_time_zone(
    spark, odd, other_settings, no_broadcast
):
    loaded_df = feeds.load_sales(spark, odd.path)
    assert_same_rows(
        loaded_df,
        [
            [row[name] for name in loaded_df.columns]
            for row in brute_force.load_sales(odd)[0]
        ],
    )


@pytest.mark.parametrize("job", [views.latest_sales, history.sales_against_list_price])
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, sample, no_broadcast, job
):
    expected = sample.sql(duckdb_sql(job.__name__)).fetchall()
    result_df = job(spark, sample.path)
    assert_same_rows(result_df, expected)
    # Unregister the executor's shuffle output, as Spark does when an executor is lost.
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark.conf.get("spark.executor.id")
    )
    assert_same_rows(result_df, expected)
