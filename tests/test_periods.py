from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from shoplake.plans.loading.database import init_database, load_feeds_into
from shoplake.plans.loading.indexes import index_database
from shoplake.plans.reporting.periods import compare_with_year_before
from shoplake.sources.catalog import read_sales_between
from tests.support import assert_same_rows

FEBRUARY = datetime(2024, 2, 1)
LEAP_DAY = datetime(2024, 2, 29)
MARCH = datetime(2024, 3, 1)
TIMES = [
    None,
    datetime(2023, 2, 28, 9),
    FEBRUARY - timedelta.resolution,
    FEBRUARY,
    MARCH - timedelta.resolution,
    MARCH,
]
PERIODS = [
    (None, None),
    (FEBRUARY, None),
    (None, MARCH),
    (FEBRUARY, MARCH),
    (LEAP_DAY, MARCH),
    (MARCH, FEBRUARY),
]


@pytest.fixture
def published(spark, make_shop, new_name, tmp_path):
    """Return the name of a database with a sale at each of ``TIMES``, and a shop with a pending February insert."""
    shop = make_shop(
        products=[(1, "a", "toys")],
        shop_sales=[
            (id, 1, 1, None, Decimal(10), time) for id, time in enumerate(TIMES)
        ],
        sale_inserts=[
            (1, datetime(2025, 6, 1), 1, "1", None, "5", "2024-02-10 10:00:00")
        ],
    )
    init_database(spark, shop.path, database := new_name(), tmp_path)
    return database, shop


@pytest.mark.parametrize("is_indexed", [False, True])
def test_period_includes_start_and_excludes_end_in_any_time_zone(
    spark, published, settings, is_indexed
):
    settings("spark.sql.session.timeZone", "Pacific/Auckland")
    if is_indexed:
        index_database(spark, published[0])
    for since, before in PERIODS:
        in_range = [
            time
            for time in TIMES
            if time and (since or datetime.min) <= time < (before or datetime.max)
        ]
        expected = [
            (TIMES.index(time), time)
            for time in (in_range if since or before else TIMES)
        ]
        assert_same_rows(
            read_sales_between(spark, published[0], since, before).select(
                "id", "sold_at"
            ),
            expected,
        )


def test_month_partitions_are_pruned_after_load(spark, published, tmp_path):
    database, shop = published
    index_database(spark, database)
    load_feeds_into(spark, shop.path, database)
    # Corrupt the non-February partitions so that any query that reads them fails.
    for file in tmp_path.glob("shop_sales/*/sale_month=*/*.parquet"):
        if not file.parent.name.endswith("-02-01"):
            file.write_bytes(bytes(file.stat().st_size))

    assert compare_with_year_before(spark, database, FEBRUARY, MARCH).collect() == [
        ("toys", 3, 25, 1, 10, 1.5)
    ]
    assert compare_with_year_before(spark, database, FEBRUARY, LEAP_DAY).collect() == [
        ("toys", 2, 15, 1, 10, 0.5)
    ]
    assert compare_with_year_before(spark, database, LEAP_DAY, MARCH).collect() == [
        ("toys", 1, 10, 0, None, None)
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_sales_between(spark, database, FEBRUARY, None).collect()
