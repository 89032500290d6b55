"""Tests that streaming jobs match their batch results regardless of arrival order or interruptions."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from shoplake.plans.duckdb_sql import duckdb_sql
from shoplake.runtime import get_checkpoint_root
from shoplake.sources.output import OutputFolder
from shoplake.streaming import loads
from tests import brute_force
from tests.support import assert_same_rows


def responses(shop, _):
    return [
        (row.request_id, *brute_force.expected_response(row.body))
        for row in shop.rows("price_requests")
    ]


def expected_request_counts(shop, _):
    times_by_hour_and_status = defaultdict(list)
    for _, received_at, body in shop.rows("price_requests"):
        status, _, _ = brute_force.parse_request(body)
        times_by_hour_and_status[
            received_at.replace(minute=0, second=0, microsecond=0), status
        ].append(received_at)
    return [
        (*key, len(times), max(times))
        for key, times in times_by_hour_and_status.items()
    ]


def added_sales(shop, columns):
    return [[row[name] for name in columns] for row in brute_force.load_sales(shop)[0]]


def added_customers(shop, columns):
    return [
        [row[name] for name in columns]
        for row in brute_force.load_batches(shop, "shop_customers")[0]
    ]


def make_sql_reference(query_name):
    return lambda shop, _: shop.sql(duckdb_sql(query_name)).fetchall()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (loads.stream_load_sales, added_sales),
        (loads.stream_load_customers, added_customers),
    ],
)
def test_single_delivery_matches_batch_result(spark, shop, job, expected):
    result_df = job(spark, shop.path)
    assert_same_rows(result_df, expected(shop, result_df.columns))


def delete_last_checkpoint_commit(output_dir):
    """Simulate a crash after the last micro-batch was processed but before Spark committed it to the checkpoint."""
    (commits_dir,) = output_dir.glob("_streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_output_is_append_only_and_rejects_are_written_once(
    spark, odd, make_shop, tmp_path
):
    inserts = odd.rows("sale_inserts")
    shop = make_shop(
        products=odd.rows("products"),
        shop_sales=[(70, 1, 1)],
        sale_inserts=inserts[:60],
    )
    initial_rows = loads.stream_load_sales(spark, shop.path, tmp_path).collect()
    shop.deliver("sale_inserts", inserts)
    final_rows = loads.stream_load_sales(spark, shop.path, tmp_path).collect()

    assert set(initial_rows) < set(final_rows)
    assert sorted(row.id for row in final_rows) == list(range(71, 71 + len(final_rows)))
    rejected_df = (
        OutputFolder(spark, tmp_path).read("rejected_shop_sales").select("insert_id")
    )
    assert_same_rows(rejected_df, zip(brute_force.load_sales(shop)[1]))
