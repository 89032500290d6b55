"""Check that publishing and loading shuffle keys and aggregates rather than wide text columns."""

import random
from datetime import datetime
from decimal import Decimal

from shoplake.operators.constraints import conform_types, flag_duplicates
from shoplake.plans.duckdb_sql import duckdb_sql
from shoplake.plans.loading.database import init_database, load_into_database
from shoplake.plans.loading.feeds import load_all_feeds
from shoplake.schemas import CUSTOMERS
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table
from tests.support import assert_same_rows, bytes_shuffled

NOON = datetime(2025, 6, 1, 12)


def make_incompressible_text(seed, length):
    """Generate seeded random hex text that compresses poorly."""
    return random.Random(seed).randbytes(length // 2).hex()


def test_reloading_feed_shuffles_only_new_statements(spark, make_shop, tmp_path):
    def make_feeds(ids):
        texts = {id: make_incompressible_text(id, 10_000) for id in ids}
        return {
            "insert_batches": [
                (id, NOON, "products", f'[{{"name":"b","description":"{texts[id]}"}}]')
                for id in ids
            ],
            "sale_inserts": [
                (id, NOON, 1, "1", None, None, None, texts[id]) for id in ids
            ],
            "product_updates": [
                (id, 1 if id == 50 else None, NOON, ["stock"], texts[id]) for id in ids
            ],
        }

    shop = make_shop(products=[(1, "a")], **make_feeds(range(1, 200, 2)))
    load_all_feeds(spark, shop.path, tmp_path, "monday")
    for feed, rows in make_feeds([50, 50, 51]).items():
        shop.deliver(feed, rows)

    shuffle_bytes = bytes_shuffled(
        spark, lambda: load_all_feeds(spark, shop.path, tmp_path, "tuesday")
    )

    ledger_df = OutputFolder(spark, tmp_path).read("ledger").filter("n_statements > 0")
    expected = [
        ("load_products", 1, 0, 1, 102),
        ("load_sales", 1, 1, 0, 0),
        ("update_products", 1, 0, 1, 102),
    ]
    assert_same_rows(ledger_df, expected)
    assert shuffle_bytes < 100 * 10_000 / 2


def test_load_report_does_not_shuffle_customer_emails(
    spark, make_shop, new_name, no_broadcast, tmp_path
):
    products = [
        (0, "a", None),
        (1, "b", ""),
        (2, "c", "x"),
        (3, "d", "x"),
        (4, "e", "guests"),
        (5, "f", "unsold"),
    ]
    sales = [
        (
            id,
            id % 4,
            2,
            None,
            Decimal(id) / 100,
            NOON,
            None,
            make_incompressible_text(id // 2, 100),
        )
        for id in range(20_000)
    ]
    shop = make_shop(
        products=products, shop_sales=[*sales, (-1, 4, 1), (-2, None, 1), (-3, 0, 1)]
    )
    db_name = new_name()
    init_database(spark, shop.path, db_name, tmp_path)

    shuffle_bytes = bytes_shuffled(
        spark, lambda: load_into_database(spark, shop.path, db_name, tmp_path)
    )

    summary = spark.table(f"{db_name}.category_sales_summary")
    expected = shop.sql(
        f"SELECT * EXCLUDE (position) FROM ({duckdb_sql('category_sales_summary')})"
    ).fetchall()
    assert_same_rows(summary, expected)
    assert [row.category for row in summary.collect()] == ["guests", "x", "", None]
    assert shuffle_bytes < len(sales) * 100 / 2
    assert bytes_shuffled(spark, lambda: summary.drop("n_customers")) < len(sales)


def test_flagging_few_duplicate_emails_does_not_shuffle_full_rows(
    spark, make_shop, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "64k")
    shop = make_shop(
        shop_customers=[
            (id, "c", f"e{id % 999}", None, make_incompressible_text(id, 20_000))
            for id in range(1000)
        ]
    )
    customers = conform_types(read_table(spark, shop.path, CUSTOMERS), CUSTOMERS)

    duplicates_df = flag_duplicates(customers, "email", "id").filter("size(errors) > 0")
    assert duplicates_df.select("id", "errors").collect() == [
        (999, [("email", "repeated")])
    ]
    assert (
        bytes_shuffled(spark, lambda: flag_duplicates(customers, "email", "id"))
        < 1000 * 20_000 / 10
    )
