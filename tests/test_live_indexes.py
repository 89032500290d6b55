import json
from datetime import datetime

from shoplake.operators import bloom
from shoplake.plans.loading.database import init_database, load_feeds_into
from shoplake.plans.loading.indexes import (
    check_offered_keys,
    index_database,
    index_live_database,
    index_unique_keys,
)
from shoplake.plans.quality.constraints import check_unique
from shoplake.schemas import CUSTOMERS, SALE_INSERTS, SALES, STORED_TABLES
from shoplake.sources import catalog, output
from shoplake.sources.key_index import KeyIndex
from shoplake.sources.loader import Loader
from shoplake.sources.output import OutputFolder
from shoplake.sources.tables import read_table
from tests.support import assert_same_rows, rows_read, stopped_at_commit
from tests.test_loading import expected_tables_before_and_after_load

NOON = datetime(2025, 6, 1, 12)
LOOKUPS = {
    "recent": "id, sold_at, total FROM shop_sales WHERE sold_at >= '2024-06-15'",
    "product": "id, sold_at, total FROM shop_sales WHERE product_id = 1",
    "buyer": "id, sold_at, total FROM shop_sales WHERE customer_email = 'compras@durvelo.example'",
    "category": "id, updated_at, price FROM products WHERE category = 'Electrónicos'",
}


def get_table_metadata(spark, database):
    names = [f"{database}.{name}" for name in (*STORED_TABLES, *catalog.VIEWS)]
    return [
        (spark.table(name).dtypes, catalog.get_comments(spark, name)) for name in names
    ]


def assert_lookups_skip_data(spark, database, tables):
    def count_rows(from_clause):
        return tables.sql(f"SELECT count(*) FROM {from_clause}").fetchall()[0][0]

    def count_scanned(from_clause):
        return rows_read(
            spark, lambda: spark.sql(f"SELECT * FROM {database}.{from_clause}")
        )

    n_recent = count_rows("shop_sales WHERE sold_at >= '2025-06-01'")
    n_gaming = count_rows("products WHERE category = 'Gaming'")
    assert 0 < count_scanned("shop_sales WHERE sold_at >= '2025-06-10'") <= n_recent
    assert count_scanned("products WHERE category = 'Gaming'") == n_gaming
    assert (
        count_scanned(
            "sales_detail WHERE sold_at >= DATE '2025-06-10' AND category = 'Gaming'"
        )
        <= n_recent + n_gaming
    )
    for column in ("product_id", "customer_email"):
        counts_sql = (
            f"SELECT {column} AS value, count(*) AS n FROM shop_sales GROUP BY ALL"
        )
        typical_key = tables.sql(
            f"FROM ({counts_sql}) QUALIFY n >= median(n) OVER () ORDER BY n, value"
        ).fetchall()[0][0]
        assert (
            0
            < count_scanned(f"shop_sales WHERE {column} = {typical_key!r}")
            < count_rows("shop_sales") / 2
        )


def test_lookups_are_correct_and_skip_data_after_load(
    spark, shop, sample, make_shop, new_name, settings, tmp_path
):
    settings("spark.sql.session.timeZone", "America/Santiago")
    db_name = new_name()
    location = tmp_path / "the shop's data"
    result = index_live_database(spark, shop.path, db_name, location)

    stages = dict(
        zip(
            ("before", "after"),
            expected_tables_before_and_after_load(
                shop, OutputFolder(spark, location), make_shop
            ),
        )
    )
    expected = [
        (stage, lookup, *row)
        for stage, tables in stages.items()
        for lookup, query in LOOKUPS.items()
        for row in tables.sql(f"SELECT {query}").fetchall()
    ]
    assert_same_rows(result, expected)
    for table in STORED_TABLES:
        assert_same_rows(spark.table(f"{db_name}.{table}"), stages["after"].rows(table))
    if shop is sample:
        assert_lookups_skip_data(spark, db_name, stages["after"])


def test_indexing_is_idempotent_and_preserves_metadata_and_order(
    spark, sample, make_shop, new_name, tmp_path
):
    init_database(spark, sample.path, db_name := new_name(), tmp_path)
    spark.sql(f"COMMENT ON TABLE {db_name}.products IS 'The shop\\'s own words'")
    metadata = get_table_metadata(spark, db_name)
    ranking = spark.table(f"{db_name}.product_sales").collect()
    index_stats = index_database(spark, db_name).collect()
    version = OutputFolder(spark, tmp_path).version

    assert_same_rows(index_database(spark, db_name), index_stats)
    init_database(spark, sample.path, db_name, tmp_path)
    assert OutputFolder(spark, tmp_path).version == version
    assert (
        get_table_metadata(spark, db_name) == metadata
        and spark.table(f"{db_name}.product_sales").collect() == ranking
    )
    tables = {
        table: list(map(tuple, spark.table(f"{db_name}.{table}").collect()))
        for table in ("products", "shop_sales")
    }
    assert_lookups_skip_data(spark, db_name, make_shop(**tables))


def test_interrupted_load_is_not_visible_and_retries_do_not_rewrite_sales(
    spark, make_shop, new_name, tmp_path
):
    late_sale = (1, NOON, 1, "2", None, None, "2023-01-05 10:00:00")
    shop = make_shop(
        products=[(1, "a", "old")],
        shop_sales=[(1, 1, 1, None, None, datetime(2023, 1, 1))],
        sale_inserts=[late_sale, (2, NOON, 1, "3")],
        product_updates=[(1, 1, NOON, ["category"], "new")],
    )
    init_database(spark, shop.path, db_name := new_name(), tmp_path)
    index_database(spark, db_name)
    initial_folders = OutputFolder(spark, tmp_path).tables["shop_sales"].folders
    snapshot_df = spark.table(f"{db_name}.products")
    with stopped_at_commit(9):
        load_feeds_into(spark, shop.path, db_name)
    index_database(spark, db_name)
    assert spark.sql(
        f"SELECT sale_id, category FROM {db_name}.sales_detail"
    ).collect() == [(1, "old")]

    for _ in range(2):
        load_feeds_into(spark, shop.path, db_name)
    january_df = spark.sql(
        f"SELECT sale_id FROM {db_name}.sales_detail WHERE sold_at >= '2023-01-01' AND category = 'new'"
    )
    assert_same_rows(january_df, [(1,), (2,)])
    assert (
        spark.table(f"{db_name}.shop_sales").count() == 3
        and snapshot_df.first().category == "old"
    )
    assert (
        OutputFolder(spark, tmp_path).tables["shop_sales"].folders[:-1]
        == initial_folders
    )


def test_compacting_small_loads_preserves_data_skipping(
    spark, make_shop, new_name, monkeypatch, tmp_path
):
    monkeypatch.setattr(output, "MAX_FOLDERS", 2)
    shop = make_shop(
        sale_inserts=[
            (n, NOON, None, "1", None, None, f"2024-0{n}-01 00:00:00")
            for n in (1, 2, 3)
        ]
    )
    init_database(spark, shop.path, db_name := new_name(), tmp_path)
    index_database(spark, db_name)
    folder = OutputFolder(spark, tmp_path)
    inserts = read_table(spark, shop.path, SALE_INSERTS)
    for month in (1, 2, 3):
        Loader(shop.path, folder).insert(SALES, inserts.filter(f"insert_id = {month}"))
        catalog.register_tables_and_views(folder, db_name)
    since_march_df = spark.sql(
        f"SELECT id, sold_at FROM {db_name}.shop_sales WHERE sold_at >= '2024-03-01'"
    )
    assert rows_read(
        spark, lambda: since_march_df
    ) == 1 and since_march_df.collect() == [(3, datetime(2024, 3, 1))]
    assert (
        len(folder.tables["shop_sales"].folders) == 2
        and spark.table(f"{db_name}.shop_sales").count() == 3
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    n_blocks = bloom.required_block_count(20_000)
    keys = bloom.assign_blocks(spark.range(60_000).toDF("key"), n_blocks)
    partial_filters = [
        bloom.build_bloom_filter(keys.filter(f"key < 20000 AND key % 2 = {parity}"))
        for parity in (0, 1)
    ]
    candidate_keys = {
        row.key
        for row in bloom.probe_bloom_filter(
            keys, partial_filters[0].union(partial_filters[1])
        ).collect()
    }
    assert candidate_keys >= set(range(20_000)) and len(candidate_keys) < 20_100


def test_small_batch_lookup_scans_few_keys_as_index_grows(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    index = KeyIndex(folder, CUSTOMERS)

    def make_emails(*bounds):
        return spark.range(*bounds).selectExpr(
            "concat('buyer', id, '@shop.example') AS email"
        )

    # The third step exceeds the Bloom filter's capacity, and the last adds a duplicate key.
    steps = [
        (index.build, 0, 40_000),
        (index.add, 40_000, 50_000),
        (index.add, 50_000, 300_000),
        (index.add, 7, 8),
    ]
    for update_index, *bounds in steps:
        with folder.transaction() as transaction:
            update_index(transaction, make_emails(*bounds))
    batch = make_emails(1_000_000, 1_000_500).union(make_emails(7, 100_000, 45_000))
    expected = [
        ("buyer7@shop.example", 2),
        ("buyer45007@shop.example", 1),
        ("buyer90007@shop.example", 1),
    ]
    assert_same_rows(index.stored_among(batch), expected)
    assert rows_read(spark, lambda: index.stored_among(batch)) < 300_000 / 8


def test_key_index_finds_same_duplicates_as_full_scan(spark, shop, tmp_path):
    expected = check_unique(spark, shop.path).filter("n_offered > 0")
    result = check_offered_keys(spark, shop.path, tmp_path)
    assert result.dtypes == expected.dtypes
    assert_same_rows(result, expected)


def test_loads_use_and_update_key_index(spark, odd, make_shop, new_name, tmp_path):
    init_database(spark, odd.path, db_name := new_name(), tmp_path)
    index_unique_keys(spark, db_name)
    load_feeds_into(spark, odd.path, db_name)
    _, after = expected_tables_before_and_after_load(
        odd, OutputFolder(spark, tmp_path), make_shop
    )
    for table in STORED_TABLES:
        assert_same_rows(spark.table(f"{db_name}.{table}"), after.rows(table))

    emails = [
        customer.email
        for customer in after.rows("shop_customers")
        if customer.email is not None
    ]
    payload = json.dumps(
        [{"name": "again", "email": email} for email in [*emails, "new@shop.example"]]
    )
    shop_with_duplicates = make_shop(
        insert_batches=[(10**9, NOON, "shop_customers", payload)]
    )
    assert_same_rows(
        check_offered_keys(spark, shop_with_duplicates.path, tmp_path),
        [("shop_customers", key, 1, 1) for key in emails],
    )
