from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shoplake.plans.duckdb_sql import duckdb_sql
from shoplake.plans.loading.database import (
    AMOUNT_COLUMNS,
    describe_database,
    init_database,
    load_feeds_into,
)
from shoplake.plans.storage.backups import back_up_database, restore_backup
from shoplake.schemas import STORED_TABLES
from shoplake.sources.catalog import VIEWS, get_comments, get_database_folder
from shoplake.sources.saved_views import split_on_database_qualifier
from tests.support import Shop, assert_same_rows, stopped_at_commit

NOON = datetime(2025, 6, 1, 12)
BACKUP_NAME = "backup_20250616_000000"


def expected_control_totals(shop):
    for name in (*STORED_TABLES, *VIEWS):
        source = f"({duckdb_sql(name)})" if name in VIEWS else name
        amount = (
            f"coalesce(sum({AMOUNT_COLUMNS[name]}), 0)"
            if name in AMOUNT_COLUMNS
            else "NULL"
        )
        n_rows, amount = shop.sql(
            f"SELECT count(*), {amount} FROM {source}"
        ).fetchall()[0]
        if name in VIEWS:
            yield name, n_rows, None, None, amount
        else:
            n_nulls = sum(row.count(None) for row in shop.rows(name))
            yield name, n_rows, max(
                (row.id for row in shop.rows(name)), default=None
            ), n_nulls, amount


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Return the name, source data and backup root of a database with one product and one pending sale insert."""
    backup_root = tmp_path_factory.mktemp("small")
    shop = Shop.create(
        backup_root / "data", products=[(1, "a")], sale_inserts=[(1, NOON, 1, "5")]
    )
    init_database(spark, shop.path, "small_source", backup_root / "database")
    back_up_database(spark, "small_source", backup_root)
    return "small_source", shop, backup_root


def test_interrupted_restore_resumes_and_rerun_preserves_later_loads(
    spark, small, new_name, tmp_path
):
    (source_db, shop, backup_root), restored_db = small, new_name()
    for commit in (1, 10):
        with stopped_at_commit(commit):
            restore_backup(spark, backup_root / BACKUP_NAME, restored_db, tmp_path)
    with pytest.raises(LookupError):
        load_feeds_into(spark, shop.path, restored_db)
    assert_same_rows(
        restore_backup(spark, backup_root / BACKUP_NAME, restored_db, tmp_path),
        describe_database(spark, source_db),
    )

    load_feeds_into(spark, shop.path, restored_db)
    restore_backup(spark, backup_root / BACKUP_NAME, restored_db, tmp_path)
    assert spark.sql(
        f"SELECT sale_id, quantity FROM {restored_db}.sales_detail"
    ).collect() == [(1, 5)]
    assert spark.table(f"{source_db}.sales_detail").isEmpty()


def test_existing_databases_and_backups_are_not_overwritten(
    spark, small, empty, new_name, tmp_path
):
    (source_db, _, backup_root), published_db, unrelated_db = (
        small,
        new_name(),
        new_name(),
    )
    init_database(spark, empty.path, published_db, tmp_path)
    spark.sql(f"CREATE DATABASE {unrelated_db}")
    spark.sql(f"CREATE VIEW {unrelated_db}.products AS SELECT 1 AS id")
    for target_args in (
        [source_db],
        [published_db],
        [unrelated_db],
        [new_name(), tmp_path],
        [new_name(), backup_root / BACKUP_NAME],
    ):
        with pytest.raises(FileExistsError):
            restore_backup(spark, backup_root / BACKUP_NAME, *target_args)
    with pytest.raises(FileExistsError):
        back_up_database(spark, published_db, backup_root)


def test_restore_rejects_corrupt_backup(spark, small, new_name, tmp_path):
    back_up_database(spark, small[0], tmp_path)
    part_file = max(
        tmp_path.glob(f"{BACKUP_NAME}/products/*/*.parquet"),
        key=lambda file: file.stat().st_size,
    )
    pq.write_table(pq.read_table(part_file), part_file.with_name("stray.parquet"))
    with pytest.raises(RuntimeError, match="products .* is damaged"):
        restore_backup(spark, tmp_path / BACKUP_NAME, new_name())


def test_user_views_keep_their_definitions_and_read_restored_tables(
    spark, small, new_name, tmp_path
):
    shop = small[1]
    source_db = new_name()
    restored_db = new_name()
    external_view = new_name()
    init_database(spark, shop.path, source_db, tmp_path / "source")
    user_session = spark.newSession()
    user_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    for statement in (
        f"CREATE VIEW {external_view} AS SELECT 2 AS rate",
        f"CREATE VIEW {source_db}.rates AS SELECT rate FROM {external_view}",
        f"CREATE VIEW {source_db}.units (n COMMENT 'All units') COMMENT 'Ours' "
        f"AS SELECT sum(quantity) AS sold FROM {source_db}.shop_sales",
        f"USE {source_db}",
        f"CREATE VIEW banner AS SELECT n, '{source_db}.units' AS label, hour(timestamp_seconds(0)) AS hour FROM units",
    ):
        user_session.sql(statement)
    back_up_database(spark, source_db, tmp_path)
    spark.sql(f"DROP VIEW {external_view}")

    with pytest.raises(LookupError, match="{'rates': 'TABLE_OR_VIEW_NOT_FOUND'}"):
        restore_backup(spark, tmp_path / BACKUP_NAME, restored_db)
    load_feeds_into(spark, shop.path, restored_db)
    assert spark.table(f"{restored_db}.banner").collect() == [
        (5, f"{source_db}.units", 9)
    ]
    assert get_comments(spark, f"{restored_db}.units") == {"": "Ours", "n": "All units"}

    spark.sql(f"CREATE VIEW {external_view} AS SELECT 3 AS rate")
    spark.sql(f"ALTER VIEW {restored_db}.banner AS SELECT 'changed since' AS label")
    restore_backup(spark, tmp_path / BACKUP_NAME, restored_db)
    assert [
        spark.table(f"{restored_db}.{view}").first()[0] for view in ("rates", "banner")
    ] == [3, "changed since"]
    assert spark.catalog.currentDatabase() == "default"


def test_only_qualifiers_of_objects_in_the_database_are_renamed():
    unchanged_sql = r"""'shop.sales', 'a\' shop.sales', r'\', `a shop.sales`, workshop.sales, shop.city /* shop.sales */"""
    template = (
        "SELECT {kept}, {0}.sales.id -- shop.sales'\nFROM spark_catalog.{1} . `SALES`"
    )
    fragments = split_on_database_qualifier(
        template.format("shop", "`Shop`", kept=unchanged_sql), "shop", {"sales"}
    )
    assert "copy".join(fragments) == template.format("copy", "copy", kept=unchanged_sql)
