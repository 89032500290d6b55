import uuid
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.operators import constraints, merging, reports
from shoplake.plans.duckdb_sql import duckdb_sql
from shoplake.plans.loading import feeds
from shoplake.plans.loading.database import (
    init_database,
    load_feeds_into,
    load_into_database,
)
from shoplake.plans.reporting import views
from shoplake.schemas import CUSTOMERS, PRODUCTS, STORED_TABLES
from shoplake.sources.catalog import VIEWS
from shoplake.sources.output import OutputFolder
from tests import brute_force
from tests.support import SPECS, assert_same_rows, stopped_at_commit

NOON = datetime(2025, 6, 1, 12)

# Maps each summary view to its label column and the ORDER BY/LIMIT clause selecting its rows for the load report.
TOP_SELLER_VIEWS = {
    "category_sales_summary": ("category", "position"),
    "product_sales": ("name", "units_sold DESC, id LIMIT 10"),
}

BATCH_LOADS = {
    "products": feeds.load_products,
    "shop_customers": feeds.load_customers,
    "street_nodes": feeds.load_street_nodes,
    "street_edges": feeds.load_street_edges,
}


def select_columns(rows, columns):
    return [[row[name] for name in columns] for row in rows]


def assert_quarantined(output, table, expected_ids):
    rejected = output.read(f"rejected_{table}").collect()
    assert sorted(row[0] for row in rejected) == expected_ids
    assert all(row.errors for row in rejected)


@pytest.mark.parametrize("target", BATCH_LOADS)
def test_batch_load_inserts_valid_and_quarantines_invalid_batches(
    spark, shop, tmp_path, target
):
    inserted, rejected_ids = brute_force.load_batches(shop, target)
    result = BATCH_LOADS[target](spark, shop.path, tmp_path)

    assert_same_rows(result, select_columns(inserted, result.columns))
    output = OutputFolder(spark, tmp_path)
    columns = STORED_TABLES[target].columns
    assert_same_rows(
        output.read(target).select(*columns),
        shop.rows(target) + select_columns(inserted, columns),
    )
    assert_quarantined(output, target, rejected_ids)


def test_category_load_returns_full_table(spark, shop):
    inserted = select_columns(
        brute_force.load_batches(shop, "categories")[0],
        STORED_TABLES["categories"].columns,
    )
    expected = [(*row, False) for row in shop.rows("categories")] + [
        (*row, True) for row in inserted
    ]
    assert_same_rows(feeds.load_categories(spark, shop.path), expected)


def test_every_sale_insert_is_loaded_or_quarantined(spark, shop, tmp_path):
    inserted, rejected_ids = brute_force.load_sales(shop)
    result = feeds.load_sales(spark, shop.path, tmp_path)

    assert_same_rows(result, select_columns(inserted, result.columns))
    output = OutputFolder(spark, tmp_path)
    assert output.read("shop_sales").count() == len(shop.rows("shop_sales")) + len(
        inserted
    )
    assert_quarantined(output, "shop_sales", rejected_ids)
    raw_rejected_rows = {
        row for row in shop.rows("sale_inserts") if row.insert_id in set(rejected_ids)
    }
    assert_same_rows(
        output.read("rejected_shop_sales").drop("errors"), raw_rejected_rows
    )


def test_rerun_loads_only_new_batches(spark, make_shop, tmp_path):
    shop = make_shop(
        insert_batches=[
            (5, NOON, "products", '[{"name": "a"}]'),
            (6, NOON, "products", "[{}]"),
        ]
    )
    with stopped_at_commit(2):
        feeds.load_products(spark, shop.path, tmp_path)
    feeds.load_products(spark, shop.path, tmp_path)
    shop.deliver(
        "insert_batches",
        [(1, NOON, "products", '[{"name": "late"}]'), *shop.rows("insert_batches")],
    )

    result = feeds.load_products(spark, shop.path, tmp_path)

    assert_same_rows(result.select("id", "name"), [(1, "a"), (2, "late")])
    (rejected,) = OutputFolder(spark, tmp_path).read("rejected_products").collect()
    assert (rejected.batch_id, rejected.errors) == (6, [(1, "name", "missing")])


def expected_ledger(shop):
    loads = {
        job: (*brute_force.load_batches(shop, target), target)
        for target, job in BATCH_LOADS.items()
    }
    loads[feeds.load_categories] = (
        *brute_force.load_batches(shop, "categories"),
        "categories",
    )
    loads[feeds.load_sales] = (*brute_force.load_sales(shop), "shop_sales")
    statement_counts = Counter(
        batch.target for batch in set(shop.rows("insert_batches"))
    )
    statement_counts["shop_sales"] = len(set(shop.rows("sale_inserts")))
    ledger = {
        job.__name__: (
            statement_counts[target],
            len(rejected_ids),
            len(inserted),
            len(shop.rows(target)) + len(inserted),
        )
        for job, (inserted, rejected_ids, target) in loads.items()
    }
    update_targets = list(
        {
            update.update_id: update.product_id
            for update in shop.rows("product_updates")
        }.values()
    )
    existing_ids = {product.id for product in shop.rows("products")}
    n_unmatched = sum(product_id not in existing_ids for product_id in update_targets)
    ledger["update_products"] = (
        len(update_targets),
        n_unmatched,
        len(existing_ids & set(update_targets)),
        ledger["load_products"][-1],
    )
    return [(job, *counts) for job, counts in ledger.items()]


def test_full_load_returns_ledger(spark, shop):
    assert_same_rows(feeds.load_all_feeds(spark, shop.path), expected_ledger(shop))


def test_resumed_full_load_matches_uninterrupted_load(spark, odd, tmp_path):
    for commit in (4, 5):
        with stopped_at_commit(commit):
            feeds.load_all_feeds(spark, odd.path, tmp_path)

    for _ in range(2):
        assert_same_rows(
            feeds.load_all_feeds(spark, odd.path, tmp_path), expected_ledger(odd)
        )
    output = OutputFolder(spark, tmp_path)
    new_products = select_columns(
        brute_force.load_batches(odd, "products")[0], PRODUCTS.columns
    )
    updated_products = odd.sql(duckdb_sql("updated_products")).fetchall()
    assert_same_rows(
        output.read("products").select(*PRODUCTS.columns),
        updated_products + new_products,
    )
    assert {row.target for row in output.read("misdirected_batches").collect()} == {
        None,
        "Products",
        "shop_sales",
    }


def test_foreign_keys_can_reference_rows_from_previous_run(spark, make_shop, tmp_path):
    shop = make_shop(
        insert_batches=[(1, NOON, "products", '[{"name": "a"}]')],
        sale_inserts=[(1, NOON, 1, "2")],
    )
    feeds.load_all_feeds(spark, shop.path, tmp_path, run_id="monday")
    shop.deliver("sale_inserts", [(2, NOON, 1, "3")])
    feeds.load_all_feeds(spark, shop.path, tmp_path, run_id="tuesday")

    assert_same_rows(
        views.product_sales(spark, tmp_path).select("name", "units_sold"), [("a", 3)]
    )


def test_interrupted_update_leaves_products_unchanged(spark, make_shop, tmp_path):
    shop = make_shop(
        products=[(1, "a", "x")],
        product_updates=[(1, 1, NOON, ["category"], "y"), (2, 7, NOON)],
    )
    feeds.update_products(spark, shop.path, tmp_path)
    shop.deliver("product_updates", [(3, 1, NOON, ["category"], "z")])
    with stopped_at_commit(1):
        feeds.update_products(spark, shop.path, tmp_path)

    output = OutputFolder(spark, tmp_path)
    assert_same_rows(
        output.read("products").select("category", "updated_at"), [("y", NOON)]
    )
    assert_same_rows(
        output.read("unmatched_updates").select("update_id", "reason"),
        [(2, "unknown product")],
    )


def test_init_database_resumes_after_interruption(spark, odd, tmp_path):
    location = tmp_path / "shop data"
    with stopped_at_commit(3):
        init_database(spark, odd.path, "restarted", location)
    for _ in range(2):
        counts = init_database(spark, odd.path, "restarted", location)
        assert_same_rows(counts, odd.sql(duckdb_sql("published_counts")).fetchall())

    output = OutputFolder(spark, location)
    for name, spec in STORED_TABLES.items():
        assert spark.catalog.getTable(f"restarted.{name}").description == spec.comment
        excluded_df = output.read(f"left_out_{name}").drop("errors")
        assert_same_rows(
            spark.table(f"restarted.{name}").union(excluded_df), odd.rows(name)
        )
    assert (
        "CLP" in spark.table("restarted.products").schema["price"].metadata["comment"]
    )
    assert (
        "CLP" in spark.table("restarted.shop_sales").schema["total"].metadata["comment"]
    )

    reports.register_views(
        spark.table("restarted.products"), spark.table("restarted.shop_sales")
    )
    for view in VIEWS:
        assert_same_rows(spark.table(f"restarted.{view}"), spark.table(view))


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    omitted_df = spark.sql("SELECT 'a' name")
    explicit_null_df = spark.sql("SELECT 'a' name, boolean(NULL) active")
    default_row, null_row = (
        constraints.apply_defaults(df, CUSTOMERS, timestamp_ntz_literal(NOON)).first()
        for df in (omitted_df, explicit_null_df)
    )
    assert (
        default_row.active,
        default_row.registered_at,
        default_row.email,
        null_row.active,
    ) == (True, NOON, None, None)


def test_conform_types_casts_strings_and_reports_errors(spark):
    raw_df = spark.createDataFrame(
        [("n" * 101, "1"), ("a", "100000000.00"), ("a", "1.005")],
        "name string, price string",
    )
    assert constraints.conform_types(raw_df, PRODUCTS).select(
        "price", "errors"
    ).collect() == [
        (Decimal("1.00"), [("name", "too_long")]),
        (None, [("price", "overflow")]),
        (Decimal("1.01"), []),
    ]


def test_insert_if_absent_keeps_existing_rows_first_occurrences_and_null_keys(spark):
    existing_df = spark.createDataFrame([("old", 0)], "email string, n int")
    batch_df = spark.createDataFrame(
        [("old", 1), ("new", 3), ("new", 2), (None, 4), (None, 5)], existing_df.schema
    )
    merged_df = merging.insert_if_absent(existing_df, batch_df, "email", ["n"])
    assert_same_rows(merged_df, [("old", 0), ("new", 2), (None, 4), (None, 5)])
    assert_same_rows(
        merging.insert_if_absent(
            merged_df, batch_df.filter(F.col("email").isNotNull()), "email", ["n"]
        ),
        merged_df,
    )


def test_prices_are_rounded_without_intermediate_precision_loss(spark, make_shop):
    prices = [
        f"1.004{'9' * 40}",
        "100499999999999999999e-20",
        "9.9999999994999999999e7",
        "1005E-3",
        "1e-99999999",
    ]
    prices += ["1e8", '"1e2"', "1e99999999", '"1e2", "price": 2.00499999999999999999e0']
    payloads = [
        f'[{{"name": "a"}}, {{"name": "b", "price": {price}}}]' for price in prices
    ]
    shop = make_shop(
        insert_batches=[
            (id, NOON, "products", payload) for id, payload in enumerate(payloads)
        ]
    )
    loaded_df = (
        feeds.load_products(spark, shop.path)
        .filter("position = 2")
        .selectExpr("batch_id", "string(price)")
    )
    assert_same_rows(
        loaded_df,
        [
            (0, "1.00"),
            (1, "1.00"),
            (2, "99999999.99"),
            (3, "1.01"),
            (4, "0.00"),
            (8, "2.00"),
        ],
    )


def expected_contents(shop, stage):
    amount_columns = {
        "products": "price",
        "shop_sales": "total",
        "sales_detail": "total",
    } | dict.fromkeys(TOP_SELLER_VIEWS, "revenue")
    for name in (*STORED_TABLES, *VIEWS):
        amount_expr = (
            f"coalesce(sum({amount_columns[name]}), 0)"
            if name in amount_columns
            else "NULL"
        )
        source = f"({duckdb_sql(name)})" if name in VIEWS else name
        yield stage, name, 0, None, *shop.sql(
            f"SELECT count(*), {amount_expr} FROM {source}"
        ).fetchall()[0]
    for name, (label, order_by) in TOP_SELLER_VIEWS.items():
        rows = shop.sql(
            f"SELECT {label}, units_sold, revenue FROM ({duckdb_sql(name)}) ORDER BY {order_by}"
        ).fetchall()
        yield from (
            (stage, name, position, *row) for position, row in enumerate(rows, 1)
        )


def expected_tables_before_and_after_load(shop, database_folder, make_shop):
    """Return the expected tables of a database published from ``shop``, before and after loading the feeds."""
    excluded = {
        table: database_folder.read(f"left_out_{table}").collect()
        for table in STORED_TABLES
    }
    excluded = {table: {row.id for row in rows} for table, rows in excluded.items()}
    tables = {
        table: [
            row for row in shop.rows(table) if row[0] not in excluded.get(table, ())
        ]
        for table in SPECS
    }
    before = make_shop(**tables)
    tables["products"] = before.sql(duckdb_sql("updated_products")).fetchall()
    for table, spec in STORED_TABLES.items():
        inserted, _ = (
            brute_force.load_sales(before)
            if table == "shop_sales"
            else brute_force.load_batches(before, table)
        )
        tables[table] += select_columns(inserted, spec.columns)
    return before, make_shop(**tables)


def test_feeds_load_incrementally_without_retrying_rejected_statements(
    spark, make_shop, tmp_path
):
    monday = make_shop(
        products=[(1, "a")],
        insert_batches=[(1, NOON, "products", '[{"name": "b"}]')],
        sale_inserts=[(1, NOON, 2, "9")],
        product_updates=[
            (1, 2, NOON, ["category"], "too early"),
            (2, 1, NOON, ["category"], "new"),
        ],
    )
    late_update = (3, 1, datetime(2025, 1, 1), ["category", "stock"], "old", None, 7)
    tuesday = make_shop(sale_inserts=[(2, NOON, 2, "3")], product_updates=[late_update])
    init_database(spark, monday.path, "growing", tmp_path)
    with stopped_at_commit(4):
        load_feeds_into(spark, monday.path, "growing")
    assert spark.table("growing.products").count() == 1
    for source in (monday, tuesday, monday):
        load_feeds_into(spark, source.path, "growing")
    ranking = spark.sql(
        "SELECT id, category, stock, units_sold FROM growing.product_sales"
    ).collect()
    assert ranking == [(2, None, None, 3), (1, "new", 7, 0)]
