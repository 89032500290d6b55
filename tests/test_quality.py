from collections import Counter

from shoplake.plans.exploring import tables
from shoplake.plans.quality import constraints
from shoplake.schemas import STORED_TABLES
from tests import brute_force
from tests.support import assert_same_rows


def test_reports_sale_type_violations(spark, shop):
    expected = [
        (insert.insert_id, column, getattr(insert, column), error)
        for insert in set(shop.rows("sale_inserts"))
        for column, error in brute_force.parse_sale_insert(insert)[1].items()
    ]
    assert_same_rows(constraints.conform_types(spark, shop.path), expected)


def test_reports_not_null_violations(spark, shop):
    expected = [
        (target, batch.batch_id, position, key)
        for target, keys in brute_force.KEYS.items()
        for batch, records in brute_force.parse_batches(shop, target)
        for position, record in enumerate(records or [], 1)
        for key, (_, default) in keys.items()
        if default is brute_force.REQUIRED and record.get(key) is None
    ]
    null_quantity_ids = {
        insert.insert_id
        for insert in shop.rows("sale_inserts")
        if insert.quantity is None
    }
    expected += [
        ("shop_sales", insert_id, 1, "quantity") for insert_id in null_quantity_ids
    ]
    assert_same_rows(constraints.check_not_null(spark, shop.path), expected)


def test_reports_unique_key_violations(spark, shop):
    def is_valid_key_value(key, value):
        return (
            type(value) is int and -(2**63) <= value < 2**63
            if key == "id"
            else isinstance(value, str)
        )

    expected = []
    for target, key in brute_force.UNIQUE_KEYS.items():
        existing = Counter(
            getattr(row, key)
            for row in shop.rows(target)
            if getattr(row, key) is not None
        )
        values = [
            record.get(key)
            for _, records in brute_force.parse_batches(shop, target)
            for record in records or []
        ]
        incoming = Counter(value for value in values if is_valid_key_value(key, value))
        duplicates = [
            value for value, count in (existing + incoming).items() if count > 1
        ]
        expected += [
            (target, str(value), existing[value], incoming[value])
            for value in duplicates
        ]
    assert_same_rows(constraints.check_unique(spark, shop.path), expected)


def test_overview_counts_every_table(spark, shop):
    expected = []
    for name in STORED_TABLES:
        columns = shop.sql(f"FROM {name}").columns
        expected.append((name, len(shop.rows(name)), len(columns), ",".join(columns)))
    assert_same_rows(tables.table_overview(spark, shop.path), expected)


def test_every_column_is_profiled(spark, shop):
    expected = []
    for name in ("products", "shop_customers", "shop_sales"):
        rows = shop.rows(name)
        for column in STORED_TABLES[name].columns:
            counts = Counter(getattr(row, column) for row in rows)
            n_nulls = counts.pop(None, 0)
            max_len = max(
                (len(value) for value in counts if isinstance(value, str)), default=None
            )
            expected.append(
                (
                    name,
                    column,
                    len(rows),
                    n_nulls,
                    len(counts),
                    max(counts.values(), default=0),
                    max_len,
                )
            )
    assert_same_rows(tables.profile_columns(spark, shop.path), expected)
