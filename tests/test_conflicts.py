import random
from datetime import datetime

import pytest

from shoplake.clock import RUN_TIME
from shoplake.operators.conflicts import (
    UnresolvedConflictsError,
    admitted_rows,
    find_first_conflicts,
)
from shoplake.operators.merging import insert_if_absent
from shoplake.plans.loading.feeds import (
    explain_skipped_buyers,
    insert_on_all_unique_keys,
    load_customers,
)
from shoplake.schemas import CUSTOMERS
from shoplake.sources.tables import read_table
from tests.support import assert_same_rows, stopped_at_commit

CANDIDATES_SCHEMA = "n int, a string, b int, c int"


def insert_row_by_row(existing, candidates, keys):
    """Yield the candidates that row-by-row insertion accepts. Rows are tuples; each key is a list of column indices."""

    def get_non_null_keys(row):
        values = [tuple(row[index] for index in key) for key in keys]
        return {entry for entry in enumerate(values) if None not in entry[1]}

    seen_keys = set().union(*map(get_non_null_keys, existing))
    for candidate in sorted(candidates, key=lambda row: row[0]):
        if seen_keys.isdisjoint(get_non_null_keys(candidate)):
            seen_keys |= get_non_null_keys(candidate)
            yield candidate


def chain(length):
    """Build a conflict chain in which each row shares one key with the previous row and the other with the next."""
    return [(n, str(n // 2), (n + 1) // 2, None) for n in range(length)]


def test_rejected_candidate_does_not_block_later_inserts(spark):
    candidates = spark.createDataFrame(
        [(1, "A", 1, 0), (2, "A", 2, 0), (3, "B", 2, 0)], CANDIDATES_SCHEMA
    )
    table = insert_if_absent(candidates.limit(0), candidates, ["a", "b"], ["n"])
    assert sorted(row.n for row in table.collect()) == [1, 3]
    assert_same_rows(insert_if_absent(table, candidates, ["a", "b"], ["n"]), table)


@pytest.mark.parametrize(
    "keys", [[], ["a"], ["a", "b", "c"], [["a", "b"], "c"]], ids=str
)
def test_matches_row_by_row_insertion_with_nulls_and_hot_keys(
    spark, no_broadcast, keys
):
    rng = random.Random(len(keys))

    def random_value():
        return rng.choice([0, None, *(rng.randrange(900) for _ in range(4))])

    string_values = {None: None, 0: ""} | {
        number: str(number) for number in range(1, 900)
    }
    rows = [
        (n, string_values[random_value()], random_value(), random_value())
        for n in rng.sample(range(9999), 3000)
    ]
    existing, candidates = rows[:40] * 2, rows[40:]
    accepted = admitted_rows(
        *(
            spark.createDataFrame(data, CANDIDATES_SCHEMA)
            for data in (existing, candidates)
        ),
        keys,
        ["n"],
        500,
    )
    key_indices = [["nabc".index(column) for column in key] for key in keys]
    assert_same_rows(accepted, insert_row_by_row(existing, candidates, key_indices))


def test_long_conflict_chain_takes_one_round_per_block(spark):
    candidates = spark.createDataFrame(chain(20_000), CANDIDATES_SCHEMA)
    accepted = admitted_rows(
        candidates.limit(0),
        candidates,
        ["a", "b"],
        ["n"],
        offers_per_block=7000,
        max_rounds=4,
    )
    assert_same_rows(accepted, chain(20_000)[::2])
    with pytest.raises(UnresolvedConflictsError):
        admitted_rows(
            candidates.limit(0),
            candidates,
            ["a", "b"],
            ["n"],
            offers_per_block=7000,
            max_rounds=1,
        )


def test_customers_from_sales_are_inserted_exactly_once(spark, shop, tmp_path):
    customers = shop.rows("shop_customers")
    sales = shop.rows("shop_sales")
    candidates = [
        (sale.id, sale.customer_name, sale.customer_email)
        for sale in sales
        if sale.customer_name is not None
    ]
    numbered = enumerate(
        insert_row_by_row(customers, candidates, [[1], [2]]),
        max((row.id for row in customers), default=0) + 1,
    )
    expected = [(sale_id, id, name, email) for id, (sale_id, name, email) in numbered]

    with stopped_at_commit(2):
        insert_on_all_unique_keys(spark, shop.path, tmp_path)
    for _ in range(2):
        assert_same_rows(
            insert_on_all_unique_keys(spark, shop.path, tmp_path), expected
        )
    new_customers = [(*row[1:], None, None, RUN_TIME, True) for row in expected]
    assert_same_rows(read_table(spark, tmp_path, CUSTOMERS), customers + new_customers)


def test_null_key_inserts_are_idempotent_and_later_loads_continue_id_sequence(
    spark, make_shop, tmp_path
):
    sales = [{"id": id, "quantity": 1, "customer_name": "guest"} for id in (5, 6)]
    shop = make_shop(
        shop_sales=sales,
        insert_batches=[(1, datetime(2025, 1, 1), "shop_customers", '[{"name": "b"}]')],
    )
    for _ in range(2):
        inserted = insert_on_all_unique_keys(
            spark, shop.path, tmp_path, unique_keys="name+email"
        )
        assert_same_rows(inserted, [(5, 1, "guest", None), (6, 2, "guest", None)])
    assert load_customers(spark, shop.path, tmp_path).first().id == 3


def test_skipped_buyers_report_conflicting_customer_at_insert_time(
    spark, shop, no_broadcast
):
    customers, id_by_key, expected = sorted(shop.rows("shop_customers")), {}, []
    for customer in reversed(customers):
        id_by_key |= {
            ("name", customer.name): customer.id,
            ("email", customer.email): customer.id,
        }
    next_id = max((customer.id for customer in customers), default=0) + 1
    for sale in sorted(
        sale for sale in shop.rows("shop_sales") if sale.customer_name is not None
    ):
        candidate = {"email": sale.customer_email, "name": sale.customer_name}
        keys = [key for key in candidate.items() if None not in key]
        if conflicting_ids := [id_by_key[key] for key in keys if key in id_by_key]:
            matched_columns = [
                key[0] for key in keys if id_by_key.get(key) == min(conflicting_ids)
            ]
            expected.append(
                (
                    sale.id,
                    min(conflicting_ids),
                    ",".join(matched_columns),
                    len(matched_columns) == len(keys),
                )
            )
        else:
            id_by_key.update(dict.fromkeys(keys, next_id))
            next_id += 1
    assert_same_rows(explain_skipped_buyers(spark, shop.path), expected)


def test_finds_first_conflicts_with_composite_key(spark):
    table = spark.createDataFrame(
        [(7, "A", 1, 5), (3, "B", None, 5), (9, "C", 2, 6)], CANDIDATES_SCHEMA
    ).toDF("id", "a", "b", "c")
    candidates = [
        (1, "A", 1, 5),
        (2, "B", None, None),
        (3, "C", 2, 6),
        (4, "A", 1, None),
        (5, "A", 2, 8),
    ]
    conflicts = find_first_conflicts(
        table,
        spark.createDataFrame(candidates, CANDIDATES_SCHEMA),
        [["a", "b"], "c"],
        "n",
    )
    assert_same_rows(
        conflicts, [(1, 3, "c", False), (3, 9, "a+b,c", True), (4, 7, "a+b", True)]
    )
