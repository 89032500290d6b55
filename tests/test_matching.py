import math
import random
from collections import Counter

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from shoplake.functions.text import trigrams
from shoplake.operators.fuzzy import matching
from shoplake.plans.matching import names
from tests import brute_force
from tests.support import assert_same_rows


def get_texts_by_id(shop, table, column):
    return {row[0]: getattr(row, column) for row in shop.rows(table)}


def best_matches(left, right, threshold):
    """Map each left id to the right id and similarity of its best match."""
    ascending_pairs = sorted(
        brute_force.similar_texts(left, right, threshold),
        key=lambda pair: (pair[2], -pair[1]),
    )
    return {id: (match_id, similarity) for id, match_id, similarity in ascending_pairs}


def groups_of(texts, threshold):
    return brute_force.components(
        texts, [pair[:2] for pair in brute_force.similar_texts(texts, texts, threshold)]
    )


@hypothesis_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text("aAñÑ9 \n-_²\u0301𠀀📦", max_size=12), min_size=40, max_size=40
    )
)
def test_trigrams_match_brute_force_for_arbitrary_text(spark, texts):
    rows = (
        spark.createDataFrame(zip(texts), "text string")
        .select(trigrams("text"))
        .collect()
    )
    assert [row[0] for row in rows] == [
        sorted(brute_force.trigrams(text)) for text in texts
    ]


def test_similarity_of_known_pair(spark):
    left, right = (
        spark.createDataFrame([(1, text)], "id int, text string")
        for text in ("word", "two words")
    )
    assert_same_rows(matching.trigram_match(left, right), [(1, 1, 4 / 11)])


def test_searches_find_every_similar_product(spark, shop):
    terms = get_texts_by_id(shop, "product_searches", "term")
    products = get_texts_by_id(shop, "products", "name")
    assert_same_rows(
        names.trigram_match(spark, shop.path),
        brute_force.similar_texts(terms, products, 0.3),
    )


def test_categories_are_repaired_by_exact_or_fuzzy_match(spark, shop):
    valid_categories = get_texts_by_id(shop, "categories", "name")
    product_categories = get_texts_by_id(shop, "products", "category")
    ids_by_name = {name: id for id, name in valid_categories.items()}
    fuzzy_matches = best_matches(product_categories, valid_categories, 0.3)

    def match_category(id, category):
        if category in ids_by_name:
            return "exact", ids_by_name[category], category, 1.0
        match_id, similarity = fuzzy_matches.get(id, (None, None))
        return (
            "fuzzy" if id in fuzzy_matches else "none",
            match_id,
            valid_categories.get(match_id),
            similarity,
        )

    expected = [
        (*product, *match_category(*product)) for product in product_categories.items()
    ]
    assert_same_rows(names.repair_product_categories(spark, shop.path), expected)


def test_buyers_are_linked_to_customers_by_email_then_name(spark, shop):
    def normalize_email(email):
        return (email or "").strip(" ").lower()

    with_email = [
        row
        for row in sorted(shop.rows("shop_customers"), reverse=True)
        if normalize_email(row.email)
    ]
    by_email = {row.email: row.id for row in with_email}
    by_normalized_email = {normalize_email(row.email): row.id for row in with_email}
    buyer_counts = Counter(
        (sale.customer_name, sale.customer_email) for sale in shop.rows("shop_sales")
    )
    by_name = best_matches(
        {name: name for name, _ in buyer_counts},
        get_texts_by_id(shop, "shop_customers", "name"),
        0.7,
    )

    def match_customer(name, email):
        if email in by_email:
            return "email", by_email[email]
        if normalize_email(email) in by_normalized_email:
            return "folded_email", by_normalized_email[normalize_email(email)]
        return ("name", by_name[name][0]) if name in by_name else ("none", None)

    expected = [
        (*buyer, n_sales, *match_customer(*buyer))
        for buyer, n_sales in buyer_counts.items()
    ]
    assert_same_rows(names.link_buyers_to_customers(spark, shop.path), expected)


def test_duplicate_products_are_grouped_transitively(spark, shop):
    expected = groups_of(get_texts_by_id(shop, "products", "name"), 0.7)
    assert_same_rows(names.group_duplicate_products(spark, shop.path), expected)


def test_approx_customer_matches_have_high_recall_and_no_false_positives(spark, shop):
    customers = get_texts_by_id(shop, "shop_customers", "name")
    expected = {
        pair
        for pair in brute_force.similar_texts(customers, customers, 0.6)
        if pair[0] < pair[1]
    }
    actual = [
        tuple(row) for row in names.approx_customer_matches(spark, shop.path).collect()
    ]

    false_negatives = expected - set(actual)
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(false_negatives) <= math.ceil(0.05 * len(expected)) and all(
        similarity < 1 for *_, similarity in false_negatives
    )


@pytest.fixture(scope="module")
def variants():
    """Generate texts ranging from one character to hundreds of trigrams, each with progressively mutated copies."""
    rng, texts = random.Random(3), []
    for length in [1, 2, 3, 4, 6, 9, 14, 30, 60, 150, 200, 230, 300] * 3:
        chars = rng.choices("abcdefghijklmn ", k=length)
        for _ in range(8):
            texts.append("".join(chars))
            chars[rng.randrange(len(chars))] = "z"
            chars += rng.choices("abcdefghijklmn ", k=1 + length // 10)
    return dict(enumerate(texts))


@pytest.mark.parametrize("paired", [False, True])
@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_signature_join_for_large_tables_finds_all_pairs(
    spark, monkeypatch, no_broadcast, variants, threshold, paired
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_GRAMS", 0)
    monkeypatch.setattr(matching, "MIN_SETS_TO_PAIR", 0 if paired else math.inf)
    texts = spark.createDataFrame(variants.items(), "id bigint, text string")
    expected = brute_force.similar_texts(variants, variants, threshold)
    assert_same_rows(matching.trigram_match(texts, texts, threshold), expected)


@pytest.mark.parametrize("paired", [False, True])
def test_skewed_signatures_do_not_change_groups(spark, monkeypatch, variants, paired):
    monkeypatch.setattr(matching, "CROWD", 3)
    monkeypatch.setattr(matching, "MIN_SETS_TO_PAIR", 0 if paired else math.inf)
    texts = spark.createDataFrame(variants.items(), "id bigint, text string")
    assert_same_rows(
        matching.group_similar_texts(texts, 0.85), groups_of(variants, 0.85)
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark):
    near_duplicates_df = spark.range(30_000).selectExpr(
        "id", "concat('lampara de escritorio regulable con pinza lote ', id) text"
    )
    assert_same_rows(
        matching.group_similar_texts(near_duplicates_df, 0.7)
        .drop("node_id")
        .distinct(),
        [(0, 30_000)],
    )
