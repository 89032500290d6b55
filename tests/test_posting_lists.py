import pytest

from shoplake.operators import joins
from shoplake.operators.fuzzy import postings
from shoplake.operators.fuzzy.postings import posting_lists, search_posting_lists
from shoplake.plans.matching import names
from shoplake.sources.output import OutputFolder
from shoplake.sources.trigram_index import LISTS
from tests.brute_force import similar_texts
from tests.support import assert_same_rows, executed_plan, rows_read, stopped_at_commit
from tests.test_matching import get_texts_by_id

TEXTS_SCHEMA = "id long, text string"


def test_indexed_search_matches_brute_force(spark, shop):
    terms = get_texts_by_id(shop, "product_searches", "term")
    products = get_texts_by_id(shop, "products", "name")
    assert_same_rows(
        names.indexed_trigram_match(spark, shop.path),
        similar_texts(terms, products, 0.3),
    )


def test_search_finds_incrementally_indexed_products_and_prunes_posting_lists(
    spark, sample, make_shop, tmp_path
):
    products = sorted(sample.rows("products"), key=lambda product: product.id)
    names.indexed_trigram_match(
        spark, make_shop(products=products[:-20]).path, tmp_path
    )
    with stopped_at_commit(1):
        names.indexed_trigram_match(spark, sample.path, tmp_path)
    for _ in range(2):
        names.indexed_trigram_match(spark, sample.path, tmp_path)
    index = OutputFolder(spark, tmp_path)
    assert len(index.tables[LISTS].folders) == 2

    term = products[-1].name.split()[0]
    expected = similar_texts(
        {1: term}, get_texts_by_id(sample, "products", "name"), 0.1
    )
    matches = names.search_trigram_index(
        spark, make_shop(product_searches=[(1, term)]).path, tmp_path, threshold=0.1
    )
    assert 0 < rows_read(spark, lambda: matches) < index.count(LISTS) / 3
    assert_same_rows(matches, expected)
    assert executed_plan(matches).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("threshold", [0.05, 4 / 11, 1.0])
@pytest.mark.parametrize("bound", [3, 1000])
def test_shards_hot_keys_and_matches_any_batch_size(
    spark, no_broadcast, monkeypatch, threshold, bound
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", bound)
    monkeypatch.setattr(postings, "MAX_BROADCAST_GRAMS", bound)
    corpus = dict(
        enumerate(
            ["two words"] * 3000
            + [f"word{n} 𠀀ñ" for n in range(500)]
            + [None, "", "--", "word"]
        )
    )
    terms = dict(enumerate(["word", "Word!", "words, two", "𠀀ñ word7", None, "?"]))
    postings_df = posting_lists(
        spark.createDataFrame(corpus.items(), TEXTS_SCHEMA), texts_per_shard=500
    )
    assert max(len(row.ids) for row in postings_df.collect()) < 600
    matches = search_posting_lists(
        spark.createDataFrame(terms.items(), TEXTS_SCHEMA), postings_df, threshold
    )
    assert_same_rows(matches, similar_texts(terms, corpus, threshold))


@pytest.mark.parametrize("bound", [3, 1000])
def test_index_reflects_renamed_and_deleted_products(
    spark, make_shop, monkeypatch, tmp_path, bound
):
    monkeypatch.setattr(postings, "MAX_BROADCAST_GRAMS", bound)
    terms = {1: "mesa roja 3", 2: "mesa rosa", 3: "silla"}
    initial = {id: f"mesa roja {id}" for id in range(1, 41)}
    updated = {id: name for id, name in initial.items() if id != 5} | {
        0: "silla",
        3: "mesa rosa 3",
        4: "--",
        50: "sillas",
    }
    for catalogue, n_folders in (
        (initial, 1),
        (updated, 2),
        (initial, 3),
        ({7: "silla rosa"}, 1),
        ({}, 1),
    ):
        shop = make_shop(products=catalogue.items(), product_searches=terms.items())
        assert_same_rows(
            names.indexed_trigram_match(spark, shop.path, tmp_path),
            similar_texts(terms, catalogue, 0.3),
        )
        assert len(OutputFolder(spark, tmp_path).tables[LISTS].folders) == n_folders
