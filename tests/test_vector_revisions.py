from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from shoplake.operators.vectors import index
from shoplake.plans.duckdb_sql import duckdb_sql
from shoplake.plans.search import neighbours
from shoplake.sources.output import OutputFolder
from shoplake.sources.vectors import MEMBERS_LAYOUT, load_codes, load_index
from tests.brute_force import normalize_embeddings
from tests.support import stopped_at_commit
from tests.test_vectors import assert_high_recall


def read_verified_members(spark, index_dir):
    """Return the stored vectors by ID, asserting that all index levels and quantized codes are consistent with them."""
    output = OutputFolder(spark, index_dir)
    level = load_index(output)
    rows = members = level.members.collect()
    encoded_members = [
        (id, block.cell)
        for block in load_codes(output).blocks.collect()
        for id in block.ids
    ]
    assert sorted(encoded_members) == sorted((row.id, row.cell) for row in members)
    while isinstance(level := level.centres, index.VectorIndex):
        cells, rows = {row.cell for row in rows}, level.members.collect()
        assert sorted(row.id for row in rows) == sorted(cells)
    assert Counter(dict(enumerate(level.sizes))) == Counter(row.cell for row in rows)
    assert len({row.id for row in members}) == len(members)
    return {row.id: row.embedding for row in members}


def codes_by_id(output):
    blocks = load_codes(output).blocks.collect()
    return {
        id: (block.centre, block.codes[8 * i : 8 * i + 8])
        for block in blocks
        for i, id in enumerate(block.ids)
    }


def test_search_returns_only_in_stock_products_after_applying_change_log(
    spark, shop, tmp_path
):
    in_stock_ids = {
        id
        for (id,) in shop.sql(duckdb_sql("updated_products"))
        .filter("stock > 0")
        .select("id")
        .fetchall()
    }
    corpus = normalize_embeddings(
        [row for row in shop.rows("product_vectors") if row.product_id in in_stock_ids]
    )
    results = neighbours.stocked_vector_top_k(spark, shop.path, tmp_path).collect()
    assert sorted(read_verified_members(spark, tmp_path)) == corpus[0].tolist()
    assert_high_recall(
        results, normalize_embeddings(shop.rows("product_searches")), corpus, 10
    )


@pytest.mark.parametrize("n_levels", [1, 2])
def test_batch_upserts_and_deletes_without_rewriting_unchanged_vectors(
    spark, sample, make_shop, monkeypatch, tmp_path, n_levels
):
    if n_levels == 2:
        monkeypatch.setattr(index, "VECTORS_PER_CELL", 12)
        monkeypatch.setattr(index, "MAX_TOP_CENTRES", 10)
    neighbours.coded_vector_top_k(spark, sample.path, tmp_path)
    initial_output = OutputFolder(spark, tmp_path)
    members = sorted(load_index(initial_output).members.collect())
    changes = {row.id: (-np.array(row.embedding)).tolist() for row in members[:10]}
    changes |= {
        -i: row.embedding
        for i, row in enumerate(members[10:30], 1)
        if row.cell != members[-1].cell
    }
    changes |= {row.id: None for row in members if row.cell == members[-1].cell}
    noop_changes = [
        (None, members[0].embedding),
        (10**12, None),
        (10**12 + 1, [0.0] * 32),
        (min(changes), [1.0]),
    ]
    batch = make_shop(
        product_vectors=[*changes.items(), *changes.items(), *noop_changes]
    )

    with stopped_at_commit(1):
        neighbours.update_vector_index(spark, batch.path, tmp_path)
    assert [
        neighbours.update_vector_index(spark, batch.path, tmp_path).first()[0]
        for _ in "12"
    ] == [len(changes), 0]
    updated_output = OutputFolder(spark, tmp_path)
    assert (
        updated_output.version == 2
        and len(updated_output.notes["n_probes"]) == n_levels
    )
    assert (
        updated_output.tables["index_members_0"].folders
        == initial_output.tables["index_members_0"].folders
    )

    expected = {
        id: vector
        for id, vector in ({row.id: row.embedding for row in members} | changes).items()
        if vector
    }
    assert read_verified_members(spark, tmp_path) == expected
    old_codes = codes_by_id(initial_output)
    new_codes = codes_by_id(updated_output)
    assert all(
        new_codes[id] == old_codes[id] for id in old_codes.keys() - changes.keys()
    )
    code_matches = [
        new_codes[-i] == old_codes[row.id]
        for i, row in enumerate(members[10:30], 1)
        if -i in changes
    ]
    assert np.mean(code_matches) >= 0.8
    corpus = normalize_embeddings(
        [Row(id=id, embedding=vector) for id, vector in expected.items()]
    )
    results = neighbours.search_vector_index(spark, sample.path, tmp_path).collect()
    assert_high_recall(
        results, normalize_embeddings(sample.rows("product_searches")), corpus, 10
    )


def test_index_is_retrained_once_half_of_its_vectors_change(
    spark, empty, make_shop, tmp_path
):
    vectors = list(
        enumerate(
            np.random.default_rng(0).normal(size=(160, 32)).astype(np.float32).tolist()
        )
    )
    neighbours.coded_vector_top_k(spark, empty.path, tmp_path)
    for start, end, n_fitted in ((0, 100, 100), (100, 140, 100), (140, 160, 160)):
        neighbours.update_vector_index(
            spark, make_shop(product_vectors=vectors[start:end]).path, tmp_path
        )
        output = OutputFolder(spark, tmp_path)
        assert (
            output.notes["n_fitted"] == n_fitted
            and output.layout("index_members_0") == MEMBERS_LAYOUT
        )
        assert read_verified_members(spark, tmp_path) == dict(vectors[:end])
