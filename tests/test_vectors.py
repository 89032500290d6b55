from collections import defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import Row

from shoplake.models.text_embedding import embed_texts
from shoplake.operators.vectors import codes, index, nearest
from shoplake.plans.search import collection, neighbours
from shoplake.sources.output import OutputFolder
from shoplake.sources.vectors import load_codes, read_vectors
from tests.brute_force import normalize_embeddings, nearest_vectors
from tests.support import assert_same_rows


def exact_neighbours(queries, corpus, k):
    return [
        (int(id), *hit)
        for id, query in zip(*queries)
        for hit in nearest_vectors(query, *corpus, k)
    ]


def assert_high_recall(rows, queries, corpus, k, exclude_self=False):
    """Assert ``k`` distinct, ranked results per query, with exact cosine similarities and overall recall@k >= 0.9."""
    results_by_query, hits = defaultdict(list), []
    for query_id, *result in sorted(rows):
        results_by_query[query_id].append(result)
    ids, vectors = corpus
    for query_id, query in zip(*queries):
        exact_scores = vectors @ query
        top_scores = np.sort(
            exact_scores[ids != query_id] if exclude_self else exact_scores
        )[::-1][:k]
        ranks, result_ids, similarities = zip(*results_by_query.pop(query_id))
        assert ranks == tuple(range(1, len(top_scores) + 1)) and len(
            set(result_ids)
        ) == len(top_scores)
        assert not (exclude_self and query_id in result_ids)
        assert np.allclose(
            similarities, exact_scores[ids.searchsorted(result_ids)], rtol=0, atol=1e-12
        )
        sort_keys = [
            (-similarity, id) for similarity, id in zip(similarities, result_ids)
        ]
        assert sort_keys == sorted(sort_keys)
        hits += [similarity >= top_scores[-1] - 1e-6 for similarity in similarities]
    assert not results_by_query and sum(hits) >= 0.9 * len(hits)


def test_exact_search(spark, shop):
    expected = exact_neighbours(
        normalize_embeddings(shop.rows("product_searches")),
        normalize_embeddings(shop.rows("product_vectors")),
        10,
    )
    assert_same_rows(neighbours.vector_top_k(spark, shop.path), expected)


def test_query_batch_too_large_to_broadcast_uses_tiled_search(spark, odd):
    vectors_df = read_vectors(spark, odd.path)
    corpus = normalize_embeddings(odd.rows("product_vectors"))
    result_df = nearest.vector_top_k(
        vectors_df, vectors_df.toDF("query_id", "embedding"), 4, vectors_per_task=20
    )
    assert_same_rows(
        result_df.select("query_id", "position", "id", "similarity"),
        exact_neighbours(corpus, corpus, 4),
    )


def test_filters_apply_before_top_k_selection(spark, shop):
    in_stock = {
        product.id: product
        for product in shop.rows("products")
        if (product.stock or 0) > 0
    }
    category_by_search = {
        search.search_id: search.category for search in shop.rows("product_searches")
    }
    ids, vectors = normalize_embeddings(shop.rows("product_vectors"))
    expected = []
    for search_id, query in zip(*normalize_embeddings(shop.rows("product_searches"))):
        mask = [
            id in in_stock
            and category_by_search[search_id] in (None, in_stock[id].category)
            for id in ids
        ]
        for rank, id, similarity in nearest_vectors(
            query, ids[mask], vectors[mask], 10
        ):
            expected.append(
                (
                    int(search_id),
                    rank,
                    id,
                    in_stock[id].name,
                    in_stock[id].price,
                    similarity,
                )
            )
    assert_same_rows(neighbours.filtered_vector_search(spark, shop.path), expected)


@pytest.mark.parametrize(
    "job", [neighbours.approx_vector_top_k, neighbours.coded_vector_top_k]
)
def test_index_has_high_recall_for_initial_and_subsequent_batches(
    spark, shop, make_shop, tmp_path, job
):
    corpus = normalize_embeddings(shop.rows("product_vectors"))
    result_df = job(spark, shop.path, tmp_path)
    assert_high_recall(
        result_df.collect(),
        normalize_embeddings(shop.rows("product_searches")),
        corpus,
        10,
    )

    next_batch = make_shop(
        product_searches=[
            (id, None, None, vector) for id, vector in enumerate(corpus[1][:2].tolist())
        ]
    )
    result_df = neighbours.search_vector_index(spark, next_batch.path, tmp_path)
    assert_high_recall(
        result_df.collect(),
        normalize_embeddings(next_batch.rows("product_searches")),
        corpus,
        10,
    )


def test_code_blocks_are_compact_split_on_skew_and_dropped_on_index_rebuild(
    spark, sample, make_shop, monkeypatch, tmp_path
):
    monkeypatch.setattr(codes, "VECTORS_PER_BLOCK", 100)
    vectors = sample.rows("product_vectors")
    hot_vector = normalize_embeddings(vectors)[1][0].tolist()
    duplicates = [(-id, hot_vector) for id in range(1, 1000)]
    shop = make_shop(
        product_vectors=vectors + duplicates,
        product_searches=[(1, None, None, hot_vector)],
    )
    results = neighbours.coded_vector_top_k(spark, shop.path, tmp_path).collect()
    assert [row.product_id for row in sorted(results)] == list(range(-999, -989))

    blocks = load_codes(OutputFolder(spark, tmp_path)).blocks.collect()
    assert (
        sorted(id for block in blocks for id in block.ids)
        == normalize_embeddings(shop.rows("product_vectors"))[0].tolist()
    )
    assert all(len(block.codes) == 8 * len(block.ids) <= 8 * 150 for block in blocks)
    neighbours.approx_vector_top_k(spark, sample.path, tmp_path)
    assert load_codes(OutputFolder(spark, tmp_path)) is None


def test_approx_similar_products_has_high_recall(spark, shop):
    corpus = normalize_embeddings(shop.rows("product_vectors"))
    assert_high_recall(
        neighbours.approx_similar_products(spark, shop.path).collect(),
        corpus,
        corpus,
        5,
        True,
    )


def test_index_probes_more_cells_for_unclustered_vectors(spark, make_shop):
    shop = make_shop(
        product_vectors=list(
            enumerate(np.random.default_rng(0).normal(size=(2000, 32)).tolist())
        )
    )
    corpus = normalize_embeddings(shop.rows("product_vectors"))
    assert_high_recall(
        neighbours.approx_similar_products(spark, shop.path).collect(),
        corpus,
        corpus,
        5,
        True,
    )


def squared_distances(points, centroids):
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def reference_kmeans_error(points, seed):
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 20:
        min_sq_distances = squared_distances(points, centroids).min(axis=1).clip(0)
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
                ],
            ]
        )
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_kmeans_converges_with_low_inertia(spark, shop, tmp_path):
    ids, points = normalize_embeddings(shop.rows("product_vectors"))
    rows = sorted(
        collection.cluster_product_vectors(spark, shop.path, tmp_path).collect()
    )
    centroid_rows = sorted(
        OutputFolder(spark, tmp_path).read("cluster_centres").collect()
    )
    labels = np.array([row.cluster for row in rows], dtype=int)
    assert [row.product_id for row in rows] == ids.tolist()
    assert [row.size for row in centroid_rows] == np.bincount(labels).tolist() and len(
        centroid_rows
    ) <= 20
    if rows:
        centroids = np.array(
            [
                points[labels == label].mean(axis=0)
                for label in range(len(centroid_rows))
            ]
        )
        distances = np.linalg.norm(points - centroids[labels], axis=1)
        assert np.allclose([row.centre for row in centroid_rows], centroids)
        assert np.allclose([row.distance for row in rows], distances)
        assert (
            squared_distances(points, centroids).argmin(axis=1) == labels
        ).mean() >= 0.98
        assert (distances**2).sum() <= 1.25 * min(
            reference_kmeans_error(points, seed) for seed in range(10)
        )


def test_every_product_has_unit_norm_embedding(spark, shop):
    rows = collection.embed_product_text(spark, shop.path).collect()
    assert normalize_embeddings(rows)[0].tolist() == sorted(
        product.id for product in shop.rows("products")
    )
    assert [np.linalg.norm(row.embedding) for row in rows] == pytest.approx(
        [1] * len(rows)
    )


def test_embeddings_cluster_by_product_category(spark, sample):
    ids, vectors = normalize_embeddings(
        collection.embed_product_text(spark, sample.path).collect()
    )
    category_by_id = {
        product.id: product.category for product in sample.rows("products")
    }
    nearest_ids = [ids[np.argsort(vectors @ vector)[-2]] for vector in vectors]
    assert (
        np.mean(
            [
                category_by_id[id] == category_by_id[nearest_id]
                for id, nearest_id in zip(ids, nearest_ids)
            ]
        )
        > 0.6
    )


def test_embeddings_tolerate_typos_and_do_not_truncate_descriptions(spark):
    long_text = "de acero " * 5000
    texts = [
        ("Hervidor Trufo", long_text),
        ("hervidro TRUFO", long_text),
        ("Cometa Nosue", long_text),
        ("Hervidor Trufo", long_text + "y"),
    ]
    df = spark.createDataFrame(
        [(id, *text) for id, text in enumerate(texts)],
        "id int, name string, about string",
    )
    _, (original, misspelt, unrelated, extended) = normalize_embeddings(
        embed_texts(df, "id", "name", "about").collect()
    )
    assert (
        original @ unrelated < 0.6 < original @ misspelt < original @ extended < 0.9999
    )


def test_multilevel_index_has_high_recall_and_is_persisted(
    spark, sample, monkeypatch, tmp_path
):
    monkeypatch.setattr(index, "VECTORS_PER_CELL", 12)
    monkeypatch.setattr(index, "MAX_TOP_CENTRES", 10)
    monkeypatch.setattr(nearest, "MAX_BROADCAST_CELLS", 10)
    corpus = normalize_embeddings(sample.rows("product_vectors"))
    assert_high_recall(
        neighbours.approx_similar_products(spark, sample.path).collect(),
        corpus,
        corpus,
        5,
        True,
    )
    result_df = neighbours.approx_vector_top_k(spark, sample.path, tmp_path)
    assert_high_recall(
        result_df.collect(),
        normalize_embeddings(sample.rows("product_searches")),
        corpus,
        10,
    )
    assert len(OutputFolder(spark, tmp_path).notes["n_probes"]) == 2


def test_text_search_returns_nearest_products_that_mostly_match_a_query_token(
    spark, shop, tmp_path
):
    def tokenize(text):
        return set(regex.findall(r"[\p{L}\p{Nd}]+", (text or "").lower()))

    rows = neighbours.search_products_by_text(spark, shop.path, tmp_path).collect()
    product_vectors = dict(
        OutputFolder(spark, tmp_path).read("product_vectors").collect()
    )
    query_tokens = {
        search.search_id: tokenize(search.term)
        for search in shop.rows("product_searches")
        if tokenize(search.term)
    }
    query_vectors = {row.search_id: row.term_embedding for row in rows}
    assert query_vectors.keys() == query_tokens.keys() and all(
        row.embedding == product_vectors[row.product_id] for row in rows
    )
    queries, corpus = (
        normalize_embeddings([Row(id=id, embedding=v) for id, v in vectors.items()])
        for vectors in (query_vectors, product_vectors)
    )
    assert_same_rows(
        [(*row[:3], row.similarity) for row in rows],
        exact_neighbours(queries, corpus, 10),
    )

    product_tokens = {
        product.id: tokenize(product.name) | tokenize(product.description)
        for product in shop.rows("products")
    }
    max_matches = sum(
        min(10, sum(bool(query & tokens) for tokens in product_tokens.values()))
        for query in query_tokens.values()
    )
    assert (
        max_matches < 500
        or sum(
            bool(query_tokens[row.search_id] & product_tokens[row.product_id])
            for row in rows
        )
        >= 0.7 * max_matches
    )
