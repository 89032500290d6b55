import hashlib
import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shoplake.llm import queries
from shoplake.llm.codes.blocks import PointBlocks
from shoplake.llm.codes.hilbert import hilbert_keys, hilbert_order
from shoplake.llm.codes.quantiser import (
    encode_vectors,
    refine_codebooks,
    train_codebooks,
)
from tests.llm.corpora import as_multiset, frame, sample_rows
from tests.support import executed_plan

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_quantization_report(rows, n_parts=8, n_entries=16):
    """Compute the expected report using Lloyd's algorithm with exhaustive nearest-centroid search."""
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    padded_dim = n_parts * math.ceil(max(1, *(len(row[1]) for row in rows)) / n_parts)
    scaled_vectors = [
        [math.floor(4096 * x) for x in vector] + [0] * (padded_dim - len(vector))
        for _, vector, _ in rows
    ]
    codebooks, codes, errors = [], [], 0
    for points in np.split(np.array(scaled_vectors), n_parts, axis=1):
        centroids = points[:n_entries].copy()
        for is_training in [True] * 6 + [False]:
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            for cluster in set(assignments) if is_training else ():
                centroids[cluster] = (
                    points[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        codebooks = [*codebooks, *centroids.ravel().tolist()]
        codes = [*codes, assignments]
        errors = errors + distances.min(axis=1)
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors.tolist()):
        error_by_label[row[2]] += error
    encoded = zip(rows, np.transpose(codes).tolist(), errors.tolist())
    return [
        (row[0], bytes(code).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in encoded
    ]


def random_vectors(seed, n_rows, dim=16):
    values = (
        np.random.default_rng(seed)
        .normal(size=(n_rows, dim))
        .astype(np.float32)
        .tolist()
    )
    return [
        (vec_id, vector, vec_id % 3 or None) for vec_id, vector in enumerate(values)
    ]


def report(spark, data_dir, rows):
    embeddings = frame(spark, rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["code", "ERROR", "group", "result"], F.lit("mine"))
    )
    embeddings.write.parquet(f"{data_dir}/embeddings.parquet")
    return queries.vector_codes(spark, str(data_dir))


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    sorted_cells = cells[np.lexsort(hilbert_keys(cells, bits)[::-1])]
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


@given(st.data(), st.integers(1, 4), st.integers(1, 9))
def test_pruning_preserves_nearest_centroid_including_ties(data, dim, block_size):
    def draw_points(max_points):
        return data.draw(
            arrays(
                np.int64,
                (data.draw(st.integers(1, max_points)), dim),
                elements=st.integers(-3, 3),
            )
        )

    points = draw_points(40)
    centroids = draw_points(6)
    points = points[hilbert_order(points)]
    blocks = PointBlocks.of(points, block_size)
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    is_nearest = np.eye(len(centroids), dtype=int)[distances.argmin(axis=1)]
    np.testing.assert_equal(
        blocks.nearest(centroids), (distances.argmin(axis=1), distances.min(axis=1))
    )
    np.testing.assert_equal(
        blocks.totals(centroids), (is_nearest.sum(axis=0), is_nearest.T @ points)
    )


def test_hilbert_order_enables_bounding_box_pruning_on_clustered_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-2000, 2000, (16, 8))
    points = centroids[rng.integers(16, size=20_000)] + rng.integers(
        -100, 100, (20_000, 8)
    )
    unsorted_candidates, sorted_candidates = (
        PointBlocks.of(rows, 64).shortlists(centroids)
        for rows in (points, points[hilbert_order(points)])
    )
    assert (
        sorted_candidates.sum(axis=1) == 1
    ).mean() > 0.8 and unsorted_candidates.mean() > 0.9


def test_report_matches_brute_force(spark, sample):
    expected = reference_quantization_report(
        sample_rows(sample, "embeddings", "vec_id, embedding, label")
    )
    assert as_multiset(
        queries.vector_codes(spark, sample.path).collect()
    ) == as_multiset(expected)


INVALID_VECTORS = [
    (-n, vector, 1)
    for n, vector in enumerate(
        [None, [1.0, None], [math.nan], [0.0, -math.inf], [math.inf]]
    )
]
CASES = {
    "unusable and repeated rows": [
        *INVALID_VECTORS,
        *random_vectors(1, 90),
        *random_vectors(1, 9),
        (None, [0.5] * 16, 1),
    ],
    "shared ids": [*random_vectors(2, 30), *random_vectors(3, 30)],
    "a hot vector among the first": [
        *((-n, [-0.25] * 16, 1) for n in range(1, 400)),
        *random_vectors(4, 600),
    ],
    "fewer vectors than entries": random_vectors(5, 3),
    "unequal lengths": [*random_vectors(6, 40, 11), (50, [], 1), (51, [1.0], None)],
    "only empty vectors": [(1, [], 1), (2, [], 1)],
    "outlying components": [
        *random_vectors(7, 40, 64),
        (-1, [2e5] + [0.0] * 63, 1),
        (50, [0.0] * 63 + [-3e5], 1),
    ],
    "very long vectors": random_vectors(7, 40, 4096),
}


@pytest.mark.parametrize("case", CASES)
def test_edge_cases_match_brute_force(spark, tmp_path, no_broadcast, case):
    assert as_multiset(report(spark, tmp_path, CASES[case]).collect()) == as_multiset(
        reference_quantization_report(CASES[case])
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS])
def test_returns_no_codes_without_valid_vectors(spark, tmp_path, rows):
    assert report(spark, tmp_path, rows).collect() == []


def test_codebooks_are_independent_of_partitioning_and_block_size(spark):
    vectors = frame(spark, random_vectors(8, 500), VECTORS_SCHEMA)
    expected = train_codebooks(vectors.coalesce(1), block_size=500)
    actual = train_codebooks(vectors, block_size=2)
    assert expected.digest() == actual.digest()


def test_encodes_new_vectors_without_shuffle_and_reports_reconstruction_error(spark):
    codebooks = train_codebooks(
        frame(spark, random_vectors(9, 300), VECTORS_SCHEMA),
        n_parts=4,
        n_entries=200,
        n_rounds=1,
    )
    encoded = encode_vectors(
        frame(spark, random_vectors(10, 50), VECTORS_SCHEMA), codebooks
    )
    encoded = encoded.select("embedding", codebooks.decode(F.col("code")), "error")
    assert "Exchange" not in executed_plan(encoded)
    for vector, decoded, error in encoded.collect():
        assert (
            sum((math.floor(4096 * x) - 4096 * y) ** 2 for x, y in zip(vector, decoded))
            == error
        )


@pytest.mark.parametrize("size", [1e30, 5e5])
def test_rejects_components_too_large_for_exact_distances(spark, size):
    with pytest.raises((ValueError, PythonException), match="smaller scale"):
        train_codebooks(
            frame(spark, [(1, [size] * 8, 1), (2, [-size] * 8, 1)], VECTORS_SCHEMA)
        )


@pytest.mark.parametrize("rows", [random_vectors(11, 100) + INVALID_VECTORS, []])
def test_saved_codebooks_produce_same_codes(spark, tmp_path, rows):
    expected = report(spark, tmp_path, rows).collect()
    model_file = str(tmp_path / "codebooks.json")
    (digest,) = queries.train_vector_codebooks(spark, tmp_path, model_file).first()
    encoded = queries.compress_vectors(spark, tmp_path, model_file).collect()
    assert as_multiset(
        (row.vec_id, row.code.hex(), row.error, digest) for row in encoded
    ) == as_multiset(
        (row.vec_id, row.code, row.error, row.codebooks_sha256) for row in expected
    )


def test_resumed_training_matches_single_run(spark):
    rows = random_vectors(12, 300) * 2 + INVALID_VECTORS
    vectors = frame(spark, rows, VECTORS_SCHEMA)
    invalid_vectors = frame(spark, INVALID_VECTORS, VECTORS_SCHEMA)
    initial_codebooks = train_codebooks(vectors, n_rounds=2)
    assert (
        refine_codebooks(vectors.drop("vec_id"), initial_codebooks, 4).digest()
        == reference_quantization_report(rows)[0][-1]
        != initial_codebooks.digest()
    )
    assert (
        refine_codebooks(invalid_vectors, initial_codebooks).digest()
        == initial_codebooks.digest()
    )
    assert refine_codebooks(vectors, train_codebooks(invalid_vectors)).entries.size == 0


def test_refining_saved_codebooks_reduces_error_on_drifted_vectors(spark, tmp_path):
    rows = random_vectors(13, 100)
    model_file = tmp_path / "first.json"
    refined_file = tmp_path / "second.json"
    model_file.write_text(
        train_codebooks(frame(spark, rows, VECTORS_SCHEMA), n_rounds=1).to_json()
    )
    drifted = [(id, [x + 0.5 for x in vector], label) for id, vector, label in rows]
    frame(spark, drifted, VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    before, after = queries.refine_vector_codebooks(
        spark, tmp_path, model_file, refined_file, 2
    ).collect()
    errors = [
        row.error
        for row in queries.compress_vectors(spark, tmp_path, refined_file).collect()
    ]
    assert before.mean_error > after.mean_error == pytest.approx(np.mean(errors))
