import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoplake.llm import queries
from shoplake.llm.multikey import multikey_order
from shoplake.llm.substrings import remove_repeated_passages
from shoplake.llm.suffixes import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.brute_force import runs, sha256, without, words
from tests.llm.corpora import (
    make_edge_case_docs,
    as_multiset,
    frame,
    make_overlapping_docs,
    prose,
    sample_rows,
)


def assert_passages_removed(spark, docs, min_words):
    actual = remove_repeated_passages(frame(spark, docs), min_words).collect()
    expected = list(brute_force.repeated_passages(docs, min_words))
    assert any(removed for _, _, removed in expected)
    assert as_multiset(
        (r.doc_id, r.n_words, r.n_removed, [*map(tuple, r.spans)], words(r.text))
        for r in actual
    ) == as_multiset(
        (
            doc_id,
            len(doc_words),
            len(removed),
            runs(removed),
            without(doc_words, removed),
        )
        for doc_id, doc_words, removed in expected
    )


def assert_bytes_removed(spark, docs, min_bytes, **options):
    actual = remove_repeated_bytes(frame(spark, docs), min_bytes, **options).collect()
    expected = list(brute_force.repeated_bytes(docs, min_bytes))
    assert any(removed for _, _, removed in expected)
    assert as_multiset(
        (r.doc_id, r.n_bytes, r.n_removed, [*map(tuple, r.spans)], bytes(r.kept_bytes))
        for r in actual
    ) == as_multiset(
        (doc_id, len(data), len(removed), runs(removed), bytes(without(data, removed)))
        for doc_id, data, removed in expected
    )
    assert all(
        row.text == bytes(row.kept_bytes).decode(errors="ignore") for row in actual
    )


@pytest.mark.parametrize("n, vocabulary", [(50, 5000), (12, 3), (1, 5000)])
def test_passage_dedup_matches_brute_force(spark, n, vocabulary):
    assert_passages_removed(
        spark,
        make_overlapping_docs(n, 300, 4 * n, vocabulary) + make_edge_case_docs(),
        n,
    )


def test_finds_passages_shared_only_by_later_documents(spark, no_broadcast):
    prefix = prose("stem", 49)
    docs = [
        (i, f"{prose(i, 5)} {prefix} ending{i % 500} {prose(-i, 5)}")
        for i in range(1500)
    ]
    assert_passages_removed(spark, docs, 50)


def test_passage_removal_preserves_remaining_whitespace(spark):
    docs = [(1, "a b c"), (2, " x\n\ny a  b\tc z\n"), (3, "a b c")]
    cleaned = remove_repeated_passages(frame(spark, docs), 3).select("doc_id", "text")
    assert dict(cleaned.collect()) == {1: "a b c", 2: " x\n\ny z\n", 3: ""}


@pytest.mark.parametrize(
    "n, vocabulary, bucket_size",
    [(200, 5000, 100), (200, 5000, 100_000), (40, 3, 1000)],
)
def test_byte_dedup_matches_brute_force(spark, n, vocabulary, bucket_size):
    assert_bytes_removed(
        spark,
        make_overlapping_docs(n, 200, n, vocabulary) + make_edge_case_docs(),
        n,
        bucket_size=bucket_size,
    )


def test_finds_duplicate_bytes_when_common_prefix_spans_many_buckets(
    spark, no_broadcast
):
    prefix = "".join(sha256(str(i)) for i in range(4))[:195]
    docs = [
        (i, f"{prose(i, 5)}{sha256(str(i % 700))[: i % 9]}{prefix}{prose(-i, 5)}")
        for i in range(1000)
    ]
    assert_bytes_removed(spark, docs, 200, bucket_size=200)


def test_finds_duplicates_at_end_of_long_texts(spark):
    suffix = prose("ending", 60)
    docs = [
        (1, f"{prose(1, 170_000)} {suffix}"),
        (2, f"{'ha ' * 100_000}{suffix}"),
        (3, "ha " * 60),
    ]
    assert_passages_removed(spark, docs, 50)
    assert_bytes_removed(spark, docs, 200)


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2**64 - 1])] * 4), min_size=1, max_size=200
    )
)
def test_multikey_quicksort_matches_builtin_sort(rows):
    assert [rows[i] for i in multikey_order(np.array(rows, np.uint64))] == sorted(rows)


def test_substring_report_matches_brute_force(spark, sample):
    expected = brute_force.repeated_passages(
        sample_rows(sample, "documents", "doc_id, text")
    )
    assert as_multiset(
        queries.substring_dedup(spark, sample.path).collect()
    ) == as_multiset(
        (
            doc_id,
            len(doc_words),
            len(removed),
            sha256(" ".join(without(doc_words, removed))),
        )
        for doc_id, doc_words, removed in expected
    )


def test_suffix_array_report_matches_brute_force(spark, sample):
    expected = brute_force.repeated_bytes(
        sample_rows(sample, "documents", "doc_id, text")
    )
    assert as_multiset(
        queries.suffix_array_dedup(spark, sample.path).collect()
    ) == as_multiset(
        (
            doc_id,
            len(data),
            len(removed),
            len(runs(removed)),
            sha256(bytes(without(data, removed))),
        )
        for doc_id, data, removed in expected
    )
