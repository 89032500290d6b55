"""Test that the Bloom filter lets unaffected documents bypass an operator's joins without changing the result."""

import pytest
from pyspark.sql import functions as F

from shoplake.llm import corpus
from shoplake.llm.corpus import (
    select_with_key,
    materialize,
    split_by_bloom_filter,
    join_annotations,
)
from tests.llm.corpora import make_edge_case_docs, as_multiset, frame


def test_bloom_filter_matches_all_annotated_rows_with_few_false_positives(
    spark, no_broadcast
):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    candidate_df, unmatched_df = split_by_bloom_filter(
        docs, materialize(select_with_key(docs.filter("doc_id < 6000")))
    )
    assert (
        candidate_df.filter("doc_id < 6000").count() == 6000
        and candidate_df.count() < 6100
    )
    assert as_multiset(candidate_df.union(unmatched_df).collect()) == as_multiset(
        docs.collect()
    )


def test_skips_bloom_filter_when_too_large_to_broadcast(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_SIEVE_BLOCKS", 0)
    docs = frame(spark, make_edge_case_docs())
    candidate_df, unmatched_df = split_by_bloom_filter(
        docs, materialize(select_with_key(docs.filter("doc_id = 4")))
    )
    assert candidate_df is docs and unmatched_df.isEmpty()


@pytest.mark.parametrize("max_blocks", [0, corpus.MAX_SIEVE_BLOCKS])
@pytest.mark.parametrize(
    "noted", ["false", "doc_id IS NULL OR doc_id IN (1, 6)", "true"]
)
def test_sparse_annotation_join_matches_plain_join(
    spark, no_broadcast, monkeypatch, noted, max_blocks
):
    monkeypatch.setattr(corpus, "MAX_SIEVE_BLOCKS", max_blocks)
    docs = frame(spark, make_edge_case_docs())
    annotations = materialize(
        select_with_key(
            docs.filter(noted), n_chars=F.length("text"), seen=F.lit(True)
        ).distinct()
    )
    plain_df, sparse_df = (
        join_annotations(docs, annotations, lambda x: x, sparse)
        for sparse in (False, True)
    )
    assert sparse_df.dtypes == plain_df.dtypes and as_multiset(
        sparse_df.collect()
    ) == as_multiset(plain_df.collect())
