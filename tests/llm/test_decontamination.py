import pytest
from pyspark.sql import functions as F

from shoplake.llm import queries
from shoplake.llm.decontamination import (
    decontaminate,
    find_candidates,
    mark_contamination,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_docs,
    as_multiset,
    frame,
    make_overlapping_docs,
    prose,
    sample_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def marks(spark, docs, items, **options):
    rows = mark_contamination(
        frame(spark, docs), frame(spark, items, ITEMS_SCHEMA), **options
    ).collect()
    return as_multiset(
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            len(r.item_ids),
            brute_force.sha256(",".join(r.item_ids)),
            r.contaminated,
        )
        for r in rows
    )


@pytest.mark.parametrize("max_broadcast_hashes", [1 << 20, 16])
def test_mark_contamination_matches_brute_force(
    spark, no_broadcast, max_broadcast_hashes
):
    docs = make_overlapping_docs(1, 120, 40) + make_edge_case_docs()
    items = [
        *docs[:12],
        (9, "WORD!"),
        (10, "word"),
        (None, "École"),
        (11, None),
        (12, "?!"),
        (9, "one-line"),
    ]
    actual = marks(spark, docs, items, max_broadcast_hashes=max_broadcast_hashes)
    assert actual == as_multiset(brute_force.contamination(docs, items))


@pytest.mark.parametrize("n_slices", [1, 10])
def test_candidates_have_no_false_positives_for_any_slice_count(spark, n_slices):
    bigram = F.concat(F.lit("w"), "id", F.lit(" w"), F.col("id") + 1)
    ngrams = spark.range(0, 2000, 2).select(
        bigram.alias("ngram"), F.lit(2).alias("length")
    )
    docs = frame(spark, [(1, " ".join(f"w{n}" for n in range(1900, 20_000)))])
    slices = find_candidates(docs, ngrams, max_hashes=1000 // n_slices)
    assert (
        len(slices) == n_slices
        and sum(candidates.count() for candidates in slices) == 50
    )


def test_handles_prompt_shared_by_many_items(spark, no_broadcast):
    prompt = prose("prompt", 25)
    items = [(n, f"{prompt} {prose(n, 12)}") for n in range(1500)]
    docs = [(n, f"{prose(-n, 5)} {prompt}") for n in range(1, 60)] + [
        (60, items[7][1]),
        (61, prose(8, 12)),
    ]
    assert marks(spark, docs, items) == as_multiset(
        brute_force.contamination(docs, items)
    )


def test_detects_contamination_at_end_of_long_text(spark):
    items = [(1, prose("item", 12))]
    docs = [
        (1, f"{prose(1, 400_000)} {items[0][1]}"),
        (2, " ".join(items[0][1].split()[:9])),
    ]
    assert marks(spark, docs, items) == as_multiset(
        brute_force.contamination(docs, items)
    )


def test_word_boundaries_match_brute_force_for_latin_characters(spark):
    docs = [
        (code, f"{chr(code)}Red{chr(code)}green{chr(code)}") for code in range(0x180)
    ]
    assert marks(spark, docs, [(1, "red green")]) == as_multiset(
        brute_force.contamination(docs, [(1, "red green")])
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert marks(spark, make_edge_case_docs(), []) == as_multiset(
        brute_force.contamination(make_edge_case_docs(), [])
    )


def test_decontaminate_removes_documents_or_spans(spark):
    texts = [
        "» Say: Red, green; BLUE!\nThen stop.",
        "red green",
        None,
        "- red green blue",
    ]
    docs = frame(spark, list(enumerate(texts, 1)))
    items = frame(spark, [(1, "red green blue")], ITEMS_SCHEMA)
    assert dict(decontaminate(docs, items).collect()) == {2: "red green", 3: None}
    cleaned_df = decontaminate(docs, items, remove="spans")
    assert dict(cleaned_df.collect()) == {
        1: "» Say: Then stop.",
        2: "red green",
        3: None,
        4: "- ",
    }


def test_report_matches_brute_force(spark, sample):
    docs = sample_rows(sample, "documents", "doc_id, text")
    items = sample_rows(sample, "benchmark", "item_id, text")
    actual = queries.benchmark_contamination(spark, sample.path).collect()
    assert any(row.contaminated for row in actual)
    assert as_multiset(actual) == as_multiset(brute_force.contamination(docs, items))
