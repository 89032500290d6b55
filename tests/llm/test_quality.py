from shoplake.llm import queries
from shoplake.llm.quality import QualityRules, assess_quality
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_docs,
    frame,
    make_overlapping_docs,
    prose,
    sample_rows,
)


def test_quality_metrics_match_brute_force(spark):
    long_text = prose(1, 200_000, vocabulary=20)
    docs = [
        *make_overlapping_docs(1, 100, 80, vocabulary=4),
        *make_edge_case_docs(),
        (12, long_text),
        (13, "a\n\n \n \na\na \na"),
    ]
    rows = assess_quality(frame(spark, docs)).collect()
    assert len(rows) == len(docs)
    for row in rows:
        expected = brute_force.repetition_stats(row.text)
        assert {name: row[name] for name in expected} == expected


def test_each_rule_reports_its_rejection_reason(spark):
    clean_text, phrase = prose(1, 200), prose(2, 5)
    docs = {
        1: clean_text,
        2: prose(1, 49),
        3: None,
        4: clean_text + f"\n{'x' * 200}" * 3,
        5: clean_text + "".join(f" {phrase} filler{i}" for i in range(15)),
        6: " ".join(f"to and fro filler{i}" for i in range(30)),
        7: prose(1, 50),
        8: f"{prose(3, 12)}\n{prose(1, 50)}\n{prose(3, 12)}",
        9: clean_text.replace(" ", " | "),
    }
    rows = assess_quality(frame(spark, list(docs.items()))).collect()
    assert {row.doc_id: (row.reasons, row.base_failed, row.kept) for row in rows} == {
        1: ([], False, True),
        2: (["too_short"], True, False),
        3: (["too_short"], True, False),
        4: (["repeated_lines"], False, False),
        5: (["repeated_5grams"], False, False),
        6: (["repeated_words"], True, False),
        7: ([], False, True),
        8: ([], False, True),
        9: (["symbols"], False, False),
    }


def test_keeps_text_exactly_at_threshold(spark):
    docs = frame(spark, [(1, "a b c 1 2 3 a b c 4 5 6"), (2, "a b c 1 2 3 a b c 4 5")])
    result = assess_quality(
        docs, QualityRules(min_words=1, max_ngram_shares={})
    ).select("doc_id", "kept")
    assert dict(result.collect()) == {1: True, 2: False}


def test_report_matches_brute_force_and_keeps_high_quality_documents(spark, sample):
    texts = dict(sample_rows(sample, "documents", "doc_id, text"))
    rows = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample.path).collect()
    }
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        expected = brute_force.repetition_stats(texts[doc_id], lengths=[])
        assert list(row[1:6]) == list(expected.values())[:5]
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
    labels = sample_rows(sample, "labels", "doc_id, quality")
    low_quality, high_quality = (
        [rows[doc_id] for doc_id, quality in labels if quality == label]
        for label in (0, 1)
    )
    assert sum(row.kept for row in high_quality) >= 0.99 * sum(
        not row.base_failed for row in high_quality
    )
    assert sum(row.kept for row in low_quality) <= 0.25 * len(low_quality)
