import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import queries
from shoplake.llm.classifier.lasso import fit_lasso, sigmoid
from shoplake.llm.classifier.rules import (
    COMPARISONS,
    Rule,
    RuleEnsemble,
    fit_classifier,
    fit_rules,
    score_documents,
)
from shoplake.llm.classifier.statistics import CHARACTER_CLASSES, text_statistics
from tests.llm.corpora import (
    make_edge_case_docs,
    as_multiset,
    frame,
    make_overlapping_docs,
    prose,
    sample_rows,
)
from tests.support import executed_plan

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    text = text or ""
    words = text.encode().split()
    lines = [line.strip() for line in text.encode().split(b"\n") if line.strip()]
    first_bytes = [char.encode()[0] for char in text]
    n_chars = max(len(text), 1)

    def per_word(count):
        return count / max(len(words), 1)

    def duplicate_ratio(items):
        return (len(items) - len(set(items))) / max(len(items), 1)

    return {
        **{
            f"{kind}_share": sum(map(class_bytes.count, first_bytes)) / n_chars
            for kind, class_bytes in CHARACTER_CLASSES.items()
        },
        "n_words": len(words),
        "chars_per_word": per_word(sum(len(word.decode()) for word in words)),
        "words_per_line": len(words) / max(len(lines), 1),
        "short_word_share": per_word(sum(len(word) <= 3 for word in words)),
        "long_word_share": per_word(sum(len(word) >= 20 for word in words)),
        "non_word_share": per_word(
            sum(word[0] < 0x80 and not word[:1].isalpha() for word in words)
        ),
        "distinct_word_share": per_word(len(set(words))),
        "top_word_share": per_word(max(Counter(words).values(), default=0)),
        "repeated_trigram_share": duplicate_ratio(
            list(zip(words, words[1:], words[2:]))
        ),
        "repeated_line_share": duplicate_ratio(lines),
    }


def reference_score(model, features):
    matched_rules = [
        rule
        for rule in model.rules
        if all(
            COMPARISONS[op](features[name], threshold)
            for name, op, threshold in rule.conditions
        )
    ]
    return 1 / (
        1 + math.exp(-model.intercept - sum(rule.weight for rule in matched_rules))
    ), list(map(str, matched_rules))


def make_labelled_docs(ids):
    """Generate labelled synthetic documents, corrupting every third one in one of two ways."""
    texts = {doc_id: prose(doc_id, 20 + doc_id % 90) for doc_id in ids}
    corruptions = {
        0: lambda text: text.replace(" ", "### "),
        3: lambda text: text[:12] * 30,
    }
    return [
        (doc_id, corruptions.get(doc_id % 6, str)(text), int(doc_id % 3 > 0))
        for doc_id, text in texts.items()
    ]


def test_statistics_match_brute_force(spark):
    rows = [
        *make_edge_case_docs(),
        *make_overlapping_docs(1, 40, 200, vocabulary=30),
        (99, "x" * 30 + " " + prose(1, 80_000, 50)),
    ]
    for text, actual in frame(spark, rows).select("text", text_statistics()).collect():
        assert actual.asDict() == pytest.approx(reference_statistics(text))


def test_lasso_satisfies_kkt_conditions_and_is_sparse():
    rng = np.random.default_rng(0)
    activations = rng.random((3000, 40)) < 0.3
    penalty = 0.01
    labels = (
        rng.random(3000) < sigmoid(activations[:, :3] @ [3.0, -2.0, 1.5] - 0.5)
    ).astype(float)
    intercept, weights = fit_lasso(activations, labels, np.full(40, penalty))
    residuals = (labels - sigmoid(intercept + activations @ weights)) / len(labels)
    negative_gradient = residuals @ activations
    assert (
        abs(residuals.sum()) < 1e-4 and np.abs(negative_gradient).max() < penalty + 1e-4
    )
    assert negative_gradient[weights != 0] == pytest.approx(
        penalty * np.sign(weights[weights != 0]), abs=1e-4
    )
    assert weights[:3].all() and np.count_nonzero(weights) <= 6


def test_fit_rules_recovers_conjunction_from_noisy_data():
    rng = np.random.default_rng(1)
    names = list("abcdef")
    features = rng.random((6000, 6))
    true_labels = (features[:, 0] > 0.5) & (features[:, 1] <= 0.4)
    labels = (true_labels ^ (rng.random(6000) < 0.05)).astype(float)
    model = fit_rules(
        features[:4000], labels[:4000], names, n_trees=30, max_depth=3, penalty=0.003
    )
    predicted = [
        reference_score(model, dict(zip(names, row)))[0] > 0.5
        for row in features[4000:]
    ]
    assert np.mean(predicted == true_labels[4000:]) > 0.98 and len(model.rules) < 25
    assert [condition[:2] for condition in model.rules[0].conditions] == [
        ("a", ">"),
        ("b", "<="),
    ]


def test_compiled_rules_match_brute_force_and_round_trip_through_json(spark):
    examples = frame(
        spark, make_labelled_docs(range(300)), "doc_id long, text string, quality int"
    )
    model = fit_classifier(examples, examples)
    assert RuleEnsemble.from_json(model.to_json()) == model
    held_out = make_labelled_docs(range(1000, 1100))
    scored = score_documents(
        frame(spark, [*make_edge_case_docs(), *(row[:2] for row in held_out)]), model
    )
    for row in scored.collect():
        score, reasons = reference_score(model, reference_statistics(row.text))
        assert (row.score, row.reasons, row.predicted) == (
            pytest.approx(score),
            reasons,
            score >= 0.5,
        )
    assert as_multiset(
        scored.filter("doc_id >= 1000").select("doc_id", "text", "predicted").collect()
    ) == as_multiset(held_out)
    plan = executed_plan(scored)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_hundreds_of_rules_compile(spark):
    model = RuleEnsemble(
        -1.0, tuple(Rule((("n_words", ">", float(n)),), 0.01) for n in range(400))
    )
    assert score_documents(
        frame(spark, [(1, "a " * 100)]), model
    ).first().score == pytest.approx(0.5)


def test_training_sample_is_bounded_and_ignores_order_duplicates_and_invalid_labels(
    spark,
):
    rows = make_labelled_docs(range(300))
    docs = [row[:2] for row in rows]
    labels = [(doc_id, quality) for doc_id, _, quality in rows]
    model = fit_classifier(
        frame(spark, docs), frame(spark, labels, LABELS_SCHEMA), max_rows=120
    )
    dirty_labels = [(None, 1), (4, None), (5, 7), *labels[::-1], *labels[:50]]
    assert (
        fit_classifier(
            frame(spark, docs[::-1] * 2),
            frame(spark, dirty_labels, LABELS_SCHEMA),
            max_rows=120,
        )
        == model
    )
    positive_labels = frame(spark, labels, LABELS_SCHEMA).withColumn(
        "quality", F.lit(1)
    )
    assert fit_classifier(
        frame(spark, docs), positive_labels, max_rows=120
    ) == RuleEnsemble(math.log(120.5 / 0.5))


def test_scores_default_to_one_half_without_labels(spark):
    docs = frame(spark, make_edge_case_docs())
    scored = score_documents(
        docs, fit_classifier(docs, frame(spark, [], LABELS_SCHEMA))
    )
    assert [row.score for row in scored.collect()] == [0.5] * len(make_edge_case_docs())


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, sample, tmp_path
):
    scores = queries.quality_scores(spark, sample.path).collect()
    assert sorted(row[:1] for row in scores) == sorted(
        sample_rows(sample, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    labels = dict(sample_rows(sample, "labels", "doc_id, quality"))
    held_out = [row for row in scores if row.held_out]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )

    flipped_quality = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    overrides = {
        "labels": {"quality": flipped_quality},
        "documents": {"lang": F.lit("x"), "source": F.lit("y")},
    }
    for table, columns in overrides.items():
        modified = spark.read.parquet(f"{sample.path}/{table}.parquet").withColumns(
            columns
        )
        modified.write.parquet(f"{tmp_path}/{table}.parquet")
    assert as_multiset(
        queries.quality_scores(spark, str(tmp_path)).collect()
    ) == as_multiset(scores)


def test_saved_classifier_scores_new_corpus(spark, sample, tmp_path):
    model_file = str(tmp_path / "model.json")
    rules = {
        row.rule
        for row in queries.train_quality_classifier(
            spark, sample.path, model_file
        ).collect()
    }
    frame(spark, [row[:2] for row in make_labelled_docs([60, 63])]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for row in queries.classify_documents(spark, str(tmp_path), model_file).collect():
        assert not row.predicted and set(row.reasons) < rules
