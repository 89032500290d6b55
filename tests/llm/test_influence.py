import numpy as np

from shoplake.llm import queries
from shoplake.llm.classifier.influence import compute_rule_influence
from shoplake.llm.classifier.lasso import sigmoid
from shoplake.llm.classifier.rules import COMPARISONS, Rule, RuleEnsemble
from tests.llm.corpora import make_edge_case_docs, frame, make_overlapping_docs, prose
from tests.llm.test_classifier import reference_statistics
from tests.support import assert_same_rows

MODEL = RuleEnsemble(
    -1.0,
    (
        Rule((("n_words", ">", 50.0),), 3.0),
        Rule((("n_words", ">", 1.0), ("distinct_word_share", "<=", 0.5)), -2.0),
        Rule((("n_words", "<=", -1.0),), 0.5),
    ),
)


def test_rule_influence_matches_leave_one_out_scoring(spark, tmp_path):
    rows = [
        *make_edge_case_docs(),
        *make_overlapping_docs(2, 20, 100),
        (99, prose("long", 50_000)),
    ]
    doc_stats = [reference_statistics(text) for _, text in rows]
    activations = np.array(
        [
            [
                all(
                    COMPARISONS[op](stats[name], threshold)
                    for name, op, threshold in rule.conditions
                )
                for stats in doc_stats
            ]
            for rule in MODEL.rules
        ]
    )
    contributions = activations * np.array([[rule.weight] for rule in MODEL.rules])
    margins = MODEL.intercept + contributions.sum(axis=0)
    flipped = (sigmoid(margins) >= 0.7) != (sigmoid(margins - contributions) >= 0.7)
    expected = zip(
        activations.sum(axis=1).tolist(),
        flipped.sum(axis=1).tolist(),
        contributions.std(axis=1).tolist(),
    )
    assert flipped[:2].any(axis=1).all()

    name_collision_df = frame(spark, rows).selectExpr(
        "*", "1 AS statistics", "2 AS count", "3 AS weight"
    )
    name_collision_df.write.parquet(f"{tmp_path}/documents.parquet")
    (model_file := tmp_path / "model.json").write_text(MODEL.to_json())
    influence = queries.explain_quality_classifier(
        spark, str(tmp_path), model_file
    ).collect()
    assert_same_rows(
        influence,
        [
            (str(rule), rule.weight, *metrics)
            for rule, metrics in zip(MODEL.rules, expected)
        ],
    )
    assert influence == sorted(influence, key=lambda row: -row.importance)


def test_returns_no_rows_without_documents_or_rules(spark):
    assert compute_rule_influence(frame(spark, []), MODEL).collect() == []
    assert (
        compute_rule_influence(
            frame(spark, make_edge_case_docs()), RuleEnsemble(0.0)
        ).collect()
        == []
    )
