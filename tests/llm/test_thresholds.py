from shoplake.llm import queries
from shoplake.llm.classifier.thresholds import compute_threshold_curve
from tests.llm.corpora import frame

SCORED = "doc_id long, score double, label string"
LABELS = "doc_id long, quality int, n string"


def test_curve_counts_all_documents_and_evaluates_only_unambiguous_labels(spark):
    scores = [
        (1, 0.5),
        (1, 0.5),
        (2, 0.49),
        (3, 0.9),
        (4, 0.9),
        (5, None),
        (None, 0.7),
        (6, 0.0),
    ]
    labels = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, 1),
        (None, 0),
        (6, None),
        (9, 1),
    ]
    scored = frame(spark, [(*row, "x") for row in scores], SCORED)
    curve = compute_threshold_curve(
        scored, frame(spark, [(*row, "x") for row in labels], LABELS), 2
    )
    assert sorted(curve.collect()) == [
        (0.0, 7, 3 / 4, 3 / 4),
        (0.5, 5, 2 / 3, 2 / 4),
        (1.0, 0, None, 0.0),
    ]


def test_handles_empty_tables(spark):
    scored = frame(spark, [(1, 1.0, None)], SCORED)
    empty_labels = frame(spark, [], LABELS)
    assert sorted(compute_threshold_curve(scored, empty_labels, 1).collect()) == [
        (0.0, 1, None, None),
        (1.0, 1, None, None),
    ]
    assert (
        compute_threshold_curve(frame(spark, [], SCORED), empty_labels).collect() == []
    )


def test_default_threshold_matches_predictions_with_high_held_out_precision_and_recall(
    spark, sample
):
    curve = {
        row.threshold: row
        for row in queries.quality_thresholds(spark, sample.path).collect()
    }
    predicted = [
        row.predicted for row in queries.quality_scores(spark, sample.path).collect()
    ]
    assert (curve[0.0].n_kept, curve[0.7].n_kept) == (len(predicted), sum(predicted))
    assert min(curve[0.7].precision, curve[0.7].recall) > 0.9
