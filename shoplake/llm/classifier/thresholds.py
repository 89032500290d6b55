"""Evaluate quality score thresholds by documents retained, and by precision and recall against known labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_threshold_curve(
    scored: DataFrame, labels: DataFrame, n_steps: int = 20
) -> DataFrame:
    """Return the retained document count, precision and recall for each ``threshold`` from 0 to 1 in ``n_steps``.

    ``scored`` has ``doc_id`` and ``score``. ``labels``, ideally a held-out set, has ``doc_id`` and ``quality``. All
    documents count towards ``n_kept``, including duplicates, but a null score never passes. Documents with a null id,
    a null label or conflicting labels are treated as unlabelled. Ratios with a zero denominator are null. Other
    columns are ignored, and an empty corpus gives an empty result.
    """
    thresholds = F.array(*(F.lit(step / n_steps) for step in range(n_steps + 1)))
    truth = labels.groupBy("doc_id").agg(
        F.when(F.min("quality") == F.max("quality"), F.min("quality")).alias("label")
    )
    # Pre-aggregate documents by the highest threshold they meet, before joining and exploding the thresholds.
    max_threshold = F.array_max(
        F.filter(thresholds, lambda threshold: threshold <= F.col("score"))
    ).alias("reached")
    counts = (
        scored.groupBy("doc_id", max_threshold).count().join(truth, "doc_id", "left")
    )
    bins = counts.groupBy("reached", "label").agg(F.sum("count").alias("n"))

    is_kept = F.col("reached") >= F.col("threshold")
    label = F.col("label")
    n_kept, n_kept_labelled, n_true_positives, n_positives = (
        F.sum(F.when(condition, F.col("n")).otherwise(0))
        for condition in (
            is_kept,
            is_kept & label.isNotNull(),
            is_kept & (label == 1),
            label == 1,
        )
    )
    by_threshold = bins.withColumn("threshold", F.explode(thresholds)).groupBy(
        "threshold"
    )
    precision = F.try_divide(n_true_positives, n_kept_labelled)
    recall = F.try_divide(n_true_positives, n_positives)
    return by_threshold.agg(
        n_kept.alias("n_kept"), precision.alias("precision"), recall.alias("recall")
    )
