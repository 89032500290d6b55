"""Measure the influence of each ensemble rule on a corpus, whose distribution may differ from the training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.constants import typed_literal
from shoplake.llm.classifier.rules import RuleEnsemble
from shoplake.llm.classifier.statistics import text_statistics


def compute_rule_influence(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Count, per ``rule``, the documents it matches and those whose prediction would flip without it.

    ``importance`` is the standard deviation of the rule's log-odds term (Friedman and Popescu, 2008). Documents are
    pre-aggregated by the set of rules they fire before the shuffle. Every row counts, including duplicates, and is
    evaluated on its full ``text``. Null text is treated as empty, and other columns are ignored. The result is empty
    if there are no documents or no rules.
    """
    statistics = F.col("statistics")
    fired = (
        F.array(*(rule.holds(statistics) for rule in model.rules))
        .cast("array<boolean>")
        .alias("fired")
    )
    stats_df = docs.select(text_statistics().alias("statistics"))
    pattern_counts = stats_df.groupBy(
        fired, model.margin(statistics).alias("margin")
    ).count()

    rules = [{"rule": str(rule), "weight": rule.weight} for rule in model.rules]
    rule = typed_literal(rules, "array<struct<rule string, weight double>>")[
        F.col("number")
    ]
    terms = pattern_counts.select(
        "margin", "count", F.posexplode("fired").alias("number", "holds")
    )
    terms = terms.withColumns({"rule": rule["rule"], "weight": rule["weight"]})
    margins = F.col("margin"), F.col("margin") - F.col("weight")
    pred_with_rule, pred_without_rule = (
        1 / (1 + F.exp(-margin)) >= threshold for margin in margins
    )
    n_fired, n_decided = (
        F.sum(F.when(condition, F.col("count")).otherwise(0))
        for condition in (
            F.col("holds"),
            F.col("holds") & (pred_with_rule != pred_without_rule),
        )
    )
    support = n_fired / F.sum("count")
    importance = (F.abs("weight") * F.sqrt(support * (1 - support))).alias("importance")
    by_rule = terms.groupBy("number", "rule", "weight")
    return by_rule.agg(
        n_fired.alias("n_fired"), n_decided.alias("n_decided"), importance
    ).drop("number")
