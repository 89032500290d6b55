"""Fit a sparse rule ensemble to labelled documents, and score a corpus with it.

Trees propose conjunctions over the statistics of a text, and the lasso keeps and weighs a few. Those become one
column expression, so scoring ships no model and needs no shuffle.
"""

import json
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_, gt, le
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.classifier.lasso import fit_lasso, log_odds
from shoplake.llm.classifier.statistics import STATISTICS, text_statistics
from shoplake.llm.classifier.trees import Path, fit_tree_paths
from shoplake.llm.corpus import unique_column_name

COMPARISONS = {">": gt, "<=": le}
# Each further condition raises a rule's penalty by this share, so of two rules that do alike the simpler stays.
PENALTY_PER_CONDITION = 0.1


@dataclass(frozen=True)
class Rule:
    """Adds ``weight`` to the log-odds where all ``conditions`` hold: each a statistic, a comparison and a threshold."""

    conditions: tuple[tuple[str, str, float], ...]
    weight: float

    def holds(self, statistics: Column) -> Column:
        return reduce(
            and_,
            (
                COMPARISONS[sign](statistics[name], value)
                for name, sign, value in self.conditions
            ),
        )

    def __str__(self) -> str:
        return f"{self.weight:+.2f} if " + " and ".join(
            f"{name} {sign} {at:.4g}" for name, sign, at in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """The log-odds of label 1 are ``intercept`` plus the weights of the ``rules`` that hold, weightiest first."""

    intercept: float
    rules: tuple[Rule, ...] = ()

    def margin(self, statistics: Column) -> Column:
        """The log-odds."""
        terms = [
            F.when(rule.holds(statistics), rule.weight).otherwise(0.0)
            for rule in self.rules
        ]
        return _balanced_sum([F.lit(self.intercept), *terms])

    def probability(self, statistics: Column) -> Column:
        return 1 / (1 + F.exp(-self.margin(statistics)))

    def reasons(self, statistics: Column) -> Column:
        """The rules that hold, in words."""
        worded = [F.when(rule.holds(statistics), str(rule)) for rule in self.rules]
        return F.array_compact(F.array(*worded).cast("array<string>"))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Self:
        saved = json.loads(text)
        rules = (
            Rule(tuple(map(tuple, rule["conditions"])), rule["weight"])
            for rule in saved["rules"]
        )
        return cls(saved["intercept"], tuple(rules))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 20_000,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.0005,
) -> RuleEnsemble:
    """Learn from the ``text`` of ``docs`` alone to tell the 0 or 1 that ``labels`` has as ``label`` for a ``doc_id``.

    The model is fitted on at most ``max_rows`` labelled documents, chosen by a hash of their ids. Only those ids are
    broadcast, and only their statistics collected. Labels other than 0 and 1, null ids and ids without a document are
    ignored. Repeated rows count once, and an id with both labels once for each. A null text is empty. With one class
    or no labelled row at all, the model has no rules and gives every text the same score.
    """
    known = labels.select(
        "doc_id", F.col(label).try_cast("double").alias("label")
    ).dropna()
    chosen = (
        known.filter(F.col("label").isin(0, 1))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = examples.select(
        "doc_id", "label", text_statistics().alias("statistics")
    ).distinct()
    examples = examples.orderBy(F.xxhash64("doc_id"), "label", "statistics").limit(
        max_rows
    )
    table = examples.select("label", "statistics.*").toArrow()
    features = np.column_stack([table[name].to_numpy() for name in STATISTICS])
    return fit_rules(
        features, table["label"].to_numpy(), STATISTICS, n_trees, max_depth, penalty
    )


def fit_rules(
    features: np.ndarray,
    labels: np.ndarray,
    names: list[str],
    n_trees: int,
    max_depth: int,
    penalty: float,
) -> RuleEnsemble:
    """The ensemble for a matrix of ``features``, whose columns have these ``names``."""
    paths = (
        fit_tree_paths(features, labels, n_trees, max_depth)
        if 0 < labels.sum() < len(labels)
        else []
    )
    # Of the paths that pick the same rows, the shortest stands for all.
    candidates: dict[bytes, Path] = {}
    for path in paths:
        candidates.setdefault(
            np.all([condition.holds(features) for condition in path], axis=0).tobytes(),
            path,
        )
    if not candidates:
        return RuleEnsemble(log_odds(labels))
    fired = np.column_stack([np.frombuffer(rows, bool) for rows in candidates])
    penalties = np.array(
        [
            penalty * (1 + PENALTY_PER_CONDITION * (len(path) - 1))
            for path in candidates.values()
        ]
    )
    intercept, weights = fit_lasso(fired, labels, penalties)
    rules = [
        Rule(
            tuple(
                (names[feature], ">" if is_above else "<=", at)
                for feature, is_above, at in path
            ),
            weight,
        )
        for path, weight in zip(candidates.values(), weights.tolist())
        if weight
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def score_documents(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Every row with ``score``, the probability of label 1; ``predicted``, 1 from ``threshold`` up; and ``reasons``.

    Each row is scored on its whole ``text`` alone, however long, so equal texts tie. A null text scores as an empty
    one. Other columns pass through, those with these three names are replaced, and an empty table stays empty.
    """
    name = unique_column_name(docs, "statistics")
    measured = docs.withColumn(name, text_statistics())
    statistics = F.col(name)
    scored = measured.withColumns(
        {"score": model.probability(statistics), "reasons": model.reasons(statistics)}
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    ).drop(name)


def _balanced_sum(terms: list[Column]) -> Column:
    # A chain of hundreds of additions would overflow the analyser's stack.
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )
