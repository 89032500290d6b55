"""Classify products by name and description using a decision list (Yarowsky, 1994).

Each training term yields a rule: its most frequent category and a confidence score. A product is
assigned the category of its strongest matching rule. Rules are stored in a DataFrame and applied
with a join, so there is no vocabulary size limit or minimum term frequency.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import words
from shoplake.operators.joins import lookup
from shoplake.runtime import scratch_table
from shoplake.sources.output import OutputFolder

MODEL_NAME = "category_model"

# The first word of a name is usually the product type, while later words are a brand or model.
FIRST_WORD_WEIGHT = 4
FIRST_WORD_MARKER = "^"
# Added to every product, so its rule is a majority-class fallback. All other rules take precedence.
BIAS_TERM = ""
# Pseudocount added to the denominator of a rule's strength to down-weight rare terms.
SMOOTHING = 2


@dataclass(frozen=True)
class CategoryModel:
    """Decision list classifier. ``rules`` holds a ``category`` and ``strength`` for each ``term``."""

    rules: DataFrame

    @classmethod
    def train(cls, train_df: DataFrame) -> "CategoryModel":
        """Train on rows with ``name``, ``description`` and a valid ``category``."""
        counts = (
            train_df.select(_explode_terms(), "category")
            .groupBy("term", "category")
            .count()
        )
        term = F.col("term")
        weight = (
            F.when(term == BIAS_TERM, 0)
            .when(term.startswith(FIRST_WORD_MARKER), FIRST_WORD_WEIGHT)
            .otherwise(1)
        )
        strength = weight * F.max("count") / (F.sum("count") + SMOOTHING)
        rules = counts.groupBy("term").agg(
            _most_frequent_category().alias("category"), strength.alias("strength")
        )
        return cls(scratch_table(rules))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_category``, which is null if the training set was empty. Requires a unique ``id``."""
        matched_rules = lookup(
            df.select("id", _explode_terms()), self.rules, "term", spread_by=["id"]
        )
        prediction = F.min(F.struct(-F.col("strength"), "category"))["category"].alias(
            "predicted_category"
        )
        return df.join(
            matched_rules.groupBy("id").agg(prediction), "id", "left"
        ).select(*df.columns, "predicted_category")

    def save(self, output: OutputFolder) -> None:
        output.publish(MODEL_NAME, self.rules)

    @classmethod
    def load(cls, output: OutputFolder) -> "CategoryModel":
        return cls(output.read(MODEL_NAME))


def first_word_baseline(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``baseline_category``: the most frequent training category for the name's first word, or overall if unseen."""
    first_word = _first_word()
    top_category = _most_frequent_category().alias("baseline_category")
    per_word = (
        train_df.groupBy(first_word.alias("first_word"), "category")
        .count()
        .groupBy("first_word")
        .agg(top_category)
    )
    fallback = train_df.groupBy("category").count().agg(top_category).scalar()
    predictions = lookup(
        df.withColumn("first_word", first_word), per_word, "first_word", "left"
    )
    return predictions.select(
        *df.columns,
        F.coalesce("baseline_category", fallback).alias("baseline_category")
    )


def _most_frequent_category() -> Column:
    return F.min(F.struct(-F.col("count"), "category"))["category"]


def _first_word() -> Column:
    return F.lower(F.substring_index("name", " ", 1))


def _explode_terms() -> Column:
    """Explode a product into one row per distinct term."""
    special_terms = F.array(
        F.lit(BIAS_TERM), F.concat_ws("", F.lit(FIRST_WORD_MARKER), _first_word())
    )
    return F.explode(
        F.concat(
            special_terms,
            F.array_distinct(words(F.concat_ws(" ", "name", "description"))),
        )
    ).alias("term")
