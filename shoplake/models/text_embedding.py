"""Embed short texts using random indexing (Sahlgren, 2005), which requires no training.

Each trigram maps to a fixed vector derived from the bits of its hash. A word vector is the sum of its
trigram vectors, so misspellings stay close, and a text vector is a weighted sum of its word vectors.
Embeddings do not depend on the rest of the corpus, so products can be embedded incrementally and
search queries share the same vector space.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import trigrams, words
from shoplake.schemas import VECTOR_SIZE
from shoplake.sources.output import OutputFolder

MODEL_NAME = "text_model"


@dataclass(frozen=True)
class TextModel:
    """Embedding parameters, saved with a collection so that search queries are embedded the same way.

    ``body_weight`` is the weight of the entire description, relative to 1 for the first word of the title.
    """

    body_weight: float = 0.35

    def save(self, output: OutputFolder, table: str, vectors: DataFrame) -> DataFrame:
        """Commit the model together with the ``vectors`` it produced."""
        return output.publish(table, vectors, **{MODEL_NAME: asdict(self)})

    @classmethod
    def load(cls, output: OutputFolder) -> "TextModel":
        return cls(**output.notes[MODEL_NAME])


def embed_texts(
    df: DataFrame,
    key_col: str,
    title_col: str,
    body_col: str | None = None,
    model: TextModel = TextModel(),
) -> DataFrame:
    """Return ``key_col`` and an L2-normalized ``embedding`` for each row.

    Title word weights decay with position, since the product type comes first, followed by brand and
    model. Without ``body_col``, the text is treated as a search query: word order is arbitrary, so all
    words have equal weight. Rows with no words fall back to embedding the raw title.
    """
    terms = F.transform(
        words(title_col),
        lambda word, pos: _weighted_term(
            word, 1 / (pos + 1) if body_col else F.lit(1.0)
        ),
    )
    if body_col:
        df = df.withColumn(
            "__body", F.array_distinct(words(F.coalesce(body_col, F.lit(""))))
        )
        weight = model.body_weight / F.sqrt(F.size("__body"))
        terms = F.concat(
            F.coalesce(terms, F.array()),
            F.transform("__body", lambda word: _weighted_term(word, weight)),
        )

    ngrams = df.select(key_col, title_col, F.inline_outer(terms)).fillna(1.0, "weight")
    ngrams = ngrams.withColumn(
        "grams", F.coalesce(trigrams("word"), F.array(title_col))
    )
    weighted = ngrams.select(
        key_col,
        (F.col("weight") / F.sqrt(F.size("grams"))).alias("weight"),
        F.explode_outer("grams"),
    )
    sums_sql = ", ".join(
        f"sum(weight * (getbit(bits, {dim}) - 0.5D))" for dim in range(VECTOR_SIZE)
    )
    vectors = (
        weighted.withColumn("bits", F.xxhash64("col"))
        .groupBy(key_col)
        .agg(F.expr(f"array({sums_sql})").alias("sums"))
    )

    norm = F.sqrt(F.aggregate("sums", F.lit(0.0), lambda acc, x: acc + x * x))
    normalized = F.zip_with("sums", F.array_repeat(norm, VECTOR_SIZE), F.try_divide)
    return vectors.select(key_col, normalized.cast("array<float>").alias("embedding"))


def _weighted_term(word: Column, weight: Column) -> Column:
    return F.struct(word.alias("word"), weight.alias("weight"))
