"""Benchmark decontamination using only built-in Spark functions.

Benchmark n-gram hashes are broadcast in batches of bounded size. Each sliding window of the corpus is joined to
them map-side, and only the matching windows are then verified against the n-gram text.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.corpus import (
    DOC_KEY,
    apply_preserving_columns,
    select_with_key,
    materialize,
    join_annotations,
)
from shoplake.operators.joins import lookup
from shoplake.runtime import release_checkpoints

# All non-alphanumeric ASCII characters, listed individually. Java's regex engine uses a lookup table for single
# characters but tests ranges sequentially, which takes three times as long.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"

# This many hashes take about 200 MB in Spark's broadcast hash table.
MAX_BROADCAST_HASHES = 2_000_000


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = 10,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Annotate each row of ``docs`` with its n-gram overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's n-grams are
    its sequences of ``n`` consecutive words; a shorter item is a single n-gram. Adds or replaces these columns:

    - ``n_words``: the number of words in the document.
    - ``hit_words``: the zero-based positions of the words covered by a matching n-gram.
    - ``n_hit``: the number of those positions.
    - ``item_ids``: the distinct ids of the matching items, as sorted strings. A null id becomes the empty string.
    - ``contaminated``: whether any n-gram matches.

    Null text in either input has no words, and an empty benchmark matches nothing. Rows with a null or duplicate id
    are each evaluated on their own text, and text is never truncated. The corpus is scanned once per
    ``max_broadcast_hashes`` benchmark n-grams; this setting limits the broadcast size and does not affect results.
    """
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    ngrams = _extract_ngrams(benchmark, n).groupBy("ngram", "length").agg(item_ids)
    ngrams = materialize(
        ngrams.withColumn("item_set", F.unhex(F.sha1(F.to_json("item_ids"))))
    )
    # Thousands of items may share a prompt, so matches carry a hash of the id set and ids are joined once per document.
    candidates = find_candidates(docs, ngrams, max_broadcast_hashes)
    by_item_set = _verify_candidates(
        candidates, ngrams.select("ngram", "item_set")
    ).groupBy(*DOC_KEY, "item_set")
    item_sets = materialize(
        ngrams.select("item_set", "item_ids").dropDuplicates(["item_set"])
    )
    hits_with_ids = lookup(
        by_item_set.agg(_collect_array_union("hit_words")),
        item_sets,
        "item_set",
        spread_by=DOC_KEY,
    )
    hits = materialize(
        hits_with_ids.groupBy(*DOC_KEY).agg(
            _collect_array_union("hit_words"), _collect_array_union("item_ids")
        )
    )
    release_checkpoints(ngrams, item_sets, *candidates)
    return _add_contamination_columns(docs, hits)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = 10,
    remove: str = "documents",
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Remove the contamination that ``mark_contamination`` detects, preserving the columns of ``docs``.

    Set ``remove`` to "documents" to drop contaminated rows, or to "spans" to delete the matched
    words and their trailing separators. Clean rows are unchanged, including those with null text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError('remove is "documents" or "spans"')
    ngrams = materialize(_extract_ngrams(benchmark, n).drop("item_id").distinct())
    candidates = find_candidates(docs, ngrams, max_broadcast_hashes)
    hits = materialize(
        _verify_candidates(candidates, ngrams.select("ngram"))
        .groupBy(*DOC_KEY)
        .agg(_collect_array_union("hit_words"))
    )
    release_checkpoints(ngrams, *candidates)
    if remove == "documents":
        return apply_preserving_columns(
            docs,
            lambda df: _add_contamination_columns(df, hits).filter("not contaminated"),
        )

    chunks = F.regexp_extract_all(
        _text_or_empty(), F.lit(f"{WORD_PATTERN}[{SEPARATORS}]*"), 0
    )
    clean_positions = F.array_except(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - 1), "hit_words"
    )
    # Bind the chunks to a lambda variable so the text is split once per row instead of once per word.
    clean_chunks = F.transform(
        F.array(chunks), lambda arr: F.transform(clean_positions, lambda i: arr[i])
    )[0]
    stripped_text = F.concat(
        F.regexp_extract(_text_or_empty(), f"^[{SEPARATORS}]*", 0),
        F.array_join(clean_chunks, ""),
    )
    clean_text = F.when(F.col("contaminated"), stripped_text).otherwise(F.col("text"))
    return apply_preserving_columns(
        docs,
        lambda df: _add_contamination_columns(df, hits).withColumn("text", clean_text),
    )


def find_candidates(
    docs: DataFrame, ngrams: DataFrame, max_hashes: int
) -> list[DataFrame]:
    """Find the windows (``start, length, ngram``) whose hash matches an n-gram.

    Returns one materialized DataFrame per batch of n-grams.
    """
    n_batches = max(1, math.ceil(ngrams.count() / max_hashes))
    batch_id = F.pmod(F.xxhash64("ngram"), F.lit(n_batches))
    return [
        materialize(_scan_for_candidates(docs, ngrams.filter(batch_id == i)))
        for i in range(n_batches)
    ]


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SEPARATORS}]+"), "")


def _lowercase_words() -> Column:
    return _split_words(
        F.translate(_text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    )


def _collect_array_union(col_name: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(col_name)))).alias(
        col_name
    )


def _extract_ngrams(benchmark: DataFrame, n: int) -> DataFrame:
    """Explode benchmark items into rows of ``item_id``, ``ngram`` (space-joined words) and ``length`` (word count)."""
    if n < 1:
        raise ValueError("an n-gram has at least one word")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), _lowercase_words().alias("words")
    ).filter(F.size("words") > 0)
    windows = items.withColumn(
        "start",
        F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1)))),
    )
    words = F.slice("words", F.col("start"), n)
    return windows.select(
        "item_id",
        F.array_join(words, " ").alias("ngram"),
        F.size(words).alias("length"),
    )


def _scan_for_candidates(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Scan the corpus once, joining its windows to the broadcast hashes of ``ngrams``.

    If the n-grams vary in length, each position is first joined on the hash of a prefix as long as the
    shortest n-gram. This determines which window lengths need to be hashed in full.
    """
    min_length, max_length = ngrams.agg(F.min("length"), F.max("length")).first()
    words = F.col("words")
    start = F.col("start")
    length = F.col("length")
    prefix_hash, full_hash = (
        F.xxhash64(F.slice(words, start, n_words))
        for n_words in (min_length or 1, length)
    )

    ngram_words = ngrams.withColumns(
        {"words": F.split("ngram", " "), "start": F.lit(1)}
    )
    prefixes = ngram_words.select(prefix_hash.alias("opening"), length).distinct()
    windows = select_with_key(docs, words=_lowercase_words()).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size(words) + 1))
    )
    hits = windows.join(F.broadcast(prefixes), prefix_hash == F.col("opening"))
    if min_length != max_length:
        hits = hits.join(
            F.broadcast(ngram_words.select(full_hash.alias("whole"))),
            full_hash == F.col("whole"),
            "left_semi",
        )
    ngram = F.array_join(F.slice(words, start, length), " ")
    return hits.filter(start + length - 1 <= F.size(words)).select(
        *DOC_KEY, start, length, ngram.alias("ngram")
    )


def _verify_candidates(candidates: list[DataFrame], ngrams: DataFrame) -> DataFrame:
    """Keep the candidates that match an n-gram exactly, adding their zero-based word positions as ``hit_words``."""
    positions = F.sequence(F.col("start") - 1, F.col("start") + F.col("length") - 2)
    return lookup(reduce(DataFrame.union, candidates), ngrams, "ngram").withColumn(
        "hit_words", positions
    )


def _add_contamination_columns(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Add the array columns of ``hits`` (empty for clean rows), the word counts and the ``contaminated`` flag."""

    def build_annotation(hit: Column) -> Column:
        arrays = {
            name: F.coalesce(hit[name], F.array())
            for name in hits.columns
            if name not in DOC_KEY
        }
        n_hit = F.size(arrays["hit_words"]).cast("long")
        fields = {
            "hit_words": arrays["hit_words"],
            "n_hit": n_hit,
            **arrays,
            "contaminated": n_hit > 0,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return join_annotations(
        docs.withColumn("n_words", F.size(_split_words(_text_or_empty())).cast("long")),
        hits,
        build_annotation,
    )
