"""Word tokenization, trigrams and set similarity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{Nd}]+"

# Given words separated by two spaces, match a trigram centred on a word character, or a word's leading padded trigram.
TRIGRAM_PATTERN = r"(?=(.[^ ].|  [^ ]))."


def words(text: Column | str) -> Column:
    """Extract lowercased runs of Unicode letters and digits, without accent folding or Unicode normalisation."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def trigrams(text: Column | str) -> Column:
    """Return the sorted, distinct character trigrams, padding each word with two spaces before and one after."""
    padded = F.concat(F.lit("  "), F.array_join(words(text), "  "), F.lit(" "))
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(padded, F.lit(TRIGRAM_PATTERN), 1))
    )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays. Neither array may contain duplicates."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )
