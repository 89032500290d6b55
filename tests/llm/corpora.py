"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

DOCS_SCHEMA = "doc_id long, text string"

# Names of the intermediate columns that the operators use internally.
INTERNAL_COLUMN_NAMES = "doc VERSION note result others stays matches words start key a.b draws cuts statistics label".split()
INTERNAL_COLUMN_NAMES += ["block", "BITS"]


def prose(seed, n_words, vocabulary=5000):
    """Generate random words with single- and multi-byte characters. The vocabulary size controls repetition."""
    rng = random.Random(seed)
    return " ".join(
        f"{'wéñ語𝔘'[(k := rng.randrange(vocabulary)) % 5]}{k}" for _ in range(n_words)
    )


def make_overlapping_docs(seed, n_docs, n_words, vocabulary=5000):
    """Build documents from overlapping slices of a few passages, with varied whitespace."""
    rng = random.Random(seed)
    passages = [prose(rng.random(), n_words, vocabulary).split() for _ in range(4)]
    docs = []
    for doc_id in rng.sample(range(-5, 10 * n_docs), n_docs):
        doc_words = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(n_words)
            doc_words += rng.choice(passages)[start : start + rng.randrange(n_words)]
            doc_words += prose(rng.random(), rng.randrange(4), vocabulary).split()
        passages.append(doc_words)
        docs.append(
            (
                doc_id,
                "".join(
                    word + rng.choices([" ", "\n", " \t"], [60, 1, 1])[0]
                    for word in doc_words
                ),
            )
        )
    return docs


def make_edge_case_docs():
    """Build documents with null, empty and periodic texts, duplicate rows, and duplicate or null ids."""
    text_a = prose("one", 120)
    text_b = prose("other", 120)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\x0b\x0c"),
        (4, "Word"),
        (5, "no break and\x00zero \x1f ÉCOLE École"),
        (6, text_a),
        (6, text_a),
        (6, text_b),
        (7, f"  {text_a}\n"),
        (None, text_b),
        (None, prose("unnamed", 120)),
        (None, None),
        (8, "a" * 3000),
        (9, "la " * 2000),
        (10, "la " * 70 + "\x00" * 700),
        (11, "# one * line $ % & | < >\n" * 40),
    ]


def frame(spark, rows, schema=DOCS_SCHEMA):
    return spark.createDataFrame(rows, schema)


def sample_rows(sample, table, columns):
    return sample.sql(
        f"SELECT {columns} FROM '{sample.path}/{table}.parquet'"
    ).fetchall()


def as_multiset(rows):
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(repr(tuple(row)) for row in rows)
