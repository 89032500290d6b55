"""Test invariants shared by all document operators: empty input, column pass-through and executor loss."""

import pytest
from pyspark.sql import functions as F

from shoplake.llm.classifier.rules import fit_classifier, score_documents
from shoplake.llm.decontamination import decontaminate, mark_contamination
from shoplake.llm.infilling import fill_in_middle
from shoplake.llm.lines import remove_repeated_lines
from shoplake.llm.packing import pack_documents
from shoplake.llm.quality import assess_quality
from shoplake.llm.simhash import drop_near_duplicates, mark_near_duplicates
from shoplake.llm.substrings import remove_repeated_passages
from shoplake.llm.suffixes import remove_repeated_bytes
from tests.llm.corpora import (
    INTERNAL_COLUMN_NAMES,
    make_edge_case_docs,
    as_multiset,
    frame,
)

RESULT_COLUMN_NAMES = [
    "n_words",
    "n_removed",
    "kept",
    "fingerprint",
    "blocks",
    "contaminated",
    "n_tokens",
    "form",
    "score",
]


def benchmark(docs):
    return frame(
        docs.sparkSession, [(1, "word", 0)], "item_id long, text string, words int"
    )


def pack(docs):
    return pack_documents(docs, F.length("text"), F.lit(None), F.col("text"))


def classify(docs):
    labels = docs.withColumn("quality", F.col("doc_id") % 2)
    return score_documents(docs, fit_classifier(docs, labels))


OPERATORS = {
    "quality": assess_quality,
    "lines": remove_repeated_lines,
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "mark near copies": mark_near_duplicates,
    "drop near copies": drop_near_duplicates,
    "mark contamination": lambda docs: mark_contamination(docs, benchmark(docs)),
    "decontaminate": lambda docs: decontaminate(docs, benchmark(docs), remove="spans"),
    "pack": pack,
    "fill in the middle": fill_in_middle,
    "classify": classify,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](frame(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_is_deterministic_after_shuffle_file_loss(
    spark, no_broadcast, name
):
    docs = frame(spark, make_edge_case_docs()).withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES, F.lit("mine"))
    )
    result = OPERATORS[name](docs)
    rows = result.collect()
    assert rows and len({column.lower() for column in result.columns}) == len(
        result.columns
    )
    assert name == "pack" or all(
        row[column] == "mine" for row in rows for column in INTERNAL_COLUMN_NAMES
    )
    # Unregister the executor's shuffle outputs, as Spark does when an executor is lost.
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark.conf.get("spark.executor.id")
    )
    assert as_multiset(result.collect()) == as_multiset(rows)
