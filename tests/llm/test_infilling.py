import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.llm import queries
from shoplake.llm.infilling import Sentinels, fill_in_middle, restore_original_text
from shoplake.llm.rank_index import fit_rank_index
from tests.llm.corpora import (
    make_edge_case_docs,
    as_multiset,
    frame,
    make_overlapping_docs,
    prose,
)
from tests.support import executed_plan

UNIT_PATTERNS = {
    "lines": r"[^\n]*\n|[^\n]+",
    "words": r"(?a)\S+\s*|\s+",
    "characters": r"(?s).",
}
EDGE_CASE_TEXTS = [
    "\n",
    "\n\n\n",
    "a\r\nb\r",
    "<P>",
    "a\n<M>\nb",
    "<\nP>\n<S\n>",
    "<P\n<\n<M",
    "𝔘\n語\né\n",
    "a b\x85c",
]


def expected_infill_row(doc_id, text, unit, seed=7, percent=100, spm_percent=50):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode())
    draws = [
        int(digest.hexdigest()[offset : offset + 8], 16) for offset in range(0, 32, 8)
    ]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, text, "plain", len(units), None, None
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    forms = {
        "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
        "spm": f"<S>{suffix}<P>{prefix}<M>{middle}",
    }
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    return doc_id, forms[form], form, len(units), len(prefix), len(middle)


def corpus():
    long_text = "\n".join(prose(line, line % 40) for line in range(30_000))
    return [
        *make_edge_case_docs(),
        *make_overlapping_docs(1, 60, 300),
        *enumerate(EDGE_CASE_TEXTS * 6, 1000),
        (2**63 - 1, long_text),
    ]


@given(
    st.lists(st.one_of(st.integers(0, 9), st.integers(0, 10**7)), min_size=1),
    st.sampled_from([0, 3, 127, 128]),
)
def test_rank_index_respects_error_bound_and_recovers_exact_offsets(gaps, max_error):
    offsets = np.cumsum(gaps)
    ranks = np.arange(len(gaps))
    index = fit_rank_index(offsets, max_error)
    assert np.abs(index.predict(ranks) - offsets).max() <= max_error
    assert index.offsets(ranks).tolist() == offsets.tolist()
    assert index.residuals.itemsize == (1 if max_error <= 127 else 2)


def test_rank_index_uses_few_segments_for_similar_line_lengths():
    offsets = np.cumsum(np.random.default_rng(0).integers(60, 80, 100_000))
    assert len(fit_rank_index(offsets, 127).knots) < len(offsets) / 100


@pytest.mark.parametrize(
    "unit, max_error",
    [("lines", 127), ("lines", 0), ("words", 5), ("characters", 1000)],
)
def test_fill_in_middle_matches_brute_force(spark, unit, max_error):
    rows = corpus()
    options = {"seed": 3, "percent": 80, "spm_percent": 30}
    result = fill_in_middle(frame(spark, rows), unit, max_error=max_error, **options)
    assert result.columns == [
        "doc_id",
        "text",
        "form",
        "n_units",
        "prefix_chars",
        "middle_chars",
    ]
    assert as_multiset(result.collect()) == as_multiset(
        expected_infill_row(*row, unit, **options) for row in rows
    )


@pytest.mark.parametrize(
    "sentinels", [Sentinels(), Sentinels("«𝔘pre»", "[suffix]", "§")]
)
def test_text_round_trips_without_shuffle(spark, sentinels):
    docs = frame(spark, corpus()).withColumn("original", F.coalesce("text", F.lit("")))
    result = fill_in_middle(docs, "characters", sentinels=sentinels)
    result = result.select(
        "form",
        restore_original_text(F.col("text"), F.col("form"), sentinels)
        == F.col("original"),
    )
    assert set(map(tuple, result.collect())) == {
        ("plain", True),
        ("psm", True),
        ("spm", True),
    }
    plan = executed_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "marks", [("a", "a", "b"), ("", "b", "c"), ("<a>", "><", "c"), ("||", "b", "c")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)


def test_infilling_examples_round_trip_to_source_documents(spark, sample):
    examples = queries.infilling_examples(
        spark, sample.path, "words", seed=8, percent=50
    )
    assert {form for (form,) in examples.select("form").collect()} == {
        "plain",
        "psm",
        "spm",
    }
    documents = (
        spark.read.parquet(f"{sample.path}/documents.parquet")
        .select("doc_id", "text")
        .fillna("")
    )
    assert as_multiset(
        examples.select(
            "doc_id", restore_original_text(F.col("text"), F.col("form"))
        ).collect()
    ) == as_multiset(documents.collect())
