import os
import runpy

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm.corpus import materialize
from shoplake.llm.tokens import DEFAULT_VOCABULARY, Tokenizer
from shoplake.sources.output import OutputFolder
from tests.llm import brute_force
from tests.llm.corpora import (
    INTERNAL_COLUMN_NAMES,
    make_edge_case_docs,
    as_multiset,
    frame,
    prose,
)

ITEM = prose("item", 30)
FOOTER = prose("footer", 8)
STORY = prose("story", 2000)
SYNTHETIC_DOCS = [
    (20, f"{prose(20, 80)}\n{FOOTER}"),
    (21, f"{prose(21, 80)}\n{FOOTER}"),
    (22, STORY),
    (23, STORY),
    (24, f"{STORY} Fin"),
    (25, f"{prose(25, 80)} {ITEM}"),
]


def write_documents(spark, data_dir, rows):
    extra = dict.fromkeys(
        [
            *INTERNAL_COLUMN_NAMES,
            "kept",
            "n_lines",
            "n_words",
            "contaminated",
            "cluster",
        ],
        F.lit("mine"),
    )
    columns = {
        "lang": F.lit(None).cast("string"),
        "source": (F.col("doc_id") % 2).cast("string"),
    }
    docs = frame(spark, rows).withColumns(
        {**columns, "n_chars": F.length("text").cast("long"), **extra}
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = frame(spark, [(1, ITEM), (None, None)], "item_id long, text string")
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_stages_filter_documents_and_preserve_schema(spark, tmp_path):
    assert (
        brute_force.simhash(STORY) ^ brute_force.simhash(f"{STORY} Fin")
    ).bit_count() <= 2
    docs = input_df = write_documents(
        spark, tmp_path, make_edge_case_docs() + SYNTHETIC_DOCS
    )
    expected_ids = [
        [6, 6, 6, 7, None, None, 20, 21, 22, 23, 24, 25],
        [6, 6, 6, None, 20, 21, 22, 24, 25],
        [6, 6, None, 20, 21, 22, 25],
        [6, 6, None, 20, 21, 22],
    ]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected_ids):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        rows = docs.collect()
        assert docs.schema == input_df.schema and as_multiset(
            row[:1] for row in rows
        ) == as_multiset(zip(ids))
        assert all(
            row.n_chars == len(row.text) and set(row[5:]) == {"mine"} for row in rows
        )
    assert [row.text for row in rows if row.doc_id == 21] == [prose(21, 80)]
    plan = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert as_multiset(
        [chunk.doc_id] for chunk in plan if chunk.token_start == 0
    ) == as_multiset(zip(expected_ids[-1]))


def test_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    docs = write_documents(spark, tmp_path, make_edge_case_docs())
    stages = dict(corpus_pipeline.STAGES)

    def get_output_ids(stage_name):
        return [
            row.doc_id
            for row in stages[stage_name](spark, docs, str(tmp_path)).collect()
        ]

    assert as_multiset(zip(get_output_ids("benchmark_decontamination"))) == as_multiset(
        row[:1] for row in make_edge_case_docs()
    )
    assert {1, 2, 3} <= set(get_output_ids("line_dedup")) & set(
        get_output_ids("best_fit_packing")
    )
    assert sorted(
        doc_id
        for doc_id in get_output_ids("simhash_near_dedup")
        if doc_id in (1, 2, 3, 6, 7)
    ) == [1, 6, 6]


def test_packs_all_tokens_of_long_text_with_explicit_vocabulary(
    spark, tmp_path, monkeypatch
):
    docs = write_documents(
        spark, tmp_path, [(1, "\n".join(prose(line, 30) for line in range(6000)))]
    )
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="vocabulary"):
        corpus_pipeline.run(spark, str(tmp_path))
    plan = corpus_pipeline.run(spark, str(tmp_path), vocabulary=vocabulary)
    assert (
        plan.agg(F.sum("n_tokens")).first()[0]
        == docs.select(Tokenizer(vocabulary).count()).first()[0]
    )


def test_empty_input_returns_empty_plan(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_and_packs_all_retained_tokens(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise ConnectionError

    write_documents(spark, tmp_path, SYNTHETIC_DOCS)
    paths = (str(tmp_path), str(tmp_path / "output"))
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, *paths)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.run(spark, *paths)

    output = OutputFolder(spark, paths[1])
    assert list(output.notes["rows_after"].values())[:4] == [6, 5, 4, 3]
    # The resumed run cleans up only its own directories, so the one left by the failed run remains.
    assert len(output.unused_folders()) == 1
    packed_tokens = corpus_pipeline.token_sequences(spark, paths[1]).select(
        F.explode("tokens")
    )
    retained_tokens = (
        output.read("documents")
        .select(Tokenizer().ids().alias("tokens"))
        .select(F.explode("tokens"))
    )
    assert as_multiset(packed_tokens.collect()) == as_multiset(
        retained_tokens.collect()
    )
    with pytest.raises(ValueError, match="holds the results of"):
        corpus_pipeline.run(spark, str(tmp_path / "elsewhere"), paths[1])


def test_report_runs_from_cli(spark, tmp_path, monkeypatch):
    write_documents(spark, tmp_path, [*SYNTHETIC_DOCS, (1, None)])
    result_dir = str(tmp_path / "result")
    monkeypatch.setattr(
        "sys.argv",
        [
            "",
            "quality_verdicts",
            "--data-dir",
            str(tmp_path),
            "--result-dir",
            result_dir,
        ],
    )
    runpy.run_module("shoplake.llm", run_name="__main__")
    assert [
        row.doc_id
        for row in spark.read.parquet(result_dir).filter("not kept").collect()
    ] == [1]
