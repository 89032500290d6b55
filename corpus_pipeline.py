"""Pipeline that cleans raw documents and builds a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages but the last preserve the columns of ``documents``, whatever their names, including
nulls in pass-through columns. No stage truncates texts, and empty input always produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.cli import main
from shoplake.llm.corpus import shuffle_cleanup, apply_preserving_columns, text_bytes
from shoplake.llm.decontamination import decontaminate
from shoplake.llm.lines import remove_repeated_lines
from shoplake.llm.packing import assemble_sequences, pack_documents
from shoplake.llm.quality import assess_quality
from shoplake.llm.simhash import drop_near_duplicates
from shoplake.llm.tables import read_corpus_table, read_documents
from shoplake.llm.tokens import Tokenizer
from shoplake.runtime import scratch_scope
from shoplake.sources import files
from shoplake.sources.output import Layout, OutputFolder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or too repetitive. Each row is evaluated independently."""
    return apply_preserving_columns(
        docs, lambda texts: assess_quality(texts).filter("kept")
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents that lose all their lines.

    ``n_chars`` is recomputed. Texts that had no lines are kept, and null texts become empty strings. Rows with the
    same id, including duplicate rows, are not deduplicated against each other.
    """
    all_lines_removed = (F.col("n_removed_lines") > 0) & (
        F.col("n_removed_lines") == F.col("n_lines")
    )
    cleaned = apply_preserving_columns(
        docs, lambda texts: remove_repeated_lines(texts).filter(~all_lines_removed)
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each cluster of near-duplicates.

    Null and empty texts form one cluster, and duplicate rows are reduced to one. Null ids sort last, and ties are
    broken by a hash of the text.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, regardless of their ids.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def best_fit_packing(
    spark: SparkSession, docs: DataFrame, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all tokens into sequences of length 2,048, with no source repeated within a sequence.

    Near-duplicates have already been removed, so each distinct text is its own cluster. A null or empty text becomes
    one end-of-text token, and long texts are split into chunks. Null sources never conflict. Duplicate rows are all
    packed, into different sequences.
    """
    return pack_documents(
        docs, Tokenizer(vocabulary).count(), F.col("source"), F.xxhash64(text_bytes())
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents`` and return the packing plan.

    Each stage writes Parquet to the output directory (by default a new one under the shared directory), which the
    next stage reads. The final output contains the cleaned ``documents`` and their ``plan``, and the ``rows_after``
    note records the row count after each stage. A rerun with the same directories skips completed stages.
    ``vocabulary`` is passed to ``Tokenizer`` and validated before the first stage.
    """
    Tokenizer(vocabulary)
    output = OutputFolder(spark, output_dir)
    source = files.qualify_path(spark, sf_dir)
    if output.notes.get("source", source) != source:
        raise ValueError(f"{output.root} holds the results of {output.notes['source']}")
    for name, stage in STAGES:
        row_counts = output.notes.get("rows_after", {})
        if name in row_counts:
            continue
        docs = output.read("documents") if row_counts else read_documents(spark, sf_dir)
        table, extra_args = (
            ("plan", [vocabulary]) if name == STAGES[-1][0] else ("documents", [])
        )
        with scratch_scope():
            result = stage(spark, docs, sf_dir, *extra_args)
            with shuffle_cleanup(spark), output.transaction() as transaction:
                transaction.replace(
                    table, result, layout=Layout(options={"compression": "zstd"})
                )
                n_rows = transaction.entries()[table].n_rows
                transaction.notes.update(
                    source=source, rows_after=row_counts | {name: n_rows}
                )
        output.remove_superseded(keep_versions=1)
    return output.read("plan")


def token_sequences(
    spark: SparkSession, output_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Build a completed run's training sequences: ``tokens``, plus the ``doc_ids`` and ``offsets`` of the chunks."""
    output = OutputFolder(spark, output_dir)
    return assemble_sequences(
        output.read("documents"), output.read("plan"), Tokenizer(vocabulary).ids()
    )


if __name__ == "__main__":
    main(offered={"run": run, "token_sequences": token_sequences})
