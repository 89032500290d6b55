"""Run each operator on a full table in a data directory with default settings, usually returning a compact report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.chat import expand_examples
from shoplake.llm.classifier.influence import compute_rule_influence
from shoplake.llm.classifier.rules import RuleEnsemble, fit_classifier, score_documents
from shoplake.llm.classifier.thresholds import compute_threshold_curve
from shoplake.llm.codes.quantiser import (
    Codebooks,
    encode_vectors,
    refine_codebooks,
    train_codebooks,
)
from shoplake.llm.corpus import DOC_KEY, select_with_key, materialize
from shoplake.llm.decontamination import mark_contamination
from shoplake.llm.extraction.main_text import (
    Extractor,
    extract_main_text,
    fit_extractor,
)
from shoplake.llm.infilling import fill_in_middle, restore_original_text
from shoplake.llm.lines import remove_repeated_lines
from shoplake.llm.packing import pack_lengths
from shoplake.llm.quality import assess_quality
from shoplake.llm.simhash import mark_near_duplicates, find_near_duplicate_groups
from shoplake.llm.substrings import remove_repeated_passages
from shoplake.llm.suffixes import remove_repeated_bytes
from shoplake.llm.tables import read_corpus_table, read_documents, read_pages
from shoplake.llm.tokens import Tokenizer
from shoplake.llm.warc.reader import read_warc, resolve_revisits
from shoplake.llm.warc.writer import PAGE_ID_FIELD, write_warc
from shoplake.operators.joins import lookup
from shoplake.runtime import new_scratch_path, create_small_df
from shoplake.sources import files


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matching item ids."""
    docs = read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document; return word counts and a digest of each result."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    normalized_text = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 200+ bytes repeated in the corpus; return byte counts and a digest of each result."""
    cleaned = remove_repeated_bytes(read_documents(spark, data_dir))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    marked = mark_near_duplicates(read_documents(spark, data_dir))
    return marked.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, whether it is kept, and the rules it fails."""
    assessed = assess_quality(read_documents(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("reasons", ",").alias("reasons")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines seen in an earlier document; return each cleaned text and the source of each block."""
    cleaned = remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines", "blocks")


def best_fit_packing(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign document chunks to 2,048-token sequences, with no repeated source or near-duplicate within a sequence."""
    docs = read_documents(spark, data_dir)
    doc_lengths = select_with_key(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        length=Tokenizer(vocabulary).count(),
    )
    clusters = find_near_duplicate_groups(docs).withColumnRenamed(
        "component_id", "cluster"
    )
    return pack_lengths(doc_lengths.join(clusters, DOC_KEY)).drop(*DOC_KEY)


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC and read them back; return each page's full payload size, digest and revisit target."""
    archive_dir = archive_dir or new_scratch_path(spark, "archive")
    write_warc(read_pages(spark, data_dir), archive_dir)
    summary_cols = {
        "page_id": F.col("fields")[PAGE_ID_FIELD.lower()].cast("long"),
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = read_warc(spark, archive_dir).withColumns(summary_cols)
    records = resolve_revisits(
        materialize(
            records.select(*summary_cols, "record_type", "record_id", "refers_to")
        ),
        *summary_cols
    )
    resolved_cols = (
        F.coalesce(F.col("original")[name], name).alias(name)
        for name in ("payload_bytes", "payload_digest")
    )
    return records.select(
        "page_id",
        *resolved_cols,
        "record_type",
        F.col("original.page_id").alias("refers_to")
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one formatted training example per assistant turn, with its trainable span."""
    return expand_examples(read_corpus_table(spark, data_dir, "conversations"))


def train_extractor(spark: SparkSession, data_dir: str, model_file: str) -> DataFrame:
    """Fit the HTML extractor on ``labelled_pages`` and save it to a new file; return page and exact-match counts."""
    pages = read_corpus_table(spark, data_dir, "labelled_pages")
    model = fit_extractor(pages)
    files.create_text(spark, model_file, model.to_json())
    n_exact = F.count_if(F.col("text") == F.col("main_text")).alias("n_exact")
    return extract_main_text(pages, model).agg(F.count("*").alias("n_pages"), n_exact)


def page_texts(spark: SparkSession, data_dir: str, model_file: str) -> DataFrame:
    """Extract the main text of every page using a saved extractor."""
    model = Extractor.from_json(files.read_text(spark, model_file))
    return extract_main_text(read_pages(spark, data_dir), model).select(
        "page_id", "url", "text", "n_chars"
    )


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split and digests of the transformed and restored text."""
    return fill_in_middle(read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_original_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def infilling_examples(
    spark: SparkSession,
    data_dir: str,
    unit: str = "lines",
    seed: int = 7,
    percent: int = 100,
    spm_percent: int = 50,
) -> DataFrame:
    """Apply fill-in-the-middle to the documents, splitting on lines, words or characters. Use one seed per epoch."""
    return fill_in_middle(
        read_documents(spark, data_dir), unit, seed, percent, spm_percent
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's eight-part hex code, its error, its label's total error and the codebook digest."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    # Wrap the label in a struct to make the join null-safe.
    label_key = F.struct("label").alias("group")
    encoded = materialize(
        encode_vectors(vectors, codebooks).select("vec_id", "code", "error", label_key)
    )
    label_errors = materialize(
        encoded.groupBy("group").agg(F.try_sum("error").alias("label_error"))
    )
    code = F.lower(F.hex("code")).alias("code")
    digest = F.lit(codebooks.digest()).alias("codebooks_sha256")
    return lookup(encoded, label_errors, "group").select(
        "vec_id", code, "error", "label_error", digest
    )


def train_vector_codebooks(
    spark: SparkSession,
    data_dir: str,
    model_file: str,
    n_parts: int = 8,
    n_entries: int = 16,
    n_rounds: int = 6,
) -> DataFrame:
    """Train codebooks on all embeddings and save them to a new file; return their digest."""
    codebooks = train_codebooks(
        read_corpus_table(spark, data_dir, "embeddings"), n_parts, n_entries, n_rounds
    )
    files.create_text(spark, model_file, codebooks.to_json())
    return create_small_df(
        spark, [{"codebooks_sha256": codebooks.digest()}], "codebooks_sha256 string"
    )


def refine_vector_codebooks(
    spark: SparkSession,
    data_dir: str,
    model_file: str,
    refined_file: str,
    n_rounds: int = 6,
) -> DataFrame:
    """Refine saved codebooks on all embeddings and save them to a new file; return the mean error before and after."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("embedding")
    initial = Codebooks.from_json(files.read_text(spark, model_file))
    refined = refine_codebooks(vectors, initial, n_rounds)
    files.create_text(spark, refined_file, refined.to_json())
    before, after = (
        encode_vectors(vectors, codebooks).agg(
            F.lit(stage), F.lit(codebooks.digest()), F.avg("error")
        )
        for stage, codebooks in (("before", initial), ("after", refined))
    )
    return before.union(after).toDF("stage", "codebooks_sha256", "mean_error")


def compress_vectors(spark: SparkSession, data_dir: str, model_file: str) -> DataFrame:
    """Encode the valid embeddings with saved codebooks, replacing each vector with its ``code`` and ``error``."""
    codebooks = Codebooks.from_json(files.read_text(spark, model_file))
    return encode_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), codebooks
    ).drop("embedding")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Train the quality classifier on 75% of the labels; return each document's score, prediction and holdout flag."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scored = score_documents(
        docs, fit_classifier(docs, labels.filter(~is_held_out)), threshold
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def quality_thresholds(
    spark: SparkSession, data_dir: str, n_steps: int = 20
) -> DataFrame:
    """Return the number of documents kept and the held-out precision and recall for each candidate threshold."""
    scored = materialize(quality_scores(spark, data_dir))
    held_out_labels = read_corpus_table(spark, data_dir, "labels").join(
        scored.filter("held_out"), "doc_id", "left_semi"
    )
    return compute_threshold_curve(scored, held_out_labels, n_steps).orderBy(
        "threshold"
    )


def train_quality_classifier(
    spark: SparkSession, data_dir: str, model_file: str
) -> DataFrame:
    """Fit the quality classifier on all labels and save it to a new file; return its rules as readable text."""
    model = fit_classifier(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    files.create_text(spark, model_file, model.to_json())
    return create_small_df(
        spark, [{"rule": str(rule)} for rule in model.rules], "rule string"
    )


def classify_documents(
    spark: SparkSession, data_dir: str, model_file: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document with a saved quality classifier and list the contributing rules."""
    model = RuleEnsemble.from_json(files.read_text(spark, model_file))
    return score_documents(read_documents(spark, data_dir), model, threshold)


def explain_quality_classifier(
    spark: SparkSession, data_dir: str, model_file: str, threshold: float = 0.7
) -> DataFrame:
    """Rank a saved quality classifier's rules by importance on a corpus, with the documents each is decisive for."""
    model = RuleEnsemble.from_json(files.read_text(spark, model_file))
    return compute_rule_influence(
        read_documents(spark, data_dir), model, threshold
    ).orderBy(F.desc("importance"), "rule")
