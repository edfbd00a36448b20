"""Predefined corpus queries. Each takes a SparkSession and a data directory and runs one operator on a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from crosswind.llm import (
    decontamination,
    language,
    pii,
    quality_neighbours,
    quality_rules,
    records,
    tables,
)
from crosswind.llm.extraction import extract_main_text
from crosswind.llm.katz import fit_katz_model
from crosswind.llm.katz_scoring import score_documents
from crosswind.llm.packing import pack_documents
from crosswind.llm.pii_labelers import STRICT_KINDS
from crosswind.llm.simhash import cluster_near_duplicates
from crosswind.llm.tokens import vocabulary_path
from crosswind.sources.scratch import scratch_folder
from crosswind.sources.tables import table_path

CLASSIFIER_FOLD, LANGUAGE_MODEL_FOLD = 0, 1
LANGUAGE_MODEL_ORDER = 2
QUALITY_THRESHOLD = 0.3
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
RECORD_VOCABULARY = "word_bpe_49k.json"
RECORD_END_ID = 1


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_texts(spark, data_dir, "documents")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, excluding the held-out fold from training."""
    docs = _read_documents(spark, data_dir)
    model = language.fit_language_model(
        docs.filter(tables.in_other_folds(CLASSIFIER_FOLD))
    )
    prediction = language.predict_language(col("text"), model).alias("prediction")
    held_out = tables.in_fold(CLASSIFIER_FOLD).alias("held_out")
    return docs.select("doc_id", prediction).select("doc_id", held_out, "prediction.*")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's extracted article text and its length in code points."""
    return extract_main_text(tables.read_texts(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, with the best alignment for each flagged document."""
    docs = _read_documents(spark, data_dir)
    leaks = decontamination.find_leaks(
        docs, spark.read.parquet(table_path(data_dir, "benchmark"))
    )
    return decontamination.build_contamination_report(docs, leaks)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        _read_documents(spark, data_dir),
        vocabulary_path(PACKING_VOCABULARY),
        PACKING_END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_records(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as token records, then read back each record's token offset, length and checksum."""
    output_path = output_path or f"{scratch_folder(spark, 'records')}/dataset"
    records.write_records(
        _read_documents(spark, data_dir),
        output_path,
        vocabulary_path(RECORD_VOCABULARY),
        RECORD_END_ID,
    )
    return records.read_records(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN model, excluding held-out labels from training."""
    docs = _read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(
        tables.in_other_folds(CLASSIFIER_FOLD)
    )
    model = quality_neighbours.fit_neighbour_model(docs, labels)
    score = quality_neighbours.predict_quality(col("text"), model).alias("score")
    scored_docs = docs.select(
        "doc_id", tables.in_fold(CLASSIFIER_FOLD).alias("held_out"), score
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a SHA-256 digest of the strict-pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = _read_documents(spark, data_dir)
    detections = docs.select(
        "doc_id",
        pii.detect_pii_spans(col("text"), pii.fit_span_classifier(docs)).alias("found"),
    )
    strict_spans = F.filter("found", lambda span: span.certain)
    digest = sha2(serialize_spans(strict_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        digest,
        serialize_spans(col("found")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = LANGUAGE_MODEL_ORDER
) -> DataFrame:
    """Return each document's log10 probability under Katz and unigram models trained without the held-out fold."""
    docs = _read_documents(spark, data_dir)
    model = fit_katz_model(
        docs.filter(tables.in_other_folds(LANGUAGE_MODEL_FOLD)), order
    )
    return score_documents(docs, model).select(
        "doc_id",
        tables.in_fold(LANGUAGE_MODEL_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, length or repetition failure flag, keep decision and failed rules."""
    rule_results = _read_documents(spark, data_dir).select(
        "doc_id", inline(array(quality_rules.verdict(col("text"))))
    )
    count_cols = (
        f"measures.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    base_failed = arrays_overlap(
        "failed", lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    failed_rules = array_join("failed", ",").alias("failed_rules")
    return rule_results.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", failed_rules
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return cluster_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )
