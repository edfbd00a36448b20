"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from crosswind.llm import decontamination, language, packing, pii, simhash, tables
from crosswind.llm.queries import CLASSIFIER_FOLD, PACKING_END_ID, PACKING_VOCABULARY
from crosswind.llm.tokens import vocabulary_path
from crosswind.session import build_session
from crosswind.sources.scratch import scratch_folder
from crosswind.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a language labelled in ``lang``."""
    model = language.fit_language_model(
        docs.filter(tables.in_other_folds(CLASSIFIER_FOLD))
    )
    return language.filter_by_language_confidence(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact copies, near duplicates and repeated rows, keeping one row per cluster (the smallest id)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited copy of a benchmark item. Null and empty texts are kept."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontamination.drop_contaminated(
        docs, decontamination.find_leaks(docs, benchmark)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. All rows are kept; null texts stay null."""
    redacted = docs.withColumn(
        "text", pii.redact(col("text"), pii.fit_span_classifier(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and sequence positions. Null text yields only the end id."""
    chunks = packing.pack_documents(
        docs, vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Run all stages on ``documents``, write each result under ``output``, and return the paths by stage name.

    Rerunning with the same ``output`` resumes after the last completed stage, so use a new directory
    when the input has changed.
    """
    docs = tables.read_texts(spark, sf_dir, "documents")
    paths = {}
    for name, stage in STAGES:
        paths[name] = tables.get_or_create_table(
            spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
        )
        docs = spark.read.parquet(paths[name])
    return paths


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed chunks of ``documents``, writing each stage's output to shared scratch storage."""
    *_, packed_path = run_stages(
        spark, sf_dir, scratch_folder(spark, "pipeline")
    ).values()
    return spark.read.parquet(packed_path)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new shared folder, or that of a stopped run to continue",
    )
    args = parser.parse_args(argv)
    spark = build_session("crosswind corpus")
    for name, path in run_stages(spark, args.data, args.output).items():
        print(f"{name}\t{spark.read.parquet(path).count()} rows\t{path}")


if __name__ == "__main__":
    main()
