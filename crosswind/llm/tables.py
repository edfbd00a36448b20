"""Helpers for reading corpus tables, materializing intermediate tables and filtering documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

from crosswind.sources import files
from crosswind.sources.scratch import scratch_folder
from crosswind.sources.tables import table_path

NUM_FOLDS = 5
MAX_BROADCAST_KEYS = 500_000

_SMALL_TABLE_BYTES_PER_CORE = 4 << 20
_WRITE_CONF = {
    # A materialized table survives executor loss, so its shuffle files can be deleted as soon as it is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the Arrow batch size, since each batch of texts is copied several times during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}
# Rows can be megabytes long, so check the page size from the first row and keep the write buffer small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table. Repartition it if it is too small for the scan to split, as rows are expensive to process."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    fs, hadoop_path = files.resolve(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        fs.getContentSummary(hadoop_path).getLength()
        < num_cores * _SMALL_TABLE_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if is_small else df


def materialize_table(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet directory, by default in shared scratch storage, and read it back."""
    spark = rows.sparkSession
    path = path or f"{scratch_folder(spark, 'corpus')}/rows"
    with ExitStack() as stack:
        for name, value in _WRITE_CONF.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_or_create_table(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of the completed table under ``folder``, computing it only if none exists.

    Each attempt writes to its own subdirectory and then adds a completion marker, so partial output is never read.
    """
    attempt_paths = [f"{folder}/{name}" for name in files.list_folder(spark, folder)]
    for path in attempt_paths:
        if files.exists(spark, f"{path}/_FINISHED"):
            return path
    path = f"{folder}/attempt-{uuid.uuid4().hex}"
    materialize_table(compute(), path)
    files.touch(spark, f"{path}/_FINISHED")
    return path


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def _fold_id() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS


def in_fold(fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. False for null ids."""
    return _fold_id().eqNullSafe(fold)


def in_other_folds(fold: int) -> Column:
    """Return whether a row is in the training set when ``fold`` is held out. False for null ids."""
    return coalesce(_fold_id() != fold, lit(False))


def document_key(docs: DataFrame) -> Column:
    """Return a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or remove (``anti``) documents whose ``document_key`` matches a ``key`` in a materialized table.

    Small key sets are broadcast to avoid shuffling the texts. Larger ones use a shuffle join.
    """
    keys = keys.select("key")
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    return docs.join(keys, document_key(docs) == keys["key"], how)
