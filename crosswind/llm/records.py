"""Read and write token sequences as length-delimited record files, with an offset index for random access.

A dataset is a directory of shards and a Parquet table, ``manifest``, that lists them. All numbers are little-endian.

    <shard>.records   per document: payload length (u64), length checksum (u32), payload, payload checksum (u32)
    payload           has-id flag (u8), document id (i64), bytes per token id (u8), token ids
    <shard>.index     per record: byte offset, size in bytes, token offset within the shard (3 x u64)

Checksums are CRC-32, masked with a rotation and an offset so that they stay reliable for data with embedded CRCs.

Each task attempt writes uniquely named shards, and Spark commits manifest rows only for successful attempts. Orphaned
files from a lost executor are therefore never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64

from crosswind.llm import tables, tokens
from crosswind.llm.batches import split_text_batches
from crosswind.sources import files

INDEX_ENTRY = np.dtype([("offset", "<u8"), ("size", "<u8"), ("tokens_before", "<u8")])

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<?qB")
_MASK_OFFSET = 0xA282EAD8
_READ_BATCH_BYTES = 4 << 20
# Map Hadoop file system URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_SHARD_SCHEMA = (
    "task bigint, part bigint, name string, n_records bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)

Document = tuple[int | None, np.ndarray]


class CorruptRecord(OSError):
    """Raised when stored data fails length or checksum validation."""


def _masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one document as a length-delimited record with checksums."""
    payload = (
        _HEADER.pack(doc_id is not None, doc_id or 0, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join([length, _masked_crc(length), payload, _masked_crc(payload)])


def decode_record(record: bytes) -> Document:
    """Validate a record's length and checksums, and return its document id and token ids."""
    payload = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    length = _LENGTH.pack(len(payload))
    if not (
        record.startswith(length + _masked_crc(length))
        and record.endswith(_masked_crc(payload))
    ):
        raise CorruptRecord("a record does not match its length or checksum")
    has_id, doc_id, bytes_per_token = _HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=_HEADER.size
    )


def write_records(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    end_id: int,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize every row, append ``end_id``, and write a new dataset sorted by ascending ``doc_id``.

    Each row produces one record; a null or empty text produces only ``end_id``. Null ids sort last, and rows with the
    same id are ordered by text hash. Other columns are ignored. ``path`` must not already exist, and must be on a
    file system that both Spark and Arrow can access.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    files.make_folder(spark, path)
    uri = _qualified_uri(spark, path)
    broadcast_vocab = tokens.broadcast_vocabulary(spark, vocabulary_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
        for batch in split_text_batches(batches, tokens.ENCODING_SLICE_BYTES):
            encoder = tokens.encoder_for(broadcast_vocab.value)
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            compact_ids = (
                token_ids.astype("<u2")
                if max(encoder.vocabulary_size - 1, end_id) < 1 << 16
                else token_ids
            )
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(compact_ids, offsets[1:-1])
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = tokenize_batches(batches)
        partition_id = TaskContext.get().partitionId()
        for shard_number, first_doc in enumerate(documents):
            shard = _write_shard(
                uri,
                f"shard-{partition_id:05}-{shard_number:03}",
                chain([first_doc], documents),
                shard_bytes,
            )
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "part": shard_number, **shard}]
            )

    texts = docs.select(tables.doc_id(), col("text").cast("string"))
    # The last two sort keys limit skew by letting range partitioning split a hot id, or even a heavily duplicated row.
    texts = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    shards = tables.materialize_table(
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("task", "part"))
    shards.withColumn("start", cumulative_tokens - col("n_tokens")).write.parquet(
        f"{path}/manifest"
    )


def _qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI so that Arrow resolves the path on the same file system as Spark."""
    fs, hadoop_path = files.resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def _write_shard(
    uri: str, prefix: str, documents: Iterator[Document], shard_bytes: int
) -> dict[str, str | int]:
    """Write documents until the iterator is exhausted or the shard reaches ``shard_bytes``. Return shard metadata."""
    fs, directory = _resolve_arrow_filesystem(uri)
    name = f"{prefix}-{uuid.uuid4().hex}"
    index, offset, n_tokens = bytearray(), 0, 0
    with fs.open_output_stream(
        f"{directory}/{name}.records", buffer_size=1 << 20
    ) as output:
        for doc_id, token_ids in documents:
            record = encode_record(doc_id, token_ids)
            output.write(record)
            index += struct.pack("<3Q", offset, len(record), n_tokens)
            offset, n_tokens = offset + len(record), n_tokens + len(token_ids)
            if offset + len(index) >= shard_bytes:
                break
    with fs.open_output_stream(f"{directory}/{name}.index") as output:
        output.write(index)
    return {
        "name": name,
        "n_records": len(index) // INDEX_ENTRY.itemsize,
        "n_tokens": n_tokens,
    }


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read one row per record, with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and token ``ids``.

    If ``shuffle_seed`` is set, shards and the records within each shard are read in random order using the index. A
    corrupt record or index fails the job.
    """
    uri = _qualified_uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard, shuffle_seed)

    shards = spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{path}/manifest"
    )
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64("start", lit(shuffle_seed))
    )
    partitioned_shards = shards.repartitionByRange(
        max(shards.count(), 1), sort_key
    ).sortWithinPartitions(sort_key)
    return partitioned_shards.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_shard(
    uri: str, shard: dict, shuffle_seed: int | None
) -> Iterator[pa.RecordBatch]:
    fs, directory = _resolve_arrow_filesystem(uri)
    with fs.open_input_file(f"{directory}/{shard['name']}.index") as source:
        index = np.frombuffer(source.read(), INDEX_ENTRY)
    if len(index) != shard["n_records"]:
        raise CorruptRecord(f"the index of {shard['name']} is incomplete")
    token_counts = np.diff(
        index["tokens_before"].astype(np.int64), append=shard["n_tokens"]
    )
    read_order = np.arange(len(index))
    if shuffle_seed is not None:
        np.random.default_rng([shuffle_seed, shard["start"]]).shuffle(read_order)

    batch_ends = (
        np.flatnonzero(
            np.diff(np.cumsum(index["size"][read_order]) // _READ_BATCH_BYTES)
        )
        + 1
    )
    with fs.open_input_file(f"{directory}/{shard['name']}.records") as source:
        for batch in np.split(read_order, batch_ends):
            rows = []
            for (offset, size, token_offset), expected_count in zip(
                index[batch].tolist(), token_counts[batch]
            ):
                doc_id, token_ids = decode_record(source.read_at(size, offset))
                if len(token_ids) != expected_count:
                    raise CorruptRecord(
                        f"the index of {shard['name']} does not match its records"
                    )
                rows.append(
                    (
                        doc_id,
                        shard["start"] + token_offset,
                        len(token_ids),
                        token_ids.astype(tokens.ID_TYPE).tobytes(),
                    )
                )
            yield pa.record_batch(list(zip(*rows)), schema=_DOCUMENT_SCHEMA)
