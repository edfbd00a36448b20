"""Pack documents into fixed-length training sequences using first-fit decreasing.

Each document is split into full-length chunks and a shorter remainder. Only the remainders are shuffled: they are
hash-partitioned into groups of a fixed expected size, and each group is packed independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from crosswind.llm import tables, tokens
from crosswind.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_text_batches,
)

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class TournamentTree:
    """Tracks the remaining capacity of each bin. Every internal node stores the maximum of its two children."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, in logarithmic time. Return the bin index and item offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"no bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Run first-fit bin packing in input order and return the bin index and offset of each item."""
    tree = TournamentTree(len(sizes), capacity)
    return [tree.place(size) for size in sizes]


def split_documents(
    docs: DataFrame, vocabulary: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into chunks of at most ``capacity`` tokens."""
    broadcast_vocab = tokens.broadcast_vocabulary(docs.sparkSession, vocabulary)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, tokens.ENCODING_SLICE_BYTES):
            ids, offsets = tokens.encoder_for(broadcast_vocab.value).encode(
                batch["text"], eos_id
            )
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = lengths_to_segment_ids(chunk_counts)
            starts = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(chunk_counts)[doc_indices]
            ) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_indices),
                    starts,
                    lengths,
                    doc_lengths[doc_indices],
                    to_binary_array(ids, lengths_to_offsets(lengths)),
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return docs.select(tables.doc_id(), col("text").cast("string")).mapInArrow(
        encode_and_split, _PIECE_SCHEMA
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    eos_id: int,
    capacity: int = 1024,
    group_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document chunk, with its ``ids`` and position in a sequence of at most ``capacity`` tokens.

    ``start`` and ``length`` locate the chunk within its document of ``doc_tokens`` tokens; ``sequence_id`` and
    ``offset`` locate it within a sequence, which has no gaps. Sequence ids are unique but not consecutive. All rows
    are packed, including duplicates and rows with a null id. Null or empty text yields only ``eos_id``. Chunks of
    equal length are placed in input order. Other columns are ignored.
    """
    chunks_with_ids = split_documents(docs, vocabulary, eos_id, capacity).withColumn(
        "piece", monotonically_increasing_id()
    )
    # Materialize to keep the chunk ids stable, so a retried task assigns the chunks to the same groups.
    chunks = tables.materialize_table(chunks_with_ids)
    sequence_cols = {"sequence_id": col("piece"), "offset": lit(0).cast("bigint")}
    full_chunks = chunks.filter(col("length") == capacity).withColumns(sequence_cols)
    remainders = chunks.filter(col("length") < capacity)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("piece", "ascending")])
        bins, offsets = np.array(first_fit(group["length"].to_pylist(), capacity)).T
        # Bins are opened in order, and each sequence takes the id of its first chunk.
        sequence_ids = group["piece"].to_numpy()[offsets == 0]
        return group.append_column(
            "sequence_id", pa.array(sequence_ids[bins])
        ).append_column("offset", pa.array(offsets))

    n_groups = max(1, -(-remainders.count() // group_size))
    grouped = remainders.groupBy(pmod(xxhash64("piece", lit(seed)), lit(n_groups)))
    packed = grouped.applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, piece bigint, sequence_id bigint, offset bigint"
    )
    return full_chunks.unionByName(packed).drop("piece")


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with its ``ids``, ``n_tokens`` and chunk offsets.

    Each sequence is padded to ``capacity`` with ``pad_id``, unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
        * tokens.ID_TYPE.itemsize
    )
    padded = rpad(
        ids, n_bytes.cast("int"), lit(np.array(pad_id, tokens.ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        padded.alias("ids"),
    )
