"""Varint encoding (seven bits per byte) of integer tables as binary values, to reduce shuffle size and row count."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from crosswind.llm.batches import to_binary_array, to_utf8_buffer, lengths_to_offsets


def pack(columns: np.ndarray, row_offsets: np.ndarray | None = None) -> pa.Array:
    """Encode an array of 64-bit columns as one binary value, or as one value per row range in ``row_offsets``."""
    values = np.ascontiguousarray(columns.T).view(np.uint64).ravel()
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, 64, 7):
        byte_lengths += values >= 1 << bits
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return to_binary_array(
        data,
        (
            offsets[[0, -1]]
            if row_offsets is None
            else offsets[row_offsets * len(columns)]
        ),
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed values into ``num_columns`` concatenated columns and the row offsets of each packed value."""
    data, offsets = to_utf8_buffer(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    ends = np.flatnonzero(data <= 0x7F)
    values = data[ends].astype(np.int64)
    pending, positions = np.arange(len(ends)), ends
    # Scanning backwards from the first varint wraps around to the last byte, which always terminates a varint.
    while len(positions):
        prev_bytes = data[positions - 1]
        continuations = np.flatnonzero(prev_bytes > 0x7F)
        pending = pending[continuations]
        positions = positions[continuations] - 1
        values[pending] = values[pending] << 7 | prev_bytes[continuations] & 0x7F
    return (
        np.ascontiguousarray(values.reshape(-1, num_columns).T),
        np.searchsorted(ends, offsets) // num_columns,
    )
